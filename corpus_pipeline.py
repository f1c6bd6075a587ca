"""Pipeline that converts raw documents into token files for training.

Each stage consumes the full output of the previous stage. Stage output is written to Parquet and read back, so losing
an executor recomputes at most part of one stage. Every stage except the last preserves its input columns.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES REPORT
"""

import argparse
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock.llm import (
    decontamination,
    jaccard_join,
    language_id,
    mixing,
    token_files,
)
from partsdock.sources.scratch import scratch_space, new_work_folder

# Text is sent to Python in 64 MB Arrow batches by default, and each task holds several off-heap copies of a batch.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20

# Metadata key on the `source` column of a mixed table that stores the path to its mixing weights.
MIX_WEIGHTS = "mix_weights"


@contextmanager
def _small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(ARROW_BATCH_SETTING, None)
    spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(ARROW_BATCH_SETTING)
        else:
            spark.conf.set(ARROW_BATCH_SETTING, previous_value)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language profiles on the labelled documents and drop documents that match no profile.

    Texts that are null, empty or contain no letters are dropped. A missing label, id or source, or a tie between
    languages, does not drop a row. Texts are scored without truncation, and duplicate rows are kept or dropped
    together. For more than 1,000 labels, increase `spark.partsdock.maxLanguages`.
    """
    with _small_arrow_batches(spark):
        profiles = language_id.learn_profiles(
            docs.filter(~language_id.is_holdout(F.col("doc_id")))
        )
    return language_id.filter_by_language_score(docs, profiles)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster linked by a word 5-gram Jaccard similarity of at least 0.8.

    Texts are compared without truncation. Identical rows are deduplicated and rows without an id are dropped. Texts
    that are null or contain no words form singleton clusters.
    """
    with _small_arrow_batches(spark):
        return jaccard_join.keep_first_per_group(
            docs, jaccard_join.group_similar_texts(docs)
        )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item with at most 20% of its words edited.

    Each row is evaluated only on its full, untruncated text, so null and empty texts are kept and duplicate rows are
    kept or dropped together.
    """
    benchmark_df = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    with _small_arrow_batches(spark):
        return decontamination.drop_leaks(
            docs, decontamination.find_leaks(docs, benchmark_df)
        )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with cyclic weights 1, 2, 3 (null source last), using the input word count as the budget.

    Each document is emitted zero to three times and is never truncated. Ties in the sampling order are broken by id.
    Texts that are null or contain no words are dropped, and duplicate rows count once.
    """
    weights_path = new_work_folder(spark, "weights")
    mixing.assign_cyclic_weights(docs).write.parquet(weights_path)
    mixed_df = mixing.apply_mix(
        docs, mixing.plan_mix(docs, spark.read.parquet(weights_path))
    )
    return mixed_df.withMetadata("source", {MIX_WEIGHTS: weights_path})


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row as token ids to a new `tokens-` folder under `spark.checkpoint.dir`, and report what it holds.

    The files are in the order of the ids, equal ids by text. The report, which also lies beside them as
    `reading_order`, gives each row's `position` in the schedule of the mix. A table that wasn't mixed is scheduled as
    if it had been.

    Each copy that the mix made is written whole, however long, and reported. A null text gives just the end id.
    """
    output_dir = new_work_folder(spark, "tokens")
    weights_path = docs.schema["source"].metadata.get(MIX_WEIGHTS)
    with _small_arrow_batches(spark), scratch_space():
        schedule = mixing.reconstruct_schedule(
            docs,
            (
                spark.read.parquet(weights_path)
                if weights_path
                else mixing.assign_cyclic_weights(docs)
            ),
        )
        return token_files.write_reading_order(
            token_files.write_and_verify(docs, output_dir), schedule, output_dir
        )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. An empty input table produces an empty report."""
    output_dir = new_work_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with _small_arrow_batches(spark), scratch_space():
            stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("report", help="new folder for the table of written documents")
    arguments = parser.parse_args()
    session = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(session, arguments.tables).write.parquet(arguments.report)
