from collections import Counter
from itertools import accumulate
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from partsdock.llm import mixing, token_files
from tests.llm.corpus import apply_random_edits, generate_words, split_words
from tests.support import bag

SCHEMA = "doc_id long, text string, lang string, source string"
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "size",
    "score",
    "copies",
    "component_id",
    "text_hash",
    "start",
)
CLEAN_DOC_IDS = [*range(60), 120, 121]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    rng = Random(12)
    folder = tmp_path_factory.mktemp("corpus")
    item_words = generate_words(rng, 30)
    languages = ["en", "de", "ru"] * 20
    clean_docs = [generate_words(rng, 150, language) for language in languages]
    rows = [
        (
            doc_id,
            " ".join(clean_docs[doc_id]),
            languages[doc_id],
            f"source {doc_id % 4}",
        )
        for doc_id in range(60)
    ]
    rows += [
        rows[1],
        (100, None, "en", "source 0"),
        (101, "", "en", "source 0"),
        (102, "12 34 !!", "en", "source 0"),
        (103, "日本語 の 文章", None, "source 0"),
        (110, rows[0][1].upper(), "en", "source 1"),
        (111, " ".join(apply_random_edits(rng, clean_docs[0], 2)), "en", "source 2"),
        (
            112,
            " ".join(
                generate_words(rng, 50)
                + apply_random_edits(rng, item_words, 3)
                + generate_words(rng, 50)
            ),
            "en",
            "source 3",
        ),
        (120, " ".join(generate_words(rng, 80, "de")), None, None),
        (121, " ".join(generate_words(rng, 30_000)), "en", "source 9"),
        (None, " ".join(generate_words(rng, 80)), "en", "source 0"),
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    benchmark_df = spark.createDataFrame(
        [(1, " ".join(item_words))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tables) -> dict[str, list]:
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    rows_by_stage = {"documents": docs_df.collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, tables).write.parquet(f"{tables}/{name}")
        docs_df = spark.read.parquet(f"{tables}/{name}")
        rows_by_stage[name] = docs_df.collect()
    return rows_by_stage


@pytest.mark.parametrize(
    "stage, staying",
    [
        ("language_id", [*CLEAN_DOC_IDS, 1, 110, 111, 112, None]),
        ("near_duplicates", [*CLEAN_DOC_IDS, 112]),
        ("decontamination", CLEAN_DOC_IDS),
    ],
)
def test_each_filter_drops_only_expected_documents(results, stage, staying):
    assert Counter(row.doc_id for row in results[stage]) == Counter(staying)
    assert bag(results[stage]) <= bag(results["documents"])


def test_mixing_upsamples_small_sources_without_modifying_rows(results):
    copy_counts = Counter(row.doc_id for row in results["mixing"])
    assert bag(results["mixing"]).keys() <= bag(results["decontamination"]).keys()
    assert copy_counts[120] == max(copy_counts.values()) == 3
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in results[name])
        for name in ("decontamination", "mixing")
    )
    assert abs(words_before - words_after) <= 15_000


def test_token_files_contain_every_mixed_row(results):
    written_rows = sorted(results["token_files"], key=lambda row: row.start)
    assert [row.doc_id for row in written_rows] == sorted(
        row.doc_id for row in results["mixing"]
    )
    assert [row.start for row in written_rows] == list(
        accumulate((row.n_tokens for row in written_rows[:-1]), initial=0)
    )


def test_full_run_matches_staged_run_and_preserves_mix_order(spark, tables, results):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_folders = set(checkpoint_dir.glob("tokens-*"))
    assert bag(corpus_pipeline.run(spark, tables)) == bag(results["token_files"])
    assert spark.conf.get(corpus_pipeline.ARROW_BATCH_SETTING, None) is None

    (folder,) = map(str, set(checkpoint_dir.glob("tokens-*")) - existing_folders)
    order_df = spark.read.parquet(f"{folder}/reading_order").select("start", "position")
    actual_df = token_files.read_token_files(spark, folder).join(order_df, "start")
    clean_df = spark.read.parquet(f"{tables}/decontamination")
    schedule_df = mixing.plan_mix(
        clean_df, mixing.assign_cyclic_weights(clean_df)
    ).schedule
    assert bag(actual_df.select("position", "doc_id")) == bag(
        schedule_df.select("position", "doc_id")
    )


def test_max_languages_is_configurable(spark, tables, configured):
    docs_df = spark.read.parquet(f"{tables}/documents.parquet")
    with configured({"spark.partsdock.maxLanguages": 2}), pytest.raises(
        ValueError, match="maxLanguages"
    ):
        corpus_pipeline.keep_known_languages(spark, docs_df, tables)


def test_empty_tables_produce_empty_report(spark, tables, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        spark.read.parquet(f"{tables}/{name}").limit(0).write.parquet(
            str(tmp_path / name)
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
