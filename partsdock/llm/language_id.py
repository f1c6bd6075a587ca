"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams of a text or a language in descending order of frequency. The out-of-place
distance between a text and a language is the sum of the rank differences of the text's n-grams, with the maximum
penalty for an n-gram missing from the language profile. The language with the smallest distance is predicted.

N-grams are one to three characters of a lower-cased word padded with a space on either side. Training counts them
over all labelled texts with map-side aggregation; prediction is a projection and needs no shuffle.
"""

import unicodedata
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsdock.llm.words import concat_ranges, slice_text_batches

UNDETERMINED = "und"
PROFILE_NGRAMS = 400
MAX_LANGUAGES_SETTING = "spark.partsdock.maxLanguages"
MAX_LANGUAGES = 1000
MIN_SCORE = 0.1
CHUNK_CHARS = 1 << 18

# An n-gram is packed into one integer, with 21 bits per code point.
_CODE_POINT_BITS = 21
_SPACE = ord(" ")

Profiles = Mapping[str, Sequence[str]]


def _fold(code_point: int) -> int:
    char = chr(code_point)
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _SPACE


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(char) << (_CODE_POINT_BITS * i) for i, char in enumerate(reversed(ngram))
    )


def _decode_ngram(key: int) -> str:
    code_points = (
        key >> (_CODE_POINT_BITS * i) & ((1 << _CODE_POINT_BITS) - 1) for i in (2, 1, 0)
    )
    return "".join(chr(code_point) for code_point in code_points if code_point)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams as sorted integer keys, and their counts. Long texts are processed in chunks."""
    padded, partials = f" {text}  ", []
    for start in range(0, len(text) + 1, CHUNK_CHARS):
        code_points = np.frombuffer(
            padded[start : start + CHUNK_CHARS + 2].encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        fold_table = np.bincount(code_points)
        present = np.flatnonzero(fold_table)
        fold_table[present] = [_fold(code_point) for code_point in present.tolist()]
        chars = fold_table[code_points]
        first = chars[:-2]
        second = chars[1:-1]
        third = chars[2:]
        in_word = chars != _SPACE
        bigrams = (first << _CODE_POINT_BITS) | second
        trigrams = (bigrams << _CODE_POINT_BITS) | third
        keys = np.concatenate(
            [
                first[in_word[:-2]],
                bigrams[in_word[:-2] | in_word[1:-1]],
                trigrams[in_word[1:-1]],
            ]
        )
        partials.append(np.unique(keys, return_counts=True))
    if len(partials) == 1:
        return partials[0]
    keys, inverse = np.unique(
        np.concatenate([keys for keys, _ in partials]), return_inverse=True
    )
    return keys, np.bincount(
        inverse, np.concatenate([counts for _, counts in partials])
    ).astype(np.int64)


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]):
            for docs in slice_text_batches(
                [batch.filter(pc.equal(batch["lang"], language))], 4 << 20
            ):
                keys, counts = count_ngrams(" ".join(docs["text"].to_pylist()))
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(keys)),
                        "gram": keys,
                        "uses": counts,
                    }
                )


def learn_profiles(
    docs: DataFrame, size: int = PROFILE_NGRAMS, max_languages: int | None = None
) -> Profiles:
    """Return the `size` most frequent n-grams of each language, counted over all of `docs` (text, lang).

    Frequency ties are broken by length, then by code point. Rows with a null text or language are ignored, and a
    language whose texts have no letters gets no profile. Rows are not deduplicated. The profiles are shipped to every
    task, so more than `max_languages` labels raises a ValueError. The limit defaults to the setting
    `spark.partsdock.maxLanguages`, or 1,000.
    """
    max_languages = max_languages or int(
        docs.sparkSession.conf.get(MAX_LANGUAGES_SETTING, str(MAX_LANGUAGES))
    )
    labelled = docs.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).dropna()
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("uses"), "gram")
    top_ngrams = (
        labelled.mapInArrow(_count_by_language, "lang string, gram long, uses long")
        .groupBy("lang", "gram")
        .agg(F.sum("uses").alias("uses"))
        .withColumn("rank", F.row_number().over(frequency_window))
        .where(F.col("rank") <= size)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"].alias(
                "grams"
            )
        )
    )
    rows = top_ngrams.orderBy("lang").limit(max_languages + 1).collect()
    if len(rows) > max_languages:
        raise ValueError(
            f"The column lang has more than {max_languages} labels; if so, raise {MAX_LANGUAGES_SETTING}."
        )
    return {row.lang: [_decode_ngram(key) for key in row.grams] for row in rows}


def detect_language(text: Column, profiles: Profiles) -> Column:
    """Return a struct of the nearest language, `lang`, and a `score` from 0 (no known n-grams) to 1 (all ranks match).

    A text's profile is computed over the full text and capped at the length of the longest of `profiles`. Ties go to
    the first language in code point order. Null texts and texts without letters get `und` with score 0, as do all
    texts if `profiles` is empty.
    """
    languages = sorted(profiles)
    size = max(map(len, profiles.values()), default=0)
    entries = [
        (_encode_ngram(ngram), lang_id, rank)
        for lang_id, language in enumerate(languages)
        for rank, ngram in enumerate(profiles[language])
    ]
    profile_keys, profile_lang_ids, profile_ranks = (
        np.array(sorted(entries), np.int64).reshape(-1, 3).T.copy()
    )

    def classify(value: str | None) -> tuple[str, float]:
        if not size or not isinstance(value, str) or not any(map(str.isalpha, value)):
            return UNDETERMINED, 0.0
        keys, counts = count_ngrams(value)
        top_keys = keys[np.argsort(-counts, kind="stable")[:size]]
        low = np.searchsorted(profile_keys, top_keys)
        high = np.searchsorted(profile_keys, top_keys, "right")
        hits = concat_ranges(low, high - low)
        doc_ranks = np.repeat(np.arange(len(top_keys)), high - low)
        similarity = np.bincount(
            profile_lang_ids[hits],
            size - np.abs(profile_ranks[hits] - doc_ranks),
            len(languages),
        )
        distances = len(top_keys) * size - similarity
        return languages[distances.argmin()], 1 - distances.min() / (
            len(top_keys) * size
        )

    @F.pandas_udf("lang string, score double")
    def predict_language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(classify, texts), columns=["lang", "score"])

    return predict_language(text.cast("string"))


def filter_by_language_score(
    docs: DataFrame, profiles: Profiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter `docs` to the rows whose text is in one of the profiled languages, preserving all columns.

    Texts that are null, empty, have no letters or score below `min_score` are dropped. Each row is scored
    independently. Scores are meaningless if `profiles` is empty, so in that case every text with a letter is kept.
    """
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    prediction = detect_language(F.col("text"), profiles)
    return docs.where(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def is_holdout(doc_id: Column) -> Column:
    """Return whether an id hashes into the holdout set, the third of ids excluded from training. False for null ids."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % 3).eqNullSafe(1)


def identify_document_languages(
    spark: SparkSession, sf_dir: str, max_languages: int | None = None
) -> DataFrame:
    """Train profiles on two thirds of the documents, then predict every document's language from its text alone."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = is_holdout(F.col("doc_id"))
    profiles = learn_profiles(documents.where(~held_out), max_languages=max_languages)
    predicted = documents.withColumn("found", detect_language(F.col("text"), profiles))
    return predicted.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
    )
