"""Document fingerprints: bottom-k sketches of shingle hashes (Broder, 1997), using only built-in Spark functions.

A text's fingerprint is the sorted list of the k smallest distinct hashes of its five-word shingles. This is a uniform
sample of its shingles that is consistent across texts, so two fingerprints estimate Jaccard similarity and
containment, and the largest hash estimates the distinct shingle count. With fewer than k shingles all results are
exact; beyond that their standard error is at most about 1 / sqrt(k).

Sketches can be merged without the source texts. Merging consecutive parts gives exactly the fingerprint of the full
text, which is also how long texts are sketched in bounded memory. Merging a group of documents gives the fingerprint
of the union of their shingles.

Words are split on ASCII whitespace, with A to Z lowercased. A text of one to four words is a single shingle.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsdock.columns import bind_once

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
PART_CHARS = 1 << 16
PARTS_PER_MERGE = 256

# In Java regexes, \S matches everything except ASCII whitespace.
_WORD_PATTERN = r"\S+"
_MAX_HASH = (1 << 63) - 1
_HEX_DIGITS = 16


def _empty_hashes() -> Column:
    return F.array().cast("array<bigint>")


def _sketch(hashes: Column, head: Column, tail: Column) -> Column:
    return F.struct(hashes.alias("hashes"), head.alias("head"), tail.alias("tail"))


def to_hex(fingerprint: Column) -> Column:
    """Encode a fingerprint as a string with 16 hex digits per hash."""
    return F.array_join(
        F.transform(fingerprint, lambda value: F.lpad(F.hex(value), _HEX_DIGITS, "0")),
        "",
    )


def from_hex(text: Column) -> Column:
    hex_hashes = F.regexp_extract_all(text, F.lit(f".{{{_HEX_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda digits: F.conv(digits, 16, -10).cast("long"))


@dataclass(frozen=True)
class BottomK:
    """Builds, merges and compares fingerprints, which are compatible only if `size` and `shingle_words` match.

    A *sketch* is the intermediate state of a fingerprint: its `hashes`, plus the leading and trailing word hashes
    (`head` and `tail`) needed to build shingles across part boundaries. `part_chars` bounds memory use and does not
    affect results.
    """

    size: int = SKETCH_SIZE
    shingle_words: int = SHINGLE_WORDS
    part_chars: int = PART_CHARS

    def __post_init__(self):
        if self.size < 2 or self.shingle_words < 1 or self.part_chars < 1:
            raise ValueError(
                "A sketch needs at least two hashes, a shingle one word, and a part one character."
            )

    def sketch(self, text: Column) -> Column:
        """Build the sketch of a text, or of a part split at word boundaries. Null is treated as empty."""
        parts = F.regexp_extract_all(
            text, F.lit(f"(?s).{{1,{self.part_chars}}}+(?:{_WORD_PATTERN})?+"), 0
        )
        parts = F.when(F.octet_length(text) > self.part_chars, parts).otherwise(
            F.array(F.coalesce(text, F.lit("")))
        )
        return self.concatenated(F.transform(parts, self._sketch_part))

    def concatenated(self, sketches: Column) -> Column:
        """Merge an array of sketches of consecutive parts into the sketch of the full text."""
        overlap_words = self.shingle_words - 1

        def merge_adjacent(left: Column, right: Column) -> Column:
            boundary_shingles = bind_once(
                F.concat(left["tail"], right["head"]), self._shingles
            )
            return _sketch(
                self._smallest(
                    F.concat(left["hashes"], right["hashes"], boundary_shingles)
                ),
                F.slice(F.concat(left["head"], right["head"]), 1, overlap_words),
                bind_once(F.concat(left["tail"], right["tail"]), self._tail),
            )

        return F.aggregate(
            sketches,
            _sketch(_empty_hashes(), _empty_hashes(), _empty_hashes()),
            merge_adjacent,
        )

    def finished(self, sketch: Column) -> Column:
        """Finalize a sketch into a fingerprint. A text with no words has an empty fingerprint."""

        def finalize(state: Column) -> Column:
            is_short = (F.size(state["hashes"]) == 0) & (F.size(state["head"]) > 0)
            return F.when(is_short, F.array(F.xxhash64(state["head"]))).otherwise(
                state["hashes"]
            )

        return bind_once(sketch, finalize)

    def fingerprint(self, text: Column) -> Column:
        return self.finished(self.sketch(text))

    def union(self, *fingerprints: Column) -> Column:
        """Return the fingerprint of the union of several texts' shingles."""
        return self._smallest(F.concat(*fingerprints))

    def distinct_shingles(self, fingerprint: Column) -> Column:
        """Estimate cardinality as (k - 1) / normalized k-th hash, which is unbiased (Beyer et al., 2007)."""
        fraction = (
            self._limit(fingerprint).cast("decimal(20,0)") + _MAX_HASH + 2
        ).cast("double") / 2.0**64
        return F.when(F.size(fingerprint) < self.size, F.size(fingerprint)).otherwise(
            (self.size - 1) / fraction
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingles. Two texts with no words have similarity 1.0."""
        sampled = self._sampled(F.array_union(left, right), left, right)
        shared = F.size(F.array_intersect(left, right))
        return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(
            shared / sampled
        )

    def containment(self, inner: Column, outer: Column) -> Column:
        """Estimate the fraction of `inner`'s shingles that also occur in `outer`. An empty `inner` gives 1.0.

        If the outer text is much larger, its sample may be too sparse to test any of the inner text's shingles for
        membership. The result is then null.
        """
        shared = F.size(F.array_intersect(inner, outer))
        return F.when(F.size(inner) == 0, 1.0).otherwise(
            F.try_divide(shared, self._sampled(inner, inner, outer))
        )

    def _limit(self, fingerprint: Column) -> Column:
        """Return the hash threshold up to which a fingerprint includes every shingle of its text."""
        return F.coalesce(F.get(fingerprint, self.size - 1), F.lit(_MAX_HASH))

    def _sampled(self, hashes: Column, left: Column, right: Column) -> Column:
        """Count the `hashes` within both fingerprints' thresholds. This range covers their entire intersection."""
        threshold = F.least(self._limit(left), self._limit(right))
        return bind_once(
            threshold,
            lambda cutoff: F.size(F.filter(hashes, lambda value: value <= cutoff)),
        )

    def _smallest(self, hashes: Column) -> Column:
        return F.slice(F.sort_array(F.array_distinct(hashes)), 1, self.size)

    def _smallest_of_many(self, hashes: Column) -> Column:
        """Compute `_smallest` with a prefilter to reduce sorting.

        Hashes are uniform, so their count gives a likely upper bound on the k smallest, with a margin of five standard
        deviations. Falls back to a full sort if duplicate shingles leave fewer than k distinct hashes within the bound.
        """
        expected = self.size + 5 * math.sqrt(self.size)
        bound = ((expected / F.size(hashes) - 0.5) * 2.0**64).try_cast("long")
        candidates = bind_once(
            bound,
            lambda cutoff: self._smallest(
                F.filter(hashes, lambda value: value <= cutoff)
            ),
        )
        bottom_k_or_null = bind_once(
            candidates, lambda values: F.when(F.size(values) == self.size, values)
        )
        return F.coalesce(
            F.when(F.size(hashes) > expected, bottom_k_or_null), self._smallest(hashes)
        )

    def _shingles(self, words: Column) -> Column:
        def hash_at(first_word: Column, index: Column) -> Column:
            return F.xxhash64(
                first_word,
                *(
                    F.get(words, index + offset)
                    for offset in range(1, self.shingle_words)
                ),
            )

        return F.transform(
            F.slice(
                words, 1, F.greatest(F.size(words) - self.shingle_words + 1, F.lit(0))
            ),
            hash_at,
        )

    def _tail(self, words: Column) -> Column:
        overlap_words = self.shingle_words - 1
        return F.slice(
            words,
            F.greatest(F.size(words) - overlap_words + 1, F.lit(1)),
            overlap_words,
        )

    def _sketch_part(self, part: Column) -> Column:
        def sketch_words(words: Column) -> Column:
            head = F.slice(words, 1, self.shingle_words - 1)
            return _sketch(
                bind_once(self._shingles(words), self._smallest_of_many),
                head,
                self._tail(words),
            )

        lower_case = F.translate(part, string.ascii_uppercase, string.ascii_lowercase)
        words = F.regexp_extract_all(lower_case, F.lit(_WORD_PATTERN), 0)
        return bind_once(
            F.transform(words, lambda word: F.xxhash64(word)), sketch_words
        )


def fingerprint_texts(docs: DataFrame, sketcher: BottomK = BottomK()) -> DataFrame:
    """Add the `fingerprint` and estimated `distinct_shingles` of each `text`, without a shuffle.

    Existing columns with those names are replaced and all others pass through. Null and empty texts have an empty
    fingerprint and zero shingles; long texts are never truncated. Identical texts have identical fingerprints,
    duplicate rows are preserved, and empty input returns no rows.
    """
    fingerprinted = docs.withColumn(
        "fingerprint", sketcher.fingerprint(F.col("text").cast("string"))
    )
    return fingerprinted.withColumn(
        "distinct_shingles", sketcher.distinct_shingles(F.col("fingerprint"))
    )


def fingerprint_parts(
    parts: DataFrame, sketcher: BottomK = BottomK(), fan: int = PARTS_PER_MERGE
) -> DataFrame:
    """Compute one `fingerprint` per `doc_id` from document parts (doc_id, part_no, text), such as pages.

    Parts are ordered by `part_no` and treated as whitespace-separated. Each is sketched before the shuffle, then merged
    by tree aggregation with a fan-in of `fan`, so no task collects a full document. Part numbers may have gaps, and
    null counts as 0. Parts with the same number are deduplicated deterministically. Null texts are treated as empty,
    null is a valid id, other columns are ignored, and empty input returns no rows.
    """
    if fan < 2:
        raise ValueError("A merge takes at least two parts.")
    part_no = F.coalesce(F.col("part_no").cast("long"), F.lit(0))
    min_part_no, max_part_no = parts.agg(F.min(part_no), F.max(part_no)).first()
    # Use a decimal because the difference between two part numbers can overflow a long.
    offset = (part_no.cast("decimal(20,0)") - (min_part_no or 0)).alias("place")
    sketches = parts.select(
        "doc_id", offset, sketcher.sketch(F.col("text").cast("string")).alias("sketch")
    )
    sketches = sketches.groupBy("doc_id", "place").agg(F.min("sketch").alias("sketch"))
    max_offset = (max_part_no or 0) - (min_part_no or 0)
    while max_offset:
        sorted_sketches = F.sort_array(F.collect_list(F.struct("place", "sketch")))[
            "sketch"
        ]
        merge_key = F.call_function("div", F.col("place"), F.lit(fan)).alias("place")
        sketches = sketches.groupBy("doc_id", merge_key).agg(
            sketcher.concatenated(sorted_sketches).alias("sketch")
        )
        max_offset //= fan
    return sketches.select(
        "doc_id", sketcher.finished(F.col("sketch")).alias("fingerprint")
    )


def merge_fingerprints(
    df: DataFrame, keys: Sequence[str], sketcher: BottomK = BottomK()
) -> DataFrame:
    """Group by `keys` and return each group's merged `fingerprint` and estimated `distinct_shingles`.

    Each group is first salted across tasks, keeping the k smallest hashes per bucket, so groups can be of any size.
    Null is a valid key, null fingerprints are treated as empty, and duplicate rows have no effect. Other columns are
    ignored, and empty input returns no rows.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashes = df.select(
        F.struct(*keys).alias("group"), F.explode_outer("fingerprint").alias("hash")
    ).distinct()
    for partition_cols in (["group", F.pmod("hash", F.lit(n_partitions))], ["group"]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(F.asc_nulls_last("hash"))
        )
        hashes = hashes.withColumn("place", rank).filter(
            F.col("place") <= sketcher.size
        )
    merged = hashes.groupBy("group").agg(
        F.sort_array(F.collect_list("hash")).alias("fingerprint")
    )
    estimate = sketcher.distinct_shingles(F.col("fingerprint"))
    return merged.select("group.*", "fingerprint", estimate.alias("distinct_shingles"))


def compare_fingerprints(
    df: DataFrame, names: Sequence[str], sketcher: BottomK = BottomK()
) -> DataFrame:
    """Compare `fingerprint` with NAME_fingerprint, such as a previously stored one, for each NAME in `names`.

    Adds near_NAME (Jaccard similarity) and within_NAME (containment of the row's text in the other text). The source
    texts are not needed. Both metrics are null if either fingerprint is null. Existing columns with those names are
    replaced, and all rows and other columns pass through.
    """
    fingerprint, metrics = F.col("fingerprint"), {}
    for name in names:
        other = F.col(f"{name}_fingerprint")
        both_not_null = fingerprint.isNotNull() & other.isNotNull()
        metrics[f"near_{name}"] = F.when(
            both_not_null, sketcher.resemblance(fingerprint, other)
        )
        metrics[f"within_{name}"] = F.when(
            both_not_null, sketcher.containment(fingerprint, other)
        )
    return df.withColumns(metrics)


def compare_texts(
    docs: DataFrame, names: Sequence[str], sketcher: BottomK = BottomK()
) -> DataFrame:
    """Run `fingerprint_texts` and compare `text` with NAME_text, such as a revision, for each NAME in `names`.

    Adds NAME_fingerprint and the columns from `compare_fingerprints`. Like `text`, the other texts may be null, empty
    or arbitrarily long.
    """
    new_cols = {
        f"{name}_fingerprint": sketcher.fingerprint(
            F.col(f"{name}_text").cast("string")
        )
        for name in names
    }
    return compare_fingerprints(
        fingerprint_texts(docs, sketcher).withColumns(new_cols), names, sketcher
    )
