"""Exact substring deduplication using super-k-mer partitioning, a technique from genomic k-mer counting.

A window is a fixed number of consecutive words, and its minimiser is the smallest hash of the shorter n-grams it
contains. Identical windows have the same minimiser, and adjacent windows usually share one. Adjacent windows that do
are merged into a super-k-mer, which stores their overlapping words only once.

1. Count minimisers. If one occurs in a single super-k-mer, those windows are unique and skip the bucket shuffle.
2. Pack each remaining super-k-mer into a string, deduplicate map-side, and shuffle it to its minimiser's bucket.
   To avoid skew, super-k-mers with hot minimisers are split into individual windows and spread across all buckets.
3. Sort each bucket's windows by their actual words and mark the first occurrence of each distinct window.
4. Join the marks back to the documents as bitmasks. Every unmarked window is a duplicate.

Hashes are used only to partition windows, never to test their equality, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from partsdock.llm.words import (
    PRESERVE_CASE,
    Words,
    hash_ngrams,
    concat_ranges,
    slice_text_batches,
)
from partsdock.sources.scratch import materialize, scratch_space

WINDOW_WORDS = 20
HOT_MINIMISER_COUNT = 256
HOT_MINIMISERS_PER_PARTITION = 16
MAX_COMBINED_STRINGS = 200_000

# A super-k-mer has at most 16 windows, so super-k-mers starting in the same 48-word range fit in one 64-bit mask.
MAX_WINDOWS = 16
MASK_STRIDE = 64 - MAX_WINDOWS

# Join and sort key for documents. The hash distinguishes texts with duplicate or null IDs and spreads them across tasks.
_DOCUMENT_KEY = ["doc_id", "text_hash"]

_MINIMISERS_SCHEMA = "doc_id long, text_hash long, minimiser long, extent long"
_PACKED_SCHEMA = pa.schema(
    [
        ("minimiser", pa.int64()),
        ("packed", pa.binary()),
        *((name, pa.int64()) for name in (*_DOCUMENT_KEY, "start")),
    ]
)
_CLEANED_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<first_word long, last_word long>>, text string"

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING
    ) AS passage
    FROM words
), judged AS (
    SELECT *, place + 19 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW
    ) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def find_super_kmers(
    words: Words, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start index, window count and minimiser of each run of windows sharing a minimiser position."""
    ngram_size = max(window * 2 // 5, window - MAX_WINDOWS + 1, 1)
    ngram_hashes = hash_ngrams(words.hashes(), ngram_size)
    n_windows = max(len(words) - window + 1, 0)
    minimisers = ngram_hashes[:n_windows].copy()
    minimiser_offsets = np.zeros(n_windows, np.uint8)
    for shift in range(1, window - ngram_size + 1):
        shifted_hashes = ngram_hashes[shift : shift + n_windows]
        np.maximum(
            minimiser_offsets,
            (shifted_hashes < minimisers) * np.uint8(shift),
            out=minimiser_offsets,
        )
        np.minimum(minimisers, shifted_hashes, out=minimisers)

    starts = concat_ranges(words.offsets[:-1], np.maximum(words.counts - window + 1, 0))
    run_offsets = np.flatnonzero(
        np.diff(starts + minimiser_offsets[starts], prepend=-1)
    )
    return (
        starts[run_offsets],
        np.diff(run_offsets, append=len(starts)),
        minimisers[starts[run_offsets]],
    )


def _list_minimisers(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per super-k-mer, encoding its start offset and window count in `extent`."""
    for docs in slice_text_batches(
        batch.filter(batch["doc_id"].is_valid()) for batch in batches
    ):
        words = Words(docs["text"], PRESERVE_CASE)
        starts, n_windows, minimisers = find_super_kmers(words, window)
        doc_indices = words.text_of(starts)
        extents = (starts - words.offsets[doc_indices]) * MAX_WINDOWS + n_windows - 1
        doc_keys = {name: docs[name].take(doc_indices) for name in _DOCUMENT_KEY}
        yield pa.record_batch({**doc_keys, "minimiser": minimisers, "extent": extents})


def _expand_window_masks(words: Words, window_masks: pa.ListArray) -> np.ndarray:
    """Expand each document's (start, mask) pairs into one boolean per word, true where a marked window starts."""
    doc_indices = np.repeat(
        np.arange(len(window_masks)),
        pc.list_value_length(window_masks).fill_null(0).to_numpy(),
    )
    starts, masks = (column.to_numpy() for column in window_masks.flatten().flatten())
    bit_indices = np.flatnonzero(
        np.unpackbits(masks.astype("<i8").view(np.uint8), bitorder="little").view(bool)
    )
    mask_indices = bit_indices >> 6
    positions = (words.offsets[doc_indices] + starts)[mask_indices] + (bit_indices & 63)
    is_marked = np.zeros(len(words), bool)
    is_marked[positions[positions < words.offsets[doc_indices + 1][mask_indices]]] = (
        True
    )
    return is_marked


def _pack_super_kmers(
    batches: Iterable[pa.RecordBatch], window: int, hot: frozenset
) -> Iterator[pa.RecordBatch]:
    """Pack super-k-mers not yet known to be unique and deduplicate them map-side, keeping the earliest occurrence."""
    first_occurrences: dict[bytes, tuple[int, int, int, int]] = {}

    def flush() -> pa.RecordBatch:
        rows = []
        for packed, (doc_id, text_hash, start, minimiser) in first_occurrences.items():
            if minimiser in hot:
                tokens = packed.split(b" ")
                for shift in range(len(tokens) - window + 1):
                    rows.append(
                        (
                            None,
                            b" ".join(tokens[shift : shift + window]),
                            doc_id,
                            text_hash,
                            start + shift,
                        )
                    )
            else:
                rows.append((minimiser, packed, doc_id, text_hash, start))
        first_occurrences.clear()
        return pa.record_batch(list(map(list, zip(*rows))), _PACKED_SCHEMA)

    for docs in slice_text_batches(
        batch.filter(batch["doc_id"].is_valid()) for batch in batches
    ):
        words = Words(docs["text"], PRESERVE_CASE)
        starts, n_windows, minimisers = find_super_kmers(words, window)
        needs_shuffle = ~_expand_window_masks(words, docs["marks"])[starts]
        starts = starts[needs_shuffle]
        n_windows = n_windows[needs_shuffle]
        minimisers = minimisers[needs_shuffle]
        doc_indices = words.text_of(starts)
        doc_keys = (
            docs[name].to_numpy()[doc_indices].tolist() for name in _DOCUMENT_KEY
        )
        occurrences = zip(
            *doc_keys,
            (starts - words.offsets[doc_indices]).tolist(),
            minimisers.tolist(),
        )
        for packed, occurrence in zip(
            words.joined(starts, starts + n_windows + window - 1), occurrences
        ):
            if occurrence < first_occurrences.setdefault(packed, occurrence):
                first_occurrences[packed] = occurrence
        if len(first_occurrences) >= MAX_COMBINED_STRINGS:
            yield flush()
    if first_occurrences:
        yield flush()


def _mark_first_occurrences(table: pa.Table, window: int) -> pa.RecordBatch:
    """Sort the windows of complete buckets and return a bitmask of global first occurrences per packed string."""
    tokens = pc.split_pattern(table["packed"].combine_chunks(), " ")
    token_ids = tokens.flatten().dictionary_encode().indices.to_numpy()
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    n_windows = np.diff(offsets) - window + 1
    row_indices = np.repeat(np.arange(len(table)), n_windows)
    window_starts = concat_ranges(offsets[:-1], n_windows)
    locations = {name: table[name].to_numpy() for name in (*_DOCUMENT_KEY, "start")}
    shifts = window_starts - offsets[row_indices]

    corpus_order = np.lexsort(
        (
            locations["start"][row_indices] + shifts,
            locations["text_hash"][row_indices],
            locations["doc_id"][row_indices],
        )
    )
    windows = np.lib.stride_tricks.sliding_window_view(token_ids, window)[
        window_starts[corpus_order]
    ]
    _, first_indices = np.unique(
        windows.view(f"S{window * token_ids.itemsize}").ravel(), return_index=True
    )
    first_indices = corpus_order[first_indices]

    masks = np.zeros(len(table), np.int64)
    np.add.at(masks, row_indices[first_indices], 1 << shifts[first_indices])
    return pa.record_batch({**locations, "mask": masks}).filter(masks != 0)


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Mark first occurrences in rows sorted by bucket, buffering each batch's last bucket as it may span batches."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        if last_bucket_start or (
            pending_batches and pending_batches[-1]["bucket"][0].as_py() != buckets[-1]
        ):
            yield _mark_first_occurrences(
                pa.Table.from_batches(
                    [*pending_batches, batch.slice(0, last_bucket_start)]
                ),
                window,
            )
            pending_batches = []
        pending_batches.append(batch.slice(last_bucket_start))
    if pending_batches:
        yield _mark_first_occurrences(pa.Table.from_batches(pending_batches), window)


def _remove_duplicate_spans(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for docs in slice_text_batches(batches):
        words = Words(docs["text"], PRESERVE_CASE)
        has_id = docs["doc_id"].is_valid().to_numpy(zero_copy_only=False)
        starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - window + 1, 0) * has_id
        )
        duplicate_starts = starts[~_expand_window_masks(words, docs["marks"])[starts]]
        coverage_deltas = np.zeros(len(words) + 1, np.int32)
        coverage_deltas[duplicate_starts] += 1
        coverage_deltas[duplicate_starts + window] -= 1
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0

        # Split each document into runs of words that are either all kept or all removed.
        bounds = np.union1d(
            np.flatnonzero(is_removed[1:] != is_removed[:-1]) + 1, words.offsets
        )
        run_starts = bounds[:-1]
        run_ends = bounds[1:]
        is_run_removed = is_removed[bounds[:-1]]
        kept_runs = words.joined(run_starts[~is_run_removed], run_ends[~is_run_removed])
        kept_offsets = np.searchsorted(
            run_starts[~is_run_removed], words.offsets
        ).tolist()
        doc_starts = words.offsets[words.text_of(run_starts[is_run_removed])]
        spans = pa.StructArray.from_arrays(
            [
                run_starts[is_run_removed] - doc_starts,
                run_ends[is_run_removed] - doc_starts - 1,
            ],
            ["first_word", "last_word"],
        )
        span_offsets = np.searchsorted(
            run_starts[is_run_removed], words.offsets
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(
                    np.append(0, np.cumsum(is_removed))[words.offsets]
                ),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "text": pa.array(
                    [
                        b" ".join(kept_runs[start:stop])
                        for start, stop in pairwise(kept_offsets)
                    ],
                    pa.string(),
                ),
            }
        )


def deduplicate_substrings(
    docs_df: DataFrame, window: int = WINDOW_WORDS, hot_count: int = HOT_MINIMISER_COUNT
) -> DataFrame:
    """Remove duplicate passages from (doc_id, text) rows, returning (doc_id, n_words, n_removed, removed, text).

    Words are split on ASCII whitespace and compared exactly. A word is removed if it falls in a sequence of `window`
    words that also occurs earlier, in the same document or in one with a smaller ID. Duplicates are detected in the
    original input, not the cleaned output. `removed` holds zero-based, inclusive (first_word, last_word) spans, and
    `text` holds the remaining words joined by single spaces.

    Null and empty texts have no words and produce an empty string; long texts are never truncated. Rows with a null ID
    cannot be ordered, so they are returned but excluded from matching. Duplicate rows each get the result a single copy
    would, and different texts with the same ID are treated as separate documents, ordered by `xxhash64`. Extra columns
    are ignored, and empty input returns no rows.
    """
    text = F.col("text").cast("string")
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text
    )

    minimiser_counts_df = (
        texts_df.mapInArrow(
            partial(_list_minimisers, window=window), _MINIMISERS_SCHEMA
        )
        .groupBy("minimiser")
        .agg(
            F.count("*").alias("uses"),
            *(F.min(name).alias(name) for name in (*_DOCUMENT_KEY, "extent")),
        )
    )
    is_unique = F.col("uses") == 1
    is_hot = F.col("uses") >= max(hot_count, 2)
    start = F.floor(F.col("extent") / MAX_WINDOWS)
    n_windows = F.col("extent") % MAX_WINDOWS + 1
    mask = F.call_function(
        "shiftleft",
        F.pow(2, n_windows).cast("long") - 1,
        (start % MASK_STRIDE).cast("int"),
    )
    # Compute the unique-window masks (rows with a null minimiser) and the hot minimisers in a single pass.
    summary_df = materialize(
        minimiser_counts_df.where(is_unique | is_hot)
        .groupBy(
            *(F.when(is_unique, F.col(name)).alias(name) for name in _DOCUMENT_KEY),
            F.when(is_unique, start - start % MASK_STRIDE).alias("start"),
            F.when(is_hot, F.col("minimiser")).alias("minimiser"),
        )
        .agg(F.bit_or(mask).alias("mask"), F.max("uses").alias("uses"))
    )
    unique_masks_df = summary_df.where(F.col("minimiser").isNull()).select(
        *_DOCUMENT_KEY, "start", "mask"
    )

    # Any minimiser excluded by this limit accounts for less than 1/16 of an average partition's super-k-mers.
    max_hot_minimisers = HOT_MINIMISERS_PER_PARTITION * int(
        docs_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_minimisers_df = (
        summary_df.where(F.col("minimiser").isNotNull())
        .orderBy(F.desc("uses"), "minimiser")
        .limit(max_hot_minimisers)
    )
    hot_minimisers = frozenset(
        row.minimiser for row in hot_minimisers_df.select("minimiser").collect()
    )

    # Both joins with `texts_df` reuse the same shuffle exchange.
    window_masks = F.collect_list(F.struct("start", "mask")).alias("marks")
    first_occurrences_df = (
        texts_df.join(
            unique_masks_df.groupBy(_DOCUMENT_KEY).agg(window_masks),
            _DOCUMENT_KEY,
            "left",
        )
        .mapInArrow(
            partial(_pack_super_kmers, window=window, hot=hot_minimisers),
            from_arrow_schema(_PACKED_SCHEMA),
        )
        .select(
            F.coalesce("minimiser", F.xxhash64("packed")).alias("bucket"),
            "packed",
            *_DOCUMENT_KEY,
            "start",
        )
        .repartition("bucket")
        .groupBy("bucket", "packed")
        .agg(F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("earliest"))
        .select("bucket", "packed", "earliest.*")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_sort_buckets, window=window),
            "doc_id long, text_hash long, start long, mask long",
        )
    )
    return texts_df.join(
        unique_masks_df.unionByName(first_occurrences_df)
        .groupBy(_DOCUMENT_KEY)
        .agg(window_masks),
        _DOCUMENT_KEY,
        "left",
    ).mapInArrow(partial(_remove_duplicate_spans, window=window), _CLEANED_SCHEMA)


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and the SHA-256 of its remaining text."""
    with scratch_space():
        cleaned_df = deduplicate_substrings(
            spark.read.parquet(f"{sf_dir}/documents.parquet")
        )
        digests_df = cleaned_df.select(
            "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
        )
        return materialize(digests_df, keep=True)
