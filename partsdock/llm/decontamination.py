"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

A benchmark item of m words may differ from a passage by up to k word edits. If the item is split into k + 1 pieces, at
least one must appear in the passage unchanged. Tasks look up the n-grams at every text position in an index of piece
hashes, then verify the few candidate spans around the hits with Myers' bit-parallel edit distance (1999).

Document text is never shuffled. The benchmark is broadcast in bounded-size blocks, with one document scan per block.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from partsdock.llm.ordering import add_prefix_sums
from partsdock.llm.words import (
    LOWER_CASE_ALPHANUMERIC,
    Words,
    hash_ngrams,
    concat_ranges,
    slice_text_batches,
)
from partsdock.sources.scratch import (
    prepare_for_content_join,
    materialize,
    scratch_space,
)

ERROR_PERCENT = 20
BLOCK_BYTES = 16 << 20
PREFILTER_MASK = (1 << 22) - 1

# Punctuation and whitespace in the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Scripts that are written without spaces.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_LEAKS_SCHEMA = pa.schema(
    (name, pa.int64())
    for name in (
        "doc_id",
        "text_hash",
        "item_id",
        "item_words",
        "distance",
        "first_word",
        "last_word",
    )
)


class _BenchmarkIndex(NamedTuple):
    """Search index for one block of benchmark items.

    `pieces` maps each piece length to three rows sorted by hash: hashes, item indices and word offsets within items.
    """

    item_ids: list[int | None]
    offsets: np.ndarray
    words: np.ndarray
    budgets: np.ndarray
    pieces: dict[int, np.ndarray]


def _normalize_and_tokenize(texts: pa.Array) -> Words:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    return Words(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPTS, r" \0 "),
        LOWER_CASE_ALPHANUMERIC,
    )


def _index_items(items: pa.Table, error_percent: int) -> _BenchmarkIndex:
    words = _normalize_and_tokenize(items["text"].combine_chunks())
    hashes = words.hashes()
    edit_budgets = words.counts * error_percent // 100

    locations_by_length = defaultdict(list)
    for item_idx, (n_words, max_edits) in enumerate(
        zip(words.counts.tolist(), edit_budgets.tolist())
    ):
        for start, stop in pairwise(
            n_words * i // (max_edits + 1) for i in range(max_edits + 2)
        ):
            if stop > start:
                locations_by_length[stop - start].append((item_idx, start))

    pieces = {}
    for length, locations in locations_by_length.items():
        item_idx, offset = np.array(locations).T
        table = np.stack(
            [
                hash_ngrams(hashes, length)[words.offsets[item_idx] + offset],
                item_idx,
                offset,
            ]
        )
        pieces[length] = np.ascontiguousarray(table[:, np.argsort(table[0])])
    return _BenchmarkIndex(
        items["item_id"].to_pylist(), words.offsets, hashes, edit_budgets, pieces
    )


def myers_search(pattern: Sequence[int], text: Sequence[int]) -> tuple[int, int]:
    """Return the minimum edit distance between `pattern` and any span of `text`, and the end of the first such span.

    The current column of the distance matrix is stored as two bit vectors: its positive and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)

    v_pos = full_mask
    v_neg = 0
    distance = len(pattern)
    best_distance, best_end = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance += bool(h_pos & high_bit) - bool(h_neg & high_bit)
        h_pos, h_neg = h_pos << 1, h_neg << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & full_mask
        v_neg = h_pos & diag_zero & full_mask
        if distance < best_distance:
            best_distance, best_end = distance, end
    return best_distance, best_end


def _find_candidate_spans(
    words: Words, hashes: np.ndarray, index: _BenchmarkIndex, prefilter: np.ndarray
) -> list[list[int]]:
    """Return candidate spans (text_idx, item_idx, start, stop) around piece hash hits, merging overlapping spans."""
    hits = [np.empty((0, 4), np.int64)]
    for length, (piece_hashes, piece_items, piece_offsets) in index.pieces.items():
        ngram_hashes = hash_ngrams(hashes, length)
        positions = np.flatnonzero(prefilter[ngram_hashes & PREFILTER_MASK])
        lower, upper = (
            np.searchsorted(piece_hashes, ngram_hashes[positions], side)
            for side in ("left", "right")
        )
        piece_idx, positions = concat_ranges(lower, upper - lower), np.repeat(
            positions, upper - lower
        )
        text_idx = words.text_of(positions)
        item_idx = piece_items[piece_idx]
        start = positions - piece_offsets[piece_idx]
        stop = start + index.offsets[item_idx + 1] - index.offsets[item_idx]
        start = np.maximum(start - index.budgets[item_idx], words.offsets[text_idx])
        stop = np.minimum(stop + index.budgets[item_idx], words.offsets[text_idx + 1])
        hits.append(np.column_stack([text_idx, item_idx, start, stop]))

    spans: list[list[int]] = []
    for hit in np.unique(np.concatenate(hits), axis=0).tolist():
        if spans and spans[-1][:2] == hit[:2] and hit[2] < spans[-1][3]:
            spans[-1][3] = max(spans[-1][3], hit[3])
        else:
            spans.append(hit)
    return spans


def _search_batches(
    batches: Iterable[pa.RecordBatch], shared_index: Broadcast
) -> Iterator[pa.RecordBatch]:
    index = _BenchmarkIndex(*shared_index.value)
    prefilter = np.zeros(PREFILTER_MASK + 1, bool)
    for piece_hashes, _, _ in index.pieces.values():
        prefilter[piece_hashes & PREFILTER_MASK] = True

    for docs in slice_text_batches(batches):
        words = _normalize_and_tokenize(docs["text"])
        hashes, best_matches = words.hashes(), {}
        for text_idx, item_idx, start, stop in _find_candidate_spans(
            words, hashes, index, prefilter
        ):
            max_edits = (
                best_matches[text_idx, item_idx]["distance"] - 1
                if (text_idx, item_idx) in best_matches
                else index.budgets[item_idx]
            )
            if max_edits < 0:
                continue
            pattern = index.words[
                index.offsets[item_idx] : index.offsets[item_idx + 1]
            ].tolist()
            span = hashes[start:stop].tolist()
            distance, end = myers_search(pattern, span)
            if distance <= max_edits:
                _, match_length = myers_search(
                    pattern[::-1], span[:end][::-1][: len(pattern) + distance]
                )
                end += start - int(words.offsets[text_idx])
                best_matches[text_idx, item_idx] = {
                    "doc_id": docs["doc_id"][text_idx].as_py(),
                    "text_hash": docs["text_hash"][text_idx].as_py(),
                    "item_id": index.item_ids[item_idx],
                    "item_words": len(pattern),
                    "distance": distance,
                    "first_word": end - match_length,
                    "last_word": end - 1,
                }
        yield pa.RecordBatch.from_pylist(list(best_matches.values()), _LEAKS_SCHEMA)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row for each document (doc_id, text) and each `benchmark` item (item_id, text) it contains.

    Words are case-insensitive runs of letters and digits; in scripts without spaces, each character is a word. An item
    of any length matches if its word-level edit distance (insertions, deletions and substitutions) to some passage is
    at most `error_percent` percent of `item_words`, rounded down. A one-word item therefore matches wherever that word
    occurs, so filter out items too short to be meaningful. Each row gives the minimum `distance` and the zero-based
    `first_word` and `last_word` of that passage. Ties are broken by earliest end, then shortest length. `text_hash`
    distinguishes documents that share an id.

    Null or empty texts and items never match, and long texts are not truncated. Null ids are passed through. Duplicate
    documents produce duplicate rows, while benchmark items are deduplicated. Other columns are ignored, and either
    input may be empty.
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be from 0 to 99.")
    text = F.col("text").cast("string")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64(text).alias("text_hash"), text
    )
    items = (
        benchmark.select(F.col("item_id").cast("long"), text)
        .where(text.isNotNull())
        .distinct()
    )

    with scratch_space():
        items_with_offsets = add_prefix_sums(
            items, ["item_id", "text"], bytes_before=F.octet_length("text") + 16
        )
        items = materialize(
            items_with_offsets.withColumn(
                "block", F.floor(F.col("bytes_before") / block_bytes)
            )
        )
        leaks = []
        for block_id in range((items.agg(F.max("block")).first()[0] or 0) + 1):
            index = _index_items(
                items.where(F.col("block") == block_id).toArrow(), error_percent
            )
            broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))
            block_leaks = texts.mapInArrow(
                partial(_search_batches, shared_index=broadcast_index),
                from_arrow_schema(_LEAKS_SCHEMA),
            )
            leaks.append(materialize(block_leaks, keep=True))
            broadcast_index.destroy()
    return reduce(DataFrame.unionByName, leaks)


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Remove the rows of `docs` flagged by `find_leaks`, preserving all columns."""
    leak_keys = prepare_for_content_join(leaks.select("doc_id", "text_hash").distinct())
    same_text = F.xxhash64(docs["text"].cast("string")) == leak_keys["text_hash"]
    return docs.join(
        leak_keys,
        docs["doc_id"].eqNullSafe(leak_keys["doc_id"]) & same_text,
        "left_anti",
    )


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate benchmark items that appear in documents with at most 20% of their words edited."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_leaks(documents, benchmark).drop("text_hash")
