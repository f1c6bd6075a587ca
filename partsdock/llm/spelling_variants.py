"""Group spelling variants using neighbourhood generation over a reduced alphabet (Boytsov, 2011).

Letters are hashed to a small set of symbols. Words at edit distance 1 map to reduced words at edit distance 0 or 1,
and the small alphabet makes it feasible to generate each reduced word's full neighbourhood. The neighbourhoods are
joined with the reduced vocabulary, and each candidate match is verified against the original words.

The hash is fitted to the vocabulary: it separates the most frequent letters and balances the load across symbols. If
too many words still share a reduced word, the alphabet size is doubled, up to 128 symbols or one symbol per letter.
For vocabularies with at most 128 distinct letters, the candidate count therefore grows linearly, regardless of density.

Each reduced word is identified by a polynomial hash, its `key`. Neighbour keys are derived from it in constant time,
so the cost per word is linear in its length. Key collisions only add candidates. Words sharing a reduced word are
stored in blocks of bounded size, and each pair of blocks is aggregated to one row per word instead of per word pair.
"""

import heapq
import string
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsdock.llm.words import concat_ranges
from partsdock.sources.scratch import (
    prepare_for_content_join,
    materialize,
    scratch_space,
)

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LENGTH = 5
MIN_COUNT = 3
FORM_RATIO = 2

# More symbols mean larger neighbourhoods but fewer false positives. Use the first size at which the average word shares
# its reduced word with at most MAX_CROWDING words (including itself), falling back to the last size.
ALPHABET_SIZES = (8, 16, 32, 64, 128)
MAX_CROWDING = 4

BLOCK_LETTERS = 2048
LETTERS_AT_A_TIME = 1 << 20
SIEVE_BITS_PER_KEY = 32
MAX_SIEVE_BITS = 28

# An odd base is invertible modulo 2**64. Multiplying by the inverse shifts the symbols after a deletion left by one.
_BASE = 0x9E3779B97F4A7C15
_FORWARD = np.uint64(pow(_BASE, -1, 1 << 64))
_BACK = np.uint64(_BASE)


def extract_words(text: Column) -> Column:
    """Extract maximal runs of Latin-1 letters, lowercasing only A-Z. Return null for null text."""
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(LETTERS),
        0,
    )


def count_words(
    occurrences_df: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Build a vocabulary (word, n) from one row per `word` occurrence, filtering out short and rare words."""
    counts_df = (
        occurrences_df.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    return counts_df.filter(F.col("n") >= min_count)


def _split_by_cost(costs: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into consecutive index ranges, each costing at most `limit` plus the cost of one item."""
    split_points = np.flatnonzero(np.diff((np.cumsum(costs) - costs) // limit)) + 1
    return pairwise([0, *split_points.tolist(), len(costs)] if len(costs) else [])


class _WordCodePoints:
    """Non-empty words stored as a flat array of code points, with start offsets and lengths."""

    def __init__(self, words: pa.Array):
        self.codes = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.uint32
        )
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths


class _Alphabet(NamedTuple):
    """Lookup table mapping code points to symbols 1 to `size`. The Unicode range limits it to 1.1 MB."""

    size: int
    symbols: np.ndarray

    @classmethod
    def fitted(cls, letter_counts: Sequence[tuple[int, int]], size: int) -> "_Alphabet":
        """Greedily assign each (code point, count) pair to the least-loaded symbol, most frequent first."""
        size = min(size, len(letter_counts))
        load_heap = [(0, symbol) for symbol in range(1, size + 1)]
        symbols = np.zeros(
            max((code for code, _ in letter_counts), default=0) + 1, np.uint8
        )
        for code, count in sorted(letter_counts, key=lambda item: (-item[1], item[0])):
            load, symbol = load_heap[0]
            symbols[code] = symbol
            heapq.heapreplace(load_heap, (load + count, symbol))
        return cls(size, symbols)


class _ReducedWords:
    """Words encoded in a reduced alphabet, each keyed by the polynomial hash of its symbols."""

    def __init__(self, words: _WordCodePoints, alphabet: _Alphabet):
        self.words, self.n_symbols = words, alphabet.size
        self.symbols = alphabet.symbols[words.codes].astype(np.uint64)
        self.owners = np.repeat(np.arange(len(words.lengths)), words.lengths)
        self.places = np.arange(len(self.owners)) - words.starts[self.owners]
        self.powers = np.cumprod(np.full(words.lengths.max() + 1, _BACK))
        self.terms = self.symbols * self.powers[self.places]
        self.keys = np.add.reduceat(self.terms, words.starts)

    def neighbourhoods(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word index, key) batches for each word and its single deletions, substitutions and insertions."""
        all_word_indices = np.arange(len(self.keys))
        word_indices = self.owners
        weights = self.powers[self.places]
        prefix_sums = np.cumsum(self.terms) - self.terms
        prefix_hashes = prefix_sums - prefix_sums[self.words.starts][word_indices]
        suffix_hashes = self.keys[word_indices] - prefix_hashes

        yield word_indices, prefix_hashes + (suffix_hashes - self.terms) * _FORWARD
        substitution_base = prefix_hashes + suffix_hashes - self.terms
        insertion_base = prefix_hashes + suffix_hashes * _BACK
        for symbol in np.arange(1, self.n_symbols + 1, dtype=np.uint64):
            differs = self.symbols != symbol
            yield word_indices[differs], (substitution_base + symbol * weights)[differs]
            # Skip duplicates: inserting before or after an identical symbol produces the same word.
            yield word_indices[differs], (insertion_base + symbol * weights)[differs]
            yield all_word_indices, self.keys + symbol * self.powers[self.words.lengths]
        yield all_word_indices, self.keys


def _slice_word_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in _split_by_cost(
            pc.binary_length(batch["word"]).to_numpy().astype(np.int64), target_bytes
        ):
            yield batch.slice(start, stop - start)


def _count_letters(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slice_word_batches(batches, LETTERS_AT_A_TIME):
        counts = np.bincount(_WordCodePoints(batch["word"]).codes)
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], ["code", "n"]
        )


def _reduce_words(
    batches: Iterable[pa.RecordBatch], alphabet: _Alphabet
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_word_batches(batches, LETTERS_AT_A_TIME):
        reduced = _ReducedWords(_WordCodePoints(batch["word"]), alphabet)
        offsets = np.append(reduced.words.starts, len(reduced.symbols)).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(reduced.symbols.astype(np.uint8)),
        ]
        reduced_batch = batch.append_column(
            "reduced", pa.Array.from_buffers(pa.binary(), len(batch), buffers)
        )
        yield reduced_batch.append_column("key", pa.array(reduced.keys.view(np.int64)))


def _generate_neighbour_keys(
    batches: Iterable[pa.RecordBatch], alphabet: _Alphabet, shared_sieve: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct neighbour keys that pass the bitmap filter, given one representative `word` per `block_id`."""
    bitmap = shared_sieve.value
    shift = np.uint64(65 - (len(bitmap) * 64).bit_length())
    for batch in _slice_word_batches(
        batches, LETTERS_AT_A_TIME // (2 * alphabet.size + 1)
    ):
        candidates = []
        for word_indices, keys in _ReducedWords(
            _WordCodePoints(batch["word"]), alphabet
        ).neighbourhoods():
            bit_indices = keys >> shift
            match_indices = np.flatnonzero(
                bitmap[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            block_ids = batch["block_id"].take(word_indices[match_indices])
            candidates.append(
                pa.table(
                    {"block_id": block_ids, "key": keys[match_indices].view(np.int64)}
                )
            )
        yield from pa.concat_tables(candidates).group_by(
            ["block_id", "key"], use_threads=False
        ).aggregate([]).to_batches()


def _is_one_edit_apart(
    words: _WordCodePoints, indices: np.ndarray, others: np.ndarray
) -> np.ndarray:
    """Return a mask of the word pairs, given by index, whose Levenshtein distance in code points is exactly 1."""
    length_diff = words.lengths[indices] - words.lengths[others]
    shorter = np.where(length_diff > 0, others, indices)
    longer = np.where(length_diff > 0, indices, others)
    lengths = words.lengths[shorter]
    pair_offsets = np.cumsum(lengths) - lengths
    shorter_positions = concat_ranges(words.starts[shorter], lengths)
    longer_positions = shorter_positions + np.repeat(
        words.starts[longer] - words.starts[shorter], lengths
    )

    # For a single insertion, the prefixes match directly and the suffixes match when shifted by one.
    differs = words.codes[shorter_positions] != words.codes[longer_positions]
    differs_shifted = words.codes[shorter_positions] != words.codes.take(
        longer_positions + 1, mode="clip"
    )
    first_mismatch = np.minimum.reduceat(
        np.where(differs, shorter_positions, len(words.codes)), pair_offsets
    )
    is_insertion = (
        np.maximum.reduceat(
            np.where(differs_shifted, shorter_positions, -1), pair_offsets
        )
        < first_mismatch
    )
    is_substitution = np.add.reduceat(differs, pair_offsets, dtype=np.int64) == 1
    return np.where(
        length_diff == 0, is_substitution, is_insertion & (np.abs(length_diff) == 1)
    )


def _verify_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match `words` to `others` at edit distance 1, yielding each matched word's match count and first (best) match."""
    for batch in filter(len, batches):
        left_sizes, right_sizes = (
            pc.list_value_length(batch[side]).to_numpy().astype(np.int64)
            for side in ("words", "others")
        )
        all_words = pa.concat_arrays(
            [batch["words"].flatten(), batch["others"].flatten()]
        )
        counts = batch["counts"].flatten()
        code_points = _WordCodePoints(all_words)
        n_candidates = np.repeat(right_sizes, left_sizes)
        candidate_starts = (
            np.repeat(np.cumsum(right_sizes) - right_sizes, left_sizes)
            + left_sizes.sum()
        )

        for start, stop in _split_by_cost(
            n_candidates * code_points.lengths[: left_sizes.sum()], LETTERS_AT_A_TIME
        ):
            left_indices = np.repeat(np.arange(start, stop), n_candidates[start:stop])
            right_indices = concat_ranges(
                candidate_starts[start:stop], n_candidates[start:stop]
            )
            is_match = _is_one_edit_apart(code_points, left_indices, right_indices)
            matched_indices, first_matches, n_matches = np.unique(
                left_indices[is_match], return_index=True, return_counts=True
            )
            best_indices = right_indices[is_match][first_matches]
            columns = (
                all_words.take(matched_indices),
                n_matches,
                all_words.take(best_indices),
                counts.take(best_indices - left_sizes.sum()),
            )
            yield pa.record_batch(list(columns), ["word", "n_near", "best", "best_n"])


def _reduce_vocabulary(
    vocabulary: DataFrame, alphabet_sizes: Sequence[int]
) -> tuple[_Alphabet, DataFrame, DataFrame]:
    """Return the selected alphabet, the words with `reduced` and `key` added, and `size` and `letters` per key."""
    # Safe to collect: at most one row per code point, regardless of vocabulary size.
    letter_counts = (
        vocabulary.mapInArrow(_count_letters, "code long, n long")
        .groupBy("code")
        .sum("n")
        .collect()
    )
    for size in alphabet_sizes:
        alphabet = _Alphabet.fitted(letter_counts, size)
        schema = "word string, n long, reduced binary, key long"
        reduced_df = materialize(
            vocabulary.mapInArrow(partial(_reduce_words, alphabet=alphabet), schema)
        )
        total_letters = F.sum(F.length("word")).alias("letters")
        key_stats_df = materialize(
            reduced_df.groupBy("key").agg(F.count("*").alias("size"), total_letters)
        )
        weighted_avg_size = (
            key_stats_df.agg(F.sum(F.pow("size", 2)) / F.sum("size")).first()[0] or 0
        )
        if weighted_avg_size <= MAX_CROWDING:
            break
    return alphabet, reduced_df, key_stats_df


def _build_key_bitmap(keys_df: DataFrame) -> np.ndarray:
    """Build a bitmap filter indexed by the high bits of each key. Reaching the 32 MB cap only adds false positives."""
    n_prefix_bits = min(
        (keys_df.count() * SIEVE_BITS_PER_KEY + 64).bit_length(), MAX_SIEVE_BITS
    )
    bit_index = F.shiftrightunsigned("key", 64 - n_prefix_bits)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
    )
    cells = (
        keys_df.groupBy(F.shiftright(bit_index, 6).cast("int").alias("cell"))
        .agg(F.bit_or(mask).alias("flags"))
        .toArrow()
    )
    bitmap = np.zeros(1 << n_prefix_bits - 6, np.uint64)
    bitmap[cells["cell"].to_numpy()] = cells["flags"].to_numpy().view(np.uint64)
    return bitmap


def _find_near_words(
    vocabulary: DataFrame, alphabet_sizes: Sequence[int], block_letters: int
) -> DataFrame:
    """For each `word` with neighbours, return their count `n_near`, the most frequent one `best`, and its `best_n`."""
    spark = vocabulary.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    alphabet, reduced_df, key_stats_df = _reduce_vocabulary(vocabulary, alphabet_sizes)
    n_blocks = F.least(F.ceil(F.col("letters") / block_letters), "size").alias(
        "n_blocks"
    )
    skewed_keys_df = prepare_for_content_join(
        key_stats_df.select("key", n_blocks).filter(F.col("n_blocks") > 1)
    )

    sorted_by_frequency = F.sort_array(
        F.collect_list(F.struct((-F.col("n")).alias("rarity"), "word", "n"))
    )
    blocks_df = materialize(
        reduced_df.join(skewed_keys_df, "key", "left")
        .groupBy(
            "key",
            "reduced",
            F.pmod(F.xxhash64("word"), F.coalesce("n_blocks", F.lit(1))).alias("block"),
        )
        .agg(
            sorted_by_frequency["word"].alias("words"),
            sorted_by_frequency["n"].alias("counts"),
        )
        .select(
            F.monotonically_increasing_id().alias("block_id"),
            "key",
            "block",
            "words",
            "counts",
        )
    )

    # Block rows are small but expensive to process, so fix the partition count instead of letting AQE coalesce it.
    bitmap_broadcast = spark.sparkContext.broadcast(_build_key_bitmap(key_stats_df))
    best_match = F.min(
        F.struct((-F.col("best_n")).alias("rarity"), "best", "best_n")
    ).alias("first")
    neighbours_df = materialize(
        blocks_df.select("block_id", F.col("words")[0].alias("word"))
        .repartition(n_partitions, "block_id")
        .mapInArrow(
            partial(
                _generate_neighbour_keys,
                alphabet=alphabet,
                shared_sieve=bitmap_broadcast,
            ),
            "block_id long, key long",
        )
        .join(skewed_keys_df, "key", "left")
        .withColumn(
            "block",
            F.explode(F.sequence(F.lit(0), F.coalesce("n_blocks", F.lit(1)) - 1)),
        )
        .join(
            blocks_df.select("key", "block", F.col("words").alias("others"), "counts"),
            ["key", "block"],
        )
        .repartition(n_partitions, "block_id")
        .join(blocks_df.select("block_id", "words"), "block_id")
        .select("words", "others", "counts")
        .mapInArrow(
            _verify_candidates, "word string, n_near long, best string, best_n long"
        )
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best_match)
        .select("word", "n_near", "first.best", "first.best_n")
    )
    bitmap_broadcast.destroy()
    return neighbours_df


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the `root` of each `word` that has a form by pointer jumping, doubling the distance on each iteration."""
    roots_df = forms.filter(F.col("form").isNotNull()).select(
        "word", F.col("form").alias("root")
    )
    while True:
        next_hop_df = roots_df.select(
            F.col("word").alias("root"), F.col("root").alias("beyond")
        )
        joined_df = materialize(roots_df.join(next_hop_df, "root", "left"))
        roots_df = joined_df.select("word", F.coalesce("beyond", "root").alias("root"))
        if joined_df.filter(F.col("beyond").isNotNull()).isEmpty():
            return roots_df


def group_variants(
    vocabulary: DataFrame,
    form_ratio: float = FORM_RATIO,
    alphabet_sizes: Sequence[int] = ALPHABET_SIZES,
    block_letters: int = BLOCK_LETTERS,
) -> DataFrame:
    """Group a vocabulary (word, n) into spelling variants, returning (word, form, root, n, n_near, form_n).

    Words are neighbours if they differ by exactly one code point insertion, deletion or substitution. A word's `form`
    is its most frequent neighbour, with ties broken by code point order, if that neighbour occurs at least `form_ratio`
    times as often; otherwise it is null. Following `form` transitively gives the `root` shared by all variants.

    Words may be of any script and length. Counts of duplicate words are summed. Rows with a null or empty word or
    without a positive count are dropped, extra columns are ignored, and empty input returns no rows. `alphabet_sizes`
    and `block_letters` affect only performance, not the result.
    """
    if (
        form_ratio <= 1
        or not alphabet_sizes
        or not all(0 < size < 256 for size in alphabet_sizes)
    ):
        raise ValueError(
            "form_ratio must exceed 1, and an alphabet needs 1 to 255 symbols."
        )
    with scratch_space():
        vocabulary = materialize(
            vocabulary.select(F.col("word").cast("string"), F.col("n").cast("long"))
            .filter((F.col("word") != "") & (F.col("n") > 0))
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        has_form = F.col("best_n") >= F.col("n") * form_ratio
        forms_df = materialize(
            vocabulary.join(
                _find_near_words(vocabulary, alphabet_sizes, block_letters),
                "word",
                "left",
            ).select(
                "word",
                F.when(has_form, F.col("best")).alias("form"),
                "n",
                F.coalesce("n_near", F.lit(0)).alias("n_near"),
                F.when(has_form, F.col("best_n")).alias("form_n"),
            )
        )
        resolved_df = forms_df.join(
            _resolve_roots(forms_df), "word", "left"
        ).withColumn("root", F.coalesce("root", "word"))
        return materialize(
            resolved_df.select("word", "form", "root", "n", "n_near", "form_n"),
            keep=True,
        )


def group_spellings(
    docs_df: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Tokenise each full `text` with `extract_words`, drop short and rare words, and apply `group_variants`.

    Null and empty texts contribute no words, and duplicate rows are counted each time. Extra columns are ignored.
    """
    occurrences_df = docs_df.select(
        F.explode(extract_words(F.col("text").cast("string"))).alias("word")
    )
    return group_variants(count_words(occurrences_df, min_length, min_count))
