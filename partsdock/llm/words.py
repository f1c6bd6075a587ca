"""Vectorised word splitting and hashing on NumPy arrays of UTF-8 bytes. Everything here runs on executors."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# A word as defined by `PRESERVE_CASE`, expressed as a regex for built-in functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_WHITE_SPACE = string.whitespace.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translation tables that define word boundaries: any byte mapped to a space is a delimiter.
PRESERVE_CASE = bytes.maketrans(_WHITE_SPACE, b" " * len(_WHITE_SPACE))
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_CASE_ALPHANUMERIC = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries so that each slice holds at most `slice_bytes` of `text`, plus one more row."""
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        split_points = (
            np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
        )
        for start, stop in pairwise([0, *split_points.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a signed 64-bit hash of every n-gram of `width` words, including those that cross text boundaries."""
    n_ngrams = max(len(word_hashes) - width + 1, 0)
    ngram_hashes = np.full(n_ngrams, width, np.uint64)
    for offset in range(width):
        ngram_hashes *= _GOLDEN
        ngram_hashes += word_hashes[offset : offset + n_ngrams]
    return _mix_bits(ngram_hashes).view(np.int64)


class Words:
    """The words in a batch of texts, indexed consecutively: text i spans words [`offsets[i]`, `offsets[i + 1]`).

    A null text has no words.
    """

    def __init__(self, texts: pa.Array, translation: bytes):
        raw_texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # The padding lets `hashes` read eight bytes from anywhere in a word.
        self._data = np.frombuffer(
            b" ".join([b"", *raw_texts, b" " * 8]).translate(translation), np.uint8
        )
        self._inside = self._data != _SPACE
        boundaries = np.flatnonzero(self._inside[1:] != self._inside[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.offsets = np.searchsorted(
            self._starts, np.cumsum([1, *(len(text) + 1 for text in raw_texts)])
        )
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each word. Words are read in eight-byte chunks."""
        lengths = self._ends - self._starts
        chunk_counts = (lengths + 7) >> 3
        first_chunk = np.cumsum(chunk_counts) - chunk_counts
        byte_offsets = np.repeat(
            self._starts - 8 * first_chunk, chunk_counts
        ) + np.arange(0, 8 * chunk_counts.sum(), 8)
        bytes_left = (np.repeat(self._ends, chunk_counts) - byte_offsets).view(
            np.uint64
        )
        chunks = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))[
            byte_offsets
        ]
        chunks <<= 64 - 8 * np.minimum(bytes_left, 8)
        prefix_sums = np.cumsum(_mix_bits(chunks + bytes_left * _GOLDEN))
        return np.diff(
            prefix_sums[first_chunk + chunk_counts - 1], prepend=np.uint64(0)
        )

    def joined(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Join the words of each range with single spaces. Ranges must be non-empty."""
        normalised = self._data[1:][self._inside[1:] | self._inside[:-1]].tobytes()
        offsets = np.concatenate([[0], np.cumsum(self._ends - self._starts + 1)])
        return [
            normalised[start : stop - 1]
            for start, stop in zip(offsets[starts].tolist(), offsets[stops].tolist())
        ]
