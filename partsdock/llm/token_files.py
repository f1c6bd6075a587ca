"""Binary token files: token ids compressed with Simple-8b (Anh and Moffat, 2010).

An output folder contains `.s8b` files and a Parquet `index`. Each file is a sequence of segments, and the index records
each segment's file, byte range and global token offset (`start`). The index is the source of truth for the output, so
a failed task attempt leaves at most an unreferenced file. Segment layout (little-endian):

    header           8 magic bytes, then uint64 counts of documents, null doc ids, 64-bit words
                     and escapes
    doc ids          int64 each
    doc ends         uint64 each: cumulative token count up to and including the document
    block offsets    uint64 pairs (first word, first escape), one per block of 512 ids plus one for the end
    words            uint64 each: a selector in the top 4 bits, and fixed-width codes packed from the lowest bit up
    escapes          uint32 each

A code is the token id plus one. Code 0 refers to the next escape value, so a rare large id doesn't increase the bit
width of its neighbours. Blocks are word-aligned, so encoding is vectorised across blocks and any range of blocks can
be decoded in one pass.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, pairwise
from typing import TYPE_CHECKING, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsdock.llm.ordering import add_prefix_sums
from partsdock.llm.words import slice_text_batches
from partsdock.sources.files import Folder, qualify_location
from partsdock.sources.scratch import materialize, scratch_space, new_work_folder

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# The sixteen Simple-8b selectors: codes per word and bits per code.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])

MAGIC = b"S8BTOK01"
HEADER = "<8s4Q"
BLOCK_IDS = 512
SEGMENT_TEXT_BYTES = 8 << 20
REMEMBERED_WORD_BYTES = 16 << 20
IDS_AT_ONCE = 1024 * BLOCK_IDS
RANGE_BOUND_SIGNS = 32
WORDS_PER_LINE = 256
LINE_SEPARATOR = "~"
PLAIN_WORD = r"^\pL+[.,]?$"

_SEGMENTS = "part long, file string, offset long, length long, n_ids long"
_WORD_IDS = pa.schema([("word", pa.string()), ("ids", pa.list_(pa.uint32()))])


class EncodedIds(NamedTuple):
    """Simple-8b encoded ids. Row b of `offsets` holds the indices of the first word and first escape of block b."""

    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray


def _pack_codes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit-pack a matrix of codes with one block per row. Return the words and the word count of each block."""
    # For every position, find the densest selector whose codes fit without crossing the block boundary.
    selectors = np.full(codes.shape, len(COUNTS) - 1, np.uint8)
    window_bits = codes
    for selector in reversed(range(len(COUNTS) - 1)):
        extra_codes = COUNTS[selector] - COUNTS[selector + 1]
        window_bits = window_bits[:, :-extra_codes] | window_bits[:, extra_codes:]
        fits = window_bits < 1 << int(WIDTHS[selector])
        if not fits.any():
            break
        selectors[:, : fits.shape[1]] -= fits
    selectors = selectors.ravel()
    flat_codes = codes.ravel().astype(np.uint64)

    # Find the word boundaries by advancing through all blocks in lockstep.
    is_word_start = np.zeros(codes.size, bool)
    cursors = np.arange(0, codes.size, BLOCK_IDS)
    while len(cursors):
        is_word_start[cursors] = True
        cursors += COUNTS[selectors[cursors]]
        cursors = cursors[cursors % BLOCK_IDS != 0]
    word_starts = np.flatnonzero(is_word_start)
    word_selectors = selectors[word_starts]

    words = np.empty(len(word_starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(word_selectors)).tolist():
        word_indices = np.flatnonzero(word_selectors == selector)
        starts = word_starts[word_indices]
        packed = np.full(len(word_indices), selector << 60, np.uint64)
        for lane in range(COUNTS[selector]):
            packed |= flat_codes[lane:][starts] << lane * int(WIDTHS[selector])
        words[word_indices] = packed
    return words, is_word_start.reshape(codes.shape).sum(axis=1)


def encode_ids(ids: np.ndarray) -> EncodedIds:
    """Encode unsigned 32-bit ids, choosing the escape threshold that minimises the estimated size."""
    bit_costs = {
        (1 << width) - 1: 64 / (60 // width) for width in (8, 10, 12, 15, 20, 30)
    }
    threshold = min(
        bit_costs,
        key=lambda limit: bit_costs[limit] * len(ids)
        + 32 * np.count_nonzero(ids >= limit),
    )

    words = [np.empty(0, np.uint64)]
    block_sizes = [np.zeros((1, 2), np.int64)]
    for start in range(0, len(ids), IDS_AT_ONCE):
        chunk = ids[start : start + IDS_AT_ONCE]
        padding = (0, -len(chunk) % BLOCK_IDS)
        codes = np.pad(np.where(chunk < threshold, chunk + 1, 0), padding).reshape(
            -1, BLOCK_IDS
        )
        packed, word_counts = _pack_codes(codes)
        escape_counts = (
            np.pad(chunk >= threshold, padding).reshape(-1, BLOCK_IDS).sum(axis=1)
        )
        words.append(packed)
        block_sizes.append(np.column_stack([word_counts, escape_counts]))
    return EncodedIds(
        np.concatenate(block_sizes).cumsum(axis=0),
        np.concatenate(words),
        ids[ids >= threshold],
    )


def decode_ids(encoded: EncodedIds, start: int, stop: int) -> np.ndarray:
    """Decode the ids in the range [`start`, `stop`), reading only the blocks that contain them."""
    first_block = start // BLOCK_IDS
    end_block = -(-stop // BLOCK_IDS)
    (first_word, first_escape), (end_word, end_escape) = encoded.offsets[
        [first_block, end_block]
    ]
    words = encoded.words[first_word:end_word]
    selectors = (words >> 60).astype(np.uint8)
    word_starts = np.cumsum(COUNTS[selectors]) - COUNTS[selectors]

    codes = np.empty((end_block - first_block) * BLOCK_IDS, np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        starts = word_starts[word_indices]
        packed = words[word_indices]
        width = int(WIDTHS[selector])
        for lane in range(COUNTS[selector]):
            codes[lane:][starts] = (packed >> lane * width) & ((1 << width) - 1)

    escapes = encoded.escapes[first_escape:end_escape]
    ids = codes - 1
    ids[np.flatnonzero(codes == 0)[: len(escapes)]] = escapes
    return ids[start - first_block * BLOCK_IDS : stop - first_block * BLOCK_IDS]


def _tokenise_each(tokenizer: Tokenizer, texts: Iterable[str]) -> pa.Array:
    id_lists = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        for text in texts
    )
    return pa.array(
        [np.array(ids, np.uint32) for ids in id_lists], pa.list_(pa.uint32())
    )


def _tokenise_line(
    tokenizer: Tokenizer, words: tuple[str, ...], separator: list[int]
) -> pa.Array:
    """Return the token ids of each word. Call overhead is several times the cost of a word, so the words are joined
    with a separator and tokenised in one call. Falls back to one call per word if the separator is ambiguous.
    """
    line = f" {LINE_SEPARATOR} ".join(words)
    ids = np.array(
        tokenizer.encode_batch_fast([line], add_special_tokens=False)[0].ids, np.uint32
    )
    separator_positions = (
        np.flatnonzero(ids == separator[0]) if len(separator) == 1 else None
    )
    if separator_positions is None or len(separator_positions) != len(words) - 1:
        return _tokenise_each(tokenizer, words)
    offsets = np.concatenate(
        [[0], np.append(separator_positions, len(ids)) - np.arange(len(words))]
    )
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.delete(ids, separator_positions)
    )


def _tokenise_plain_line(
    tokenizer: Tokenizer, words: tuple[str, ...], is_piece_end: np.ndarray
) -> pa.Array | None:
    """Tokenise plain words (letters with an optional trailing full stop or comma) in one call, without separators.

    Requires a vocabulary that marks the last token of each piece. Every run of letters or punctuation yields at least
    one piece, so if the marker count equals the run count, the markers give the word boundaries. Otherwise return None.
    """
    ids = np.array(
        tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids,
        np.uint32,
    )
    run_totals = np.cumsum([1 + (word[-1] in ".,") for word in words])
    ends = np.flatnonzero(is_piece_end[ids]) + 1
    if len(ends) != run_totals[-1]:
        return None
    return pa.ListArray.from_arrays(
        np.append(0, ends[run_totals - 1]).astype(np.int32), ids
    )


def _build_piece_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Build a mask of the token ids that end a piece. All false unless letters are split from punctuation."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    is_piece_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_piece_end[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return is_piece_end & (
        is_piece_end[tokenizer.encode("a. a,", add_special_tokens=False).ids].sum() == 4
    )


def _tokenise_words(tokenizer: Tokenizer, words: pa.Array, memory: dict) -> pa.Array:
    """Return the token ids of each of the distinct `words`, calling the tokenizer only for cache misses.

    `memory` holds an LRU cache of words and their ids, limited to `REMEMBERED_WORD_BYTES` of word text.
    """
    cached = memory.get("words", pa.RecordBatch.from_pylist([], _WORD_IDS))
    positions = pc.index_in(cached["word"], words)
    hits = positions.drop_null().to_numpy()
    misses = np.delete(np.arange(len(words)), hits)

    if "ends_piece" not in memory:
        memory["ends_piece"] = _build_piece_end_mask(tokenizer)
    is_piece_end = memory["ends_piece"]
    separator = tokenizer.encode(LINE_SEPARATOR, add_special_tokens=False).ids
    is_plain = (
        pc.match_substring_regex(words.take(misses), PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        & is_piece_end.any()
    )

    id_lists = [cached["ids"].filter(positions.is_valid())]
    for indices, use_fast_path in (
        (misses[is_plain], True),
        (misses[~is_plain], False),
    ):
        for word_batch in batched(
            words.take(indices).to_numpy(zero_copy_only=False), WORDS_PER_LINE
        ):
            fast_path_ids = (
                _tokenise_plain_line(tokenizer, word_batch, is_piece_end)
                if use_fast_path
                else None
            )
            id_lists.append(
                _tokenise_line(tokenizer, word_batch, separator)
                if fast_path_ids is None
                else fast_path_ids
            )
    ids = pa.concat_arrays(id_lists).take(
        np.argsort(np.concatenate([hits, misses[is_plain], misses[~is_plain]]))
    )

    updated_cache = pa.concat_batches(
        [pa.record_batch([words, ids], _WORD_IDS), cached.filter(positions.is_null())]
    )
    cumulative_bytes = np.cumsum(pc.binary_length(updated_cache["word"]).to_numpy())
    memory["words"] = updated_cache.slice(
        0, np.searchsorted(cumulative_bytes, REMEMBERED_WORD_BYTES)
    )
    return ids


def _tokenise(
    tokenizer: Tokenizer, texts: pa.Array, memory: dict | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and each text's end offset. Tokenises word by word given a `memory` cache."""
    if memory is None:
        id_lists = _tokenise_each(tokenizer, texts.to_pylist())
        return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[1:]

    word_lists = pc.ascii_split_whitespace(texts)
    text_ends = word_lists.offsets.to_numpy()[1:]
    words = word_lists.flatten().dictionary_encode()
    id_lists = _tokenise_words(tokenizer, words.dictionary, memory).take(words.indices)
    return id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[text_ends]


def _write_segments(
    batches: Iterable[pa.RecordBatch],
    location: str,
    vocabulary: Broadcast,
    memory: Broadcast,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Write a partition's sorted documents to one token file and yield its segment metadata."""
    slices = slice_text_batches(batches, SEGMENT_TEXT_BYTES)
    if (first_slice := next(slices, None)) is None:
        return
    from tokenizers import Tokenizer

    # A task has one core, but by default the library starts a thread for every core on the machine.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(vocabulary.value)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:06d}-{uuid.uuid4().hex}.s8b"
    segments = []

    with Folder(location).create(name) as file:
        for docs in chain([first_slice], slices):
            ids, doc_ends = _tokenise(
                tokenizer, docs["text"].fill_null(""), memory.value
            )
            ids, doc_ends = np.insert(ids, doc_ends, end_id), doc_ends + np.arange(
                1, len(doc_ends) + 1
            )
            encoded, offset = encode_ids(ids), file.tell()
            counts = (
                len(docs),
                docs["doc_id"].null_count,
                len(encoded.words),
                len(encoded.escapes),
            )
            file.write(struct.pack(HEADER, MAGIC, *counts))
            file.write(docs["doc_id"].fill_null(0).to_numpy().astype("<i8").tobytes())
            for values in (doc_ends, encoded.offsets, encoded.words):
                file.write(values.astype("<u8").tobytes())
            file.write(encoded.escapes.astype("<u4").tobytes())
            segments.append(
                {
                    "part": partition_id,
                    "file": name,
                    "offset": offset,
                    "length": file.tell() - offset,
                    "n_ids": len(ids),
                }
            )
    yield pa.RecordBatch.from_pylist(segments)


def write_token_files(
    docs_df: DataFrame,
    output: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
) -> None:
    """Tokenise each text without truncation, append `end_id`, and write the ids in `doc_id` order to a new folder.

    `tokenizer_file` is a `tokenizers` JSON file, given as a URI or a path on the driver. Set `by_word` to cache the ids
    of recently seen words. This requires a tokenizer that drops whitespace and never uses context across it.

    A null text is treated as empty and yields only the end id. Rows are not deduplicated: null doc ids sort first, and
    rows with the same doc id are ordered by text. A very long text enlarges its segment instead of being split. Other
    columns are ignored, and empty input produces an empty index.
    """
    spark = docs_df.sparkSession
    location = qualify_location(spark, output)
    uri = (
        tokenizer_file
        if ":/" in str(tokenizer_file)
        else f"file://{os.path.abspath(tokenizer_file)}"
    )
    parent_uri, _, file_name = uri.rpartition("/")
    vocabulary = spark.sparkContext.broadcast(
        Folder(parent_uri).read(file_name).decode()
    )
    # Each Python worker reuses its own copy of a broadcast across tasks, so this one acts as a per-worker word cache.
    word_cache = spark.sparkContext.broadcast({} if by_word else None)
    write = partial(
        _write_segments,
        location=location,
        vocabulary=vocabulary,
        memory=word_cache,
        end_id=end_id,
    )

    # Rows with the same doc id may span partitions. Range bounds pass through the driver, so use only a text prefix.
    sorted_df = (
        docs_df.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id", F.substring("text", 1, RANGE_BOUND_SIGNS))
        .sortWithinPartitions("doc_id", "text")
    )
    with scratch_space():
        segments_df = materialize(sorted_df.mapInArrow(write, _SEGMENTS))
        index_df = add_prefix_sums(
            segments_df, ["part", "offset"], start=F.col("n_ids")
        ).drop("part")
        index_df.write.parquet(f"{location}/index")
    vocabulary.destroy()
    word_cache.destroy()


def _read_segments(
    batches: Iterable[pa.RecordBatch], location: str, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    folder = Folder(location)
    for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
        with folder.open(segment["file"]) as file:
            data = file.read_at(segment["length"], segment["offset"])
        if len(data) != segment["length"] or not data.startswith(MAGIC):
            raise ValueError(
                f"{segment['file']} has no whole segment at byte {segment['offset']}."
            )
        _, n_docs, n_null_ids, n_words, n_escapes = struct.unpack_from(HEADER, data)
        body = memoryview(data)[struct.calcsize(HEADER) :]
        values = np.frombuffer(body[: len(body) - 4 * n_escapes], "<i8")
        doc_ids, doc_ends, offsets, words = np.split(
            values, [n_docs, 2 * n_docs, len(values) - n_words]
        )
        encoded = EncodedIds(
            offsets.reshape(-1, 2),
            words.view("<u8"),
            np.frombuffer(body[values.nbytes :], "<u4"),
        )

        doc_offsets = np.concatenate([[0], doc_ends])
        split_points = np.flatnonzero(np.diff(doc_offsets[:-1] // IDS_AT_ONCE)) + 1
        for first_doc, end_doc in pairwise([0, *split_points.tolist(), n_docs]):
            ids = decode_ids(encoded, doc_offsets[first_doc], doc_offsets[end_doc])
            list_offsets = (
                doc_offsets[first_doc : end_doc + 1] - doc_offsets[first_doc]
            ).astype(np.int32)
            if as_bytes:
                buffers = [
                    None,
                    pa.py_buffer(4 * list_offsets),
                    pa.py_buffer(ids.astype("<u4")),
                ]
                id_lists = pa.Array.from_buffers(
                    pa.binary(), end_doc - first_doc, buffers
                )
            else:
                id_lists = pa.ListArray.from_arrays(list_offsets, ids.astype(np.int64))
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        doc_ids[first_doc:end_doc],
                        mask=np.arange(first_doc, end_doc) < n_null_ids,
                    ),
                    "start": segment["start"] + doc_offsets[first_doc:end_doc],
                    "n_tokens": np.diff(doc_offsets[first_doc : end_doc + 1]),
                    "ids": id_lists,
                }
            )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read token files as one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` is an array column or, with `as_bytes`, a binary column of little-endian unsigned 32-bit integers.
    """
    location = qualify_location(spark, folder)
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index_df = (
        spark.read.parquet(f"{location}/index")
        .repartitionByRange(n_partitions, "start")
        .sortWithinPartitions("start")
    )
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    return index_df.mapInArrow(
        partial(_read_segments, location=location, as_bytes=as_bytes), schema
    )


def write_reading_order(
    stored_df: DataFrame, order: DataFrame, folder: str
) -> DataFrame:
    """Write the `reading_order` table next to the token files: each stored document with its `position` in `order`.

    `stored_df` has `doc_id` and `start`, and `order` has one (doc_id, position) row per stored row. Rows with the same
    doc id are assigned its positions in storage order. A trainer iterates by position and seeks to each `start`.
    """
    with scratch_space():
        offsets_df = add_prefix_sums(materialize(stored_df), ["start"], rank=F.lit(1))
        positions_df = add_prefix_sums(
            materialize(order.select("doc_id", "position")),
            ["doc_id", "position"],
            rank=F.lit(1),
        )
        sorted_df = (
            offsets_df.join(positions_df.select("rank", "position"), "rank")
            .drop("rank")
            .orderBy("position")
        )
        sorted_df.write.parquet(f"{folder}/reading_order")
    return stored_df.sparkSession.read.parquet(f"{folder}/reading_order")


def write_and_verify(
    docs_df: DataFrame, output: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files with the 49k word vocabulary and end id 1, then read them back and checksum each document."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    write_token_files(docs_df, output, tokenizer_file, end_id=1, by_word=True)
    stored_df = read_token_files(docs_df.sparkSession, output, as_bytes=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def tokenise_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files in a new work folder and return their offsets, token counts and checksums."""
    docs_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return write_and_verify(docs_df, new_work_folder(spark, "tokens"))
