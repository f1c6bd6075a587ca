"""Intermediate results, kept in the folder that the cluster shares under `spark.checkpoint.dir`."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from partsdock.sources.files import open_location, qualify_location

MAX_BROADCAST_BYTES = 200 << 20
# Per-row overhead in a join's hash table: slots, headers and a copy of the join key.
HASH_ENTRY_BYTES = 112

# The Bloom filter has at most 2**20 64-bit words, and each key sets four bits in one word.
SIEVE_CELL_BITS, SIEVE_BITS_PER_KEY = 20, 4

# Selected rows are tracked in a bitmap per file. It is broadcast in blocks of words to repeat the file path less often.
MARKS_PER_WORD, WORDS_PER_BLOCK = 64, 64

_scratch_paths: ContextVar[list[str] | None] = ContextVar("written", default=None)
_local_root_lock = Lock()


@cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="partsdock-", ignore_cleanup_errors=True)


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """The location of a new folder under `spark.checkpoint.dir`.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        with _local_root_lock:
            root = f"file://{_local_root().name}"
    return qualify_location(spark, f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, keep: bool = False) -> DataFrame:
    """Compute `df` once by writing it to a scratch folder as Parquet and reading it back.

    The result survives executor loss, has a known size for join planning and supports column pruning.
    An enclosing `scratch_space` deletes it on exit unless `keep` is set.
    """
    location = new_work_folder(df.sparkSession, "rows")
    df.write.parquet(location, mode="errorifexists", compression="zstd")
    if not keep and (cleanup_paths := _scratch_paths.get()) is not None:
        cleanup_paths.append(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder for exchanging files between tasks. An enclosing `scratch_space` deletes it on exit."""
    location = new_work_folder(spark, "files")
    filesystem, folder_path = open_location(location)
    filesystem.create_dir(folder_path)
    if (cleanup_paths := _scratch_paths.get()) is not None:
        cleanup_paths.append(location)
    return location


def _estimate_memory_bytes(value: Column, kind: DataType) -> Column:
    """Estimate the size of a value in a Spark row, including nested values. Errs on the high side."""
    zero = F.lit(0).cast("long")
    if isinstance(kind, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, StructType):
        payload_bytes = sum(
            (
                _estimate_memory_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            zero,
        )
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            zero,
            lambda total, item: total + _estimate_memory_bytes(item, kind.elementType),
        )
    elif isinstance(kind, MapType):
        entry_type = StructType().add("key", kind.keyType).add("value", kind.valueType)
        payload_bytes = _estimate_memory_bytes(
            F.map_entries(value), ArrayType(entry_type)
        )
    else:
        payload_bytes = zero
    return 16 + F.coalesce(payload_bytes, zero)


def prepare_for_content_join(df: DataFrame) -> DataFrame:
    """Prepare a lookup table of ids and names for a join with much larger content, such as files, texts or whole forms.

    Avoiding a shuffle of that content justifies a larger broadcast than Spark would choose. The table is materialized,
    then broadcast if its estimated hash table size is at most `MAX_BROADCAST_BYTES`; otherwise the join shuffles.
    """
    row_bytes = HASH_ENTRY_BYTES + sum(
        _estimate_memory_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    materialized_df = materialize(df)
    estimated_bytes = materialized_df.agg(F.sum(row_bytes)).first()[0] or 0
    return (
        F.broadcast(materialized_df)
        if estimated_bytes <= MAX_BROADCAST_BYTES
        else materialized_df
    )


def apply_bloom_filter(content_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `content_df` that match `keys_df` on all of its columns, plus a few false positives.

    The keys are broadcast as a Bloom filter of bounded size, so the content is never shuffled. The false positive rate
    is about 1 in 3,000 with a million keys, and 1 in 20 with ten million.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    one = F.lit(1).cast("long")
    word_index = F.shiftrightunsigned(key_hash, 64 - SIEVE_CELL_BITS)
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(SIEVE_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        (F.call_function("shiftleft", one, position) for position in bit_positions),
    )
    bloom_filter_df = keys_df.groupBy(word_index.alias("_cell")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_cell")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return content_df.join(F.broadcast(bloom_filter_df), might_contain, "left_semi")


def filter_by_keys(content_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows of `content_df` that match `keys_df` on all of its columns.

    `content_df` must be a plain Parquet scan. Only the key columns are shuffled, and only once, to build a bitmap of
    the matching row indexes in each file. The bitmaps are broadcast to every scan of the result and take a few bits
    per row of `content_df`, regardless of the keys.
    """
    row_index = F.col("_metadata.row_index")
    word_index = F.call_function("div", row_index, F.lit(MARKS_PER_WORD))
    position_columns = {
        "_file": F.col("_metadata.file_path"),
        "_block": F.call_function("div", word_index, F.lit(WORDS_PER_BLOCK)),
        "_word": (word_index % WORDS_PER_BLOCK).cast("int"),
        "_bit": F.call_function(
            "shiftleft", F.lit(1).cast("long"), (row_index % MARKS_PER_WORD).cast("int")
        ),
    }
    indexed_df = content_df.withColumns(position_columns)
    bitmap_df = materialize(
        indexed_df.join(keys_df, keys_df.columns, "left_semi")
        .groupBy("_file", "_block", "_word")
        .agg(F.bit_or("_bit").alias("_bits"))
        .groupBy("_file", "_block")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias(
                "_words"
            )
        )
    )
    is_same_block = (indexed_df["_file"] == bitmap_df["_file"]) & (
        indexed_df["_block"] == bitmap_df["_block"]
    )
    is_bit_set = F.try_element_at("_words", "_word").bitwiseAND(F.col("_bit")) != 0
    return indexed_df.join(
        F.broadcast(bitmap_df), is_same_block & is_bit_set, "left_semi"
    ).drop(*position_columns)


@contextmanager
def scratch_space() -> Iterator[None]:
    """Clean up the block's intermediate results on exit, whether it succeeds or fails.

    Only the randomly named folders that `materialize` and `create_scratch_folder` created within the block are
    deleted.
    """
    cleanup_paths: list[str] = []
    token = _scratch_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for location in cleanup_paths:
            filesystem, folder_path = open_location(location)
            filesystem.delete_dir(folder_path)
