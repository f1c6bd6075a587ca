"""Hash-bucketed Parquet folders, so that a key lookup reads only a few files regardless of table size.

Data skipping with file statistics only helps for keys that increase with ingestion order. Sessions, products and paths
can recur at any time, so their rows are bucketed by the top bits of a hash instead. Each folder uses enough bits to
keep its buckets small and records the bit count in its name. Small folders are plain, unbucketed Parquet.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsdock.sources.files import Folder
from partsdock.sources.scratch import materialize, scratch_space

BUCKET_ROWS_SETTING = "spark.partsdock.bucketRows"
BUCKET_ROWS = 20_000
MAX_BUCKET_BITS = 16


def _bucket(columns: Sequence[str], bits: int) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(*(F.col(name).cast("string") for name in columns)), 64 - bits
    )


def _parse_bucket_bits(folder: str) -> int:
    return int(match.group(1)) if (match := re.search(r"-(\d+)bits$", folder)) else 0


def write_buckets(df: DataFrame, root: str, prefix: str, columns: Sequence[str]) -> str:
    """Write `df`, bucketed by `columns`, to a new folder under `root`. Return its name, which starts with `prefix`.

    Rows are range-partitioned by bucket and row hash, so a bucket with a skewed key is spread across several tasks.
    """
    rows_per_bucket = int(
        df.sparkSession.conf.get(BUCKET_ROWS_SETTING, str(BUCKET_ROWS))
    )
    with scratch_space():
        df = materialize(df)
        if not (
            bits := min(
                (max(df.count() - 1, 0) // rows_per_bucket).bit_length(),
                MAX_BUCKET_BITS,
            )
        ):
            df.coalesce(1).write.parquet(f"{root}/{prefix}")
            return prefix
        bucketed_df = df.withColumn("_bucket", _bucket(columns, bits))
        partitioned_df = bucketed_df.repartitionByRange(
            "_bucket", F.xxhash64(*df.columns)
        )
        partitioned_df.write.partitionBy("_bucket").parquet(
            f"{root}/{prefix}-{bits}bits"
        )
        return f"{prefix}-{bits}bits"


def find_buckets_for_keys(
    root: Folder, folders: Sequence[str], keys_df: DataFrame, columns: Sequence[str]
) -> list[str]:
    """Return the bucket paths in `folders` that may contain the keys. Collects at most one id per bucket."""
    if not (max_bits := max(map(_parse_bucket_bits, folders))):
        return list(folders)
    bucket_ids = [
        row[0]
        for row in keys_df.select(_bucket(columns, max_bits)).distinct().collect()
    ]
    paths = [folder for folder in folders if not _parse_bucket_bits(folder)]
    for folder in filter(_parse_bucket_bits, folders):
        candidates = {
            f"{folder}/_bucket={bucket_id >> max_bits - _parse_bucket_bits(folder)}"
            for bucket_id in bucket_ids
        }
        paths += (
            entry.path for entry in root.children(folder) if entry.path in candidates
        )
    return paths
