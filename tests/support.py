"""Helpers for building small input tables and comparing results."""

import hashlib
import os
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from partsdock import schemas
from partsdock.jobs import load_duckdb_sql
from partsdock.sources.codes import CodeLists

TABLES = (
    "product_forms",
    "form_fields",
    "session_events",
    "stored_items",
    "stored_prices",
    "stored_details",
    "feed_uploads",
    "asset_selections",
    "cleanup_requests",
    "lake_objects",
    "landed_files",
    "media_archives",
    "vendor_registry",
    "code_lists",
)
SCHEMAS = {name: getattr(schemas, name.upper()) for name in TABLES}

NOON = datetime(2025, 6, 1, 12, tzinfo=UTC)
STAMP = "2025-06-01_12-00-00"

DEFAULT_TABLES = {
    "vendor_registry": [
        {"vendor": "Acme", "feed_type": "opticat"},
        {"vendor": "Bolt & Co", "feed_type": "non-opticat"},
    ],
    "code_lists": [
        {"list_name": name, "code": code, "code_label": label}
        for name, code, label in CodeLists.standard().entries
    ],
}

NET_COST_LEVEL = {
    "level_type": ["Each"],
    "level_currency": ["CAD"],
    "level_pricing_method": ["net_cost"],
    "level_net_list_price": ["12.50"],
    "level_net_net_cost": ["10"],
    "level_net_effective_date": ["2025-06-01"],
}


def later(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def form(submission_id: int, **overrides) -> dict:
    """Build a valid product form with one net-cost level, then apply `overrides`."""
    defaults = {
        "batch_id": 1,
        "submitted_at": NOON,
        "vendor_name": "Acme",
        "sku": f"S{submission_id}",
        **NET_COST_LEVEL,
    }
    return {"submission_id": submission_id} | defaults | overrides


def stored(submission_id: int, **overrides) -> dict:
    """Build a row for `stored_items`, `stored_prices` or `stored_details`."""
    defaults = {
        "batch_id": 1,
        "stored_at": NOON,
        "vendor": "Acme",
        "sku": f"S{submission_id}",
        "pos": 0,
    }
    return {"submission_id": submission_id} | defaults | overrides


def upload(upload_id: int, vendor_type: str = "opticat", **overrides) -> dict:
    roles = (
        "product_file",
        "pricing_file",
        "non_opticat_file",
        "approved_pricing_file",
    )
    files = [
        {
            "file_role": role,
            "filename": f"{role}.bin",
            "file_bytes": f"{role} {upload_id}".encode(),
        }
        for role in roles
    ]
    defaults = {
        "received_at": NOON,
        "vendor": "Acme",
        "submission_type": "vendor",
        "vendor_type": vendor_type,
        "files": files,
    }
    return {"upload_id": upload_id} | defaults | overrides


def chosen(filename: str, content: bytes | None, **overrides) -> dict:
    return {
        "filename": filename,
        "size_bytes": 1,
        "file_hash": sha256(content or b""),
        "file_bytes": content,
    } | overrides


def selection(selection_id: int, *files: dict, **overrides) -> dict:
    return {
        "selection_id": selection_id,
        "received_at": NOON,
        "vendor": "Acme",
        "files": list(files),
    } | overrides


def lake_objects(files: dict[str, bytes]) -> list[dict]:
    return [
        {"object_path": path, "modified_at": NOON, "file_bytes": content}
        for path, content in files.items()
    ]


def append_rows(source_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append a Parquet file to a table. Streams read files in mtime order, so mtimes are set one second apart."""
    table_dir = Path(source_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    part_path = table_dir / f"part-{part_index}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        part_path,
    )
    os.utime(part_path, (later(part_index).timestamp(),) * 2)


def write_tables(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables and return their directory. Omitted tables use `DEFAULT_TABLES` or are left empty."""
    for name in SCHEMAS:
        append_rows(source_dir, name, (DEFAULT_TABLES | tables).get(name, []))
    return str(source_dir)


def read_rows(source_dir: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(Path(source_dir) / f"{table_name}.parquet").to_pylist()


def read_lake_files(lake: Path) -> dict[str, bytes]:
    """Return lake file contents by relative path, excluding internal paths that start with an underscore."""
    paths = {
        str(path.relative_to(lake)): path for path in lake.rglob("*") if path.is_file()
    }
    return {
        name: path.read_bytes()
        for name, path in paths.items()
        if not name.startswith("_")
    }


def _to_comparable(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, datetime):
        return value.timestamp()
    return tuple(map(_to_comparable, value)) if isinstance(value, list) else value


def bag(rows: DataFrame | Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(
        tuple(map(_to_comparable, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(source_dir: Path | str, query_name: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            location = Path(source_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(location / "*.parquet" if location.is_dir() else location)
            ).create_view(table)
        result = connection.sql(load_duckdb_sql(query_name))
        return result.columns, result.fetchall()


def run_sql_as_dicts(source_dir: Path | str, query_name: str) -> list[dict]:
    columns, rows = run_sql(source_dir, query_name)
    return [dict(zip(columns, row)) for row in rows]
