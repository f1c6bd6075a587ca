"""Jobs and reports, with one module per domain.

Each takes a Spark session and the `source` folder of input tables, and returns a DataFrame. Jobs with an `output`
parameter write their tables there (see `sources.store`) and return a report of what was written.

When rows with a potentially skewed key are joined to an aggregate on that key, the aggregate gets a `rebalance` hint.
Adaptive query execution splits a skewed partition only if both sides of the join come directly from a shuffle, and
without the hint the aggregate would reuse its existing shuffle.
"""

import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions whose only required parameters are `spark` and `source`, keyed by name."""

    def get_required_params(job: Callable) -> list[str]:
        return [
            name
            for name, parameter in signature(job).parameters.items()
            if parameter.default is parameter.empty
        ]

    return {
        name: job
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        for name, job in getmembers(import_module(module.name), isfunction)
        if job.__module__ == module.name
        and not name.startswith("_")
        and get_required_params(job) == ["spark", "source"]
    }


def load_duckdb_sql(name: str) -> str:
    """Load the DuckDB reference query that independently computes a job's result from views named after its inputs.

    In files under `sql`, the placeholder `{{other}}` expands to the contents of `other.sql` in parentheses.
    """
    sql = (files(__name__) / "sql" / f"{name}.sql").read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({load_duckdb_sql(match.group(1))})", sql
    )
