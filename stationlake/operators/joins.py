"""Joins whose strategy depends on a checked size.

A dimension is broadcast only when a cheap, exact upper bound on its row count
is within a limit; beyond the limit the join is left to a shuffle join, where
adaptive execution can split a skewed key (``spark.sql.adaptive.skewJoin``).
The bound is usually the row count of the raw table the dimension is derived
from, which Parquet answers from file footers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest table, in rows times columns, that is shipped whole to every executor.
# Fields cut from fixed-width lines have at most 47 characters, so this many
# stay below 200 megabytes, and usually far below.
BROADCAST_CELLS = 4_000_000


def bounded_broadcast(dim: DataFrame, row_bound: int | None, limit: int = BROADCAST_CELLS) -> DataFrame:
    """``broadcast(dim)`` when ``row_bound`` is known and keeps its cells within ``limit``, else ``dim``."""
    if row_bound is not None and row_bound * len(dim.columns) <= limit:
        return F.broadcast(dim)
    return dim


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left",
                   dim_rows: int | None = None, limit: int = BROADCAST_CELLS) -> DataFrame:
    """Attach dimension attributes to a fact table.

    ``dim_rows`` is a proven upper bound on ``dim``'s rows; the dimension is
    broadcast only under ``limit``.  Beyond it both tables are shuffled, and
    each task holds its share of the dimension while the facts pass by unsorted.
    """
    placed = bounded_broadcast(dim, dim_rows, limit)
    return fact.join(dim.hint("shuffle_hash") if placed is dim else placed, on, how)


def join_lookup(df: DataFrame, lookup: DataFrame, left_key: str, right_key: str, how: str = "left",
                lookup_rows: int | None = None) -> DataFrame:
    """Add columns from a small code table, keeping unmatched rows."""
    cond: Column = df[left_key] == lookup[right_key]
    return df.join(bounded_broadcast(lookup, lookup_rows), cond, how)


def join_unmatched(fact: DataFrame, dim: DataFrame, on, dim_rows: int | None = None) -> DataFrame:
    """Rows of ``fact`` with no partner in ``dim`` (a left anti join)."""
    return fact.join(bounded_broadcast(dim, dim_rows), on, "left_anti")
