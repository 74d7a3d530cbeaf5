"""General table operators the analyses are composed from.

Each is a thin, named composition of DataFrame calls with the semantics the
analyses rely on spelled out: NULL never passes ``filter_in`` or
``filter_not_in``; pivots take a fixed value list so the schema is stable and
no discovery job runs; sorts put NULLs last and break ties on the remaining
columns so results are deterministic; set difference is distinct.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.operators.spatial import all_pairs

_OPS = {
    "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
}


# --- projections and filters ----------------------------------------------------


def project(df: DataFrame, cols: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Keep columns, renaming them when given a {source: target} mapping."""
    if isinstance(cols, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in cols.items()])
    return df.select(*cols)


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace one column."""
    return df.withColumn(name, expr)


def rename_columns(df: DataFrame, names: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Rename by {old: new} mapping, or all columns by position."""
    if isinstance(names, Mapping):
        return df.withColumnsRenamed(dict(names))
    return df.toDF(*names)


def filter_compare(df: DataFrame, col: str, op: str, value) -> DataFrame:
    """Compare a column with a literal (``==``, ``!=``, ``<``, ``<=``, ``>``, ``>=``)."""
    return df.where(_OPS[op](F.col(col), F.lit(value)))


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose column equals one of the values; NULL never passes."""
    return df.where(F.col(col).isin(list(values)))


def filter_not_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Rows whose column is known and equals none of the values; NULL never passes."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def filter_null(df: DataFrame, col: str, is_null: bool = True) -> DataFrame:
    """Rows where the column is NULL (or, with ``is_null=False``, is not)."""
    return df.where(F.col(col).isNull() if is_null else F.col(col).isNotNull())


def filter_all(df: DataFrame, *conds: Column) -> DataFrame:
    """Rows meeting every condition (column-to-column tests included)."""
    cond = None
    for c in conds:
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def filter_contains(df: DataFrame, col: str, text: str) -> DataFrame:
    """Rows whose column contains ``text`` (case-sensitive)."""
    return df.where(F.col(col).contains(text))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs column by column (``""`` for text, 0 for counts, ...)."""
    return df.fillna(dict(defaults))


# --- joins ------------------------------------------------------------------------


def join_summaries(left: DataFrame, rights: Sequence[DataFrame], key: str | list[str]) -> DataFrame:
    """Left-join per-key summaries one to one onto ``left``.

    Summaries that come from one input are cheaper as a single aggregate;
    this is for summaries of different inputs.
    """
    out = left
    for r in rights:
        out = out.join(r, key, "left")
    return out


def join_one_to_many(left: DataFrame, right: DataFrame, key: str | list[str]) -> DataFrame:
    """Left join on a non-unique key: each left row repeats once per match."""
    return left.join(right, key, "left")


def join_unordered_pairs(df: DataFrame, row_count: int, key: str = "ID") -> DataFrame:
    """Every pair of rows once, larger key first (``_1`` and ``_2`` suffixes)."""
    return all_pairs(df, row_count, key=key)


# --- aggregations -----------------------------------------------------------------


def count_rows(df: DataFrame, name: str = "ROW_COUNT") -> DataFrame:
    """All rows counted, as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias(name))


def group_count(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per group; NULL keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_count_values(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None,
                       rows_name: str | None = None) -> DataFrame:
    """Non-NULL values of ``col`` per group, and all rows too when ``rows_name`` is given."""
    aggs = [F.count(col).alias(name or f"{col}_COUNT")]
    if rows_name:
        aggs.append(F.count(F.lit(1)).alias(rows_name))
    return df.groupBy(*keys).agg(*aggs)


def group_extent(df: DataFrame, keys: Sequence[str], lo: str, hi: str, with_count: bool = False,
                 names: tuple[str, str] | None = None) -> DataFrame:
    """Least ``lo`` and greatest ``hi`` per group (named ``names`` if given),
    optionally with the row count."""
    lo_name, hi_name = names or (lo, hi)
    aggs = [F.min(lo).alias(lo_name), F.max(hi).alias(hi_name)]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("count"))
    return df.groupBy(*keys).agg(*aggs)


def global_extent(df: DataFrame, col: str, *more: Column) -> DataFrame:
    """Least and greatest value of a column, and any ``more`` aggregates, as a one-row table."""
    return df.agg(F.min(col).alias(f"MIN_{col}"), F.max(col).alias(f"MAX_{col}"), *more)


def group_mean(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Mean per group, each column skipping its own NULLs."""
    return df.groupBy(*keys).agg(*[F.avg(c).alias(c) for c in cols])


def pivot_count(df: DataFrame, keys: Sequence[str], col: str, values: Sequence[str]) -> DataFrame:
    """Cross-tab of row counts with one column per value; an empty cell is NULL.

    Conditional counts over a fixed value list: one aggregate, a stable schema
    (a value absent from the data still gets its column) and no discovery job.
    """
    cells = [F.nullif(F.count_if(F.col(col) == v), F.lit(0)).alias(str(v)) for v in values]
    return df.groupBy(*keys).agg(*cells)


def pivot_mean(df: DataFrame, keys: Sequence[str], col: str, values: Sequence[str], value: str) -> DataFrame:
    """Long to wide with the mean of ``value`` per cell (repeats are averaged)."""
    cells = [F.avg(F.when(F.col(col) == v, F.col(value))).alias(str(v)) for v in values]
    return df.groupBy(*keys).agg(*cells)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct combinations of the columns."""
    return df.select(*cols).distinct()


def distinct_count(df: DataFrame, cols: Sequence[str], name: str = "DISTINCT_COUNT") -> DataFrame:
    """Exact number of distinct combinations, as a one-row table."""
    return count_rows(distinct_values(df, cols), name)


# --- ordering ---------------------------------------------------------------------


def _order(df: DataFrame, cols: Sequence[str], ascending: bool | Sequence[bool]) -> list[Column]:
    asc = [ascending] * len(cols) if isinstance(ascending, bool) else list(ascending)
    order = [F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in zip(cols, asc)]
    rest = [F.col(c).asc_nulls_last() for c in df.columns if c not in cols]
    return order + rest


def sort_rows(df: DataFrame, cols: Sequence[str], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Sort the whole table; NULLs last, ties broken by the other columns."""
    return df.orderBy(*_order(df, cols, ascending))


def limit_rows(df: DataFrame, n: int = 1000) -> DataFrame:
    """Any ``n`` rows, as a preview (the limit is the feature)."""
    return df.limit(n)


def top_k(df: DataFrame, cols: Sequence[str], k: int, ascending: bool | Sequence[bool] = False) -> DataFrame:
    """The first ``k`` rows in that order (``k=1`` gives the arg-min or arg-max)."""
    return df.orderBy(*_order(df, cols, ascending)).limit(k)


# --- set operations ---------------------------------------------------------------


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` that are not in ``b``."""
    return a.subtract(b)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates."""
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
