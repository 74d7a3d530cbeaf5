"""How many parts a shuffle deals rows into, from their number.

A task sorts or groups one part in memory.  Parts that are sized by rows keep
that memory the same while a table grows, and keep sorts from spilling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_PART = 250_000
# Up to this many parts, Spark writes each row of a shuffle straight to its
# part's file and holds none in memory, so parts grow before their number does.
DIRECT_PARTS = 200
MOST_ROWS_PER_PART = 4_000_000

_STEPS = 1 << 20  # places within a year


def part_count(rows: int) -> int:
    """Parts for this many rows."""
    return max(1, min(-(-rows // ROWS_PER_PART), DIRECT_PARTS), -(-rows // MOST_ROWS_PER_PART))


def gather(df: DataFrame, keys: list[str], rows: int | None = None) -> DataFrame:
    """Bring rows with equal keys together, in parts sized for ``rows`` rows (an upper bound) if given."""
    return df.repartition(*keys) if rows is None else df.repartition(part_count(rows), *keys)


def gather_years(df: DataFrame, year: str, keys: list[str], sizes: dict[int | None, int], part: str) -> DataFrame:
    """Bring rows with equal year and keys together, in parts of equal size that hold few years each.

    ``sizes`` has the rows of every year.  Years lie one after the other, and a
    hash of the keys gives a row its place within its year; the number of the
    part that covers the place is added as column ``part``.
    """
    total = sum(sizes.values())
    parts = part_count(total)
    starts, start = [], 0
    for y, n in sorted(sizes.items(), key=lambda item: (item[0] is not None, item[0])):
        starts.append((y, start, n))
        start += n
    years = df.sparkSession.createDataFrame(starts, "_YEAR int, _START bigint, _ROWS bigint")
    place = F.col("_START") + F.floor(F.col("_ROWS") * F.pmod(F.xxhash64(*keys), F.lit(_STEPS)) / _STEPS)
    dealt = df.join(F.broadcast(years), df[year].eqNullSafe(F.col("_YEAR")), "left")
    return dealt.select(*df.columns, F.floor(place * parts / total).cast("int").alias(part)).repartitionById(parts, part)
