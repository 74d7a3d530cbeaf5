"""Published tables that are replaced in one step.

A release folder holds data folders, which are written once and never changed,
and manifests.  A manifest lists the data folders that make up each table, year
by year; the newest one counts.  Writing it is the last step of every update
and adds a single file, so readers see the old tables or the new ones, and an
update that stops earlier leaves nothing that anyone reads.

    <root>/<table>/LOAD=<name>/YEAR=<year>/*.parquet
    <root>/manifests/<number>-<name>/*.json

One writer updates a release folder at a time.  Data folders that no recent
manifest lists can be removed once no reader is left that began before.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stationlake.sources.sinks import shared_dir

MANIFEST = "TABLE string, LOAD string, PART string"
WHOLE = ""  # the part of a table that isn't split by year
NO_YEAR = "YEAR=__HIVE_DEFAULT_PARTITION__"

Parts = dict[tuple[str, str], str]  # (table, part) -> load


def release_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder that every run over the same raw tables publishes into."""
    return f"{shared_dir(spark)}/stationlake/{name}/{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:16]}"


def _newest(spark: SparkSession, root: str) -> str | None:
    try:  # lists the names only
        files = spark.read.option("recursiveFileLookup", True).text(f"{root}/manifests").inputFiles()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return max((f.rsplit("/", 2)[1] for f in files), default=None)


def published_parts(spark: SparkSession, root: str) -> Parts:
    """The data folder of each part of each table, as the newest manifest has it; empty before the first."""
    newest = _newest(spark, root)
    if newest is None:
        return {}
    return {(r["TABLE"], r["PART"]): r["LOAD"] for r in spark.read.schema(MANIFEST).json(f"{root}/manifests/{newest}").collect()}


def year_part(year: int | None) -> str:
    return NO_YEAR if year is None else f"YEAR={year}"


def write_part(df: DataFrame, root: str, table: str, by_year: bool = False, gathered: bool = False) -> str:
    """Write rows into a new data folder, which no reader sees yet, and return its name.

    Rows that are ``gathered`` by year already are written where they are.
    """
    load = f"load-{uuid.uuid4().hex}"
    if by_year:
        # lets Spark split a busy year over several tasks and pack small years together
        (df if gathered else df.hint("rebalance", "YEAR")).write.partitionBy("YEAR").parquet(f"{root}/{table}/LOAD={load}")
    else:
        df.write.parquet(f"{root}/{table}/LOAD={load}")
    return load


def written_years(spark: SparkSession, root: str, table: str, load: str) -> list[str]:
    """The parts of a data folder, from the names of its files."""
    files = spark.read.option("recursiveFileLookup", True).text(f"{root}/{table}/LOAD={load}").inputFiles()
    return sorted({f.rsplit("/", 2)[1] for f in files if "/YEAR=" in f})


def switch(spark: SparkSession, root: str, parts: Parts) -> None:
    """Make these the published parts."""
    number = int((_newest(spark, root) or "0-").split("-")[0]) + 1
    rows = [(table, load, part) for (table, part), load in sorted(parts.items())]
    spark.createDataFrame(rows, MANIFEST).coalesce(1).write.json(f"{root}/manifests/{number:012d}-{uuid.uuid4().hex}")


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], by_year: Iterable[str] = (), gathered: Iterable[str] = ()) -> None:
    """Replace whole tables together; those that aren't named stay as they are."""
    by_year, gathered = set(by_year), set(gathered)
    new: Parts = {}
    for table, df in tables.items():
        load = write_part(df, root, table, table in by_year, table in gathered)
        new |= {(table, part): load for part in (written_years(spark, root, table, load) if table in by_year else [WHOLE])}
    kept = {key: load for key, load in published_parts(spark, root).items() if key[0] not in tables}
    switch(spark, root, kept | new)


def read_published(spark: SparkSession, root: str, table: str, schema, parts: Parts | None = None) -> DataFrame:
    """A published table, with YEAR as a partition column where it is split by year."""
    parts = published_parts(spark, root) if parts is None else parts
    folders = [f"{root}/{table}/LOAD={load}" + (f"/{part}" if part else "") for (name, part), load in parts.items() if name == table]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{table}").parquet(*folders).drop("LOAD")
