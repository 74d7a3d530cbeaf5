"""One release of the current archive and the station catalogue, and a report on it; the corrected archive.

Later jobs read the published tables instead of parsing the raw ones again.
Both tables change together, in one step, so no reader sees half a release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.plans.catalogue import MERGE_DAILY_REVISIONS_SQL
from stationlake.plans.inputs import CATALOGUE, Archive
from stationlake.plans.sql_common import with_ctes
from stationlake.sources.archive import CURRENT, read_current, revision_state, rows_by_year, typed_observations
from stationlake.sources.corrections import read_corrected, update_corrected
from stationlake.sources.releases import publish, read_published, release_dir


def publish_release(raw: DataFrame, catalogue: DataFrame, root: str) -> None:
    """Replace the release in ``root`` by these observations' current archive and this catalogue."""
    current = revision_state(typed_observations(raw), rows_by_year(raw, "date"))
    publish(raw.sparkSession, root, {CURRENT: current, CATALOGUE: catalogue}, by_year=[CURRENT], gathered=[CURRENT])


def release_report(current: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per YEAR of the current archive: its readings, stations and countries.

    An ID that the catalogue has on several rows counts once.
    """
    stations = current.groupBy("YEAR", "ID").agg(
        F.count("*").alias("READINGS"), F.count_if(F.col("VALUE").isNull()).alias("MISSING"), F.count("QUALITY_FLAG").alias("FLAGGED"))
    known = catalogue.groupBy("ID").agg(F.min("COUNTRY_CODE").alias("COUNTRY_CODE"), F.lit(1).alias("_KNOWN"))
    return stations.join(known, "ID", "left").groupBy("YEAR").agg(
        *[F.sum(c).alias(c) for c in ("READINGS", "MISSING", "FLAGGED")], F.count("*").alias("STATIONS"), F.count("_KNOWN").alias("KNOWN_STATIONS"),
        F.count_distinct("COUNTRY_CODE").alias("COUNTRIES"))


def publish_release_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the release of these tables and report on it from what was published."""
    a, root = Archive(spark, tables_dir), release_dir(spark, "release", tables_dir)
    publish_release(a.observations, a.catalogue, root)
    return release_report(read_current(spark, root), read_published(spark, root, CATALOGUE, a.catalogue.schema))


PUBLISH_RELEASE_SQL = with_ctes(f"""
SELECT m.YEAR, count(*) AS READINGS, count(*) FILTER (WHERE m.VALUE IS NULL) AS MISSING, count(m.QUALITY_FLAG) AS FLAGGED,
       count(DISTINCT m.ID) AS STATIONS, count(DISTINCT c.ID) AS KNOWN_STATIONS, count(DISTINCT c.COUNTRY_CODE) AS COUNTRIES
FROM ({MERGE_DAILY_REVISIONS_SQL}) m LEFT JOIN (SELECT DISTINCT ID, COUNTRY_CODE FROM catalogue) c ON m.ID = c.ID
GROUP BY m.YEAR""")


def apply_correction_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the observations and the correction loads at hand into the corrected archive of these tables."""
    a, root = Archive(spark, tables_dir), release_dir(spark, "corrected_archive", tables_dir)
    update_corrected(spark, root, a.raw("correction_loads"), a.observations)
    return read_corrected(spark, root)


APPLY_CORRECTION_LOADS_SQL = with_ctes(""", complete AS (
  SELECT load_id FROM correction_loads GROUP BY load_id
  HAVING count(DISTINCT part_no) = max(part_count) AND min(part_no) = 1 AND max(part_no) = max(part_count)),
changes AS (
  SELECT load_id, part_no, unnest(range(len(changes))) AS place, unnest(changes) AS c FROM correction_loads JOIN complete USING (load_id)),
steps AS (
  SELECT ID, DATE, ELEMENT, VALUE, MEASUREMENT_FLAG, QUALITY_FLAG, SOURCE_FLAG, OBSERVATION_TIME,
         CAST(NULL AS BIGINT) AS LOAD_ID, 0 AS part_no, 0 AS place, LOADED_AT, false AS deleted FROM obs
  UNION ALL
  SELECT c.id, c.date, c.element, CASE WHEN regexp_full_match(trim(c.value), '[+-]?[0-9]+') THEN TRY_CAST(trim(c.value) AS INTEGER) END,
         c.measurement_flag, c.quality_flag, c.source_flag, c.observation_time, load_id, part_no, place, NULL, c.action = 'delete'
  FROM changes WHERE c.action IN ('set', 'delete')),
last AS (
  SELECT * FROM steps
  QUALIFY row_number() OVER (PARTITION BY ID, DATE, ELEMENT ORDER BY LOAD_ID DESC NULLS LAST, part_no DESC, place DESC, LOADED_AT DESC NULLS LAST) = 1)
SELECT ID, DATE, ELEMENT, VALUE, MEASUREMENT_FLAG, QUALITY_FLAG, SOURCE_FLAG, OBSERVATION_TIME, LOAD_ID FROM last WHERE NOT deleted""",
                                       metadata=False, observations=True)
