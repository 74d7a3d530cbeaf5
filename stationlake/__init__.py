"""Spark-native analytics for archives of daily weather-station observations.

The package reads the raw archive (observation rows plus fixed-width station,
inventory, country and state lines), builds an enriched station catalogue and
answers questions about station networks, distances, completeness,
temperature, rainfall, coverage and data quality.  Every job is a DataFrame
plan made of Spark's built-in expressions so that Catalyst can push filters
into the scans, prune columns and choose join strategies.

Layout:

* ``sources``   -- readers, fixed-width layouts, typed archive, writers
* ``functions`` -- column expressions (parsing, distance, zones, bands)
* ``operators`` -- reusable table operators (size-checked joins, spatial
  grid joins, connected components, latest-row selection)
* ``plans``     -- the analyses, each as a DataFrame function plus a
  ``*_job(spark, tables_dir)`` runner over the raw tables
* ``streaming`` -- Structured Streaming versions of the ingest and
  running aggregates
"""

__version__ = "0.1.0"
