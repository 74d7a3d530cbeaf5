"""The analyses, each a DataFrame function plus a ``*_job(spark, tables_dir)``
runner over the raw tables of a snapshot folder."""
