"""Named queries over a directory of input tables: ``query(spark, data_dir) -> DataFrame``.

Each topic defines its queries in ``queries.py``. The adjacent ``<query>.sql`` is a DuckDB reference
implementation, and the tests compare the two. Queries that write data use a new directory under
``spark.checkpoint.dir``; use ``leadrank.jobs`` to publish to a custom location.
"""
