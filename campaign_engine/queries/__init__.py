"""Predefined queries. Each takes a SparkSession and a directory of warehouse tables.

Queries run the operators and jobs with the current season's settings (see `season`). Any output
is written to a new run folder under `spark.checkpoint.dir`. Where a result can be expressed in
SQL, the matching `*_sql` module provides a DuckDB reference query, and the tests compare the two.
"""
