"""Ready-to-run plans: functions of ``(spark, data_dir)`` that return a DataFrame.

A plan runs an operator or a whole job on a directory of the standard tables (see
``sources.dataset``). A streaming plan consumes the stored rows as its backlog, writes under
``spark.checkpoint.dir``, and returns the contents of its sink. The ``.sql`` files next to the
plans define the expected results as DuckDB queries; ``plans.expected`` loads them.
"""
