"""Entry points for every plan and job: ``query(spark, data_dir)`` returns a DataFrame.

``data_dir`` holds the input tables. Date-dependent queries also take ``Settings``, from which they
derive their periods. Queries that persist data write to a new directory under
``spark.checkpoint.dir``; to choose the output location, call the underlying job directly.

Each module has a ``<module>_sql`` counterpart that defines the same results in DuckDB SQL, as an
independent reference implementation for the tests.
"""
