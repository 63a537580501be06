"""Month-end sales forecasting and reporting on Apache Spark.

The package is layered, and each layer depends only on those listed before it:

- ``codes``, ``periods`` and ``schemas``: domain constants, the calendar and table schemas.
- ``functions``: column expressions for dates, text, labels and business rules.
- ``operators``: DataFrame transformations that work on any key columns.
- ``sources``: reading and writing Parquet, CSV and JDBC.
- ``plans``: business logic, as lazy DataFrames over the input tables.
- ``jobs`` and ``streaming``: batch and streaming jobs that write their results.
- ``queries``: every plan and job as a single call on a directory of input tables.
- ``cli``: the jobs, streams and queries as commands for a scheduler.
"""

__version__ = "0.1.0"
