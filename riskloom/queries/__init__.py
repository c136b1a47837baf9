"""Built-in queries over a directory containing the standard tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output use a new
path in the shared checkpoint directory. A ``*_SQL`` constant next to a query is its DuckDB SQL
reference implementation, which the tests use to verify the result.
"""
