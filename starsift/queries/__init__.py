"""Built-in queries: each takes a session and a directory of input tables and returns a DataFrame.

Inputs are never modified. Queries that write data use a new warehouse under
``spark.checkpoint.dir`` and read their results back from it. To work with a persistent
warehouse, call the functions in ``starsift.plans`` and ``starsift.streaming`` instead.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL for the tests.
"""
