"""Predefined queries over a directory of input tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables, topics or progress use a new directory under `spark.checkpoint.dir`.
Each module has a companion `<module>_sql` that defines the expected results independently, as DuckDB SQL
over the same tables.
"""
