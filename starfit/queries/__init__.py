"""Predefined queries over a folder of input tables, each a function of `(spark, data_dir)`.

They call the operators and jobs with default parameters. Queries that write tables use a new
folder under `spark.checkpoint.dir`; to choose the output folder, call the underlying job directly.

Each module has a companion `*_sql` module with DuckDB SQL reference implementations, written from
the definitions of the results and without the Spark optimisations. The tests compare the two.
"""
