"""Jobs that apply the operators to the tables in a data folder.

Every job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write tables
also take ``out_dir``; without it they write to a new folder under ``spark.checkpoint.dir``. The
``sql`` folder contains equivalent DuckDB SQL queries where possible.
"""
