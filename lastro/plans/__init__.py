"""Predefined pipelines (plans) that run on a directory of input tables.

Each plan takes a SparkSession and the input directory and returns a DataFrame. Plans that write
output accept an `output_dir`, which defaults to a new shared directory. Tables missing from the
output directory are initialised from the corresponding input tables.

The `sql` directory contains equivalent plain SQL queries as an independent check.
"""
