"""Predefined queries over a directory of input tables, with one package per topic.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame, using the parameters of
the published report. Queries that write files also accept an ``output_dir``, which defaults to a new
directory under the shared scratch directory. To use other parameters, call the underlying operator or plan.

Queries that can be expressed in plain SQL have a DuckDB SQL file of the same name in their package. That
file is the reference definition, and the tests check the Spark output against it.
"""
