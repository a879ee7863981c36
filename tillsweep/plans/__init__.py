"""Batch jobs and analyses for the card scheme, organized by domain.

Each package contains DataFrame transformations and jobs that take explicit paths. Its `queries`
module wires them to a directory of input tables as functions of `(spark, data_dir)`.
"""
