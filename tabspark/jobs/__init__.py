"""Runnable jobs. Each takes a SparkSession and an input path and returns its main result as a DataFrame.

The input is a directory of Parquet tables unless documented otherwise. Jobs that also write tables,
reports or models take an ``output_dir``; rerunning a job overwrites its previous output there.
"""
