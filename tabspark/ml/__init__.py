"""Preprocessing stages and supervised models that can be composed and persisted with ``pyspark.ml.Pipeline``.

Model input is passed between stages in the ``features`` vector column.
"""
