"""Tree ensembles trained on histograms that Spark aggregates over all rows."""
