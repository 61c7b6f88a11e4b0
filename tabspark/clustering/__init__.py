"""Clustering, cluster evaluation and embedding on the ``features`` vector column. Ids must be unique integers."""
