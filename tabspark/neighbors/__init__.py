"""Neighbor joins by Euclidean distance on the ``features`` vector column. IDs must be unique integers."""
