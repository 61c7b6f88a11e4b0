"""Readers and writers for tables, CSV files, directory trees, reports and models."""
