"""Execution patterns shared by the operators, built on the public DataFrame API."""
