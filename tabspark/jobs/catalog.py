"""Registry of jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from tabspark.jobs import (
    biopsy_features,
    biopsy_models,
    districts,
    film_lists,
    flower_clusters,
    flower_models,
    flower_neighbors,
    matrices,
    movie_files,
    movies,
    passengers,
    saved_forest,
    screening,
    streams,
    survival,
)

MODULES = [
    matrices,
    movies,
    movie_files,
    passengers,
    survival,
    districts,
    film_lists,
    screening,
    flower_neighbors,
    flower_clusters,
    flower_models,
    biopsy_features,
    biopsy_models,
    saved_forest,
    streams,
]


def all_jobs(
    modules: Sequence[ModuleType] = MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(member).parameters), None) == "spark"
    }
