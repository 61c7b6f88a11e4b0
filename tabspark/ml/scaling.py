"""Stages that turn numeric columns into a feature vector."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabspark.functions.sql_text import double_sql, finite_or_null_sql, quoted
from tabspark.functions.vectors import (
    FEATURES,
    assemble_vector,
    feature_names,
    with_vector,
)
from tabspark.ml.stage import FittedStage, Learner
from tabspark.sources.tables import require_columns


@dataclass(eq=False)
class FeatureAssembler(FittedStage):
    """Assembles the input columns into ``features`` without scaling."""

    columns: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns)
        return assemble_vector(df, self.columns)


@dataclass(eq=False)
class StandardScaler(Learner):
    """Computes each column's mean and population standard deviation (MLlib uses the sample standard deviation)."""

    columns: list[str]

    def _fit(self, df: DataFrame) -> StandardScalerModel:
        exprs = [finite_or_null_sql(name) for name in self.columns]
        means, stddevs, minimums = df.selectExpr(
            *[
                f"array({', '.join(f'{stat}({expr})' for expr in exprs)})"
                for stat in ("avg", "stddev_pop", "min")
            ]
        ).first()
        # Center constant columns on their exact value, since the computed mean can have rounding error.
        centers = [
            mean if stddev else minimum or 0.0
            for mean, stddev, minimum in zip(means, stddevs, minimums)
        ]
        return StandardScalerModel(
            list(self.columns), centers, [stddev or 1.0 for stddev in stddevs]
        )


@dataclass(eq=False)
class StandardScalerModel(FittedStage):
    """Writes each column's ``(value - mean) / deviation`` to ``features``, leaving the input columns unchanged."""

    columns: list[str]
    means: list[float]
    deviations: list[float]

    def in_place(self, df: DataFrame) -> DataFrame:
        """Replace the input columns with their scaled values."""
        return df.withColumns(
            dict(zip(self.columns, map(F.expr, self._scaled_sql(df))))
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        return with_vector(
            df, F.expr(f"array({', '.join(self._scaled_sql(df))})"), self.columns
        )

    def _scaled_sql(self, df: DataFrame) -> list[str]:
        require_columns(df, self.columns)
        return [
            f"({quoted(name)} - {double_sql(mean)}) / {double_sql(stddev)}"
            for name, mean, stddev in zip(self.columns, self.means, self.deviations)
        ]


@dataclass(eq=False)
class FeatureSelector(FittedStage):
    """Keeps only the named elements of ``features``, such as those selected by feature screening."""

    names: list[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        indices = map(feature_names(df).index, self.names)
        elements = ", ".join(f"{FEATURES}[{index}]" for index in indices)
        return with_vector(
            df, F.expr(f"CAST(array({elements}) AS array<double>)"), self.names
        )


@dataclass(eq=False)
class PolynomialFeatures(FittedStage):
    """Expands ``features`` into all polynomial terms up to ``degree``, ordered by degree and named like 'a*b'."""

    degree: int = 2

    def _transform(self, df: DataFrame) -> DataFrame:
        names = feature_names(df)
        terms = [
            factors
            for degree in range(1, self.degree + 1)
            for factors in combinations_with_replacement(range(len(names)), degree)
        ]
        products = ", ".join(
            " * ".join(f"{FEATURES}[{index}]" for index in factors) for factors in terms
        )
        term_names = ["*".join(names[index] for index in factors) for factors in terms]
        return with_vector(df, F.expr(f"array({products})"), term_names)
