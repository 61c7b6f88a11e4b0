"""Numeric dataset definitions and common preprocessing for the modeling jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabspark.functions.numbers import all_finite
from tabspark.ml.scaling import StandardScalerModel, StandardScaler
from tabspark.operators.sampling import train_test_split
from tabspark.sources.tables import prepare_labeled_table, read_table


@dataclass(frozen=True)
class Dataset:
    """A table with an ID, numeric features and a label. Splits are stratified when ``classes`` is set."""

    table: str
    id_col: str
    features: list[str]
    label: str
    classes: tuple[int, ...] | None = None
    test_share: float = 0.2

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the full table."""
        return read_table(spark, data_dir, self.table)

    def measured(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the rows whose features are all finite, including unlabeled rows."""
        return self.read(spark, data_dir).filter(all_finite(self.features))

    def labeled(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the rows with finite features and a valid label."""
        return prepare_labeled_table(
            self.read(spark, data_dir),
            self.id_col,
            self.features,
            self.label,
            self.classes,
        )

    def split(self, spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
        """Split the labeled rows into training and test sets."""
        stratify_col = self.label if self.classes else None
        return train_test_split(
            self.labeled(spark, data_dir),
            self.id_col,
            self.test_share,
            stratify=stratify_col,
        )

    def scaling(self, df: DataFrame) -> StandardScalerModel:
        """Fit a standard scaler on the feature columns of ``df``."""
        return StandardScaler(self.features).fit(df)

    def standardized(self, df: DataFrame) -> DataFrame:
        """Fit a standard scaler on ``df`` and add the scaled vector as ``features``."""
        return self.scaling(df).transform(df)


# The ten properties measured in a tissue sample, each given as a mean, an error and a worst value.
_TISSUE_PROPERTIES = [
    "radius",
    "texture",
    "perimeter",
    "area",
    "smoothness",
    "compactness",
    "concavity",
    "concave_points",
    "symmetry",
    "fractal_dimension",
]

BIOPSIES = Dataset(
    table="biopsies",
    id_col="biopsy_id",
    features=[
        pattern.format(name)
        for pattern in ("mean_{}", "{}_error", "worst_{}")
        for name in _TISSUE_PROPERTIES
    ],
    label="diagnosis",
    classes=(0, 1),
    test_share=0.25,
)
DISTRICTS = Dataset(
    table="districts",
    id_col="district_id",
    features=[
        "med_inc",
        "house_age",
        "ave_rooms",
        "ave_bedrms",
        "population",
        "ave_occup",
        "latitude",
        "longitude",
    ],
    label="med_house_val",
)
FLOWERS = Dataset(
    table="flowers",
    id_col="flower_id",
    features=["sepal_length", "sepal_width", "petal_length", "petal_width"],
    label="true_label",
)
