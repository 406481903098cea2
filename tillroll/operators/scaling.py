"""Z-scores using the population standard deviation; MLlib's scaler uses the sample estimate."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, stddev_pop

from tillroll.functions.numbers import NOISE_DIGITS


class FeatureScale(NamedTuple):
    """The mean and standard deviation of one feature; ``deviation`` is 0 for a constant feature."""

    feature: str
    mean: float
    deviation: float

    def z_score(self) -> Column:
        """Return the feature's z-score as ``z_<feature>``, or 0 if the feature is constant."""
        value = F.col(self.feature).cast("double")
        score = (
            (value - self.mean) / self.deviation if self.deviation else F.abs(value) * 0
        )
        return score.alias(f"z_{self.feature}")


def fit_scales(df: DataFrame, features: Sequence[str]) -> list[FeatureScale]:
    """Compute each feature's mean and standard deviation in one pass.

    A standard deviation within floating-point error is treated as 0.
    """
    feature_cols = [F.col(feature).cast("double") for feature in features]
    moments = df.agg(
        *[array(avg(col), stddev_pop(col)) for col in feature_cols]
    ).first()
    scales = []
    for feature, feature_moments in zip(features, moments):
        mean, stddev = (moment or 0.0 for moment in feature_moments)
        is_constant = stddev <= abs(mean) * 10.0**-NOISE_DIGITS
        scales.append(FeatureScale(feature, mean, 0.0 if is_constant else stddev))
    return scales


def standardize_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Drop rows with missing ``features`` and add a ``z_<feature>`` column for each feature."""
    complete_rows = df.dropna(subset=list(features))
    return complete_rows.select(
        "*", *[scale.z_score() for scale in fit_scales(complete_rows, features)]
    )
