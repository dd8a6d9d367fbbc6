"""Detect multivariate outliers in trip distance, duration and total amount.

Ten miles, two minutes and forty dollars each pass the cleaning rules, but are implausible together.
On a log scale, normal trips form one narrow distribution. A trip's anomaly score is its Mahalanobis
distance from that distribution, in standard deviations.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import asinh, col, when

from tripmart.storage.scratch import materialize

MEASURES = ("trip_distance", "trip_minutes", "total_amount")
ANOMALY_THRESHOLD = 6.0

# Refits exclude trips scoring above this threshold, so outliers do not inflate the covariance.
_INLIER_THRESHOLD = 4.0
_REFITS = 2
_BINS_PER_UNIT = 50
# Keeps the standard deviation at one bin width or more, even if a measure is constant.
_COVARIANCE_REGULARIZATION = _BINS_PER_UNIT**-2

_AXES = range(len(MEASURES))
_FEATURE_COLUMNS = [f"_x{axis}" for axis in _AXES]


def score_anomalies(fact: DataFrame) -> DataFrame:
    """Score every trip and, for each anomaly, identify the measure most likely to be wrong."""
    columns = ["trip_sk", "service_type", "vendor_id", "pickup_datetime", *MEASURES]
    trips = _with_scaled_features(materialize(fact.select(*columns)))
    # Fit on a fine-grained histogram so that refits do not rescan the trips.
    rounded = (
        f"rint({x} * {_BINS_PER_UNIT}) / {_BINS_PER_UNIT} AS {x}"
        for x in _FEATURE_COLUMNS
    )
    complete_trips = trips.dropna(subset=list(MEASURES))
    histogram = materialize(
        complete_trips.selectExpr(*rounded).groupBy(*_FEATURE_COLUMNS).count()
    )
    model = _Cloud.of(histogram)
    for _ in range(_REFITS):
        model = _Cloud.of(
            model.score(histogram).filter(col("anomaly_score") <= _INLIER_THRESHOLD)
        )
    is_anomaly = col("anomaly_score") > ANOMALY_THRESHOLD
    return model.score(trips).select(
        *columns,
        "anomaly_score",
        is_anomaly.alias("is_anomaly"),
        when(is_anomaly, col("worst_measure")).alias("suspect_measure"),
    )


def _with_scaled_features(trips: DataFrame) -> DataFrame:
    """Add the ``asinh`` of each measure, a log-like transform that accepts zero and negatives.

    Each measure is first divided by its median nonzero magnitude, so scores are unit-independent.
    """
    medians = trips.selectExpr(
        *(f"percentile_approx(nullif(abs({name}), 0), 0.5, 1000)" for name in MEASURES)
    ).first()
    scaled = (
        asinh(col(name) / (median or 1)) for name, median in zip(MEASURES, medians)
    )
    return trips.withColumns(dict(zip(_FEATURE_COLUMNS, scaled)))


@dataclass(frozen=True)
class _Cloud:
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, bins: DataFrame) -> "_Cloud":
        """Estimate the mean and covariance from histogram bins weighted by ``count``."""
        terms = [
            *_FEATURE_COLUMNS,
            *(f"{x} * {y}" for x, y in product(_FEATURE_COLUMNS, repeat=2)),
        ]
        moments = bins.selectExpr(
            *(f"zeroifnull(sum(count * {x}) / sum(count))" for x in terms)
        )
        mean, *second_moments = np.reshape(moments.first(), (-1, len(_AXES)))
        return cls(
            mean,
            second_moments
            - np.outer(mean, mean)
            + _COVARIANCE_REGULARIZATION * np.eye(len(_AXES)),
        )

    def score(self, trips: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``worst_measure``, the measure least explained by the others.

        Only non-null measures contribute; a trip scores 0 if all of its measures are null.
        """
        non_null_mask = " + ".join(f"nvl2(_x{i}, {1 << i}, 0)" for i in _AXES)
        precisions = [self._precision(mask) for mask in range(1 << len(_AXES))]
        deviations = (
            f"zeroifnull(_x{i} - {self.mean[i]}D) AS _offset{i}" for i in _AXES
        )
        weighted_deviations = (
            " + ".join(f"_precision[{i}][{j}] * _offset{j}" for j in _AXES)
            + f" AS _pull{i}"
            for i in _AXES
        )
        squared_score = " + ".join(f"_pull{i} * _offset{i}" for i in _AXES)
        squared_residuals = ", ".join(
            f"struct(try_divide(pow(_pull{i}, 2), _precision[{i}][{i}]) AS size, '{name}' AS name)"
            for i, name in enumerate(MEASURES)
        )
        return (
            trips.selectExpr(
                "*",
                *deviations,
                f"{_array_literal(precisions)}[{non_null_mask}] AS _precision",
            )
            .selectExpr("*", *weighted_deviations)
            .selectExpr(
                *trips.columns,
                f"sqrt(abs({squared_score})) AS anomaly_score",
                f"greatest({squared_residuals}).name AS worst_measure",
            )
        )

    def _precision(self, mask: int) -> np.ndarray:
        """Return the inverse covariance of the measures in the bitmask, with zeros elsewhere."""
        selected_axes = [axis for axis in _AXES if mask >> axis & 1]
        precision = np.zeros_like(self.covariance)
        block = np.ix_(selected_axes, selected_axes)
        precision[block] = np.linalg.inv(self.covariance[block])
        return precision


def _array_literal(values) -> str:
    """Format a nested numeric array as a SQL literal."""
    return (
        f"array({', '.join(map(_array_literal, values))})"
        if np.ndim(values)
        else f"{values}D"
    )
