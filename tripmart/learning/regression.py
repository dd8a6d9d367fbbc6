"""Regression models for trip duration and tip amount.

Both are linear regressions on a log-transformed target. This estimates a typical value that is
robust to a few outliers, and the normal equations are solved in a fixed number of scans.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, log1p

from tripmart.functions.times import timestamp_ntz_literal
from tripmart.models.codes import AIRPORT_RATE, CARD_PAYMENT, key_expression
from tripmart.models.fact import BUSINESS_KEY, PLAUSIBLE_MINUTES
from tripmart.storage.scratch import materialize

TRAINING_END = datetime(2019, 10, 1)

# By default, longer distances are treated as meter errors.
MAX_MILES = 100


@dataclass(frozen=True)
class TripRegression:
    """A regression specification: a SQL row filter, input columns and SQL feature expressions.

    ``ceiling`` is the optional upper bound on the target value of an eligible trip.
    """

    target: str
    prediction: str
    ceiling: float | None
    trips: str
    inputs: tuple[str, ...]
    features: tuple[str, ...]

    def train(self, fact: DataFrame, path: str) -> None:
        """Fit the model on the eligible trips in ``fact`` and save it to ``path``.

        The model and its features are saved as one SQL expression, so scoring needs no vectors and
        avoids training-serving skew.
        """
        trips = materialize(fact.filter(self.trips).select(self.target, *self.inputs))
        if trips.isEmpty():
            raise ValueError(f"there are no trips to learn {self.target} from")
        features = [f"coalesce(double({feature}), 0)" for feature in self.features]
        # Zero out constant features, or the solver would fit their floating-point noise.
        has_variance = trips.selectExpr(
            *(f"min({x}) < max({x})" for x in features)
        ).first()
        features = [
            x if is_used else "0D"
            for x, is_used in zip(features, has_variance, strict=True)
        ]
        training_data = trips.select(
            array_to_vector(expr(f"array({', '.join(features)})")).alias("features"),
            log1p(self.target).alias("label"),
        )
        model = LinearRegression(solver="normal", regParam=1e-3).fit(training_data)

        terms = (
            f"{weight}D * {x}"
            for weight, x in zip(model.coefficients, features, strict=True)
        )
        estimate = f"expm1({model.intercept}D + {' + '.join(terms)})"
        formula = f"least(greatest({estimate}, 0), {self.ceiling or 'NULL'}) AS {self.prediction}"
        SQLTransformer(statement=f"SELECT *, {formula} FROM __THIS__").save(path)

    def score(self, fact: DataFrame, path: str) -> DataFrame:
        """Score the eligible trips with the saved model, returning actual and predicted values."""
        scored = SQLTransformer.load(path).transform(fact.filter(self.trips))
        return scored.select(*BUSINESS_KEY, self.target, self.prediction)

    def backtest(
        self, fact: DataFrame, path: str, cutoff: datetime = TRAINING_END
    ) -> DataFrame:
        """Train on pickups before ``cutoff`` and score the later ones."""
        is_training = col("pickup_datetime") < timestamp_ntz_literal(cutoff)
        self.train(fact.filter(is_training), path)
        return self.score(fact.filter(~is_training), path)


def _log_spline_features(column: str, max_value: float) -> list[str]:
    """Return log and squared-log features, plus an indicator for null or out-of-range values."""
    log_expr = f"if({column} > 0 AND {column} <= {max_value}, log1p({column}), NULL)"
    return [log_expr, f"{log_expr} * {log_expr}", f"isnull({log_expr})"]


def _daily_fourier_features(num_harmonics: int) -> list[str]:
    """Return Fourier terms with 1 to ``num_harmonics`` cycles per day, to capture rush hours."""
    return [
        f"{trig_func}(hour(pickup_datetime) * {harmonic} * pi() / 12)"
        for harmonic in range(1, num_harmonics + 1)
        for trig_func in ("sin", "cos")
    ]


def duration_model(max_miles: float = MAX_MILES) -> TripRegression:
    """Define the duration model for plausible trips.

    Distances above ``max_miles`` are treated as missing.
    """
    return TripRegression(
        target="trip_minutes",
        prediction="predicted_minutes",
        ceiling=PLAUSIBLE_MINUTES[1],
        trips="trip_minutes BETWEEN {} AND {} AND trip_distance > 0".format(
            *PLAUSIBLE_MINUTES
        ),
        inputs=(
            "trip_distance",
            "pickup_datetime",
            "pu_zone_sk",
            "do_zone_sk",
            "service_type",
        ),
        features=(
            *_log_spline_features("trip_distance", max_miles),
            *_daily_fourier_features(4),
            "weekday(pickup_datetime) >= 5",
            "pu_zone_sk = do_zone_sk",
            "service_type = 'green'",
        ),
    )


def tip_model(max_miles: float = MAX_MILES) -> TripRegression:
    """Define the tip model for card payments, the only ones with recorded tips.

    Distances above ``max_miles`` are treated as missing. The total amount includes the tip, so it
    is excluded to avoid target leakage.
    """
    return TripRegression(
        target="tip_amount",
        prediction="predicted_tip",
        ceiling=None,
        trips=f"payment_type_sk = {key_expression(CARD_PAYMENT)} AND tip_amount >= 0",
        inputs=("trip_distance", "trip_minutes", "ratecode_sk", "service_type"),
        features=(
            *_log_spline_features("trip_distance", max_miles),
            *_log_spline_features("trip_minutes", PLAUSIBLE_MINUTES[1]),
            f"ratecode_sk = {key_expression(AIRPORT_RATE)}",
            "service_type = 'green'",
        ),
    )


DURATION_MODEL = duration_model()
TIP_MODEL = tip_model()
