import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    ZONES_WITH_INVALID_IDS,
    make_star_schema,
    make_trip,
    collect_sorted,
)
from tests.compare import compute_expected
from tripmart.learning import queries
from tripmart.learning.anomalies import score_anomalies
from tripmart.learning.forecast import backtest_forecast
from tripmart.learning.regression import DURATION_MODEL, TIP_MODEL, TRAINING_END
from tripmart.learning.rhythms import cluster_zones
from tripmart.periods import Period

CARD_KEY = "c4ca4238a0b923820dcc509a6f75849b"


@pytest.fixture(scope="module", params=["data_dir", "larger_dir"])
def sample(request):
    """Return an input directory and its expected fact rows, including zone IDs."""
    input_dir = request.getfixturevalue(request.param)
    return input_dir, compute_expected(input_dir, "zoned_trips").to_pandas()


def compute_relative_mae(scored_pdf, eligible_pdf, label_col, prediction_col):
    """Return the holdout MAE relative to a baseline that always predicts the training median."""
    is_training = eligible_pdf.pickup_datetime < TRAINING_END
    assert sorted(scored_pdf[label_col]) == sorted(
        eligible_pdf[label_col][~is_training]
    )
    assert (
        np.isfinite(scored_pdf[prediction_col]).all()
        and (scored_pdf[prediction_col] >= 0).all()
    )
    baseline_mae = (
        (scored_pdf[label_col] - eligible_pdf[label_col][is_training].median())
        .abs()
        .mean()
    )
    return (
        scored_pdf[label_col] - scored_pdf[prediction_col]
    ).abs().mean() / baseline_mae


def test_duration_model_excludes_holdout_from_training_and_scores_outliers(
    spark, tmp_path
):
    training_trips = [
        make_trip(minutes=4 * miles, trip_distance=float(miles))
        for miles in range(1, 20)
    ]
    slow_holdout_trips = [
        make_trip("2020-03-03 10:00:00", 200 + offset, trip_distance=5.0)
        for offset in range(30)
    ]
    outlier = make_trip(
        "2020-03-07 03:00:00", trip_distance=1e300, pulocationid=None, vendorid=None
    )
    fact_df = make_star_schema(
        spark, *training_trips, *slow_holdout_trips, outlier
    ).fact
    scored_df = DURATION_MODEL.backtest(fact_df, str(tmp_path / "model"))
    predictions = dict(collect_sorted(scored_df, "trip_distance", "predicted_minutes"))
    assert predictions[5.0] == pytest.approx(20, abs=1)
    assert 0 <= predictions[1e300] <= 239


def test_tip_model_trains_on_card_trips_without_total_amount_leakage(spark, tmp_path):
    card_trips = [
        make_trip(trip_distance=float(miles), tip_amount=float(miles))
        for miles in range(1, 20)
    ]
    cash_trips = [
        make_trip(vendorid=vendor_id, payment_type=2, tip_amount=0.0)
        for vendor_id in range(50)
    ]
    holdout_trips = [
        make_trip("2020-03-03 10:00:00", total_amount=total) for total in (5.0, 5000.0)
    ]
    invalid_trip = make_trip(
        "2020-03-03 10:00:00", minutes=-9, trip_distance=None, ratecodeid=None
    )
    refund = make_trip("2020-03-03 11:00:00", tip_amount=-1.0)
    fact_df = make_star_schema(
        spark, *card_trips, *cash_trips, *holdout_trips, invalid_trip, refund
    ).fact
    scored_df = TIP_MODEL.backtest(fact_df, str(tmp_path / "model"))
    low_total_tip, high_total_tip, invalid_trip_tip = (
        tip for _, tip in collect_sorted(scored_df, "trip_distance", "predicted_tip")
    )
    assert low_total_tip == high_total_tip == pytest.approx(2, abs=0.1)
    assert 0 <= invalid_trip_tip <= 200


def test_training_raises_without_eligible_trips(spark, tmp_path):
    with pytest.raises(ValueError, match="no trips"):
        DURATION_MODEL.train(
            make_star_schema(spark, make_trip(minutes=0)).fact, str(tmp_path / "model")
        )


def test_forecast_repeats_weekly_pattern_regardless_of_holdout_data(spark):
    tuesday_trips = [make_trip(f"2019-03-{day} 10:00:00") for day in ("05", "12")]
    spike_trips = [
        make_trip("2019-03-20 10:00:00", vendorid=vendor_id) for vendor_id in range(9)
    ]
    other_zone_trips = [
        make_trip(pulocationid=None),
        make_trip("2019-03-19 10:00:00", pulocationid=3),
    ]
    star_schema = make_star_schema(
        spark,
        *tuesday_trips,
        *spike_trips,
        *other_zone_trips,
        zone_rows=ZONES_WITH_INVALID_IDS,
    )
    start, split, end = (datetime(2019, 3, day) for day in (5, 19, 21))
    forecast_df = backtest_forecast(
        star_schema, Period(start, split), Period(split, end)
    )
    assert collect_sorted(forecast_df) == [
        (1, date(2019, 3, 19), 0, 1.0),
        (1, date(2019, 3, 20), 9, 0.0),
    ]


def test_clustering_groups_matching_demand_profiles_and_skips_low_volume_zones(spark):
    pickup_counts = {(1, "08"): 10, (2, "08"): 30, (3, "23"): 9, (None, "23"): 10}
    trips = [
        make_trip(f"2019-03-05 {hour}:00:00", vendorid=vendor_id, pulocationid=zone_id)
        for (zone_id, hour), count in pickup_counts.items()
        for vendor_id in range(count)
    ]
    clusters_df = cluster_zones(
        make_star_schema(spark, *trips, zone_rows=ZONES_WITH_INVALID_IDS)
    )
    assert collect_sorted(clusters_df) == [(1, 10, 0, 0.0), (2, 30, 0, 0.0)]


def test_anomaly_scoring_identifies_outlier_measure(spark):
    rng = random.Random(3)

    def make_normal_trip(miles):
        minutes, total = (rate * miles * rng.uniform(0.9, 1.1) for rate in (5, 4))
        return make_trip(minutes=minutes, trip_distance=miles, total_amount=total)

    anomalous_trips = [
        make_trip(vendorid=10, minutes=50, trip_distance=1.0, total_amount=40.0),
        make_trip(vendorid=11, minutes=5, trip_distance=10.0, total_amount=40.0),
        make_trip(vendorid=12, minutes=50, trip_distance=10.0, total_amount=4.0),
    ]
    incomplete_trip = make_trip(
        vendorid=13, minutes=50, trip_distance=None, total_amount=None
    )
    normal_trips = [make_normal_trip(rng.uniform(1, 15)) for _ in range(400)]
    scored_df = score_anomalies(
        make_star_schema(spark, *normal_trips, *anomalous_trips, incomplete_trip).fact
    )
    assert scored_df.where("anomaly_score >= 0").count() == 404
    flagged = collect_sorted(
        scored_df.where("is_anomaly"), "vendor_id", "suspect_measure"
    )
    assert flagged == [
        (10, "trip_distance"),
        (11, "trip_minutes"),
        (12, "total_amount"),
    ]
