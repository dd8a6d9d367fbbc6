import csv
from datetime import date, datetime

import pytest
from tests.builders import make_star_schema, make_trip, collect_sorted
from tripmart.reports import demand, duration, revenue
from tripmart.reports.queries import duration_percentiles, report_export

# Sort columns for each exported report; a leading minus sign means descending.
REPORT_ORDER = {
    "top_pickup_zones": ["year", "month", "-trips"],
    "top_dropoff_zones": ["year", "month", "-trips"],
    "revenue_by_borough": ["year", "month", "borough"],
    "tips_by_borough": ["year", "month", "borough"],
    "speed_by_band": ["borough", "band"],
    "duration_percentiles": ["-trips"],
    "trips_by_dow_hour": ["dow", "hh"],
    "peak_hours": ["-trips"],
}


def test_only_tip_report_includes_full_last_day_of_year(spark):
    star_schema = make_star_schema(
        spark, make_trip("2019-12-31 00:00:00"), make_trip("2019-12-31 00:00:01")
    )
    assert collect_sorted(revenue.borough_revenue(star_schema), "revenue_usd") == [
        (10.0,)
    ]
    assert collect_sorted(revenue.borough_tips(star_schema), "revenue_gross_usd") == [
        (20.0,)
    ]


def test_tip_percentage_is_null_without_tips_or_revenue(spark):
    trips = [
        make_trip(month=1, vendorid=1, tip_amount=None),
        make_trip(month=2, vendorid=2, total_amount=None),
        make_trip(month=3, vendorid=3, total_amount=0.0),
        make_trip(month=4, vendorid=4, total_amount=200.0, tip_amount=2.01),
    ]
    report_df = revenue.borough_tips(make_star_schema(spark, *trips))
    assert collect_sorted(
        report_df, "month", "tips_usd", "revenue_net_ex_tip_usd", "tip_pct"
    ) == [
        (1, 0.0, 10.0, None),
        (2, 1.0, None, None),
        (3, 1.0, -1.0, None),
        (4, 2.01, 197.99, 1.01),
    ]


def test_speed_is_total_distance_over_total_duration(spark):
    trips = [
        make_trip(minutes=10, trip_distance=1.0),
        make_trip(minutes=20, trip_distance=9.0),
        make_trip(minutes=0),
    ]
    assert collect_sorted(duration.borough_speed(make_star_schema(spark, *trips))) == [
        ("North", "day", 20.0)
    ]


def test_busiest_zones_breaks_ties_by_id_with_nulls_last(spark):
    star_schema = make_star_schema(
        spark, *(make_trip(pulocationid=zone_id) for zone_id in (None, 3, 2, 1))
    )
    top_zones_df = demand.busiest_zones(star_schema, "pu", count=3)
    assert [row.zone_id for row in top_zones_df.collect()] == [1, 2, 3]


def test_exact_percentiles_interpolate_between_valid_durations(spark):
    star_schema = make_star_schema(
        spark, *(make_trip(minutes=minutes) for minutes in (0, 1, 2, 3, 4, 240))
    )
    assert collect_sorted(duration.zone_percentiles(star_schema)) == [
        (1, 2.5, pytest.approx(3.7), 4)
    ]


def test_peak_concurrency_spans_midnight_and_back_to_back_trips_do_not_overlap(spark):
    minutes_by_start = {"01 22:00": 150, "01 23:00": 30, "01 23:30": 30, "03 23:00": 60}
    star_schema = make_star_schema(
        spark,
        *(
            make_trip(f"2019-03-{start}", minutes)
            for start, minutes in minutes_by_start.items()
        ),
    )
    assert collect_sorted(
        duration.daily_peak_concurrency(star_schema).drop("service_type")
    ) == [
        (date(2019, 3, 1), 2, datetime(2019, 3, 1, 23)),
        (date(2019, 3, 2), 1, datetime(2019, 3, 2)),
        (date(2019, 3, 3), 1, datetime(2019, 3, 3, 23)),
    ]
