"""Pickup-based partitioning of stored trips. Rewrites always operate on whole partitions.

A daily partition holds one service's pickups for one day, e.g. 201903051 for yellow on 5 March
2019. To avoid small files, a sparse month is stored as one monthly partition, e.g. 201903000.
Either way, two files overlap by at most one day. Spark cannot skip Parquet data on a
``timestamp_ntz`` filter, so ``pickup_part`` prunes directories and ``pickup_date`` prunes row
groups and pages.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, expr, struct, to_date, when

from tripmart.functions.times import month_key
from tripmart.schemas import SERVICES
from tripmart.storage.warehouse import Table, Warehouse

HELPER_COLUMNS = {"pickup_date": "date", "pickup_part": "int"}
CLUSTER_ORDER = ["pickup_part", "pickup_date", "pu_zone_sk", "pickup_datetime"]
CLUSTER_KEY = [*CLUSTER_ORDER, "trip_sk"]
PARTITIONS_PER_MONTH = 1000

# A month with fewer trips is sparse. The lower threshold suits update-heavy tables.
THIN_ROWS, THIN_ROWS_IF_REVISED = 50_000, 2500
# Months with at most this many service days stay split, as a few small files add little overhead.
MAX_UNMERGED_DAYS = 8
# A service day with at least this many trips is large enough to span multiple files.
LARGE_DAY_ROWS = 1000

# Trip counts keyed by `service_day`. The valid pickup period spans about 12,000 service days.
DayCounts = Mapping[int, int]


def service_day() -> Column:
    """Return an integer key encoding a trip's pickup date and service."""
    names = ", ".join(f"'{service.name}'" for service in SERVICES)
    offset_sql = (
        f"day(pickup_datetime) * 10 + int(array_position(array({names}), service_type))"
    )
    return month_key("pickup_datetime") * PARTITIONS_PER_MONTH + expr(offset_sql)


def month_partition(partition: Column | int) -> Column | int:
    """Return the monthly partition key for the given partition's month."""
    return partition - partition % PARTITIONS_PER_MONTH


def resolve_partition(partitions: Collection[int], day: Column) -> Column:
    """Return a service day's monthly partition if it is in ``partitions``, otherwise the day."""
    months = [part for part in partitions if part == month_partition(part)]
    return when(_is_in(month_partition(day), months), month_partition(day)).otherwise(
        day
    )


def in_partitions(partitions: Collection[int], day: Column) -> Column:
    """Check whether a service day or partition falls within one of ``partitions``."""
    return _is_in(resolve_partition(partitions, day), partitions)


def stored_in_partitions(partitions: Collection[int]) -> Column:
    """Check whether ``pickup_part`` is in ``partitions``, which may hold thousands of values."""
    return expr(
        f"pickup_part IN ({', '.join(map(str, partitions))})" if partitions else "false"
    )


def count_trips_by_day(trips: DataFrame) -> DayCounts:
    """Count trips per service day, for reuse by the functions below that accept `DayCounts`."""
    day_counts = trips.groupBy(service_day().alias("day")).count()
    months = day_counts.groupBy(month_partition(col("day"))).agg(
        collect_list(struct("day", "count"))
    )
    return {
        day: count
        for _, pairs in months.collect()
        for day, count in pairs
        if day is not None
    }


def find_sparse_months(
    trips: DataFrame | DayCounts, sparse_threshold: int = THIN_ROWS
) -> set[int]:
    """Return the months that should each be stored as a single partition."""
    return {
        month
        for month, days in _group_counts_by_month(trips).items()
        if _is_sparse_month(days, sparse_threshold)
    }


def find_large_days(trips: DataFrame | DayCounts) -> list[int]:
    """Return the daily partitions that hold, or would hold, at least `LARGE_DAY_ROWS` trips."""
    if isinstance(trips, Mapping):
        return [day for day, count in trips.items() if count >= LARGE_DAY_ROWS]
    counts = (
        trips.filter(f"pickup_part % {PARTITIONS_PER_MONTH} > 0")
        .groupBy("pickup_part")
        .count()
    )
    return (
        counts.filter(f"count >= {LARGE_DAY_ROWS}")
        .agg(collect_list("pickup_part"))
        .first()[0]
    )


def find_target_partitions(
    warehouse: Warehouse,
    table: Table,
    trips: DataFrame | DayCounts,
    sparse_threshold: int = THIN_ROWS,
) -> list[int]:
    """Return the existing or new table partitions that these trips' service days map to."""
    existing = warehouse.partitions(table)
    split_months = get_split_months(existing)
    partitions = []
    for month, days in _group_counts_by_month(trips).items():
        is_monthly = month not in split_months and (
            month in existing or _is_sparse_month(days, sparse_threshold)
        )
        partitions += [month] if is_monthly else days
    return sorted(partitions)


def get_split_months(partitions: Collection[int]) -> set[int]:
    """Return the months that have daily partitions in ``partitions``."""
    return {
        month_partition(part) for part in partitions if part != month_partition(part)
    }


def with_helper_columns(trips: DataFrame, unsplit_months: Collection[int]) -> DataFrame:
    helper_columns = {
        "pickup_date": to_date("pickup_datetime"),
        "pickup_part": resolve_partition(unsplit_months, service_day()),
    }
    return trips.withColumns(helper_columns)


def cluster_by_pickup(trips: DataFrame, unsplit_months: Collection[int]) -> DataFrame:
    """Add the helper columns and cluster stored rows by partition, day, zone and time.

    Range partitioning balances task sizes, and including ``trip_sk`` lets it split even trips with
    the same pickup time and zone.
    """
    with_helpers = with_helper_columns(trips, unsplit_months)
    return with_helpers.repartitionByRange(*CLUSTER_KEY).sortWithinPartitions(
        *CLUSTER_KEY
    )


def recluster(
    trips: DataFrame,
    unsplit_months: Collection[int],
    scattered: Collection[int] | None = None,
) -> DataFrame:
    """Like `cluster_by_pickup`, for rows with helper columns read from pickup-clustered files.

    Only the ``scattered`` partitions are shuffled, to compact their few rows into one file; other
    rows stay in the tasks that read them. By default, trips are counted and all partitions except
    large days are shuffled.
    """
    skip_shuffle = (
        stored_in_partitions(find_large_days(trips))
        if scattered is None
        else ~stored_in_partitions(scattered)
    )
    compacted = cluster_by_pickup(trips.filter(~skip_shuffle), unsplit_months)
    return (
        trips.filter(skip_shuffle)
        .unionByName(compacted)
        .sortWithinPartitions(*CLUSTER_KEY)
    )


def _group_counts_by_month(trips: DataFrame | DayCounts) -> dict[int, DayCounts]:
    """Group service-day trip counts by pickup month."""
    counts = trips if isinstance(trips, Mapping) else count_trips_by_day(trips)
    counts_by_month = defaultdict(dict)
    for day, count in counts.items():
        counts_by_month[month_partition(day)][day] = count
    return counts_by_month


def _is_sparse_month(day_counts: DayCounts, sparse_threshold: int) -> bool:
    return (
        sum(day_counts.values()) < sparse_threshold
        and len(day_counts) > MAX_UNMERGED_DAYS
    )


def _is_in(column: Column, values: Collection[int]) -> Column:
    return column.isin(list(values))
