"""The trip fact table: one row per trip, from its latest load, with dimension surrogate keys."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr

from tripmart.functions.keys import fingerprint, row_hash, surrogate_key
from tripmart.functions.times import minutes_between
from tripmart.models.codes import CODE_SETS, CodeSet
from tripmart.models.parts import (
    CLUSTER_KEY,
    CLUSTER_ORDER,
    HELPER_COLUMNS,
    THIN_ROWS,
    DayCounts,
    cluster_by_pickup,
    service_day,
    find_sparse_months,
    with_helper_columns,
)
from tripmart.models.silver import clean_trips
from tripmart.models.staging import TRIP_COLUMNS, stage_all
from tripmart.models.zones import DIM_ZONE, build_dim_zone
from tripmart.operators.dedup import (
    keep_latest,
    keep_latest_sorted,
    get_partition_exprs,
)
from tripmart.operators.joins import broadcast_lookup, is_lookup
from tripmart.operators.spread import (
    ROWS_PER_TASK,
    TASK_COLUMN,
    repartition_by_counts,
    estimate_task_count,
)
from tripmart.session import run_concurrently, small_scans
from tripmart.sources.inputs import Inputs
from tripmart.storage.scratch import workspace
from tripmart.storage.warehouse import HIGH_COMPRESSION_CODEC, Table, Warehouse

FACT_COLUMNS = {
    "trip_sk": "string",
    "pu_zone_sk": "string",
    "do_zone_sk": "string",
    "payment_type_sk": "string",
    "ratecode_sk": "string",
    "vendor_id": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "total_amount": "double",
    "tip_amount": "double",
    "trip_minutes": "bigint",
    "service_type": "string",
    "year": "int",
    "month": "int",
}
FCT_TRIPS = Table(
    "fct_trips",
    {**FACT_COLUMNS, **HELPER_COLUMNS},
    "pickup_part",
    HIGH_COMPRESSION_CODEC,
)

# Dimensions that map codes to surrogate keys. Missing ones fall back to the built-in codes.
CodeDimensions = Mapping[CodeSet, DataFrame] | None

# Identifies a trip in the fact: the staged TRIP_COLUMNS, with surrogate keys for ids and codes.
BUSINESS_KEY = [
    "service_type",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pu_zone_sk",
    "do_zone_sk",
    "payment_type_sk",
    "ratecode_sk",
    "trip_distance",
    "total_amount",
]

# Deduplication keeps the row that sorts highest by these columns.
SURVIVOR_ORDER = [
    "ingest_ts",
    "run_id",
    "year",
    "month",
    "tip_amount",
    "passenger_count",
]

# Spark sorts by this key. With pickup time first, comparisons rarely need the other columns.
_MERGE_KEY = sorted(TRIP_COLUMNS, key=lambda name: name != "pickup_datetime")
# Partitioning key for the write. Duplicates of a trip have the same values in these columns.
_SHUFFLE_KEY = list(
    dict.fromkeys(["pickup_part", "pickup_date", "pu_location_id", *_MERGE_KEY])
)
# Sort order within a task, which keeps duplicates of a trip adjacent.
_STORED_KEY = list(dict.fromkeys([*CLUSTER_ORDER, *_MERGE_KEY]))
# `clean_trips` columns on which duplicates match, whichever ids and codes the dimensions contain.
_UNKEYED_COLUMNS = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_distance_clean",
    "total_amount_clean",
]

# A duration outside this range means an immediate cancellation or a meter left running.
PLAUSIBLE_MINUTES = (1, 239)


def has_valid_duration() -> Column:
    return col("trip_minutes").between(*PLAUSIBLE_MINUTES)


def has_both_zones() -> Column:
    return expr("pu_zone_sk IS NOT NULL AND do_zone_sk IS NOT NULL")


def build_fact(
    cleaned: DataFrame, dim_zone: DataFrame, code_dims: CodeDimensions = None
) -> DataFrame:
    """Build the fact table from `clean_trips` rows. Silver label columns are ignored if present."""
    return deduplicate_trips(cleaned, dim_zone, code_dims).selectExpr(*FACT_COLUMNS)


def deduplicate_trips(
    cleaned: DataFrame, dim_zone: DataFrame, code_dims: CodeDimensions = None
) -> DataFrame:
    """Return deduplicated fact rows, retaining their source ids, codes and lineage columns.

    Rows are deduplicated on ids and codes before the 32-character surrogate keys are added. This
    is equivalent to deduplicating on the keys, and keeps rows narrow in the only shuffle.
    """
    trips = keep_latest(
        normalize_for_dedup(cleaned, dim_zone, code_dims), _MERGE_KEY, SURVIVOR_ORDER
    )
    return _with_surrogate_keys(trips, dim_zone, code_dims)


def _with_surrogate_keys(
    trips: DataFrame, dim_zone: DataFrame, code_dims: CodeDimensions
) -> DataFrame:
    derived_columns = {
        "trip_sk": fingerprint(TRIP_COLUMNS),
        "trip_minutes": minutes_between("pickup_datetime", "dropoff_datetime"),
        **{
            code_set.key_column: code_set.key()
            for code_set in _get_builtin_code_sets(code_dims)
        },
    }
    lookups = _build_key_lookups(dim_zone, code_dims).items()
    missing = {
        (name, key): lookup
        for (name, key), lookup in lookups
        if key not in trips.columns
    }
    return _join_keys(trips, missing).withColumns(derived_columns)


def normalize_for_dedup(
    cleaned: DataFrame, dim_zone: DataFrame, code_dims: CodeDimensions = None
) -> DataFrame:
    """Prepare rows for deduplication: use cleaned measures and null out unknown ids and codes."""
    lookups = _build_key_lookups(dim_zone, code_dims)
    normalized_columns = {
        "trip_distance": col("trip_distance_clean"),
        "total_amount": col("total_amount_clean"),
        **{name: expr(f"if({key} IS NULL, NULL, {name})") for name, key in lookups},
        **{
            code_set.column: code_set.listed_code()
            for code_set in _get_builtin_code_sets(code_dims)
        },
    }
    normalized = _join_keys(cleaned, lookups).withColumns(normalized_columns)
    return normalized.selectExpr(*TRIP_COLUMNS, *SURVIVOR_ORDER)


def _get_builtin_code_sets(code_dims: CodeDimensions) -> list[CodeSet]:
    return [code_set for code_set in CODE_SETS if code_set not in (code_dims or {})]


def _build_key_lookups(
    dim_zone: DataFrame, code_dims: CodeDimensions
) -> dict[tuple[str, str], DataFrame]:
    """Map each (id column, surrogate key column) pair to a lookup with one key per known id."""
    zones = broadcast_lookup(dim_zone.groupBy("zone_id").agg(F.min("zone_sk")))
    lookups = {
        (f"{prefix}_location_id", f"{prefix}_zone_sk"): zones for prefix in ("pu", "do")
    }
    for code_set, dimension in (code_dims or {}).items():
        lookup = dimension.groupBy(code_set.column).agg(F.min(code_set.key_column))
        lookups[code_set.column, code_set.key_column] = broadcast_lookup(lookup)
    return lookups


def _join_keys(
    trips: DataFrame, lookups: Mapping[tuple[str, str], DataFrame]
) -> DataFrame:
    for (id_column, key_column), lookup in lookups.items():
        trips = trips.join(lookup.toDF(id_column, key_column), id_column, "left")
    return trips


@dataclass(frozen=True)
class TripStats:
    """Rows per service day (``copies``) and estimated distinct trips per skewed day (``crowded``).

    A day is skewed if its duplicates alone could fill a task.
    """

    copies: DayCounts
    crowded: DayCounts


def collect_trip_stats(cleaned: DataFrame) -> TripStats:
    """Collect daily stats for `clean_trips` rows in one pass. They are valid for any dimensions."""
    return _compute_daily_stats(cleaned, _UNKEYED_COLUMNS)


@dataclass(frozen=True)
class FactSources:
    """The inputs to `build_fact`, for building a fact table that will be written to storage.

    Duplicates share a pickup, so one shuffle and one sort of narrow rows both deduplicate and
    cluster them. With precomputed stats (``census``), the cleaned rows are read only for that
    shuffle. Otherwise they are counted and sampled first.
    """

    cleaned: DataFrame
    dim_zone: DataFrame
    codes: CodeDimensions = None
    census: TripStats | None = None

    def merged(self, unsplit_months: Collection[int]) -> DataFrame:
        """Return deduplicated trips with helper columns, range-partitioned by pickup."""
        return self._survivors(
            self._placed(unsplit_months), [*_MERGE_KEY, *HELPER_COLUMNS]
        )

    def clustered(self, unsplit_months: Collection[int]) -> DataFrame:
        """Return the fact rows in storage order.

        Only the pickup zone key is joined before the sort, because the sort order depends on it.
        """
        lookups = _build_key_lookups(self.dim_zone, self.codes)
        if all(map(is_lookup, lookups.values())):
            pickup_cols = ("pu_location_id", "pu_zone_sk")
            trips = _join_keys(
                self._placed(unsplit_months), {pickup_cols: lookups[pickup_cols]}
            )
            deduped = self._survivors(trips, _STORED_KEY)
        else:
            deduped = self.merged(unsplit_months)
        # Spark skips this sort unless joining a large dimension has broken the ordering.
        return self.with_keys(deduped).sortWithinPartitions(*CLUSTER_ORDER)

    def _placed(self, unsplit_months: Collection[int]) -> DataFrame:
        trips = normalize_for_dedup(self.cleaned, self.dim_zone, self.codes)
        stats = self.census or _compute_daily_stats(trips, TRIP_COLUMNS)
        if stats.crowded:
            # Range partitioning cannot split a trip's duplicates, so reduce skewed days map-side.
            is_skewed = service_day().isin(list(stats.crowded))
            deduped = keep_latest(trips.filter(is_skewed), _MERGE_KEY, SURVIVOR_ORDER)
            trips = trips.filter(~is_skewed).unionByName(deduped)
        n_tasks = estimate_task_count(trips.sparkSession, sum(stats.copies.values()))
        if self.census:
            day_counts = {**stats.copies, **stats.crowded}
            partitioned = repartition_by_counts(
                trips, n_tasks, service_day(), day_counts, TRIP_COLUMNS
            )
            return with_helper_columns(partitioned, unsplit_months)
        trips = with_helper_columns(trips, unsplit_months)
        return trips.repartitionByRange(
            n_tasks, *get_partition_exprs(trips, _SHUFFLE_KEY)
        )

    def _survivors(self, partitioned: DataFrame, keys: Sequence[str]) -> DataFrame:
        keys = [*keys, TASK_COLUMN] if self.census else keys
        return keep_latest_sorted(partitioned, keys, SURVIVOR_ORDER).drop(TASK_COLUMN)

    def with_keys(self, deduped: DataFrame) -> DataFrame:
        """Add the remaining fact columns to `merged` trips, keeping nearby pickups co-located."""
        trips = _with_surrogate_keys(deduped, self.dim_zone, self.codes)
        if all(map(is_lookup, _build_key_lookups(self.dim_zone, self.codes).values())):
            return trips
        return trips.repartitionByRange(*CLUSTER_KEY)


def _compute_daily_stats(trips: DataFrame, match_columns: Sequence[str]) -> TripStats:
    """Compute daily stats, treating rows with equal ``match_columns`` as potential duplicates."""
    daily_stats = trips.groupBy(service_day().alias("day")).agg(
        F.count("*").alias("copies"),
        approx_count_distinct(row_hash(match_columns)).alias("fewest_trips"),
        approx_count_distinct(row_hash(TRIP_COLUMNS)).alias("most_trips"),
    )
    row = daily_stats.selectExpr(
        "collect_list(struct(day, copies))",
        f"collect_list(if(copies - fewest_trips > {ROWS_PER_TASK}, struct(day, most_trips), NULL))",
    ).first()
    return TripStats(
        *({day: count for day, count in pairs if day is not None} for pairs in row)
    )


def write_fact(
    warehouse: Warehouse,
    fact: DataFrame | FactSources,
    sparse_threshold: int = THIN_ROWS,
) -> DataFrame:
    """Overwrite the fact table, clustered by pickup, and return it with its helper columns.

    Given `FactSources`, the table is written directly and duplicates count towards
    ``sparse_threshold``. A prebuilt DataFrame needs a scratch copy and a shuffle of all columns.
    """
    if isinstance(fact, FactSources):
        trips = fact.census.copies if fact.census else fact.cleaned
        # Keep input splits small: a task feeding a wide shuffle buffers every row it reads.
        with small_scans(fact.cleaned.sparkSession):
            warehouse.replace(
                FCT_TRIPS, fact.clustered(find_sparse_months(trips, sparse_threshold))
            )
    else:
        with workspace(warehouse.spark) as materialize:
            trips = materialize(fact)
            warehouse.replace(
                FCT_TRIPS,
                cluster_by_pickup(trips, find_sparse_months(trips, sparse_threshold)),
            )
    return warehouse.read(FCT_TRIPS)


def drop_helper_columns(fact: DataFrame) -> DataFrame:
    return fact.selectExpr(*FACT_COLUMNS)


def build_portable_keys(fact: DataFrame) -> DataFrame:
    """Return each trip's business key with a ``trip_key`` that other engines can derive from it."""
    key = surrogate_key({name: FACT_COLUMNS[name] for name in BUSINESS_KEY})
    return fact.select(key.alias("trip_key"), *BUSINESS_KEY)


@dataclass(frozen=True)
class Star:
    """The fact table and its zone dimension, used as input to reports and ML models.

    If the fact is not yet materialized, providing ``sources`` makes it cheaper to write.
    """

    fact: DataFrame
    dim_zone: DataFrame
    sources: FactSources | None = None

    @classmethod
    def read(cls, warehouse: Warehouse) -> "Star":
        return cls(
            drop_helper_columns(warehouse.read(FCT_TRIPS)), warehouse.read(DIM_ZONE)
        )

    def store(self, warehouse: Warehouse) -> "Star":
        """Overwrite both tables and return the stored star schema."""
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(DIM_ZONE, self.dim_zone),
            lambda: write_fact(warehouse, self.sources or self.fact),
        )
        return Star.read(warehouse)


def derive_star(spark: SparkSession, data_dir: str) -> Star:
    """Build a star schema lazily from the input tables, computing only what is queried."""
    inputs = Inputs(spark, data_dir)
    cleaned = clean_trips(stage_all(inputs.bronze()))
    dim_zone = build_dim_zone(inputs.zones())
    return Star(build_fact(cleaned, dim_zone), dim_zone, FactSources(cleaned, dim_zone))
