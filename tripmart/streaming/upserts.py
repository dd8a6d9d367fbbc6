"""Streaming jobs that upsert into stored tables.

A duplicate trip may arrive years late, and a wrong meter clock may be decades ahead, so no
watermark could bound a state store of trips. Deduplication state is kept in tables instead,
partitioned by pickup time. A batch reads only the partitions that it has pickups in, and rewrites
only those that it changes.
"""

from collections.abc import Collection, Iterator, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_if,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from tripmart.audit.loads import LOAD_AUDIT, audit_grid, bronze_labels, count_loads
from tripmart.functions.times import hour_start, month_key
from tripmart.ingest.grid import BACKFILL, MonthGrid, in_file_months
from tripmart.models.codes import read_code_dimensions
from tripmart.models.fact import (
    FACT_COLUMNS,
    SURVIVOR_ORDER,
    FactSources,
    collect_trip_stats,
)
from tripmart.models.parts import (
    HELPER_COLUMNS,
    THIN_ROWS_IF_REVISED,
    count_trips_by_day,
    find_large_days,
    find_target_partitions,
    recluster,
    get_split_months,
    stored_in_partitions,
    find_sparse_months,
    month_partition,
)
from tripmart.models.silver import clean_trips
from tripmart.models.staging import RIDE_COLUMNS, STAGED_COLUMNS, stage_all
from tripmart.operators.joins import MAX_BROADCAST_ROWS, broadcast_if_small, union_all
from tripmart.schemas import SERVICES
from tripmart.session import small_scans
from tripmart.sources.literals import literal_table
from tripmart.storage.scratch import workspace
from tripmart.storage.warehouse import HIGH_COMPRESSION_CODEC, Table, Warehouse
from tripmart.streaming.arrivals import Streams, with_checkpoint

# Stored trips keep their lineage columns so they can be ranked against later duplicates.
_RANKED_COLUMNS = {**FACT_COLUMNS, "ingest_ts": "timestamp", "run_id": "string"}
STREAMED_FACT = Table(
    "fct_trips_streamed",
    {**_RANKED_COLUMNS, **HELPER_COLUMNS},
    "pickup_part",
    HIGH_COMPRESSION_CODEC,
)
SEEN_RIDES = Table(
    "seen_rides",
    {
        **{name: STAGED_COLUMNS[name] for name in RIDE_COLUMNS},
        "hour_start": "timestamp_ntz",
        "pickup_month": "int",
    },
    partition_by="pickup_month",
)
_SERVICE_COUNT_COLUMNS = {f"{service.name}_count": "bigint" for service in SERVICES}
HOURLY_DEMAND = Table(
    "hourly_zone_demand",
    {
        "hour_start": "timestamp_ntz",
        "pu_location_id": "bigint",
        **_SERVICE_COUNT_COLUMNS,
        "pickup_month": "int",
    },
    partition_by="pickup_month",
)


def upsert_fact(
    warehouse: Warehouse, bronze: Streams, dim_zone: DataFrame
) -> list[DataStreamWriter]:
    """Build a job that keeps each trip's row from its latest load, regardless of arrival order."""
    warehouse.ensure(STREAMED_FACT)
    writer = clean_trips(stage_all(bronze)).writeStream.foreachBatch(
        lambda batch_df, batch_id: upsert_trips(warehouse, batch_df, dim_zone, batch_id)
    )
    return [with_checkpoint(writer, warehouse, STREAMED_FACT.name)]


def upsert_trips(
    warehouse: Warehouse, cleaned_df: DataFrame, dim_zone: DataFrame, batch_id: int
) -> None:
    """Idempotently upsert one batch into the streamed fact table.

    New trips are appended and stale duplicates dropped. A partition is rewritten only if one of its
    trips is superseded by a row in the batch. To find existing trips, only a hash of each key is
    shuffled; the candidate matches are then compared exactly, in bounded chunks.
    """
    change_id = f"batch-{batch_id}"
    spark = warehouse.spark
    warehouse.resume_steps(STREAMED_FACT, change_id)
    _clear_split_months(warehouse)
    # foreachBatch DataFrames belong to a separate SparkSession, so configure both sessions.
    with workspace(spark) as materialize, small_scans(spark), small_scans(
        cleaned_df.sparkSession
    ):
        stats = collect_trip_stats(cleaned_df)
        sources = FactSources(
            cleaned_df, dim_zone, read_code_dimensions(warehouse), stats
        )
        parts = find_target_partitions(
            warehouse, STREAMED_FACT, stats.copies, THIN_ROWS_IF_REVISED
        )
        existing_parts = warehouse.partitions(STREAMED_FACT).intersection(parts)
        if not existing_parts:
            warehouse.append(STREAMED_FACT, sources.clustered(parts))
            return
        deduped_df = materialize(sources.merged(parts), HIGH_COMPRESSION_CODEC)
        incoming_df = sources.with_keys(deduped_df).select(*STREAMED_FACT.columns)
        in_existing_parts = stored_in_partitions(existing_parts)
        large_days = find_large_days(stats.copies)
        existing_hashes = (
            warehouse.read(STREAMED_FACT).filter(in_existing_parts).select(_trip_hash())
        )
        incoming_hashes = incoming_df.filter(in_existing_parts).select(
            "pickup_part", _trip_hash()
        )
        matched_hashes = materialize(
            incoming_hashes.join(
                existing_hashes.hint("merge"), "trip_hash", "left_semi"
            )
        )
        for chunk in _chunk_partitions(parts, matched_hashes):
            chunk_dfs = (
                df.filter(stored_in_partitions(chunk))
                for df in (incoming_df, matched_hashes)
            )
            _upsert_chunk(warehouse, chunk, *chunk_dfs, large_days, change_id)


def _trip_hash() -> Column:
    return xxhash64("trip_sk").alias("trip_hash")


def _chunk_partitions(
    parts: list[int], matched_hashes: DataFrame
) -> Iterator[dict[int, int]]:
    """Yield chunks of consecutive partitions, each mapping partition to hash match count.

    Only a single-partition chunk can exceed the broadcast row limit.
    """
    counts_df = matched_hashes.groupBy("pickup_part").count()
    match_counts = dict(
        counts_df.selectExpr("collect_list(struct(pickup_part, count))").first()[0]
    )
    chunk, total = {}, 0
    for part in parts:
        count = match_counts.get(part, 0)
        if chunk and total + count > MAX_BROADCAST_ROWS:
            yield chunk
            chunk, total = {}, 0
        chunk[part] = count
        total += count
    if chunk:
        yield chunk


def _upsert_chunk(
    warehouse: Warehouse,
    chunk: Mapping[int, int],
    incoming_df: DataFrame,
    matched_hashes: DataFrame,
    large_days: Collection[int],
    change_id: str,
) -> None:
    """Upsert one chunk from `_chunk_partitions`, given the hashes of trips that may already exist.

    ``large_days`` are the days with a high volume of incoming trips.
    """

    def append_trips(trips_df: DataFrame) -> None:
        # Deduplication has already co-located each partition's trips.
        warehouse.append(STREAMED_FACT, recluster(trips_df, chunk, scattered=()))

    match_count = sum(chunk.values())
    if not match_count:
        append_trips(incoming_df)
        return
    existing_df = warehouse.read(STREAMED_FACT)
    hashes = broadcast_if_small(matched_hashes.select("trip_hash"), match_count)

    def get_candidate_ranks(trips_df: DataFrame, rank_col: str) -> DataFrame:
        candidates_df = trips_df.select("*", _trip_hash()).join(
            hashes, "trip_hash", "left_semi"
        )
        return candidates_df.select(
            "pickup_part", "trip_sk", struct(*SURVIVOR_ORDER).alias(rank_col)
        )

    def join_on_trip_key(
        trips_df: DataFrame, matches_df: DataFrame, how: str
    ) -> DataFrame:
        keys = broadcast_if_small(matches_df.select("trip_sk"), match_count)
        return trips_df.join(keys, "trip_sk", how)

    with workspace(warehouse.spark) as materialize:
        in_matched_parts = stored_in_partitions(
            [part for part, count in chunk.items() if count]
        )
        existing_ranks = get_candidate_ranks(
            existing_df.filter(in_matched_parts), "rival"
        ).drop("pickup_part")
        incoming_ranks = get_candidate_ranks(
            incoming_df.filter(in_matched_parts), "copy"
        )
        pairs_df = incoming_ranks.join(existing_ranks.hint("merge"), "trip_sk")
        matches_df = materialize(
            pairs_df.selectExpr("pickup_part", "trip_sk", "copy > rival AS wins")
        )
        updates_df = matches_df.filter("wins")

        (updated_parts,) = updates_df.agg(collect_set("pickup_part")).first()
        if updated_parts:
            # Include new trips in a small partition's rewrite so they land in the same file.
            small_parts = set(updated_parts).difference(large_days)
            in_updated_parts = stored_in_partitions(updated_parts)
            in_small_parts = stored_in_partitions(small_parts)
            update_flags = broadcast_if_small(
                matches_df.select("trip_sk", "wins"), match_count
            )
            flagged_df = incoming_df.filter(in_updated_parts).join(
                update_flags, "trip_sk", "left"
            )
            upserts_df = flagged_df.filter(coalesce("wins", in_small_parts)).drop(
                "wins"
            )
            unchanged_df = join_on_trip_key(
                existing_df.filter(in_updated_parts), updates_df, "anti"
            )
            merged_df = union_all(
                [unchanged_df, materialize(upserts_df, HIGH_COMPRESSION_CODEC)]
            )
            incoming_df = incoming_df.filter(~in_small_parts)

            daily_counts = count_trips_by_day(merged_df.filter(in_small_parts))
            sparse_months = find_sparse_months(
                daily_counts, THIN_ROWS_IF_REVISED
            ).intersection(updated_parts)
            merged_df = recluster(
                merged_df,
                sparse_months,
                scattered=small_parts.difference(find_large_days(daily_counts)),
            )
            # Rewritten partitions hold their updates, so a retry never reuses this ID for other rows.
            warehouse.rewrite_partitions(
                STREAMED_FACT, merged_df, f"{change_id}/{min(updated_parts)}"
            )
            _clear_split_months(warehouse)
        append_trips(join_on_trip_key(incoming_df, matches_df, "anti"))


def _clear_split_months(warehouse: Warehouse) -> None:
    """Clear monthly partitions that have grown and been rewritten as daily partitions."""
    parts = warehouse.partitions(STREAMED_FACT)
    location = warehouse.location(STREAMED_FACT)
    for month in get_split_months(parts) & parts:
        if warehouse.files.names(f"{location}/pickup_part={month}"):
            warehouse.clear_partitions(STREAMED_FACT, [month])


def count_hourly_demand(
    warehouse: Warehouse, bronze: Streams
) -> list[DataStreamWriter]:
    """Build a job that maintains deduplicated pickup counts per hour and zone."""
    warehouse.ensure(SEEN_RIDES)
    warehouse.ensure(HOURLY_DEMAND)
    rides = clean_trips(stage_all(bronze)).select(*RIDE_COLUMNS)
    writer = rides.writeStream.foreachBatch(partial(merge_rides, warehouse))
    return [with_checkpoint(writer, warehouse, HOURLY_DEMAND.name)]


def merge_rides(warehouse: Warehouse, rides: DataFrame, batch_id: int) -> None:
    """Append a batch's new rides, recount the affected hours, and rewrite the changed months.

    Each step compares against stored data, so a batch is safe to retry after a failure at any point.
    """
    derived_columns = {
        "hour_start": hour_start("pickup_datetime"),
        "pickup_month": month_key("pickup_datetime"),
    }
    change_id = f"batch-{batch_id}"
    if warehouse.resume_rewrite(HOURLY_DEMAND, change_id):
        return
    with workspace(warehouse.spark) as materialize:
        incoming_df = materialize(rides.withColumns(derived_columns))
        in_months = _build_month_filter(incoming_df)
        new_rides_df = materialize(
            incoming_df.distinct().subtract(
                warehouse.read(SEEN_RIDES).filter(in_months)
            )
        )
        warehouse.append(
            SEEN_RIDES, new_rides_df.repartitionByRange("pickup_month", *RIDE_COLUMNS)
        )

        # Safe to broadcast: plausible pickup times span fewer than 150,000 hours.
        affected_hours = broadcast(incoming_df.select("hour_start").distinct())
        recounted_df = (
            warehouse.read(SEEN_RIDES)
            .filter(in_months)
            .join(affected_hours, "hour_start", "left_semi")
            .groupBy("hour_start", "pu_location_id", "pickup_month")
            .agg(
                *(count_if(col("service_type") == service.name) for service in SERVICES)
            )
            .toDF(
                "hour_start", "pu_location_id", "pickup_month", *_SERVICE_COUNT_COLUMNS
            )
        )
        recounted_df = materialize(recounted_df.select(*HOURLY_DEMAND.columns))
        existing_df = warehouse.read(HOURLY_DEMAND).filter(in_months)
        in_changed_months = _build_month_filter(recounted_df.subtract(existing_df))
        merged_df = existing_df.join(
            affected_hours, "hour_start", "left_anti"
        ).unionByName(recounted_df)
        updated_df = merged_df.filter(in_changed_months).hint(
            "rebalance", "pickup_month"
        )
        warehouse.rewrite_partitions(HOURLY_DEMAND, updated_df, change_id)


def _build_month_filter(df: DataFrame) -> Column:
    """Return a filter matching the pickup months in ``df``.

    Collecting them is safe because plausible pickup times span only about 200 months.
    """
    months = df.select("pickup_month").distinct().collect()
    return col("pickup_month").isin([month for (month,) in months])


def audit_arrivals(
    warehouse: Warehouse, bronze: Streams, grid: MonthGrid = BACKFILL
) -> list[DataStreamWriter]:
    """Build a job that replaces the load audit after each batch. Its state is one row per month."""

    def write_audit(loads_df: DataFrame) -> None:
        warehouse.replace(LOAD_AUDIT, audit_grid(loads_df, grid))

    loads_df = count_loads(bronze_labels(bronze).filter(in_file_months(grid)))
    if not warehouse.location(LOAD_AUDIT):
        write_audit(literal_table(warehouse.spark, dict(loads_df.dtypes)))
    writer = loads_df.writeStream.outputMode("complete").foreachBatch(
        lambda totals_df, _: write_audit(totals_df)
    )
    return [with_checkpoint(writer, warehouse, LOAD_AUDIT.name)]
