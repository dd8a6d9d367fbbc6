"""Append-only streaming jobs. Spark's file sink logs each batch, so replays are idempotent."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, regexp_extract
from pyspark.sql.streaming import DataStreamWriter

from tripmart.ingest.bronze import bronze_table, format_ingest_ts, with_helper_columns
from tripmart.ingest.grid import file_url
from tripmart.models.silver import SILVER_COLUMNS, build_silver
from tripmart.models.staging import stage_all
from tripmart.operators.conform import conform
from tripmart.schemas import Service
from tripmart.storage.warehouse import Table, Warehouse
from tripmart.streaming.arrivals import Streams, with_checkpoint

STREAMED_SILVER = Table("silver_trips_streamed", SILVER_COLUMNS)


def ingest_bronze(
    warehouse: Warehouse, landing: Streams, clock: datetime | None = None
) -> list[DataStreamWriter]:
    """Build one writer per service to append landing rows, tagged with ``file_name``, to bronze.

    The ingestion timestamp is ``clock`` if given, otherwise the micro-batch time in UTC.
    """
    writers = []
    for service, landing_df in landing.items():
        table = bronze_table(service)
        trips = with_helper_columns(_as_bronze(landing_df, service, clock), service)
        writers.append(
            with_checkpoint(
                warehouse.stream_writer(table, trips), warehouse, table.name
            )
        )
    return writers


def _as_bronze(df: DataFrame, service: Service, clock: datetime | None) -> DataFrame:
    """Conform rows from the service's monthly files and derive lineage from the file name."""

    def extract_file_name_part(group: int) -> Column:
        return regexp_extract(
            "file_name", rf"^{service.file_pattern}\z", group
        ).try_cast("int")

    batch_ts_expr = (
        "substring_index(string(convert_timezone('UTC', localtimestamp())), '.', 1)"
    )
    bronze_df = conform(
        df, {"file_name": "string", **service.data_columns}
    ).withColumns(
        {
            "service_type": lit(service.name),
            "year": extract_file_name_part(1),
            "month": extract_file_name_part(2),
            "run_id": lit(str(uuid4())),
            "ingest_ts": lit(format_ingest_ts(clock)) if clock else expr(batch_ts_expr),
        }
    )
    return bronze_df.filter("month BETWEEN 1 AND 12").withColumn(
        "source_url", file_url()
    )


def append_silver(
    warehouse: Warehouse, bronze: Streams, zones: DataFrame
) -> list[DataStreamWriter]:
    """Build a writer that cleans and enriches incoming bronze trips and appends them to silver."""
    writer = warehouse.stream_writer(
        STREAMED_SILVER, build_silver(stage_all(bronze), zones)
    )
    return [with_checkpoint(writer, warehouse, STREAMED_SILVER.name)]
