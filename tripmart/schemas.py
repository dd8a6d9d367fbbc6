"""Definitions of the two taxi services and their raw trip schemas."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

MONTH_COLUMNS = {"service_type": "string", "year": "int", "month": "int"}
MONTH_KEY = list(MONTH_COLUMNS)

# Load lineage for bronze rows. Year and month come from the source file, not the pickup time.
LINEAGE_COLUMNS = {
    "run_id": "string",
    "ingest_ts": "string",
    "year": "int",
    "month": "int",
    "service_type": "string",
    "source_url": "string",
}

ZONE_COLUMNS = {
    "locationid": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}


@dataclass(frozen=True)
class Service:
    """A taxi service, with its timestamp column names and service-specific trailing columns."""

    name: str
    pickup: str
    dropoff: str
    own_columns: Columns = field(compare=False)

    @property
    def data_columns(self) -> Columns:
        """The columns ingested into bronze from a monthly file."""
        return {
            "vendorid": "bigint",
            self.pickup: "timestamp_ntz",
            self.dropoff: "timestamp_ntz",
            "passenger_count": "int",
            "trip_distance": "double",
            "ratecodeid": "int",
            "store_and_fwd_flag": "string",
            "pulocationid": "bigint",
            "dolocationid": "bigint",
            "payment_type": "int",
            "fare_amount": "double",
            "extra": "double",
            "mta_tax": "double",
            "tip_amount": "double",
            "tolls_amount": "double",
            "improvement_surcharge": "double",
            "total_amount": "double",
            "congestion_surcharge": "double",
            **self.own_columns,
        }

    @property
    def bronze_columns(self) -> Columns:
        return {**self.data_columns, **LINEAGE_COLUMNS}

    @property
    def file_pattern(self) -> str:
        """Regular expression for monthly file names, with capture groups for year and month."""
        return rf"{self.name}_tripdata_([0-9]{{4}})-([0-9]{{2}})\.parquet"


YELLOW = Service(
    name="yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    own_columns={"airport_fee": "double", "cbd_congestion_fee": "double"},
)
GREEN = Service(
    name="green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    own_columns={
        "trip_type": "int",
        "cbd_congestion_fee": "double",
        "ehail_fee": "double",
    },
)
SERVICES = (YELLOW, GREEN)


def select_services(names: Iterable[str]) -> tuple[Service, ...]:
    """Select services by case-insensitive name. Ignore unknown names; return all if none match."""
    requested = {name.strip().lower() for name in names}
    return (
        tuple(service for service in SERVICES if service.name in requested) or SERVICES
    )


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())


def type_kind(sql_type: str) -> str:
    """Return the type family (integer, floating, text or timestamp), or else the type itself."""
    if sql_type in ("tinyint", "smallint", "int", "bigint"):
        return "integer"
    if sql_type in ("float", "double"):
        return "floating"
    if sql_type.startswith(("string", "varchar", "char")):
        return "text"
    if sql_type.startswith("timestamp"):
        return "timestamp"
    return sql_type
