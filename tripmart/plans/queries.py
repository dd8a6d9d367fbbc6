"""Predefined queries for the multi-step pipelines. Tables are written under ``target``."""

from collections.abc import Collection, Iterable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tripmart.functions.amounts import decimal_sum
from tripmart.ingest.bronze import import_bronze, get_loaded_months, require_loaded
from tripmart.ingest.grid import BACKFILL_YEARS, MonthGrid
from tripmart.ingest.queries import (
    load_landed_files,
    reload_bronze,
    seed_code_maps,
    extract_zone_lookup_files,
)
from tripmart.models.codes import CODE_SETS, CodeSet, extend_lookups
from tripmart.models.fact import (
    FCT_TRIPS,
    Star,
    derive_star,
    write_fact,
    drop_helper_columns,
)
from tripmart.models.parts import THIN_ROWS_IF_REVISED
from tripmart.models.silver import SILVER_VIEW
from tripmart.models.zones import DIM_ZONE, with_unique_zone_labels
from tripmart.operators.joins import union_all
from tripmart.periods import RUN_TIMESTAMP
from tripmart.schemas import MONTH_KEY
from tripmart.session import run_concurrently
from tripmart.sources.inputs import Inputs
from tripmart.storage.scratch import materialize, new_scratch_path
from tripmart.storage.warehouse import Warehouse


def _count_labels(silver: DataFrame) -> DataFrame:
    """Count non-null descriptions per code combination, in a column named after each code set."""
    return silver.groupBy(*(codes.column for codes in CODE_SETS)).agg(
        *(count(f"{codes.subject}_desc").alias(codes.name) for codes in CODE_SETS)
    )
