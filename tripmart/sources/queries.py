"""Predefined export queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import YELLOW
from tripmart.sources.inputs import Inputs
from tripmart.storage.warehouse import Warehouse

EXPORTED_COLUMNS = {
    "file_name": "string",
    "pulocationid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "total_amount": "double",
    "store_and_fwd_flag": "string",
    "dispatch_note": "string",
}
