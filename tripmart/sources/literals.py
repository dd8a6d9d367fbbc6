"""Build small DataFrames from in-memory values on the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmart.schemas import Columns, to_ddl


def literal_table(
    spark: SparkSession, columns: Columns, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a DataFrame from the given rows (empty by default).

    Passing the rows through Arrow embeds them in the query plan, so Spark knows their size and
    does not need a Python worker to read them.
    """
    schema = StructType.fromDDL(to_ddl(columns))
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
