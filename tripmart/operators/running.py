"""Running totals over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, zeroifnull

from tripmart.storage.scratch import materialize


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running sums through the current row; ``totals`` maps output names to input columns.

    A plain window would send an entire group to one task. Instead, the rows are range-partitioned
    evenly, and each partition's running sum is offset by the total of the preceding partitions.
    Group keys must not be null, and ``order_cols`` must be unique within a group.
    """
    # Range boundaries are sampled, so materialize to give both reads the same partition IDs.
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partition_keys = [*group_cols, "_slice"]
    offset_window = Window.partitionBy(*group_cols).orderBy("_slice")
    offset_window = offset_window.rowsBetween(Window.unboundedPreceding, -1)
    local_window = Window.partitionBy(*partition_keys).orderBy(*order_cols)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    offsets = partitioned.groupBy(*partition_keys).agg(
        *(
            F.sum(F.sum(column)).over(offset_window).alias(name)
            for name, column in totals.items()
        )
    )
    sums = {
        name: zeroifnull(name) + F.sum(column).over(local_window)
        for name, column in totals.items()
    }
    return (
        partitioned.join(offsets, partition_keys)
        .withColumns(sums)
        .select(*df.columns, *totals)
    )
