"""Rank and number rows without shuffling a table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.operators.frames import literal_array_sql
from caseflow.storage.workspace import materialize

# Number of low bits in which monotonically_increasing_id stores the row's index within its partition.
_ROW_INDEX_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark also applies this pattern as a window group limit before the shuffle, so even a heavily
    skewed key shuffles at most one row from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1, ascending by ``order_by`` with nulls first.

    Rows are range-partitioned, numbered within each partition, and offset by the cumulative row
    count of the preceding partitions. The partitioned rows are checkpointed before counting, so that
    counts and row numbers use the same range boundaries even if an executor is lost.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = f"CAST(shiftright({output_col}, {_ROW_INDEX_BITS}) AS int)"
    sizes = dict(indexed_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = f"{literal_array_sql(offsets, 'bigint')}[{partition_id}]"
    return indexed_df.withColumn(
        output_col, F.expr(f"{offset} + {output_col} % {2**_ROW_INDEX_BITS}")
    )
