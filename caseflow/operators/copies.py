"""Deduplicate and count rows in high-cardinality tables with low memory use per task."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 400_000
MAX_ROWS_PER_TASK = 2_000_000
KEY_BUCKETS = 1024


def deduplicate_with_counts(
    rows: DataFrame, name: str, key: str, key_counts_from: DataFrame | None = None
) -> DataFrame:
    """Return the distinct rows with their occurrence counts in column ``name``. Nulls compare as equal.

    A plain ``groupBy`` holds all distinct rows of a file split in memory, and then those of a fixed fraction
    of the table. This function repartitions first, scaling the partition count with the row count.

    Rows are counted eagerly, by hash bucket of column ``key``. A heavily duplicated row skews its bucket,
    so skewed buckets are salted and pre-aggregated to keep any one task from receiving all the duplicates.

    ``key_counts_from`` is an optional, cheaper DataFrame in which each key is at least as frequent as in ``rows``.
    """
    num_tasks, is_skewed = plan_shuffle(
        rows if key_counts_from is None else key_counts_from, key, ROWS_PER_TASK
    )
    counted = rows.withColumn(name, F.lit(1).cast("bigint"))
    if is_skewed is not None:
        salted = counted.filter(is_skewed).withColumn("_slice", F.spark_partition_id())
        counted = counted.filter(~is_skewed).unionByName(
            _sum_counts(salted, name, num_tasks).drop("_slice")
        )
    return _sum_counts(counted, name, num_tasks)


def plan_shuffle(
    rows: DataFrame, key: str, skew_margin: int
) -> tuple[int, Column | None]:
    """Return the shuffle task count and a predicate for keys in skewed buckets (None if there is no skew).

    Rows are counted eagerly, by hash bucket of column ``key``. A bucket is skewed if it exceeds
    twice the mean bucket size by more than ``skew_margin`` rows.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(KEY_BUCKETS))
    sizes = dict(rows.groupBy(bucket).count().collect())
    total = sum(sizes.values())
    skewed_buckets = [
        bucket_id
        for bucket_id, size in sizes.items()
        if size > skew_margin + 2 * total / KEY_BUCKETS
    ]
    return _task_count(rows.sparkSession, total), (
        bucket.isin(skewed_buckets) if skewed_buckets else None
    )


def _task_count(spark: SparkSession, rows: int) -> int:
    sc = spark.sparkContext
    # Above this partition count, tasks buffer their shuffle output. Larger partitions are cheaper, up to a point.
    bypass_threshold = int(
        sc.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    preferred = min(math.ceil(rows / ROWS_PER_TASK), bypass_threshold)
    return max(preferred, math.ceil(rows / MAX_ROWS_PER_TASK), sc.defaultParallelism)


def _sum_counts(df: DataFrame, name: str, num_tasks: int) -> DataFrame:
    group_cols = df.drop(name).columns
    return (
        df.repartition(num_tasks, *group_cols)
        .groupBy(*group_cols)
        .agg(F.zeroifnull(F.sum(name)).alias(name))
    )
