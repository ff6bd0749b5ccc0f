"""Tests for packing records by bucket and distributing buckets evenly across tasks."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from caseflow.llm.buckets import assign_buckets, group_by_bucket, pack, unpack
from caseflow.llm.words import hash_ids
from tests.comparison import tuples
from tests.llm.corpora import get_query_plan

RECORD_DTYPE = np.dtype([("number", "<i8")])


def test_pack_round_trips_records_per_bucket():
    numbers = np.arange(-50, 50)
    buckets = assign_buckets(hash_ids(numbers), 7)
    packed = pa.table(pack(buckets, RECORD_DTYPE, numbers))
    assert packed["bucket"].to_pylist() == list(range(7))
    for bucket in range(7):
        assert (
            unpack(packed.slice(bucket, 1), RECORD_DTYPE)["number"].tolist()
            == numbers[buckets == bucket].tolist()
        )


def test_group_by_bucket_balances_partitions_with_one_shuffle(spark, capsys):
    df = spark.range(400, numPartitions=3).selectExpr("int(id % 80 - 40) AS bucket")
    partition_ids = group_by_bucket(df, 40).applyInArrow(
        lambda _: pa.table({"id": [TaskContext.get().partitionId()]}), "id long"
    )
    assert get_query_plan(partition_ids, capsys).count("Exchange") == 1
    assert list(Counter(tuples(partition_ids)).values()) == [10] * 8
