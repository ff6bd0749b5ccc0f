"""Hash bucketing for jobs that shuffle a few bytes for every word of a corpus.

Spark's per-row overhead is several times the size of such a record, so all records from one batch
of text that go to the same bucket are packed into the binary value of a single row.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from caseflow.llm.words import binary_array, flatten_bytes, run_starts

TEXT_BYTES_PER_BUCKET = 8 * 2**20
MAX_BUCKETS_PER_TASK = 64
PACKED_SCHEMA = "bucket int, records binary"


def bucket_count(docs: DataFrame) -> int:
    """Choose enough buckets that each fits in a task's memory and every core gets several."""
    (n_bytes,) = docs.agg(F.sum(F.octet_length("text"))).first()
    return max(
        math.ceil((n_bytes or 0) / TEXT_BYTES_PER_BUCKET),
        4 * docs.sparkSession.sparkContext.defaultParallelism,
    )


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each 64-bit hash a bucket by its upper 32 bits. The lower 32 distinguish hashes within a bucket."""
    return ((hashes >> 32) * np.uint64(buckets) >> 32).astype(np.int32)


def pack(buckets: np.ndarray, dtype: np.dtype, *fields: np.ndarray) -> pa.RecordBatch:
    """Serialize records into one row per non-empty bucket. ``fields`` must follow the field order of ``dtype``."""
    order = np.argsort(buckets, kind="stable")
    buckets = buckets[order]
    records = np.empty(len(order), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values[order]
    starts = np.flatnonzero(run_starts(buckets))
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "records": binary_array(records, np.append(starts, len(order))),
        }
    )


def group_by_bucket(packed_df: DataFrame, buckets: int) -> GroupedData:
    """Group the output of :func:`pack` by bucket. Buckets are partitioned round-robin, as hashing would cause skew."""
    shuffle_partitions = int(
        packed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = min(
        buckets, max(shuffle_partitions, math.ceil(buckets / MAX_BUCKETS_PER_TASK))
    )
    return packed_df.repartitionById(n_partitions, "bucket").groupBy("bucket")


def unpack(table: pa.Table, dtype: np.dtype) -> np.ndarray:
    """Deserialize rows produced by :func:`pack` into a single array of records."""
    data, _ = flatten_bytes(table["records"].combine_chunks())
    return data.view(dtype)
