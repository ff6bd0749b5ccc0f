"""Python data source that provides the ``warc`` format for ``spark.read`` and ``DataFrame.write``.

Each row is one WARC record. Locations are paths or URIs on any file system supported by PyArrow, and
must be accessible from both the driver and the executors.
"""

import heapq
import math
import operator
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from gzip import BadGzipFile
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caseflow.llm.warc.records import (
    BLANK_LINE,
    MalformedArchiveError,
    encode_record,
    gzip_member,
    payload_digest,
    read_records,
    split_block,
)
from caseflow.llm.warc.splits import Split, open_split, plan_splits
from caseflow.llm.workers import ship_package
from caseflow.storage.files import qualify_path

PARTITION_BYTES = 128 * 2**20
MIN_SPLIT_BYTES = 16 * 2**20
FILE_BYTES = 128 * 2**20
BATCH_BYTES = 4 * 2**20
BATCH_ROWS = 4096
COMPRESSION_LEVEL = 3

# Columns parsed from record headers. Predicates on these are evaluated before the block is read.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
COLUMN_TYPES = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "content_length": "long",
    "headers": "map<string, string>",
    "http_headers": "string",
    "payload": "binary",
    "file": "string",
}

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}

# Row predicate using SQL three-valued logic, where None means UNKNOWN.
_Predicate = Callable[[dict], bool | None]


def register(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable Python data source filter pushdown, which it requires."""
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    # Spark resolves Python data sources through the calling thread's active session, and a new thread has none.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    location: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | str = "true",
) -> DataFrame:
    """Read records matching ``where`` from one archive, or all ``.warc`` and ``.warc.gz`` files under a directory.

    Predicates on header columns are pushed down to the reader, and blocks are read only if ``columns``
    includes ``payload`` or ``http_headers``. Missing headers are null, a directory with no archives
    returns no rows, and a corrupt archive fails the job with an error naming the file.
    """
    register(spark)
    reader = spark.read.format("warc").option(
        "minPartitions", spark.sparkContext.defaultParallelism
    )
    records = (
        reader.schema(_build_schema(columns))
        .load(qualify_path(spark, location))
        .where(where)
    )
    # The generator blocks pushdown of later filters, so the resulting DataFrame is safe to reuse.
    return records.select(F.inline(F.array(F.struct(*columns))))


def write_warc(records: DataFrame, location: str, **options: int) -> None:
    """Append archives to a directory from any of ``HEADER_COLUMNS``, ``headers``, ``http_headers`` and ``payload``.

    A null type defaults to ``resource``, a null payload is empty, and a null id, date or digest is generated.
    Revisit records store only the digest of their payload. Other columns are ignored, and empty input creates an
    empty directory. Supported options are ``compressionLevel`` (0 for uncompressed files) and ``maxFileBytes``.
    """
    register(records.sparkSession)
    known_columns = [name for name in records.columns if name in COLUMN_TYPES]
    typed_df = records.selectExpr(
        *(f"CAST({name} AS {COLUMN_TYPES[name]}) AS {name}" for name in known_columns)
    )
    typed_df.write.format("warc").options(**options).mode("append").save(
        qualify_path(records.sparkSession, location)
    )


class WarcDataSource(datasource.DataSource):
    """WARC data source with read options ``maxPartitionBytes`` and ``minPartitions``.

    See :func:`write_warc` for write options.

    Spark 4.1 reuses the filters last pushed down to a Python data source for every query on the loaded
    DataFrame. Load once per filter, or use :func:`read_warc`, which guards against this.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _build_schema(COLUMN_TYPES)

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("maxPartitionBytes", PARTITION_BYTES))
        return WarcReader(
            self.options["path"],
            schema,
            partition_bytes,
            int(self.options.get("minPartitions", 1)),
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or choose a new folder"
            )
        level = int(self.options.get("compressionLevel", COMPRESSION_LEVEL))
        return WarcWriter(
            self.options["path"],
            level,
            int(self.options.get("maxFileBytes", FILE_BYTES)),
        )


class WarcReader(datasource.DataSourceReader):
    """Packs small files and splits of large files into input partitions, and streams their records."""

    def __init__(
        self,
        location: str,
        schema: StructType,
        partition_bytes: int,
        min_partitions: int,
    ):
        self._location = location
        self._schema = schema
        self._partition_bytes = partition_bytes
        self._min_partitions = min_partitions
        self._predicates: list[_Predicate] = []

    def pushFilters(self, filters: list[datasource.Filter]) -> list[datasource.Filter]:
        predicates = [_compile_filter(condition) for condition in filters]
        self._predicates = list(filter(None, predicates))
        return [
            condition
            for condition, predicate in zip(filters, predicates, strict=True)
            if predicate is None
        ]

    def partitions(self) -> list[datasource.InputPartition]:
        """Balance partitions by greedily assigning each split, largest first, to the one with the fewest bytes."""
        files = _list_archives(self._location)
        total_bytes = sum(file.size for file in files)
        target_partitions = max(
            math.ceil(total_bytes / self._partition_bytes), self._min_partitions, 1
        )
        split_bytes = min(
            max(total_bytes // target_partitions, MIN_SPLIT_BYTES),
            self._partition_bytes,
        )
        splits = [
            split
            for file in files
            for split in plan_splits(file.path, file.size, split_bytes)
        ]
        partition_heap = [
            (0, []) for _ in range(max(1, min(target_partitions, len(splits))))
        ]
        for split in sorted(splits, key=lambda split: (-split.size, split)):
            size, assigned_splits = partition_heap[0]
            assigned_splits.append(split)
            heapq.heapreplace(partition_heap, (size + split.size, assigned_splits))
        return [
            datasource.InputPartition(assigned_splits)
            for _, assigned_splits in partition_heap
        ]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self._schema)
        rows = []
        buffered_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.value)):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES or len(rows) >= BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, split: Split) -> Iterator[dict]:
        needs_block = not {"payload", "http_headers"}.isdisjoint(self._schema.names)
        file_system, _ = _resolve_location(self._location)
        with file_system.open_input_file(split.path) as file:
            try:
                for record in read_records(open_split(file, split)):
                    row = {
                        column: record.headers.get(name.lower())
                        for column, name in HEADER_COLUMNS.items()
                    }
                    row |= {
                        "content_length": int(record.headers["content-length"]),
                        "file": split.path,
                    }
                    if all(predicate(row) for predicate in self._predicates):
                        if needs_block:
                            row["http_headers"], row["payload"] = split_block(
                                row["content_type"], record.read_block()
                            )
                        yield row | {"headers": record.headers}
            except (MalformedArchiveError, BadGzipFile, EOFError, zlib.error) as error:
                raise MalformedArchiveError(f"{split.path}: {error}") from error


@dataclass
class _WarcCommitMessage(datasource.WriterCommitMessage):
    names: list[str]


class WarcWriter(datasource.DataSourceArrowWriter):
    """Stages hidden files and commits only those of successful task attempts, so retries don't duplicate records."""

    def __init__(self, location: str, level: int, file_bytes: int):
        self._file_system, self._folder = _resolve_location(location)
        self._level = level
        self._file_bytes = file_bytes
        self._date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        self._file_system.create_dir(self._folder)

    def write(self, batches: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        records = (self._encode(row) for batch in batches for row in batch.to_pylist())
        file_names = []
        for first_record in records:
            file_names.append(
                uuid.uuid4().hex + (".warc.gz" if self._level else ".warc")
            )
            with self._file_system.open_output_stream(
                self._hidden(file_names[-1]), None, BATCH_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self._file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _WarcCommitMessage(file_names)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        for name in chain.from_iterable(message.names for message in messages):
            self._file_system.move(self._hidden(name), f"{self._folder}/{name}")

    def abort(self, messages: list[_WarcCommitMessage | None]) -> None:
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            self._file_system.delete_file(self._hidden(name))

    def _hidden(self, name: str) -> str:
        return f"{self._folder}/.{name}.open"

    def _encode(self, row: dict) -> bytes:
        payload = row.get("payload") or b""
        row = row | {
            "record_type": row.get("record_type") or "resource",
            "record_id": row.get("record_id") or f"<{uuid.uuid4().urn}>",
            "date": row.get("date") or self._date,
            "payload_digest": row.get("payload_digest") or payload_digest(payload),
        }
        headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        reserved_headers = {"content-length", *map(str.lower, headers)}
        headers |= {
            name: value
            for name, value in row.get("headers") or ()
            if name.lower() not in reserved_headers
        }
        block = b"" if row["record_type"] == "revisit" else payload
        if row.get("http_headers") is not None:
            block = row["http_headers"].encode() + BLANK_LINE + block
        record = encode_record(headers, block)
        return gzip_member(record, self._level) if self._level else record


def _build_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)


def _resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    file_system, path = fs.FileSystem.from_uri(re.sub("^file:/+", "/", location))
    return file_system, path.rstrip("/")


def _list_archives(location: str) -> list[fs.FileInfo]:
    file_system, path = _resolve_location(location)
    if (file_info := file_system.get_file_info(path)).is_file:
        return [file_info]
    files = file_system.get_file_info(fs.FileSelector(path, recursive=True))
    return [
        file
        for file in files
        if file.is_file and file.base_name.endswith((".warc", ".warc.gz"))
    ]


def _compile_filter(condition: datasource.Filter) -> _Predicate | None:
    """Compile a Spark filter into a predicate on header columns, or return None if it can't be pushed down."""
    if isinstance(condition, datasource.Not):
        child_predicate = _compile_filter(condition.child)
        return child_predicate and (
            lambda row: None if (result := child_predicate(row)) is None else not result
        )
    column, *nested_fields = condition.attribute
    if nested_fields or column not in (*HEADER_COLUMNS, "content_length", "file"):
        return None
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return lambda row: (row[column] is None) == isinstance(
            condition, datasource.IsNull
        )
    if isinstance(condition, datasource.EqualNullSafe):
        return lambda row: row[column] == condition.value
    compare = _COMPARISONS.get(type(condition))
    return compare and (
        lambda row: (
            None if row[column] is None else compare(row[column], condition.value)
        )
    )
