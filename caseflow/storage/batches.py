"""Parquet tables updated in atomic, named batches.

A batch is an ordinary Spark write to a new directory, followed by a commit log entry. Readers see only
committed directories, so a job that fails midway leaves the table unchanged, and a batch whose name
is already in the commit log is never reapplied. Data files are immutable.
"""

import uuid
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.frames import literal_frame
from caseflow.operators.joins import KeySet
from caseflow.operators.ranking import first_per_key
from caseflow.storage.files import CommitLog

_VERSION = "_version"
_SNAPSHOT = "_snapshot"


class _Batch(NamedTuple):
    folder: str
    name: str


class BatchTable:
    """An append-only table that applies each batch exactly once."""

    def __init__(self, spark: SparkSession, location: str, columns: dict[str, str]):
        self._spark = spark
        self._location = location
        self._columns = columns
        self._journal = CommitLog(spark, f"{location}/_journal")

    def has(self, batch_name: str) -> bool:
        """Return whether the named batch has been applied."""
        return batch_name in self.applied()

    def applied(self) -> list[str]:
        """Return the names of all applied batches, oldest first."""
        return [batch.name for batch in self._batches() if batch.name != _SNAPSHOT]

    def written_by(self, batch_name: str) -> DataFrame:
        """Return the rows written by the named batch."""
        return self._scan(
            [batch for batch in self._batches() if batch.name == batch_name]
        ).drop(_VERSION)

    def is_new(self) -> bool:
        """Return True if no batch has been applied yet."""
        return not self._batches()

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append ``df``, unless the named batch has already been applied."""
        if not self.has(batch_name):
            self._commit(df, batch_name)

    def read(self) -> DataFrame:
        """Read the current state of the table. Later batches don't affect the returned DataFrame."""
        return self._scan(self._batches()).drop(_VERSION)

    def _batches(self) -> list[_Batch]:
        entries = (entry.partition("-") for entry in self._journal.entries())
        return [_Batch(folder, unquote(name)) for folder, _, name in entries]

    def _commit(self, df: DataFrame, batch_name: str) -> None:
        folder = uuid.uuid4().hex
        cast_exprs = [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self._columns.items()
        ]
        version_expr = f"{len(self._batches())} AS {_VERSION}"
        self._in_file_order(df.selectExpr(*cast_exprs, version_expr)).write.parquet(
            f"{self._location}/{folder}"
        )
        self._journal.record(f"{folder}-{quote(batch_name, safe='')}")

    def _in_file_order(self, df: DataFrame) -> DataFrame:
        return df

    def _scan(self, batches: list[_Batch]) -> DataFrame:
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in {**self._columns, _VERSION: "int"}.items()
        )
        if not batches:
            return literal_frame(self._spark, [], schema)
        paths = [f"{self._location}/{batch.folder}" for batch in batches]
        return self._spark.read.schema(schema).parquet(*paths)


class KeyedTable(BatchTable):
    """A merge-on-read table with one current row per key, where each batch contains only changed rows.

    Reads resolve the latest version of each key. Calling :meth:`compact` between batches bounds both
    the merge cost and the number of versions stored per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: dict[str, str],
        *key: str,
        max_versions: int = 16,
    ):
        super().__init__(spark, location, columns)
        self._key = key
        self._max_versions = max_versions

    def upsert(self, df: DataFrame, batch_name: str) -> None:
        """Upsert ``df``, which must have at most one row per key, unless the named batch has already been applied."""
        self.append(df, batch_name)

    def compact(self) -> None:
        """Compact the live batches into a snapshot if there are more than ``max_versions``. This rewrites the table.

        Snapshots are range-partitioned by key, so lookups of nearby keys read few files and skip the
        rest using file statistics.
        """
        if len(self._live_batches()) > self._max_versions:
            self._commit(self.read().repartitionByRange(*self._key), _SNAPSHOT)

    def read(self, after: str | None = None) -> DataFrame:
        """Read the current rows, or the rows as of the batch named by ``after``.

        The base batch, usually most of the table, is only anti-joined against the keys of the later batches.
        """
        batches = self._live_batches(after)
        base_batches = batches[:1]
        delta_batches = batches[1:]
        base_rows = self._scan(base_batches).drop(_VERSION)
        if not delta_batches:
            return base_rows
        changes = self._scan(delta_batches)
        join_key = F.struct(*self._key)
        unchanged_rows = base_rows.join(
            changes.select(join_key.alias("_changed")),
            join_key == F.col("_changed"),
            "left_anti",
        )
        return unchanged_rows.unionByName(self._latest_versions(changes, delta_batches))

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return the current rows that match ``keys`` on the key columns it contains. Only files with matches are read."""
        batches = self._live_batches()
        if not batches:
            return self.read()
        lookup_keys = KeySet(
            keys.select(*(name for name in self._key if name in keys.columns))
        )
        return self._latest_versions(lookup_keys.fetch(self._scan(batches)), batches)

    def superseded_folders(self) -> list[str]:
        """Return the directories superseded by a snapshot, which a retention policy can delete."""
        live_batches = self._live_batches()
        return [
            f"{self._location}/{batch.folder}"
            for batch in self._batches()
            if batch not in live_batches
        ]

    def _in_file_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self._key)

    def _latest_versions(self, df: DataFrame, batches: list[_Batch]) -> DataFrame:
        if len(batches) > 1:
            df = first_per_key(df, self._key, [F.desc(_VERSION)])
        return df.drop(_VERSION)

    def _live_batches(self, as_of_batch: str | None = None) -> list[_Batch]:
        batches = self._batches()
        if as_of_batch is not None:
            batches = batches[
                : [batch.name for batch in batches].index(as_of_batch) + 1
            ]
        snapshot_indices = [
            index for index, batch in enumerate(batches) if batch.name == _SNAPSHOT
        ]
        return batches[max(snapshot_indices, default=0) :]
