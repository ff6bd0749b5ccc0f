"""Idempotent appends to a plain Parquet directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.operators.frames import literal_frame
from caseflow.operators.joins import KeySet
from caseflow.operators.ranking import first_per_key
from caseflow.storage.files import exists, move, list_directory, temporary_folder

_IDENTITY = "_identity"


def find_new_rows(
    incoming: DataFrame, existing: DataFrame | None, identity: Sequence[Column | str]
) -> DataFrame:
    """Return one incoming row per ``identity`` key that is missing from ``existing``, using null-safe equality.

    Both sides are partially deduplicated before the shuffle. The incoming rows are shuffled once,
    and only the keys of the existing rows are shuffled.
    """
    key_struct = F.struct(*identity).alias(_IDENTITY)
    new_rows = first_per_key(incoming.select("*", key_struct), [_IDENTITY], [F.lit(0)])
    if existing is not None:
        new_rows = new_rows.join(
            existing.select(key_struct).distinct(), _IDENTITY, "left_anti"
        )
    return new_rows.drop(_IDENTITY)


def append_new_rows(
    incoming: DataFrame,
    location: str,
    identity: Sequence[Column | str],
    within: DataFrame | None = None,
) -> None:
    """Append the rows missing from the table at ``location``, leaving existing files untouched.

    Rows are deduplicated against the table itself. Retrying a batch after a failure therefore
    adds exactly the missing rows, even if only some files had been committed.

    ``within`` lists key values that cover the incoming rows. Only existing rows with these values are
    compared, so a small batch avoids a full scan and shuffle of a large table.
    """
    spark = incoming.sparkSession
    existing = None
    if exists(spark, location):
        existing = spark.read.schema(incoming.schema).parquet(location)
        existing = existing if within is None else KeySet(within).fetch(existing)
    find_new_rows(incoming, existing, identity).write.mode("append").parquet(location)


def read_append_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the table at ``location``, or return an empty DataFrame if it doesn't exist yet."""
    if not exists(spark, location):
        return literal_frame(spark, [], schema)
    return spark.read.schema(schema).parquet(location)


class IngestionLog:
    """A log of the source items, such as pages or files, ingested into the table at ``location``.

    Intended for tables without lineage columns, and stored in a hidden directory of the table. Rows and
    log entries are committed there together in a single move; the data files are then moved into the
    table directory. Opening the log completes that step if it was interrupted.
    """

    def __init__(self, spark: SparkSession, location: str, source: str, schema: str):
        self._spark = spark
        self._location = location
        self._folder = f"{location}/_ledgers/{source}"
        self._schema = schema
        self._release_rows()

    def entries(self) -> DataFrame:
        """Return the source items ingested so far."""
        paths = [
            f"{self._folder}/{batch_id}/entries" for batch_id in self._deliveries()
        ]
        if not paths:
            return literal_frame(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def append(self, df: DataFrame, entries: DataFrame) -> None:
        """Append ``df`` to the table and its source ``entries`` to the log in a single commit."""
        with temporary_folder(
            self._spark, f"{self._location}/_unfinished"
        ) as staging_dir:
            df.write.parquet(f"{staging_dir}/delivery/rows")
            entries.write.parquet(f"{staging_dir}/delivery/entries")
            move(
                self._spark,
                f"{staging_dir}/delivery",
                f"{self._folder}/{len(self._deliveries()) + 1:010d}",
            )
        self._release_rows()

    def _deliveries(self) -> list[str]:
        return sorted(list_directory(self._spark, self._folder))

    def _release_rows(self) -> None:
        for latest_batch_id in self._deliveries()[-1:]:
            for file_name in list_directory(
                self._spark, f"{self._folder}/{latest_batch_id}/rows"
            ):
                if file_name.endswith(".parquet"):
                    move(
                        self._spark,
                        f"{self._folder}/{latest_batch_id}/rows/{file_name}",
                        f"{self._location}/{file_name}",
                    )
