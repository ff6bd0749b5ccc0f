"""Many-to-one joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.operators.frames import add_optimizer_barrier
from caseflow.storage.files import escape_glob_path
from caseflow.storage.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
BITMAP_BITS = 2**27

ROWS_PER_SLICE = 10_000
MAX_SALTS_PER_KEY = 50_000
MAX_SPLIT_KEYS = 10_000


class LookupTable:
    """A table with one row per key that is expected, but not guaranteed, to be small enough to broadcast.

    The table is materialized and its size is checked once, on construction.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._rows = materialize(df)
        (self._fits,) = self._rows.agg(_fits_broadcast()).first()
        self._keys = list(keys)

    def join_to(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Left join ``df`` to the lookup, using a broadcast if it fits and :func:`salted_join` otherwise."""
        if self._fits:
            return df.join(F.broadcast(self._rows), self._keys, "left")
        return salted_join(df, self._rows, self._keys, spread_by)


class KeySet:
    """A set of distinct keys for filtering other tables, materialized and sized once."""

    def __init__(self, keys: DataFrame):
        self._keys = materialize(keys.distinct())
        self._leading = F.col(keys.columns[0])
        stats = self._keys.agg(
            _fits_broadcast(), F.min(self._leading), F.max(self._leading)
        )
        self._fits, *self._range = stats.first()

    def filter(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match a key on all key columns.

        If the keys can be broadcast, ``df`` isn't shuffled. A min/max predicate on the first key
        column lets Spark skip most files of a table that is appended to in key order.
        """
        in_range = df.filter(self._leading.between(*self._range))
        return in_range.join(
            F.broadcast(self._keys) if self._fits else self._keys,
            self._keys.columns,
            "left_semi",
        )

    def fetch(self, df: DataFrame) -> DataFrame:
        """Apply :meth:`filter` to a Parquet table, reading non-key columns only from files with a matching key."""
        matches = self.filter(df.select(*self._keys.columns, "_metadata.file_path"))
        files = [
            escape_glob_path(file)
            for (file,) in matches.select("file_path").distinct().collect()
        ]
        return self.filter(
            df.sparkSession.read.schema(df.schema).parquet(*files)
            if files
            else df.limit(0)
        )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``df`` to ``keys`` on all columns of ``keys``. See :meth:`KeySet.filter`."""
    return KeySet(keys).filter(df)


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into definite non-matches and possible matches for ``keys``, without shuffling it.

    The keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), which is broadcast.
    Hash collisions can leave false positives among the possible matches.
    """
    bit = f"pmod(xxhash64({', '.join(keys.columns)}), {BITMAP_BITS})"
    word = f"shiftright({bit}, 6) AS _word"
    mask = f"shiftleft(1L, int({bit} % 64))"
    bitmap = keys.groupBy(F.expr(word)).agg(F.expr(f"bit_or({mask}) AS _bits"))
    joined = df.selectExpr("*", word).join(F.broadcast(bitmap), "_word", "left")
    return tuple(
        joined.filter(f"(nvl(_bits, 0) & {mask}) {op} 0").select(*df.columns)
        for op in ("=", "<>")
    )


def splittable_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Left or inner join in a form that lets adaptive query execution (AQE) split skewed partitions.

    AQE does this only when both sides read directly from a shuffle, which isn't the case after aggregating
    by the join keys. An optimizer barrier hides the lookup's partitioning to force a separate shuffle.
    Unlike :func:`salted_join`, this needs no second pass over ``df``.
    """
    return df.join(add_optimizer_barrier(lookup, keys[0]), list(keys), how)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "left",
    key_counts_from: DataFrame | None = None,
) -> DataFrame:
    """Left or inner join to a lookup of any size with one row per key, salting skewed keys.

    Rows with a skewed key are salted with a hash of ``spread_by``, and the matching lookup row is
    replicated once per salt. Other keys are not split. The result equals that of a plain join regardless
    of which keys are salted, and the only broadcast is the list of at most ``MAX_SPLIT_KEYS`` skewed keys.

    ``key_counts_from`` is an optional, cheaper DataFrame with about the same key frequencies as ``df``.
    """
    keys = list(keys)
    skewed_keys = F.broadcast(
        _find_skewed_keys(df if key_counts_from is None else key_counts_from, keys)
    )
    num_salts = F.expr("coalesce(_slices, 1)")
    salted = df.join(skewed_keys, keys, "left").withColumn(
        "_slice", F.pmod(F.hash(*spread_by), num_salts)
    )
    replicas = lookup.join(skewed_keys, keys, "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_slices")
        .join(replicas.drop("_slices"), [*keys, "_slice"], how)
        .drop("_slice")
    )


def _find_skewed_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    num_salts = f"CAST(least(ceil(count / {ROWS_PER_SLICE}), {MAX_SALTS_PER_KEY}) AS int) AS _slices"
    counts = df.groupBy(*keys).count().filter(f"count > {ROWS_PER_SLICE}")
    return (
        counts.orderBy(F.desc("count"), *keys)
        .limit(MAX_SPLIT_KEYS)
        .selectExpr(*keys, num_salts)
    )


def _fits_broadcast() -> Column:
    """Return an aggregate that checks whether the rows' total size as JSON is within the broadcast limit."""
    return F.expr(
        f"coalesce(sum(octet_length(to_json(struct(*)))), 0) <= {MAX_BROADCAST_BYTES}"
    )
