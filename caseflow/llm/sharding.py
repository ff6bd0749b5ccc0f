"""Stratified sharding: shards have equal row counts and the same source distribution as the corpus.

The rows of each source are shuffled with a seed and given evenly spaced ranks between 0 and 1. Sorting
by that fractional rank interleaves the sources proportionally, so any contiguous range matches the
distribution, including each shard and any part of one that a trainer reads. Both sorts are
range-partitioned, so skewed sources are not a problem. Only built-in functions are used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.llm.documents import unpack_row_struct
from caseflow.operators.joins import LookupTable
from caseflow.operators.ranking import add_row_numbers


def assign_shards(
    docs_df: DataFrame, num_shards: int, seed: int = 0, stratify_col: str = "source"
) -> DataFrame:
    """Assign each row a zero-based ``shard`` and ``slot`` within it. Shard sizes differ by at most one row.

    The result depends only on ``seed``, ``doc_id`` and ``stratify_col``, but rows that tie on both
    columns are ordered arbitrarily. Null is treated as a regular stratum or id. With fewer rows than
    shards, some shards are empty. All columns are preserved, except that existing ``shard`` and ``slot``
    columns are replaced. Rows are sorted twice, so prefer joining wide columns back afterwards.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    hashed_df = docs_df.select(
        F.struct(stratify_col).alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
        "doc_id",
        F.struct("*").alias("row"),
    )
    ranked_df = add_row_numbers(hashed_df, ["stratum", "draw", "doc_id"], "rank")
    strata_df = ranked_df.groupBy("stratum").agg(
        F.min("rank").alias("first"), F.count("*").alias("size")
    )
    # Use a different offset per stratum, or all single-row strata would land in the middle shard.
    offset = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(2**32)) / 2**32
    fractions_df = LookupTable(strata_df, ["stratum"]).join_to(
        ranked_df, spread_by=["rank"]
    )
    fractions_df = fractions_df.select(
        ((F.col("rank") - F.col("first") + offset) / F.col("size")).alias("fraction"),
        "rank",
        "row",
    )

    num_rows = ranked_df.count()
    shard_expr = f"((place - 1) * {num_shards} DIV {num_rows}L)"
    slot_expr = (
        f"place - 1 - ({shard_expr} * {num_rows}L + {num_shards - 1}) DIV {num_shards}"
    )
    return unpack_row_struct(
        add_row_numbers(fractions_df, ["fraction", "rank"], "place"),
        shard=f"int({shard_expr})",
        slot=slot_expr,
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write each shard to a new ``shard=N`` partition directory. Reading its files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)
