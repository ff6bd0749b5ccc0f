"""Exact self-join of documents by the Jaccard similarity of their word shingles.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). When every
set is sorted by ascending shingle frequency, two similar sets must share a shingle in their short
prefixes. Candidate pairs are generated by joining on prefix shingles and pruned by the length,
positional and suffix filters. Each remaining pair is verified once.

A document's set holds the 64-bit hashes of its distinct n-grams of ``shingle_words`` words, after
ASCII lowercasing. A shorter text yields a single shingle. A null or blank text yields none and
never matches. Ids are handled as in :func:`deduplicate_documents`, columns other than ``doc_id``
and ``text`` are ignored, and empty input produces an empty result.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseflow.llm.buckets import (
    PACKED_SCHEMA,
    bucket_count,
    assign_buckets,
    group_by_bucket,
    pack,
    unpack,
)
from caseflow.llm.documents import select_id_and_text, deduplicate_documents
from caseflow.llm.linkage import connected_components
from caseflow.llm.words import NGrams, Words, run_starts, hash_ids, batch_slices
from caseflow.llm.workers import ship_package
from caseflow.operators.joins import LookupTable, semi_join, splittable_join
from caseflow.storage.workspace import Stager, scratch, stage

# Approximate number of entries per side of a tile when self-joining the entries of one shingle.
TILE_ENTRIES = 500

# The suffix filter hashes a suffix into 64 partitions for each of these bit masks.
_PARITY_MASKS = ("parity_0", "parity_1", "parity_2", "parity_3")
_INDEX_ENTRY_COLUMNS = ("doc_id", "size", "rest", *_PARITY_MASKS)

_OCCURRENCE_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("doc_id", "<i8"), ("shared", "?")]
)
_UNIQUE_COUNT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_private", "<u4")])


@dataclass(frozen=True)
class SimilarPairs:
    """All similar pairs in a corpus, with identical shingle sets deduplicated.

    ``members`` has ``doc_id``, ``n_shingles`` and ``set_id``, the smallest id with the same set.
    ``links`` has the set ids ``one`` < ``other`` and their ``similarity``.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> SimilarPairs:
    """Find all pairs of distinct shingle sets with a Jaccard similarity of at least ``threshold``.

    The output is quadratic in the size of a near-duplicate cluster; :func:`cluster_near_duplicates` avoids this.
    """
    with scratch(docs.sparkSession) as keep:
        index = _PrefixIndex(docs, threshold, shingle_words, keep)
        candidates = index.pairs_across(
            index.entries.withColumn("component", F.col("doc_id"))
        )
        return SimilarPairs(
            stage(index.members),
            stage(index.verify(candidates).filter("linked").drop("linked")),
        )


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the document's connected component.

    Sets that are already connected don't need to be compared. The sets indexed under each shingle are
    therefore first compared with one pivot, which connects a near-duplicate cluster in linear time.
    The remaining pairs are checked only across the components found so far. The result is still exact.
    """
    with scratch(docs.sparkSession) as keep:
        index = _PrefixIndex(docs, threshold, shingle_words, keep)
        pivot_pairs = keep(index.verify(index.pairs_with_pivots()))
        pivot_edges = pivot_pairs.filter("linked")
        clustered_entries = keep(
            _with_component(index.entries, "doc_id", connected_components(pivot_edges))
        )
        remaining_pairs = index.pairs_across(clustered_entries).join(
            pivot_pairs, ["one", "other"], "left_anti"
        )
        edges = pivot_edges.unionByName(
            keep(index.verify(remaining_pairs)).filter("linked")
        )
        clusters = _with_component(index.members, "set_id", connected_components(edges))
        return stage(
            clusters.select(
                "doc_id", "n_shingles", F.col("component").alias("component_id")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_near_duplicates` cluster, with all its columns."""
    duplicates = cluster_near_duplicates(docs, threshold, shingle_words).filter(
        "doc_id <> component_id"
    )
    docs = deduplicate_documents(docs)
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _with_component(rows: DataFrame, key: str, components: DataFrame) -> DataFrame:
    joined = splittable_join(
        rows, components.withColumnRenamed("node", key), [key], "left"
    )
    return joined.withColumn("component", F.coalesce("root", key)).drop("root")


class _PrefixIndex:
    """Inverted index of a corpus's distinct shingle sets, with one entry per set and joinable prefix shingle.

    An entry holds the ``size`` of its set, the length of the suffix starting at its shingle (``rest``),
    that suffix's parity masks for the suffix filter, and the shingle's ``pivot`` entry.
    """

    def __init__(
        self, docs: DataFrame, threshold: float, shingle_words: int, keep: Stager
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words at least 1"
            )
        ship_package(docs.sparkSession)
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._keep = keep
        sets = keep(
            _build_shingle_sets(
                select_id_and_text(deduplicate_documents(docs)),
                self._threshold,
                shingle_words,
                keep,
            )
        )
        self.members = keep(_assign_set_ids(sets))
        canonical_ids = (
            sets.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        self._sets = keep(
            semi_join(sets.drop("digest"), canonical_ids.select("doc_id"))
        )
        self.entries = keep(self._with_pivots(keep(self._prefix_entries())))

    def pairs_with_pivots(self) -> DataFrame:
        """Generate candidate pairs between each entry and its shingle's pivot."""
        entry_pairs = self.entries.select(
            F.struct(*_INDEX_ENTRY_COLUMNS).alias("a"), F.col("pivot").alias("b")
        )
        return self._filtered_pairs(entry_pairs.filter("a.doc_id <> b.doc_id"))

    def pairs_across(self, entries: DataFrame) -> DataFrame:
        """Generate candidate pairs between entries with the same shingle but a different ``component``.

        Each shingle's largest component appears on only one side of the join, so it is never self-joined.
        """
        component_sizes = entries.groupBy("shingle", "component").count()
        shingle_stats = component_sizes.groupBy("shingle").agg(
            F.expr("max(struct(count, component)).component AS largest"),
            F.expr(f"ceil(sum(count) / {TILE_ENTRIES}) AS tile_rows"),
            F.expr(f"ceil((sum(count) - max(count)) / {TILE_ENTRIES}) AS tile_columns"),
        )
        entries = entries.select(
            "shingle", F.struct(*_INDEX_ENTRY_COLUMNS, "component").alias("entry")
        )
        candidate_entries = self._keep(
            splittable_join(
                entries, shingle_stats.filter("tile_columns > 0"), ["shingle"]
            )
        )
        left_df = candidate_entries.selectExpr(
            "shingle",
            "entry AS a",
            "entry.component = largest AS in_largest",
            "pmod(hash(entry.doc_id), tile_rows) AS tile_row",
            "explode(sequence(0, tile_columns - 1)) AS tile_column",
        )
        right_df = candidate_entries.filter("entry.component <> largest").selectExpr(
            "shingle",
            "entry AS b",
            "explode(sequence(0, tile_rows - 1)) AS tile_row",
            "pmod(hash(entry.doc_id), tile_columns) AS tile_column",
        )
        entry_pairs = left_df.join(right_df, ["shingle", "tile_row", "tile_column"])
        return self._filtered_pairs(
            entry_pairs.filter("in_largest OR a.component < b.component")
        )

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Compute each pair's exact ``similarity`` and whether it meets the threshold (``linked``)."""
        for side in ("one", "other"):
            sets = self._sets.selectExpr(f"doc_id AS {side}", f"shingles AS {side}_set")
            pairs = splittable_join(pairs, sets, [side])
        size_exprs = (
            "size(array_intersect(one_set, other_set)) AS common",
            "size(one_set) + size(other_set) AS total",
        )
        return pairs.selectExpr("one", "other", *size_exprs).select(
            "one",
            "other",
            F.expr("common / (total - common) AS similarity"),
            self._suffices("common", "total").alias("linked"),
        )

    def _suffices(self, overlap: str, total_size: str) -> Column:
        """Check in integer arithmetic whether ``overlap`` meets the threshold for sets of combined ``total_size``."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return F.expr(
            f"({overlap}) * {numerator + denominator}L >= ({total_size}) * {numerator}L"
        )

    def _filtered_pairs(self, entry_pairs: DataFrame) -> DataFrame:
        """Return the distinct set pairs whose entries ``a`` and ``b`` pass the length, positional and suffix filters.

        The overlap bounds hold at the first shingle two sets share, and a pair only needs to pass there.
        """
        hamming_distance = " + ".join(
            f"bit_count(a.{mask} ^ b.{mask})" for mask in _PARITY_MASKS
        )
        length_filter = self._suffices("least(a.size, b.size)", "a.size + b.size")
        positional_filter = self._suffices("least(a.rest, b.rest)", "a.size + b.size")
        suffix_filter = self._suffices(
            f"(a.rest + b.rest - ({hamming_distance})) DIV 2", "a.size + b.size"
        )
        pairs = entry_pairs.filter(length_filter & positional_filter & suffix_filter)
        return pairs.selectExpr(
            "least(a.doc_id, b.doc_id) AS one", "greatest(a.doc_id, b.doc_id) AS other"
        ).distinct()

    def _prefix_entries(self) -> DataFrame:
        shingles = self._sets.selectExpr(
            "doc_id", "n_shingles AS size", "explode(shingles) AS shingle"
        )
        frequencies = shingles.groupBy("shingle").count().filter("count > 1")
        shared_shingles = splittable_join(shingles, frequencies, ["shingle"])
        by_document = shared_shingles.repartition("doc_id").groupBy("doc_id", "size")
        by_document = by_document.agg(
            F.collect_list(F.struct("count", "shingle")).alias("shared")
        )
        schema = ", ".join(
            f"{name} long" for name in ("shingle", *_INDEX_ENTRY_COLUMNS)
        )
        return by_document.mapInArrow(
            partial(_build_prefix_entries, threshold=self._threshold), schema
        )

    def _with_pivots(self, entries: DataFrame) -> DataFrame:
        """Add each shingle's pivot and drop entries that can't pass the positional filter with any other entry.

        The pivot is the set with the fewest rarer shingles, which among near-duplicates is the least edited.
        """
        shingle_stats = entries.groupBy("shingle").agg(
            F.min(
                F.struct(F.expr("size - rest AS rarer"), *_INDEX_ENTRY_COLUMNS)
            ).alias("pivot"),
            F.min("size").alias("smallest"),
            F.count("*").alias("count"),
        )
        joined = splittable_join(
            entries, shingle_stats.filter("count > 1"), ["shingle"]
        )
        return joined.filter(self._suffices("rest", "size + smallest")).drop(
            "smallest", "count"
        )


def _assign_set_ids(sets: DataFrame) -> DataFrame:
    sets = sets.drop("shingles")
    canonical_ids = sets.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
    candidates = splittable_join(
        sets.filter("digest IS NOT NULL"), canonical_ids, ["digest"]
    )
    return candidates.unionByName(
        sets.filter("digest IS NULL").withColumn("set_id", F.col("doc_id"))
    ).drop("digest")


def _build_shingle_sets(
    docs: DataFrame, threshold: Fraction, shingle_words: int, keep: Stager
) -> DataFrame:
    """Compute the size of every shingle set, plus ``shingles`` and ``digest`` for sets that could have a match.

    Shingles unique to one document have the lowest frequency and sort first. In most documents they
    fill the whole prefix, so counting them is enough to rule out a match.
    """
    buckets = bucket_count(docs)

    def emit_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingles in _shingle_batches(batches, shingle_words):
            yield _pack_shingle_occurrences(
                batch["doc_id"].to_numpy(), shingles, buckets
            )

    def emit_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, shingles in _shingle_batches(batches, shingle_words):
            yield _build_shingle_set_batch(batch, shingles, threshold)

    by_shingle = group_by_bucket(
        docs.mapInArrow(emit_occurrences, PACKED_SCHEMA), buckets
    )
    by_document = group_by_bucket(
        by_shingle.applyInArrow(
            lambda rows: _count_unique_shingles(rows, buckets), PACKED_SCHEMA
        ),
        buckets,
    )
    unique_counts = LookupTable(
        keep(
            by_document.applyInArrow(_sum_unique_counts, "doc_id long, n_private long")
        ),
        ["doc_id"],
    )
    docs_with_counts = unique_counts.join_to(docs, spread_by=["doc_id"]).fillna(
        0, ["n_private"]
    )
    return docs_with_counts.mapInArrow(
        emit_sets, "doc_id long, n_shingles long, digest binary, shingles array<long>"
    )


def _shingle_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[tuple[pa.RecordBatch, NGrams]]:
    for batch in batches:
        for rows in batch_slices(batch["text"]):
            yield batch[rows], Words.of(pc.ascii_lower(batch["text"][rows])).grams(
                shingle_words, short_texts=True
            )


def _pack_shingle_occurrences(
    doc_ids: np.ndarray, shingles: NGrams, buckets: int
) -> pa.RecordBatch:
    """Pack one record per distinct shingle in a batch, regardless of how many documents contain it."""
    order = np.argsort(shingles.hashes)
    hashes = shingles.hashes[order]
    rows = shingles.rows[order]
    starts = np.flatnonzero(run_starts(hashes))
    is_shared = np.minimum.reduceat(rows, starts) != np.maximum.reduceat(rows, starts)
    return pack(
        assign_buckets(hashes[starts], buckets),
        _OCCURRENCE_DTYPE,
        hashes[starts],
        doc_ids[rows[starts]],
        is_shared,
    )


def _count_unique_shingles(rows: pa.Table, buckets: int) -> pa.Table:
    """Count the shingles in a bucket that are unique to each document. Fingerprint collisions can only undercount."""
    occurrences = unpack(rows, _OCCURRENCE_DTYPE)
    order = np.argsort(occurrences["fingerprint"])
    is_run_start = run_starts(occurrences["fingerprint"][order])
    singletons = order[is_run_start & np.append(is_run_start[1:], True)]
    doc_ids, counts = np.unique(
        occurrences["doc_id"][singletons[~occurrences["shared"][singletons]]],
        return_counts=True,
    )
    return pa.table(
        pack(
            assign_buckets(hash_ids(doc_ids), buckets),
            _UNIQUE_COUNT_DTYPE,
            doc_ids,
            counts,
        )
    )


def _sum_unique_counts(rows: pa.Table) -> pa.Table:
    counts = unpack(rows, _UNIQUE_COUNT_DTYPE)
    doc_ids, doc_indices = np.unique(counts["doc_id"], return_inverse=True)
    return pa.table(
        {
            "doc_id": doc_ids,
            "n_private": np.bincount(doc_indices, counts["n_private"]).astype(np.int64),
        }
    )


def _build_shingle_set_batch(
    batch: pa.RecordBatch, shingles: NGrams, threshold: Fraction
) -> pa.RecordBatch:
    offsets = np.searchsorted(shingles.rows, np.arange(len(batch) + 1))
    sizes, sets = [], []
    for (start, end), n_unique in zip(
        pairwise(offsets), batch["n_private"].to_pylist(), strict=True
    ):
        sorted_hashes = np.sort(shingles.hashes[start:end])
        distinct = sorted_hashes[run_starts(sorted_hashes)]
        sizes.append(len(distinct))
        sets.append(
            distinct
            if len(distinct) - n_unique >= max(1, threshold * len(distinct))
            else None
        )
    digests = [
        None if shingle_set is None else xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in sets
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "shingles": pa.array(sets, pa.list_(pa.uint64())).view(
                pa.list_(pa.int64())
            ),
        }
    )


def _build_prefix_entries(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Sort each set's shared shingles by ascending frequency, after its unique ones, and emit the prefix entries."""
    for batch in batches:
        counts, shingles = (
            field.to_numpy() for field in batch["shared"].values.flatten()
        )
        bounds = pairwise(batch["shared"].offsets.to_pylist())
        entries = []
        for doc_id, size, (start, end) in zip(
            batch["doc_id"].to_pylist(), batch["size"].to_pylist(), bounds
        ):
            suffix_sizes = np.arange(end - start, math.ceil(threshold * size) - 1, -1)
            if n_entries := len(suffix_sizes):
                ordered = shingles[start:end][
                    np.lexsort((shingles[start:end], counts[start:end]))
                ]
                doc_cols = np.full(n_entries, doc_id), np.full(n_entries, size)
                entries.append(
                    np.vstack(
                        [
                            ordered[:n_entries],
                            *doc_cols,
                            suffix_sizes,
                            _suffix_parities(ordered)[:, :n_entries],
                        ]
                    )
                )
        if entries:
            yield pa.record_batch(
                list(np.hstack(entries)), ["shingle", *_INDEX_ENTRY_COLUMNS]
            )


def _suffix_parities(sorted_shingles: np.ndarray) -> np.ndarray:
    """Hash-partition each suffix of a set and return bit masks marking the partitions of odd size.

    If a partition's parity differs between two suffixes, one of them has a shingle that the other lacks.
    """
    mask_index, bit_index = np.divmod(sorted_shingles.view(np.uint64) >> 32, 64)
    bit_flips = np.zeros((len(_PARITY_MASKS), len(sorted_shingles)), np.uint64)
    bit_flips[mask_index % len(_PARITY_MASKS), np.arange(len(sorted_shingles))] = (
        np.uint64(1) << bit_index
    )
    return np.bitwise_xor.accumulate(bit_flips[:, ::-1], axis=1).view(np.int64)[:, ::-1]
