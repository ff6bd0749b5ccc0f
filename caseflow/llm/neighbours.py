"""Approximate nearest neighbour search by cosine similarity, using shifted space-filling curves.

The method follows Liao, Lopez and Leutenegger, "High Dimensional Similarity Search With Space Filling
Curves" (2001). Spark range-partitions the vectors along several Hilbert curves. A query's candidates
are the vectors in a window around it on any curve; they are merged and ranked by exact cosine similarity.

The window size is calibrated on the data: a sample of queries is answered by brute force, and the
smallest window that reaches the target recall is used. The window is narrow for clustered vectors.
For vectors without any structure the search costs as much as a full scan.
"""

import logging
import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.documents import bounded_sample, deduplicate_by_key
from caseflow.llm.hilbert import Curve
from caseflow.llm.workers import ship_package
from caseflow.operators.frames import literal_frame
from caseflow.operators.joins import splittable_join
from caseflow.operators.ranking import add_row_numbers
from caseflow.storage.workspace import Stager, scratch, stage

# A task compares at most this many vectors with about this many queries at a time.
BLOCK_POINTS = 4096
BLOCK_QUERIES = 1024
# Each curve shuffles all vectors, so only this many are searched before their shuffle files are released.
CURVES_PER_PASS = 2

_MIN_BLOCK_SIZE = 32
_QUERIES_PER_MATMUL = 128
_MATCH_SCHEMA = "home long, point long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"

_log = logging.getLogger(__name__)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    curves: int = 8,
    recall: float = 0.96,
    sample_size: int = 500,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate ``k`` nearest other rows for each (``vec_id``, ``embedding``) row matching ``is_query``.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the cosine similarity in double
    precision; ties go to the smaller id. Every row is indexed. Only the curves' scale and the window
    for ``recall`` are fitted, each on at most ``sample_size`` rows.

    Rows with a null id are dropped, as are vectors that are null, zero, or contain a null or non-finite
    component. Shorter vectors are zero-padded. Valid rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are used only to evaluate
    ``is_query``. The result is empty if there are no queries or no other rows.
    """
    if min(k, curves, sample_size) < 1 or not 0 < recall <= 1:
        raise ValueError(
            "k, curves and sample_size must be at least 1, and recall above 0 and at most 1"
        )
    spark = vectors.sparkSession
    ship_package(spark)
    with scratch(spark) as stage_temp:
        valid_rows = deduplicate_by_key(
            stage_temp(_filter_valid_vectors(vectors, is_query)),
            "vec_id",
            "vector",
            "asked",
        )
        queries = valid_rows.filter("asked").selectExpr("vec_id AS query_id", "digest")
        # Use k + 1 because each query also matches itself.
        points = stage_temp(_deduplicate_vectors(valid_rows, k + 1))
        n_points, n_queries, width = points.agg(
            F.count("*"), F.count_if("asked"), F.max("digest.width")
        ).first()
        if not n_queries:
            return literal_frame(spark, [], _RESULT_SCHEMA)

        vectors_by_id = valid_rows.selectExpr("vec_id AS point", "vector")
        sampled = vectors_by_id.join(
            F.broadcast(bounded_sample(points, sample_size, "point")),
            "point",
            "left_semi",
        )
        sample = _to_unit_vectors(sampled.toArrow().sort_by("point")["vector"], width)
        rng = np.random.default_rng(seed)
        index = stage_temp(
            _build_index(
                points,
                vectors_by_id,
                n_points,
                [Curve.fit(sample, rng) for _ in range(curves)],
                stage_temp,
            )
        )
        window = _window_for_recall(index, width, k + 1, recall, sample_size)
        _log.info(
            "searching %d places either way among %d distinct vectors, on %d curves",
            window,
            n_points,
            curves,
        )

        curve_positions = index.selectExpr(
            "point", "vector", "asked", "posexplode(places) AS (curve, place)"
        )
        pass_results = []
        for start in range(0, curves, CURVES_PER_PASS):
            pass_positions = curve_positions.filter(
                F.col("curve").between(start, start + CURVES_PER_PASS - 1)
            )
            candidates = _search_windows(
                pass_positions, width, k + 1, window, n_queries / n_points
            )
            pass_results.append(
                stage_temp(
                    _top_k_matches(candidates, "home", "point", k + 1).drop("rank")
                )
            )
        matches = _top_k_matches(
            reduce(lambda acc, df: acc.union(df), pass_results), "home", "point", k + 1
        )
        return stage(_expand_and_rank_matches(stage_temp(matches), points, queries, k))


def _filter_valid_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    is_single_precision = vectors.select("embedding").dtypes[0][1] == "array<float>"
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding")
        .cast("array<float>" if is_single_precision else "array<double>")
        .alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asked"),
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    digest = "struct(xxhash64(0, vector) AS high, xxhash64(1, vector) AS low, size(vector) AS width) AS digest"
    return rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    ).selectExpr("*", digest)


def _deduplicate_vectors(rows: DataFrame, n_best: int) -> DataFrame:
    """Return one ``point`` per distinct vector with its ``n_best`` smallest ``ids``, as only these can rank.

    Deduplicates on ``digest`` to avoid shuffling the vectors.
    """
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("vec_id"))
    top_rows = rows.select("vec_id", "digest", row_number.alias("place")).filter(
        F.col("place") <= n_best
    )
    points = top_rows.groupBy("digest").agg(
        F.min("vec_id").alias("point"), F.collect_list("vec_id").alias("ids")
    )
    return points.join(
        rows.filter("asked").select("digest", "asked").distinct(), "digest", "left"
    )


def _build_index(
    points: DataFrame,
    vectors: DataFrame,
    n_points: int,
    curves: list[Curve],
    stage_temp: Stager,
) -> DataFrame:
    """Return each point with its ``vector`` and ``places``, its 0-based position on each curve."""

    def compute_curve_keys(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _to_unit_vectors(batch["vector"], len(curves[0].axes))
            flat_keys = np.column_stack(
                [curve.keys(unit_vectors) for curve in curves]
            ).ravel()
            key_lists = pa.ListArray.from_arrays(
                np.arange(0, len(flat_keys) + 1, len(curves)), flat_keys
            )
            yield pa.record_batch({"keys": key_lists, "point": batch["point"]})

    keyed = vectors.mapInArrow(compute_curve_keys, "keys array<long>, point long").join(
        points, "point", "left_semi"
    )
    keyed = stage_temp(keyed).selectExpr("posexplode(keys) AS (curve, key)", "point")
    numbered_by_point = add_row_numbers(keyed, keyed.columns, "number").groupBy("point")
    position_exprs = (
        F.expr(f"max(if(curve = {curve}, (number - 1) % {n_points}, NULL))")
        for curve in range(len(curves))
    )
    positions = numbered_by_point.agg(F.array(*position_exprs).alias("places"))
    return (
        points.select("point", "asked").join(positions, "point").join(vectors, "point")
    )


def _window_for_recall(
    index: DataFrame, width: int, n_best: int, recall: float, sample_size: int
) -> int:
    """Return the window radius that reaches ``recall`` on sampled queries, using each neighbour's closest curve."""
    query_sample = bounded_sample(index.filter("asked"), sample_size, "point").toArrow()

    def brute_force_search(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queries = _to_scaled_matrix(query_sample["vector"], width)
        query_positions = np.array(query_sample["places"].to_pylist())
        for batch in batches:
            for block in (
                batch[start : start + BLOCK_POINTS]
                for start in range(0, len(batch), BLOCK_POINTS)
            ):
                query_idx, point_idx, scores = _top_cosines(
                    queries, _to_scaled_matrix(block["vector"], width), n_best
                )
                positions = block["places"].flatten().to_numpy().reshape(len(block), -1)
                gaps = np.abs(query_positions[query_idx] - positions[point_idx]).min(
                    axis=1
                )
                ids = (
                    query_sample["point"].to_numpy()[query_idx],
                    block["point"].to_numpy()[point_idx],
                )
                yield pa.record_batch(
                    [*ids, scores, gaps], ["home", "point", "score", "gap"]
                )

    ground_truth = _top_k_matches(
        index.mapInArrow(brute_force_search, f"{_MATCH_SCHEMA}, gap long"),
        "home",
        "point",
        n_best,
    )
    gaps = [
        gap for (gap,) in ground_truth.filter("home <> point").select("gap").collect()
    ]
    return int(np.quantile(gaps or [0], recall, method="higher"))


def _search_windows(
    curve_positions: DataFrame,
    width: int,
    n_best: int,
    window: int,
    query_fraction: float,
) -> DataFrame:
    """Return each query's top matches in every curve block that overlaps its window.

    When there are many queries per block, they are salted by ``lane`` and each block is replicated per salt.
    """
    block_size = min(max(window // 2, _MIN_BLOCK_SIZE), BLOCK_POINTS)
    n_salts = math.ceil(query_fraction * (2 * window + block_size) / BLOCK_QUERIES)
    blocks = curve_positions.selectExpr(
        "curve",
        f"place DIV {block_size} AS block",
        f"explode(sequence(0, {n_salts - 1})) AS lane",
        "point",
        "vector",
    )
    block_range = f"sequence(greatest(place - {window}, 0) DIV {block_size}, (place + {window}) DIV {block_size})"
    block_queries = curve_positions.filter("asked").selectExpr(
        "curve",
        f"explode({block_range}) AS block",
        f"pmod(hash(point), {n_salts}) AS lane",
        "point AS home",
        "vector",
    )
    group_keys = ["curve", "block", "lane"]
    compare = partial(_compare_block, width, n_best)
    return (
        block_queries.groupBy(*group_keys)
        .cogroup(blocks.groupBy(*group_keys))
        .applyInArrow(compare, _MATCH_SCHEMA)
    )


def _top_k_matches(
    matches: DataFrame, query_col: str, match_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` distinct matches per query, with their ``rank``. Spark also limits before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy(query_col).orderBy(F.desc("score"), match_col)
    )
    return matches.withColumn("rank", rank).filter(F.col("rank") <= k).distinct()


def _expand_and_rank_matches(
    matches: DataFrame, points: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Expand matches between deduplicated vectors to the original rows and keep the top ``k`` per query."""
    expanded = splittable_join(matches, points.select("point", "ids"), ["point"])
    expanded = expanded.select("home", "score", F.explode("ids").alias("vec_id"))
    neighbour_lists = expanded.groupBy("home").agg(
        F.collect_list(F.struct("vec_id", "score")).alias("nearest")
    )
    neighbours_by_digest = neighbour_lists.join(
        points.selectExpr("point AS home", "digest"), "home"
    )
    pairs = splittable_join(queries, neighbours_by_digest, ["digest"]).select(
        "query_id", F.inline("nearest")
    )
    ranked = _top_k_matches(pairs.filter("vec_id <> query_id"), "query_id", "vec_id", k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _compare_block(
    width: int, n_best: int, visits: pa.Table, block: pa.Table
) -> pa.Table:
    query_idx, point_idx, scores = _top_cosines(
        _to_scaled_matrix(visits["vector"], width),
        _to_scaled_matrix(block["vector"], width),
        n_best,
    )
    ids = visits["home"].to_numpy()[query_idx], block["point"].to_numpy()[point_idx]
    return pa.table([*ids, scores], ["home", "point", "score"])


def _top_cosines(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, point index and cosine similarity of each query's top ``k`` points, including ties.

    Rounding in a matrix product depends on position, so the selected similarities are recomputed pairwise.
    """
    if not len(queries) or not len(points):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    query_norms, point_norms = (
        np.sqrt((matrix * matrix).sum(axis=1)) for matrix in (queries, points)
    )
    unit_vectors = (points / point_norms[:, None]).T
    results = []
    for start in range(0, len(queries), _QUERIES_PER_MATMUL):
        approx_scores = queries[start : start + _QUERIES_PER_MATMUL] @ unit_vectors
        kth_scores = np.partition(approx_scores, -min(k, len(points)), axis=1)[
            :, -min(k, len(points))
        ]
        for row, is_candidate in enumerate(
            approx_scores >= kth_scores[:, None] - 1e-12, start
        ):
            point_idx = np.flatnonzero(is_candidate)
            scores = (points[point_idx] * queries[row]).sum(axis=1) / (
                point_norms[point_idx] * query_norms[row]
            )
            results.append((np.full(len(point_idx), row), point_idx, scores))
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to rows of doubles, each scaled by a power of two to prevent overflow and preserve cosines."""
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors, width)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
