"""Substring deduplication using a compacted de Bruijn graph of the corpus.

Every window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, so a document
is a walk through the graph and a duplicate passage is a path that is traversed more than once.

1. Edges are grouped by a short fingerprint. Each duplicate edge is labelled with its *source*: the
   document and position of an earlier occurrence.
2. A self-join merges edges into paths when they are consecutive in both their document and their source.
3. Branch nodes are those where any path enters or leaves a source. Joining with them splits the paths
   into unitigs, which neither branch nor overlap.
4. Each unitig is verified against the text, at its source and at every other occurrence. An occurrence is
   only removed if its words really appear earlier, so fingerprint collisions don't affect the result.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.llm.buckets import (
    PACKED_SCHEMA,
    bucket_count,
    assign_buckets,
    group_by_bucket,
    pack,
    unpack,
)
from caseflow.llm.documents import (
    select_id_and_text,
    deduplicate_documents,
    unpack_row_struct,
)
from caseflow.llm.words import (
    WHITE_SPACE,
    NGrams,
    Words,
    byte_set,
    to_byte_strings,
    run_starts,
    hash_ids,
    batch_slices,
)
from caseflow.llm.workers import map_texts, ship_package
from caseflow.operators.joins import splittable_join
from caseflow.operators.ranking import first_per_key
from caseflow.storage.workspace import scratch, stage

# Sources are split into chunks of this many edges to bound the list of branch nodes joined to each path.
STRETCH_EDGES = 1024

_IS_SPACE = byte_set(WHITE_SPACE)
_EDGE_DTYPE = np.dtype([("fingerprint", "<u4"), ("start", "<i4"), ("doc_id", "<i8")])

# A path covers a document's edges in [start, end). Adding `shift` gives their positions in the source.
_PATH_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("source_id", "<i8"),
        ("shift", "<i4"),
        ("start", "<i4"),
        ("end", "<i4"),
    ]
)
_PATH_SCHEMA = "doc_id long, source_id long, shift int, start int, end int"
_ALIGNMENT_KEYS = ["doc_id", "source_id", "shift"]


def remove_duplicate_spans(
    docs_df: DataFrame, window: int = 20, counts: bool = True
) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_spans`, and their trailing whitespace, from each ``text``.

    All other columns are preserved. If ``counts`` is true, ``n_words`` (the original word count) and
    ``n_removed`` are added, replacing any columns with those names. Text without duplicates is unchanged,
    null text stays null, and a row is kept even if all its words are removed.
    """
    spans_df = (
        find_duplicate_spans(docs_df, window)
        .groupBy("doc_id")
        .agg(F.collect_list(F.array("start", "end")).alias("spans"))
    )
    joined_df = (
        deduplicate_documents(docs_df)
        .select("doc_id", F.struct("*").alias("row"))
        .join(spans_df, "doc_id", "left")
    )
    cleaned = map_texts(
        _remove_spans_batch,
        "text string, n_words long, n_removed long",
        "row.text",
        "spans",
    )
    count_exprs = (
        {"n_words": "cut.n_words", "n_removed": "cut.n_removed"} if counts else {}
    )
    return unpack_row_struct(
        joined_df.select("row", cleaned.alias("cut")),
        text="if(row.text IS NULL, NULL, cut.text)",
        **count_exprs,
    )


def find_duplicate_spans(
    docs_df: DataFrame, window: int = 20, fingerprint_bits: int = 32
) -> DataFrame:
    """Return word spans (``doc_id``, ``start``, exclusive ``end``) covering every window that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower position in the same one. Spans may overlap.
    Words are compared without normalization. Null texts, texts shorter than ``window`` and empty input
    give no spans. Ids are handled as in :func:`deduplicate_documents`, and other columns are ignored.
    Lowering ``fingerprint_bits`` improves shuffle compression but leaves more candidates to verify.
    """
    if window < 1 or not 0 <= fingerprint_bits <= 32:
        raise ValueError(
            "window must be at least 1, and fingerprint_bits between 0 and 32"
        )
    ship_package(docs_df.sparkSession)
    texts = select_id_and_text(deduplicate_documents(docs_df))
    with scratch(docs_df.sparkSession) as checkpoint:
        paths_df = checkpoint(
            _merge_paths(
                checkpoint(_find_duplicate_edges(texts, window, fingerprint_bits))
            )
        )
        digests_df = checkpoint(
            _with_path_digests(_split_into_unitigs(paths_df), texts, window)
        )
        originals_df = checkpoint(_first_per_digest(digests_df))
        # A unitig that doesn't match its source may still contain individual edges that do.
        mismatched_df = originals_df.filter("source_id IS NOT NULL AND end > start + 1")
        if mismatched_df.count():
            digests_df = digests_df.unionByName(
                checkpoint(
                    _with_path_digests(_explode_edges(mismatched_df), texts, window)
                )
            )
            originals_df = _first_per_digest(digests_df)
        duplicates_df = digests_df.join(
            originals_df, ["doc_id", "start", "end"], "left_anti"
        ).filter("source_id IS NOT NULL")
        return stage(
            duplicates_df.selectExpr("doc_id", "start", f"end + {window - 1} AS end")
        )


def _find_duplicate_edges(
    texts: DataFrame, window: int, fingerprint_bits: int
) -> DataFrame:
    """Return all candidate duplicate edges, grouped into paths of one or more edges."""
    num_buckets = bucket_count(texts)
    extract_edges = partial(
        _extract_edges, window=window, mask=2**fingerprint_bits - 1, buckets=num_buckets
    )
    # Sort so that an edge's first occurrence in a slice is its earliest, and a retried task produces the same slices.
    packed_df = texts.sortWithinPartitions("doc_id").mapInArrow(
        extract_edges, PACKED_SCHEMA
    )
    return group_by_bucket(packed_df, num_buckets).applyInArrow(
        _match_bucket_edges, _PATH_SCHEMA
    )


def _merge_paths(paths_df: DataFrame) -> DataFrame:
    """Merge adjacent paths into maximal ones, each from a node where no path ends to the next where none starts."""
    starts_df = paths_df.selectExpr(
        *_ALIGNMENT_KEYS, "start AS node", "true AS departs"
    )
    ends_df = paths_df.selectExpr(*_ALIGNMENT_KEYS, "end AS node", "true AS arrives")
    endpoints_df = starts_df.join(ends_df, [*_ALIGNMENT_KEYS, "node"], "full").filter(
        "departs IS NULL OR arrives IS NULL"
    )
    endpoints_df = endpoints_df.withColumn(
        "end", F.lead("node").over(Window.partitionBy(*_ALIGNMENT_KEYS).orderBy("node"))
    )
    return endpoints_df.filter("departs").selectExpr(
        *_ALIGNMENT_KEYS, "node AS start", "end"
    )


def _split_into_unitigs(paths_df: DataFrame) -> DataFrame:
    """Split each path at the nodes of its source where any path starts or ends."""
    chunks_expr = f"explode(sequence((start + shift) DIV {STRETCH_EDGES}, (end + shift - 1) DIV {STRETCH_EDGES}))"
    chunks_df = paths_df.selectExpr("*", f"{chunks_expr} AS stretch").selectExpr(
        *_ALIGNMENT_KEYS,
        "stretch",
        f"int(greatest(start + shift, stretch * {STRETCH_EDGES})) AS enters",
        f"int(least(end + shift, (stretch + 1) * {STRETCH_EDGES})) AS leaves",
    )
    nodes_df = chunks_df.selectExpr(
        "source_id", "stretch", "explode(array(enters, leaves)) AS node"
    )
    branches_df = nodes_df.groupBy("source_id", "stretch").agg(
        F.sort_array(F.collect_set("node")).alias("branches")
    )
    split_points_df = splittable_join(
        chunks_df, branches_df, ["source_id", "stretch"]
    ).selectExpr(
        *_ALIGNMENT_KEYS,
        "filter(branches, node -> node >= enters AND node <= leaves) AS cuts",
    )
    interval_expr = "(node, i) -> struct(cuts[i] - shift AS start, node - shift AS end)"
    return split_points_df.selectExpr(
        *_ALIGNMENT_KEYS,
        f"inline(transform(slice(cuts, 2, size(cuts)), {interval_expr}))",
    )


def _explode_edges(paths_df: DataFrame) -> DataFrame:
    edges_df = paths_df.selectExpr(
        *_ALIGNMENT_KEYS, "explode(sequence(start, end - 1)) AS start"
    )
    return edges_df.withColumn("end", F.col("start") + 1)


def _with_path_digests(paths_df: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Compute a ``digest`` of the words in each path and its source. Sources get their own rows, with null ``source_id``."""
    sources_df = paths_df.selectExpr(
        "source_id AS doc_id", "start + shift AS start", "end + shift AS end"
    ).distinct()
    all_paths_df = paths_df.unionByName(sources_df, allowMissingColumns=True)
    paths_by_doc_df = all_paths_df.groupBy("doc_id").agg(
        F.collect_list(F.struct(*_PATH_DTYPE.names)).alias("paths")
    )
    compute_digests = partial(_digest_paths, window=window)
    return texts.join(paths_by_doc_df, "doc_id").mapInArrow(
        compute_digests, f"{_PATH_SCHEMA}, digest binary"
    )


def _first_per_digest(digests_df: DataFrame) -> DataFrame:
    return first_per_key(
        digests_df, ["digest"], ["doc_id", "start", F.asc_nulls_last("source_id")]
    )


def _extract_edges(
    batches: Iterable[pa.RecordBatch], window: int, mask: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit only the first occurrence of each edge per slice to its bucket, so frequent edges can't cause skew.

    Later occurrences have their source in the same slice. They are emitted as paths, with negative bucket ids.
    """
    for batch in batches:
        for rows in batch_slices(batch["text"]):
            edges = Words.of(batch["text"][rows]).grams(window)
            doc_ids = batch["doc_id"][rows].to_numpy()[edges.rows]
            order = np.argsort(edges.hashes, kind="stable")
            is_first = run_starts(edges.hashes[order])
            first_idx = order[is_first]
            repeat_positions = np.flatnonzero(~is_first)
            hashes = edges.hashes[first_idx]
            yield pack(
                assign_buckets(hashes, buckets),
                _EDGE_DTYPE,
                hashes & mask,
                edges.starts[first_idx],
                doc_ids[first_idx],
            )
            paths = _edges_to_paths(
                edges,
                doc_ids,
                repeats=order[repeat_positions],
                sources=order[repeat_positions - 1],
            )
            yield pack(
                ~assign_buckets(hash_ids(paths[0]), buckets), _PATH_DTYPE, *paths
            )


def _edges_to_paths(
    edges: NGrams, doc_ids: np.ndarray, repeats: np.ndarray, sources: np.ndarray
) -> list[np.ndarray]:
    """Merge the edges indexed by ``repeats`` into paths, given each one's source edge. Return one array per path field."""
    text_order = np.argsort(repeats)
    repeats = repeats[text_order]
    sources = sources[text_order]
    starts = edges.starts[repeats]
    alignment = doc_ids[repeats], doc_ids[sources], edges.starts[sources] - starts
    first_idx = np.flatnonzero(run_starts(*alignment, starts - np.arange(len(starts))))
    return [
        *(field[first_idx] for field in alignment),
        starts[first_idx],
        starts[first_idx] + np.diff(first_idx, append=len(starts)),
    ]


def _match_bucket_edges(rows: pa.Table) -> pa.Table:
    """Match each duplicate edge in a bucket to the earliest edge with the same fingerprint."""
    if rows["bucket"][0].as_py() < 0:
        paths = unpack(rows, _PATH_DTYPE)
        return pa.table({name: paths[name].copy() for name in _PATH_DTYPE.names})
    edges = unpack(rows, _EDGE_DTYPE)
    order = np.argsort(edges["fingerprint"])
    is_first = run_starts(edges["fingerprint"][order])
    edges = edges[order[~(is_first & np.append(is_first[1:], True))]]
    edges = edges[np.lexsort((edges["start"], edges["doc_id"], edges["fingerprint"]))]
    is_first = run_starts(edges["fingerprint"])
    repeats = edges[~is_first]
    sources = edges[is_first][np.cumsum(is_first)[~is_first] - 1]
    starts = repeats["start"].copy()
    fields = [
        repeats["doc_id"].copy(),
        sources["doc_id"].copy(),
        sources["start"] - starts,
        starts,
        starts + 1,
    ]
    return pa.table(fields, list(_PATH_DTYPE.names))


def _digest_paths(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in batch_slices(batch["text"]):
            paths = pa.RecordBatch.from_struct_array(batch["paths"][rows].flatten())
            spans = zip(
                paths["start"].to_pylist(), paths["end"].to_pylist(), strict=True
            )
            digests = []
            for text, num_paths in zip(
                to_byte_strings(batch["text"][rows]),
                batch["paths"][rows].value_lengths().to_pylist(),
            ):
                words = text.split()
                for start, end in islice(spans, num_paths):
                    digests.append(
                        xxhash.xxh3_128_digest(
                            b" ".join(words[start : end + window - 1])
                        )
                    )
            yield paths.append_column("digest", pa.array(digests, pa.binary()))


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = [
        _remove_spans(*pair)
        for pair in zip(to_byte_strings(texts), spans.to_pylist(), strict=True)
    ]
    return pa.array(
        results,
        pa.struct(
            {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
        ),
    )


def _remove_spans(text: bytes, spans: list[list[int]] | None) -> tuple[bytes, int, int]:
    if not spans:
        return text, len(text.split()), 0
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_offsets = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    output_parts = [text[: word_offsets[0]]]
    position = 0
    n_removed = 0
    for start, end in sorted(spans):
        output_parts.append(text[word_offsets[position] : word_offsets[start]])
        n_removed += max(0, end - max(start, position))
        position = max(position, end)
    return (
        b"".join([*output_parts, text[word_offsets[position] :]]),
        len(word_offsets) - 1,
        n_removed,
    )
