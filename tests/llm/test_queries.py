"""Tests for the jobs on sample tables, using SQL specs, held-out accuracy and brute-force references."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from caseflow.llm import queries
from caseflow.sources.inputs import input_path
from caseflow.sql_specs import get_spec_sql
from tests.comparison import assert_tables_equal, run_sql, tuples
from tests.llm.corpora import EDGE_CASE_TEXTS


def table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(input_path(data_dir, name))


def load_document_texts(data_dir: str) -> list[tuple[int, str]]:
    return sorted(
        (row["doc_id"], row["text"] or "")
        for row in table(data_dir, "documents").to_pylist()
    )


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of the sample documents and pages, with each edge-case text appended twice."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    for name, id_col, content_col in [
        ("documents", "doc_id", "text"),
        ("pages", "page_id", "html"),
    ]:
        sample = table(sample_dir, name)
        edge_case_rows = [
            {id_col: row_id, content_col: text}
            for row_id, text in enumerate(EDGE_CASE_TEXTS * 2, 10**6)
        ]
        pq.write_table(
            pa.concat_tables(
                [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
            ),
            input_path(data_dir, name),
        )
    return data_dir


@pytest.mark.parametrize(
    "name",
    ["near_duplicate_groups", "repeated_passages", "archived_pages", "rule_verdicts"],
)
def test_job_matches_sql_spec(spark, corpus_dir, name):
    connection = duckdb.connect()
    for table_name in ("documents", "pages"):
        connection.register(table_name, table(corpus_dir, table_name))
    assert_tables_equal(
        getattr(queries, name)(spark, corpus_dir),
        run_sql(connection, get_spec_sql(name)),
    )


def test_packed_pieces_match_tokenizer_with_near_minimal_sequence_count(
    spark, corpus_dir
):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    )
    expected = []
    for doc_id, text in load_document_texts(corpus_dir):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected.append(
                (doc_id, piece_index, 4096 * piece_index, len(piece), zlib.crc32(piece))
            )
    packed_df = queries.packed_sequences(spark, corpus_dir)
    assert tuples(packed_df.drop("sequence_id", "offset")) == expected

    sequence_lengths = Counter()
    for sequence_id, offset, length in tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id] <= 4096 - length
        sequence_lengths[sequence_id] += length
    assert len(sequence_lengths) < sequence_lengths.total() / 4096 + 2


def test_round_trip_digests_match_sentencepiece(spark, corpus_dir):
    def compute_digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    processor = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = [
        (doc_id, processor.encode(text))
        for doc_id, text in load_document_texts(corpus_dir)
    ]
    assert tuples(queries.piece_round_trip(spark, corpus_dir)) == [
        (
            doc_id,
            len(token_ids),
            compute_digest(",".join(map(str, token_ids))),
            compute_digest(processor.decode(token_ids)),
        )
        for doc_id, token_ids in encoded
    ]


def test_shards_cover_all_documents_with_balanced_row_counts(spark, corpus_dir):
    shards_df = queries.mixed_shards(spark, corpus_dir)
    assert tuples(shards_df, "doc_id", "size", "text_crc32", "law", "grown_shard") == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in load_document_texts(corpus_dir)
    ]
    shard_sizes = Counter(shard for (shard,) in tuples(shards_df, "shard"))
    assert (
        sorted(shard_sizes) == list(range(40))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, large_sample_dir):
    vectors = np.array(
        table(large_sample_dir, "embeddings").sort_by("vec_id")["embedding"].to_pylist()
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ground_truth = {
        (query_id, neighbour_id)
        for query_id in range(0, len(unit_vectors), 50)
        for neighbour_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    result = tuples(
        queries.nearest_embeddings(spark, large_sample_dir), "query_id", "vec_id"
    )
    assert len(result) == len(ground_truth) and len(
        ground_truth & set(result)
    ) >= 0.9 * len(ground_truth)


@pytest.mark.parametrize(
    "job, kind",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, large_sample_dir, tmp_path, job, kind
):
    scores_pdf = (
        job(spark, large_sample_dir).toPandas().set_index("doc_id").sort_index()
    )
    labels_pdf = (
        table(large_sample_dir, "labels").to_pandas().join(scores_pdf, "doc_id")
    )
    assert (
        len(scores_pdf) == len(load_document_texts(large_sample_dir))
        and scores_pdf.score.between(0, 1).all()
    )
    for label, group_pdf in labels_pdf[labels_pdf.held_out].groupby(kind):
        assert (group_pdf.predicted == label).mean() >= 0.9

    labels_pdf.loc[labels_pdf.held_out, kind] ^= 1
    labels_pdf[["doc_id", kind]].to_parquet(input_path(str(tmp_path), "labels"))
    text_table = table(large_sample_dir, "documents").select(["doc_id", "text"])
    pq.write_table(
        text_table, input_path(str(tmp_path), "documents"), row_group_size=999
    )
    assert tuples(job(spark, str(tmp_path)), "doc_id", "score") == list(
        scores_pdf.score.items()
    )
