"""Tests that run each job from a separate thread on tables with null, extreme and duplicate IDs."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from caseflow.llm import queries
from caseflow.sources.inputs import input_path

IDS = [None, None, -(2**63), -50, 0, 0, 7, 7, 7, 2**63 - 1]
DISTINCT_IDS = [-(2**63), -50, 0, 7, 2**63 - 1]
# Synthetic malformed texts and URLs.
TEXTS = [
    None,
    "",
    " \n",
    "a\x00b " * 30,
    "é" * 900,
    "\x85\xa0 " * 40,
    "<s> </s>",
    "😀 " * 50,
    "😀 " * 50,
    '"' * 99,
]
URLS = [None, "", "http://example.org/\r\n\r\nb", " é ", "http://example.org/"] * 2
CONFLICTING_COLUMNS = [
    "row",
    "count",
    "score",
    "label",
    "rank",
    "key",
    "spans",
    "_place",
    "vector",
    "size",
    "payload",
    "a.b",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("odd_corpus"))
    labels = [0, 1, None, 1, 0] * 2
    tables = {
        "documents": {"doc_id": IDS, "text": TEXTS, "source": [None, ""] * 5},
        "labels": {"doc_id": IDS, "quality": labels, "toxic": labels},
        "pages": {"page_id": IDS, "url": URLS, "html": TEXTS},
        "embeddings": {
            "vec_id": IDS,
            "embedding": [[1.0] * size for size in range(1, 11)],
        },
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns | dict.fromkeys(CONFLICTING_COLUMNS, ["mine"] * len(IDS))),
            input_path(data_dir, name),
        )
    return data_dir


@pytest.mark.parametrize(
    "job, expected",
    [
        (queries.near_duplicate_groups, DISTINCT_IDS),
        (queries.repeated_passages, DISTINCT_IDS),
        (queries.packed_sequences, IDS),
        (queries.archived_pages, IDS),
        (queries.nearest_embeddings, [-50, 0] * 4),
        (queries.toxicity_scores, IDS),
        (queries.quality_scores, IDS),
        (queries.piece_round_trip, IDS),
        (queries.rule_verdicts, IDS),
        (queries.mixed_shards, IDS),
    ],
)
def test_job_returns_expected_ids(spark, folder, job, expected):
    with ThreadPoolExecutor(1) as pool:
        rows = pool.submit(lambda: job(spark, folder).collect()).result()
    assert sorted((row[0] for row in rows), key=str) == sorted(expected, key=str)
