"""Tests that shards are balanced, stratified by source, and determined only by the seed and the input rows."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from caseflow.llm.sharding import assign_shards, write_shards
from tests.builders import create_dataframe
from tests.comparison import tuples
from tests.llm.corpora import get_query_plan, with_conflicting_columns

SCHEMA = "doc_id long, source string"
MIXTURE = {"web": 1500, "books": 401, None: 95, "rare": 7}


@pytest.fixture
def docs(spark):
    return create_dataframe(spark, SCHEMA, list(enumerate(Counter(MIXTURE).elements())))


def test_shards_are_balanced_and_stratified_by_source(docs, capsys):
    shards_df = assign_shards(docs, 7)
    rows = shards_df.collect()
    assert sorted(row.doc_id for row in rows) == list(range(2003))
    for shard in range(7):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) in (
            list(range(286)),
            list(range(287)),
        )
        source_counts = Counter(row.source for row in shard_rows)
        assert all(
            abs(source_counts[source] - total / 7) < 2
            for source, total in MIXTURE.items()
        )
    assert not re.search(
        "Python|Arrow|SinglePartition", get_query_plan(shards_df, capsys)
    )


def test_assignment_depends_on_seed_but_not_partitioning(docs):
    baseline = tuples(assign_shards(docs, 7, seed=1))
    assert tuples(assign_shards(docs.repartition(5), 7, seed=1)) == baseline
    assert len(set(tuples(assign_shards(docs, 7, seed=2))) & set(baseline)) < 20


def test_single_row_sources_are_distributed_across_shards(spark):
    rows = [
        (doc_id, "web" if doc_id % 2 else f"site {doc_id}") for doc_id in range(2000)
    ]
    web_counts = Counter(
        tuples(
            assign_shards(create_dataframe(spark, SCHEMA, rows), 4).filter(
                "source = 'web'"
            ),
            "shard",
        )
    )
    assert all(210 < count < 290 for count in web_counts.values())


def test_handles_nulls_duplicates_and_empty_input(spark):
    docs_df = create_dataframe(spark, SCHEMA, [(None, None), (1, "a"), (1, "a")])
    shards_df = assign_shards(
        with_conflicting_columns(docs_df, "shard", "rank", "row", "place", "stratum"), 6
    )
    assert tuples(shards_df, "shard", "slot", "rank") == [
        (0, 0, "mine"),
        (2, 0, "mine"),
        (4, 0, "mine"),
    ]
    assert tuples(assign_shards(docs_df.limit(0), 6)) == []


def test_written_shards_read_back_in_slot_order(docs, tmp_path):
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards/shard=1").glob("*.parquet"))
    assert [
        slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(1001))
