"""End-to-end pipeline tests with bad records for each stage mixed into clean documents. All texts are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from caseflow.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from caseflow.sources.inputs import input_path
from tests.builders import create_dataframe
from tests.comparison import tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
)


def write_input_data(spark, data_dir, rows: list[tuple]) -> str:
    docs_df = create_dataframe(
        spark,
        "doc_id long, text string, n_chars long",
        [(*row, len(row[1] or "")) for row in rows],
    )
    with_conflicting_columns(
        docs_df, "n_words", "kept", "score", "component_id"
    ).write.parquet(input_path(str(data_dir), "documents"))
    create_dataframe(spark, "doc_id long, toxic int", []).write.parquet(
        input_path(str(data_dir), "labels")
    )
    return str(data_dir)


def test_each_stage_drops_expected_records_and_preserves_clean_documents(
    spark, random, tmp_path, monkeypatch
):
    clean = {doc_id: " ".join(generate_words(random, 200)) for doc_id in range(8)} | {
        8: " ".join(generate_words(random, 20_000))
    }
    duplicate_passage = " ".join(clean[2].split()[50:110])
    unique_text = " ".join(generate_words(random, 99))
    low_quality = dict(
        enumerate([*EDGE_CASE_TEXTS, " | ".join(generate_words(random, 80))], 100)
    )
    toxic = {20: " ".join(generate_words(random, 60)) + " you worthless m0ron"}
    duplicates = {
        30: clean[0],
        31: " ".join(apply_random_edits(random, clean[1].split(), 2)),
    }
    rows = [
        *(clean | low_quality | toxic | duplicates).items(),
        (40, f"{duplicate_passage}\n{unique_text}"),
        (3, clean[3]),
        (None, clean[4]),
    ]

    stage_input_ids = []

    def spy_on_stage(transform):
        def wrapper(session, docs_df, data_dir):
            assert docs_df.columns == [
                "doc_id",
                "text",
                "n_chars",
                "n_words",
                "kept",
                "score",
                "component_id",
            ]
            assert docs_df.filter(
                "n_chars <> length(text) OR n_words <> 'mine'"
            ).isEmpty()
            stage_input_ids.append({doc_id for (doc_id,) in tuples(docs_df, "doc_id")})
            return transform(session, docs_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(transform)) for name, transform in corpus_pipeline.STAGES],
    )
    pieces = tuples(
        corpus_pipeline.run(spark, write_input_data(spark, tmp_path, rows)),
        "doc_id",
        "piece",
        "ids",
    )
    assert [
        before - after for before, after in zip(stage_input_ids, stage_input_ids[1:])
    ] == [{*low_quality}, {*toxic}, {*duplicates, None}, set()]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    for doc_id, text in (clean | {40: unique_text}).items():
        token_ids = np.frombuffer(
            b"".join(
                piece for piece_doc_id, _, piece in pieces if piece_doc_id == doc_id
            ),
            "<u4",
        )
        assert token_ids.tolist() == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            1,
        ]


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert (
        tuples(corpus_pipeline.run(spark, write_input_data(spark, tmp_path, []))) == []
    )
