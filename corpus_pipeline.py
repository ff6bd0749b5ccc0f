"""From raw documents to packed training sequences: filter, deduplicate, tokenize and pack.

Each stage takes the Spark session, the previous stage's output and the input data directory.
All stages except the last preserve the document schema. Run with
``spark-submit corpus_pipeline.py INPUT OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import queries
from caseflow.llm.jaccard_join import drop_near_duplicates
from caseflow.llm.packing import pack_pieces
from caseflow.llm.quality_rules import filter_by_rules
from caseflow.llm.substring_dedup import remove_duplicate_spans
from caseflow.llm.token_pieces import tokenize_and_split
from caseflow.llm.toxicity import drop_toxic, fit_toxicity
from caseflow.session import build_session
from caseflow.storage.workspace import scratch


def without_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null, empty and very short texts."""
    return filter_by_rules(docs)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null and empty texts are kept."""
    model = fit_toxicity(
        queries.read_table(spark, sf_dir, "documents"),
        queries.read_labels(spark, sf_dir, "toxic"),
    )
    return drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster, with one row per ID. Texts without words are kept."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that duplicate earlier text and recompute ``n_chars``. Returns one row per ID."""
    deduped = remove_duplicate_spans(docs, queries.REPEAT_WINDOW, counts=False)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token IDs and packed position. Null or empty text yields only EOS."""
    tokenizer_path = queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)
    pieces = tokenize_and_split(
        docs, tokenizer_path, queries.SEQUENCE_TOKENS, queries.EOS_TOKEN_ID
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", without_junk),
    ("toxicity", without_toxic),
    ("jaccard_join", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``sf_dir``, staging intermediate results as Parquet. Empty input yields empty output."""
    *filter_stages, (_, final_stage) = STAGES
    docs = queries.read_table(spark, sf_dir, "documents")
    with scratch(spark) as stager:
        for _, transform in filter_stages:
            docs = stager(transform(spark, docs, sf_dir))
        # Packing materializes its pieces, so the result remains valid after the scratch files are deleted.
        return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline on the input directory from the command line and write the packed pieces."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
