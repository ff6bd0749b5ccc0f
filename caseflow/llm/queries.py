"""Ready-to-run jobs. Each applies one operator with production settings to a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm import quality_ranker
from caseflow.llm.jaccard_join import cluster_near_duplicates
from caseflow.llm.neighbours import nearest_neighbours
from caseflow.llm.packing import pack_pieces
from caseflow.llm.piece_codec import PieceCodec
from caseflow.llm.quality_rules import BASE_RULES, evaluate_rules
from caseflow.llm.sharding import assign_shards
from caseflow.llm.substring_dedup import remove_duplicate_spans
from caseflow.llm.token_pieces import tokenize_and_split
from caseflow.llm.toxicity import fit_toxicity
from caseflow.llm.warc.pages import archive_pages, read_pages
from caseflow.sources.inputs import input_path
from caseflow.storage.workspace import create_unique_path, stage

REPEAT_WINDOW = 20
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(input_path(data_dir, table))


def read_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read ``doc_id`` and the ``kind`` column, aliased to ``label``, from the labels table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(kind).alias("label")
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 3-word shingle sets have a Jaccard similarity of at least 0.9."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.9, shingle_words=3
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that duplicate earlier text, and return word counts and a digest of the remaining words."""
    deduplicated_df = remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), REPEAT_WINDOW
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s\s+|[\t-\r]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, and return each piece's position and a checksum of its token ids."""
    docs_df = read_table(spark, data_dir, "documents")
    pieces_df = tokenize_and_split(
        docs_df,
        resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        EOS_TOKEN_ID,
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def archived_pages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, deduplicating payloads, and read back the record metadata."""
    location = location or create_unique_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), location)
    records_df = read_pages(
        spark, location, payload_bytes=F.length("payload").cast("long")
    )
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records_df.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is divisible by 50."""
    return nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding a third of the labels out of training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(3) == 1
    model = fit_toxicity(
        docs_df, read_labels(spark, data_dir, "toxic").filter(~is_held_out)
    )
    return _predict_held_out(
        docs_df, is_held_out, model.score("text"), TOXICITY_THRESHOLD
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality, holding a fifth of the labels out of training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _fold_id(5) == 0
    train_labels_df = read_labels(spark, data_dir, "quality").filter(~is_held_out)
    ranker = quality_ranker.fit_ranker(
        docs_df, quality_ranker.preferences_from_labels(train_labels_df)
    )
    strengths_df = stage(
        docs_df.select("doc_id", ranker.strength("text").alias("strength"))
    )
    threshold = quality_ranker.quantile_threshold(
        strengths_df, quality_ranker.fit_rejection_rate(strengths_df, train_labels_df)
    )
    score = quality_ranker.quality_score(
        F.col("strength"), threshold, QUALITY_THRESHOLD
    )
    return _predict_held_out(strengths_df, is_held_out, score, QUALITY_THRESHOLD)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode all documents with a SentencePiece model, and return digests of the ids and decoded text."""
    codec = PieceCodec(resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded_df = read_table(spark, data_dir, "documents").select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard quality rules on all documents, and return the counts and failed ratios."""
    results_df = read_table(spark, data_dir, "documents").select(
        "doc_id", F.inline(F.array(evaluate_rules("text")))
    )
    base_failed = F.arrays_overlap(
        "failed", F.lit([rule.ratio for rule in BASE_RULES])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results_df.select(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        F.array_join("failed", ",").alias("failed"),
    )


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to shards with equal row counts, stratified by source, and return the assignments."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(metadata_df, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "source",
    )


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _predict_held_out(
    df: DataFrame, is_held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = df.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
