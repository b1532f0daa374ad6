"""Queries that run the corpus operators with default parameters on the :mod:`.corpus` tables.

Each function takes a Spark session and the corpus directory. A ``*_SQL`` constant holds the
equivalent DuckDB query, which may cover only a subset of the columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hopweave.llm import jaccard, quality, repeats, token_counts, toxicity, warc
from hopweave.llm.corpus import is_held_out, read_table
from hopweave.llm.pieces import SentencePieceModel
from hopweave.llm.vocabularies import get_vocabulary_path
from hopweave.plans.snapshots import create_scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
COUNTING_VOCABULARY = "byte_bpe_50k.tiktoken"


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's deduplicated text and the original offsets of the removed spans."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed)) AS n_removed_spans",
        "aggregate(removed, 0L, (n, span) -> n + span.stop - span.start) AS removed_chars",
        "removed AS removed_spans",
    )


def dropout_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids with BPE dropout and flag whether it round-trips."""
    model = SentencePieceModel(spark, get_vocabulary_path(PIECE_MODEL))
    return model.encode(read_table(spark, data_dir, "documents"))


def tokens_by_context_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and tokens that fit each context limit, and add length percentiles."""
    docs = read_table(spark, data_dir, "documents")
    lengths = token_counts.count_tokens(docs, get_vocabulary_path(COUNTING_VOCABULARY))
    profile = token_counts.compute_context_profile(
        token_counts.compute_length_histogram(lengths)
    )
    return token_counts.with_percentiles(profile)


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        sha1(coalesce(html, '')) AS payload_digest
    FROM pages),
grouped AS (
    SELECT *, CASE WHEN payload_bytes >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
    IF(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM grouped"""


def archived_pages(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and return each record's metadata."""
    path = f"{work_dir or create_scratch_folder(spark)}/archive"
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    return warc.resolve_revisits(warc.read_warc(spark, path, payloads=False)).drop(
        "file"
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier, excluding the held-out labels."""
    return toxicity.fit_toxicity(*_load_training_data(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum id in its connected component of near-duplicates."""
    members = jaccard.jaccard_join(read_table(spark, data_dir, "documents")).members
    return members.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base statistics and whether it passes the quality rules and model."""
    docs, labels = _load_training_data(spark, data_dir)
    return quality.assess_quality(docs, quality.fit_quality(docs, labels)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "score",
    )


def _load_training_data(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return read_table(spark, data_dir, "documents"), labels
