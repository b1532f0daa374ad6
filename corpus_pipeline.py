"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last return the columns of ``documents``.

Run it as ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from hopweave.llm.corpus import read_table
from hopweave.llm.decontamination import drop_contaminated
from hopweave.llm.jaccard import drop_near_duplicates
from hopweave.llm.pieces import SentencePieceModel
from hopweave.llm.queries import PIECE_MODEL, train_toxicity_model
from hopweave.llm.repeats import strip_repeats
from hopweave.llm.toxicity import drop_toxic
from hopweave.llm.vocabularies import get_vocabulary_path
from hopweave.plans.snapshots import Snapshot, isolated_snapshot
from hopweave.plans.stages import save_stage
from hopweave.sources.publishing import check_overwrite


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the corpus labels."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines and passages that already appear in an earlier document."""
    return strip_repeats(docs).withColumn("n_chars", length("text").cast("bigint"))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with merge dropout and verify that the token ids decode to the original text."""
    return SentencePieceModel(spark, get_vocabulary_path(PIECE_MODEL)).encode(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    current = Snapshot(read_table(spark, sf_dir, "documents"), rows=0)
    for _, stage in STAGES:
        with current as previous:
            current = isolated_snapshot(lambda: stage(spark, previous.df, sf_dir))
    return current.df


def main() -> None:
    """Run the pipeline and publish its token ids as a Parquet table."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("corpus")
    parser.add_argument("output")
    args = parser.parse_args()
    spark = SparkSession.builder.getOrCreate()
    check_overwrite(spark, args.output, replace=False)
    save_stage(run(spark, args.corpus), args.output)


if __name__ == "__main__":
    main()
