"""Quality filtering with two heuristic rules and gradient-boosted trees over text statistics."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from hopweave.llm.boosting import GradientBoosting, Forest
from hopweave.llm.corpus import sample_labelled_docs
from hopweave.llm.texts import (
    Columns,
    Words,
    hash_ranges,
    salt_hashes_by_row,
    make_text_udf,
)

STATISTICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in runs of three that the text has twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_short_words": "words of at most three bytes, which are mostly function words",
    "n_sentence_ends": "words that end in one of .!?",
    "n_capitals": "characters of A-Z",
    "n_digits": "characters of 0-9",
    "n_exclamations": "exclamation marks",
}

# Model features as (numerator, denominator, monotonic constraint). The constraint says whether a
# higher ratio may only increase the score (1), only decrease it (-1) or is unconstrained (0).
FEATURES = (
    ("n_words", None, 1),
    ("word_chars", "n_words", 0),
    ("n_symbols", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_words", "n_lines", 0),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_sentence_ends", "n_words", 0),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
)

_STATISTICS_SCHEMA = ", ".join(f"{name} BIGINT" for name in STATISTICS)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    boosting: GradientBoosting = GradientBoosting(),
) -> Forest:
    """Train the quality model on up to ``max_rows`` documents with a ``quality`` label of 0 or 1.

    Only their statistics are collected to the driver. Without labels, every text scores 0.5.
    """
    sample = sample_labelled_docs(docs, labels, "quality", max_rows)
    stats_df = sample.withColumn(
        "of", make_text_udf(_compute_text_statistics, _STATISTICS_SCHEMA)("text")
    )
    table = stats_df.select("doc_id", "label", "of.*").toArrow().sort_by("doc_id")
    features = _build_feature_matrix(
        {name: table[name].to_numpy() for name in STATISTICS}
    )
    return boosting.fit(
        features, table["label"].to_numpy(), np.array([f[2] for f in FEATURES])
    )


def assess_quality(
    docs: DataFrame,
    forest: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``score``, ``base_failed`` and ``kept`` for each row.

    A text fails the base rules if it has too few words, or too many words in repeated trigrams. It
    is kept if it passes both rules and scores at least ``min_score``. Null text counts as empty.
    """
    quality_col = _build_quality_column(
        forest, min_words, max_repeat_percent, min_score
    )
    return docs.select("doc_id", quality_col.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(
    docs: DataFrame,
    forest: Forest,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_score: float = 0.5,
) -> DataFrame:
    """Filter to the rows that :func:`assess_quality` marks as ``kept``, without a shuffle."""
    return docs.where(
        _build_quality_column(forest, min_words, max_repeat_percent, min_score).kept
    )


def _build_quality_column(
    forest: Forest, min_words: int, max_repeat_percent: int, min_score: float
) -> Column:
    def score_texts(texts: pa.Array) -> Columns:
        stats = _compute_text_statistics(texts)
        score = forest.probabilities(_build_feature_matrix(stats))
        n_words = stats["n_words"]
        is_repetitive = 100 * stats["n_repeat_words"] > max_repeat_percent * n_words
        base_failed = (n_words < min_words) | is_repetitive
        is_kept = ~base_failed & (score >= min_score)
        return {**stats, "score": score, "base_failed": base_failed, "kept": is_kept}

    schema = f"{_STATISTICS_SCHEMA}, score DOUBLE, base_failed BOOLEAN, kept BOOLEAN"
    return make_text_udf(score_texts, schema)(col("text"))


def _build_feature_matrix(stats: Columns) -> np.ndarray:
    ratios = [
        stats[name] / np.maximum(stats.get(denom, 1), 1) for name, denom, _ in FEATURES
    ]
    return np.column_stack(ratios)


def _compute_text_statistics(texts: pa.Array) -> Columns:
    words = Words(texts)
    data, n = words.data, len(words.row)
    byte_row = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(words.text_start)
    )

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return words.per_text(byte_row[mask])

    def mark_duplicates(
        hashes: np.ndarray, rows: np.ndarray, keep: str | bool = "first"
    ) -> np.ndarray:
        return pd.Index(salt_hashes_by_row(hashes, rows)).duplicated(keep)

    newlines = np.flatnonzero(data == 0x0A)
    has_word = np.diff(np.searchsorted(words.start, newlines), prepend=0) > 0
    line_start = np.append(0, newlines[:-1] + 1)[has_word]
    line_stop = newlines[has_word]
    line_row = byte_row[line_start]
    is_dup_line = mark_duplicates(hash_ranges(data, line_start, line_stop), line_row)

    trigrams = words.window_starts(3)
    dup_trigrams = trigrams[
        mark_duplicates(
            words.run_hashes(trigrams, trigrams + 3), words.row[trigrams], keep=False
        )
    ]
    in_dup_trigram = np.zeros(n, bool)
    in_dup_trigram[dup_trigrams[:, None] + np.arange(3)] = True
    is_dup_word = mark_duplicates(
        words.run_hashes(np.arange(n), np.arange(n) + 1), words.row
    )

    word_bytes = np.bincount(words.row, words.stop - words.start, len(texts)).astype(
        np.int64
    )
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_bytes(data >> 6 == 0b10),
        "n_symbols": count_bytes(_is_in(data, b"#*$%&|<>")),
        "n_dup_lines": words.per_text(line_row[is_dup_line]),
        "n_repeat_words": words.per_text(words.row[in_dup_trigram]),
        "n_lines": words.per_text(line_row),
        "n_distinct_words": words.per_text(words.row[~is_dup_word]),
        "n_short_words": words.per_text(words.row[words.stop - words.start <= 3]),
        "n_sentence_ends": words.per_text(
            words.row[_is_in(data[words.stop - 1], b".!?")]
        ),
        "n_capitals": count_bytes((data >= ord("A")) & (data <= ord("Z"))),
        "n_digits": count_bytes((data >= ord("0")) & (data <= ord("9"))),
        "n_exclamations": count_bytes(data == ord("!")),
    }


def _is_in(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([data == character for character in characters])
