"""Test text statistics against a Python reference, and gradient boosting on held-out rows."""

from collections import Counter

import numpy as np

from hopweave.llm import queries
from hopweave.llm.boosting import GradientBoosting
from hopweave.llm.corpus import is_held_out, read_table
from hopweave.llm.quality import assess_quality, drop_low_quality, fit_quality
from hopweave.operators.relational import create_small_table
from tests.helpers import assert_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD,
    random_words,
    sample_rows,
    text_table,
    with_clashing_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_statistics(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = list(filter(WORD.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            k + offset
            for k, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_case_statistics_are_exact_and_only_rules_apply_without_labels(spark):
    half_repeated = [*random_words(1, 25), *random_words(2, 50), *random_words(1, 25)]
    word_lists = [
        random_words(3, 49),
        random_words(3, 50),
        half_repeated,
        half_repeated[:25] + half_repeated[26:],
        random_words(4, 300_000),
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a a a a #<|>", *map(" ".join, word_lists)]),
        (None, "a b c"),
        (None, "a b c"),
    ]
    docs_df = with_clashing_columns(text_table(spark, rows))
    model = fit_quality(
        docs_df, create_small_table(spark, [(0, None)], "doc_id BIGINT, quality INT")
    )
    expected = [(doc_id, *base_statistics(text)) for doc_id, text in rows]
    assert_rows(assess_quality(docs_df, model).select(BASE_COLUMNS), expected)
    filtered_df = drop_low_quality(docs_df, model).select("doc_id", "verdict")
    assert_rows(filtered_df, [(row[0], "verdict") for row in expected if not row[-1]])
    assert assess_quality(docs_df.limit(0), model).isEmpty()


def test_sample_statistics_are_exact_and_predictions_match_held_out_labels(
    spark, sample_dir
):
    predictions_df = queries.quality_verdicts(spark, sample_dir)
    rows = sample_rows(sample_dir, "documents", "doc_id", "text")
    assert_rows(
        predictions_df.select(BASE_COLUMNS),
        [(doc_id, *base_statistics(text)) for doc_id, text in rows],
    )
    held_out_df = predictions_df.join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    ).filter(is_held_out())
    accuracy, n_rule_violations = held_out_df.selectExpr(
        "avg(IF(base_failed, NULL, int(kept = (quality = 1))))",
        "count_if(kept AND base_failed)",
    ).first()
    assert accuracy > 0.95 and not n_rule_violations


def test_gradient_boosting_learns_feature_interaction():
    features = np.random.default_rng(1).uniform(-1, 1, (3000, 3))
    labels = ((features[:, 0] > 0.2) != (features[:, 1] > -0.3)).astype(int)
    model = GradientBoosting().fit(features[:2000], labels[:2000], np.zeros(3, int))
    assert np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97


def test_monotonic_constraints_hold_for_non_monotonic_labels():
    features = np.random.default_rng(2).uniform(-1, 1, (2000, 3))
    labels = (
        features[:, 0]
        + np.sin(9 * features[:, 0])
        - features[:, 1] * (0.5 + features[:, 2])
        > 0
    ).astype(int)

    def compute_min_delta(
        constraints: list[int], feature_index: int, sign: int
    ) -> float:
        model = GradientBoosting(trees=20).fit(features, labels, np.array(constraints))
        sweeps = np.repeat(features[:100, None], 41, axis=1)
        sweeps[:, :, feature_index] = np.linspace(-1.1, 1.1, 41)
        return (
            sign * np.diff(model.probabilities(sweeps.reshape(-1, 3)).reshape(100, 41))
        ).min()

    assert compute_min_delta([0, 0, 0], 0, 1) < -0.1
    assert (
        compute_min_delta([1, -1, 0], 0, 1) >= 0
        and compute_min_delta([1, -1, 0], 1, -1) >= 0
    )
