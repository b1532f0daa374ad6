"""Tests for the toxicity classifier. All sentences and insults are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, when

from hopweave.llm import queries
from hopweave.llm.corpus import is_held_out, sample_labelled_docs, read_table
from hopweave.llm.toxicity import (
    ToxicityModel,
    generate_counterfactuals,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from hopweave.operators.relational import create_small_table
from tests.helpers import assert_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_words,
    text_table,
    with_clashing_columns,
)

GROUPS = [("people", "elves", "dwarves", "gnomes")]


def label_table(spark, rows):
    return create_small_table(spark, list(rows), "doc_id BIGINT, toxic INT")


def test_counterfactual_pairing_reduces_identity_term_bias(spark):
    rng = random.Random(3)
    neutral_words = random_words(1, 60)
    texts = []
    labels = []
    for n in range(600):
        is_toxic = n % 4 == 0
        # "elves" appears almost exclusively in toxic texts, and some insults are too rare to learn.
        group = (
            "elves"
            if rng.random() < (0.7 if is_toxic else 0.02)
            else rng.choice(["people", "dwarves"])
        )
        descriptor = (
            rng.choice(["zorbs", "quxes", "wuzzes", f"{n}z"])
            if is_toxic
            else rng.choice(neutral_words)
        )
        texts.append(f"{rng.choice(neutral_words)}. Those {group} are {descriptor}!")
        labels.append((n, int(is_toxic)))
    eval_docs = text_table(
        spark,
        [
            f"Those {group} are {word}."
            for word in ("kind", "zorbs")
            for group in GROUPS[0]
        ],
    )

    def fit_and_score(pairing_weight: float) -> list[float]:
        model = fit_toxicity(
            text_table(spark, texts), label_table(spark, labels), GROUPS, pairing_weight
        )
        return [row.score for row in sorted(score_toxicity(eval_docs, model).collect())]

    baseline_scores = fit_and_score(0.0)
    paired_scores = fit_and_score(1.0)
    assert baseline_scores[1] > 0.5 > 0.1 > baseline_scores[2]
    assert (
        max(paired_scores[:4]) < 0.15
        and max(paired_scores[:4]) - min(paired_scores[:4]) < 0.02
    )
    assert min(paired_scores[4:]) > 0.8


def test_counterfactuals_substitute_all_alternative_identity_terms(spark):
    docs = text_table(spark, ["No shelves here. Elves sing!\nNothing", None])
    expected = [
        ("elves sing", f"{term} sing") for term in ("people", "dwarves", "gnomes")
    ]
    assert_rows(generate_counterfactuals(docs, GROUPS), expected)
    assert generate_counterfactuals(docs, []).isEmpty()


def test_drop_toxic_detects_single_insult_in_long_text_and_keeps_edge_cases(spark):
    model = ToxicityModel(["zorb-", "qux"], [8.0, 8.0], -4.0)
    toxic_rows = [
        (20, [*random_words(1, 300_000), "ZORBISH"]),
        (None, "you,“qux”!"),
        (None, "you,“qux”!"),
    ]
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "quxy azorb")]
    docs = with_clashing_columns(text_table(spark, toxic_rows + clean_rows))
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns
    assert_rows(
        filtered.select("doc_id", "text", "score"),
        [(*row, "score") for row in clean_rows],
    )


@pytest.mark.parametrize(
    ("labels", "predicted"),
    [
        ([], 0),
        ([(0, None), (None, 1), (1, 7), (99, 1)], 0),
        ([(3, 1), (3, 1), (0, 1)], 1),
    ],
    ids=["no labels", "no usable labels", "one class"],
)
def test_degenerate_labels_produce_constant_score(spark, labels, predicted):
    docs = text_table(spark, EDGE_CASE_TEXTS)
    model = fit_toxicity(with_clashing_columns(docs), label_table(spark, labels))
    [(score, actual)] = (
        score_toxicity(docs, model).select("score", "predicted").distinct().collect()
    )
    assert 0 < score < 1 and actual == predicted
    assert score_toxicity(docs.limit(0), model).isEmpty()


def test_training_sample_is_bounded_and_independent_of_row_order(spark):
    docs = text_table(spark, ["a"] * 300)
    labels = label_table(spark, [(n, n % 2) for n in range(300)])
    sample = sample_labelled_docs(docs.union(docs), labels, "toxic", 40).collect()
    assert len(sample) == 40
    assert_rows(
        sample_labelled_docs(docs.repartition(3), labels.repartition(5), "toxic", 40),
        sample,
    )


def test_held_out_precision_and_recall_exceed_thresholds(spark, sample_dir):
    large_sample_dir = f"{sample_dir}/../sf0.1"
    scored = queries.toxicity_scores(spark, large_sample_dir).join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    counts = scored.filter("held_out").selectExpr(
        "sum(toxic * predicted)", "sum(predicted)", "sum(toxic)"
    )
    true_positives, predicted_positives, actual_positives = counts.first()
    assert (
        true_positives / predicted_positives > 0.93
        and true_positives / actual_positives > 0.9
    )


def test_held_out_labels_do_not_leak_into_scores(spark, sample_dir, tmp_path):
    flipped_label = when(is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    read_table(spark, sample_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    expected = queries.toxicity_scores(spark, sample_dir).collect()
    assert_rows(queries.toxicity_scores(spark, str(tmp_path)), expected)
