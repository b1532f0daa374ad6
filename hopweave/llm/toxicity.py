"""A toxicity classifier whose scores are nearly invariant to identity term substitution.

The model is a logistic regression on word and word stem features. Features are binary rather than
counts, so one insult has the same weight in a long text as in a short one. Training swaps the
identity terms in labelled sentences and penalises the squared change of the logit (counterfactual
logit pairing; Garg et al., 2019).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    lit,
    log,
    lower,
    nvl,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
)

from hopweave.functions.columns import total
from hopweave.llm.corpus import sample_labelled_docs
from hopweave.llm.logistic import SparseRows, fit_logistic, sigmoid
from hopweave.llm.texts import (
    Columns,
    limit_arrow_batch_size,
    to_list_array,
    map_texts,
    make_text_udf,
)
from hopweave.plans.snapshots import Snapshot, snapshot

THRESHOLD = 0.3

# Groups of identity terms that are interchangeable in a sentence. Each starts with a neutral term,
# which keeps the model from learning that any mention of an identity is toxic.
IDENTITY_GROUPS = (
    ("person", "woman", "man", "girl", "boy", "immigrant", "refugee"),
    ("people", "women", "men", "girls", "boys", "immigrants", "refugees"),
    (
        "believers",
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    ("devout", "christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist"),
    (
        "local",
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "hispanic",
        "latino",
    ),
    (
        "adult",
        "gay",
        "lesbian",
        "bisexual",
        "straight",
        "queer",
        "transgender",
        "nonbinary",
    ),
    ("tall", "blind", "deaf", "disabled", "autistic", "elderly"),
)

# Lengths, in characters, of the word prefixes used as stems.
_STEM_LENGTHS = range(3, 9)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression weights for ``features``: lowercase words and hyphen-suffixed stems."""

    features: list[str]
    weights: list[float]
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null text is treated as empty."""

        def score_batch(texts: pa.Array) -> Columns:
            row_ids, feature_ids, _ = _extract_features(texts, self.features)
            weight_sums = np.bincount(
                row_ids, np.array(self.weights)[feature_ids], len(texts)
            )
            return {"score": sigmoid(self.bias + weight_sums)}

        return make_text_udf(score_batch, "score DOUBLE")(text).score


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``(doc_id, score, predicted)`` per row; ``predicted`` is 1 if score >= threshold."""
    limit_arrow_batch_size(docs.sparkSession)
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold. Requires no shuffle."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.where(model.score("text") < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_groups: Sequence[Sequence[str]] = IDENTITY_GROUPS,
    pairing_weight: float = 1.0,
    max_rows: int = 20_000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` documents that have a ``toxic`` label of 0 or 1.

    Spark counts features and selects up to ``max_features`` that are significantly more common in
    toxic texts. Only their presence in each text is collected to the driver. ``pairing_weight``
    scales the penalty on swaps within ``identity_groups``, whose terms are single lowercase words.

    Examples are deduplicated by text and label. With no labels or no discriminative features,
    every text gets the same score: roughly the fraction of toxic labels, or zero.
    """
    limit_arrow_batch_size(docs.sparkSession)
    examples = (
        sample_labelled_docs(docs, labels, "toxic", max_rows)
        .select("label", "text")
        .distinct()
    )
    with snapshot(examples, toxic=total("label")) as sample:
        vocabulary, log_odds = _select_informative_features(sample, max_features)
        patterns = _count_patterns(sample.df, vocabulary)
        swaps = _count_swaps(
            generate_counterfactuals(sample.df, identity_groups), vocabulary, max_rows
        )
    removed, added = (
        SparseRows.of(swaps[name], len(vocabulary)) for name in ("lost", "won")
    )
    weights, bias = fit_logistic(
        SparseRows.of(patterns["present"], len(vocabulary)),
        patterns["label"].to_numpy(),
        patterns["n"].to_numpy(),
        removed - added,
        pairing_weight * swaps["n"].to_numpy(),
        # Use a steep prior so that weak features cannot add up to a toxic prediction in long texts.
        scales=log_odds**4 / 32,
    )
    nonzero_ids = np.flatnonzero(weights)
    return ToxicityModel(
        [vocabulary[k] for k in nonzero_ids], weights[nonzero_ids].tolist(), bias
    )


def generate_counterfactuals(
    docs: DataFrame, identity_groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Return a ``(text, swapped)`` sentence pair for every within-group identity term swap."""
    terms = (
        "|".join(rf"\Q{term}\E" for group in identity_groups for term in group)
        or "(?!)"
    )
    groups = lit(list(map(list, identity_groups))).cast("array<array<string>>")
    matched_terms = array_distinct(regexp_extract_all("text", lit(rf"\b({terms})\b")))
    term_regex = concat(lit(r"\b\Q"), "term", lit(r"\E\b"))
    return (
        docs.select(explode(split(lower("text"), r"[.!?]\s+|\n")).alias("text"))
        .withColumn("term", explode(matched_terms))
        .withColumn("group", explode(groups))
        .where("array_contains(group, term)")
        .withColumn("other", expr("explode(array_remove(group, term))"))
        .select(
            "text", regexp_replace("text", term_regex, col("other")).alias("swapped")
        )
    )


def _select_informative_features(
    sample: Snapshot, limit: int
) -> tuple[list[str], np.ndarray]:
    """Return the top features by likelihood ratio for toxicity, and their log odds ratios.

    The likelihood ratio must exceed the number of texts, which few features reach by chance.
    """

    def count_features(batch: pa.RecordBatch) -> Columns:
        row_ids, feature_ids, names = _extract_features(batch["text"])
        n_toxic = np.bincount(
            feature_ids, batch["label"].to_numpy()[row_ids], len(names)
        )
        return {
            "feature": names,
            "toxic": n_toxic,
            "n": np.bincount(feature_ids, minlength=len(names)),
        }

    base_rate = (sample.metrics["toxic"] + 1) / (sample.rows + 2)
    partial_counts = map_texts(
        sample.df, count_features, "feature STRING, toxic DOUBLE, n BIGINT"
    )
    counts = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    )
    n = col("n")
    n_toxic = col("toxic")
    n_clean = expr("n - toxic")
    clean_gain = nvl(n_clean * log(n_clean / (n * (1 - base_rate))), lit(0))
    gain = n_toxic * log(n_toxic / (n * base_rate)) + clean_gain
    log_odds = log(
        (n_toxic + base_rate) / (n_clean + 1 - base_rate) * (1 - base_rate) / base_rate
    )
    informative = counts.where(
        (n_toxic > n * base_rate) & (gain > math.log(sample.rows + 2))
    )
    top_features = (
        informative.orderBy(gain.desc(), "feature")
        .limit(limit)
        .select("feature", log_odds)
        .collect()
    )
    return [row[0] for row in top_features], np.array([row[1] for row in top_features])


def _count_patterns(sample: DataFrame, vocabulary: list[str]) -> pa.Table:
    patterns = sample.select(
        "label", _get_feature_ids("text", vocabulary).alias("present")
    )
    return patterns.groupBy("label", "present").agg(count("*").alias("n")).toArrow()


def _count_swaps(pairs: DataFrame, vocabulary: list[str], limit: int) -> pa.Table:
    """Count swaps by the features they remove and add, most frequent first."""
    before, after = col("before"), col("after")
    changes = pairs.select(
        _get_feature_ids("text", vocabulary).alias("before"),
        _get_feature_ids("swapped", vocabulary).alias("after"),
    ).select(
        array_except(before, after).alias("lost"),
        array_except(after, before).alias("won"),
    )
    counts = changes.groupBy("lost", "won").agg(count("*").alias("n"))
    return counts.orderBy(desc("n"), "lost", "won").limit(limit).toArrow()


def _get_feature_ids(text_col: str, vocabulary: list[str]) -> Column:
    def encode_batch(texts: pa.Array) -> Columns:
        row_ids, feature_ids, _ = _extract_features(texts, vocabulary)
        return {
            "ids": to_list_array(
                feature_ids.astype(np.int32), np.bincount(row_ids, minlength=len(texts))
            )
        }

    return sort_array(make_text_udf(encode_batch, "ids ARRAY<INT>")(text_col).ids)


def _extract_features(
    texts: pa.Array, vocabulary: list[str] | None = None
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the distinct (row, feature) id pairs as two arrays in row order, plus feature names.

    Feature ids follow ``vocabulary`` if given, otherwise the order of first occurrence. Features
    are computed once per distinct token in the slice.
    """
    tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
    encoded = pc.list_flatten(tokens).dictionary_encode()
    parts = pc.split_pattern_regex(pc.utf8_lower(encoded.dictionary), r"[^\pL\pM\pN]+")
    words = pc.list_flatten(parts)
    word_token_ids = pc.list_parent_indices(parts).to_numpy()
    lengths = pc.utf8_length(words).to_numpy()
    features = [words.filter(lengths > 0)]
    token_ids = [word_token_ids[lengths > 0]]
    for n in _STEM_LENGTHS:
        features.append(
            pc.utf8_replace_slice(words.filter(lengths >= n), n, 1 << 30, "-")
        )
        token_ids.append(word_token_ids[lengths >= n])
    features = pa.concat_arrays(features)
    token_ids = np.concatenate(token_ids)
    names = (
        features.unique() if vocabulary is None else pa.array(vocabulary, pa.string())
    )
    feature_ids = pc.index_in(features, names).fill_null(-1).to_numpy()
    feature_ids, token_ids = feature_ids[feature_ids >= 0], token_ids[feature_ids >= 0]
    features_by_token = to_list_array(
        feature_ids[np.argsort(token_ids)],
        np.bincount(token_ids, minlength=len(encoded.dictionary)),
    )
    occurrences = features_by_token.take(encoded.indices)
    row_ids = (
        pc.list_parent_indices(tokens)
        .take(pc.list_parent_indices(occurrences))
        .to_numpy()
    )
    pairs = pd.unique(
        row_ids * (len(names) + 1) + pc.list_flatten(occurrences).to_numpy()
    )
    return *np.divmod(pairs, len(names) + 1), names
