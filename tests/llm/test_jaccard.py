"""Test the Jaccard join against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest

from hopweave.llm import jaccard, queries
from hopweave.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.helpers import MAX_ID, MIN_ID, assert_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD,
    random_words,
    sample_rows,
    text_table,
    with_clashing_columns,
)

COLUMNS = ["doc_id", "n_shingles", "component_id"]


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[k : k + width])
        for k in range(max(len(words) - width + 1, bool(words)))
    }


def all_pairs_components(
    rows: list[tuple], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_common = len(shingles[a] & shingles[b])
        if n_common and 100 * n_common >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - n_common
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    ]


def generate_near_duplicates(seed: int, n_texts: int) -> list[tuple[int, str]]:
    """Generate edited copies from a small vocabulary, so many pairs are near the threshold."""
    rng = random.Random(seed)
    vocabulary = random_words(seed, 12)
    texts = [rng.choices(vocabulary, k=rng.randint(8, 50)) for _ in range(6)]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(words))
            words[index : index + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randint(1, 2)
            )
        texts.append(words)
    return list(zip(rng.sample(range(-500, 500), n_texts), map(" ".join, texts)))


@pytest.mark.parametrize(("width", "percent", "orders"), [(5, 80, 3), (2, 85, 5)])
def test_components_match_brute_force(spark, width, percent, orders):
    rows = generate_near_duplicates(width, 200)
    result = jaccard_join(text_table(spark, rows), width, percent, orders)
    assert_rows(
        result.members.select(COLUMNS), all_pairs_components(rows, width, percent)
    )
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    for a, b, n_common, n_union in result.links.collect():
        assert (n_common, n_union) == (
            len(shingles[a] & shingles[b]),
            len(shingles[a] | shingles[b]),
        )


def test_links_all_similar_pairs_of_distinct_shingle_sets(cramped):
    base_words = random_words(5, 60)
    near_duplicates = [
        (1000 + n, " ".join([*base_words, f"edit{n}"])) for n in range(20)
    ]
    rows = [*generate_near_duplicates(7, 40), *near_duplicates]
    min_doc_ids = {
        frozenset(shingle_set(text, 5)): doc_id
        for doc_id, text in sorted(rows, reverse=True)
    }
    pairs = combinations(sorted(min_doc_ids, key=min_doc_ids.get), 2)
    overlaps = [
        (min_doc_ids[a], min_doc_ids[b], len(a & b), len(a | b)) for a, b in pairs
    ]
    expected = [row for row in overlaps if 100 * row[2] >= 80 * row[3]]
    links_df = jaccard_join(text_table(cramped, rows)).links
    assert links_df.count() == len(expected)
    assert_rows(links_df, expected)


def test_handles_edge_cases_and_exact_threshold_without_broadcast_joins(cramped):
    words = random_words(1, 104)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        " ".join(words),
        " ".join(words[:84]),
    ]
    rows = [*enumerate(texts), (MIN_ID, " ".join(words[21:])), (MAX_ID, "WORD")]
    docs_df = text_table(
        cramped, [*rows, rows[3], (None, "word"), (77, "word"), (77, "other")]
    )
    members_df = jaccard_join(with_clashing_columns(docs_df)).members
    assert_rows(members_df.select(COLUMNS), [*all_pairs_components(rows), (77, 1, 77)])


def test_sample_components_match_brute_force(spark, sample_dir):
    expected = all_pairs_components(
        sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert_rows(queries.near_duplicate_groups(spark, sample_dir), expected)


def test_large_cluster_and_shared_passage_need_few_comparisons(spark, monkeypatch):
    base_words = random_words(2, 150)
    passage = random_words(3, 60)
    candidate_counts = []
    near_duplicates = [
        [*base_words[: n % 150], f"edit{n}", *base_words[n % 150 + 1 :]]
        for n in range(1500)
    ]
    texts_with_passage = [[*random_words(100 + n, 30), *passage] for n in range(1500)]
    original_verify = jaccard._verified

    def verify_spy(candidates, *args):
        candidate_counts.append(candidates.rows)
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    members_df = jaccard_join(
        text_table(spark, near_duplicates + texts_with_passage)
    ).members
    assert_rows(
        members_df.select("doc_id", "component_id"),
        [(n, n * (n >= 1500)) for n in range(3000)],
    )
    assert sum(candidate_counts) < 10 * len(near_duplicates)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    long_doc = random_words(4, 300_000)
    rows = [
        (5, long_doc),
        (3, long_doc[9:]),
        (1, "a b"),
        (1, "a b"),
        (2, "A b"),
        (None, "a b"),
        (7, None),
    ]
    docs_df = with_clashing_columns(text_table(spark, [*rows, (8, None)]))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(
        deduped_df.select("doc_id", "row"),
        [(doc_id, "row") for doc_id in (3, 1, None, 7, 8)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(text_table(spark, [])).isEmpty()
