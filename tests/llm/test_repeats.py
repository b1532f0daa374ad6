"""Test substring deduplication against a sequential reference implementation."""

import random
import re
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import expr

from hopweave.llm import queries
from hopweave.llm.repeats import UnitConfig, remove_repeats, strip_repeats
from tests.helpers import assert_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    WORD,
    random_words,
    sample_rows,
    text_table,
    with_clashing_columns,
)

EVERY_LINE = UnitConfig(passage_words=None, min_words=1)


def sequential_dedup_words(
    rows: list[tuple], separator: str, config: UnitConfig
) -> dict:
    def split_units(text: str | None) -> list[tuple[str, list[str]]]:
        units = filter(None, map(WORD.findall, re.split(separator, text or "")))
        return [(" ".join(unit).lower(), unit) for unit in units]

    doc_frequencies = Counter(
        key for _, text in rows for key in dict(split_units(text)) if " " in key
    )
    frequent_keys = {
        key
        for key, n in doc_frequencies.items()
        if config.common_texts and n >= config.common_texts
    }
    seen, retained_words = set(), {}
    for doc_id, text in sorted(rows):
        flagged_words, retained_words[doc_id] = [], []
        for key, unit in split_units(text):
            flagged_words += [(key in seen, key, word) for word in unit]
            seen.add(key)
        for is_duplicate, run in groupby(flagged_words, lambda entry: entry[0]):
            _, keys, words = zip(*run)
            if not is_duplicate or (
                len(words) < config.min_words and frequent_keys.isdisjoint(keys)
            ):
                retained_words[doc_id] += words
    return retained_words


def remove_spans(text: str, spans: list) -> str:
    removed_offsets = {offset for start, stop in spans for offset in range(start, stop)}
    return "".join(
        char for offset, char in enumerate(text) if offset not in removed_offsets
    )


def word_ngrams(words: list[str], width: int) -> list[tuple]:
    return [tuple(words[k : k + width]) for k in range(len(words) - width + 1)]


@pytest.mark.parametrize(
    ("units", "separator"),
    [
        (UnitConfig("line", None, 1), "\n"),
        (UnitConfig("line", None, 9), "\n"),
        (UnitConfig("line", None, 9, common_texts=None), "\n"),
        (UnitConfig("paragraph", None, 1), r"\n\s*\n"),
    ],
)
def test_keeps_first_occurrence_and_reports_offsets_in_original_text(
    cramped, units, separator
):
    rng = random.Random(1)
    lines = [" ".join(random_words(n, 1 + n % 7)) for n in range(25)]

    def random_line() -> str:
        line = lines[0] if rng.random() < 1 / 3 else rng.choice(lines)
        return rng.choice([line, line.upper(), line.replace(" ", " \t")]) + rng.choice(
            ["\n", "\r\n\n"]
        )

    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *("".join(random_line() for _ in range(n % 6)) for n in range(150)),
            ]
        )
    )
    deduped_rows = remove_repeats(text_table(cramped, rows[::-1]), units).collect()
    retained_words = {row.doc_id: WORD.findall(row.text or "") for row in deduped_rows}
    assert retained_words == sequential_dedup_words(rows, separator, units)
    for doc_id, text, removed_spans in deduped_rows:
        original = rows[doc_id][1]
        assert text == (original and remove_spans(original, removed_spans))


def test_removing_duplicates_leaves_other_lines_unchanged(spark):
    docs_df = text_table(spark, ["é b", "É b\nc", "d\né b\ne", "f\né  b\n", " é b "])
    expected = [
        (0, "é b", []),
        (1, "c", [(0, 4)]),
        (2, "d\ne", [(2, 6)]),
        (3, "f\n", [(1, 6)]),
    ]
    assert_rows(remove_repeats(docs_df, EVERY_LINE), [*expected, (4, "", [(0, 5)])])


def test_removes_inline_duplicate_passages_after_first_occurrence(spark):
    passages = [random_words(n, 50 + n) for n in range(10)]
    contexts = [
        (random_words(100 + n, n % 40), random_words(500 + n, n % 25))
        for n in range(120)
    ]
    texts = [
        [*prefix, *passages[n % 10], *suffix]
        for n, (prefix, suffix) in enumerate(contexts)
    ]
    for doc_id, text, _ in remove_repeats(text_table(spark, texts)).collect():
        (prefix, suffix), words = contexts[doc_id], text.split()
        assert (
            words[: len(prefix)] == prefix
            and words[len(words) - len(suffix) :] == suffix
        )
        assert (
            words == texts[doc_id]
            if doc_id < 10
            else len(words) <= len(prefix + suffix) + 22
        )


def test_deduplicates_short_boilerplate_and_keeps_incidental_repeats(spark):
    footer = " ".join(random_words(1, 9))
    phrase = " ".join(random_words(2, 3))
    bodies = [
        f"yes\n{' '.join(random_words(100 + n, 30))}" + f"\n{phrase}" * (n < 9)
        for n in range(10)
    ]
    texts = [
        f"{text}\nend{n}\n{footer}\n{footer.upper()}" for n, text in enumerate(bodies)
    ]
    expected = [
        (n, f"{text}\nend{n}" + f"\n{footer}" * (n == 0))
        for n, text in enumerate(bodies)
    ]
    assert_rows(
        remove_repeats(text_table(spark, texts)).select("doc_id", "text"), expected
    )


def test_prioritizes_by_rank_then_id_with_nulls_last(spark):
    docs_df = text_table(spark, ["a"] * 4)
    deduped_df = remove_repeats(
        docs_df, EVERY_LINE, rank=expr("get(array(NULL, 2, 1, 1), int(doc_id))")
    )
    assert_rows(
        deduped_df.select("doc_id", "text"), [(0, ""), (1, ""), (2, "a"), (3, "")]
    )


def test_strip_repeats_preserves_columns_and_drops_only_emptied_rows(spark):
    long_doc = random_words(7, 300_000)
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "b"),
        (3, ""),
        (4, None),
        (None, "b\nb"),
        (5, long_doc),
        (6, long_doc),
    ]
    docs_df = with_clashing_columns(text_table(spark, rows))
    deduped_df = strip_repeats(docs_df, UnitConfig(min_words=1))
    assert deduped_df.columns == docs_df.columns
    expected_lengths = [
        (1, 3),
        (1, 3),
        (3, 0),
        (4, None),
        (None, 1),
        (5, len(" ".join(long_doc))),
    ]
    assert_rows(
        deduped_df.selectExpr("doc_id", "length(text)", "cut"),
        [(*row, "cut") for row in expected_lengths],
    )


def test_empty_input_returns_no_rows(spark):
    assert strip_repeats(text_table(spark, [])).isEmpty()


def test_removes_long_repeats_from_sample_and_preserves_vocabulary(spark, sample_dir):
    originals = dict(sample_rows(sample_dir, "documents", "doc_id", "text"))
    seen_ngrams, seen_words = set(), set()
    for row in sorted(queries.repeated_spans(spark, sample_dir).collect()):
        original = originals.pop(row.doc_id)
        assert row.text == remove_spans(original, row.removed_spans)
        assert row.removed_chars == len(original) - len(row.text)
        original_words, retained_words = (
            WORD.findall(text.lower()) for text in (original, row.text)
        )
        assert seen_ngrams.isdisjoint(word_ngrams(retained_words, 50))
        seen_ngrams.update(word_ngrams(original_words, 50))
        seen_words.update(retained_words)
        assert seen_words.issuperset(original_words)
    assert not originals


def test_removes_duplicate_passages_at_exact_word_boundaries(cramped):
    source = random_words(1, 400)
    passages = [source[7 * n : 8 * n + 50] for n in range(40)]
    contexts = [
        (random_words(100 + n, n % 14), random_words(200 + n, 1 + n % 13))
        for n in range(40)
    ]
    texts_with_passage = [
        [*prefix, *passage, *suffix]
        for passage, (prefix, suffix) in zip(passages, contexts)
    ]
    self_repeat_prefix = [
        *random_words(2, 5),
        *random_words(3, 55),
        *random_words(4, 9),
    ]
    docs_df = text_table(
        cramped,
        [
            source,
            *texts_with_passage,
            [*self_repeat_prefix, *random_words(3, 55), "end"],
        ],
    )
    expected = [
        source,
        *(prefix + suffix for prefix, suffix in contexts),
        [*self_repeat_prefix, "end"],
    ]
    deduped_df = remove_repeats(docs_df).select("doc_id", "text")
    assert_rows(deduped_df, list(enumerate(map(" ".join, expected))))
