"""Test token statistics against brute-force sums over all documents."""

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from hopweave.llm import queries
from hopweave.llm.token_counts import (
    compute_context_profile,
    compute_length_histogram,
    compute_length_quantiles,
    count_tokens,
    with_percentiles,
)
from hopweave.llm.vocabularies import get_vocabulary_path
from hopweave.operators.relational import create_small_table
from tests.helpers import assert_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_words,
    sample_rows,
    text_table,
    with_clashing_columns,
)


def byte_pair_lengths(texts: list[str]) -> list[int]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


def piece_lengths(texts: list[str]) -> list[int]:
    model_path = get_vocabulary_path(queries.PIECE_MODEL)
    return list(
        map(
            len,
            sentencepiece.SentencePieceProcessor(model_file=model_path).encode(texts),
        )
    )


def expected_length_profile(lengths: list[int]) -> list[tuple]:
    n_tokens, rows = np.array(lengths), []
    for limit in range(n_tokens.max() + 1):
        retained_tokens = np.minimum(n_tokens, limit).sum()
        doc_counts = (
            (n_tokens == limit).sum(),
            (n_tokens <= limit).sum(),
            (n_tokens > limit).sum(),
        )
        rows.append(
            tuple(
                map(
                    int,
                    (
                        limit,
                        *doc_counts,
                        retained_tokens,
                        n_tokens.sum() - retained_tokens,
                        len(n_tokens),
                        n_tokens.sum(),
                    ),
                )
            )
        )
    return rows


@pytest.mark.parametrize(
    ("name", "lengths_of"),
    [
        ("byte_bpe_50k.tiktoken", byte_pair_lengths),
        ("byte_bpe_50k.json", byte_pair_lengths),
        (queries.PIECE_MODEL, piece_lengths),
    ],
)
def test_counts_edge_case_tokens_for_every_vocabulary_format(spark, name, lengths_of):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *2 * [(None, "<|endoftext|> <s>")],
        (20, " ".join(random_words(1, 50_000))),
    ]
    counts_df = count_tokens(
        with_clashing_columns(text_table(spark, rows)), get_vocabulary_path(name)
    )
    assert_rows(
        counts_df,
        zip([row[0] for row in rows], lengths_of([row[1] or "" for row in rows])),
    )


def test_token_count_is_exact_for_long_whitespace_run(spark):
    text = f"it's é{' ' * 1_100_000}12\n\n"
    counts_df = count_tokens(
        text_table(spark, [text]), get_vocabulary_path(queries.COUNTING_VOCABULARY)
    )
    assert_rows(counts_df, enumerate(byte_pair_lengths([text])))


def test_context_profile_and_quantiles_match_expected_values(spark):
    lengths = [0, 0, 3, 3, 3, 9, 8191, 8192, 8193, 25_000]
    split_dfs = [
        create_small_table(spark, [(n,) for n in lengths[k::2]], "n_tokens BIGINT")
        for k in (0, 1)
    ]
    profile_df = compute_context_profile(
        compute_length_histogram(split_dfs[0]).union(
            compute_length_histogram(split_dfs[1])
        )
    )
    assert_rows(profile_df, expected_length_profile(lengths))
    expected = [(0.0, 0), (0.2, 0), (0.21, 3), (0.5, 3), (0.7, 8191), (1.0, 25_000)]
    assert_rows(
        compute_length_quantiles(
            profile_df, [probability for probability, _ in expected]
        ),
        expected,
    )


def test_empty_input_returns_empty_profile(spark):
    counts_df = count_tokens(
        text_table(spark, []), get_vocabulary_path(queries.COUNTING_VOCABULARY)
    )
    profile_df = compute_context_profile(compute_length_histogram(counts_df))
    assert profile_df.isEmpty() and with_percentiles(profile_df).isEmpty()


def test_sample_profile_matches_brute_force(spark, sample_dir):
    lengths = byte_pair_lengths(
        [text for (text,) in sample_rows(sample_dir, "documents", "text")]
    )
    percentiles = [sorted(lengths)[(p * len(lengths) - 1) // 100] for p in (50, 90, 99)]
    profile_df = queries.tokens_by_context_limit(spark, sample_dir)
    assert profile_df.columns[-3:] == ["p50_tokens", "p90_tokens", "p99_tokens"]
    assert_rows(
        profile_df, [(*row, *percentiles) for row in expected_length_profile(lengths)]
    )
