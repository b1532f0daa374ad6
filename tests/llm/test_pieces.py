"""Test BPE-dropout against the SentencePiece library and with encode/decode round trips."""

import random
from collections import Counter

import pytest
import sentencepiece

from hopweave.llm import pieces, queries
from hopweave.llm.pieces import SentencePieceModel
from hopweave.llm.vocabularies import get_vocabulary_path
from hopweave.operators.relational import create_small_table
from tests.helpers import MIN_ID, assert_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_words,
    sample_rows,
    text_table,
    with_clashing_columns,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        "  leading and trailing  ",
        " " * 70 + "x",
        "<s> </s> <unk> <0x41>",
        "f(x);\r\n}\r\n",
        "-" * 99,
    ),
    *(
        "汉字と日本語 𓀀",
        "".join(random.Random(1).choices("aeinrst", k=700)),
        " ".join(random_words(1, 500)),
    ),
]


@pytest.fixture(scope="module")
def processor():
    return sentencepiece.SentencePieceProcessor(
        model_file=get_vocabulary_path(queries.PIECE_MODEL)
    )


@pytest.fixture(scope="module")
def model(spark):
    return SentencePieceModel(spark, get_vocabulary_path(queries.PIECE_MODEL))


def token_ids_by_doc(encoded_df) -> dict:
    return dict(encoded_df.select("doc_id", "token_ids").collect())


def test_token_ids_match_sentencepiece_without_dropout(
    spark, model, processor, sample_dir
):
    texts = TEXTS + [
        text for (text,) in sample_rows(sample_dir, "documents", "text")[:200]
    ]
    expected = {
        n: None if text is None else processor.encode(text)
        for n, text in enumerate(texts)
    }
    assert (
        token_ids_by_doc(model.encode(text_table(spark, texts), dropout=0)) == expected
    )


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1.0])
def test_encoding_with_dropout_round_trips(spark, model, processor, dropout):
    rows = [
        *enumerate(TEXTS),
        (None, "▁a ▁ b▁"),
        (None, "▁a ▁ b▁"),
        (MIN_ID, " ".join(random_words(2, 200_000))),
    ]
    encoded_df = model.encode(with_clashing_columns(text_table(spark, rows)), dropout)
    assert_rows(model.decode(encoded_df), rows)
    encoded_rows = encoded_df.toArrow().to_pylist()
    assert all(
        row["lossless"] and row["n_tokens"] == len(row["token_ids"] or [])
        for row in encoded_rows
    )
    decoded_rows = [
        (row["doc_id"], processor.decode(row["token_ids"]))
        for row in encoded_rows
        if row["n_tokens"]
    ]
    assert_rows(decoded_rows, [row for row in rows if row[1]])


def test_segmentations_depend_on_seed_and_id_but_not_on_partitioning(spark, model):
    docs_df = text_table(spark, [TEXTS[-1]] * 6)
    baseline_ids = token_ids_by_doc(model.encode(docs_df.coalesce(1), seed=1))
    assert baseline_ids == token_ids_by_doc(
        model.encode(docs_df.repartition(4), seed=1)
    )
    other_seed_ids = token_ids_by_doc(model.encode(docs_df, seed=-2))
    assert (
        len({tuple(ids) for ids in (*baseline_ids.values(), *other_seed_ids.values())})
        == 12
    )


def test_segmentation_distribution_matches_sentencepiece_dropout(
    spark, model, processor
):
    n_samples, text = 6000, "unrelated"
    actual = Counter(
        map(
            tuple,
            token_ids_by_doc(
                model.encode(text_table(spark, [text] * n_samples), 0.2)
            ).values(),
        )
    )
    expected = Counter(
        tuple(processor.encode(text, enable_sampling=True, alpha=0.2))
        for _ in range(n_samples)
    )
    assert len(actual) > 20 and all(
        abs(actual[ids] - expected[ids]) < 0.05 * n_samples for ids in actual | expected
    )


def test_heap_and_array_implementations_drop_the_same_merges(spark, model, monkeypatch):
    docs_df = text_table(spark, TEXTS[-2:])
    array_result = token_ids_by_doc(model.encode(docs_df, 0.3))
    monkeypatch.setattr(pieces, "_LONGEST_ARRAY_RUN", 1)
    assert token_ids_by_doc(model.encode(docs_df, 0.3)) == array_result


def test_undecodable_ids_become_replacement_characters(spark, model, processor):
    word_id = processor.piece_to_id("▁a")
    lead_byte_id = processor.piece_to_id("<0xE2>")
    rows = [
        (
            0,
            [
                processor.bos_id(),
                word_id,
                -1,
                None,
                10**6,
                lead_byte_id,
                processor.eos_id(),
            ],
        )
    ]
    encoded_df = create_small_table(
        spark, rows, "doc_id BIGINT, token_ids ARRAY<BIGINT>"
    )
    assert_rows(model.decode(encoded_df), [(0, "a" + 4 * "\N{REPLACEMENT CHARACTER}")])
    assert model.decode(model.encode(text_table(spark, []))).isEmpty()


def test_all_sample_documents_are_encoded_losslessly(spark, model, sample_dir):
    decoded_df = model.decode(queries.dropout_encodings(spark, sample_dir))
    assert_rows(decoded_df, sample_rows(sample_dir, "documents", "doc_id", "text"))
