"""Exact corpus token statistics for every context limit, computed from one length histogram.

Texts are encoded once and only their lengths are shuffled. A corpus of ``T`` tokens has at most
about ``sqrt(2 T)`` distinct lengths, so all downstream data is small.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, nvl

from hopweave.functions.columns import total
from hopweave.llm.corpus import select_id_and_text
from hopweave.llm.vocabularies import read_vocabulary
from hopweave.operators.relational import create_small_table
from hopweave.plans.snapshots import snapshot

# GPT-2's published pre-tokenization regex, applied before the byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows on about a million consecutive spaces. Texts long enough to
# trigger this are pre-tokenized outside tiktoken, which produces the same tokens.
_MAX_SAFE_TEXT_LENGTH = 500_000

# Suffix sums are computed within blocks of this many context limits, then across the block totals.
_LIMITS_PER_BLOCK = 8192


def count_tokens(
    docs: DataFrame, path: str, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return ``(doc_id, n_tokens)`` for each row. A null text has zero tokens.

    ``path`` points to a tiktoken rank file (``.tiktoken``, used with ``split_pattern``), a Hugging
    Face tokenizer (``.json``) or a SentencePiece model (``.model``). No special tokens are added,
    and special token strings in the input are encoded as ordinary text.
    """
    extension = path.rpartition(".")[2]
    if extension not in ("tiktoken", "json", "model"):
        raise ValueError(f"{path} is not a .tiktoken, .json or .model file")
    spark = docs.sparkSession
    vocab_broadcast = spark.sparkContext.broadcast(read_vocabulary(spark, path))

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or _build_encoder(
                extension, vocab_broadcast.value, split_pattern
            )
            lengths = pa.array(
                (len(encode(text.as_py() or "")) for text in batch["text"]), pa.int64()
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_tokens": lengths})

    return select_id_and_text(docs).mapInArrow(
        count_batch_tokens, "doc_id BIGINT, n_tokens BIGINT"
    )


def compute_length_histogram(lengths: DataFrame) -> DataFrame:
    """Return ``(n_tokens, n_docs)``. Histograms of several corpora can be combined with a union."""
    return lengths.groupBy("n_tokens").agg(count("*").alias("n_docs"))


def compute_context_profile(histogram: DataFrame) -> DataFrame:
    """Return one row per ``context_limit`` from 0 to the maximum length, or none for empty input.

    ``n_docs``, ``docs_fitting`` and ``docs_truncated`` count the documents exactly at, within and
    over the limit. Truncating all documents to the limit retains ``kept_tokens`` and drops
    ``lost_tokens``. Every row also has ``total_docs`` and ``total_tokens``. Histogram rows
    containing a null are ignored.
    """
    counts = histogram.groupBy(col("n_tokens").alias("context_limit")).agg(
        total("n_docs").alias("n_docs")
    )
    counts = counts.filter("context_limit IS NOT NULL").selectExpr(
        "*",
        "context_limit * n_docs AS n_tokens",
        f"context_limit DIV {_LIMITS_PER_BLOCK} AS block",
    )
    counts_snapshot = snapshot(
        counts,
        docs=total("n_docs"),
        tokens=total("n_tokens"),
        longest=F.max("context_limit"),
    )
    n_limits = counts_snapshot.metrics["longest"] + 1 if counts_snapshot.rows else 0
    limits = histogram.sparkSession.range(n_limits).selectExpr(
        "id AS context_limit", f"id DIV {_LIMITS_PER_BLOCK} AS block"
    )
    dense_counts = limits.join(
        counts_snapshot.df, ["context_limit", "block"], "left"
    ).fillna(0)
    window = Window.partitionBy("block").orderBy(desc("context_limit"))
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    suffix_sums = dense_counts.join(
        _compute_block_suffix_sums(counts_snapshot.df, n_limits), "block"
    ).withColumns(
        {
            "docs_truncated": col("docs_above")
            + nvl(F.sum("n_docs").over(window), lit(0)),
            "their_tokens": col("tokens_above")
            + nvl(F.sum("n_tokens").over(window), lit(0)),
            "total_docs": lit(counts_snapshot.metrics["docs"]).cast("bigint"),
            "total_tokens": lit(counts_snapshot.metrics["tokens"]).cast("bigint"),
        }
    )
    return suffix_sums.selectExpr(
        "context_limit",
        "n_docs",
        "total_docs - docs_truncated AS docs_fitting",
        "docs_truncated",
        "total_tokens - their_tokens + context_limit * docs_truncated AS kept_tokens",
        "their_tokens - context_limit * docs_truncated AS lost_tokens",
        "total_docs",
        "total_tokens",
    )


def compute_length_quantiles(
    profile: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return ``(share, n_tokens)``, the nearest-rank length quantile for each probability."""
    candidates = profile.filter("n_docs > 0").withColumn(
        "share", explode(lit(list(map(float, probabilities))))
    )
    rank_expr = "greatest(ceil(CAST(share AS DECIMAL(13, 12)) * total_docs), 1)"
    quantiles = candidates.filter(
        f"{rank_expr} BETWEEN docs_fitting - n_docs + 1 AND docs_fitting"
    )
    return quantiles.selectExpr("share", "context_limit AS n_tokens")


def with_percentiles(
    profile: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Add the :func:`compute_length_quantiles` results as constant columns such as ``p50_tokens``."""
    quantiles = dict(
        compute_length_quantiles(profile, [p / 100 for p in percentiles]).collect()
    )
    return profile.withColumns(
        {
            f"p{p}_tokens": lit(quantiles.get(p / 100)).cast("bigint")
            for p in percentiles
        }
    )


def _compute_block_suffix_sums(counts: DataFrame, n_limits: int) -> DataFrame:
    """Sum the counts after each block. Texts are under 2 GB, so there are at most 2^18 blocks."""
    block_totals = {
        block: totals
        for block, *totals in counts.groupBy("block")
        .sum("n_docs", "n_tokens")
        .collect()
    }
    rows, docs_above, tokens_above = [], 0, 0
    for block in range((n_limits - 1) // _LIMITS_PER_BLOCK, -1, -1):
        rows.append((block, docs_above, tokens_above))
        block_docs, block_tokens = block_totals.get(block, (0, 0))
        docs_above = docs_above + block_docs
        tokens_above = tokens_above + block_tokens
    schema = "block BIGINT, docs_above BIGINT, tokens_above BIGINT"
    return create_small_table(counts.sparkSession, rows, schema)


def _build_encoder(
    extension: str, vocab_bytes: bytes, split_pattern: str
) -> Callable[[str], Sequence[int]]:
    if extension == "model":
        return sentencepiece.SentencePieceProcessor(model_proto=vocab_bytes).encode
    if extension == "json":
        tokenizer = tokenizers.Tokenizer.from_buffer(vocab_bytes)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    entries = map(bytes.split, vocab_bytes.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}

    @cache
    def get_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(text: str) -> list[int]:
        if len(text) <= _MAX_SAFE_TEXT_LENGTH:
            return get_encoding(split_pattern).encode_ordinary(text)
        encode_piece = get_encoding("(?s).+").encode_ordinary
        return [
            token
            for match in regex.finditer(split_pattern, text)
            for token in encode_piece(match[0])
        ]

    return encode
