"""SentencePiece BPE encoding with seeded merge dropout (Provilkov et al., 2020), and decoding.

Encoding starts from characters and merges adjacent pairs in priority order: highest score first,
leftmost on ties. A keyed hash of the seed, the document, the position and the merged piece decides
whether a merge is skipped, so segmentations vary with the seed but are deterministic across
partitionings and task retries. Without dropout, the token ids match SentencePiece's.
"""

from __future__ import annotations

import heapq
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession

from hopweave.errors import HopweaveError
from hopweave.llm.corpus import select_id_and_text
from hopweave.llm.texts import Bits, Columns, to_list_array, map_texts, mix64
from hopweave.llm.vocabularies import read_vocabulary

# Sentinel ranks for pairs that form no piece: those found inside a longer piece, and all others.
_NOT_YET, _NEVER = 2**31 - 2, 2**31 - 1

# Character runs up to this length use vectorized merging; longer runs use a heap.
_LONGEST_ARRAY_RUN = 48


class SentencePieceModel:
    """A SentencePiece BPE model with byte fallback and no text normalization.

    Other models are rejected because they cannot decode losslessly.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        processor = sentencepiece.SentencePieceProcessor(
            model_proto=read_vocabulary(spark, path)
        )
        tables = _build_lookup_tables(processor)
        probe = "  The ﬁrst  line,\tuncharacteristically\nＡ 𓀀 "
        expected = processor.encode(probe)
        actual = _encode(tables, pa.array([probe]), np.zeros(1, np.uint64), 0.0)[
            0
        ].as_py()
        if actual != expected or processor.decode(expected) != probe:
            raise HopweaveError(
                f"{path} is not a lossless BPE model with byte fallback"
            )
        self._tables = spark.sparkContext.broadcast(tables)

    def encode(self, docs: DataFrame, dropout: float = 0.1, seed: int = 0) -> DataFrame:
        """Encode each row as ``(doc_id, token_ids, n_tokens, lossless)``, without special tokens.

        ``lossless`` is true if the ids decode back to the text. Empty text yields an empty array,
        and null text yields null. U+2581, which SentencePiece would turn into a space, is encoded
        with byte fallback. Duplicate rows get the same ids, and a null ``doc_id`` is hashed as 0.
        """
        if not 0 <= dropout <= 1:
            raise ValueError("dropout is a probability")
        tables = self._tables
        salt = mix64(np.array([seed]).astype(np.uint64))

        def encode_batch(batch: pa.RecordBatch) -> Columns:
            texts = batch["text"].cast(pa.string())
            keys = mix64(
                mix64(batch["doc_id"].fill_null(0).to_numpy().view(np.uint64)) ^ salt
            )
            ids = _encode(tables.value, texts.fill_null(""), keys, dropout)
            return {
                "doc_id": batch["doc_id"],
                "token_ids": (
                    pc.if_else(texts.is_valid(), ids, None) if texts.null_count else ids
                ),
                "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
                "lossless": pc.equal(_decode(tables.value, ids), texts).fill_null(True),
            }

        schema = (
            "doc_id BIGINT, token_ids ARRAY<INT>, n_tokens BIGINT, lossless BOOLEAN"
        )
        return map_texts(select_id_and_text(docs), encode_batch, schema)

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Decode ``(doc_id, token_ids)`` rows to ``(doc_id, text)``.

        A null array yields null text. Control tokens are skipped. Null or out-of-vocabulary ids and
        invalid UTF-8 bytes decode to U+FFFD.
        """
        tables = self._tables

        def decode_batches(batches):
            for batch in batches:
                texts = _decode(tables.value, batch["token_ids"])
                yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

        typed = encoded.selectExpr(
            "bigint(doc_id) AS doc_id", "CAST(token_ids AS ARRAY<INT>)"
        )
        return typed.mapInArrow(decode_batches, "doc_id BIGINT, text STRING")


def _build_lookup_tables(
    processor: sentencepiece.SentencePieceProcessor,
) -> SimpleNamespace:
    """Convert the model to lookup arrays. The id ``size`` marks an out-of-vocabulary character."""
    size = processor.vocab_size()
    surfaces = ["�".encode()] * (size + 1)
    byte_ids = np.full(256, size, np.int32)
    vocab = {}
    for k, piece in enumerate(map(processor.id_to_piece, range(size))):
        if processor.is_byte(k):
            surfaces[k] = bytes.fromhex(piece[3:5])
            byte_ids[surfaces[k][0]] = k
        elif processor.is_control(k):
            surfaces[k] = b""
        elif not (processor.is_unknown(k) or processor.is_unused(k)):
            vocab[piece.replace("▁", " ")] = k
            surfaces[k] = piece.replace("▁", " ").encode()

    ranks = np.unique(
        [-processor.get_score(k) for k in range(size)], return_inverse=True
    )[1]
    characters = {ord(piece): k for piece, k in vocab.items() if len(piece) == 1}
    char_ids = np.full(max(characters) + 2, size, np.int32)
    char_ids[list(characters)] = list(characters.values())
    pairs = {
        pair: (size, _NOT_YET) for piece in vocab for pair in zip(piece, piece[1:])
    }
    for piece, k in vocab.items():
        pairs.update(
            {(piece[:i], piece[i:]): (k, ranks[k]) for i in range(1, len(piece))}
        )
    merge_rules = [
        (vocab[a] << 32 | vocab[b], *merge)
        for (a, b), merge in pairs.items()
        if a in vocab and b in vocab
    ]
    keys, merged, rank = np.array([*merge_rules, (-1, size, _NEVER)]).T
    return SimpleNamespace(
        size=size,
        prefix=" " if processor.encode("a", out_type=str)[0].startswith("▁") else "",
        surfaces=pa.array(surfaces),
        byte_ids=byte_ids,
        char_ids=char_ids,
        pair_of={key: (k, int(merge_rank)) for key, k, merge_rank in merge_rules},
        pairs=pd.Index(keys),
        merged=merged.astype(np.int32),
        rank=rank.astype(np.int32),
    )


class _MergeCandidates:
    """A linked list of symbols, each with the ``rank`` and result of merging it with the next."""

    def __init__(
        self,
        tables: SimpleNamespace,
        symbols: np.ndarray,
        keys: np.ndarray,
        dropout: float,
    ) -> None:
        self.tables = tables
        self.symbols = symbols
        self.keys = keys
        self.dropout = dropout
        self.next = np.arange(len(symbols)) + 1
        self.previous = np.arange(len(symbols)) - 1
        self.merged, self.rank = self._look_up(symbols, np.roll(symbols, -1))

    def work_off(self) -> None:
        """Apply merges until no candidates remain. The right symbol of each merge is set to -1.

        A character pair that occurs in no piece is a boundary that no merge can cross. Runs between
        boundaries are therefore independent, and runs of equal length can be processed as a batch.
        """
        stops = np.flatnonzero(self.rank == _NEVER) + 1
        lengths = np.diff(stops, prepend=0)
        for length in pd.unique(lengths[lengths > 1]):
            starts = stops[lengths == length] - length
            if length > _LONGEST_ARRAY_RUN:
                for start in starts:
                    self._work_off_with_heap(start, start + length)
                continue
            rank_windows = sliding_window_view(self.rank, length - 1)
            while len(starts):
                best = starts + rank_windows[starts].argmin(axis=1)
                can_merge = self.rank[best] < _NOT_YET
                starts = starts[can_merge]
                self._take(best[can_merge])

    def _work_off_with_heap(self, start: int, stop: int) -> None:
        symbols = [*self.symbols[start:stop].tolist(), self.tables.size]
        keys, heap = self.keys[start:stop].tolist(), []
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(symbols)))

        def push_candidate(left: int, right: int) -> None:
            pair = symbols[left], symbols[right]
            merged, rank = self.tables.pair_of.get(
                pair[0] << 32 | pair[1], (None, _NEVER)
            )
            if rank < _NOT_YET:
                heapq.heappush(heap, (rank, left, right, pair, merged))

        for pos in range(len(keys) - 1):
            push_candidate(pos, pos + 1)
        while heap:
            _, left, right, pair, merged = heapq.heappop(heap)
            if (symbols[left], symbols[right]) == pair and self._is_made(
                keys[left], merged
            ):
                symbols[left], symbols[right] = merged, -1
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left], left)
                push_candidate(left, next_pos[left])
        self.symbols[start:stop] = symbols[:-1]

    def _is_made(self, key: Bits, merged: Bits) -> bool | np.ndarray:
        """Return whether dropout keeps the merge into ``merged`` at the position with ``key``."""
        return mix64(key ^ merged << 32) >> 32 >= round(self.dropout * 2**32)

    def _take(self, indices: np.ndarray) -> None:
        """Merge or skip the candidates at ``indices``, which must be in different runs."""
        self.rank[indices] = _NEVER
        left = indices[
            self._is_made(self.keys[indices], self.merged[indices].astype(np.uint64))
        ]
        right = self.next[left]
        self.symbols[left], self.symbols[right], self.rank[right] = (
            self.merged[left],
            -1,
            _NEVER,
        )
        self.next[left] = next_pos = self.next[right]
        self.previous[next_pos] = left
        changed = np.concatenate([self.previous[left], left])
        merge = self._look_up(
            self.symbols[changed], self.symbols[np.concatenate([left, next_pos])]
        )
        self.merged[changed], self.rank[changed] = merge

    def _look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = self.tables.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        return self.tables.merged[indices], self.tables.rank[indices]


def _encode(
    tables: SimpleNamespace, texts: pa.Array, keys: np.ndarray, dropout: float
) -> pa.Array:
    terminated = [
        f"{tables.prefix}{text}\0" if text else "\0" for text in texts.to_pylist()
    ]
    lengths = np.array([len(text) for text in terminated])
    ends = np.cumsum(lengths) - 1
    joined = "".join(terminated)
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    symbols = tables.char_ids.take(code_points, mode="clip")
    symbols[ends] = tables.size
    base_keys = keys - (ends + 1 - lengths).astype(np.uint64)
    position_keys = np.repeat(base_keys, lengths) + np.arange(
        len(code_points), dtype=np.uint64
    )
    _MergeCandidates(tables, symbols, position_keys, dropout).work_off()

    symbols[ends] = -1
    positions = np.flatnonzero(symbols >= 0)
    needs_fallback = symbols[positions] == tables.size
    fallbacks = code_points[positions[needs_fallback]]
    n_tokens = np.ones(len(positions), np.int64)
    n_tokens[needs_fallback] = np.searchsorted(
        [0, 0x80, 0x800, 0x10000], fallbacks, side="right"
    )
    ids = np.repeat(symbols[positions], n_tokens)
    utf8 = fallbacks.tobytes().decode("utf-32-le").encode()
    ids[ids == tables.size] = tables.byte_ids[np.frombuffer(utf8, np.uint8)]
    end_offsets = np.append(0, np.cumsum(n_tokens))[np.searchsorted(positions, ends)]
    return to_list_array(ids, np.diff(end_offsets, prepend=0))


def _decode(tables: SimpleNamespace, token_ids: pa.Array) -> pa.Array:
    flat_ids = pc.list_flatten(token_ids).fill_null(-1).to_numpy()
    surfaces = tables.surfaces.take(np.minimum(flat_ids.view(np.uint32), tables.size))
    lengths = pc.list_value_length(token_ids).fill_null(0).to_numpy()
    joined = pc.binary_join(to_list_array(surfaces, lengths), b"").to_pylist()
    texts = [
        data.decode(errors="replace").removeprefix(tables.prefix) for data in joined
    ]
    return pa.array(
        texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
    )
