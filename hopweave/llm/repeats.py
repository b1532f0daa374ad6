"""Substring deduplication by hashing lines or paragraphs.

Texts are split into units, which are normalised and hashed to 64 bits. Digests are grouped across
the corpus. The first-ranked occurrence of each is kept and the rest are removed from their texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from hopweave.llm.corpus import wrap_rows_in_struct, select_id_and_text
from hopweave.llm.texts import (
    Columns,
    Words,
    salt_hashes_by_row,
    limit_arrow_batch_size,
    to_list_array,
    make_text_udf,
)
from hopweave.operators.skew import lookup_join
from hopweave.plans.snapshots import snapshot

_CUT_SCHEMA = "text STRING, removed ARRAY<STRUCT<start: BIGINT, stop: BIGINT>>"

# Sentinel newline count for the boundary between two texts, larger than any count within a text.
_TEXT_BREAK = 1 << 40


@dataclass(frozen=True)
class UnitConfig:
    """Settings for splitting texts into units. Matching ignores case and the amount of whitespace.

    ``kind`` selects lines, or paragraphs delimited by blank lines.

    A paragraph pasted into the middle of a line has no line breaks to delimit it, so word n-grams
    ("runs") of about four fifths of ``passage_words`` are also units. Their positions depend only on
    content (winnowing; Schleimer et al., 2003), and they detect every duplicate passage of
    ``passage_words`` words. The match is then extended word by word for as long as it agrees with
    the earliest text containing the outermost run. Set ``passage_words`` to None to disable this.

    Adjacent duplicate units merge into a span, which is removed only if it has at least
    ``min_words`` words. This preserves coincidental matches; 1 removes every duplicate unit. A
    multi-word unit found in at least ``common_texts`` texts is boilerplate, and its span is removed
    regardless of length. Set ``common_texts`` to None to disable this.
    """

    kind: Literal["line", "paragraph"] = "line"
    passage_words: int | None = 50
    min_words: int = 20
    common_texts: int | None = 10

    def __post_init__(self) -> None:
        if self.kind not in ("line", "paragraph"):
            raise ValueError(f"units are lines or paragraphs, not {self.kind!r}")

    @property
    def margin(self) -> int:
        """The maximum number of words between a passage boundary and its outermost run."""
        return max(0, (self.passage_words or 0) // 4 - 1)

    @property
    def run_words(self) -> int:
        """The number of words in a run, or zero if passage matching is disabled."""
        return (self.passage_words or 0) - self.margin


def remove_repeats(
    docs: DataFrame, units: UnitConfig = UnitConfig(), rank: Column | None = None
) -> DataFrame:
    """Remove duplicate spans and return ``(doc_id, text, removed)`` for each row.

    ``removed`` lists zero-based ``(start, stop)`` code point ranges in the original text.
    Occurrences are ordered by ascending ``rank`` (nulls last) if given, then by id, then by offset.

    Null texts and texts without words are unchanged. Rows that share an id count as one document and
    are not deduplicated against each other. A row with a null id is only deduplicated within itself.
    """
    return _remove_duplicate_spans(docs, units, rank).select("doc_id", "cut.*")


def strip_repeats(
    docs: DataFrame, units: UnitConfig = UnitConfig(), rank: Column | None = None
) -> DataFrame:
    """Apply :func:`remove_repeats`, keeping the input columns and dropping the rows it empties."""
    deduped = _remove_duplicate_spans(docs, units, rank).where(
        "size(cut.removed) = 0 OR cut.text != ''"
    )
    return deduped.withColumn(
        "row", col("row").withField("text", col("cut.text"))
    ).select("row.*")


def _remove_duplicate_spans(
    docs: DataFrame, units: UnitConfig, rank: Column | None
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    duplicates = _find_duplicate_units(docs, units, rank)
    digest_lists = duplicates.select("doc_id", "digests", "common")
    if units.margin:
        boundary_runs = _find_duplicate_boundary_runs(
            docs, duplicates.selectExpr("doc_id", "inline(ends)"), units
        )
        digest_lists = digest_lists.unionByName(boundary_runs, allowMissingColumns=True)
    digests_by_doc = digest_lists.groupBy("doc_id").agg(
        *(flatten(collect_list(name)).alias(name) for name in ("digests", "common"))
    )
    joined = lookup_join(
        wrap_rows_in_struct(docs, doc_id=col("doc_id")),
        digests_by_doc,
        "doc_id",
        "left",
    )
    dedup_udf = make_text_udf(
        lambda texts, dups, common: _cut_spans(texts, dups, common, units), _CUT_SCHEMA
    )
    return joined.withColumn("cut", dedup_udf("row.text", "digests", "common"))


def _find_duplicate_units(
    docs: DataFrame, units: UnitConfig, rank: Column | None
) -> DataFrame:
    """Return ``(doc_id, digests, common, ends)`` for units that also occur in an earlier document.

    ``common`` lists a document's units found in at least ``common_texts`` texts, including first
    occurrences. ``ends`` lists the ``digest`` and ``keeper`` (canonical document id) of the first
    and last run of each duplicate passage.
    """

    def compute_distinct_digests(texts: pa.Array) -> Columns:
        extracted = _ExtractedUnits(texts, units)
        masks = {
            "runs": extracted.is_run & ~extracted.is_echo,
            "others": ~extracted.is_run & ~extracted.is_echo,
        }
        digests = extracted.digest.view(np.int64)
        return {
            name: extracted.by_text(digests[mask], mask) for name, mask in masks.items()
        }

    digests = make_text_udf(
        compute_distinct_digests, "runs ARRAY<BIGINT>, others ARRAY<BIGINT>"
    )("text")
    rank_cols = (
        []
        if rank is None
        else [struct(rank.isNull(), rank.alias("rank")).alias("rank")]
    )
    sort_key = col("doc_id") if rank is None else struct("rank", "doc_id")
    hashed = docs.where("doc_id IS NOT NULL").select(
        "doc_id", *rank_cols, digests.alias("of")
    )
    with snapshot(hashed) as hashed_snapshot:
        occurrences = (
            hashed_snapshot.df.selectExpr(
                "*", "posexplode(concat(of.runs, of.others)) AS (pos, digest)"
            )
            .withColumn("pos", expr("IF(pos < size(of.runs), pos, NULL)"))
            .drop("of")
        )
        digest_stats = occurrences.groupBy("digest").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
        canonical_id = col("first") if rank is None else col("first.doc_id")
        is_common = (
            lit(False) if units.common_texts is None else col("n") >= units.common_texts
        )
        dup_digests = digest_stats.where("n > 1").withColumns(
            {"keeper": canonical_id, "is_common": is_common}
        )
        with snapshot(
            dup_digests.select("digest", "keeper", "is_common")
        ) as dup_snapshot:
            is_duplicate = expr("doc_id != keeper")
            matched = lookup_join(occurrences, dup_snapshot.df, "digest")
            dup_run = when(
                is_duplicate & isnotnull("pos"), struct("pos", "digest", "keeper")
            )
            duplicates = (
                matched.where(is_duplicate | col("is_common"))
                .groupBy("doc_id")
                .agg(
                    collect_set(
                        when(is_duplicate & isnull("pos"), col("digest"))
                    ).alias("others"),
                    collect_set(when(col("is_common"), col("digest"))).alias("common"),
                    sort_array(collect_set(dup_run)).alias("runs"),
                )
            )
            is_boundary = "NOT get(runs, k + 1).pos - get(runs, k - 1).pos <=> 2"
            ends_expr = f"filter(runs, (run, k) -> {is_boundary}) AS ends"
            digest_lists = duplicates.selectExpr(
                "doc_id", "runs.digest || others AS digests", "common", ends_expr
            )
            return snapshot(digest_lists).df


def _find_duplicate_boundary_runs(
    docs: DataFrame, boundaries: DataFrame, units: UnitConfig
) -> DataFrame:
    """Return ``(doc_id, digests)`` for the canonical document's runs around each passage boundary."""

    def hash_nearby_runs(texts: pa.Array, target_digests: pa.Array) -> Columns:
        extracted = _ExtractedUnits(texts, units)
        mask = extracted.key.isin(_digests_to_keys(target_digests)) & ~extracted.is_echo
        starts = extracted.starts_around(mask)
        hashes = extracted.words.run_hashes(starts, starts + units.run_words).view(
            np.int64
        )
        nearby_digests = to_list_array(
            hashes.ravel(), np.full(len(starts), starts.shape[1])
        )
        fields = {
            "digest": extracted.digest[mask].view(np.int64),
            "digests": nearby_digests,
        }
        return {
            "runs": extracted.by_text(pa.record_batch(fields).to_struct_array(), mask)
        }

    schema = "runs ARRAY<STRUCT<digest: BIGINT, digests: ARRAY<BIGINT>>>"
    by_canonical_doc = boundaries.groupBy(col("keeper").alias("doc_id"))
    targets = snapshot(by_canonical_doc.agg(collect_set("digest").alias("wanted")))
    canonical_ids = targets.df.select("doc_id")
    canonical_docs = lookup_join(
        select_id_and_text(docs), canonical_ids, "doc_id", "left_semi", targets.rows
    )
    nearby_runs = (
        canonical_docs.join(targets.df, "doc_id")
        .select(make_text_udf(hash_nearby_runs, schema)("text", "wanted").alias("of"))
        .selectExpr("inline(of.runs)")
        .groupBy("digest")
        .agg(F.min("digests").alias("digests"))
    )
    # Materialise first: Spark won't split skewed partitions of a join reading an aggregate directly.
    return lookup_join(boundaries, snapshot(nearby_runs).df, "digest").select(
        "doc_id", "digests"
    )


class _ExtractedUnits:
    """The ordered units of a batch of texts. Each covers words ``first:stop`` of text ``row``.

    ``is_echo`` flags duplicates of an earlier unit in the same text. ``breaks[i]`` counts the
    newlines directly before word ``i``, with one extra entry for the end of the batch.
    """

    def __init__(self, texts: pa.Array, units: UnitConfig) -> None:
        self.units = units
        self.words = words = Words(pc.utf8_lower(texts))
        n = len(words.row)
        newline_positions = np.searchsorted(
            words.start, np.flatnonzero(words.data == 0x0A)
        )
        self.breaks = np.bincount(newline_positions, minlength=n + 1)
        self.breaks[np.append(0, np.cumsum(words.counts))] = _TEXT_BREAK
        bounds = np.flatnonzero(self.breaks >= (1 if units.kind == "line" else 2))
        ranges = [(bounds[:-1], bounds[1:])]
        if units.passage_words:
            ranges.append(_winnow(words, units))
        start, stop = (np.concatenate(parts) for parts in zip(*ranges))
        start, stop = np.divmod(np.unique(start * (n + 1) + stop), n + 1)
        self.first = start
        self.stop = stop
        self.row = words.row[start]
        self.digest = words.run_hashes(start, stop)
        self.key = pd.Index(salt_hashes_by_row(self.digest, self.row))
        self.is_echo = self.key.duplicated()
        self.is_run = stop - start == units.run_words

    def by_text(self, values: np.ndarray | pa.Array, mask: np.ndarray) -> pa.ListArray:
        """Group the ``values`` of the units selected by ``mask`` into one list per text."""
        return to_list_array(values, self.words.per_text(self.row[mask]))

    def starts_around(self, mask: np.ndarray) -> np.ndarray:
        """Return the run start indices within the margin of each selected run, clipped to its text."""
        rows = self.row[mask, None]
        counts = self.words.counts
        starts = self.first[mask, None] + np.arange(
            -self.units.margin, self.units.margin + 1
        )
        text_stop = np.cumsum(counts)[rows]
        return starts.clip(text_stop - counts[rows], text_stop - self.units.run_words)

    def repeats(self, dup_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges of units and nearby runs duplicated across or within texts."""
        is_cross_doc_dup = self.key.isin(dup_keys)
        is_repeated = is_cross_doc_dup | self.key.duplicated(keep=False)
        start = np.flatnonzero(
            np.bincount(self.starts_around(is_repeated & self.is_run).ravel())
        )
        stop = start + self.units.run_words
        keys = pd.Index(
            salt_hashes_by_row(
                self.words.run_hashes(start, stop), self.words.row[start]
            )
        )
        unit_mask = is_cross_doc_dup | self.is_echo
        run_mask = keys.isin(dup_keys) | keys.duplicated()
        return np.append(self.first[unit_mask], start[run_mask]), np.append(
            self.stop[unit_mask], stop[run_mask]
        )

    def boilerplate(self, dup_keys: np.ndarray, common_keys: np.ndarray) -> np.ndarray:
        """Return the sorted start indices of common multi-word units that are duplicates."""
        is_duplicate = self.key.isin(dup_keys) | self.is_echo
        return self.first[
            is_duplicate & self.key.isin(common_keys) & (self.stop - self.first > 1)
        ]


def _winnow(words: Words, units: UnitConfig) -> tuple[np.ndarray, np.ndarray]:
    """Select the runs with the minimum hash in each sliding window of ``passage_words`` words."""
    runs_per_window = units.margin + 1
    width = units.run_words
    start = np.arange(max(0, len(words.row) - width + 1))
    hashes = words.run_hashes(start, start + width)
    n_windows = max(0, len(start) - runs_per_window + 1)
    shifted = [hashes[k : k + n_windows] for k in range(runs_per_window)]
    min_hashes = np.minimum.reduce(shifted)
    is_in_text = words.row[:n_windows] == words.row[units.passage_words - 1 :]
    is_selected = np.zeros(len(start), bool)
    for k, candidates in enumerate(shifted):
        is_selected[k : k + n_windows] |= is_in_text & (candidates == min_hashes)
    return start[is_selected], start[is_selected] + width


def _digests_to_keys(digests: pa.Array) -> np.ndarray:
    """Flatten per-text digest lists into lookup keys salted by row."""
    flat = pc.list_flatten(digests).to_numpy().view(np.uint64)
    return salt_hashes_by_row(flat, pc.list_parent_indices(digests).to_numpy())


def _cut_spans(
    texts: pa.Array, dup_digests: pa.Array, common_digests: pa.Array, units: UnitConfig
) -> Columns:
    """Remove duplicate spans, each along with whichever adjacent separator has fewer newlines."""
    extracted = _ExtractedUnits(texts, units)
    words = Words(texts)
    dup_keys = _digests_to_keys(dup_digests)
    start, stop = _merge_ranges(*extracted.repeats(dup_keys), extracted.breaks)
    boilerplate = extracted.boilerplate(dup_keys, _digests_to_keys(common_digests))
    has_boilerplate = np.searchsorted(boilerplate, start) < np.searchsorted(
        boilerplate, stop
    )
    should_remove = has_boilerplate | (stop - start >= units.min_words)
    start = start[should_remove]
    stop = stop[should_remove]

    rows = words.row[start]
    text_start = words.text_start[rows]
    text_stop = words.text_start[rows + 1] - 1
    is_whole_text = stop - start == words.counts[rows]
    trim_trailing = extracted.breaks[stop] <= extracted.breaks[start]
    next_start = np.append(words.start, 0)[stop]
    lo = np.select(
        [is_whole_text, trim_trailing],
        [text_start, words.start[start]],
        words.stop[start - 1],
    )
    hi = np.select(
        [is_whole_text, trim_trailing], [text_stop, next_start], words.stop[stop - 1]
    )

    continuation_bytes = np.flatnonzero(words.data >> 6 == 0b10)
    lo, hi, origin = (
        pos - np.searchsorted(continuation_bytes, pos) for pos in (lo, hi, text_start)
    )
    spans = pa.StructArray.from_arrays([lo - origin, hi - origin], ["start", "stop"])
    removed = to_list_array(spans, words.per_text(rows))
    deduped_texts = list(
        map(_get_text_outside_spans, texts.to_pylist(), removed.to_pylist())
    )
    return {"text": deduped_texts, "removed": removed}


def _merge_ranges(
    start: np.ndarray, stop: np.ndarray, breaks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ``start:stop`` word ranges without crossing text boundaries."""
    n = len(breaks)
    covered = (
        np.cumsum(np.bincount(start, minlength=n) - np.bincount(stop, minlength=n)) > 0
    )
    prev_covered = np.append(False, covered[:-1])
    is_text_boundary = breaks == _TEXT_BREAK
    start = np.flatnonzero(covered & (is_text_boundary | ~prev_covered))
    stop = np.flatnonzero(prev_covered & (is_text_boundary | ~covered))
    return start, stop


def _get_text_outside_spans(
    text: str | None, spans: list[dict[str, int]]
) -> str | None:
    if not spans:
        return text
    bounds = [
        0,
        *(span[field] for span in spans for field in ("start", "stop")),
        len(text),
    ]
    return "".join(text[start:stop] for start, stop in zip(bounds[0::2], bounds[1::2]))
