"""Test the vectorized text utilities used by the operators against a Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hopweave.llm.texts import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    SLICE_BYTES,
    Words,
    limit_arrow_batch_size,
    slices,
)
from tests.llm.support import WORD

text_lists_strategy = st.lists(
    st.none() | st.text("ab\0é \n\t\x0b\xa0", max_size=60), min_size=1, max_size=6
)


@given(text_lists_strategy)
@settings(deadline=None, database=None)
def test_tokenizes_sliced_arrow_arrays(texts):
    words = Words(pa.array(["not this one", *texts], pa.string())[1:])
    decoded_words = [
        words.data[start:stop].tobytes().decode()
        for start, stop in zip(words.start, words.stop)
    ]
    expected = [
        (row, word)
        for row, text in enumerate(texts)
        for word in WORD.findall(text or "")
    ]
    assert list(zip(words.row, decoded_words)) == expected


@given(text_lists_strategy, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_hashes_match_if_and_only_if_ngrams_match(texts, width):
    words = Words(pa.array(texts, pa.string()))
    starts = words.window_starts(width)
    hashes = words.run_hashes(starts, starts + width).tolist()
    word_lists = [WORD.findall(text or "") for text in texts]
    ngrams = [
        tuple(doc_words[k : k + width])
        for doc_words in word_lists
        for k in range(len(doc_words) - width + 1)
    ]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_slices_cover_all_rows_and_stay_near_target_size():
    sizes = np.array([SLICE_BYTES // 3] * 10 + [5 * SLICE_BYTES, 0, 1])
    chunks = [sizes[row_slice] for row_slice in slices(pa.array(sizes))]
    assert np.array_equal(np.concatenate(chunks), sizes)
    assert all(chunk[1:].sum() < SLICE_BYTES for chunk in chunks)


def test_limits_arrow_batch_size_without_truncating_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts_df = session.range(100, numPartitions=1).selectExpr(
        "lpad(id, 100000, 'x') AS text"
    )
    sizes = [
        row.size
        for row in texts_df.mapInArrow(measure_batch_sizes, "size BIGINT").collect()
    ]
    assert sum(sizes) == 100 * 100_000 and max(sizes) < BATCH_BYTES + 100_000


def test_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "32m"
