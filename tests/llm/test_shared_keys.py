"""Test shared key counting across multiple bucket levels, with and without hot keys."""

from collections import Counter

import numpy as np
import pytest

from tests.support import to_multiset, create_df, collect_rows
from tillhouse.llm import arrays, buckets, shared_keys


@pytest.mark.parametrize(("room", "hot"), [(0, []), (2, [0, 1]), (100, [0, 1, 2])])
def test_returns_document_frequency_of_shared_keys_per_row(
    spark, scratch, monkeypatch, room, hot
):
    monkeypatch.setattr(shared_keys, "MAX_HOT_KEYS", room)
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 2000)
    monkeypatch.setattr(buckets, "FAN_OUT", 5)

    def parse_keys(texts):
        words = arrays.split_words(texts)
        return words.distinct.cast("uint64").to_numpy()[words.codes], words.lengths

    keys_by_row = {
        row: [0, 0, 1 + (row % 3 == 0), 10 + row // 3, 10_000 + row]
        for row in range(1800)
    }
    texts_df = create_df(
        spark,
        [(row, " ".join(map(str, keys))) for row, keys in keys_by_row.items()],
        "row_key long, text string",
    )
    schema = "row_key long, keys array<long>, frequencies array<long>"
    result = shared_keys.find_shared_keys(
        texts_df, parse_keys, lambda shared: shared, schema, scratch
    )

    doc_freqs = Counter(key for keys in keys_by_row.values() for key in set(keys))
    expected = {
        row: {key: doc_freqs[key] for key in keys if doc_freqs[key] > 1}
        for row, keys in keys_by_row.items()
    }
    assert {
        row: dict(zip(*shared)) for row, *shared in collect_rows(result.shared)
    } == expected
    assert to_multiset(result.sizes) == to_multiset((row, 4) for row in keys_by_row)
    assert list(np.sort(result.hot)) == hot
