"""Test suffix sorting and substring deduplication against brute-force references."""

import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmetrics.llm.minimizers import find_anchored_runs
from gridmetrics.llm.suffix_dedup import remove_duplicate_substrings
from gridmetrics.llm.suffix_sort import rank_suffixes
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.documents import (
    documents,
    edge_case_rows,
    random_text,
    replace_random_words,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 45]), max_size=25
).map(b"".join)


@settings(deadline=None, database=None)
@given(
    REPETITIVE_BYTES, st.integers(1, 70), st.sampled_from([0, 8, 32]), st.integers(1, 3)
)
def test_suffix_ranks_match_naive_sort(text, depth, shallow_depth, num_buckets):
    starts = np.arange(max(len(text) - depth + 1, 0))
    keys = [(start % num_buckets, text[start : start + depth]) for start in starts]
    ranks = rank_suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        starts % num_buckets,
        depth,
        shallow_depth,
    )
    sorted_keys = sorted(keys)
    assert ranks.tolist() == [bisect_left(sorted_keys, key) for key in keys]


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES, max_size=4), st.integers(1, 12))
def test_runs_cover_each_window_once_and_equal_windows_share_anchor(texts, gram_size):
    data = b"".join(texts)
    offsets = np.cumsum([0, *map(len, texts)])
    covered, anchors = [], {}
    for _, start, num_windows, anchor, anchor_offset in zip(
        *find_anchored_runs(np.frombuffer(data, np.uint8), offsets, 12, gram_size)
    ):
        for shift in range(num_windows):
            covered.append(start + shift)
            assert anchors.setdefault(
                data[start + shift :][:12], (anchor, anchor_offset - shift)
            ) == (anchor, anchor_offset - shift)
    assert covered == [
        start
        for doc_start, doc_end in zip(offsets, offsets[1:])
        for start in range(doc_start, doc_end - 11)
    ]


def assert_matches_brute_force(spark, rows, **options):
    result = remove_duplicate_substrings(documents(spark, rows), **options).collect()
    expected = remove_duplicate_spans(
        [text for _, text in rows], options.get("min_bytes", 200)
    )
    assert Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ) == Counter(
        (doc_id, len((text or "").encode()), tuple(spans), deduped)
        for (doc_id, text), (spans, deduped) in zip(rows, expected)
    )


def test_removes_only_duplicates_of_at_least_200_bytes(spark):
    rng = random.Random(1)
    passage = random_text(rng, 90).encode("ascii", "ignore").decode()
    base_text = random_text(rng, 900)
    texts = [
        *(f"{delimiter}{passage[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[201:400]}{delimiter}" for delimiter in "34"),
        *(replace_random_words(rng, base_text, 9) for _ in range(4)),
        "x" * 200,
        "y" * 201,
        "z" * 150,
        "z" * 150,
        f"é{'ü' * 99}é!",
        f"ɩ{'ü' * 99}è?",
        f"{random_text(rng, 200_000)} {base_text[1000:1500]} {'ab' * 100_000}",
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_rows()])


@pytest.mark.parametrize("min_bytes", [1, 40])
def test_splitting_skewed_buckets_preserves_result(spark, no_broadcasts, min_bytes):
    rng = random.Random(2)
    common_phrases = [random_text(rng, num_words) for num_words in (5, 7, 12)]
    texts = [
        f"{random_text(rng, 8)}{rng.choice(common_phrases)}{random_text(rng, 8)}"
        for _ in range(300)
    ]
    assert_matches_brute_force(
        spark,
        [*enumerate(texts), *edge_case_rows()],
        min_bytes=min_bytes,
        bucket_segments=3,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
