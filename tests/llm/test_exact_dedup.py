"""Tests for the Patricia trie and exact deduplication against dictionary-based reference results."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridmetrics.llm.exact_dedup import (
    MAX_TRIE_BYTES,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from gridmetrics.llm.patricia import PatriciaTrie, Terminal
from tests.llm.brute_force import WORD_PATTERN
from tests.llm.documents import documents, edge_case_rows, random_text


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=6).map(str.encode), max_size=60),
    st.sampled_from([0, 3000, 10**9]),
)
def test_trie_retains_each_string_with_full_count_or_spills_it(strings, max_bytes):
    trie, spilled = PatriciaTrie(), []
    for i, content in reversed(list(enumerate(strings))):
        if not trie.insert(content, (i,)):
            spilled.append(Terminal(content, (i,), 1))
        while trie.exceeds(max_bytes):
            spilled += trie.spill()

    in_memory = list(trie)
    assert bool(in_memory) == bool(strings)
    assert in_memory == [
        (content, (strings.index(content),), strings.count(content))
        for content, _, _ in in_memory
    ]
    assert Counter(
        content for content, _, count in in_memory + spilled for _ in range(count)
    ) == Counter(strings)
    assert max_bytes < 10**9 or not spilled


@pytest.mark.parametrize(
    "trie_bytes", [MAX_TRIE_BYTES, 20_000], ids=["in memory", "spilling"]
)
def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark, trie_bytes):
    rng = random.Random(3)
    long_text = random_text(rng, 300_000)
    texts = [random_text(rng, 6) for _ in range(200)]
    separators = [" ", "", "\r\n", "\v", "\u00a0"]
    variants = [
        text.replace(" ", rng.choice(separators)) for text in rng.choices(texts, k=300)
    ]
    rows = [
        *enumerate(
            [*variants, *[texts[0]] * 200, long_text, f"{long_text}\n", f"{long_text}."]
        ),
        *edge_case_rows(),
    ]
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups["".join(WORD_PATTERN.findall(text or ""))].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    expected = Counter(
        (
            member[-1],
            min(group)[-1],
            len(group),
            rank == 0,
            hashlib.sha256(content.encode()).digest(),
        )
        for content, group in groups.items()
        for rank, member in enumerate(sorted(group))
    )
    result = find_exact_duplicates(
        documents(spark, rows), trie_bytes=trie_bytes
    ).collect()
    assert (
        Counter(
            (r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in result
        )
        == expected
    )


def test_drops_duplicates_and_preserves_all_columns(spark):
    docs = documents(
        spark,
        [(1, "a b"), (1, "a b"), (1, "c"), (0, "ab"), (None, "d"), (2, None), (3, "")],
    )
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.schema.simpleString() == docs.schema.simpleString()
    assert Counter((r.doc_id, r.text, r.kept) for r in deduped_df.collect()) == Counter(
        [(1, "a b", "mine"), (1, "c", "mine"), (None, "d", "mine"), (2, None, "mine")]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
