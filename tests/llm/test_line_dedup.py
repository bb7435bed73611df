"""Tests for line deduplication against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import pytest
import xxhash
from pyspark.sql import functions as F

from gridmetrics.llm.line_dedup import SimilarityConfig, dedup_lines
from gridmetrics.llm.shingles import (
    compute_band_keys,
    build_shingle_bitmaps,
    is_similar,
    may_be_similar,
)
from tests.builders import make_df
from tests.llm.brute_force import WORD_PATTERN, connected_components, jaccard
from tests.llm.documents import (
    documents,
    edge_case_rows,
    random_text,
    replace_random_words,
)

DEFAULT_SIMILARITY = SimilarityConfig()


def get_lsh_buckets(spark, lines, config=DEFAULT_SIMILARITY):
    lines_df = make_df(
        spark,
        [(n, n, line) for n, line in enumerate(lines)],
        "key long, id long, text string",
    )
    return {
        lines[n]: set(buckets)
        for n, buckets in compute_band_keys(
            lines_df, ["key"], ["id"], *config[1:]
        ).collect()
    }


def expected_documents(rows, are_candidates=lambda left, right: True):
    """Return a Counter of the expected (ID, remaining text, removed line numbers) tuples."""
    lines = {
        line
        for _, text in rows
        for line in (text or "").split("\n")
        if WORD_PATTERN.search(line)
    }
    candidates = (
        (a, b)
        for a, b in combinations(lines, 2)
        if 0.5 < len(a) / len(b) < 2 and are_candidates(a, b)
    )
    roots = connected_components(
        lines, (pair for pair in candidates if jaccard(*pair, 8) >= 0.8)
    )
    seen = set()
    results = Counter()
    for doc_id, text in sorted(rows, key=lambda row: row[0] or 0):
        remaining, removed = [], []
        for line_number, line in enumerate((text or "").split("\n")):
            if line in roots and roots[line] in seen:
                removed.append(line_number)
            else:
                remaining.append(line)
                seen.add(roots.get(line))
        results[doc_id, "\n".join(remaining), tuple(removed)] += 1
    return results


def run_line_dedup(spark, rows, *args, **kwargs):
    result = dedup_lines(documents(spark, rows), *args, **kwargs).collect()
    assert all(row.n_removed == len(row.removed_lines) <= row.n_lines for row in result)
    return Counter((row.doc_id, row.text, tuple(row.removed_lines)) for row in result)


def test_keeps_first_line_of_each_duplicate_group(spark):
    rng = random.Random(7)
    edit_chain = [random_text(rng, 60)]
    long_line = random_text(rng, 30_000)
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    assert jaccard(edit_chain[0], edit_chain[-1], 8) < 0.7
    pool = [
        *edit_chain,
        *(random_text(rng, 9) for _ in range(60)),
        *["Menu", "", "  "] * 10,
    ]
    texts = ["\n".join(rng.choices(pool, k=8)) for _ in range(60)] + [
        long_line,
        f"{long_line}!\n",
        "\n".join(edit_chain),
    ]
    rows = [*enumerate(texts, 1), *edge_case_rows()]
    assert run_line_dedup(spark, rows) == expected_documents(rows)


def test_finds_all_matches_in_bucket_when_representative_is_dissimilar(spark):
    rng = random.Random(8)
    coarse_config = SimilarityConfig(bands=1, band_rows=1)
    template = random_text(rng, 25)
    lines = [f"{template} {random_text(rng, 12)}" for _ in range(40)]
    lines += [replace_random_words(rng, line, rng.randint(1, 3)) for line in lines]
    rows = list(enumerate(lines))
    buckets = get_lsh_buckets(spark, lines, coarse_config)
    assert max(Counter(map(frozenset, buckets.values())).values()) > 16
    expected = expected_documents(
        rows, lambda left, right: buckets[left] & buckets[right]
    )
    assert run_line_dedup(spark, rows, coarse_config, block_lines=8) == expected


def test_pairs_near_threshold_pass_lsh_prefilter_and_exact_verification(spark):
    rng = random.Random(9)
    originals = [random_text(rng, rng.randint(12, 90)) for _ in range(1500)]
    pairs = [
        (line, replace_random_words(rng, line, round(line.count(" ") / 20)))
        for line in originals
    ]
    pairs += [
        ("abcdefghijk", "abcdefghijkl"),
        ("\U0001f50c" * 8, "\U0001f50c" * 900),
        ("short", "shore"),
    ]
    similar = [pair for pair in pairs if jaccard(*pair, 8) >= 0.8]
    borderline = [pair for pair in similar if jaccard(*pair, 8) < 0.83]
    buckets = get_lsh_buckets(spark, [line for pair in borderline for line in pair])
    assert (
        sum(bool(buckets[left] & buckets[right]) for left, right in borderline)
        >= 0.99 * len(borderline)
        > 300
    )

    pairs_df = make_df(spark, pairs, "one string, other string")
    verified_df = pairs_df.filter(is_similar(F.col("one"), F.col("other"), 8, 0.8))
    assert sorted(map(tuple, verified_df.collect())) == sorted(similar)
    bitmaps_df = build_shingle_bitmaps(
        pairs_df.select(F.explode(F.array("one", "other")).alias("text")).distinct(),
        "text",
        8,
    )
    joined_df = pairs_df.join(bitmaps_df.alias("a"), F.col("one") == F.col("a.text"))
    joined_df = joined_df.join(bitmaps_df.alias("b"), F.col("other") == F.col("b.text"))
    candidates = (
        joined_df.filter(may_be_similar("a", "b", 0.8)).select("one", "other").collect()
    )
    assert set(similar) <= set(map(tuple, candidates)) < set(pairs)


@pytest.mark.parametrize(
    ("head", "skip", "length"),
    [(11, 0, 12), (15, 0, 17), (19, 0, 22), (25, 2, 27), (26, 0, 30)],
)
def test_short_pairs_near_threshold_are_lsh_candidates(spark, head, skip, length):
    rng = random.Random(length)
    lines = ["".join(rng.choices(ascii_lowercase, k=length)) for _ in range(4000)]
    pairs = [(line[:head], line[skip:]) for line in lines]
    assert all(0.8 <= jaccard(*pair, 8) < 0.83 for pair in pairs)
    buckets = get_lsh_buckets(spark, [line for pair in pairs for line in pair])
    num_candidates = sum(bool(buckets[left] & buckets[right]) for left, right in pairs)
    assert num_candidates >= 0.99 * len(pairs)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_minhash_uses_int_multiplication_and_matches_unsigned_reference(
    spark, configure, capsys, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    rng = random.Random(5)
    multipliers = random.Random(0).sample(range(1, 1 << 31, 2), 4)
    lines = [
        "".join(rng.choices(ascii_lowercase, k=length))
        for length in (1, 8, 55, 56, 500)
    ]

    def compute_expected_bucket(line):
        shingles = [
            line[start : start + 8].encode("utf-16-be")
            for start in range(max(len(line) - 7, 1))
        ]
        digest = xxhash.xxh64_intdigest(bytes(4), 42)
        for multiplier in multipliers:
            min_hash = min(
                xxhash.xxh64_intdigest(shingle, 42) * multiplier % 2**32
                for shingle in shingles
            )
            digest = xxhash.xxh64_intdigest(min_hash.to_bytes(8, "little"), digest)
        return digest

    lines_df = make_df(
        spark,
        [(n, n, line) for n, line in enumerate(lines)],
        "key long, id long, text string",
    )
    band_keys_df = compute_band_keys(lines_df, ["key"], ["id"], 8, 1, 4)
    assert [
        buckets[0] % 2**64 for _, buckets in sorted(band_keys_df.collect())
    ] == list(map(compute_expected_bucket, lines))
    assert spark.conf.get("spark.sql.ansi.enabled") == ansi
    band_keys_df.explain("codegen")
    codegen_output = capsys.readouterr().out
    assert f" * {multipliers[0]}), (hash_1#" in codegen_output
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 8000


def test_removes_near_duplicate_menu_lines(spark):
    # The menu entries are synthetic test data.
    entries = [
        "Skip to content",
        "Related posts",
        "Privacy policy",
        "Terms of service",
        "All rights reserved",
    ]
    rows = [(1, "\n".join(entries)), (2, "\n".join(f"{entry}." for entry in entries))]
    assert run_line_dedup(spark, rows) == Counter(
        [(*rows[0], ()), (2, "", (0, 1, 2, 3, 4))]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_replaces_invalid_utf8_bytes(spark):
    # The text is deliberately invalid UTF-8.
    docs = make_df(
        spark, [(1, b"a\xffb\na\xfeb"), (2, b"\xc3")], "doc_id long, text binary"
    )
    assert sorted(dedup_lines(docs).select("doc_id", "text").collect()) == [
        (1, "a\ufffdb"),
        (2, "\ufffd"),
    ]
