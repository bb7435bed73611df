"""Test SimHash fingerprints, ball hashing and connected components against all-pairs comparison."""

import random
from collections import Counter

import pytest

from gridmetrics.llm import simhash
from gridmetrics.llm.ball_hashing import MAX_VARIANTS_PER_CELL, find_hamming_edges
from tests.builders import make_df
from tests.llm import brute_force
from tests.llm.documents import (
    documents,
    edge_case_rows,
    random_text,
    replace_random_words,
)


@pytest.mark.parametrize("block_bytes", [1, 20, 10**6])
@pytest.mark.parametrize("width", [1, 4])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, block_bytes, width):
    monkeypatch.setattr(simhash, "_CHUNK_BYTES", block_bytes)
    texts = ["A b", "a  B\tÉ", "a b c d", "a b c d e", "\x1ca b\x85c d e ", "x y " * 9]
    texts += [text or "" for _, text in edge_case_rows()]
    for text in texts:
        assert simhash.fingerprint(
            text.encode(), width
        ) % 2**64 == brute_force.simhash(text, width)


@pytest.mark.parametrize(
    ("distance", "cell_variants"),
    [(0, MAX_VARIANTS_PER_CELL), (3, MAX_VARIANTS_PER_CELL), (4, 2500)],
)
def test_hamming_edges_are_within_distance_and_connect_all_neighbours(
    spark, distance, cell_variants
):
    rng, fingerprints = random.Random(4), {0, 2**64 - 1, 2**63}

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for centre in [*fingerprints, *(rng.getrandbits(64) for _ in range(60))]:
        fingerprints |= {
            centre,
            flip_random_bits(centre, distance),
            flip_random_bits(centre, distance + 1),
        }
    fingerprints |= {flip_random_bits(0x5555, rng.randint(1, 5)) for _ in range(120)}
    signed = {(value + 2**63) % 2**64 - 2**63 for value in fingerprints}

    edges = find_hamming_edges(
        make_df(spark, [(v,) for v in signed], "fingerprint long"),
        distance,
        cell_variants,
    ).collect()

    assert all(
        ((left ^ right) % 2**64).bit_count() <= distance for left, right in edges
    )
    assert brute_force.connected_components(
        signed, edges
    ) == brute_force.hamming_components({v: v for v in signed}, distance)


def test_components_match_brute_force(spark):
    rng = random.Random(5)
    texts = [random_text(rng, 400) for _ in range(5)]
    for _ in range(80):
        texts.append(replace_random_words(rng, rng.choice(texts), 1))
    rows = [
        *enumerate([*texts, *[texts[0].upper()] * 100, random_text(rng, 30) * 2000]),
        *edge_case_rows(),
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0))
    fingerprints = dict(enumerate(brute_force.simhash(text) for _, text in rows))
    roots = brute_force.hamming_components(fingerprints, 4)
    sizes = Counter(roots.values())
    assert len(set(fingerprints.values())) > len(sizes) > 5

    result = simhash.find_near_duplicates(documents(spark, rows)).collect()

    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id, r.group_size) for r in result
    ) == Counter(
        (doc_id, fingerprints[i], rows[roots[i]][0], sizes[roots[i]])
        for i, (doc_id, _) in enumerate(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
