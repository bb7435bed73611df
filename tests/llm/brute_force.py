"""Brute-force reference implementations of the operators, intended for small inputs."""

import re
from collections import Counter
from collections.abc import Hashable, Iterable, Sequence
from itertools import combinations

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def remove_duplicate_spans(
    texts: Sequence[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """For each text, return the spans covered by duplicate ``length``-byte windows and the remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + length] for text in encoded for i in range(len(text) - length + 1)
    )
    results = []
    for text in encoded:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def simhash(text: str | None, width: int = 4) -> int:
    """Return the unsigned 64-bit SimHash fingerprint of the text's word shingles."""
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[i : i + width] for i in range(max(len(words) - width + 1, 1))]
        if words
        else []
    )
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        smaller, larger = sorted((components[left], components[right]), key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def hamming_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its component, linking fingerprints within ``max_distance`` bits."""
    pairs = combinations(fingerprints.items(), 2)
    return connected_components(
        fingerprints,
        (
            (a, b)
            for (a, x), (b, y) in pairs
            if ((x ^ y) % 2**64).bit_count() <= max_distance
        ),
    )


def jaccard(left: str, right: str, width: int) -> float:
    """Return the Jaccard similarity of two lines' character shingle sets."""
    left_set, right_set = (
        {line[i : i + width] for i in range(max(len(line) - width + 1, 1))}
        for line in (left, right)
    )
    return len(left_set & right_set) / len(left_set | right_set)
