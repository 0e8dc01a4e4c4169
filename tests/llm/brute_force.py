"""Brute-force reference implementations that compute exact expected results."""

import re
from collections import Counter
from itertools import combinations


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def words_not_said_before(texts, ngram_size):
    seen, results = set(), []
    for words in map(words_of, texts):
        duplicate_positions = set()
        for start in range(len(words) - ngram_size + 1):
            ngram = tuple(words[start : start + ngram_size])
            if ngram in seen:
                duplicate_positions.update(range(start, start + ngram_size))
            seen.add(ngram)
        results.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return results


def find_repeated_byte_spans(texts, min_length):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + min_length]
        for data in encoded
        for start in range(len(data) - min_length + 1)
    )
    for data in encoded:
        spans = []
        for start in range(len(data) - min_length + 1):
            if counts[data[start : start + min_length]] > 1:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + min_length,
                    )
                )
        yield spans


def get_segments_outside_spans(data, spans):
    """Return the segments of the data not covered by the spans."""
    boundaries = [0, *(offset for span in spans for offset in span), len(data)]
    return [
        data[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]


def build_shingles(text, shingle_size=5):
    words = words_of((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
        if words
    }


def find_similar_pairs(sets, threshold_percent):
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by (higher index, lower index)."""
    return {
        (j, i): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    }


def find_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def local_alignment_score(first, second):
    scores = [[0] * (len(second) + 1) for _ in range(len(first) + 1)]
    for i, a in enumerate(first):
        for j, b in enumerate(second):
            scores[i + 1][j + 1] = max(
                0,
                scores[i][j] + (2 if a == b else -1),
                scores[i][j + 1] - 1,
                scores[i + 1][j] - 1,
            )
    return max(map(max, scores))
