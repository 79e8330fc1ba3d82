"""Single-machine reference implementations for verifying the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_repeat_masks(texts, length):
    """Yield a mask per text of the bytes covered by a repeated window of ``length`` bytes."""
    texts = [(text or "").encode() for text in texts]

    def hash_windows(text):
        return [hash(text[i : i + length]) for i in range(len(text) - length + 1)]

    window_hashes = [np.array(hash_windows(text), np.int64) for text in texts]
    values, counts = np.unique(np.concatenate(window_hashes), return_counts=True)
    repeated = set(values[counts > 1].tolist())
    for text, hashes in zip(texts, window_hashes):
        mask = np.zeros(len(text), bool)
        for i, value in enumerate(hashes.tolist()):
            if value in repeated:
                mask[i : i + length] = True
        yield mask


def compute_word_repeat_masks(texts, length):
    """Return a mask per text of the bytes covered by a repeated n-gram of ``length`` words."""
    texts = [(text or "").encode() for text in texts]
    masks = [np.zeros(len(text), bool) for text in texts]
    views_by_ngram = defaultdict(list)
    for text, mask in zip(texts, masks):
        word_spans = [word.span() for word in re.finditer(rb"\S+", text)]
        for (start, _), (_, end) in zip(word_spans, word_spans[length - 1 :]):
            views_by_ngram[text[start:end]].append(mask[start:end])
    for mask_views in views_by_ngram.values():
        for mask_view in mask_views:
            mask_view |= len(mask_views) > 1
    return masks


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def find_similar_groups(rows, n_words=5, percent=75):
    def get_shingles(text):
        words = WORD.findall((text or "").translate(_LOWER_CASE))
        starts = range(max(len(words) - n_words + 1, 1)) if words else []
        return {" ".join(words[i : i + n_words]) for i in starts}

    def is_similar(left, right):
        n_common = len(left & right)
        return 100 * n_common >= percent * (len(left) + len(right) - n_common)

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(candidates, 2)
        if is_similar(left, right)
    ]
    component = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return [
        (doc_id, len(shingles), component[doc_id]) for doc_id, shingles in shingle_sets
    ]


def compute_quality_metrics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams.

    The last value returned is the base rule's flag: whether the text is too short or repetitive.
    """
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )
