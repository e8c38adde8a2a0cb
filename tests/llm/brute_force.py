"""Brute-force reference implementations that compute the operators' expected results."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer

from lakemill.llm.tokenization import resolve_vocabulary_path


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple((text or "").encode().split())


def flag_repeated_symbols(
    documents: Iterable[tuple[int, Sequence]], ngram_size: int
) -> dict[tuple, list[bool]]:
    """For each (id, symbols) pair, flag the symbols covered by an n-gram also found in a document with a lower id."""
    seen_ngrams, flags_by_doc = set(), {}
    for _, doc_group in groupby(sorted(documents), key=lambda document: document[0]):
        group_ngrams = set()
        for doc_id, symbols in doc_group:
            flags = flags_by_doc[doc_id, symbols] = [False] * len(symbols)
            for start in range(len(symbols) - ngram_size + 1):
                group_ngrams.add(symbols[start : start + ngram_size])
                if symbols[start : start + ngram_size] in seen_ngrams:
                    flags[start : start + ngram_size] = [True] * ngram_size
        seen_ngrams |= group_ngrams
    return flags_by_doc


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def cluster_by_jaccard(
    texts: dict[int, str | None], width: int = 5, min_pct: int = 75
) -> list[tuple[int, int, int]]:
    """Return (id, distinct shingle count, component) per document, comparing all pairs that share a shingle."""
    inverted_index = defaultdict(list)
    sizes = {}
    edges = []
    for doc_id, text in texts.items():
        words = tuple(map(bytes.lower, split_words(text)))
        shingles = (
            {
                words[start : start + width]
                for start in range(max(len(words) - width + 1, 1))
            }
            if words
            else set()
        )
        sizes[doc_id] = len(shingles)
        for other, overlap in Counter(
            other for shingle in shingles for other in inverted_index[shingle]
        ).items():
            if 100 * overlap >= min_pct * (sizes[doc_id] + sizes[other] - overlap):
                edges.append((doc_id, other))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, sizes[doc_id], component)
        for doc_id, component in find_connected_components(texts, edges).items()
    ]


def cluster_by_cosine(
    vectors: np.ndarray, labels: np.ndarray, min_cosine: float = 0.93
) -> list[tuple]:
    """Return each vector's row index, degree and component, and whether it is the first row of that component."""
    normalized = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (normalized @ normalized.T >= min_cosine)
        & (labels[:, None] == labels)
        & ~np.eye(len(normalized), dtype=bool)
    )
    components = find_connected_components(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (row, int(adjacency[row].sum()), component, row == component)
        for row, component in components.items()
    ]


def encode_text(
    text: str | None, eos_id: int, vocabulary: str | None = None
) -> np.ndarray:
    """Encode the whole text directly with the tokenizer and append `eos_id` to the token ids."""
    return np.array(
        [
            *_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids,
            eos_id,
        ],
        "<u4",
    )


@cache
def _tokenizer(vocabulary: str | None) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    return tokenizer
