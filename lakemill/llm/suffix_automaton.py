"""A word-level suffix automaton (Blumer et al., 1985) that tracks the earliest document containing each phrase."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa

from lakemill.llm.arrays import sizes_to_row_indices

# Per state: the suffix link, the length of its longest phrase and the earliest document containing its phrases.
# Per transition: the source state and word, encoded as `state << 32 | word`, and the target state.
AUTOMATON_TYPE = (
    "struct<words: binary, link: array<int>, length: array<int>, earliest: array<long>,"
    " edge: array<long>, target: array<int>>"
)

_END_OF_PASSAGE = 0


def build_automaton(passages: Iterable[tuple[int, bytes]]) -> pa.StructArray:
    """Build a suffix automaton from `(doc_id, text)` pairs and return it as a single `AUTOMATON_TYPE` value."""
    vocabulary: dict[bytes, int] = {}
    edges: list[dict[int, int]] = [{}]
    link, length, earliest, last = [-1], [0], [0], 0
    for doc_id, text in sorted(passages):
        for word_id in [
            *(
                vocabulary.setdefault(word, len(vocabulary) + 1)
                for word in text.split()
            ),
            _END_OF_PASSAGE,
        ]:
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            length.append(length[state] + 1)
            earliest.append(doc_id)
            while (
                state >= 0
                and (target := edges[state].setdefault(word_id, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            if length[target] == length[state] + 1:
                link[last] = target
                continue
            clone = len(edges)
            edges.append(edges[target].copy())
            link.append(link[target])
            length.append(length[state] + 1)
            earliest.append(earliest[target])
            link[target] = link[last] = clone
            while state >= 0 and edges[state][word_id] == target:
                edges[state][word_id] = clone
                state = link[state]

    sources = sizes_to_row_indices(np.fromiter(map(len, edges), np.int64))
    tables = {
        "link": np.array(link, np.int32),
        "length": np.array(length, np.int32),
        "earliest": np.array(earliest, np.int64),
        "edge": sources << 32 | np.fromiter(chain.from_iterable(edges), np.int64),
        "target": np.fromiter(chain.from_iterable(map(dict.values, edges)), np.int32),
    }
    list_arrays = [
        pa.ListArray.from_arrays([0, len(values)], values) for values in tables.values()
    ]
    return pa.StructArray.from_arrays(
        [pa.array([b" ".join(vocabulary)]), *list_arrays], ["words", *tables]
    )


class SuffixAutomaton:
    """An automaton from `build_automaton`, deserialized for matching."""

    def __init__(self, stored: pa.StructScalar):
        self._link, self._length, self._earliest, edge, target = (
            stored[name].values.to_numpy().tolist()
            for name in ("link", "length", "earliest", "edge", "target")
        )
        self._targets = dict(zip(edge, target))
        self._codes = {
            word: word_id
            for word_id, word in enumerate(stored["words"].as_py().split(), 1)
        }

    def matching_statistics(self, words: Sequence[bytes], doc_id: int) -> list[int]:
        """Return the length of the longest match ending at each word, among documents with an id below `doc_id`."""
        link = self._link
        length = self._length
        earliest = self._earliest
        get_target = self._targets.get
        statistics, state, match_length = [], 0, 0
        for word_id in map(self._codes.get, words):
            while True:
                target = word_id and get_target(state << 32 | word_id)
                if target and earliest[target] < doc_id:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            statistics.append(match_length)
        return statistics
