"""Word-level suffix automaton for one shard of passages (Blumer et al., 1985)."""

from __future__ import annotations

from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelrank.functions.arrays import list_element_indices, list_offsets
from reelrank.llm.words import split_words

# n words produce at most 2n states (16 bytes each), 3n edges (12 bytes) and n vocabulary offsets.
MAX_BYTES_PER_WORD = 2 * 16 + 3 * 12 + 4


class SuffixAutomaton(NamedTuple):
    """Accepts every word n-gram in the passages and tracks the first document containing it.

    Words are compared as strings. Each edge packs its source state and word id into one integer,
    and `edges` is sorted in ascending order. State 0 is the initial state.
    """

    vocabulary: pa.Array
    edges: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    first_docs: np.ndarray

    @classmethod
    def of(cls, passages: pa.Table) -> SuffixAutomaton:
        """Build in linear time from at least one row with `doc_id` and non-empty `text`."""
        # In doc_id order, a state's first document is the one that created it or its clone source.
        passages = passages.sort_by("doc_id")
        words, word_counts = split_words(passages["text"].combine_chunks())
        encoded = words.dictionary_encode()
        word_ids = iter(encoded.indices.to_numpy().tolist())
        transitions = [{}]
        links = [-1]
        lengths = [0]
        first_docs = [0]

        def add_state(
            outgoing: dict[int, int], link: int, length: int, first_doc: int
        ) -> int:
            transitions.append(outgoing)
            links.append(link)
            lengths.append(length)
            first_docs.append(first_doc)
            return len(transitions) - 1

        def get_or_clone_target(state: int, word: int) -> int:
            """Return the state whose longest match is `state`'s plus `word`, cloning if needed."""
            target = transitions[state][word]
            if lengths[target] == lengths[state] + 1:
                return target
            clone = add_state(
                transitions[target].copy(),
                links[target],
                lengths[state] + 1,
                first_docs[target],
            )
            links[target] = clone
            while state >= 0 and transitions[state].get(word) == target:
                transitions[state][word] = clone
                state = links[state]
            return clone

        for doc_id, num_words in zip(
            passages["doc_id"].to_pylist(), word_counts.tolist()
        ):
            last = 0
            for word in islice(word_ids, num_words):
                if word in transitions[last]:
                    last = get_or_clone_target(last, word)
                    continue
                state, last = last, add_state({}, 0, lengths[last] + 1, doc_id)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = links[state]
                if state >= 0:
                    links[last] = get_or_clone_target(state, word)

        sources = list_element_indices(np.fromiter(map(len, transitions), np.int64))[0]
        edges = (sources << 32) + np.fromiter(
            chain.from_iterable(transitions), np.int64
        )
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, transitions)), np.int32
        )
        order = np.argsort(edges)
        state_arrays = np.array(links, np.int32).clip(0), np.array(lengths, np.int32)
        return cls(
            encoded.dictionary,
            edges[order],
            targets[order],
            *state_arrays,
            np.array(first_docs),
        )

    def matching_statistics(
        self, words: pa.Array, word_counts: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match with an earlier document ending at each word.

        `word_counts` is the number of words per text. A document is earlier if its id is lower than
        the text's. All texts advance in lockstep, following one edge or suffix link per iteration.
        """
        unknown_id = len(self.vocabulary)
        word_ids = np.asarray(pc.index_in(words, self.vocabulary).fill_null(unknown_id))
        match_lengths = np.zeros(len(words), np.int64)
        non_empty = word_counts > 0
        pos = list_offsets(word_counts)[non_empty]
        ends = np.cumsum(word_counts)[non_empty]
        doc_ids = doc_ids[non_empty]
        states = np.zeros_like(pos)
        lengths = np.zeros_like(pos)
        while len(pos):
            edge_keys = (states.astype(np.int64) << 32) + word_ids[pos]
            edge_idx = self.edges.searchsorted(edge_keys).clip(max=len(self.edges) - 1)
            targets = self.targets[edge_idx]
            is_match = (self.edges[edge_idx] == edge_keys) & (
                self.first_docs[targets] < doc_ids
            )
            should_advance = is_match | (states == 0)
            states = np.where(is_match, targets, self.links[states])
            match_lengths[pos] = lengths = np.where(
                is_match, lengths + 1, self.lengths[states]
            )
            pos = pos + should_advance
            if not (is_active := pos < ends).all():
                cursors = pos, ends, doc_ids, states, lengths
                pos, ends, doc_ids, states, lengths = (
                    values[is_active] for values in cursors
                )
        return match_lengths
