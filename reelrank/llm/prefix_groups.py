"""Vertical partitioning of a corpus's word suffixes (Mansour et al., 2011).

Suffixes are counted by their first word. A prefix with more suffixes than one task can hold is
extended by a word and recounted until all prefixes fit; they are then bin-packed into groups up to
the budget. Prefixes are counted in hash buckets (*cells*), so the plan's size is bounded for any
vocabulary. A hash collision only causes a rare prefix to be extended along with a frequent one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.functions.arrays import list_element_indices, list_lengths, to_list_array
from reelrank.llm.batches import SLICE_BYTES, rebatch_by_text_size
from reelrank.llm.words import (
    GOLDEN_GAMMA,
    hash_strings,
    mix64,
    split_words,
    string_bytes,
    to_binary,
)

MAX_CELLS = 1 << 21
_CELLS_PER_GROUP = 32
_BYTES_PER_WORD = 6
_EXTENDED = -1
# Byte translation table: lower-cases A-Z and maps every segment delimiter to a line feed.
_PIECE_BYTE_MAP = np.frombuffer(
    bytes(range(256)).lower().translate(bytes.maketrans(b".,;:!?\v\f\r", b"\n" * 9)),
    np.uint8,
)


class Suffixes(NamedTuple):
    """The word suffixes of a batch of documents, one starting at each of the `words`.

    `lengths` holds each suffix's word count to the end of its text segment, and `langs` holds its
    index into `lang_names`.
    """

    words: pa.Array
    lengths: np.ndarray
    langs: np.ndarray
    lang_names: pa.Array

    @classmethod
    def of(cls, docs: pa.RecordBatch) -> Suffixes:
        data, sizes = string_bytes(docs["text"])
        segments = pc.split_pattern(
            to_binary(_PIECE_BYTE_MAP.take(data), sizes).view(pa.string()), "\n"
        )
        words, counts = split_words(segments.flatten())
        segment_ids, positions = list_element_indices(counts)
        langs = docs["lang"].dictionary_encode()
        segment_langs = np.repeat(langs.indices.to_numpy(), list_lengths(segments))
        return cls(
            words,
            counts[segment_ids] - positions,
            segment_langs[segment_ids],
            langs.dictionary,
        )

    def spelled(self, depth: int) -> pa.Array:
        """Return the first `depth` words of every suffix, joined by spaces."""
        lengths = self.lengths.clip(max=depth)
        return pc.binary_join(
            to_list_array(self.words.take(sum(list_element_indices(lengths))), lengths),
            " ",
        )


class PrefixGroups(NamedTuple):
    """A partitioning plan that assigns suffixes to groups by prefix.

    For prefixes of 1, 2, ... words, `levels` maps each cell to its group, or to _EXTENDED.
    `prefix_words` holds each group's prefix length. Suffixes whose cell is still over budget at the
    maximum depth are salted by input partition and spread across trailing overflow groups, whose
    `prefix_words` exceeds the depth.
    """

    num_cells: int
    levels: list[np.ndarray]
    prefix_words: np.ndarray

    @classmethod
    def plan(cls, docs: DataFrame, depth: int, budget: int) -> PrefixGroups:
        """Plan groups of at most `budget` suffixes, scanning `lang` and `text` once per level."""
        total_bytes = docs.selectExpr("sum(octet_length(text))").first()[0] or 0
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        expected_groups = max(
            math.ceil(total_bytes / _BYTES_PER_WORD / budget), parallelism
        )
        num_cells = min(_CELLS_PER_GROUP * expected_groups, MAX_CELLS)
        levels = []
        prefix_lengths = []
        for length in range(1, depth + 1):
            loads = cls(num_cells, levels, np.empty(0))._count_extended(docs)
            if length == 1:
                budget = min(budget, max(math.ceil(loads.sum() / parallelism), 1))
            groups = _bin_pack_cells(loads, budget)
            levels = [
                *levels,
                np.where(groups < 0, _EXTENDED, groups + len(prefix_lengths)),
            ]
            prefix_lengths += [length] * (groups.max() + 1)
            if not (overflow := loads[loads > budget].sum()):
                break
        prefix_lengths += [depth + 1] * math.ceil(overflow / budget)
        return cls(num_cells, levels, np.array(prefix_lengths, np.int16))

    def groups_of(self, suffixes: Suffixes, partition_id: int) -> np.ndarray:
        """Return the group of each suffix, using `partition_id` to salt overflow suffixes."""
        groups, hashes = self._descend(suffixes, len(self.levels))
        if len(hashes):
            overflow_groups = np.flatnonzero(self.prefix_words > len(self.levels))
            groups[groups == _EXTENDED] = overflow_groups[
                mix64(hashes + np.uint64(partition_id)) % len(overflow_groups)
            ]
        return groups

    def _descend(
        self, suffixes: Suffixes, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's group, and the `length`-word prefix hash of each unassigned one."""
        word_hashes = np.r_[hash_strings(suffixes.words), np.zeros(length, np.uint64)]
        hashes = hash_strings(suffixes.lang_names)[suffixes.langs]
        groups = np.full(len(hashes), _EXTENDED, np.int32)
        unassigned = np.arange(len(hashes))
        for level in range(length):
            word_hash = word_hashes[unassigned + level] * (
                suffixes.lengths[unassigned] > level
            )
            hashes = mix64(hashes * GOLDEN_GAMMA + word_hash)
            if level < len(self.levels):
                groups[unassigned] = cell_groups = self.levels[level][
                    hashes % self.num_cells
                ]
                unassigned = unassigned[cell_groups == _EXTENDED]
                hashes = hashes[cell_groups == _EXTENDED]
        return groups, hashes

    def _count_extended(self, docs: DataFrame) -> np.ndarray:
        """Count the suffixes in each cell of the next level."""
        partial_loads = docs.mapInArrow(
            partial(_compute_cell_loads, self), "cell bigint, load bigint"
        )
        totals = (
            partial_loads.groupBy("cell").agg(F.sum("load").alias("load")).toArrow()
        )
        loads = np.zeros(self.num_cells, np.int64)
        loads[totals["cell"].to_numpy()] = totals["load"].to_numpy()
        return loads


def _compute_cell_loads(
    plan: PrefixGroups, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    loads = np.zeros(plan.num_cells, np.int64)
    for chunk in rebatch_by_text_size(batches, SLICE_BYTES):
        hashes = plan._descend(Suffixes.of(chunk), len(plan.levels) + 1)[1]
        np.add.at(loads, hashes % plan.num_cells, 1)
    yield pa.record_batch({"cell": np.flatnonzero(loads), "load": loads[loads > 0]})


def _bin_pack_cells(loads: np.ndarray, budget: int) -> np.ndarray:
    """Assign a 0-based group to each cell that fits within `budget`.

    Each group takes the largest remaining cell, then fills up with the smallest ones.
    """
    groups = np.full(len(loads), _EXTENDED, np.int32)
    sorted_cells = np.argsort(loads, kind="stable")
    cumulative_loads = np.r_[0, np.cumsum(loads[sorted_cells])]
    low = 0
    high = np.count_nonzero(loads <= budget)
    group = 0
    while low < high:
        high -= 1
        capacity = budget - loads[sorted_cells[high]]
        stop = min(
            cumulative_loads.searchsorted(cumulative_loads[low] + capacity, "right")
            - 1,
            high,
        )
        groups[sorted_cells[high]] = groups[sorted_cells[low:stop]] = group
        low, group = stop, group + 1
    return groups
