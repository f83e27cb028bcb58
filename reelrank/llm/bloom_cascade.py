"""A Bloom filter cascade that is exact over a known universe of keys (Larisch et al., 2017).

The first level encodes the member keys. The second encodes the first level's false positives from
the universe, the third encodes the members that are false positives of the second, and so on until
a level has none. A key is a member if it passes an odd number of consecutive levels from the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, bit_or, col

from reelrank.llm.batches import map_column
from reelrank.llm.scratch import scratch_tables
from reelrank.llm.words import GOLDEN_GAMMA, hash_strings, mix64

MAX_BYTES = 128 << 20
# Each level is a Spark job, so later levels use a few more bits per key to converge sooner.
LEVEL_ERROR_RATE = 1 / 16


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit `words`, using `probes` hash functions per key."""

    words: np.ndarray
    probes: int
    seed: int

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (hashes >> 6) % len(self.words), np.int64(1) << (hashes & 63).view(
            np.int64
        )

    def add(self, keys: pa.Array) -> None:
        hashes = hash_strings(keys, self.seed)
        for _ in range(self.probes):
            np.bitwise_or.at(self.words, *self._locate(hashes))
            hashes = mix64(hashes + GOLDEN_GAMMA)

    def may_hold(self, keys: pa.Array) -> np.ndarray:
        """Test each key for membership, with possible false positives but no false negatives."""
        hashes = hash_strings(keys, self.seed)
        candidates = np.arange(len(keys))
        for _ in range(self.probes):
            word_indices, bit_masks = self._locate(hashes)
            is_set = self.words[word_indices] & bit_masks != 0
            hashes = mix64(hashes[is_set] + GOLDEN_GAMMA)
            candidates = candidates[is_set]
        return np.bincount(candidates, minlength=len(keys)) > 0

    @classmethod
    def build(
        cls, keys_df: DataFrame, num_words: int, probes: int, seed: int
    ) -> BloomFilter:
        """Build a filter over the `key` column by merging per-partition filters with bitwise OR."""

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            local_filter = cls(np.zeros(num_words, np.int64), probes, seed)
            for batch in batches:
                local_filter.add(batch["key"])
            nonzero_indices = np.flatnonzero(local_filter.words)
            yield pa.record_batch(
                {"word": nonzero_indices, "bits": local_filter.words[nonzero_indices]}
            )

        partial_filters = keys_df.mapInArrow(set_bits, "word bigint, bits bigint")
        merged = (
            partial_filters.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
        return cls(words, probes, seed)

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows whose `key` might be in the filter."""
        is_match = map_column(
            lambda keys: pa.array(self.may_hold(keys)), col("key"), "boolean"
        )
        return keys_df.where(is_match)


@dataclass(frozen=True)
class BloomCascade:
    """Membership test that is exact within its universe; other keys have rare false positives."""

    levels: list[BloomFilter]

    def holds(self, keys: pa.Array) -> np.ndarray:
        """Return whether each key is a member."""
        is_member = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for level in self.levels:
            candidates = candidates[level.may_hold(keys.take(candidates))]
            is_member[candidates] ^= True
        return is_member

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
    ) -> BloomCascade:
        """Build a cascade that separates the `key`s in `members` from the rest of `universe`.

        Keys must be non-null strings and may contain duplicates. The universe is scanned twice, and
        only keys that pass the first level are shuffled. That level is sized to produce about one
        false positive per member, so each member takes about 1.44 * log2(universe / members) + 6
        bits. Raises ValueError if the cascade exceeds `max_bytes`, since every task gets a copy.
        """
        levels: list[BloomFilter] = []
        with scratch_tables(members.sparkSession, "cascade") as table_store:
            members, num_keys = table_store.store_counted(
                members.select("key").distinct()
            )
            included, excluded = members, universe.select("key")
            universe_size = excluded.select(approx_count_distinct("key")).first()[0]
            error_rate = min(
                LEVEL_ERROR_RATE, num_keys / math.sqrt(2) / max(universe_size, 1)
            )
            while num_keys:
                probes = math.ceil(-math.log2(error_rate))
                num_words = math.ceil(num_keys * probes / math.log(2) / 64)
                if (
                    8 * num_words + sum(level.words.nbytes for level in levels)
                    > max_bytes
                ):
                    raise ValueError(f"the list needs more than max_bytes={max_bytes}")
                level = BloomFilter.build(included, num_words, probes, seed=len(levels))
                false_positives = level.matching(excluded)
                if not levels:
                    false_positives = false_positives.distinct().join(
                        members, "key", "left_anti"
                    )
                levels.append(level)
                excluded, error_rate = included, LEVEL_ERROR_RATE
                included, num_keys = table_store.store_counted(false_positives)
        return cls(levels)
