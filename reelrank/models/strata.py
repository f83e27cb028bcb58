"""Partitioning for stratified SGD in `sgd`: block assignment of ids and storage of examples."""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import bit_xor, col, desc, expr, lit, split, xxhash64

from reelrank.functions.randomness import hashed_integers
from reelrank.functions.ratings import stable_sum
from reelrank.models.descent import NARROW_ROUND, SINGLE_STEP_COST
from reelrank.sources.storage import freeing_shuffles

SIDES = ("user", "movie")
# Ids are hashed into slots, and slots are assigned to blocks, so the mapping has a fixed size.
SLOTS = 8192
MAX_REPLICATED_IDS = 256
# An id is hot if it accounts for more than this fraction of a block's steps.
_HOT_ID_FRACTION = 1 / 32
# Keep row groups small: each page is a large row, and readers load a whole row group into memory.
_PAGE_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def slot_expr(id_column: str) -> str:
    """Return the SQL expression that hashes an id to its slot."""
    return f"pmod(hash(bigint({id_column})), {SLOTS})"


def compute_slot_loads(ids: DataFrame) -> dict[str, np.ndarray]:
    """Sum the load per side and slot from rows of `side`, `id` and `load` (integer step count)."""
    by_slot = ids.groupBy(expr(f"{slot_expr('id')} AS slot"))
    sums = (expr(f"sum(if(side = '{side}', load, 0)) AS {side}") for side in SIDES)
    totals = by_slot.agg(*sums).toArrow()
    slots = totals["slot"].to_numpy()
    return {side: np.bincount(slots, totals[side].to_numpy(), SLOTS) for side in SIDES}


def find_hot_ids(steps: DataFrame, steps_per_block: float) -> dict[str, list[int]]:
    """Return hot ids per side from (`side`, `id`, `steps`) rows, up to MAX_REPLICATED_IDS total."""
    totals = steps.groupBy("side", "id").agg(stable_sum("steps").alias("steps"))
    hot = totals.where(col("steps") > _HOT_ID_FRACTION * steps_per_block)
    hottest = hot.orderBy(desc("steps"), "side", "id").take(MAX_REPLICATED_IDS)
    return {side: [row.id for row in hottest if row.side == side] for side in SIDES}


def assign_slots_to_blocks(loads: np.ndarray, num_blocks: int) -> np.ndarray:
    """Assign each slot to a block, balancing the estimated run time across blocks.

    Slots are assigned greedily, in descending order of cost, to the least-loaded block. The excess
    load of the few hottest slots runs one step at a time, so it is weighted by SINGLE_STEP_COST.
    """
    baseline_load = np.sort(loads)[-min(NARROW_ROUND * num_blocks, len(loads))]
    costs = 1 + loads + (SINGLE_STEP_COST - 1) * (loads - baseline_load).clip(0)
    heap = [(0.0, block) for block in range(num_blocks)]
    slot_blocks = np.empty(len(loads), np.int16)
    for slot in np.argsort(-costs, kind="stable"):
        block_cost, slot_blocks[slot] = heap[0]
        heapq.heapreplace(heap, (block_cost + costs[slot], heap[0][1]))
    return slot_blocks


class Grid(NamedTuple):
    """The assignment of ids to `blocks`, and the schedule that pairs user and movie blocks.

    `slot_blocks` maps each slot to its block, per side. If `redrawn` is positive, movies are
    instead rehashed into that many blocks every epoch. Ids in `copied` are replicated to every
    block of their side. If `routed`, a movie is sent only to user blocks with examples for it.
    """

    blocks: int
    seed: int
    slot_blocks: Mapping[str, np.ndarray]
    copied: Mapping[str, list[int]]
    redrawn: int = 0
    routed: bool = False

    def block_of(self, side: str, id_column: str) -> Column:
        """Return a column with the fixed block of each id."""
        blocks_csv = ",".join(map(str, self.slot_blocks[side].tolist()))
        return split(lit(blocks_csv), ",").cast("array<int>")[
            expr(slot_expr(id_column))
        ]

    def redrawn_block(self, epoch: int, *ids: np.ndarray) -> np.ndarray:
        """Return each movie's block in `epoch`; extra ids, such as user ids, select a replica."""
        return hashed_integers(np.array(self.redrawn), self.seed, epoch, *ids)

    def schedule(self, turn: int) -> tuple[int, int]:
        """Return the epoch and the movie block shift for the zero-based `turn`."""
        completed_epochs, turn_in_epoch = divmod(turn, self.blocks)
        shifts = np.random.default_rng([self.seed, completed_epochs]).permutation(
            self.blocks
        )
        return completed_epochs + 1, int(shifts[turn_in_epoch])


class PagedExamples(NamedTuple):
    """Stored `pages` of training examples, keyed by user `block` and `page` number.

    With fixed movie blocks, a page is read only in turns that match its `shift`. Otherwise it is
    read in every turn.
    """

    pages: DataFrame
    grid: Grid
    checksum: int | None

    @classmethod
    def store(cls, pages: DataFrame, grid: Grid, path: str) -> PagedExamples:
        checksum = bit_xor(xxhash64(*pages.columns))
        partition_column = None if grid.redrawn else "shift"
        stored, metrics = write_pages(pages, path, partition_column, checksum=checksum)
        return cls(stored, grid, **metrics)


def write_pages(
    pages: DataFrame, path: str, partition_by: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write rows of about 1 MB each to Parquet; return the stored rows and any observed metrics."""
    observation = Observation()
    if metrics:
        pages = pages.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        )
    with freeing_shuffles(pages.sparkSession):
        pages.write.options(**_PAGE_WRITE_OPTIONS).parquet(
            path, partitionBy=partition_by
        )
    stored = pages.sparkSession.read.schema(pages.schema).parquet(path)
    return stored, observation.get if metrics else {}
