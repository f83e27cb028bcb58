"""Sets of catalog indices that support lookups in their complement without materializing it.

A user's n-th unseen movie can be derived from their sorted history alone, so sampling and
recommending unseen movies never requires a cross join of users and catalog. Each set is stored as
segments, one per row:

    start, stop   the index range that the row covers; a set's ranges partition the catalog
    members       the set's indices in that range, ascending
    before        the number of members below `start`
    set_size      the number of members in the whole set

Most sets fit in one segment. Larger sets are split by range, so no row, task or group ever holds
the full history of an extremely active user.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelrank.functions.arrays import (
    flatten_lists,
    list_element_indices,
    list_lengths,
    list_offsets,
)
from reelrank.operators.joins import prepare_lookup
from reelrank.sources.storage import materialize

SEGMENT_SIZE = 2**17
NOT_IN_SEGMENT = -1

_MEMBERS_EXPR = "sort_array(collect_list(idx)) AS members"


def build_set_segments(
    members: DataFrame, keys: Sequence[str], catalog_size: int
) -> DataFrame:
    """Group distinct (`keys`, `idx`) rows into segments.

    A null `idx` creates the set without adding a member.
    """
    if catalog_size <= SEGMENT_SIZE:
        sets = members.groupBy(*keys).agg(expr(_MEMBERS_EXPR))
        bounds = ("0L AS start", f"{catalog_size}L AS stop", "0L AS before")
        return sets.selectExpr("*", *bounds, "bigint(size(members)) AS set_size")

    sizes = members.groupBy(*keys).agg(expr(f"count(idx) > {SEGMENT_SIZE} AS is_large"))
    flagged = members.join(
        materialize(sizes.where("is_large"), "large-sets"), list(keys), "left"
    )
    segment = expr(f"if(is_large, coalesce(idx, 0) div {SEGMENT_SIZE}, 0)")
    partitioned = flagged.withColumn("segment", segment).repartition(*keys, "segment")
    segments = materialize(
        partitioned.groupBy(*keys, "segment").agg(expr(_MEMBERS_EXPR)), "segments"
    )

    set_window = f"PARTITION BY {', '.join(keys)}"
    ordered_window = f"{set_window} ORDER BY segment"
    bounds = segments.selectExpr(*keys, "segment", "size(members) AS size").selectExpr(
        *keys,
        "segment",
        f"if(row_number() OVER ({ordered_window}) = 1, 0, segment * {SEGMENT_SIZE}) AS start",
        f"coalesce(lead(segment) OVER ({ordered_window}) * {SEGMENT_SIZE}, {catalog_size}) AS stop",
        f"sum(size) OVER ({ordered_window}) - size AS before",
        f"sum(size) OVER ({set_window}) AS set_size",
    )
    return segments.join(prepare_lookup(bounds), [*keys, "segment"]).drop("segment")


def first_non_members(segments: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the `k` smallest indices missing from each set, as `idx` with a one-based `rank`."""
    candidates = f"sequence(start, least(stop, start + size(members) + {k}) - 1)"
    non_members = segments.where(f"start < stop AND start - before < {k}").selectExpr(
        *keys,
        "start - before AS earlier",
        f"posexplode(array_except({candidates}, members)) AS (place, idx)",
    )
    return non_members.selectExpr(*keys, "earlier + place + 1 AS rank", "idx").where(
        f"rank <= {k}"
    )


class SegmentBatch:
    """Executor-side rank lookups over a batch of segment rows.

    Each lookup takes a row and a zero-based rank within that row's whole set or its complement. It
    returns NOT_IN_SEGMENT when the result lies in another segment of the set.
    """

    def __init__(self, batch: pa.RecordBatch) -> None:
        self._members = flatten_lists(batch["members"])
        self._lengths = list_lengths(batch["members"])
        self._offsets = list_offsets(self._lengths)
        self._start, self._stop, self._before = (
            batch[name].to_numpy() for name in ("start", "stop", "before")
        )

    def member_at(self, rows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the index at each given rank among the set's members."""
        positions = ranks - self._before[rows]
        in_segment = (positions >= 0) & (positions < self._lengths[rows])
        return np.append(self._members, NOT_IN_SEGMENT)[
            np.where(in_segment, self._offsets[rows] + positions, -1)
        ]

    def non_member_at(self, rows: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return the index at each given rank in the set's complement."""
        member_rows, positions = list_element_indices(self._lengths)
        non_members_below = self._members - self._before[member_rows] - positions
        # Offset each row by a multiple of the stride so that one binary search covers all rows.
        stride = self._stop.max(initial=0) + 1
        insertion_points = np.searchsorted(
            member_rows * stride + non_members_below, rows * stride + ranks, "right"
        )
        indices = ranks + self._before[rows] + insertion_points - self._offsets[rows]
        return np.where(
            (self._start[rows] <= indices) & (indices < self._stop[rows]),
            indices,
            NOT_IN_SEGMENT,
        )
