"""Size-aware set similarity join on Jaccard similarity (based on Deng, Tao and Li, 2018).

Shingles are sorted by ascending frequency. Two similar sets differ in so few shingles that their
*prefixes* must share at least two. Candidate pairs are generated in two ways:

- A small set enumerates the 2-subsets of its prefix and is joined to other small sets on them.
- A large set scans the inverted lists of its prefix and counts co-occurrences with each other set.

The number of subsets is quadratic in the set size, but their inverted lists are short; single
shingles are fewer, but their lists can be long. The size boundary between small and large sets is
chosen to minimize the estimated total cost. A bitmap filter prunes pairs during the join, and every
remaining candidate is verified against the full sets, so the boundary never affects the result.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from reelrank.llm.components import connected_components
from reelrank.llm.scratch import TableStore
from reelrank.llm.set_pairs import BITMAP_COLUMNS, build_bitmaps, with_overlap_sizes
from reelrank.operators.joins import prepare_lookup

LONG_LIST_THRESHOLD = 12
_LISTS_PER_VOTE = 16
# Approximate cost of shuffling one entry to its inverted list, in comparisons within the list.
_ENTRY_COST = 8
_COST_SAMPLE = 16
# Inverted lists with more sets than this outside their main family are split into salted parts.
SETS_PER_PART = 512


class SetJoin:
    """Finds similar pairs among distinct, non-empty sets (set_id, size, shingles).

    `threshold` must exceed 1/2, which guarantees that similar sets share at least two shingles.
    """

    def __init__(
        self, sets: DataFrame, threshold: Fraction, tables: TableStore
    ) -> None:
        self._sets = sets
        self._threshold = threshold
        self._tables = tables
        self._totals = sets.selectExpr("count(*)", "coalesce(avg(size), 1)").first()
        self._prefixes = tables.store(self._find_prefixes())

    def links(self, boundary: int | None = None) -> DataFrame:
        """Return each similar pair (a, b) once, with its `intersection` and `union` sizes."""
        return self._compare(self._candidates(self._alone(), boundary)).where("similar")

    def spanning_links(self, boundary: int | None = None) -> DataFrame:
        """Return a subset of `links` with the same connected components.

        This avoids enumerating all pairs in large clusters of near-duplicates. Each set in a long
        inverted list is first compared with a single hub set. Each resulting connected component is
        a `family`, and the join skips only the pairs within a family. While many sets remain
        unlinked (`stray`), more hubs are chosen among them, until a round costs more than it saves.
        """
        links, _, needs_more_hubs = self._try_hubs(
            self._alone().withColumn("stray", lit(True))
        )
        families = links.select("a", "b")
        saved_work = True
        if needs_more_hubs:
            families = connected_components(links, self._tables)
        while needs_more_hubs and saved_work:
            new_links, saved_work, needs_more_hubs = self._try_hubs(
                self._in_families(families)
            )
            links = links.union(new_links)
            families = connected_components(links, self._tables)
        cross_family_pairs = self._compare(
            self._candidates(self._in_families(families), boundary)
        )
        return links.union(cross_family_pairs.where("similar"))

    def _alone(self) -> DataFrame:
        return self._prefixes.withColumn("family", col("set_id"))

    def _in_families(self, families: DataFrame) -> DataFrame:
        joined = self._prefixes.join(families.toDF("set_id", "label"), "set_id", "left")
        return joined.selectExpr(
            "*", "coalesce(label, set_id) AS family", "label IS NULL AS stray"
        )

    def _is_enough(self, overlap: str, size: str, other_size: str) -> str:
        numerator, denominator = self._threshold.as_integer_ratio()
        return f"{overlap} * {numerator + denominator} >= {numerator} * ({size} + {other_size})"

    def _least_overlap(self, size: str) -> str:
        numerator, denominator = self._threshold.as_integer_ratio()
        return f"(({size} * {numerator} + {denominator - 1}) div {denominator})"

    def _find_prefixes(self) -> DataFrame:
        """Compute each set's `prefix` from the shingles it shares with other sets, rarest first.

        `shared` is the set's total number of shared shingles, and `weight` is the sum of the
        frequencies of its prefix shingles.
        """
        postings = self._sets.selectExpr(
            "set_id", "size", "explode(shingles) AS shingle"
        )
        freqs = (
            postings.groupBy("shingle")
            .agg(count("*").alias("holders"))
            .where("holders > 1")
        )
        ordered = (
            postings.join(prepare_lookup(freqs).hint("merge"), "shingle")
            .groupBy("set_id", "size")
            .agg(expr("sort_array(collect_list(struct(holders, shingle))) AS ordered"))
            .withColumn("spare", expr(f"size(ordered) - {self._least_overlap('size')}"))
            .where("spare >= 0")
            .withColumn("prefix", expr("slice(ordered, 1, int(spare) + 2)"))
        )
        weight = "aggregate(prefix.holders, 0L, (total, holders) -> total + holders) AS weight"
        columns = (
            "set_id",
            "size",
            "size(ordered) AS shared",
            "prefix.shingle AS prefix",
            weight,
        )
        return ordered.selectExpr(*columns)

    def _try_hubs(self, prefixes: DataFrame) -> tuple[DataFrame, bool, bool]:
        """Compare each set in long inverted lists with its hub and return the similar pairs.

        A set's hub is the unlinked set with the highest `weight` in its first few lists. Also
        returns whether this round saved the join more comparisons than it made, and whether the
        remaining unlinked sets could still generate many more pairs.
        """
        long_list_sets = prefixes.where(
            f"weight > {LONG_LIST_THRESHOLD} * size(prefix)"
        )
        leading_shingles = f"explode(slice(prefix, 1, {_LISTS_PER_VOTE})) AS shingle"
        postings = long_list_sets.selectExpr(
            "set_id AS a", "weight", "stray", leading_shingles
        )
        hubs = (
            postings.where("stray")
            .groupBy("shingle")
            .agg(expr("max(struct(weight, a)) hub"))
        )
        with_hubs = postings.join(prepare_lookup(hubs), "shingle")
        hub_pairs = (
            with_hubs.groupBy("a", "stray").agg(expr("max(hub).a AS b")).where("a != b")
        )
        compared = self._tables.store(self._compare(hub_pairs))

        hub_stats = compared.groupBy("b").agg(
            expr("count(*) AS compared"),
            expr("pow(count_if(stray AND similar), 2) AS spared"),
            expr("pow(count_if(stray AND NOT similar), 2) AS at_stake"),
        )
        saved_work, needs_more_hubs = hub_stats.selectExpr(
            "sum(spared) > sum(compared)",
            f"sum(at_stake) > {LONG_LIST_THRESHOLD} * sum(compared)",
        ).first()
        return (
            compared.where("similar").drop("stray"),
            bool(saved_work),
            bool(needs_more_hubs),
        )

    def _entries(
        self, prefixes: DataFrame, use_subsets: bool, sample_mod: int = 1
    ) -> DataFrame:
        """Build inverted list entries keyed by 2-subset or single shingle.

        About one in `sample_mod` lists is included. `reach` is an upper bound on the set's overlap
        with another set, given that the entry's last shingle is the first or second they share.
        `hits` is the number of shingles in the entry.
        """
        positions = "sequence(0, size(prefix) - 1)"
        first_positions = f"filter({positions}, i -> pmod(prefix[i], {sample_mod}) = 0)"
        entries = (
            f"transform({first_positions}, i -> struct(prefix[i] AS key, i AS place))"
        )
        if use_subsets:
            subset = "struct(xxhash64(prefix[i], prefix[j]) AS key, j AS place)"
            subsets_from_i = (
                f"transform(filter({positions}, j -> j > i), j -> {subset})"
            )
            entries = f"flatten(transform({first_positions}, i -> {subsets_from_i}))"
        exploded = prefixes.selectExpr(
            "*", f"{1 + use_subsets} AS hits", f"inline({entries})"
        )
        position_columns = (
            "shared - place + 1 AS reach",
            "size(prefix) - 1 - place AS places_after",
        )
        return exploded.selectExpr("*", *position_columns).drop("prefix")

    def cheapest_boundary(self, prefixes: DataFrame | None = None) -> int:
        """Return the power-of-two size boundary between small and large sets with the lowest cost.

        Costs are estimated from a sample of complete inverted lists. Subsets are sampled only up to
        the largest size at which their enumeration cost alone could still beat single shingles.
        """
        prefixes = self._alone() if prefixes is None else prefixes
        single_costs, min_subset_costs = self._list_costs(prefixes, False)
        viable = np.flatnonzero(np.cumsum(min_subset_costs - single_costs) < 0)
        if not len(viable):
            return 1
        num_classes = (
            min(viable[-1], np.flatnonzero(min_subset_costs < single_costs)[-1]) + 1
        )
        subset_costs = self._list_costs(
            prefixes.where(f"size < {2**num_classes}"), True
        )[0]
        return 2 ** int(
            np.r_[0, np.cumsum(subset_costs - single_costs)[:num_classes]].argmin()
        )

    def _list_costs(self, prefixes: DataFrame, use_subsets: bool) -> np.ndarray:
        """Estimate the entry cost and the subset enumeration cost per power-of-two size class.

        Assumes each entry is compared about once with each family in its inverted list.
        """
        num_families = "sum(count_if(set_id = family)) OVER (PARTITION BY key)"
        sampled_lists = self._entries(prefixes, use_subsets, _COST_SAMPLE).groupBy(
            "key", expr("length(bin(size)) - 1 AS size_class")
        )
        per_list = sampled_lists.agg(
            expr(f"double(count(*)) * ({_ENTRY_COST} + {num_families}) AS cost"),
            expr(f"double(sum(places_after)) * {_ENTRY_COST} AS listing"),
        )
        costs = np.zeros((2, 64))
        for size_class, *sums in (
            per_list.groupBy("size_class").sum("cost", "listing").collect()
        ):
            costs[:, size_class] = sums
        return costs

    def _candidates(self, prefixes: DataFrame, boundary: int | None) -> DataFrame:
        """Return cross-family pairs (a, b) that share two shingles early in their prefixes."""
        boundary = self.cheapest_boundary(prefixes) if boundary is None else boundary
        small_sets = prefixes.where(f"size < {boundary}")
        large_candidates = prefixes.where(
            f"size >= {self._least_overlap(f'{boundary}L')}"
        )
        entries = self._entries(small_sets, True).union(
            self._entries(large_candidates, False)
        )

        # A long inverted list is usually dominated by one family. Join its members only to sets
        # outside that family, so pairs within it are never enumerated.
        main_family = expr("max(struct(weight, family)).family AS main_family")
        is_mixed = expr("min(family) != max(family) AS mixed")
        mixed_lists = entries.groupBy("key").agg(main_family, is_mixed).where("mixed")
        tagged = entries.join(prepare_lookup(mixed_lists).hint("merge"), "key")
        columns = "key", "hits", "set_id", "size", "reach", "family"
        entries = self._tables.store(
            tagged.selectExpr(*columns, "family = main_family AS main")
        )
        num_parts = expr(f"ceil(count_if(NOT main) / {SETS_PER_PART}) AS parts")
        long_lists = prepare_lookup(
            entries.groupBy("key").agg(num_parts).where("parts > 1")
        )
        entries = entries.join(long_lists, "key", "left").fillna(1, "parts")
        entries = self._tables.store(
            entries.join(build_bitmaps(self._sets).hint("merge"), "set_id")
        )
        # The smaller set's overlap bound must meet the threshold against a set of its own size.
        smaller = entries.where(self._is_enough("reach", "size", "size"))
        smaller = smaller.withColumn("part", expr("pmod(xxhash64(set_id), parts)"))
        partner_main_flag = expr("explode(if(main, array(false), array(false, true)))")
        larger = entries.withColumn("main", partner_main_flag)
        larger = larger.withColumn("part", expr("explode(sequence(0, parts - 1))"))

        join_keys = ["key", "hits", "main", "part"]
        joined = smaller.alias("a").join(larger.alias("b").hint("merge"), join_keys)
        hamming = " + ".join(
            f"bit_count(a.{column} ^ b.{column})" for column in BITMAP_COLUMNS
        )
        filtered = (
            joined.where(
                "a.family != b.family AND (a.size, a.set_id) < (b.size, b.set_id)"
            )
            .where(f"hits = 2 OR b.size >= {boundary}")
            .where(
                self._is_enough("least(a.reach, b.reach, a.size)", "a.size", "b.size")
            )
            .where(
                self._is_enough(
                    f"((a.size + b.size - ({hamming})) div 2)", "a.size", "b.size"
                )
            )
        )
        pairs = filtered.selectExpr("a.set_id AS a", "b.set_id AS b", "hits").groupBy(
            "a", "b"
        )
        return pairs.agg(F.sum("hits").alias("hits")).where("hits >= 2").drop("hits")

    def _compare(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's `intersection` and `union` sizes and a `similar` flag."""
        compared = with_overlap_sizes(
            *self._tables.store_counted(pairs), self._sets, *self._totals
        )
        is_similar = self._is_enough("intersection", "intersection", "union")
        return compared.withColumn("similar", expr(is_similar))
