"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

Phrase counts come from a word-level suffix tree, truncated at the maximum phrase length.
`prefix_groups` partitions the tree by prefix into groups that fit in a task's memory. Each task
builds the subtrees of one group independently, and a phrase's count is the sum of the leaf counts
under its node. Scoring, pruning and ranking are joins on the table of frequent phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnull, pmod, split, when

from reelrank.execution import group_by_block
from reelrank.functions.arrays import (
    flatten_lists,
    list_lengths,
    list_offsets,
    run_start_indices,
    to_list_array,
)
from reelrank.llm.batches import (
    rebatch_by_text_size,
    sanitize_text_column,
    limit_arrow_batch_size,
)
from reelrank.llm.prefix_groups import PrefixGroups, Suffixes
from reelrank.llm.scratch import TableStore
from reelrank.operators.joins import broadcast_if_small
from reelrank.operators.ordering import top_per_group
from reelrank.sources.storage import new_folder_path
from reelrank.validation import require_at_least, require_columns

MAX_WORDS = 4
MIN_COUNT = 30
SUFFIXES_PER_GROUP = 1_000_000
CHUNK_BYTES = 2 << 20
UNKNOWN_LANGUAGE = "und"
# Number of salt buckets in each successive round of the per-language top-k selection.
_RANKING_PARTITIONS = (4096, 64)
_COUNTS_SCHEMA = "lang string, phrase string, n_words int, count bigint"


def count_phrases(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    suffixes_per_group: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Count phrases of up to `max_words` words that occur at least `min_count` times per language.

    Returns a materialized table of `lang`, `phrase`, `n_words` and `count`, including overlapping
    occurrences. The empty phrase holds the language's total word count. A-Z is lower-cased, and
    phrases never span a line break or any of `.,;:!?`. Words are separated by spaces and tabs.
    `suffixes_per_group` only affects memory usage.

    Texts are never truncated, and duplicate rows are counted again. A null text is treated as empty
    and a null language as `und`. No other column is read, and empty input produces empty output.
    """
    require_columns(docs, ["lang"], "the documents")
    require_at_least(1, max_words=max_words, suffixes_per_group=suffixes_per_group)
    limit_arrow_batch_size(docs.sparkSession)
    lang = when(isnull("lang"), UNKNOWN_LANGUAGE).otherwise(
        sanitize_text_column(docs, "lang")
    )
    texts = docs.select(lang.alias("lang"), sanitize_text_column(docs).alias("text"))
    plan = PrefixGroups.plan(texts, max_words, suffixes_per_group)
    prefix_lengths = plan.prefix_words

    def count_group(pages: pa.Table) -> pa.Table:
        return _count_subtrees(
            pages, max_words, prefix_lengths[pages["group"][0].as_py()], min_count
        )

    pages = texts.mapInArrow(
        partial(_aggregate_suffixes, plan, max_words),
        "group int, lang string, leaves string, totals array<bigint>",
    )
    groups = group_by_block(pages, "group", len(prefix_lengths))
    partial_counts = groups.applyInArrow(count_group, _COUNTS_SCHEMA)
    counts = partial_counts.groupBy("lang", "phrase", "n_words").agg(
        F.sum("count").alias("count")
    )
    frequent = counts.where(f"count >= {min_count} OR n_words = 0")
    return TableStore(new_folder_path(docs.sparkSession, "phrases")).store(frequent)


def score_collocations(counts: DataFrame, absorbed_percent: int = 80) -> DataFrame:
    """Score each multi-word phrase from `count_phrases` by its lowest-scoring two-way split.

    A split's score is the Dice coefficient of its parts, whose counts are `left_count` and
    `right_count`, in millionths and rounded down. Ties go to the first split. A phrase is dropped
    if it is contained in a longer phrase with at least `absorbed_percent` percent of its count.
    `lang_words` is the language's total word count.
    """
    phrases = counts.where("n_words >= 2").withColumn("words", split("phrase", " "))
    splits = phrases.withColumn("cut", expr("explode(sequence(1, n_words - 1))"))
    for side, slice_args in ("left", "1, cut"), ("right", "cut + 1, n_words"):
        part_counts = counts.selectExpr(
            "lang", "phrase AS part", f"count AS {side}_count"
        )
        splits = splits.withColumn(
            "part", expr(f"array_join(slice(words, {slice_args}), ' ')")
        )
        splits = splits.join(part_counts, ["lang", "part"])
    # Decimal literals keep the arithmetic exact beyond 64 bits.
    score = "2000000BD * count div (0BD + left_count + right_count)"
    min_splits = splits.groupBy("lang", "phrase", "n_words", "count").agg(
        expr(f"min(struct({score} AS score, cut, left_count, right_count)) AS weakest")
    )

    subphrases = (
        phrases.where("n_words >= 3")
        .withColumn("length", expr("explode(sequence(2, n_words - 1))"))
        .withColumn("first", expr("explode(sequence(1, n_words - length + 1))"))
        .groupBy("lang", expr("array_join(slice(words, first, length), ' ') AS phrase"))
        .agg(expr("max(count) AS outer_count"))
    )
    retained = min_splits.join(subphrases, ["lang", "phrase"], "left").where(
        f"outer_count IS NULL OR 100BD * outer_count < {absorbed_percent}BD * count"
    )
    lang_totals = counts.where("n_words = 0").selectExpr("lang", "count AS lang_words")
    lang_totals = broadcast_if_small(lang_totals, lang_totals.count())
    return retained.join(lang_totals, "lang").select(
        "lang", "phrase", "n_words", "count", "weakest.*", "lang_words"
    )


def mine_collocations(
    docs: DataFrame,
    per_language: int = 2_000,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    suffixes_per_group: int = SUFFIXES_PER_GROUP,
) -> DataFrame:
    """Return each language's top phrases from `score_collocations`, with a 1-based `rank`.

    Ties are broken by descending count, then by phrase in UTF-8 order. Nulls and duplicate rows are
    handled as in `count_phrases`.
    """
    require_at_least(1, per_language=per_language)
    candidates = score_collocations(
        count_phrases(docs, max_words, min_count, suffixes_per_group)
    )
    order = [desc("score"), desc("count"), "phrase"]
    for num_buckets in _RANKING_PARTITIONS:
        salted = candidates.withColumn("lane", pmod(F.hash("phrase"), num_buckets))
        candidates = top_per_group(salted, ["lang", "lane"], order, per_language).drop(
            "lane", "rank"
        )
    return top_per_group(candidates, ["lang"], order, per_language)


def _aggregate_suffixes(
    plan: PrefixGroups, depth: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a page per chunk, group and language: newline-joined distinct suffixes and counts."""
    for chunk in rebatch_by_text_size(batches, CHUNK_BYTES):
        suffixes = Suffixes.of(chunk)
        groups = plan.groups_of(suffixes, TaskContext.get().partitionId())
        page_keys = (groups.astype(np.int64) << 32) + suffixes.langs
        leaves = pa.table({"page": page_keys, "leaf": suffixes.spelled(depth)})
        leaves = leaves.group_by(["page", "leaf"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        order = np.argsort(leaves["page"].to_numpy())
        page_keys, leaf_counts = (
            leaves[name].to_numpy()[order] for name in ("page", "count_all")
        )
        page_starts = run_start_indices(page_keys)
        page_sizes = np.diff(page_starts, append=len(page_keys))
        lines = to_list_array(leaves["leaf"].combine_chunks().take(order), page_sizes)
        columns = {
            "group": (page_keys[page_starts] >> 32).astype(np.int32),
            "lang": suffixes.lang_names.take(page_keys[page_starts].astype(np.int32)),
            "leaves": pc.binary_join(lines, "\n"),
            "totals": to_list_array(leaf_counts, page_sizes),
        }
        yield pa.record_batch(columns)


def _count_subtrees(
    pages: pa.Table, depth: int, prefix_length: int, min_count: int
) -> pa.Table:
    """Build a group's subtrees breadth-first from one root per language and return node counts.

    At depth `prefix_length` and deeper, all of a node's leaves are in this group, so infrequent
    nodes are pruned along with their descendants. Shallower nodes also have leaves in other groups,
    so their partial counts are always emitted.
    """
    lines = pc.split_pattern(pages["leaves"].combine_chunks(), "\n").flatten()
    leaves = pc.split_pattern(lines, " ")
    leaf_counts = flatten_lists(pages["totals"])
    lengths = list_lengths(leaves)
    word_ids = leaves.flatten().dictionary_encode().indices.to_numpy()
    encoded_langs = pages["lang"].combine_chunks().dictionary_encode()
    lang_ids = np.repeat(
        encoded_langs.indices.to_numpy(), list_lengths(pages["totals"])
    )

    starts = list_offsets(lengths)
    active_leaves = np.arange(len(leaves))
    path_keys = lang_ids
    levels = []
    for level in range(depth + 1):
        node_ids = np.unique(path_keys, return_inverse=True)[1]
        counts, sample_leaves = np.zeros((2, node_ids.max(initial=-1) + 1), np.int64)
        np.add.at(counts, node_ids, leaf_counts[active_leaves])
        sample_leaves[node_ids] = active_leaves
        keep_mask = counts >= (min_count if level >= prefix_length else 0)
        sample_leaves = sample_leaves[keep_mask]
        columns = {
            "lang": encoded_langs.dictionary.take(lang_ids[sample_leaves]),
            "phrase": _first_words(leaves.take(sample_leaves), level),
            "n_words": np.full(len(sample_leaves), level, np.int32),
            "count": counts[keep_mask],
        }
        levels.append(pa.table(columns))
        descend_mask = keep_mask[node_ids] & (lengths[active_leaves] > level)
        active_leaves = active_leaves[descend_mask]
        path_keys = (node_ids[descend_mask] << 32) + word_ids[
            starts[active_leaves] + level
        ]
    return pa.concat_tables(levels)


def _first_words(leaves: pa.Array, count: int) -> pa.Array:
    if not count:
        return pa.repeat("", len(leaves))
    return pc.binary_join(pc.list_slice(leaves, 0, count), " ")
