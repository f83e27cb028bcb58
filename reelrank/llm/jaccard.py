"""Near-duplicate detection using an exact Jaccard similarity join on word shingle sets.

Text is ASCII-lowercased and split on ASCII whitespace. A document's shingle set holds its distinct
n-grams of `shingle_words` words; a shorter document has a single shingle of all its words. Two
documents are linked if their Jaccard similarity is at least `threshold`. Null or blank text has an
empty set and is never linked. Each row is treated as a separate document, even if its id is null or
duplicated. Shingles are compared by their 64-bit hashes.

Two lossless reductions run before the join in `set_join`. First, documents with identical sets are
collapsed into one *equivalence class*. Second, a set is pruned if more than 1 - threshold of its
shingles are unique to it, since it cannot match any other. For most documents, counting shingles in
only part of the hash range is enough to prove this.
"""

from __future__ import annotations

import uuid
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    monotonically_increasing_id,
    struct,
)

from reelrank.llm.batches import sanitize_text_column
from reelrank.llm.components import connected_components
from reelrank.llm.scratch import TableStore, scratch_tables
from reelrank.llm.set_join import SetJoin
from reelrank.llm.shingles import shingle_set
from reelrank.operators.joins import prepare_lookup, broadcast_if_small
from reelrank.operators.ordering import top_per_group
from reelrank.sources.storage import materialize, materialize_with_count
from reelrank.validation import require_at_least, require_columns

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Fraction of the hash range sampled by the prefilter, as a multiple of 1 - threshold.
_PREFILTER_MARGIN = 1.6
_NO_DICTIONARY_OPTIONS = {"parquet.enable.dictionary": False}


class JaccardLinks(NamedTuple):
    """The full similarity join result, without expanding exact duplicates into pairs."""

    members: DataFrame
    links: DataFrame


def _as_fraction(threshold: float) -> Fraction:
    if not 0.5 < threshold <= 1:
        raise ValueError(f"threshold must be above 0.5 and at most 1, got {threshold}")
    return Fraction(threshold).limit_denominator(1_000_000)


def _filter_by_id(
    docs: DataFrame, ids: DataFrame, id_count: int, how: str
) -> DataFrame:
    """Filter `docs` with a null-safe semi or anti join against `id_count` materialized ids."""
    lookup_df = broadcast_if_small(
        ids.select(col("doc_id").alias("listed")), id_count, row_bytes=8
    )
    return docs.join(lookup_df, docs["doc_id"].eqNullSafe(lookup_df["listed"]), how)


def _compute_shingle_sets(
    docs: DataFrame, shingle_words: int, sample_fraction: float
) -> DataFrame:
    shingle_struct = shingle_set(
        sanitize_text_column(docs), shingle_words, sample_fraction
    ).alias("described")
    return docs.select("doc_id", shingle_struct).select("doc_id", "described.*")


def _build_equivalence_classes(
    docs: DataFrame, shingle_words: int, threshold: Fraction, tables: TableStore
) -> tuple[DataFrame, DataFrame]:
    """Return (doc_id, size, fingerprint) for every row, and the candidate classes for the join.

    Each class has a set_id, its smallest doc_id, and its size, fingerprint and shingles.
    """
    require_columns(docs, ["doc_id", "text"], "docs")
    require_at_least(1, shingle_words=shingle_words)
    docs = docs.select("doc_id", "text")
    row_id = monotonically_increasing_id()
    sampled_sets = _compute_shingle_sets(
        docs, shingle_words, _PREFILTER_MARGIN * float(1 - threshold)
    )
    rows = tables.store(sampled_sets.withColumn("row", row_id), _NO_DICTIONARY_OPTIONS)

    unique_shingle_counts = (
        rows.selectExpr("row", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(F.min("row").alias("row"), count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("row")
        .agg(count("*").alias("private"))
    )
    numerator, denominator = threshold.as_integer_ratio()
    candidates = (
        rows.join(unique_shingle_counts, "row", "left")
        .where(
            f"size > 0 AND (size - coalesce(private, 0)) * {denominator} >= {numerator} * size"
        )
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    candidate_docs = _filter_by_id(
        docs, *tables.store_counted(candidates.select("doc_id")), "left_semi"
    )
    # The semi join keeps every row of a duplicated id, so deduplicate again by fingerprint.
    full_sets = _compute_shingle_sets(candidate_docs, shingle_words, 1.0)
    classes = top_per_group(
        full_sets, ["fingerprint"], [asc_nulls_last("doc_id")], 1
    ).drop("rank")
    classes = tables.store(classes.withColumn("set_id", row_id), _NO_DICTIONARY_OPTIONS)
    return rows.select("doc_id", "size", "fingerprint"), classes.where("size > 0")


def _with_representatives(
    rows: DataFrame, linked_classes: DataFrame | None = None
) -> DataFrame:
    """Add a `leader` column: the (doc_id, fingerprint) with the smallest id in each row's group.

    A group is one equivalence class, or all classes (doc_id, fingerprint) that share a `component`
    in `linked_classes`.
    """
    sort_key = "struct(doc_id IS NULL AS nameless, doc_id, fingerprint)"
    candidates = rows.selectExpr("fingerprint", f"{sort_key} AS leader")
    if linked_classes is not None:
        component_reps = linked_classes.groupBy("component").agg(
            expr(f"min({sort_key}) AS leader")
        )
        candidates = candidates.union(
            linked_classes.join(prepare_lookup(component_reps), "component").select(
                candidates.columns
            )
        )
    class_reps = candidates.groupBy("fingerprint").agg(F.min("leader").alias("leader"))
    joined_df = rows.join(prepare_lookup(class_reps), "fingerprint")
    return joined_df.withColumn("leader", expr(f"if(size = 0, {sort_key}, leader)"))


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, threshold: float, boundary: int | None
) -> DataFrame:
    ratio = _as_fraction(threshold)
    with scratch_tables(docs.sparkSession, "jaccard") as tables:
        rows, classes = _build_equivalence_classes(docs, shingle_words, ratio, tables)
        edges = SetJoin(classes, ratio, tables).spanning_links(boundary)
        components = connected_components(edges, tables).withColumnRenamed(
            "node", "set_id"
        )
        linked_classes = classes.select("set_id", "doc_id", "fingerprint").join(
            components, "set_id"
        )
        return materialize(
            _with_representatives(rows, linked_classes), "near-duplicates"
        )


def jaccard_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    boundary: int | None = None,
) -> DataFrame:
    """Return doc_id, n_shingles and component_id for each row of `docs` (doc_id, text).

    `component_id` is the smallest id in the row's connected component, and is null only if every id
    in the component is null. `boundary` overrides the set size at which the join switches strategy.

    Null or blank text has no shingles and forms a singleton component. Texts are never truncated,
    duplicate rows are preserved, other columns are ignored, and empty input gives an empty result.
    """
    grouped_df = _group_near_duplicates(docs, shingle_words, threshold, boundary)
    return grouped_df.selectExpr(
        "doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
    )


def jaccard_links(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    boundary: int | None = None,
) -> JaccardLinks:
    """Return class `members` (doc_id, n_shingles, class_id) and all `links` between classes.

    A class is identified by its smallest doc_id. Each link has class_id (the smaller set),
    other_class_id, and their intersection and union sizes. The link count is quadratic in the number
    of mutually similar texts; `jaccard_components` avoids enumerating all of those pairs.
    """
    ratio = _as_fraction(threshold)
    with scratch_tables(docs.sparkSession, "jaccard") as tables:
        rows, classes = _build_equivalence_classes(docs, shingle_words, ratio, tables)
        members = _with_representatives(rows).selectExpr(
            "doc_id", "size AS n_shingles", "leader.doc_id AS class_id"
        )
        class_ids = classes.select("set_id", "doc_id")
        links = SetJoin(classes, ratio, tables).links(boundary)
        for join_key, output_col in ("a", "class_id"), ("b", "other_class_id"):
            links = links.join(class_ids.toDF(join_key, output_col), join_key)
        links = links.select("class_id", "other_class_id", "intersection", "union")
        return JaccardLinks(
            materialize(members, "classes"), materialize(links, "links")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each connected component.

    Components are those of `jaccard_components`, and retained rows are unchanged. Duplicate rows
    collapse to one copy. Rows with null or blank text are never linked, so they are all retained.
    """
    grouped_df = _group_near_duplicates(
        docs, shingle_words, threshold, None
    ).withColumn(
        "leads", expr("doc_id <=> leader.doc_id AND fingerprint = leader.fingerprint")
    )
    id_stats = grouped_df.groupBy("doc_id").agg(
        count("*").alias("rows"), F.max("leads").alias("leads")
    )
    duplicate_ids, id_count = materialize_with_count(
        id_stats.where("rows > 1 OR NOT leads"), "duplicate-ids"
    )
    retained_df = _filter_by_id(docs, duplicate_ids, id_count, "left_anti")
    ambiguous_ids = duplicate_ids.where("leads")
    if ambiguous_ids.isEmpty():
        return retained_df

    # An id shared by several rows cannot identify the representative, so also match on fingerprint.
    key_col = f"_{uuid.uuid4().hex}"
    ambiguous_df = _filter_by_id(docs, ambiguous_ids, id_count, "left_semi")
    fingerprint = shingle_set(sanitize_text_column(docs), shingle_words, 0)[
        "fingerprint"
    ]
    ambiguous_df = ambiguous_df.withColumn(
        key_col, struct("doc_id", fingerprint.alias("fingerprint"))
    )
    deduped_df = top_per_group(
        ambiguous_df, [key_col], ["text"], 1, f"{key_col}_rank"
    ).drop(f"{key_col}_rank")
    representative_keys = grouped_df.where("leads").select(
        struct("doc_id", "fingerprint").alias(key_col)
    )
    return retained_df.unionByName(
        deduped_df.join(representative_keys.distinct(), key_col, "left_semi").drop(
            key_col
        )
    )
