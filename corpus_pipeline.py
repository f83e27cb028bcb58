"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage is a function of (spark, docs, data_dir) and processes the previous stage's full output.
All stages except the last return rows of `docs` unchanged, including any extra columns. The quality
and language models are fitted at run time on their stage's input. Text is never truncated, null
text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from reelrank.llm.jaccard import drop_near_duplicates
from reelrank.llm.language import fit_language_model, filter_by_language
from reelrank.llm.packing import pack_documents
from reelrank.llm.quality import fit_quality_model, filter_by_quality
from reelrank.llm.tables import (
    hash_file_metadata,
    ensure_min_partitions,
    load_packing_tokenizer,
    read_corpus_table,
)
from reelrank.session import get_session
from reelrank.sources.storage import (
    materialize,
    removing_intermediates,
    scratch_folder,
    write_with_metrics,
    write_table,
)
from reelrank.sources.versioned import VersionedFolder

logger = logging.getLogger(__name__)

Languages = Sequence[str] | None
# Executor heaps are at their peak after the preceding join, so packing uses a small word cache.
_CACHED_WORDS = 125_000


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the `labels` table.

    Classification uses only the text, so duplicates get the same result. Training needs both good
    and bad labels; otherwise all documents are kept and a warning is emitted.
    """
    docs = ensure_min_partitions(docs)
    labels = read_corpus_table(spark, data_dir, "labels")
    return filter_by_quality(docs, fit_quality_model(docs, labels))


def filter_language(
    spark: SparkSession, docs: DataFrame, data_dir: str, languages: Languages = None
) -> DataFrame:
    """Drop documents that contain no letters or whose detected language is not in `languages`.

    `languages` defaults to all values of the `lang` column; requesting any other raises ValueError.
    If no document has a language label, all documents are kept. Classification uses only the text,
    so duplicates get the same result, and ties are broken by language sort order.
    """
    docs = ensure_min_partitions(docs)
    model = fit_language_model(docs)
    if unknown := set(languages or ()) - set(model.languages):
        raise ValueError(
            f"no document to learn {sorted(unknown)} from; found {model.languages}"
        )
    return filter_by_language(docs, model, languages) if model.languages else docs


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% Jaccard similarity on five-word shingles).

    The smallest id is kept, with null ids sorted last. Duplicate rows are reduced to one copy, and
    texts without words never match other documents.
    """
    return drop_near_duplicates(ensure_min_partitions(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences, one row each with its token ids and segments.

    Every row is packed, including empty and duplicate ones, and ends with the end-of-document id.
    Documents of equal length are placed in id order.
    """
    return pack_documents(
        ensure_min_partitions(docs), load_packing_tokenizer(cached_words=_CACHED_WORDS)
    )


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("packing", pack),
]


def _build_stages(languages: Languages) -> list[tuple[str, Callable[..., DataFrame]]]:
    return list(
        dict(STAGES, language=partial(filter_language, languages=languages)).items()
    )


def run(spark: SparkSession, sf_dir: str, languages: Languages = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed sequences.

    Each stage is materialized to shared storage, so losing an executor only reruns its tasks from
    the current stage. Only the final stage's output is retained.
    """
    *filter_stages, (last_name, last_stage) = _build_stages(languages)
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_folder(spark, "corpus") as scratch_dir:
        for name, stage in filter_stages:
            with removing_intermediates():
                docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def run_with_checkpoints(
    spark: SparkSession, data_dir: str, checkpoint_dir: str, languages: Languages = None
) -> DataFrame:
    """Run the pipeline, checkpointing each stage's output and row count under `checkpoint_dir`.

    Rerunning after an interruption skips the completed stages. Raises ValueError if a checkpoint
    was created from different input files or languages.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    fingerprint = [
        hash_file_metadata(docs),
        hash_file_metadata(labels),
        *sorted(languages or ()),
    ]
    for name, stage in _build_stages(languages):
        checkpoint = VersionedFolder(spark, f"{checkpoint_dir}/{name}")
        if not checkpoint.folders():
            with removing_intermediates(), checkpoint.new_version(
                inputs=fingerprint
            ) as draft:
                output_df = stage(spark, docs, data_dir)
                draft.notes.update(
                    write_with_metrics(output_df, draft.path, rows=count("*"))[1]
                )
        metadata = checkpoint.notes()
        if metadata["inputs"] != fingerprint:
            raise ValueError(
                f"{checkpoint_dir} holds progress on other documents or settings"
            )
        logger.info("stage %s gave %d rows", name, metadata["rows"])
        docs = spark.read.parquet(checkpoint.folder())
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--tables", required=True, help="folder of the documents and labels tables"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the packed sequences"
    )
    parser.add_argument(
        "--progress", help="folder for finished stages; a rerun resumes from it"
    )
    parser.add_argument(
        "--languages", nargs="+", help="those to keep; by default all that occur"
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or get_session()
    with removing_intermediates():
        if args.progress:
            sequences = run_with_checkpoints(
                spark, args.tables, args.progress, args.languages
            )
        else:
            sequences = run(spark, args.tables, args.languages)
        sequences.write.parquet(args.output)


if __name__ == "__main__":
    main()
