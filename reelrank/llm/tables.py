"""Helpers for the corpus tables (`<name>.parquet` in one directory) and tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, coalesce, col, crc32, lit

from reelrank.llm.tokenization import DocumentTokenizer

PIECE_MODEL_FILE = "piece_bpe_32k.model"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
NUM_FOLDS = 5


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: documents, labels, pages, embeddings or benchmark."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def hash_file_metadata(df: DataFrame) -> int | None:
    """Hash the paths, sizes and modification times of a table's files without reading any text."""
    metadata_cols = (
        "_metadata.file_path, _metadata.file_size, _metadata.file_modification_time"
    )
    file_hashes = df.selectExpr(f"xxhash64({metadata_cols}) AS file").distinct()
    return file_hashes.select(bit_xor("file")).first()[0]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if `df` has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def is_held_out() -> Column:
    """Return whether a row's doc_id is in the 20% holdout split, which no model is trained on."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(tokenizer_dir, name)


def load_packing_tokenizer(
    tokenizer_dir: str | None = None, **kwargs: int
) -> DocumentTokenizer:
    """Load the tokenizer used to pack training sequences."""
    path = tokenizer_path(PACKING_TOKENIZER_FILE, tokenizer_dir)
    return DocumentTokenizer(path, END_OF_DOCUMENT_ID, **kwargs)
