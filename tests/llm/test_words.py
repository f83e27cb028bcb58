"""Test text splitting, hashing and batching."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from reelrank.llm.batches import (
    slice_by_bytes,
    map_column,
    to_struct_array,
    sanitize_text_column,
    with_struct_fields,
)
from reelrank.llm.word_cache import TOKEN_ID, WordCache
from reelrank.llm.words import hash_strings, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\x0b\x1c\xa0é\0", max_size=30), min_size=2))
def test_splits_on_ascii_whitespace_only(texts):
    words, counts = split_words(pa.array(texts)[1:])
    expected = [text.encode().split() for text in texts[1:]]
    assert [word.encode() for word in words.to_pylist()] == sum(expected, [])
    assert counts.tolist() == list(map(len, expected))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["abcdefgh", "12345678", "a", "\0"])).map("".join)
    )
)
def test_hashes_are_consistent_and_collision_free(strings):
    hashes = hash_strings(pa.array(strings, pa.string())).tolist()
    assert len(set(hashes)) == len(set(strings)) == len(set(zip(hashes, strings)))


def test_slices_are_bounded_and_do_not_split_oversized_text():
    texts = pa.array(["a" * 1000] * 50 + ["b" * 50_000, None])
    chunks = [texts[row_slice] for row_slice in slice_by_bytes(texts, 5000)]
    assert pa.concat_arrays(chunks) == texts and max(map(len, chunks)) <= 5


def test_cache_reuses_encodings_and_stays_correct_when_full():
    cache_misses = []

    def encode(words):
        cache_misses.extend(words)
        return [np.array(list(word.encode()), TOKEN_ID).tobytes() for word in words]

    cache = WordCache(encode, max_words=4)
    for text in ["a b a", "b c d e f", "a f"]:
        ids, counts = cache.encode(*split_words(pa.array([text, ""])))
        assert bytes(ids.tolist()) == text.replace(" ", "").encode()
        assert counts.tolist() == [len(ids), 0]
    assert cache_misses == list("abcdeff")


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The bytes are intentionally invalid UTF-8.
    invalid_df = spark.range(1).selectExpr("string(X'61FF62') AS text")
    assert invalid_df.select(sanitize_text_column(invalid_df)).first()[0] == "a\ufffdb"


def test_struct_fields_overwrite_existing_columns_and_evaluate_udf_once(spark):
    df = spark.range(3).selectExpr(
        "string(id) AS text", "'old' AS Size", "id AS `odd.name`"
    )
    size_struct = map_column(
        lambda texts: to_struct_array(size=texts), col("text"), "size string"
    )
    filtered = with_struct_fields(df, size_struct).where("size != '1'")
    assert [tuple(row) for row in filtered.collect()] == [("0", 0, "0"), ("2", 2, "2")]
    assert (
        filtered._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )
