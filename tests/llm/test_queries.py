"""Test the predefined corpus queries and the corpus pipeline on the sample tables."""

import hashlib
import re
import zlib
from html.parser import HTMLParser

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from reelrank.llm import queries
from reelrank.llm.tables import PIECE_MODEL_FILE, tokenizer_path
from reelrank.sources.storage import materialize
from reelrank.sources.versioned import VersionedFolder
from tests.helpers import (
    assert_same_rows,
    rows_of,
    run_queries_concurrently,
    stop_at_marker,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    apply_random_edits,
    make_junk_text,
    make_prose,
)
from tests.llm.test_packing import reference_tokens

TABLES = ("benchmark", "documents", "embeddings", "labels", "pages")
SQL_BY_QUERY = {
    queries.near_duplicate_components: queries.NEAR_DUPLICATE_COMPONENTS_SQL,
    queries.backoff_scores: queries.BACKOFF_SCORES_SQL,
    queries.integer_top_matches: queries.INTEGER_TOP_MATCHES_SQL,
    queries.nearest_embeddings: queries.NEAREST_EMBEDDINGS_SQL,
    queries.url_verdicts: queries.URL_VERDICTS_SQL,
    queries.kept_words: queries.KEPT_WORDS_SQL,
    queries.benchmark_matches: queries.BENCHMARK_MATCHES_SQL,
    queries.top_collocations: queries.TOP_COLLOCATIONS_SQL,
}
QUERIES_WITHOUT_SQL = (
    corpus_pipeline.run,
    queries.quality_scores,
    queries.document_languages,
    queries.piece_round_trip,
    queries.packed_pieces,
    queries.page_texts,
)


@pytest.fixture(scope="module")
def result_of(spark, medium_dir):
    results = run_queries_concurrently(
        spark, medium_dir, [*SQL_BY_QUERY, *QUERIES_WITHOUT_SQL]
    )
    return lambda query: results[query].result()


@pytest.fixture(scope="module")
def docs(medium_dir):
    return pd.read_parquet(f"{medium_dir}/documents.parquet")


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(result_of, medium_dir, query):
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{medium_dir}/{table}.parquet'"
        )
    expected = connection.execute(SQL_BY_QUERY[query])
    actual = result_of(query)
    assert actual.column_names == [column[0] for column in expected.description]
    assert_same_rows([row.values() for row in actual.to_pylist()], expected.fetchall())


def held_out(result, docs):
    rows = docs.merge(result.to_pandas(), validate="1:1")
    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % id_) % 5 == 0 for id_ in docs.doc_id
    ]
    return rows[rows.held_out]


def test_quality_accuracy_on_held_out_documents(result_of, docs, medium_dir):
    rows = held_out(result_of(queries.quality_scores), docs)
    rows = rows.merge(pd.read_parquet(f"{medium_dir}/labels.parquet"))
    assert (rows.predicted == rows.quality).mean() >= 0.98


def test_language_accuracy_on_held_out_documents(result_of, docs):
    rows = held_out(result_of(queries.document_languages), docs)
    assert (rows.lang_pred == rows.lang).mean() >= 0.98


def test_held_out_labels_do_not_leak_into_scores(
    spark, result_of, docs, medium_dir, tmp_path
):
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    for name, table, column, flipped in (
        ("labels", labels, "quality", 1 - labels.quality),
        ("documents", docs, "lang", "other"),
    ):
        is_held_out = [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in table.doc_id]
        relabeled = table.assign(**{column: table[column].mask(is_held_out, flipped)})
        relabeled.to_parquet(tmp_path / f"{name}.parquet")
    for query in queries.quality_scores, queries.document_languages:
        baseline = [row.values() for row in result_of(query).to_pylist()]
        assert_same_rows(query(spark, str(tmp_path)).collect(), baseline)


def test_round_trip_digests_match_sentencepiece(result_of, docs):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL_FILE))
    expected = []
    for doc_id, ids in zip(docs.doc_id, tokenizer.encode(docs.text.tolist())):
        texts = ",".join(map(str, ids)), tokenizer.decode(ids)
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((doc_id, len(ids), *digests))
    actual = result_of(queries.piece_round_trip).to_pylist()
    assert_same_rows([row.values() for row in actual], expected)


def test_packed_pieces_cover_all_tokens_with_little_padding(result_of, docs):
    pieces = result_of(queries.packed_pieces).to_pandas()
    tokens = dict(zip(docs.doc_id, reference_tokens(docs.text)))
    for row in pieces.itertuples():
        assert row.ids_crc32 == zlib.crc32(
            tokens[row.doc_id][4 * row.start :][: 4 * row.length]
        )
    for group_col, offset_col in ("doc_id", "start"), ("sequence_id", "offset"):
        ordered = pieces.sort_values([group_col, offset_col])
        assert (
            ordered.groupby(group_col).length.cumsum()
            == ordered[offset_col] + ordered.length
        ).all()
    doc_lengths = pieces.groupby("doc_id").length.sum()
    assert doc_lengths.to_dict() == {
        doc_id: len(ids) // 4 for doc_id, ids in tokens.items()
    }
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert sequence_lengths.max() <= 4096 and sequence_lengths.mean() > 0.99 * 4096


class VisibleTextParser(HTMLParser):
    """Reference parser that extracts visible text from well-formed HTML with no hidden elements."""

    def __init__(self, page):
        super().__init__()
        self.text, self.is_shown = "", True
        self.feed(page)

    def handle_starttag(self, tag, attributes):
        self.is_shown = tag not in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.is_shown = True

    def handle_data(self, data):
        self.text += data * self.is_shown


def test_page_text_keeps_menu_and_footer_but_strips_scripts_and_tags(
    result_of, medium_dir
):
    actual = result_of(queries.page_texts).to_pandas()
    pages = pd.read_parquet(f"{medium_dir}/pages.parquet").merge(
        actual, "left", "page_id"
    )
    for page, text in zip(pages.html, pages.text):
        assert re.sub(r"[\s*]", "", text) == re.sub(
            r"[\s*]", "", VisibleTextParser(page).text
        )
        assert (
            text.startswith("* ")
            and "©" in text
            and "track(" not in text
            and "</" not in text
        )


def test_pipeline_packs_deduplicated_high_quality_documents(
    result_of, docs, medium_dir
):
    pieces = result_of(corpus_pipeline.run)["pieces"].combine_chunks().flatten()
    docs = docs.assign(kept=np.isin(docs.doc_id, pieces.field("doc_id")))
    assert docs.text[docs.kept].is_unique
    labeled = docs.drop_duplicates("text").merge(
        pd.read_parquet(f"{medium_dir}/labels.parquet")
    )
    retention_rates = labeled.groupby("quality").kept.mean()
    assert retention_rates[0] <= 0.02 and retention_rates[1] >= 0.9


def test_each_stage_drops_only_its_target_rows(spark, tmp_path):
    clean = {n: make_prose(n, 100) for n in range(60)}
    junk = {n: make_junk_text(n, 100) for n in range(60, 90)}
    non_alpha = {90: "123 456 " * 50}
    duplicates = {91: clean[1], 92: apply_random_edits(clean[2], 1, 1)}
    texts = clean | junk | non_alpha | duplicates
    ids, quality = list(texts), [int(doc_id not in junk) for doc_id in texts]
    pq.write_table(
        pa.table({"doc_id": ids, "quality": quality}), tmp_path / "labels.parquet"
    )
    table = pa.table({"doc_id": ids, "text": list(texts.values()), "score": ids})
    docs = spark.createDataFrame(table).selectExpr(
        "*", "if(doc_id = 3, NULL, 'north') AS lang"
    )

    columns = docs.columns
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES, [junk, non_alpha, duplicates]
    ):
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        ids = [doc_id for doc_id in ids if doc_id not in dropped]
        assert docs.columns == columns
        assert rows_of(docs, "doc_id", "text", "score") == [
            (n, texts[n], n) for n in ids
        ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, small_dir, name, stage):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, make_prose(1, 100_000)], start=-20),
        *[(None, "no id")] * 2,
    ]
    conflicting_cols = (
        f"0 AS {column}" for column in ("score", "group", "size", "quality", "features")
    )
    docs = make_docs_df(spark, rows).selectExpr(
        "*", "if(doc_id < -12, 'odd', NULL) lang", *conflicting_cols
    )
    result = stage(spark, docs, small_dir)
    alpha_rows = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    if name == "packing":
        first_pieces = result.selectExpr("inline(pieces)").where("start = 0")
        assert rows_of(first_pieces, "doc_id") == rows_of(docs, "doc_id")
    elif name == "language":
        assert (
            set(alpha_rows[:5])
            <= set(rows_of(result, "doc_id", "text"))
            <= set(alpha_rows)
        )
    else:
        assert rows_of(result) == rows_of(
            docs if name == "quality" else docs.distinct()
        )


@pytest.mark.parametrize("quality", [0, 1])
def test_quality_stage_keeps_all_documents_with_single_class_labels(
    spark, tmp_path, caplog, quality
):
    labels = pa.table({"doc_id": range(9), "quality": [quality] * 9})
    pq.write_table(labels, tmp_path / "labels.parquet")
    docs = make_docs_df(spark, [(n, make_prose(n, 50)) for n in range(20)])
    assert rows_of(
        corpus_pipeline.filter_quality(spark, docs, str(tmp_path))
    ) == rows_of(docs)
    assert "needs good and bad examples" in caplog.text


def test_language_stage_keeps_requested_languages(spark):
    docs = make_docs_df(
        spark, [(n, make_prose(n, 50, ("north", "south")[n % 2])) for n in range(6)]
    )
    docs = docs.selectExpr("*", "get(array('north', 'south'), int(doc_id)) AS lang")
    stage = dict(corpus_pipeline._build_stages(["south"]))["language"]
    assert rows_of(stage(spark, docs, ""), "doc_id") == [(1,), (3,), (5,)]
    with pytest.raises(ValueError, match="no document to learn"):
        corpus_pipeline.filter_language(spark, docs, "", ["west"])


def test_pipeline_writes_empty_output_for_empty_tables(
    spark, medium_dir, tmp_path, monkeypatch
):
    for table in TABLES:
        empty = pq.read_schema(f"{medium_dir}/{table}.parquet").empty_table()
        pq.write_table(empty, tmp_path / f"{table}.parquet")
    monkeypatch.setattr(
        "sys.argv", f"pipeline --tables {tmp_path} --output {tmp_path}/out".split()
    )
    corpus_pipeline.main()
    assert spark.read.parquet(f"{tmp_path}/out").collect() == []


def test_pipeline_resumes_from_checkpoint_only_if_input_is_unchanged(spark, tmp_path):
    texts = [*(make_prose(n, 60) for n in range(20)), make_prose(0, 60), "123"]
    documents = pa.table({"doc_id": range(22), "text": texts, "lang": ["north"] * 22})
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [1], "quality": [1]}), tmp_path / "labels.parquet"
    )
    checkpoint_dir = tmp_path / "progress"
    with stop_at_marker(lambda path, notes: "/language/" in path):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), str(checkpoint_dir))
    committed_paths = set(checkpoint_dir.glob("quality/*"))

    sequences = corpus_pipeline.run_with_checkpoints(
        spark, str(tmp_path), str(checkpoint_dir)
    )
    first_pieces = sequences.selectExpr("inline(pieces)").where("start = 0")
    assert rows_of(first_pieces, "doc_id") == [(n,) for n in range(20)]
    assert set(checkpoint_dir.glob("quality/*")) == committed_paths
    stages = (
        VersionedFolder(spark, f"{checkpoint_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert [stage.notes()["rows"] for stage in stages][:3] == [22, 21, 20]

    pq.write_table(documents[:5], tmp_path / "documents.parquet")
    with pytest.raises(ValueError, match="other documents"):
        corpus_pipeline.run_with_checkpoints(spark, str(tmp_path), str(checkpoint_dir))
