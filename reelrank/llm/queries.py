"""Predefined queries over a directory of corpus tables, each a function of (spark, data_dir).

Where a result can be expressed in SQL, a constant next to the query holds a DuckDB reference
implementation, written for clarity rather than scale. The tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, regexp_replace, sha2, trim

from reelrank.execution import create_local_df
from reelrank.llm.backoff import score_leave_one_out
from reelrank.llm.exact_search import exact_top_k
from reelrank.llm.html_text import extract_text
from reelrank.llm.jaccard import jaccard_components
from reelrank.llm.language import fit_language_model, identify_language
from reelrank.llm.lexical_search import build_index, search
from reelrank.llm.packing import explode_pieces, pack_documents
from reelrank.llm.phrases import mine_collocations
from reelrank.llm.piece_model import PieceModel
from reelrank.llm.pieces import decode_pieces, encode_pieces
from reelrank.llm.quality import fit_quality_model, score_quality
from reelrank.llm.quantized_search import quantized_neighbours
from reelrank.llm.substrings import remove_duplicate_substrings
from reelrank.llm.tables import (
    PIECE_MODEL_FILE,
    is_held_out,
    ensure_min_partitions,
    load_packing_tokenizer,
    read_corpus_table,
    tokenizer_path,
)
from reelrank.llm.url_filter import apply_url_rules
from reelrank.llm.vector_grid import filter_finite_vectors

URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels that are not held out."""
    docs = _read_documents(spark, data_dir)
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    scored = score_quality(docs, fit_quality_model(docs, train_labels))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
), held AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text_order,
        lead(word, 2) OVER text_order, lead(word, 3) OVER text_order) AS shingle
    FROM placed
    WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 4 <= n
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN held USING (doc_id) GROUP BY 1
), common AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
    FROM held x JOIN held y USING (shingle) GROUP BY 1, 2
), links AS (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY 1, 2
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on four-word shingles."""
    return jaccard_components(
        _read_documents(spark, data_dir), shingle_words=4, threshold=0.85
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    model = PieceModel.load(tokenizer_path(PIECE_MODEL_FILE))
    encoded = encode_pieces(_read_documents(spark, data_dir), model)
    return decode_pieces(encoded, model).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(btrim(to_json(ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


INTEGER_TOP_MATCHES_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_dot_product(q.vector, r.vector)::BIGINT AS score
    FROM vectors q JOIN vectors r ON q.vec_id != r.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""


def integer_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every 50th id's top 5 other vectors by exact dot product, after 1/256 quantization."""
    vectors = filter_finite_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    quantized_embedding = expr("transform(embedding, x -> floor(256 * double(x)))")
    quantized = vectors.withColumn("embedding", quantized_embedding)
    return exact_top_k(quantized.where("vec_id % 50 = 0"), quantized, k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on those that are not held out."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_language(
        docs, fit_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
), scored AS (
    SELECT q.vec_id AS query_id, r.vec_id, list_dot_product(q.vector, r.vector) AS score
    FROM vectors q JOIN vectors r ON q.vec_id != r.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every 20th id's 20 nearest neighbours by inner product, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return quantized_neighbours(embeddings.where("vec_id % 20 = 0"), embeddings, k=20)


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
located AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), decided AS (
    SELECT p.host, p.path, r.host || r.path AS rule, r.verdict
    FROM (SELECT DISTINCT host, path FROM located) p
    JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY p.host, p.path ORDER BY length(rule) DESC) = 1
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM located LEFT JOIN decided USING (host, path)
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under URL_RULES. Pages that match no rule are allowed."""
    rules = create_local_df(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    verdicts = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    pieces = explode_pieces(
        pack_documents(_read_documents(spark, data_dir), load_packing_tokenizer())
    )
    checksum = crc32("tokens").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


BACKOFF_SCORES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS w, unnest(range(len(words))) AS place FROM worded
), trigrams AS (
    SELECT *, lag(w, 2) OVER text_order AS u, lag(w, 1) OVER text_order AS v
    FROM placed WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY w) - count(*) OVER (PARTITION BY doc_id, w) AS c1,
        count(v) OVER (PARTITION BY v, w) - count(v) OVER (PARTITION BY doc_id, v, w) AS c2,
        count(u) OVER (PARTITION BY u, v, w) - count(u) OVER (PARTITION BY doc_id, u, v, w) AS c3
    FROM trigrams
), scored AS (
    SELECT doc_id, CASE
        WHEN c3 > 0 THEN c3 / lag(c2) OVER text_order
        WHEN c2 > 0 THEN pow(0.4, least(place, 2) - 1) * c2 / lag(c1) OVER text_order
        WHEN c1 > 0 THEN pow(0.4, least(place, 2)) * c1 / c0
        ELSE pow(0.4, least(place, 2) + 1) / (c0 + 1) END AS score
    FROM elsewhere WINDOW text_order AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log10_score,
    avg(log10(score)) AS log10_per_word, pow(10, -log10_per_word) AS perplexity
FROM worded LEFT JOIN scored USING (doc_id) GROUP BY 1
"""


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's trigram score and perplexity under the model of all other documents."""
    return score_leave_one_out(_read_documents(spark, data_dir), order=3)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text, preserving its layout."""
    pages = ensure_min_partitions(read_corpus_table(spark, data_dir, "pages"))
    return extract_text(pages).select("page_id", "url", "text")


KEPT_WORDS_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead = 13 AS is_whole
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, is_whole AND min(doc_id) OVER (PARTITION BY run) < doc_id AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS goes
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM worded LEFT JOIN covered USING (doc_id) GROUP BY 1
"""


def kept_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents; return word counts and a hash of what remains."""
    # Collapse whitespace, skipping matches that are already a single space.
    normalized_text = regexp_replace("text", r"\s(?:\s+|(?<! ))", " ")
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_words=13
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )


BENCHMARK_MATCHES_SQL = r"""
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, text FROM documents
    UNION ALL
    SELECT false, item_id, text FROM benchmark
), terms AS (
    SELECT is_document, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY id) AS n
    FROM terms WHERE is_document GROUP BY id, term
), sizes AS (
    SELECT count(DISTINCT doc_id) AS docs, sum(tf) AS words FROM postings
), scored AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * docs + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // words)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE NOT is_document)
    JOIN postings USING (term), sizes
    GROUP BY 1, 2
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 50
"""


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    items = read_corpus_table(spark, data_dir, "benchmark").withColumnRenamed(
        "item_id", "query_id"
    )
    matches = search(build_index(_read_documents(spark, data_dir)), items, k=50)
    return matches.withColumnRenamed("query_id", "item_id")


TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), runs AS (
    SELECT lang, size, unnest(list_transform(
        range(1, len(words) - size + 2), lambda i: array_to_string(words[i:i + size - 1], ' ')
    )) AS phrase
    FROM pieces, range(1, 5) sizes(size)
), counts AS (
    SELECT lang, size, phrase, count(*) AS f FROM runs GROUP BY ALL
), candidates AS (
    SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size >= 2 AND f >= 30
), scored AS (
    SELECT c.lang, c.size, c.phrase, c.f AS a, x.f AS l, y.f AS r,
        (2000000 * c.f::HUGEINT // (x.f + y.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, size)) AS k FROM candidates) c
    JOIN counts x ON x.lang = c.lang AND x.phrase = array_to_string(words[:k], ' ')
    JOIN counts y ON y.lang = c.lang AND y.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored s
JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY 1) USING (lang)
WHERE NOT EXISTS (
    FROM candidates c
    WHERE c.lang = s.lang AND c.size > s.size AND 100 * c.f >= 80 * s.a
        AND contains(' ' || c.phrase || ' ', ' ' || s.phrase || ' ')
)
QUALIFY rank <= 2000
"""


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-4 words that occur at least 30 times."""
    count_columns = (
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
    )
    phrases = mine_collocations(
        _read_documents(spark, data_dir), per_language=2_000, min_count=30
    )
    return phrases.selectExpr("lang", "rank", "phrase", *count_columns, "score")
