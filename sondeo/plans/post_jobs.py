"""Jobs over author posts: ingest, word-author association and topic modelling.

Each job takes a session and the folder holding ``posts``, ``stopwords`` and
``lemma_lexicon`` and returns a DataFrame. The ``*_SQL`` constants state the same results
in plain SQL over the raw tables, for the steps SQL can express (used as independent checks
in the tests).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import LATIN_EXPANSIONS
from ..models import authors
from ..models.lda import fit_lda
from ..operators import topics, words
from ..operators.sampling import train_test_split
from ..session import cut_lineage, stored, work_folder
from ..sources.ingest import clean_posts, ingest_posts
from ..sources.tables import read_table, table_path

# ----------------------------------------------------------------------------- SQL statements of the results


def _sql_fold(x: str) -> str:
    out = f"strip_accents({x})"
    for k, v in LATIN_EXPANSIONS.items():
        out = f"replace({out}, '{k}', '{v}')"
    return out


POSTS_SQL = "SELECT DISTINCT id, name, text FROM posts"

AUTHOR_POST_COUNTS_SQL = (
    "SELECT name, count(DISTINCT id)::BIGINT AS n, count(DISTINCT id) / (SELECT count(DISTINCT id) FROM posts) AS share "
    "FROM posts GROUP BY name")

STOPS_SQL = f"SELECT list(DISTINCT lower({_sql_fold('word')})) AS s FROM stopwords"

NORMALIZE_TEXT_SQL = (
    f"WITH p AS ({POSTS_SQL}), st AS ({STOPS_SQL}), c AS (SELECT id, name, text, "
    f"list_filter(string_split(regexp_replace(regexp_replace(lower({_sql_fold('text')}), '[^\\p{{L}}\\p{{Nd}}]', ' ', 'g'), "
    "'\\p{Nd}+', '', 'g'), ' '), lambda w: w <> '') AS ws FROM p) "
    "SELECT id, name, CASE WHEN text IS NULL THEN NULL ELSE array_to_string(list_filter(ws, lambda w: NOT list_contains(st.s, w)), ' ') END "
    "AS clean_text FROM c, st")

POST_LEMMAS_SQL = (
    f"WITH n AS ({NORMALIZE_TEXT_SQL}), st AS ({STOPS_SQL}), "
    "w AS (SELECT id, unnest(ws) AS word, unnest(generate_series(1, len(ws)))::INT AS position FROM "
    "(SELECT id, list_filter(string_split(coalesce(clean_text, ''), ' '), lambda x: x <> '') AS ws FROM n)), "
    f"lx AS (SELECT lower({_sql_fold('word')}) AS form, min(lower({_sql_fold('lemma')})) AS lemma FROM lemma_lexicon GROUP BY 1) "
    "SELECT id, position, word, coalesce(lx.lemma, word) AS lemma FROM w LEFT JOIN lx ON w.word = lx.form, st "
    "WHERE NOT list_contains(st.s, coalesce(lx.lemma, word))")

DOC_TERM_COUNTS_SQL = f"SELECT id, lemma AS term, count(*)::BIGINT AS n FROM ({POST_LEMMAS_SQL}) GROUP BY id, lemma"

PRUNE_VOCABULARY_SQL = (
    f"WITH c AS ({DOC_TERM_COUNTS_SQL}), d AS (SELECT count(DISTINCT id) AS nd FROM posts) "
    "SELECT term, count(*)::BIGINT AS df, sum(n)::BIGINT AS n_total FROM c GROUP BY term "
    "HAVING count(*) * 20 > (SELECT nd FROM d) AND count(*) * 2 < (SELECT nd FROM d)")

PRUNED_COUNTS_SQL = f"SELECT c.* FROM ({DOC_TERM_COUNTS_SQL}) c SEMI JOIN ({PRUNE_VOCABULARY_SQL}) v USING (term)"

DTM_SUMMARY_SQL = (
    f"WITH c AS ({PRUNED_COUNTS_SQL}), v AS ({PRUNE_VOCABULARY_SQL}) SELECT "
    "(SELECT count(DISTINCT id) FROM c)::BIGINT AS documents, (SELECT count(*) FROM v)::BIGINT AS terms, "
    "(SELECT count(*) FROM c)::BIGINT AS non_zero, 1 - (SELECT count(*) FROM c) / "
    "((SELECT count(DISTINCT id) FROM c)::DOUBLE * (SELECT count(*) FROM v)) AS sparsity, "
    "(SELECT max(length(term)) FROM v)::INT AS max_term_length")

TF_IDF_SQL = (
    f"WITH c AS ({PRUNED_COUNTS_SQL}), t AS (SELECT id, sum(n) AS total FROM c GROUP BY id), "
    "f AS (SELECT term, count(*) AS df FROM c GROUP BY term), d AS (SELECT count(DISTINCT id) AS nd FROM c) "
    "SELECT c.id, c.term, (c.n / t.total) * log2((SELECT nd FROM d) / f.df) AS tf_idf FROM c JOIN t USING (id) JOIN f USING (term)")

QUANTIZE_WEIGHTS_SQL = (
    f"WITH w AS ({TF_IDF_SQL}), v AS ({PRUNE_VOCABULARY_SQL}), s AS (SELECT min(tf_idf) AS mn, max(tf_idf) AS mx, "
    "count(*) AS cells, count(DISTINCT id) AS docs, (SELECT count(*) FROM v) AS terms FROM w), "
    "b AS (SELECT CASE WHEN cells = docs * terms THEN mn ELSE least(mn, 0.0) END AS lo, "
    "CASE WHEN cells = docs * terms THEN mx ELSE greatest(mx, 0.0) END AS hi FROM s) "
    "SELECT id, term, (CASE WHEN hi = lo THEN 0 ELSE round_even((tf_idf - lo) / (hi - lo) * 1000.0, 0) END)::INT AS weight FROM w, b")

TERM_TOTALS_SQL = (
    f"WITH c AS ({PRUNED_COUNTS_SQL}), w AS ({TF_IDF_SQL}), t AS ("
    "SELECT 'count' AS measure, term, sum(n)::DOUBLE AS total FROM c GROUP BY term UNION ALL "
    "SELECT 'tf_idf', term, sum(tf_idf) FROM w GROUP BY term), r AS (SELECT measure, "
    "(row_number() OVER (PARTITION BY measure ORDER BY round_even(total, 9) DESC, term))::INT AS rank, term, total FROM t) "
    "SELECT * FROM r WHERE rank <= 50")

DOC_TERM_GRID_SQL = (
    f"WITH q AS ({QUANTIZE_WEIGHTS_SQL}), v AS ({PRUNE_VOCABULARY_SQL}), d AS (SELECT DISTINCT id FROM q) "
    "SELECT d.id, v.term, coalesce(q.weight, 0)::INT AS weight FROM d CROSS JOIN v LEFT JOIN q ON q.id = d.id AND q.term = v.term")

# ----------------------------------------------------------------------------- inputs


def posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts with exact repeats kept once (rows that share an id are copies)."""
    return clean_posts(read_table(spark, folder, "posts"))


def stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stopwords")


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lemma_lexicon")


# ----------------------------------------------------------------------------- word-author association


def posts_ingest(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    out = output_path or work_folder(spark, "posts_typed") + "/posts.parquet"
    return ingest_posts(spark, table_path(folder, "posts"), out)


def author_post_counts(spark: SparkSession, folder: str) -> DataFrame:
    return words.author_post_counts(posts(spark, folder))


def post_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return words.post_tokens(posts(spark, folder), stopwords(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return words.top_words(post_tokens(spark, folder).select("word", F.lit(1).alias("n")), k)


def _shares(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Posts are tokenized once; their counts give the top words, the authors' totals and the shares."""
    p = posts(spark, folder)
    counts = cut_lineage(words.author_word_counts(words.post_tokens(p, stopwords(spark, folder))))
    return words.word_author_shares(counts, words.top_words(counts, k), p)


def word_author_shares(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return _shares(spark, folder, k)


def per_word_glm(spark: SparkSession, folder: str) -> DataFrame:
    return words.per_word_glm(_shares(spark, folder))


def word_author_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Which frequent words gain or lose weight the more often their author posts?"""
    return words.activity_models(_shares(spark, folder), author_post_counts(spark, folder))


def post_author_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """The likeliest author of every post, learned from an exact four fifths of the posts; ``sample`` tells which."""
    split = cut_lineage(train_test_split(posts(spark, folder)))
    model = authors.fit_authors(split.where("sample = 'train'"))
    return authors.likeliest_author(model, split).select("id", "name", "sample", "predicted_name", "probability")


def significant_words(spark: SparkSession, folder: str, k: int = 12) -> DataFrame:
    return words.significant_words(cut_lineage(words.per_word_glm(_shares(spark, folder))), k)


def word_author_association(spark: SparkSession, folder: str, output_path: str | None = None) -> DataFrame:
    """End to end: significant words with every author's share; writes the per-word model table."""
    shares = cut_lineage(_shares(spark, folder))
    out = output_path or work_folder(spark, "word_models") + "/per_word_glm.parquet"
    words.per_word_glm(shares).write.parquet(out)
    models = spark.read.parquet(out)
    return words.word_author_association(words.significant_words(models), shares)


# ----------------------------------------------------------------------------- topics


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    return topics.normalize_text(posts(spark, folder), stopwords(spark, folder))


def post_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    stops = stopwords(spark, folder)
    clean = topics.normalize_text(posts(spark, folder), stops)
    return topics.post_lemmas(clean, lexicon(spark, folder), stops)


def doc_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return topics.doc_term_counts(post_lemmas(spark, folder))


@dataclass
class TermTables:
    counts: DataFrame      # (id, term, n) for all lemmas
    vocabulary: DataFrame  # (term, df, n_total) kept terms
    pruned: DataFrame      # counts of kept terms
    index: DataFrame       # (term, index)


def term_tables(spark: SparkSession, folder: str, lo: float = 0.05, hi: float = 0.5) -> TermTables:
    """The document-term counts are written once: the vocabulary, the pruned counts, TF-IDF and
    its scaling statistics all read them, so cleaning, tokenizing and the lexicon join run
    once per job. So is the vocabulary, which every use of the pruned counts needs."""
    counts = stored(doc_term_counts(spark, folder), "doc_term_counts")
    n_docs = posts(spark, folder).count()
    vocab = cut_lineage(topics.prune_vocabulary(counts, n_docs, lo, hi))
    pruned = topics.pruned_counts(counts, vocab)
    return TermTables(counts, vocab, pruned, topics.vocabulary_index(vocab))


def prune_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return term_tables(spark, folder).vocabulary


def doc_term_vectors(spark: SparkSession, folder: str) -> DataFrame:
    t = term_tables(spark, folder)
    return topics.doc_term_vectors(t.pruned, t.index)


def dtm_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = term_tables(spark, folder)
    return topics.dtm_summary(t.pruned, t.vocabulary)


def post_tf_idf(spark: SparkSession, folder: str) -> DataFrame:
    return topics.tf_idf(term_tables(spark, folder).pruned)


def _quantized(t: TermTables) -> DataFrame:
    n_terms = t.vocabulary.agg(F.count(F.lit(1)).alias("terms"))
    return topics.quantize_weights(stored(topics.tf_idf(t.pruned), "tf_idf"), n_terms)  # read for its range, then scaled


def quantize_weights(spark: SparkSession, folder: str) -> DataFrame:
    return _quantized(term_tables(spark, folder))


def term_totals(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    t = term_tables(spark, folder)
    return topics.term_totals(t.pruned, topics.tf_idf(t.pruned), k)


def doc_term_grid(spark: SparkSession, folder: str) -> DataFrame:
    t = term_tables(spark, folder)
    return topics.doc_term_grid(_quantized(t), t.index)


# Folders of fitted topics by application, input rows, number of topics and seed.
_FITTED_TOPICS: dict[tuple, str] = {}


def fitted_topics(spark: SparkSession, folder: str, k: int = 3, seed: int = 666) -> str:
    """The folder that holds the posts' topic model as tables: ``topic_terms``, ``document_topics`` and ``vocabulary``.

    Jobs of one application share it for as long as a checksum finds the same rows in the input tables.
    """
    inputs = [read_table(spark, folder, name) for name in ("posts", "stopwords", "lemma_lexicon")]
    checksum = F.sum(F.xxhash64("*").cast("decimal(38,0)"))
    key = (spark.sparkContext.applicationId, k, seed, *(tuple(t.agg(F.count("*"), checksum).first()) for t in inputs))
    if key not in _FITTED_TOPICS:
        out = work_folder(spark, "topics")
        t = term_tables(spark, folder)
        t.vocabulary.write.parquet(f"{out}/vocabulary.parquet")
        index = topics.vocabulary_index(spark.read.parquet(f"{out}/vocabulary.parquet"))
        docs = cut_lineage(topics.lda_documents(_quantized(t), index))
        model = fit_lda(docs, index.count(), k, seed)
        topics.topic_terms(model, index).write.parquet(f"{out}/topic_terms.parquet")
        topics.document_topics(model, docs).write.parquet(f"{out}/document_topics.parquet")
        _FITTED_TOPICS[key] = out
    return _FITTED_TOPICS[key]


def lda_topic_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, fitted_topics(spark, folder), "topic_terms")


def topic_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    return topics.top_terms_per_topic(lda_topic_terms(spark, folder))


def document_topics(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, fitted_topics(spark, folder), "document_topics")


def author_topic_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which author writes about which topic: mean topic proportions of each author's posts."""
    names = posts(spark, folder).select("id", "name")
    return document_topics(spark, folder).join(names, "id").groupBy("name", "topic").agg(
        F.count("*").alias("n_posts"), F.avg("gamma").alias("share"))


def post_topics(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """End to end topic job: writes topic-term, document-topic and vocabulary tables; returns top terms."""
    out, fitted = output_folder or work_folder(spark, "post_topics"), fitted_topics(spark, folder)
    for name in ("topic_terms", "document_topics", "vocabulary"):
        read_table(spark, fitted, name).write.parquet(f"{out}/{name}.parquet")
    return topics.top_terms_per_topic(read_table(spark, out, "topic_terms"))
