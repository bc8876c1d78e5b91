"""Topic modelling of posts: cleaning, lemmas, pruned document-term counts, TF-IDF, LDA.

The document-term matrix is kept in long form ``(id, term, n)`` until the LDA boundary,
where each document becomes one sparse vector. The pruned vocabulary is bounded by the
pruning rule itself: a kept term occurs in more than a fraction ``lo`` of the documents,
so there are fewer than (mean distinct terms per document) / lo kept terms whatever the
corpus size. That bound is what allows the vocabulary to be ranked in one window and
broadcast.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import clean_for_topics, fold_lower, remove_words, split_words
from ..models.lda import TopicModel, topic_shares
from .lookup import anti_join_words, checked_broadcast, word_set


def normalize_text(posts: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(id, name, clean_text): folded, lower-cased, alphanumeric words with stopwords removed.

    The folded stopwords are a set inside the expression, so the text never leaves its
    row; a word list too large for that is removed by an anti join instead.
    """
    words = split_words(clean_for_topics(F.col("text")))
    stops = word_set(stopwords, "word", fold_lower)
    if stops is not None:
        kept = remove_words(words, stops)
        return posts.select("id", "name", F.when(F.col("text").isNotNull(), F.array_join(kept, " ")).alias("clean_text"))
    exploded = posts.select("id", F.posexplode(words).alias("_pos", "_w"))
    kept_rows = anti_join_words(exploded, "_w", stopwords, "word", fold_lower)
    joined = kept_rows.groupBy("id").agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("_pos", "_w"))), lambda s: s["_w"]), " ").alias("_t"))
    return (posts.join(joined, "id", "left")
            .select("id", "name", F.when(F.col("text").isNotNull(), F.coalesce("_t", F.lit(""))).alias("clean_text")))


def lemma_table(lexicon: DataFrame) -> DataFrame:
    """(word, lemma) with both sides folded and lower-cased; a form with several lemmas keeps the smallest."""
    return (lexicon.select(fold_lower(F.col("word")).alias("word"), fold_lower(F.col("lemma")).alias("lemma"))
            .where(F.col("word").isNotNull() & F.col("lemma").isNotNull())
            .groupBy("word").agg(F.min("lemma").alias("lemma")))


def post_lemmas(clean: DataFrame, lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """(id, position, word, lemma) for each word of clean_text; unknown words are their own lemma.

    Lemmas equal to a folded stopword are removed; positions are those in clean_text.
    """
    words = clean.select("id", F.posexplode(split_words(F.coalesce(F.col("clean_text"), F.lit("")))).alias("_pos", "word"))
    lex, _ = checked_broadcast(lemma_table(lexicon).withColumnRenamed("word", "_form"))
    mapped = (words.join(lex, words["word"] == lex["_form"], "left")
              .select("id", (F.col("_pos") + 1).cast("int").alias("position"), "word",
                      F.coalesce(F.col("lemma"), F.col("word")).alias("lemma")))
    return anti_join_words(mapped, "lemma", stopwords, "word", fold_lower)


def doc_term_counts(lemmas: DataFrame) -> DataFrame:
    """(id, term, n): occurrences of each lemma in each post."""
    return lemmas.groupBy("id", F.col("lemma").alias("term")).agg(F.count(F.lit(1)).cast("long").alias("n"))


def prune_vocabulary(counts: DataFrame, n_docs: int, lo: float = 0.05, hi: float = 0.5) -> DataFrame:
    """(term, df, n_total) for terms found in more than lo*N and fewer than hi*N documents.

    The bounds are compared exactly in integers (df * den > num * N), so a term in exactly
    5 of 100 documents is not kept.
    """
    flo, fhi = Fraction(str(lo)), Fraction(str(hi))
    per_term = counts.groupBy("term").agg(F.count(F.lit(1)).cast("long").alias("df"), F.sum("n").cast("long").alias("n_total"))
    d = F.col("df")
    keep = (d * F.lit(flo.denominator) > F.lit(flo.numerator * n_docs)) & (d * F.lit(fhi.denominator) < F.lit(fhi.numerator * n_docs))
    return per_term.where(keep)


def pruned_counts(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Counts restricted to the kept terms (the vocabulary is bounded and broadcast)."""
    return counts.join(F.broadcast(vocabulary.select("term")), "term", "left_semi")


def vocabulary_index(vocabulary: DataFrame) -> DataFrame:
    """(term, index): kept terms in code-point order, indexed from 0."""
    return vocabulary.select("term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("index"))


def doc_term_vectors(counts: DataFrame, index: DataFrame, value: str = "n") -> DataFrame:
    """(id, indices, counts): one sparse row per document, indices ascending."""
    j = counts.join(F.broadcast(index), "term")
    packed = j.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("index", F.col(value).cast("double").alias("v")))).alias("_e"))
    return packed.select("id", F.transform("_e", lambda e: e["index"]).alias("indices"),
                         F.transform("_e", lambda e: e["v"]).alias("counts"))


def dtm_summary(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """documents, terms, non_zero, sparsity and longest term of the pruned matrix."""
    cells = counts.agg(F.countDistinct("id").alias("documents"), F.count(F.lit(1)).alias("non_zero"))
    terms = vocabulary.agg(F.count(F.lit(1)).alias("terms"), F.max(F.length("term")).alias("max_term_length"))
    both = cells.crossJoin(terms)
    size = F.col("documents").cast("double") * F.col("terms").cast("double")
    return both.select(F.col("documents").cast("long").alias("documents"), F.col("terms").cast("long").alias("terms"),
                       F.col("non_zero").cast("long").alias("non_zero"),
                       (F.lit(1.0) - F.try_divide(F.col("non_zero").cast("double"), size)).alias("sparsity"),
                       F.col("max_term_length").cast("int").alias("max_term_length"))


def tf_idf(counts: DataFrame) -> DataFrame:
    """(id, term, tf_idf) = (n / document total) * log2(D / df) over the pruned counts."""
    per_doc = Window.partitionBy("id")
    with_total = counts.withColumn("_total", F.sum("n").over(per_doc))
    dfs = counts.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    docs = counts.agg(F.countDistinct("id").alias("_d"))
    j = with_total.join(F.broadcast(dfs), "term").crossJoin(F.broadcast(docs))  # vocabulary-sized; one row
    w = (F.col("n") / F.col("_total")) * F.log2(F.col("_d") / F.col("_df"))
    return j.select("id", "term", w.alias("tf_idf"))


def quantize_weights(weights: DataFrame, n_terms: DataFrame) -> DataFrame:
    """(id, term, weight): min-max scaling of the whole matrix to integers 0..1000, halves to even.

    Absent cells count as 0 for the minimum and maximum; ``n_terms`` is a one-row frame
    with the vocabulary size in column ``terms``.
    """
    stats = weights.agg(F.min("tf_idf").alias("_mn"), F.max("tf_idf").alias("_mx"),
                        F.count(F.lit(1)).alias("_cells"), F.countDistinct("id").alias("_docs")).crossJoin(n_terms)
    full = F.col("_cells") == F.col("_docs") * F.col("terms")
    lo = F.when(full, F.col("_mn")).otherwise(F.least(F.col("_mn"), F.lit(0.0)))
    hi = F.when(full, F.col("_mx")).otherwise(F.greatest(F.col("_mx"), F.lit(0.0)))
    stats = stats.select(lo.alias("_lo"), hi.alias("_hi"))
    j = weights.crossJoin(F.broadcast(stats))  # one row
    q = F.when(F.col("_hi") == F.col("_lo"), F.lit(0.0)).otherwise(
        F.bround((F.col("tf_idf") - F.col("_lo")) / (F.col("_hi") - F.col("_lo")) * F.lit(1000.0), 0))
    return j.select("id", "term", q.cast("int").alias("weight"))


def term_totals(counts: DataFrame, weights: DataFrame, k: int = 50) -> DataFrame:
    """(measure, rank, term, total): top k terms by total count and by total TF-IDF, ties by term."""
    c = counts.groupBy("term").agg(F.sum("n").cast("double").alias("total")).withColumn("measure", F.lit("count"))
    t = weights.groupBy("term").agg(F.sum("tf_idf").alias("total")).withColumn("measure", F.lit("tf_idf"))
    both = c.unionByName(t)  # vocabulary-sized
    # Sums of equal weights added in a different order can differ in the last bits: rank on
    # the total rounded to 9 decimals so such ties fall to the term order.
    order = Window.partitionBy("measure").orderBy(F.bround("total", 9).desc(), F.col("term"))
    ranked = both.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("measure", "rank", "term", "total")


def doc_term_grid(quantized: DataFrame, index: DataFrame) -> DataFrame:
    """(id, term, weight) for every document with a kept term against every kept term, zeros included.

    Each document expands its own row against the vocabulary array (a bounded, one-row
    broadcast), so the only data movement is grouping one document's weights together.
    """
    vocab = index.agg(F.array_sort(F.collect_list("term")).alias("_vocab"))
    per_doc = quantized.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("_m"))
    j = per_doc.crossJoin(F.broadcast(vocab))
    cells = F.transform("_vocab", lambda t: F.struct(t.alias("term"), F.coalesce(F.col("_m")[t], F.lit(0)).alias("weight")))
    return j.select("id", F.inline(cells)).select("id", "term", F.col("weight").cast("int").alias("weight"))


def lda_documents(quantized: DataFrame, index: DataFrame) -> DataFrame:
    """(id, indices, counts): documents with some non-zero weight, as sparse rows of their weights."""
    return doc_term_vectors(quantized.where(F.col("weight") > 0), index, value="weight")


def topic_terms(model: TopicModel, index: DataFrame) -> DataFrame:
    """(topic, term, beta): each topic's term distribution (sums to 1), topics numbered from 1."""
    rows = [(i + 1, own) for i, own in enumerate(model.terms.tolist())]
    topics = index.sparkSession.createDataFrame(rows, "topic int, beta array<double>")
    long = topics.select("topic", F.posexplode("beta").alias("index", "beta"))
    return long.join(F.broadcast(index), "index").select("topic", "term", "beta")


def top_terms_per_topic(terms: DataFrame, k: int = 10) -> DataFrame:
    """(topic, term, beta, rank): terms whose beta is among the k largest of the topic, ties kept."""
    order = Window.partitionBy("topic").orderBy(F.col("beta").desc())
    ranked = terms.withColumn("rank", F.rank().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("topic", "term", "beta", "rank")


def document_topics(model: TopicModel, docs: DataFrame) -> DataFrame:
    """(id, topic, gamma): topic proportions of each document (sum to 1), topics from 1."""
    return topic_shares(model, docs).select("id", F.posexplode("shares").alias("_t", "gamma")).select(
        "id", (F.col("_t") + 1).cast("int").alias("topic"), "gamma")


def dense_matrix(weights: DataFrame, index: DataFrame, value: str = "weight") -> DataFrame:
    """One row per document and one column per kept term (code-point order), absent cells 0.

    The column list is the pruned vocabulary, which the pruning rule keeps bounded; the
    pivot is given the list, so no extra pass discovers it.
    """
    terms = [r["term"] for r in index.orderBy("index").select("term").collect()]
    wide = weights.groupBy("id").pivot("term", terms).agg(F.first(value))
    return wide.fillna(0, subset=terms)
