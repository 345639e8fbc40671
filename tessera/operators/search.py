"""TF-IDF indexing and k-nearest-neighbour search over documents.

Vectors are sparse long tables ``(doc_id, pos, weight)`` rather than dense arrays, so a
document costs one row per distinct vocabulary term it uses.  The vocabulary is capped at
``size`` terms by construction, which is what makes broadcasting it (and the IDF table keyed
by its positions) safe at any corpus size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import ascii_runs
from tessera.operators.document_counts import document_counts, single_weights, weight_vectors
from tessera.operators.ranking import top_n_per_group
from tessera.operators.scoring import best_documents, document_vectors, pair_scores
from tessera.session import materialize
from tessera.sources.documents import PARSE_DOCUMENTS_SQL

VOCABULARY_SIZE = 20000
SCORE_DECIMALS = 9
TEXT_BYTES_PER_TASK = 16_000_000
COUNTS_PER_TASK = 1_000_000
DOCUMENTS_PER_BLOCK = 16


def tokenize_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One ``(id, term)`` row per term occurrence: lower-cased runs of ASCII letters."""
    runs = docs.select(id_col, F.explode(ascii_runs(F.col(text_col))).alias("run"))
    return runs.select(id_col, F.lower("run").alias("term"))


def term_counts(tokens: DataFrame) -> DataFrame:
    """Total occurrences of every term (partial aggregation in each task)."""
    return tokens.groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def corpus_size(lines: DataFrame) -> DataFrame:
    """One row ``n_docs``: every input line counts, valid or not."""
    return lines.agg(F.count(F.lit(1)).alias("n_docs"))


def build_vocabulary(counts: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` most frequent terms (ties by term), numbered ``pos`` = 0, 1, ...

    Selected with a per-task top-k, so only ``size`` rows per task reach the final merge;
    numbering then runs over at most ``size`` rows.
    """
    order = [F.desc("n"), F.asc("term")]
    top = counts.orderBy(*order).limit(size)
    pos = (F.row_number().over(Window.orderBy(*order)) - 1).cast("int")
    return top.select("term", pos.alias("pos"), *[c for c in counts.columns if c != "term"])


def encode_tokens(tokens: DataFrame, vocab: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Replace terms by vocabulary positions; out-of-vocabulary occurrences vanish.

    The vocabulary is broadcast (at most ``size`` rows), so the token table is never
    shuffled by term and a very common term cannot pile up in one task.
    """
    return tokens.join(F.broadcast(vocab.select("term", "pos")), "term").select(id_col, "pos")


def term_frequency(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``tf`` = a position's count / the document's in-vocabulary token count.

    All rows sharing an id form one document.  The per-document total is a window over one
    document's distinct positions, at most the vocabulary size.
    """
    counts = encoded.groupBy(id_col, "pos").agg(F.count(F.lit(1)).alias("c"))
    return term_frequency_from_counts(counts, id_col)


def term_frequency_from_counts(counts: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``tf`` from per-(document, position) occurrence counts ``c``."""
    total = F.sum("c").over(Window.partitionBy(id_col))
    return counts.select(id_col, "pos", (F.col("c") / total).alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """Number of documents containing each position."""
    return tf.groupBy("pos").agg(F.count(F.lit(1)).alias("df"))


def inverse_document_frequency(df: DataFrame, n_docs: DataFrame) -> DataFrame:
    """Unsmoothed ``idf = ln(N / df)`` with true division; N comes from a one-row table."""
    n = n_docs.select(F.col("n_docs").cast("double")).scalar()
    return df.select("pos", F.log(n / F.col("df")).alias("idf"))


def tf_idf_weights(tf: DataFrame, idf: DataFrame, vocab: DataFrame,
                   id_col: str = "doc_id") -> DataFrame:
    """``weight = tf * idf`` for every (document, position), with the term carried along."""
    terms = F.broadcast(idf.join(vocab.select("pos", "term"), "pos"))
    return tf.join(terms, "pos").select(id_col, "pos", "term",
                                        (F.col("tf") * F.col("idf")).alias("weight"))


@dataclass
class TfIdfIndex:
    """The tables of a TF-IDF index; every field is a DataFrame.

    If the index stores one row per document, ``vectors`` has the weights that way and ``documents``
    the ids alone.
    """

    n_docs: DataFrame
    vocabulary: DataFrame
    idf: DataFrame
    weights: DataFrame
    vectors: DataFrame | None = None
    documents: DataFrame | None = None

    def materialize(self) -> "TfIdfIndex":
        """Write the tables once to the session's checkpoint folder and cut their lineage,
        so that many searches reuse the built index instead of recomputing it.

        Weights are stored once, by document; the table of single weights is read from there.
        An index that stores its documents already has nothing left to write."""
        if self.vectors is not None:
            return self
        vocabulary = materialize(self.vocabulary, "index-vocabulary")
        vectors = materialize(document_vectors(self.weights), "index-vectors")
        single = vectors.select("doc_id", F.inline(F.arrays_zip("pos", "weight")))
        weights = single.join(F.broadcast(vocabulary.select("pos", "term")), "pos").select("doc_id", "pos", "term", "weight")
        return TfIdfIndex(materialize(self.n_docs, "index-n-docs"), vocabulary,
                          materialize(self.idf, "index-idf"), weights, vectors, vectors.select("doc_id"))


def in_text_parts(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` dealt by document into parts of about ``TEXT_BYTES_PER_TASK``.

    Few terms repeat between documents, so a task that counts terms by document holds a row for
    nearly each of them.  Parts of a set size bound that, however large the corpus or its files are.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return docs.select("doc_id", "text").repartition(1 + size // TEXT_BYTES_PER_TASK, "doc_id")


def doc_term_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences ``n`` of every term in every document."""
    return tokens.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n"))


def _by_document(counts: DataFrame, rows: int) -> DataFrame:
    """Counts dealt by document into parts of about ``COUNTS_PER_TASK`` of the ``rows``, which bounds a task's memory."""
    return counts.repartition(max(2, 1 + rows // COUNTS_PER_TASK), "doc_id")


def add_up_counts(counts: DataFrame) -> DataFrame:
    """One row per (doc_id, term) from counts made in several deliveries, in parts of bounded size."""
    return _by_document(counts, counts.count()).groupBy("doc_id", "term").agg(F.sum("n").alias("n"))


def build_index(lines: DataFrame, docs: DataFrame, size: int = VOCABULARY_SIZE) -> TfIdfIndex:
    """Index parsed documents ``docs``; ``lines`` (all raw lines) gives N.

    The first pass over the text finds the vocabulary; the second counts its terms in every document.
    These counts are written once to the session's checkpoint folder, one row per document; the
    document frequencies and all weights are derived from that table.
    """
    vocab = materialize(build_vocabulary(term_counts(tokenize_documents(docs)), size), "index-vocabulary")
    counts = materialize(document_counts(docs, vocab), "document-counts")
    n_docs = materialize(corpus_size(lines), "index-n-docs")
    frequency = document_frequency(counts.select(F.explode("pos").alias("pos")))
    idf = materialize(inverse_document_frequency(frequency, n_docs), "index-idf")
    return TfIdfIndex(n_docs, vocab, idf, single_weights(counts, idf, vocab), weight_vectors(counts, idf), counts.select("doc_id"))


def index_from_counts(doc_term_counts: DataFrame, n_docs: DataFrame,
                      size: int = VOCABULARY_SIZE, write_small_tables: bool = False) -> TfIdfIndex:
    """An index from per-(doc_id, term) occurrence counts ``n`` and the corpus size.

    Gives the same tables as ``build_index`` over the documents those counts came from; used
    to keep an index current from aggregated state.  ``write_small_tables`` writes the
    vocabulary and IDF (each at most ``size`` rows) once, since every later step reads them.
    The counts are shuffled once, by document, for its number of tokens; later steps by document
    work on the same parts.
    """
    # a term has one row per document, so counting rows gives its document frequency
    terms = build_vocabulary(doc_term_counts.groupBy("term").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("df")), size)
    if write_small_tables:
        terms = materialize(terms, "index-vocabulary")
    idf = inverse_document_frequency(terms, n_docs)
    if write_small_tables:
        idf = materialize(idf, "index-idf")
    counts = doc_term_counts.join(F.broadcast(terms.select("term", "pos")), "term").select("doc_id", "pos", F.col("n").alias("c"))
    counts = _by_document(counts, doc_term_counts.count())
    vocab = terms.select("term", "pos", "n")
    return TfIdfIndex(n_docs, vocab, idf, tf_idf_weights(term_frequency_from_counts(counts), idf, vocab))


def query_weights(queries: DataFrame, vocab: DataFrame, idf: DataFrame) -> DataFrame:
    """TF-IDF weights of each request's text under the corpus vocabulary and IDF.

    Null or letter-free text, or text with no vocabulary term, gives no rows.
    """
    tokens = tokenize_documents(queries, "query_id", "text")
    tf = term_frequency(encode_tokens(tokens, vocab, "query_id"), "query_id")
    return tf.join(F.broadcast(idf), "pos").select(
        "query_id", "pos", (F.col("tf") * F.col("idf")).alias("weight"))


def score_documents(qw: DataFrame, doc_weights: DataFrame) -> DataFrame:
    """Raw dot product of each request with each document sharing a position.

    There may be nearly as many rows as pairs, so tasks make them from whole documents and pass
    them on at once; no pair is shuffled or kept for an aggregation.
    """
    return pair_scores(qw, document_vectors(doc_weights))


def _eligible_requests(queries: DataFrame, qw: DataFrame) -> DataFrame:
    return (queries.where(F.col("k") >= 1).select("query_id", "k")
            .join(qw.select("query_id").distinct(), "query_id", "left_semi"))


def _smallest_ids(eligible: DataFrame, doc_ids: DataFrame, k_max: int) -> DataFrame:
    """Each request with the ``k`` smallest document ids: documents that score 0 tie, so these
    are the only ones that can fill a short list."""
    smallest = doc_ids.orderBy("doc_id").limit(k_max)
    smallest = smallest.select("doc_id", F.row_number().over(Window.orderBy("doc_id")).alias("doc_rank"))
    last = F.least(F.col("k"), smallest.agg(F.count(F.lit(1)).cast("int")).scalar())
    places = eligible.where(last >= 1).select("query_id", F.explode(F.sequence(F.lit(1), last)).alias("doc_rank"))
    return places.join(smallest, "doc_rank").select("query_id", "doc_id")


def _filled_lists(best: DataFrame, fillers: DataFrame, eligible: DataFrame, k_max: int) -> DataFrame:
    """Lists of ``k`` documents from scored ones and from ``fillers``, which score 0 at least.

    All steps work on the rows of a request, so these are shuffled once."""
    found = best.unionByName(fillers.withColumn("score", F.lit(0.0))).repartition("query_id")
    scores = found.groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))
    ranked = top_n_per_group(scores.join(eligible, "query_id"), ["query_id"], "score",
                             ["doc_id"], n="k", decimals=SCORE_DECIMALS, max_n=k_max)
    return ranked.select(F.col("query_id").cast("bigint"), "rank", "doc_id", "score")


def _nearest(queries: DataFrame, qw: DataFrame, index: TfIdfIndex, docs_per_block: int | None = None) -> DataFrame:
    qw = materialize(qw, "request-weights")
    eligible = _eligible_requests(queries, qw)
    k_max = eligible.agg(F.max("k")).first()[0]
    if k_max is None:
        schema = "query_id bigint, rank int, doc_id string, score double"
        return queries.sparkSession.createDataFrame([], schema)
    vectors, documents = index.vectors, index.documents
    if vectors is None:
        vectors = materialize(document_vectors(index.weights), "index-vectors")
        documents = vectors.select("doc_id")
    if docs_per_block:
        vectors = in_blocks(vectors, docs_per_block)
    best = best_documents(qw, vectors, eligible, SCORE_DECIMALS, docs_per_block)
    fillers = _smallest_ids(eligible, documents, int(k_max))
    return _filled_lists(best, fillers, eligible, int(k_max))


def nearest_documents(queries: DataFrame, qw: DataFrame, index: TfIdfIndex) -> DataFrame:
    """The ``k`` best indexed documents per request, zero scores eligible.

    Order: score rounded to 9 decimals descending, then doc_id ascending.  Requests with null
    text, no vocabulary term or ``k < 1`` give no rows.
    """
    return _nearest(queries, qw, index)


def nearest_documents_by_block(queries: DataFrame, qw: DataFrame, index: TfIdfIndex) -> DataFrame:
    """The rows of ``nearest_documents``, without scoring the blocks that cannot hold any of them.

    The highest weight of each term in a block of documents bounds the scores in it.  Every task
    scores the blocks with the heaviest documents first.  The k-th best score found so far is a
    limit: only blocks whose bound reaches it are scored as well.
    """
    return _nearest(queries, qw, index, DOCUMENTS_PER_BLOCK)


def knn_vote(neighbours: DataFrame, label: str = "doc_id") -> DataFrame:
    """Per request, the ``label`` most frequent among its neighbours, ties by best rank.

    With ``label="doc_id"`` every document appears once per request, so the answer is the
    nearest document with one vote.
    """
    votes = neighbours.groupBy("query_id", label).agg(F.count(F.lit(1)).alias("votes"),
                                                       F.min("rank").alias("best"))
    order = Window.partitionBy("query_id").orderBy(F.desc("votes"), F.asc("best"), F.asc(label))
    return (votes.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            .select("query_id", label, "votes"))


def category_labels(page_categories: DataFrame) -> DataFrame:
    """Distinct ``(page_id, category)`` labels, trimmed and lower-cased, nulls dropped."""
    category = F.lower(F.trim(F.col("category")))
    return (page_categories.select("page_id", category.alias("category"))
            .where(F.col("category").isNotNull()).distinct())


def topic_terms(weights: DataFrame, labels: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` terms that mark each label best, by average weight over the documents that carry it.

    A document's labels are those of the page whose id equals its doc_id read as an integer; one
    with several labels counts fully for each, one without a term as 0 for it.  Weights are
    summed in every task first, so no task gathers the documents of a frequent label.
    """
    pages = weights.select("doc_id").distinct().join(labels, F.col("doc_id").try_cast("bigint") == F.col("page_id")).select("doc_id", "category")
    sizes = pages.groupBy("category").agg(F.count(F.lit(1)).alias("n_pages"))
    sums = weights.join(pages, "doc_id").groupBy("category", "term").agg(F.sum("weight").alias("total"))
    averages = sums.join(sizes, "category").select("category", "term", (F.col("total") / F.col("n_pages")).alias("weight"), "n_pages")
    return top_n_per_group(averages, ["category"], "weight", ["term"], n, decimals=SCORE_DECIMALS).select(
        "category", "rank", "term", "weight", "n_pages")


def knn_category_vote(neighbours: DataFrame, labels: DataFrame) -> DataFrame:
    """Majority topic among each request's neighbours; unlabelled neighbours do not vote.

    A neighbour's labels are those of the page whose id equals its doc_id read as an
    integer; each label gets one vote.  Ties go to the best rank among the label's voters,
    then to the category name.
    """
    labelled = neighbours.join(
        labels, F.col("doc_id").try_cast("bigint") == F.col("page_id"))
    return knn_vote(labelled.select("query_id", "rank", "category"), "category")


def export_document_vectors(weights: DataFrame, vocab: DataFrame) -> DataFrame:
    """Dense weight vector per indexed document: slot ``i`` holds the weight at ``pos = i``.

    ``weights`` has one row per weight or per document.  A document's entries (at most the vocabulary
    size) are sorted and the gaps between them are filled with zeros.
    """
    size = vocab.count()  # at most the vocabulary cap
    entries = document_vectors(weights).select("doc_id", F.sort_array(F.arrays_zip("pos", "weight")).alias("e"))
    entries = entries.withColumn("before", F.concat(F.array(F.lit(-1)), F.col("e.pos")))

    def slots(entry, i):
        gap = entry["pos"] - F.get("before", i) - 1
        return F.concat(F.array_repeat(F.lit(0.0), gap), F.array(entry["weight"]))

    tail = F.array_repeat(F.lit(0.0), F.lit(size - 1) - F.element_at("before", -1))
    return entries.select("doc_id", F.concat(F.flatten(F.transform("e", slots)), tail).alias("weights"))


def top_terms_per_document(weights: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-weighted terms of each document (weights rounded to 9 decimals
    descending, then term ascending)."""
    ranked = top_n_per_group(weights, ["doc_id"], "weight", ["term"], n, decimals=SCORE_DECIMALS)
    return ranked.select("doc_id", "rank", "term", "weight")


def _eligible_query_weights(qw_sql: str) -> str:
    return f"(SELECT query_id, k FROM search_queries WHERE k >= 1 " \
           f"AND query_id IN (SELECT query_id FROM ({qw_sql}) w))"


# Reference SQL (DuckDB): term occurrences of every parsed document.
TOKENIZE_DOCUMENTS_SQL = f"""
SELECT doc_id, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS term
FROM ({PARSE_DOCUMENTS_SQL}) d
"""

# Reference SQL (DuckDB): total occurrences of every term.
TERM_COUNTS_SQL = f"SELECT term, count(*) AS n FROM ({TOKENIZE_DOCUMENTS_SQL}) t GROUP BY term"

# Reference SQL (DuckDB): the corpus size N.
CORPUS_SIZE_SQL = "SELECT count(*) AS n_docs FROM wiki_lines"

# Reference SQL (DuckDB): the 20,000 most frequent terms with positions.
BUILD_VOCABULARY_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY n DESC, term) - 1 AS INTEGER) AS pos, n
FROM ({TERM_COUNTS_SQL}) c ORDER BY n DESC, term LIMIT 20000
"""

# Reference SQL (DuckDB): vocabulary positions of in-vocabulary occurrences.
ENCODE_TOKENS_SQL = f"""
SELECT t.doc_id, v.pos FROM ({TOKENIZE_DOCUMENTS_SQL}) t JOIN ({BUILD_VOCABULARY_SQL}) v USING (term)
"""

# Reference SQL (DuckDB): term frequency per document.
TERM_FREQUENCY_SQL = f"""
SELECT doc_id, pos, c / sum(c) OVER (PARTITION BY doc_id) AS tf
FROM (SELECT doc_id, pos, CAST(count(*) AS DOUBLE) AS c FROM ({ENCODE_TOKENS_SQL}) e
      GROUP BY doc_id, pos) g
"""

# Reference SQL (DuckDB): document frequency per position.
DOCUMENT_FREQUENCY_SQL = f"SELECT pos, count(*) AS df FROM ({TERM_FREQUENCY_SQL}) t GROUP BY pos"

# Reference SQL (DuckDB): inverse document frequency per position.
INVERSE_DOCUMENT_FREQUENCY_SQL = f"""
SELECT pos, ln((SELECT CAST(count(*) AS DOUBLE) FROM wiki_lines) / df) AS idf
FROM ({DOCUMENT_FREQUENCY_SQL}) d
"""

# Reference SQL (DuckDB): TF-IDF weights of every indexed document.
TF_IDF_WEIGHTS_SQL = f"""
SELECT t.doc_id, t.pos, v.term, t.tf * i.idf AS weight
FROM ({TERM_FREQUENCY_SQL}) t JOIN ({INVERSE_DOCUMENT_FREQUENCY_SQL}) i USING (pos)
JOIN ({BUILD_VOCABULARY_SQL}) v USING (pos)
"""

# Reference SQL (DuckDB): TF-IDF weights of every search request.
QUERY_WEIGHTS_SQL = f"""
SELECT query_id, pos, tf * idf AS weight
FROM (SELECT query_id, pos, c / sum(c) OVER (PARTITION BY query_id) AS tf
      FROM (SELECT q.query_id, v.pos, CAST(count(*) AS DOUBLE) AS c
            FROM (SELECT query_id, lower(unnest(regexp_extract_all(text, '[A-Za-z]+'))) AS term
                  FROM search_queries) q
            JOIN ({BUILD_VOCABULARY_SQL}) v USING (term)
            GROUP BY q.query_id, v.pos) g) t
JOIN ({INVERSE_DOCUMENT_FREQUENCY_SQL}) i USING (pos)
"""

# Reference SQL (DuckDB): dot products of requests and documents sharing a position.
SCORE_DOCUMENTS_SQL = f"""
SELECT q.query_id, d.doc_id, sum(q.weight * d.weight) AS score
FROM ({QUERY_WEIGHTS_SQL}) q JOIN ({TF_IDF_WEIGHTS_SQL}) d USING (pos)
GROUP BY q.query_id, d.doc_id
"""

_ELIGIBLE_SQL = _eligible_query_weights(QUERY_WEIGHTS_SQL)

# Reference SQL (DuckDB): the k nearest documents of every eligible request (every indexed
# document is scored, zero when it shares no position).
NEAREST_DOCUMENTS_SQL = f"""
SELECT query_id, rank, doc_id, score FROM (
  SELECT e.query_id, e.k, d.doc_id, coalesce(s.score, 0.0) AS score,
         CAST(row_number() OVER (PARTITION BY e.query_id
              ORDER BY round(coalesce(s.score, 0.0), 9) DESC, d.doc_id) AS INTEGER) AS rank
  FROM {_ELIGIBLE_SQL} e
  CROSS JOIN (SELECT DISTINCT doc_id FROM ({TF_IDF_WEIGHTS_SQL}) w) d
  LEFT JOIN ({SCORE_DOCUMENTS_SQL}) s ON s.query_id = e.query_id AND s.doc_id = d.doc_id) r
WHERE rank <= k
"""

# Reference SQL (DuckDB): the nearest document of every answered request.
KNN_VOTE_SQL = f"""
SELECT query_id, doc_id, CAST(1 AS BIGINT) AS votes FROM ({NEAREST_DOCUMENTS_SQL}) n WHERE rank = 1
"""

# Reference SQL (DuckDB): majority topic among each request's labelled neighbours.
KNN_CATEGORY_VOTE_SQL = f"""
SELECT query_id, category, votes FROM (
  SELECT query_id, category, votes,
         row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, best, category) AS r
  FROM (SELECT n.query_id, l.category, count(*) AS votes, min(n.rank) AS best
        FROM ({NEAREST_DOCUMENTS_SQL}) n
        JOIN (SELECT DISTINCT page_id, lower(trim(category)) AS category FROM page_categories
              WHERE category IS NOT NULL) l
          ON TRY_CAST(n.doc_id AS BIGINT) = l.page_id
        GROUP BY n.query_id, l.category) v) w
WHERE r = 1
"""

# Reference SQL (DuckDB): the ten highest-weighted terms of every document.
TOP_TERMS_PER_DOCUMENT_SQL = f"""
SELECT doc_id, rank, term, weight FROM (
  SELECT doc_id, term, weight, CAST(row_number() OVER (PARTITION BY doc_id
         ORDER BY round(weight, 9) DESC, term) AS INTEGER) AS rank
  FROM ({TF_IDF_WEIGHTS_SQL}) w) r
WHERE rank <= 10
"""

# Reference SQL (DuckDB): the ten terms with the highest average weight for every label.
TOPIC_TERMS_SQL = f"""
WITH w AS MATERIALIZED ({TF_IDF_WEIGHTS_SQL}),
     l AS (SELECT DISTINCT d.doc_id, lower(trim(c.category)) AS category FROM (SELECT DISTINCT doc_id FROM w) d
           JOIN page_categories c ON TRY_CAST(d.doc_id AS BIGINT) = c.page_id WHERE c.category IS NOT NULL),
     s AS (SELECT category, count(*) AS n_pages FROM l GROUP BY category),
     a AS (SELECT category, term, sum(weight) / any_value(n_pages) AS weight, any_value(n_pages) AS n_pages
           FROM l JOIN s USING (category) JOIN w USING (doc_id) GROUP BY category, term)
SELECT category, CAST(r AS INTEGER) AS rank, term, weight, n_pages FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY round(weight, 9) DESC, term) AS r FROM a) x
WHERE r <= 10
"""

# Reference SQL (DuckDB): the ten most similar other documents of every document.
SIMILAR_DOCUMENTS_SQL = f"""
WITH w AS ({TF_IDF_WEIGHTS_SQL}),
     ids AS (SELECT DISTINCT doc_id FROM w),
     s AS (SELECT a.doc_id, b.doc_id AS other_doc_id, sum(a.weight * b.weight) AS score
           FROM w a JOIN w b ON a.pos = b.pos AND a.doc_id <> b.doc_id
           GROUP BY a.doc_id, b.doc_id)
SELECT doc_id, rank, other_doc_id, score FROM (
  SELECT x.doc_id, y.doc_id AS other_doc_id, coalesce(s.score, 0.0) AS score,
         CAST(row_number() OVER (PARTITION BY x.doc_id
              ORDER BY round(coalesce(s.score, 0.0), 9) DESC, y.doc_id) AS INTEGER) AS rank
  FROM ids x JOIN ids y ON x.doc_id <> y.doc_id
  LEFT JOIN s ON s.doc_id = x.doc_id AND s.other_doc_id = y.doc_id) r
WHERE rank <= 10
"""


def in_blocks(weights: DataFrame, size: int = DOCUMENTS_PER_BLOCK) -> DataFrame:
    """One row per document with its ``block``; a block holds ``size`` documents at most.

    Every task puts its own documents in the order of their heaviest term, so that those which can
    reach high scores come first and share a few blocks.  No document is moved or stored for this.
    """
    ordered = document_vectors(weights).select("doc_id", "pos", "weight", F.array_max("weight").alias("heaviest")).sortWithinPartitions(F.desc("heaviest"), "doc_id")
    # the running number starts anew, 33 bits higher, in every task
    return ordered.select("doc_id", "pos", "weight", F.floor(F.monotonically_increasing_id() / size).alias("block"))


def block_bounds(qw: DataFrame, blocks: DataFrame) -> DataFrame:
    """The highest score that a document of each block can reach, per request that it shares a term with.

    This lists nearly all pairs of requests and blocks; a search works them out where the blocks are."""
    single = blocks.select("block", F.inline(F.arrays_zip("pos", "weight")))
    highest = single.groupBy("block", "pos").agg(F.max("weight").alias("most"))
    return qw.join(highest, "pos").groupBy("query_id", "block").agg(F.sum(F.col("weight") * F.col("most")).alias("bound"))


def open_blocks(bounds: DataFrame, limits: DataFrame) -> DataFrame:
    """Blocks whose bound reaches the request's limit; all of them for a request without one."""
    return bounds.join(limits, "query_id", "left").where("limit is null or bound >= limit")


def knn_category_classify(weights: DataFrame, labels: DataFrame, k: int = 10) -> DataFrame:
    """Predict each indexed document's topic from its ``k`` most similar other labelled
    documents (dot product of weights), by majority vote with ties to the best rank.

    ``weights`` has one row per weight or per document.  Documents with no labelled neighbour get no row.
    """
    from tessera.operators.similarity import most_similar
    labelled_ids = (weights.select("doc_id").distinct()
                    .join(labels, F.col("doc_id").try_cast("bigint") == F.col("page_id"),
                          "left_semi"))
    neighbours = most_similar(weights, None, k, among=materialize(labelled_ids, "labelled-documents"))
    votes = neighbours.join(labels, F.col("other_doc_id").try_cast("bigint") == F.col("page_id"))
    ranked = knn_vote(votes.select(F.col("doc_id").alias("query_id"), "rank", "category"),
                      "category")
    return ranked.select(F.col("query_id").alias("doc_id"), "category")
