"""Search jobs: tokens, hashed embeddings, the search table and its text index,
nearest-headline, BM25 and hybrid search, and search from SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import headlines as hl
from tidewire.operators import search as sr
from tidewire.operators.calendar import Calendar, sessions
from tidewire.operators import ids
from tidewire.plans import common
from tidewire.plans.common import new_store
from tidewire.functions.text import TOKEN_PATTERN
from tidewire.functions.vectors import is_finite
from tidewire.sources.store import NamedTables
from tidewire.sources.tables import read_table

ENCODER = "enc-2024a"
WIDTH = 32
SEARCH_TABLE, TEXT_INDEX, HASHED_TABLE = "headlines", "headline_terms", "headlines_by_text"
VECTOR_K = 5
TEXT_K = 10
SEARCH_GROUPS = 256
HYBRID_K = 10


def stored_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    v = read_table(spark, data_dir, "article_vectors")
    return (v.filter((F.col("encoder") == ENCODER) & F.col("vector").isNotNull() & (F.size("vector") == WIDTH))
            .select("article_id", "vector"))


def search_table(spark: SparkSession, data_dir: str, store, with_text_index: bool = True) -> DataFrame:
    """Writes the search table to ``store``, its text index beside it and a summary
    of row count and vector length.

    Jobs that only search by vector pass ``with_text_index=False`` and skip
    tokenising the table."""
    headlines = common.ingest(spark, data_dir, store)
    lines = hl.valid_lines(read_table(spark, data_dir, "news_articles")).filter(F.col("title").isNotNull())
    vectors = sr.title_vectors(lines, stored_vectors(spark, data_dir))
    # Stored first: numbering range-partitions its input, and the sampling
    # pass of range partitioning would otherwise recompute the joins.
    with_vec = store.write(headlines.join(vectors, "title"), "headline_vectors")
    numbered = ids.assign_row_ids(with_vec, ["date", "title"], store)
    table = store.write(sr.search_rows(numbered), "search_table")
    store.write(table.agg(F.count("*").alias("rows"), F.min(F.size("vector")).alias("min_len"),
                          F.max(F.size("vector")).alias("max_len")), "search_summary")
    if not with_text_index:
        return table
    index, stats = sr.text_index(table)
    # Sorted by term so that Parquet min/max statistics skip files for a query's
    # terms; range partitioning on (term, id) splits a very common term over
    # several files instead of writing it from one task.
    store.write(index.repartitionByRange("term", "id").sortWithinPartitions("term", "id"), "text_index")
    store.write(stats, "text_stats")
    return table


def search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    q = read_table(spark, data_dir, "scenario_queries")
    return q.filter(F.col("vector").isNotNull() & (F.size("vector") == WIDTH))


def tokenize_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every headline's first 32 lower-cased word tokens and its full token count."""
    return sr.tokenize(common.ingest(spark, data_dir, new_store(spark, "tokenize_headlines")))


def embed_headlines_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every headline embedded by the built-in hashed encoder (32 wide)."""
    headlines = common.ingest(spark, data_dir, new_store(spark, "embed_headlines_hashed"))
    return headlines.select("title", sr.hashed_embedding("title").alias("vector"))


def embed_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario texts embedded from SQL through ``embed(text)``."""
    sr.register_embed(spark)
    read_table(spark, data_dir, "scenario_queries").createOrReplaceTempView("scenario_queries")
    return spark.sql("SELECT query_id, embed(query_text) AS vector FROM scenario_queries")


def save_search(spark: SparkSession, data_dir: str, job: str, location: str | None) -> NamedTables:
    """Builds the search table and its text index and saves both for later jobs, in place of earlier ones."""
    store, tables = new_store(spark, job), common.saved(spark, data_dir, location)
    table = search_table(spark, data_dir, store)
    sr.save_search_table(tables, SEARCH_TABLE, table, ENCODER)
    stats = store.read(spark, "text_stats").first()
    tables.write(store.read(spark, "text_index"), TEXT_INDEX, notes={k: str(v) for k, v in stats.asDict().items()})
    return tables


def build_search_table(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """The searchable headline table: dense ids in (date, title) order, ISO date,
    headline and its stored vector. It is saved as ``headlines`` with its text index
    at ``location``, where later jobs can open it, and replaces an earlier one."""
    return save_search(spark, data_dir, "build_search_table", location).open(SEARCH_TABLE)


def build_text_index(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Term postings of the search table with term and document frequencies, saved as
    ``headline_terms`` in place of an earlier index; its notes hold the collection's size and mean length."""
    return save_search(spark, data_dir, "build_text_index", location).open(TEXT_INDEX)


def save_hashed_table(spark: SparkSession, data_dir: str, tables: NamedTables, store) -> DataFrame:
    """Saves every headline that holds a letter or digit with its hashed vector."""
    worded = common.ingest(spark, data_dir, store).filter(F.col("title").rlike(TOKEN_PATTERN))
    numbered = ids.assign_row_ids(worded, ["date", "title"], store).withColumn("vector", sr.hashed_embedding("title"))
    return sr.save_search_table(tables, HASHED_TABLE, sr.search_rows(numbered), sr.HASHED_ENCODER)


def search_by_text(tables: NamedTables, queries: DataFrame, store, name: str = HASHED_TABLE, k: int = VECTOR_K) -> DataFrame:
    """The headlines of a saved table nearest to each query text (query_id, query_text, as_of).

    Texts are embedded in SQL by the encoder that the table was saved with. Texts
    without a letter or digit find nothing. Distances are rounded to six places; ties
    go to the earlier date, then the first title in code-point order.
    """
    table = sr.open_search_table(tables, name)
    asked = queries.filter(F.col("query_text").rlike(TOKEN_PATTERN)).select("query_id", "as_of", F.expr("embed(query_text)").alias("vector"))
    top = sr.nearest_rows(table, asked, k, before_col="as_of", decimals=6, store=store)
    return top.join(table.select("id", "headline"), "id").select("query_id", "rank", "date", "headline", "distance")


def search_headlines_by_text(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Each scenario's five nearest earlier headlines, found by its words alone."""
    store, tables = new_store(spark, "search_headlines_by_text"), common.saved(spark, data_dir, location)
    save_hashed_table(spark, data_dir, tables, store)
    return search_by_text(tables, read_table(spark, data_dir, "scenario_queries"), store)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, class count and vector length range of the pairs and the search table."""
    store = new_store(spark, "table_summary")
    pairs = common.training_pairs(spark, data_dir, store, "next")
    table = search_table(spark, data_dir, store, with_text_index=False)
    p = pairs.agg(F.lit("pairs").alias("table_name"), F.count("*").alias("rows"),
                  F.countDistinct("label").alias("classes"), F.lit(None).cast("int").alias("min_len"),
                  F.lit(None).cast("int").alias("max_len"))
    s = table.agg(F.lit("search").alias("table_name"), F.count("*").alias("rows"),
                  F.lit(None).cast("bigint").alias("classes"), F.min(F.size("vector")).alias("min_len"),
                  F.max(F.size("vector")).alias("max_len"))
    return p.unionByName(s)


def vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario's five nearest headlines by exact squared distance."""
    store = new_store(spark, "vector_search")
    table = search_table(spark, data_dir, store, with_text_index=False)
    return sr.vector_topk(table, search_queries(spark, data_dir), VECTOR_K, store=store)


def approx_vector_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario's five nearest headlines through an inverted-file index."""
    store = new_store(spark, "approx_vector_search")
    table = search_table(spark, data_dir, store, with_text_index=False)
    return sr.IvfIndex.build(table, store).search(search_queries(spark, data_dir), VECTOR_K)


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario text's ten best headlines by BM25."""
    store = new_store(spark, "bm25_search")
    table = search_table(spark, data_dir, store)
    stats = store.read(spark, "text_stats").first()
    return sr.bm25(table, store.read(spark, "text_index"), stats, read_table(spark, data_dir, "scenario_queries"), TEXT_K, store=store)


def hybrid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vector and BM25 rankings of each scenario merged by reciprocal rank fusion."""
    store = new_store(spark, "hybrid_search")
    table = search_table(spark, data_dir, store)
    stats = store.read(spark, "text_stats").first()
    text = sr.bm25(table, store.read(spark, "text_index"), stats, read_table(spark, data_dir, "scenario_queries"), TEXT_K, store=store)
    vec = sr.vector_topk(table, search_queries(spark, data_dir), HYBRID_K, store=store)
    return sr.reciprocal_rank_fusion(vec, text, k=HYBRID_K)


def historical_analogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scenario's five most similar headlines dated before its as-of date,
    with the return bin of the session that followed each one."""
    store = new_store(spark, "historical_analogues")
    table = search_table(spark, data_dir, store, with_text_index=False)
    queries = search_queries(spark, data_dir)
    top = sr.nearest_rows(table, queries, VECTOR_K, before_col="as_of", store=store)
    targets = common.spx_targets(spark, data_dir, store)
    cal = Calendar.from_sessions(sessions(store.read(spark, "bars")))
    looked = cal.lookup(top, "date", "h_")
    with_asof = looked.join(queries.select("query_id", "as_of"), "query_id")
    nxt = F.col("h_next_session")
    usable = nxt.isNotNull() & (F.col("as_of").isNull() | (nxt < F.col("as_of")))
    out = with_asof.withColumn("_next", F.when(usable, nxt))
    bins = F.broadcast(targets.select(F.col("date").alias("_next"), F.col("bin").alias("next_bin")))
    return out.join(bins, "_next", "left").select("query_id", "rank", "id", "distance", "next_bin")


# A statement in which search is a table function that is filtered, joined and
# grouped: the 50 headlines nearest to the first scenario's vector, by year.
EXAMPLE_SEARCH_SQL = """
SELECT substr(n.date, 1, 4) AS year, count(*) AS headlines, min(n.distance) AS nearest,
       avg(length(s.headline)) AS mean_length
FROM nearest_headlines((SELECT vector FROM scenario_queries
                        WHERE query_id = (SELECT min(query_id) FROM scenario_queries
                                          WHERE vector IS NOT NULL AND size(vector) = 32)), 50) n
JOIN search_table s ON s.id = n.id
WHERE length(s.headline) > 0
GROUP BY substr(n.date, 1, 4)
"""

# Search for many queries at once: the lateral call reads each query's own results.
LATERAL_SEARCH_SQL = """
SELECT q.query_id, n.rank, n.id, n.date, n.headline, n.distance
FROM scenario_queries q, LATERAL nearest_to_query(q.query_id, 5) n
"""


def register_search(spark: SparkSession, table: DataFrame, view: str = "search_table") -> None:
    """Registers the search table as a view and the table function
    ``nearest_headlines(query_vector, k)`` returning (id, date, headline, distance).

    The rows are ranked in ``SEARCH_GROUPS`` groups first, so that whatever k is, the
    last ranking sees k rows from each group at most."""
    table.createOrReplaceTempView(view)
    dist = ("aggregate(zip_with(vector, query_vector, (a, b) -> (CAST(a AS DOUBLE) - CAST(b AS DOUBLE))"
            " * (CAST(a AS DOUBLE) - CAST(b AS DOUBLE))), 0D, (s, x) -> s + x)")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION nearest_headlines(query_vector ARRAY<FLOAT>, k INT)
        RETURNS TABLE (id BIGINT, date STRING, headline STRING, distance DOUBLE)
        RETURN SELECT id, date, headline, distance FROM (
          SELECT id, date, headline, distance, row_number() OVER (ORDER BY distance, id) AS r FROM (
            SELECT id, date, headline, {dist} AS distance,
                   row_number() OVER (PARTITION BY id % {SEARCH_GROUPS} ORDER BY {dist}, id) AS g
            FROM {view}) WHERE g <= k) WHERE r <= k""")


def register_query_search(spark: SparkSession, table: DataFrame, queries: DataFrame, store, largest_k: int = 100) -> None:
    """Registers the table function ``nearest_to_query(query_id, k)`` for a set of queries.

    It returns (rank, id, date, headline, distance), for k up to ``largest_k``, and is
    meant for LATERAL calls with a row's own query_id. All queries are answered by one
    search, in which each task sends its k best rows for each query, and the lateral
    call becomes an equality join with its results. Queries and headlines without a
    finite vector of full width take no part.
    """
    usable = is_finite("vector", WIDTH)
    top = sr.nearest_rows(table.filter(usable), queries.filter(usable), largest_k, store=store)
    found = top.drop("date").join(table.select("id", "date", "headline"), "id")
    found.createOrReplaceTempView("nearest_to_queries")
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION nearest_to_query(query BIGINT, k INT)
        RETURNS TABLE (rank INT, id BIGINT, date STRING, headline STRING, distance DOUBLE)
        RETURN SELECT rank, id, date, headline, distance FROM nearest_to_queries WHERE query_id = query AND rank <= k""")


def run_search_sql(spark: SparkSession, table: DataFrame, statement: str) -> DataFrame:
    """Runs a statement in which ``nearest_headlines`` searches ``table``."""
    register_search(spark, table)
    return spark.sql(statement)


def search_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs a SQL statement that calls nearest-headline search as a table function."""
    table = search_table(spark, data_dir, new_store(spark, "search_sql"), with_text_index=False)
    read_table(spark, data_dir, "scenario_queries").createOrReplaceTempView("scenario_queries")
    return run_search_sql(spark, table, EXAMPLE_SEARCH_SQL)


def search_sql_lateral(spark: SparkSession, data_dir: str) -> DataFrame:
    """All scenarios' five nearest headlines from one SQL statement with a lateral join."""
    store = new_store(spark, "search_sql_lateral")
    table = search_table(spark, data_dir, store, with_text_index=False)
    queries = read_table(spark, data_dir, "scenario_queries")
    queries.createOrReplaceTempView("scenario_queries")
    register_query_search(spark, table, queries, store, largest_k=VECTOR_K)
    return spark.sql(LATERAL_SEARCH_SQL)
