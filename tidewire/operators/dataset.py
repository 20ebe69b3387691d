"""The per-event training table: text, embedding, market state, tags, labels and split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions.vectors import is_finite
from tidewire.operators.calendar import Calendar
from tidewire.operators.events import with_close_date
from tidewire.operators.labels import HORIZONS, split_of, with_reaction
from tidewire.operators.market import STATE_FEATURES
from tidewire.operators.overrides import INDICATORS
from tidewire.operators.tags import TAG_WIDTH

EMBED_WIDTH = 32
HEADS = [f"{i}_{h}" for h in HORIZONS for i in INDICATORS]


def _zeros(n: int):
    return F.array_repeat(F.lit(0.0), n)


def state_vectors(state: DataFrame) -> DataFrame:
    """The market state of each ``date`` as one array, with zeros for missing features."""
    return state.select("date", F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in STATE_FEATURES]).alias("state"))


def session_labels(moves: DataFrame) -> DataFrame:
    """The fifteen labels of each reaction session in one row."""
    return (moves.withColumn("head", F.concat_ws("_", "indicator", "horizon"))
            .groupBy("reaction").pivot("head", HEADS).agg(F.first("label").cast("int")))


def dated_events(articles: DataFrame, calendar: Calendar, vectors: DataFrame, tag_bits: DataFrame) -> DataFrame:
    """Each dated article with its split, its sessions, and its vector and tags if it has them.

    Sessions and split follow from an article's own dates, so only vectors and tags are
    joined by article.
    """
    dated = with_close_date(with_reaction(articles.filter(F.col("article_id").isNotNull()), calendar), calendar)
    titles = [c for c in dated.columns if c == "title"]
    return (dated.select("article_id", "date", *titles, "reaction", "close_date", split_of(F.col("date")).alias("split"))
            .join(vectors.select("article_id", F.col("vector").alias("embedding")), "article_id", "left")
            .join(tag_bits, "article_id", "left"))


def with_market(events: DataFrame, moves: DataFrame, state: DataFrame) -> DataFrame:
    """One row per labelled event of ``dated_events``.

    Events take their labels from their reaction session and their market state from
    the close known at publication, so no event sees a later close. The tables with one
    row per session are broadcast. Missing vectors, tags or state features become zeros.
    """
    ev = (events.join(F.broadcast(session_labels(moves)), "reaction")
          .join(F.broadcast(state_vectors(state).withColumnRenamed("date", "close_date")), "close_date", "left"))
    return ev.select(
        "article_id", "date", "split", *[c for c in events.columns if c == "title"],
        F.coalesce(F.col("embedding").cast("array<double>"), _zeros(EMBED_WIDTH)).alias("embedding"),
        F.coalesce("bits", _zeros(TAG_WIDTH)).alias("tags"),
        F.coalesce("state", _zeros(len(STATE_FEATURES))).alias("state"),
        *HEADS)


def assemble(articles: DataFrame, calendar: Calendar, moves: DataFrame, vectors: DataFrame, tag_bits: DataFrame, state: DataFrame) -> DataFrame:
    """One row per labelled event, see ``dated_events`` and ``with_market``."""
    return with_market(dated_events(articles, calendar, vectors, tag_bits), moves, state)


def scenario_events(queries: DataFrame, calendar: Calendar, state: DataFrame) -> DataFrame:
    """Described scenarios as untagged events on the market state known before them.

    ``state_date`` is the latest session before the scenario's ``as_of`` date, or the
    last session if it has none. Queries without a finite vector of full width, and
    those dated before all sessions, are left out.
    """
    asked = queries.filter(is_finite("vector", EMBED_WIDTH))
    dated = calendar.lookup(asked, "as_of", "c_")
    last = F.when(F.col("as_of").isNull(), F.lit(calendar.last)).otherwise(F.col("c_prev_session"))
    on = dated.withColumn("state_date", last).filter(F.col("state_date").isNotNull())
    known = state_vectors(state).withColumnRenamed("date", "state_date")
    return on.join(F.broadcast(known), "state_date", "left").select(
        "query_id", "state_date", F.col("vector").cast("array<double>").alias("embedding"), _zeros(TAG_WIDTH).alias("tags"),
        F.coalesce("state", _zeros(len(STATE_FEATURES))).alias("state"))


def long_labels(dataset: DataFrame) -> DataFrame:
    """The dataset's fifteen label columns as (article_id, indicator, horizon, label) rows."""
    stack = F.array(*[F.struct(F.lit(i).alias("indicator"), F.lit(h).alias("horizon"),
                               F.col(f"{i}_{h}").cast("int").alias("label"))
                      for h in HORIZONS for i in INDICATORS])
    return (dataset.select("article_id", F.inline(stack)).filter(F.col("label").isNotNull()))
