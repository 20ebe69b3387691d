"""Event labels: forward moves of the indicators in volatility classes, splits and noise."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.hashing import TWO_POW_60, chance, texts_hash60, uniform
from tidewire.functions.text import TOKEN_PATTERN, tokens
from tidewire.operators.calendar import Calendar, session_index
from tidewire.operators.market import move_in_unit, usable_closes

HORIZONS = (1, 5, 15)
SIGMA_SESSIONS = 60
CLASSES = (-2, -1, 0, 1, 2)
TITLE_TOKENS = 32

# Exclusive upper ends of the train, validate and test splits.
SPLIT_BOUNDS = (("train", dt.date(2022, 1, 1)), ("validate", dt.date(2024, 1, 1)), ("test", dt.date(2026, 1, 1)))


def volatility_class(move, sigma):
    """-2..+2 cut at -2σ, -σ, +σ and +2σ, each bin closed on the left."""
    return (F.when(move < -2 * sigma, -2).when(move < -sigma, -1).when(move < sigma, 0)
            .when(move < 2 * sigma, 1).otherwise(2))


def session_moves(bars: DataFrame, info: DataFrame, calendar: Calendar, horizons=HORIZONS,
                  sigma_sessions: int = SIGMA_SESSIONS) -> DataFrame:
    """Per indicator, reaction session r and horizon: move, trailing σ and class.

    Closes on each session are carried forward from earlier sessions. A move
    runs from the open of r (or, without one, the close of r - 1) to the close
    of r + h - 1; σ is the sample deviation of the 60 one-session moves ending
    at r - 1, in the same unit. The table has one row per indicator, session
    and horizon, so it stays small and is broadcast to the events.
    """
    ind = F.broadcast(info.filter("is_indicator").select("series", "unit"))
    sess = F.broadcast(session_index(calendar))
    on_sessions = (bars.join(ind, "series")
                   .join(sess, F.col("bar_date") == F.col("session"))
                   .select("series", "session", "open", "close"))
    units = {r["series"]: r["unit"] for r in info.filter("is_indicator").select("series", "unit").collect()}
    unit_of = F.create_map(*[x for k, v in sorted(units.items()) for x in (F.lit(k), F.lit(v))]) if units else None
    if not units:
        return bars.sparkSession.createDataFrame(
            [], "indicator string, reaction date, horizon int, move double, sigma double, label int")
    per_series = (sess.select("session", "idx", F.explode(F.array(*[F.lit(k) for k in sorted(units)])).alias("series"))
                  .withColumn("unit", unit_of[F.col("series")]))
    rows = per_series.join(on_sessions, ["series", "session"], "left")
    usable = F.when(F.col("close").isNotNull() & ~F.isnan("close"), F.col("close"))
    w = Window.partitionBy("series").orderBy("idx")
    rows = rows.withColumn("c", F.last(usable, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    unit = F.col("unit")
    rows = rows.withColumn("step", move_in_unit(unit, F.lag("c").over(w), F.col("c")))
    trailing = w.rowsBetween(-sigma_sessions, -1)
    sigma = F.when(F.count("step").over(trailing) == sigma_sessions, F.stddev_samp("step").over(trailing))
    open_ok = F.col("open").isNotNull() & ~F.isnan("open")
    start = F.when(open_ok, F.col("open")).otherwise(F.lag("c").over(w))
    # All horizons come out of one ordered pass: one end column per horizon,
    # then one row per horizon.
    ends = [(F.lead("c", h - 1).over(w) if h > 1 else F.col("c")).alias(f"_end{h}") for h in horizons]
    rows = rows.select("series", "session", "unit", sigma.alias("sigma"), start.alias("start"), *ends)
    per_horizon = F.array(*[
        F.struct(F.lit(h).alias("horizon"), move_in_unit(unit, F.col("start"), F.col(f"_end{h}")).alias("move"))
        for h in horizons])
    out = (rows.select(F.col("series").alias("indicator"), F.col("session").alias("reaction"), "sigma",
                       F.inline(per_horizon))
           .select("indicator", "reaction", "horizon", "move", "sigma"))
    out = out.filter(F.col("move").isNotNull() & F.col("sigma").isNotNull() & (F.col("sigma") != 0))
    return out.withColumn("label", volatility_class(F.col("move"), F.col("sigma")))


def with_reaction(articles: DataFrame, calendar: Calendar) -> DataFrame:
    """Articles with a valid date, and ``reaction``, the first session strictly after it."""
    looked = calendar.lookup(articles.filter(F.col("date").isNotNull()), "date", "c_")
    return looked.select(*articles.columns, F.col("c_next_session").alias("reaction")).filter(F.col("reaction").isNotNull())


def event_reactions(articles: DataFrame, calendar: Calendar) -> DataFrame:
    """Articles with a valid date and the first session strictly after it."""
    return with_reaction(articles.select("article_id", "date"), calendar)


def event_labels(articles: DataFrame, bars: DataFrame, info: DataFrame, calendar: Calendar) -> DataFrame:
    moves = session_moves(bars, info, calendar)
    events = event_reactions(articles, calendar)
    return (events.join(F.broadcast(moves), "reaction")
            .select("article_id", "indicator", "horizon", "move", "sigma", F.col("label").cast("int")))


def split_of(date, bounds=SPLIT_BOUNDS):
    """The split that a date falls in, null after the last."""
    split = None
    for name, end in bounds:
        cond = date < F.lit(end)
        split = F.when(cond, name) if split is None else split.when(cond, name)
    return split


def split_by_date(articles: DataFrame, bounds=SPLIT_BOUNDS) -> DataFrame:
    return articles.filter(F.col("date").isNotNull()).select("article_id", "date", split_of(F.col("date"), bounds).alias("split"))


def reaction_counts(articles: DataFrame, calendar: Calendar, *groups: str) -> DataFrame:
    """How many articles of each date and group there are, with their reaction session.

    Articles with the same reaction session share all fifteen labels. So statistics of
    labels join this small table with ``session_moves`` and never expand an article
    into a row for each label.
    """
    counts = articles.filter(F.col("date").isNotNull()).groupBy("date", *groups).agg(F.count("*").alias("articles"))
    looked = calendar.lookup(counts, "date", "c_").withColumnRenamed("c_next_session", "reaction")
    return looked.filter(F.col("reaction").isNotNull()).select("date", "reaction", *groups, "articles")


def class_distribution(moves: DataFrame, counts: DataFrame) -> DataFrame:
    """Label counts and shares per split, from the session moves and ``reaction_counts``."""
    split = counts.withColumn("split", split_of(F.col("date"))).filter(F.col("split").isNotNull())
    counted = split.join(F.broadcast(moves), "reaction").groupBy("split", "indicator", "horizon", "label").agg(F.sum("articles").alias("rows"))
    w = Window.partitionBy("split", "indicator", "horizon")
    return counted.withColumn("share", F.col("rows") / F.sum("rows").over(w))


def always_neutral(distribution: DataFrame) -> DataFrame:
    """How predicting class 0 everywhere scores on each head, from the label counts alone."""
    neutral = F.coalesce(F.sum(F.when(F.col("label") == 0, F.col("rows"))), F.lit(0))
    heads = distribution.groupBy("indicator", "horizon").agg(
        F.sum("rows").alias("rows"), neutral.alias("hits"), (F.count_if(F.col("label") != 0) + 1).alias("classes"))
    accuracy = F.col("hits") / F.col("rows")
    return heads.select("indicator", "horizon", "rows", accuracy.alias("accuracy"), accuracy.alias("directional"),
                        (2 * F.col("hits") / (F.col("hits") + F.col("rows")) / F.col("classes")).alias("macro_f1"))


def shock_transitions(moves: DataFrame, counts: DataFrame) -> DataFrame:
    """How often each class of an indicator is followed by each class at the next horizon.

    ``share`` is the share of a following class given the earlier one, ``base`` its share
    whatever the earlier one, and ``lift`` how much likelier the earlier class makes it.
    """
    sessions = counts.groupBy("reaction").agg(F.sum("articles").alias("articles"))
    side = lambda name: F.broadcast(moves.select(
        "reaction", F.col("indicator").alias(f"{name}_indicator"), F.col("horizon").alias(f"{name}_horizon"), F.col("label").cast("int").alias(f"{name}_label")))
    following = F.when(F.col("from_horizon") == HORIZONS[0], HORIZONS[1]).when(F.col("from_horizon") == HORIZONS[1], HORIZONS[2])
    pairs = sessions.join(side("from"), "reaction").join(side("to"), "reaction").filter(F.col("to_horizon") == following)
    heads = ["from_indicator", "from_horizon", "to_indicator"]
    counted = pairs.groupBy(*heads, "from_label", "to_label").agg(F.sum("articles").alias("events"))
    total = lambda *by: F.sum("events").over(Window.partitionBy(*heads, *by))
    shares = counted.withColumn("share", F.col("events") / total("from_label")).withColumn("base", total("to_label") / total())
    return shares.select("from_indicator", "from_horizon", "from_label", "to_indicator", "to_label", "events", "share", "base", (F.col("share") / F.col("base")).alias("lift"))


def changed_labels(articles: DataFrame, before: DataFrame, after: DataFrame, calendar: Calendar) -> DataFrame:
    """The event labels that differ between two states of the session moves.

    The states are compared session by session, and only articles that react in a
    session with a changed label are looked up.
    """
    old, new = (m.select("reaction", "indicator", "horizon", F.col("label").cast("int").alias(n)) for m, n in ((before, "old_label"), (after, "new_label")))
    changed = old.join(new, ["reaction", "indicator", "horizon"], "full").filter(~F.col("old_label").eqNullSafe(F.col("new_label")))
    return (event_reactions(articles, calendar).join(F.broadcast(changed), "reaction")
            .select("article_id", "indicator", "horizon", "old_label", "new_label"))


def neutral_share_flags(distribution: DataFrame, low: float = 0.55, high: float = 0.65) -> DataFrame:
    """Heads whose neutral share lies outside [low, high]."""
    heads = distribution.groupBy("split", "indicator", "horizon").agg(
        F.coalesce(F.sum(F.when(F.col("label") == 0, F.col("share"))), F.lit(0.0)).alias("neutral_share"))
    return heads.withColumn("outside", (F.col("neutral_share") < low) | (F.col("neutral_share") > high))


def oversample_extremes(labels: DataFrame, splits: DataFrame, factor: int = 3) -> DataFrame:
    joined = labels.join(splits.filter(F.col("split").isNotNull()).select("article_id", "split"), "article_id")
    extreme = (F.col("split") == "train") & (F.abs(F.col("label")) == 2)
    copies = F.when(extreme, F.sequence(F.lit(1), F.lit(factor))).otherwise(F.array(F.lit(1)))
    return joined.select("article_id", "indicator", "horizon", "label", "split",
                         F.explode(copies).alias("copy"))


def _noise_moves() -> list[int]:
    """Where noise moves a label: six equally likely places for each class, first those at
    distance 1, then those further away."""
    moves = []
    for apart in (lambda d: d == 1, lambda d: d >= 2):
        for k in CLASSES:
            others = [c for c in CLASSES if apart(abs(c - k))]
            moves += [others[i * len(others) // 6] for i in range(6)]
    return moves


def noisy_label(label, article_id, indicator, horizon, seed: int, p_true: float = 0.7, p_adjacent: float = 0.7):
    """Keeps a label with ``p_true``; otherwise moves it to a class at distance 1
    with ``p_adjacent`` or to one at distance 2 or more, uniformly among the
    valid ones. Draws are hashes of (seed, key), so they do not depend on
    partitioning and repeat for a seed."""
    key = (article_id, indicator, horizon)
    moves = _noise_moves()
    near = F.when(chance(p_adjacent, seed, *key, salt="near"), 0).otherwise(len(moves) // 2)
    place = near + (label - CLASSES[0]) * 6 + F.floor(uniform(seed, *key, salt="pick") * 6) + 1
    moved = F.element_at(F.array(*[F.lit(c) for c in moves]), place.cast("int"))
    return F.when(label.isNull() | chance(p_true, seed, *key, salt="keep"), label).otherwise(moved).cast("int")


def noisy_classes(classes: np.ndarray, article_ids: np.ndarray, indicator: str, horizon: int, seed: int,
                  p_true: float = 0.7, p_adjacent: float = 0.7) -> np.ndarray:
    """``noisy_label`` of many articles' classes at once, with their ids as byte strings. What is not a class stays as it is."""
    def draws(salt, rows):
        return texts_hash60(f"{seed}:{salt}:", article_ids[rows], f":{indicator}:{horizon}")

    below = lambda hashes, p: hashes < math.ceil(p * TWO_POW_60)
    rows = np.flatnonzero(np.isin(classes, CLASSES))
    rows = rows[~below(draws("keep", rows), p_true)]
    moves = np.array(_noise_moves())
    near = np.where(below(draws("near", rows), p_adjacent), 0, len(moves) // 2)
    pick = np.floor(draws("pick", rows) / TWO_POW_60 * 6).astype(int)
    noisy = classes.copy()
    noisy[rows] = moves[near + (classes[rows].astype(int) - CLASSES[0]) * 6 + pick]
    return noisy


def perturb_labels(labels: DataFrame, seed: int, p_true: float = 0.7, p_adjacent: float = 0.7) -> DataFrame:
    """Adds each label's ``noisy_label``."""
    key = (F.col("article_id"), F.col("indicator"), F.col("horizon"))
    return labels.withColumn("noisy", noisy_label(F.col("label"), *key, seed, p_true, p_adjacent))


def category_reactions(moves: DataFrame, counts: DataFrame) -> DataFrame:
    """How markets reacted to each kind of tagged event.

    Per category, escalation flag, indicator and horizon: the labelled events,
    their mean move in units of trailing volatility, and the shares that moved
    up and that were extreme (beyond two deviations either way). ``counts`` are the
    ``reaction_counts`` of tagged articles by category and escalation.
    """
    n = F.col("articles")
    mean = lambda value: F.sum(value * n) / F.sum(n)
    return (counts.join(F.broadcast(moves), "reaction")
            .groupBy("category", "escalation", "indicator", "horizon")
            .agg(F.sum(n).alias("events"),
                 mean(F.col("move") / F.col("sigma")).alias("mean_z"),
                 mean((F.col("label") > 0).cast("double")).alias("up_share"),
                 mean((F.abs(F.col("label")) == 2).cast("double")).alias("extreme_share")))


def purge_split_leaks(articles: DataFrame, calendar: Calendar, sessions: int = max(HORIZONS), bounds=SPLIT_BOUNDS) -> DataFrame:
    """Marks events of a split that know something of another one, and gives the others a clean split.

    ``window_leak``: the ``sessions`` sessions that label the event end after its split does.
    ``text_leak``: an event of an earlier split has the same title, compared by its first
    32 tokens. Only titles that occur in several splits are joined back to the events.
    """
    dated = articles.withColumn("split", split_of(F.col("date"), bounds)).filter(F.col("split").isNotNull())
    reach = F.coalesce(F.lead("session", sessions - 1).over(Window.orderBy("session")), F.max("session").over(Window.partitionBy()))
    # one row per session: the span, not the data, sets its size
    ends = calendar.session_list().select("session", reach.alias("window_end"))
    looked = calendar.lookup(dated.select("article_id", "date", "split", "title"), "date", "c_")
    events = looked.join(F.broadcast(ends), F.col("c_next_session") == F.col("session"), "left")
    late = F.lit(False)
    for name, end in bounds[:-1]:
        late = late | ((F.col("split") == name) & (F.col("window_end") >= F.lit(end)))
    order = F.array_position(F.array(*[F.lit(name) for name, _ in bounds]), F.col("split"))
    words = F.slice(tokens(F.col("title")), 1, TITLE_TOKENS)
    # tokens hold no spaces, so joined tokens are equal only if all are
    events = events.select("article_id", "split", F.coalesce(late, F.lit(False)).alias("window_leak"), order.alias("place"),
                           F.when(F.size(words) > 0, F.md5(F.array_join(words, " "))).alias("words"))
    spread = events.filter(F.col("words").isNotNull()).groupBy("words").agg(F.min("place").alias("first"), F.max("place").alias("last")).filter("first < last")
    marked = events.join(spread.select("words", "first"), "words", "left").withColumn("text_leak", F.coalesce(F.col("first") < F.col("place"), F.lit(False)))
    clean = F.when(~F.col("window_leak") & ~F.col("text_leak"), F.col("split"))
    return marked.select("article_id", "split", "window_leak", "text_leak", clean.alias("clean_split"))


def headlines_behind_shocks(lines: DataFrame, moves: DataFrame, calendar: Calendar, k: int = 5) -> DataFrame:
    """The ``k`` new headlines that most outlets carried just before each extreme one-session move.

    ``lines`` are crawled articles with their parsed ``date``. A headline is new to the first
    session after its earliest date, and only outlets that had it before that session count.
    Lines are reduced to one row per title and outlet first, so a title that fills a large
    share of the crawl costs one row per outlet.
    """
    extreme = (F.col("horizon") == 1) & (F.abs("label") == 2)
    shocks = moves.filter(extreme).select(F.col("reaction").alias("session"), "indicator", F.col("label").cast("int").alias("label"), "move")
    carried = (lines.filter(F.col("date").isNotNull() & F.col("title").rlike(TOKEN_PATTERN))
               .groupBy("title", "source").agg(F.min("date").alias("date")))
    known = carried.withColumn("first_date", F.min("date").over(Window.partitionBy("title")))
    new = calendar.lookup(known, "first_date", "c_").withColumnRenamed("c_next_session", "session")
    new = new.join(F.broadcast(shocks.select("session").distinct()), "session", "left_semi")
    outlets = new.filter(F.col("date") < F.col("session")).groupBy("title", "session").agg(F.count("source").alias("outlets"))
    rank = F.row_number().over(Window.partitionBy("session").orderBy(F.desc("outlets"), "title"))
    top = outlets.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top.join(F.broadcast(shocks), "session").select("session", "indicator", "rank", "label", "move", "title", "outlets")
