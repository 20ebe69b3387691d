"""Statistics of event labels that count articles by session, and label revisions."""

import datetime as dt

from pyspark.sql import functions as F

from tests.test_plans import plan_of
from tidewire.operators import headlines as hl
from tidewire.operators import labels as lb
from tidewire.operators import targets as tg
from tidewire.operators.calendar import Calendar, sessions
from tidewire.sources.tables import read_table

MON, TUE = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_outlets_that_cannot_be_ordered_are_both_first(spark):
    noon = dt.datetime(2024, 1, 1, 12)
    rows = [("storm", "a", "20240101", None), ("storm", "b", "20240101", noon), ("storm", "c", "20240102", None), ("storm", "c", "20240102", None),
            ("tie", "a", None, noon), ("tie", "b", "bad", noon), ("late", "a", "20240101", None), ("late", "b", "20240101", dt.datetime(2024, 1, 2)),
            ("again", "a", "20240105", None), ("again", "a", "20240101", None), ("again", "b", "20240103", None),
            ("  ", "d", "20240101", None), (None, "d", "20240101", None), ("undated", "d", "1 Jan", None)]
    lines = spark.createDataFrame(rows, "title string, source string, article_date string, published_at timestamp")
    got = {r.source: (r.titles, r.first_titles, r.copied_titles, r.first_share) for r in hl.first_publishers(lines).collect()}
    assert got == {"a": (4, 4, 0, 1.0), "b": (4, 2, 2, 0.5), "c": (1, 0, 1, 0.0)}


def worked_moves(spark):
    rows = [(MON, "SPX", 1, -2), (MON, "SPX", 5, 1), (MON, "VIX", 5, 0), (TUE, "SPX", 1, -2), (TUE, "SPX", 5, -1), (TUE, "SPX", 15, 2)]
    return spark.createDataFrame([(*r[:3], 0.1, 0.2, r[3]) for r in rows], "reaction date, indicator string, horizon int, move double, sigma double, label int")


def test_transitions_on_worked_rows(spark):
    counts = spark.createDataFrame([(MON, MON, 3), (TUE, MON, 0), (TUE, TUE, 1)], "date date, reaction date, articles bigint")
    got = {tuple(r)[:5]: (r.events, r.share, r.base, r.lift) for r in lb.shock_transitions(worked_moves(spark), counts).collect()}
    assert got == {
        ("SPX", 1, -2, "SPX", 1): (3, 0.75, 0.75, 1.0), ("SPX", 1, -2, "SPX", -1): (1, 0.25, 0.25, 1.0),
        ("SPX", 1, -2, "VIX", 0): (3, 1.0, 1.0, 1.0), ("SPX", 5, -1, "SPX", 2): (1, 1.0, 1.0, 1.0)}


def real_inputs(spark, folder):
    bars = read_table(spark, folder, "market_bars")
    cal = Calendar.from_sessions(sessions(bars))
    articles = hl.with_parsed_dates(hl.distinct_articles(read_table(spark, folder, "news_articles"), ("article_id", "article_date")))
    return bars, read_table(spark, folder, "series_info"), cal, articles


def test_articles_are_counted_by_date_before_they_meet_labels(spark, sf0001):
    bars, info, cal, articles = real_inputs(spark, sf0001)
    plan = plan_of(lb.reaction_counts(articles, cal))
    # distinct articles are shuffled by id, their counts by date, and nothing else by article
    assert plan.index("hashpartitioning(date") < plan.index("hashpartitioning(article_id") and plan.count("hashpartitioning(article_id") == 1


def test_revision_rows_turn_the_old_labels_into_the_new(spark, sf0001):
    bars, info, cal, articles = real_inputs(spark, sf0001)
    label = lambda state: {tuple(r)[:3]: r.label for r in lb.event_labels(articles, state, info, cal).select("article_id", "indicator", "horizon", "label").collect()}
    first, last = tg.earliest_bars(bars), tg.latest_bars(bars)
    old, new = label(first), label(last)
    moves = [lb.session_moves(state, info, cal) for state in (first, last)]
    rows = lb.changed_labels(articles, *moves, cal).collect()
    assert rows and all(r.old_label != r.new_label for r in rows)
    for r in rows:
        key = (r.article_id, r.indicator, r.horizon)
        assert old.pop(key, None) == r.old_label
        if r.new_label is not None:
            old[key] = r.new_label
    assert old == new
    assert lb.changed_labels(articles, moves[0], moves[0], cal).count() == 0
