"""Leaks between splits and the headlines behind extreme moves, on worked rows. All titles are made up for the tests."""

import datetime as dt

from tidewire.operators import labels as lb
from tidewire.operators.calendar import Calendar


def calendar_of(spark, *days):
    return Calendar.from_sessions(spark.createDataFrame([(d,) for d in days], "session date"))


def test_events_that_know_another_split_get_no_clean_split(spark):
    day = lambda text: dt.date.fromisoformat(text)
    cal = calendar_of(spark, *(day(x) for x in ("2021-12-01", "2021-12-02", "2021-12-03", "2022-01-03", "2022-01-04", "2024-01-02")))
    rows = [(1, "Storm hits port", "2021-11-30"), (2, "Second day", "2021-12-01"), (3, "Third day", "2021-12-02"), (4, " STORM  hits port!", "2022-01-03"),
            (5, "...", "2021-11-30"), (6, "...", "2022-01-01"), (7, None, "2022-01-03"), (8, "Third day", "2024-01-02"), (9, "Late", "2026-01-01"), (10, "Undated", None),
            (11, "storm hits port", "2021-11-30")]
    articles = spark.createDataFrame([(i, t, d and day(d)) for i, t, d in rows], "article_id long, title string, date date")
    got = {r.article_id: tuple(r)[1:] for r in lb.purge_split_leaks(articles, cal, sessions=2).collect()}
    assert got == {
        1: ("train", False, False, "train"), 2: ("train", False, False, "train"), 3: ("train", True, False, None),
        4: ("validate", True, True, None), 5: ("train", False, False, "train"), 6: ("validate", False, False, "validate"),
        7: ("validate", True, False, None), 8: ("test", False, True, None), 11: ("train", False, False, "train")}
    none = lb.purge_split_leaks(articles, calendar_of(spark)).filter("window_leak")
    assert none.count() == 0


def test_shocks_list_new_headlines_by_outlets(spark):
    mon, tue, wed = (dt.date(2024, 1, d) for d in (1, 2, 3))
    moves = spark.createDataFrame(
        [(tue, "SPX", 1, -0.1, 0.01, -2), (tue, "VIX", 1, 9.0, 1.0, 2), (wed, "SPX", 1, 0.0, 0.01, 0), (wed, "SPX", 5, 0.5, 0.01, 2)],
        "reaction date, indicator string, horizon int, move double, sigma double, label int")
    rows = [("flood", "a", mon), ("flood", "b", mon), ("flood", "b", mon), ("flood", "c", tue), ("quake", "a", mon), ("Quake", "a", mon),
            ("old", "a", dt.date(2023, 12, 1)), ("old", "b", mon), ("later", "a", tue), ("--", "a", mon), (None, "a", mon), ("undated", "a", None)]
    lines = spark.createDataFrame(rows, "title string, source string, date date")
    got = sorted(tuple(r) for r in lb.headlines_behind_shocks(lines, moves, calendar_of(spark, mon, tue, wed), k=2).collect())
    assert got == [(tue, i, rank, label, move, *rest) for i, label, move in (("SPX", -2, -0.1), ("VIX", 2, 9.0))
                   for rank, rest in ((1, ("flood", 2)), (2, ("Quake", 1)))]
