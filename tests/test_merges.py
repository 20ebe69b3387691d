"""Merging deliveries into tables that earlier jobs left. All titles and prices are made up."""

from datetime import date, datetime

from tidewire.plans.corpus import merge_crawl
from tidewire.plans.targets import merge_deliveries
from tidewire.sources.store import NamedTables, TableStore

LINES = "article_id string, article_date string, title string, crawled_at timestamp"


def test_later_jobs_merge_into_the_saved_headlines(spark, tmp_path):
    def merge(run, lines):
        store = TableStore(f"{tmp_path}/{run}")
        rows = merge_crawl(NamedTables(spark, f"{tmp_path}/saved"), spark.createDataFrame(lines, LINES), store).collect()
        return {r.title: r.date for r in rows}, len(rows)

    monday = [("a", "20240105", "Port opens", datetime(2024, 1, 8, 9)), ("b", "2024-1-5", "Bad date", datetime(2024, 1, 8, 9)),
              ("c", "20231230", "Dam holds", datetime(2023, 12, 31, 9)), ("d", "20240103", "No crawl time", None), ("e", "x", "Bad too", None)]
    first = {"Port opens": date(2024, 1, 5), "Dam holds": date(2023, 12, 30), "No crawl time": date(2024, 1, 3)}
    assert merge("one", monday) == (first, 3)
    assert merge("two", monday) == (first, 3)
    tuesday = [("f", "20240102", "Port opens", datetime(2024, 1, 9, 9)), ("g", "20240109", "Dam holds", datetime(2024, 1, 9, 9)),
               ("h", "20241399", "Bad month", datetime(2024, 1, 9, 9))]
    assert merge("three", tuesday) == (first | {"Port opens": date(2024, 1, 2)}, 3)
    # each malformed line is kept once, also those of days that came twice
    kept = NamedTables(spark, f"{tmp_path}/saved").open("quarantine").collect()
    assert sorted(r.article_id for r in kept) == ["b", "e", "h"]


def test_later_jobs_merge_into_the_saved_bars(spark, tmp_path):
    schema = "series string, bar_date date, open double, close double, volume long, loaded_at timestamp"
    early = ("SPX", date(2024, 1, 5), 1.0, 2.0, 3, datetime(2024, 1, 5, 22))
    late = ("SPX", date(2024, 1, 5), 1.0, None, 3, datetime(2024, 1, 6, 22))
    other = ("VIX", date(2024, 1, 5), 4.0, 5.0, None, datetime(2024, 1, 5, 22))
    merge = lambda *rows: sorted(map(tuple, merge_deliveries(NamedTables(spark, f"{tmp_path}/saved"), spark.createDataFrame(rows, schema)).collect()))
    assert merge(late, late) == [late]
    assert merge(early, other) == [late, other]
