"""The streaming headline table survives a restart and re-delivered lines."""

import datetime as dt

import pytest

from tidewire.operators.headlines import first_seen
from tidewire.sources.tables import NEWS_ARTICLES
from tidewire.streaming import first_seen as fs


def line(i, title, date, crawled):
    return (i, title, date, None, "src.example", "en", f"https://src.example/{i}", crawled)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@pytest.fixture(params=["default", "rocksdb"])
def state_store(request, spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    if request.param == "rocksdb":
        spark.conf.set(key, ROCKSDB)
    yield request.param
    spark.conf.set(key, before)


def test_restart_and_redelivery_leave_the_result_unchanged(spark, tmp_path, state_store):
    t0 = dt.datetime(2024, 1, 1)
    batches = [
        [line(1, "Oil", "20240105", t0), line(2, "OIL ", "20240103", t0), line(3, "Gas", "2024-01-02", t0)],
        [line(4, "Oil", "20240102", t0 + dt.timedelta(days=90)), line(5, None, "20240101", t0)],
        [line(1, "Oil", "20240105", t0), line(6, "", "20240107", t0 + dt.timedelta(days=1))],
    ]
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    every = []
    for i, b in enumerate(batches):
        spark.createDataFrame(b, NEWS_ARTICLES).coalesce(1).write.parquet(f"{landing}/part={i}")
        every += b
        fs.run_until_caught_up(spark, f"{landing}/*", work)
    got = sorted(tuple(r) for r in fs.read_first_seen(spark, work).collect())
    want = sorted(tuple(r) for r in first_seen(spark.createDataFrame(every, NEWS_ARTICLES)).collect())
    assert got == want == [("", dt.date(2024, 1, 7)), ("OIL ", dt.date(2024, 1, 3)), ("Oil", dt.date(2024, 1, 2))]
    assert fs.read_quarantine(spark, work).count() == 1
