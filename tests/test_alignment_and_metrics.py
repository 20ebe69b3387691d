"""Session alignment across a daylight-saving change, and metric edge cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidewire.operators import events as ev
from tidewire.operators import metrics as mt
from tidewire.operators.calendar import Calendar

D = dt.date


def weekday_calendar(spark):
    days = [D(2024, 3, 1) + dt.timedelta(days=i) for i in range(20)]
    sess = spark.createDataFrame([(d,) for d in days if d.weekday() < 5], "session date")
    return Calendar.from_sessions(sess)


def test_alignment_around_daylight_saving(spark):
    cal = weekday_calendar(spark)
    ts = [dt.datetime(2024, 3, 8, 14, 0), dt.datetime(2024, 3, 8, 14, 30), dt.datetime(2024, 3, 9, 13, 0),
          dt.datetime(2024, 3, 11, 14, 0), dt.datetime(2024, 3, 12, 2, 0)]
    arts = spark.createDataFrame([(i, t, None) for i, t in enumerate(ts)],
                                 "article_id bigint, published_at timestamp, date date")
    nxt = {r[0]: r[2] for r in ev.align_next_session(arts, cal).collect()}
    hours = {r[0]: r[1] for r in ev.align_by_market_hours(arts, cal).collect()}
    known = {r[0]: r[1] for r in ev.known_close_date(arts, cal).collect()}
    assert [nxt[i] for i in range(5)] == [D(2024, 3, 11), D(2024, 3, 11), D(2024, 3, 11), D(2024, 3, 12), D(2024, 3, 12)]
    assert [hours[i] for i in range(5)] == [D(2024, 3, 8), D(2024, 3, 11), D(2024, 3, 11), D(2024, 3, 12), D(2024, 3, 12)]
    assert [known[i] for i in range(5)] == [D(2024, 3, 7), D(2024, 3, 7), D(2024, 3, 8), D(2024, 3, 8), D(2024, 3, 11)]


def test_alignment_outside_the_calendar(spark):
    cal = weekday_calendar(spark)
    arts = spark.createDataFrame([(1, None, D(2024, 2, 20)), (2, None, D(2024, 4, 1))],
                                 "article_id bigint, published_at timestamp, date date")
    got = {r[0]: r[2] for r in ev.align_next_session(arts, cal).collect()}
    assert got == {1: D(2024, 3, 1), 2: None}
    known = {r[0]: r[1] for r in ev.known_close_date(arts, cal).collect()}
    assert known == {2: D(2024, 3, 20)}


def test_metrics_worked_example(spark):
    rows = [(0, 0), (0, 0), (1, 2), (2, 2)]
    probs = [0.65, 0.0, 0.35, 0.0, 0.0]
    df = spark.createDataFrame([("h", l, p, probs) for l, p in rows],
                               "head string, label int, predicted int, probs array<double>")
    assert mt.accuracy(df, ["head"]).first()["accuracy"] == 0.75
    assert mt.directional_accuracy(df, ["head"]).first()["directional"] == 1.0
    assert abs(mt.macro_f1(df, ["head"]).first()["macro_f1"] - 5 / 9) < 1e-12
    _, ece = mt.calibration(df, ["head"])
    assert abs(ece.first()["ece"] - 0.1) < 1e-12


def test_macro_f1_counts_only_seen_classes(spark):
    df = spark.createDataFrame([(0, 0)] * 3, "label int, predicted int")
    assert mt.macro_f1(df).first()["macro_f1"] == 1.0


def test_weighted_loss_by_hand(spark):
    rows = [("a", -2, [0.5, 0.2, 0.1, 0.1, 0.1]), ("a", 0, [0.1, 0.1, 0.25, 0.5, 0.05])]
    scored = spark.createDataFrame(rows, "head string, label int, probs array<double>")
    # an extreme class weighs 3, the neutral one 1
    expected = (3 * math.log(2) + math.log(4)) / 4
    assert mt.weighted_loss(scored, ["head"]).first().weighted_loss == pytest.approx(expected)


def test_low_confidence_is_below_the_bound(spark):
    scored = spark.createDataFrame([(1, [0.4, 0.3, 0.3]), (2, [0.39, 0.31, 0.3]), (3, None)], "id int, probs array<double>")
    flags = {r.id: r.low_confidence for r in mt.flag_low_confidence(scored, 0.4).collect()}
    assert flags == {1: False, 2: True, 3: None}


def test_horizon_summary_by_hand(spark):
    f1 = spark.createDataFrame([(1, 0.4), (1, 0.6), (5, 0.3), (15, 0.2), (15, 0.3)], "horizon int, macro_f1 double")
    rows = {r.horizon: (r.mean_f1, r.worst_f1, r.ratio_15_to_1) for r in mt.horizon_summary(f1).collect()}
    assert rows == {1: (0.5, 0.4, None), 5: (0.3, 0.3, None), 15: (0.25, 0.2, 0.5)}
