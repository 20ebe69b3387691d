"""Reports that set predictions beside outcomes, on worked rows. All headlines are made up for the tests."""

import datetime as dt

from tests.test_leaks_and_shocks import calendar_of
from tidewire.operators import reports as rp

D = [dt.date(2024, 1, d) for d in (1, 2, 3, 4, 5)]
PROBS = [0.1, 0.3, 0.2, 0.2, 0.2]


def test_only_moves_that_had_ended_support_a_prediction(spark):
    predictions = spark.createDataFrame(
        [(1, "SPX", 1, D[2], -1, PROBS), (1, "SPX", 5, D[2], 1, [0.0, 0.0, 0.0, 1.0, 0.0]), (2, "SPX", 1, D[4], 0, PROBS)],
        "query_id long, indicator string, horizon int, state_date date, predicted int, probs array<double>")
    analogues = spark.createDataFrame([(1, 1, D[0], "storm"), (1, 2, D[1], "flood"), (1, 3, D[2], "quake"), (2, 1, D[4], "late")], "query_id long, rank int, date date, headline string")
    # the five-session move after the first headline has not ended by the state's date
    moves = spark.createDataFrame([(D[1], "SPX", 1, -2), (D[2], "SPX", 1, 1), (D[3], "SPX", 1, -1), (D[1], "SPX", 5, 2)], "reaction date, indicator string, horizon int, label int")
    report = rp.analogue_support(predictions, analogues, moves, calendar_of(spark, *D))
    got = {(r.query_id, r.horizon): (r.confidence, r.low_confidence, r.known, r.down, r.flat, r.up, r.support) for r in report.collect()}
    assert got == {(1, 1): (0.3, True, 2, 1, 0, 1, 0.5), (1, 5): (1.0, False, 0, 0, 0, 0, None), (2, 1): (0.3, True, 0, 0, 0, 0, None)}
    named = report.join(spark.createDataFrame([(1, "What if it rains?"), (2, None)], "query_id long, query_text string"), "query_id")
    texts = {r.query_id: r.report for r in rp.written_reports(named, analogues).collect()}
    assert texts[1].splitlines()[0] == "What if it rains?" and texts[1].endswith("1. 2024-01-01 storm\n2. 2024-01-02 flood\n3. 2024-01-03 quake")
    assert "SPX after 1 sessions: class -1, confidence 0.30 (low); after similar headlines 1 down, 0 flat, 1 up" in texts[1] and len(texts) == 2


def test_hindsight_compares_overrides_with_the_chain(spark):
    head = "article_id long, indicator string, horizon int"
    overrides = spark.createDataFrame([("a", 1, "SPX", 1, 2), ("a", 2, "SPX", 1, 0), ("a", 3, "SPX", 1, 1), ("b", 1, "SPX", 1, -1), ("b", 2, "VIX", 5, 1)], f"scenario string, {head}, override int")
    outcomes = spark.createDataFrame([(1, "SPX", 1, 2), (2, "SPX", 1, -1), (2, "VIX", 5, 0)], f"{head}, label int")
    predictions = spark.createDataFrame([(2, "SPX", 1, 1), (9, "SPX", 1, 0)], f"{head}, predicted int")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in rp.override_hindsight(overrides, outcomes, predictions).collect()}
    assert got == {("a", 1): (2, 1, 0.5, 1.5, 1, 1.0, 2.0), ("b", 1): (1, 0, 3.0, 2.0, 0, None, None), ("b", 5): (1, 0, 1.0, 0.0, 0, None, None)}
