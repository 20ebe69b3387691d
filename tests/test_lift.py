"""Token lift over large next-session moves, on hand-worked pairs."""

import datetime as dt

from tidewire.operators.lift import token_move_lift


def test_lift_counts_each_word_once_per_headline(spark):
    # Made-up headlines; bin 5 is the central bin, every other bin a large move.
    pairs = spark.createDataFrame([
        ("Oil oil spike", dt.date(2024, 1, 2), 8),
        ("Oil steady", dt.date(2024, 1, 3), 5),
        ("Rates steady", dt.date(2024, 1, 4), 5),
        ("RATES jump!", dt.date(2024, 1, 5), 2),
        ("...", dt.date(2024, 1, 8), 9),
    ], "title string, date date, bin int")
    got = {r["token"]: r for r in token_move_lift(pairs).collect()}
    assert set(got) == {"oil", "spike", "steady", "rates", "jump"}
    # 3 of 5 headlines precede a large move.
    assert all(abs(r["corpus_share"] - 0.6) < 1e-12 for r in got.values())
    oil = got["oil"]
    assert (oil["headlines"], oil["large_moves"]) == (2, 1)
    assert abs(oil["share"] - 0.5) < 1e-12 and abs(oil["lift"] - 0.5 / 0.6) < 1e-12
    assert got["steady"]["large_moves"] == 0 and got["steady"]["lift"] == 0.0
    assert abs(got["spike"]["lift"] - 1 / 0.6) < 1e-12


def test_lift_is_null_without_large_moves(spark):
    pairs = spark.createDataFrame([("calm day", dt.date(2024, 1, 2), 5)], "title string, date date, bin int")
    row = token_move_lift(pairs).filter("token = 'calm'").first()
    assert row["corpus_share"] == 0.0 and row["lift"] is None


def test_category_reactions_on_worked_rows(spark):
    from tidewire.operators.labels import category_reactions
    day = [dt.date(2024, 1, d) for d in (2, 3, 4)]
    moves = spark.createDataFrame([
        (day[0], "SPX", 1, 2.0, 1.0, 2), (day[1], "SPX", 1, -0.5, 1.0, 0), (day[2], "SPX", 1, 1.5, 0.5, 2)],
        "reaction date, indicator string, horizon int, move double, sigma double, label int")
    counts = spark.createDataFrame([(day[0], "trade", True, 1), (day[1], "trade", True, 1), (day[2], "trade", False, 3)],
                                   "reaction date, category string, escalation boolean, articles bigint")
    got = {(r["category"], r["escalation"]): r for r in category_reactions(moves, counts).collect()}
    assert set(got) == {("trade", True), ("trade", False)}
    esc = got[("trade", True)]
    assert esc["events"] == 2 and abs(esc["mean_z"] - 0.75) < 1e-12
    assert esc["up_share"] == 0.5 and esc["extreme_share"] == 0.5
    assert got[("trade", False)]["events"] == 3 and got[("trade", False)]["mean_z"] == 3.0 and got[("trade", False)]["extreme_share"] == 1.0
