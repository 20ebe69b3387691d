"""The sentiment check on planted directions; scores and moves are made up for the tests."""

import datetime as dt
import random

from tidewire.operators import sentiment as st


def test_latest_usable_score_counts(spark):
    at = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]
    rows = [(1, "v1", 0.2, at[0]), (1, "v2", -0.31, at[1]), (1, "v3", None, at[2]), (2, "v1", float("nan"), at[0]), (3, "v1", 0.5, at[0]), (3, "v2", 0.0, at[0]),
            (4, "v1", 1.5, at[0]), (5, "v1", 0.01, at[0]), (6, "v1", -1.0, at[0])]
    scored = spark.createDataFrame(rows, "article_id bigint, scorer string, score double, scored_at timestamp")
    assert {r.article_id: r.step for r in st.latest_scores(scored).collect()} == {1: -7, 3: 0, 5: 1, 6: -20}


def counts(spark, direction):
    rng = random.Random(8)
    rows = [(split, "SPX", 1, step, direction(step, rng), 3) for split in ("train", "test") for step in range(-20, 21) for _ in range(30)]
    return spark.createDataFrame(rows + [("train", "VIX", 1, 0, 0, 1)], "split string, indicator string, horizon int, step int, label int, n bigint")


def test_a_planted_signal_is_found_and_noise_is_not(spark):
    (found,) = st.signal_check(counts(spark, lambda step, rng: (step > 0) - (step < 0))).collect()
    assert found.has_signal and found.macro_f1 == 1 and found.events == 41 * 30 * 3
    (noise,) = st.signal_check(counts(spark, lambda step, rng: rng.choices([-1, 0, 1], [2, 6, 2])[0])).collect()
    assert not noise.has_signal and abs(noise.margin) < 0.03


def test_steps_never_seen_are_neutral(spark):
    table = counts(spark, lambda step, rng: 1)
    (row,) = st.signal_check(table.filter("split = 'test' OR step > 0")).collect()
    right = 20 / 41
    assert abs(row.macro_f1 - (2 * right / (1 + right)) / 2) < 1e-9 and row.neutral_f1 == 0
