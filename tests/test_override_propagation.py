"""Which predictions an override changes, on hand-worked rows."""

from collections import Counter

from tidewire.operators.overrides import propagation


def test_overrides_reach_later_horizons_only(spark):
    clean = spark.createDataFrame([("a", 1, "VIX", 1), ("b", 1, "SPX", 5), ("b", 1, "WTI", 15)],
                                  "scenario string, article_id bigint, indicator string, horizon int")
    rows = propagation(clean).collect()
    assert Counter((r.scenario, r.state) for r in rows) == {
        ("a", "overridden"): 1, ("a", "kept"): 4, ("a", "rescored"): 10,
        ("b", "overridden"): 2, ("b", "kept"): 9, ("b", "rescored"): 4}
    assert {r.state for r in rows if r.scenario == "b" and r.horizon == 1} == {"kept"}
