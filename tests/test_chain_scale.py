"""Shortcuts of the chain at scale: noise drawn in NumPy, and metrics from counted classes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewire.operators import metrics as mt
from tidewire.operators.labels import noisy_classes, noisy_label


@pytest.mark.parametrize("p_true", [0.0, 0.7, 1.0])
def test_noise_of_many_articles_equals_that_of_single_labels(spark, p_true):
    ids = [0, -3, 7, 2 ** 62, *range(7000000000, 7000000400)]
    rows = [(a, None if n % 9 == 0 else n % 5 - 2) for n, a in enumerate(ids)]
    df = spark.createDataFrame(rows, "article_id long, label int")
    drawn = df.select("article_id", noisy_label(F.col("label"), F.col("article_id"), F.lit("US10Y"), F.lit(5), 7, p_true).alias("noisy"))
    expected = {r.article_id: r.noisy for r in drawn.collect()}
    classes = np.array([-9 if label is None else label for _, label in rows], np.int8)
    got = noisy_classes(classes, np.array(ids).astype("S20"), "US10Y", 5, 7, p_true)
    assert {a: None if c == -9 else int(c) for a, c in zip(ids, got)} == expected


def test_metrics_from_class_counts_equal_those_of_rows(spark):
    rows = [("a", n % 5 - 2, n * n % 5 - 2, [0.1 + n % 7 / 10, 0.05]) for n in range(60)] + [("b", 1, 0, [0.3])]
    scored = spark.createDataFrame(rows, "head string, label int, predicted int, probs array<double>")
    counts = mt.class_counts(scored, ["head"])
    assert counts.agg(F.sum("n")).first()[0] == 61
    for metric in (mt.accuracy, mt.directional_accuracy, mt.macro_f1):
        plain, counted = (dict(df.collect()) for df in (metric(scored, ["head"]), metric(counts, ["head"], "n")))
        assert counted == pytest.approx(plain)
    right = [p == q for h, p, q, _ in rows if h == "a"]
    assert dict(mt.accuracy(counts, ["head"], "n").collect()) == pytest.approx({"a": sum(right) / 60, "b": 0})
