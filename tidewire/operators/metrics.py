"""Evaluation metrics over scored rows, per head.

Scored rows carry ``label`` and ``predicted`` (classes) and, where needed,
``probs`` (one probability per class, for classes -2..+2 in order) plus the
head columns named in ``by``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.operators.labels import CLASSES

PROB_FLOOR = 1e-15
# Class weights of the weighted loss, for classes -2..+2 in order.
CLASS_WEIGHTS = (3.0, 1.5, 1.0, 1.5, 3.0)


def class_counts(scored: DataFrame, by=(), bins: int = 10) -> DataFrame:
    """Scored rows counted (``n``) by label, prediction and right-closed confidence ``bin``, with the
    sum of their ``confidence``. Accuracy, F1 and calibration follow from these few rows."""
    confidence = F.array_max("probs")
    b = F.greatest(F.ceil(confidence * bins), F.lit(1)).cast("int")
    return (scored.select(*by, "label", "predicted", b.alias("bin"), confidence.alias("confidence"))
            .groupBy(*by, "label", "predicted", "bin").agg(F.count("*").alias("n"), F.sum("confidence").alias("confidence")))


def _share(hit, weight: str | None):
    """The share of rows with a ``hit``, or of the events that they stand for; null hits don't count."""
    n = F.col(weight) if weight else F.lit(1)
    return F.try_divide(F.sum(F.when(hit, n).when(~hit, 0)), F.sum(F.when(hit.isNotNull(), n)))


def accuracy(scored: DataFrame, by=(), weight: str | None = None) -> DataFrame:
    """Share of right predictions. ``weight`` names a column that says how many events a row stands for."""
    n = F.sum(weight) if weight else F.count("*")
    hits = F.coalesce(F.sum(F.when(F.col("predicted") == F.col("label"), F.col(weight) if weight else F.lit(1))), F.lit(0))
    return scored.groupBy(*by).agg((hits / F.greatest(n, F.lit(1))).alias("accuracy"))


def directional_accuracy(scored: DataFrame, by=(), weight: str | None = None) -> DataFrame:
    """Share of predictions of the right sign, ``weight`` as in ``accuracy``."""
    return scored.groupBy(*by).agg(_share(F.signum("predicted") == F.signum("label"), weight).alias("directional"))


def macro_f1(scored: DataFrame, by=(), weight: str | None = None) -> DataFrame:
    """Mean over classes seen in truth or prediction of 2tp / (2tp + fp + fn).

    2tp + fp + fn equals the class's label count plus its prediction count,
    so per-class counts from one confusion table are enough. ``weight`` names a
    column that says how many events a row stands for.
    """
    conf = scored.groupBy(*by, "label", "predicted").agg((F.sum(weight) if weight else F.count("*")).alias("n"))
    roles = conf.select(*by, F.explode(F.array(
        F.struct(F.col("label").alias("c"), F.col("n").alias("lc"), F.lit(0).cast("bigint").alias("pc"),
                 F.when(F.col("label") == F.col("predicted"), F.col("n")).otherwise(F.lit(0)).alias("tp")),
        F.struct(F.col("predicted").alias("c"), F.lit(0).cast("bigint").alias("lc"), F.col("n").alias("pc"),
                 F.lit(0).cast("bigint").alias("tp")))).alias("r")).select(*by, "r.*")
    per_class = roles.groupBy(*by, "c").agg(F.sum("lc").alias("lc"), F.sum("pc").alias("pc"), F.sum("tp").alias("tp"))
    f1 = 2 * F.col("tp") / (F.col("lc") + F.col("pc"))
    return per_class.groupBy(*by).agg(F.avg(f1).alias("macro_f1"))


def true_prob(probs="probs", label="label", classes=CLASSES):
    return F.element_at(F.col(probs), (F.col(label) - F.lit(classes[0]) + 1).cast("int"))


def cross_entropy(scored: DataFrame, by=()) -> DataFrame:
    nll = -F.log(F.greatest(true_prob(), F.lit(PROB_FLOOR)))
    return scored.groupBy(*by).agg(F.avg(nll).alias("cross_entropy"), F.count("*").alias("rows"))


def weighted_loss(scored: DataFrame, by=(), weights=CLASS_WEIGHTS) -> DataFrame:
    w = F.element_at(F.array(*[F.lit(x) for x in weights]), (F.col("label") + 3).cast("int"))
    nll = -F.log(F.greatest(true_prob(), F.lit(PROB_FLOOR)))
    return scored.groupBy(*by).agg((F.sum(w * nll) / F.sum(w)).alias("weighted_loss"))


def calibration(scored: DataFrame, by=(), bins: int = 10):
    """(curve, error): per confidence bin count, mean confidence and accuracy,
    and the expected calibration error per head. Bins are right-closed."""
    return counted_calibration(class_counts(scored, by, bins), by)


def counted_calibration(counts: DataFrame, by=()):
    """``calibration`` from the ``class_counts`` of scored rows."""
    curve = counts.groupBy(*by, "bin").agg(F.sum("n").alias("rows"), (F.sum("confidence") / F.sum("n")).alias("confidence"),
                                           _share(F.col("predicted") == F.col("label"), "n").alias("accuracy"))
    share = F.col("rows") / F.sum("rows").over(Window.partitionBy(*by))
    ece = curve.withColumn("_w", share).groupBy(*by).agg(
        F.sum(F.col("_w") * F.abs(F.col("accuracy") - F.col("confidence"))).alias("ece"))
    return curve, ece


def flag_low_confidence(scored: DataFrame, least: float) -> DataFrame:
    """Adds each prediction's top probability and whether it is below ``least``."""
    return (scored.withColumn("confidence", F.array_max("probs"))
            .withColumn("low_confidence", F.col("confidence") < least))


def horizon_summary(f1: DataFrame) -> DataFrame:
    """Mean and worst macro F1 of the heads per horizon, and the 15-day to 1-day ratio of means."""
    per_h = f1.groupBy("horizon").agg(F.avg("macro_f1").alias("mean_f1"), F.min("macro_f1").alias("worst_f1"))
    # per_h holds one row per horizon (three), so this window is tiny.
    one_day = F.max(F.when(F.col("horizon") == 1, F.col("mean_f1"))).over(Window.partitionBy())
    return per_h.withColumn("ratio_15_to_1",
                            F.when(F.col("horizon") == 15, F.try_divide(F.col("mean_f1"), one_day)))
