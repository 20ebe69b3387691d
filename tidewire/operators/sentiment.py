"""Whether the tone of a headline alone foretells the direction of the market.

Scores from -1 to 1 fall into steps of a twentieth, with exactly 0 as a step of its
own. Counting events by step, head and direction is all that fitting needs, so the
model for all fifteen heads comes from one small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.operators import metrics as mt

STEPS = 20
UNKNOWN = STEPS + 1  # the step of events without a score
LEAST_GAIN = 0.2
DIRECTIONS = (-1, 0, 1)
HEAD = ["indicator", "horizon"]


def latest_scores(scored: DataFrame) -> DataFrame:
    """Each article's ``step``, from its latest usable score; of equally late ones the greater scorer's."""
    usable = scored.filter(F.col("score").between(-1, 1))  # leaves out NaN, which counts as greater than all numbers
    latest = usable.groupBy("article_id").agg(F.max_by("score", F.struct("scored_at", "scorer")).alias("score"))
    step = F.signum("score") * F.ceil(F.abs("score") * STEPS)
    return latest.select("article_id", step.cast("int").alias("step"))


def fit(counts: DataFrame) -> DataFrame:
    """For each head and step the direction that the score tells, and the shares of all three.

    ``counts`` has indicator, horizon, step, ``label`` (-1, 0 or 1) and ``n``. A step
    tells its most frequent direction if that is right there clearly more often than at
    all steps: always expecting it must be wrong a fifth less. Otherwise the score says
    nothing and the model stays neutral, also where the market mostly goes one way.
    """
    per = [F.coalesce(F.sum(F.when(F.col("label") == d, F.col("n"))), F.lit(0)) for d in DIRECTIONS]
    table = counts.groupBy(*HEAD, "step").agg(F.sum("n").alias("n"), *(c.alias(f"n{i}") for i, c in enumerate(per)))
    all_steps = Window.partitionBy(*HEAD)  # some forty rows for each head
    here = [F.col(f"n{i}") / F.col("n") for i in range(3)]
    overall = [F.sum(f"n{i}").over(all_steps) / F.sum("n").over(all_steps) for i in range(3)]
    tells = lambda i: (here[i] >= F.greatest(*here)) & (here[i] - overall[i] >= LEAST_GAIN * (1 - overall[i]))
    predicted = F.when(tells(0), -1).when(tells(2), 1).otherwise(0)
    return table.select(*HEAD, "step", predicted.alias("predicted"), F.array(*here).alias("probs"))


def predict(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Adds ``predicted`` and ``probs`` to rows of a head and step; neutral for steps never seen in fitting.

    The model has one row for each head and step, some six hundred at most."""
    known = rows.join(F.broadcast(model), [*HEAD, "step"], "left")
    certain = F.array(*[F.lit(float(d == 0)) for d in DIRECTIONS])
    return known.withColumns({"predicted": F.coalesce("predicted", F.lit(0)), "probs": F.coalesce("probs", certain)})


def signal_check(counts: DataFrame, least_margin: float = 0.03) -> DataFrame:
    """Per head, the macro F1 on test events of a model fitted on training events, beside that of always predicting neutral.

    ``counts`` has ``split`` as well. ``has_signal`` is whether the margin is large enough.
    """
    test = predict(counts.filter("split = 'test'"), fit(counts.filter("split = 'train'")))
    events = test.groupBy(*HEAD).agg(F.sum("n").alias("events"))
    neutral = mt.macro_f1(test.withColumn("predicted", F.lit(0)), HEAD, weight="n").withColumnRenamed("macro_f1", "neutral_f1")
    scores = events.join(mt.macro_f1(test, HEAD, weight="n"), HEAD).join(neutral, HEAD)
    margin = F.col("macro_f1") - F.col("neutral_f1")
    return scores.select(*HEAD, "events", "macro_f1", "neutral_f1", margin.alias("margin"), (margin >= least_margin).alias("has_signal"))
