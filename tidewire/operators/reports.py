"""Predictions beside what really happened: after similar headlines, and after users' overrides."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.operators.calendar import Calendar, session_index

HEAD = ["indicator", "horizon"]


def analogue_support(predictions: DataFrame, analogues: DataFrame, moves: DataFrame, calendar: Calendar,
                     low_confidence: float = 0.4) -> DataFrame:
    """Each prediction with the moves that followed its query's analogues.

    ``analogues`` hold a few dated headlines for each query_id. The move after one is
    known if its last session is not after the prediction's ``state_date``, so a
    prediction is never defended with what came later. ``support`` is the share of known
    moves in the predicted direction, null without any.
    """
    days = session_index(calendar)
    # the moves have one row per indicator, session and horizon, whatever the data
    ended = moves.join(days, F.col("reaction") == F.col("session")).select(
        "reaction", *HEAD, F.signum("label").alias("way"), (F.col("idx") + F.col("horizon") - 1).alias("last"))
    states = predictions.select("query_id", "state_date").distinct().join(
        F.broadcast(days.select(F.col("session").alias("state_date"), F.col("idx").alias("now"))), "state_date")
    past = calendar.lookup(analogues.select("query_id", "date"), "date", "c_").withColumnRenamed("c_next_session", "reaction")
    known = past.join(F.broadcast(ended), "reaction").join(states.select("query_id", "now"), "query_id").filter("last <= now")
    counts = known.groupBy("query_id", *HEAD).agg(
        F.count("*").alias("known"), *(F.count_if(F.col("way") == way).alias(name) for name, way in (("down", -1), ("flat", 0), ("up", 1))))
    joined = predictions.join(counts, ["query_id", *HEAD], "left").fillna(0, ["known", "down", "flat", "up"])
    confidence = F.array_max("probs")
    agreeing = F.when(F.col("predicted") < 0, F.col("down")).when(F.col("predicted") > 0, F.col("up")).otherwise(F.col("flat"))
    return joined.select("query_id", *HEAD, "state_date", "predicted", confidence.alias("confidence"), (confidence < low_confidence).alias("low_confidence"),
                         "known", "down", "flat", "up", F.when(F.col("known") > 0, agreeing / F.col("known")).alias("support"))


def written_reports(supported: DataFrame, analogues: DataFrame) -> DataFrame:
    """One readable text per query, from ``analogue_support`` with its ``query_text`` and the named analogues."""
    line = F.format_string("%s after %d sessions: class %d, confidence %.2f%s; after similar headlines %d down, %d flat, %d up",
                           *HEAD, "predicted", "confidence", F.when(F.col("low_confidence"), " (low)").otherwise(""), "down", "flat", "up")
    in_order = lambda first, text: F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*first, text.alias("line")))), lambda x: x["line"]), "\n")
    # fifteen predictions and a few analogues for each query
    impacts = supported.groupBy("query_id", "query_text", "state_date").agg(in_order(HEAD, line).alias("impacts"))
    named = analogues.groupBy("query_id").agg(in_order(["rank"], F.format_string("%d. %s %s", "rank", F.col("date").cast("string"), "headline")).alias("named"))
    text = F.concat_ws("\n", "query_text", F.concat(F.lit("Markets as of "), F.col("state_date").cast("string")), "impacts",
                       F.lit("Similar past headlines:"), F.coalesce("named", F.lit("none")))
    return impacts.join(named, "query_id", "left").select("query_id", text.alias("report"))


def override_hindsight(overrides: DataFrame, outcomes: DataFrame, predictions: DataFrame) -> DataFrame:
    """How close each scenario's overrides came to what the market did, per horizon.

    ``outcomes`` hold the true ``label`` of articles and ``predictions`` what a model said
    of those that it can be compared on; overrides without an outcome are left out.
    """
    key = ["article_id", *HEAD]
    judged = overrides.join(outcomes.select(*key, "label"), key).join(predictions.select(*key, "predicted"), key, "left")
    miss = F.abs(F.col("override") - F.col("label"))
    compared = F.col("predicted").isNotNull()
    return judged.groupBy("scenario", "horizon").agg(
        F.count("*").alias("overrides"), F.count_if(miss == 0).alias("hits"), F.avg(miss).alias("miss"), F.avg(F.abs("label")).alias("neutral_miss"),
        F.count_if(compared).alias("compared"), F.avg(F.when(compared, miss)).alias("override_miss"),
        F.avg(F.abs(F.col("predicted") - F.col("label"))).alias("model_miss"))
