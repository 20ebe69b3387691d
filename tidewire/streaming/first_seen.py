"""Each title's earliest date, maintained as crawled lines stream in.

Crawled lines land as files in a folder. A streaming aggregation keeps the
earliest valid date per title in the state store; no watermark is set, because
no line may be discarded for arriving late. Every micro-batch appends the
titles whose earliest date changed to the result log, and the headline table
is the minimum per title over that log. Appending a replayed micro-batch again
(after a failure between the write and the commit) therefore changes nothing,
and a restart resumes from the checkpointed offsets and state. Malformed lines
go to a quarantine through the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewire.operators.headlines import with_parsed_dates
from tidewire.sources.tables import NEWS_ARTICLES


def _paths(work: str) -> dict:
    work = work.rstrip("/")
    return {"log": f"{work}/headlines_log", "quarantine": f"{work}/quarantine",
            "ckpt_state": f"{work}/checkpoints/headlines", "ckpt_quarantine": f"{work}/checkpoints/quarantine"}


def start_first_seen(spark: SparkSession, landing: str, work: str, files_per_trigger: int = 64,
                     available_now: bool = True) -> list[StreamingQuery]:
    """Starts the result and quarantine queries over the files in ``landing``.

    With ``available_now`` the queries process what has landed, in file order,
    and stop; otherwise they keep running and pick up new files. Each
    micro-batch takes at most ``files_per_trigger`` files, which bounds the
    work of one batch when a large backlog lands at once.
    """
    p = _paths(work)
    lines = (spark.readStream.schema(NEWS_ARTICLES).option("maxFilesPerTrigger", files_per_trigger)
             .parquet(landing))
    parsed = with_parsed_dates(lines)

    def trig(writer):
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")

    quarantine = trig(parsed.filter(~F.col("valid")).drop("date", "valid").writeStream
                      .format("parquet").option("path", p["quarantine"])
                      .option("checkpointLocation", p["ckpt_quarantine"])).start()
    earliest = (parsed.filter(F.col("valid") & F.col("title").isNotNull())
                .groupBy("title").agg(F.min("date").alias("date")))

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(p["log"])

    result = trig(earliest.writeStream.outputMode("update").foreachBatch(append_changes)
                  .option("checkpointLocation", p["ckpt_state"])).start()
    return [quarantine, result]


def run_until_caught_up(spark: SparkSession, landing: str, work: str, files_per_trigger: int = 64) -> None:
    """Processes everything that has landed and returns when both queries stop."""
    for q in start_first_seen(spark, landing, work, files_per_trigger, available_now=True):
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_first_seen(spark: SparkSession, work: str) -> DataFrame:
    """The headline table: one row per title with its earliest date."""
    log = spark.read.parquet(_paths(work)["log"])
    return log.groupBy("title").agg(F.min("date").alias("date"))


def read_quarantine(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(NEWS_ARTICLES).parquet(_paths(work)["quarantine"])
