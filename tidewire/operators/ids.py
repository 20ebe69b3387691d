"""Dense row numbers over a total order without one huge task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.sources.store import TableStore

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_row_ids(df: DataFrame, order_cols: list[str], store: TableStore,
                   name: str = "row_ids", id_col: str = "id",
                   num_partitions: int | None = None) -> DataFrame:
    """Numbers rows 0..n-1 in the order of ``order_cols`` (which must be a key).

    Range partitioning on the full key spreads even a date that holds a third
    of the rows over many tasks. Each task sorts its range and numbers its rows;
    the stored partitions are counted, and a prefix sum over the (few) range
    partitions gives each one its offset. Storing the ranged rows first makes
    the numbering repeatable after an executor loss. Range partitioning samples
    its input in a separate pass, so ``df`` should be a stored table or cheap
    to recompute.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    mono = F.monotonically_increasing_id()
    ranged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_part", F.shiftright(mono, _POSITION_BITS).cast("int"))
              .withColumn("_pos", mono.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))))
    stored = store.write(ranged, name + "_ranged")
    counts = stored.groupBy("_part").count().collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets[row["_part"]] = running
        running += row["count"]
    if not offsets:
        return stored.drop("_part", "_pos").withColumn(id_col, F.lit(None).cast("bigint"))
    # One row per range partition, so the table is small whatever the data.
    table = F.broadcast(spark.createDataFrame(list(offsets.items()), "_part int, _offset bigint"))
    return stored.join(table, "_part").select((F.col("_offset") + F.col("_pos")).cast("bigint").alias(id_col), *df.columns)
