"""The run workspace: where jobs write their tables.

Tables go to a folder of their own for each run, under the shared folder the
cluster names in ``spark.checkpoint.dir`` (in local mode, when that is unset,
under the session's warehouse directory). A run never deletes anything: replacing a
table means writing a newer version beside the older one, and readers take
the newest.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables of this session."""
    checkpoint = spark.sparkContext.getCheckpointDir()
    if not checkpoint:
        checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


class TableStore:
    """Versioned Parquet tables in one run folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._versions: dict[str, int] = {}
        self._schemas: dict[str, T.StructType] = {}

    @classmethod
    def for_run(cls, spark: SparkSession, job: str) -> "TableStore":
        return cls(f"{shared_root(spark)}/tidewire/{job}-{uuid.uuid4().hex[:12]}")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}/v{self._versions[name]}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None,
              spark: SparkSession | None = None) -> DataFrame:
        """Write ``df`` as the newest version of ``name`` and read it back.

        Reading back cuts the lineage, so later stages restart from stored
        files rather than recomputing, also after an executor is lost. The
        schema is known, so the read-back does not infer it from the files.
        """
        version = self._versions.get(name, 0) + 1
        target = f"{self.root}/{name}/v{version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(target)
        self._versions[name] = version
        self._schemas[name] = _stored_schema(df.schema, partition_by or [])
        return self.read(spark or df.sparkSession, name)

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """The newest version of ``name``, read with the schema it was written with."""
        return spark.read.schema(self._schemas[name]).parquet(self.path(name))

    def has(self, name: str) -> bool:
        return name in self._versions


def _stored_schema(schema: T.StructType, partition_by: list[str]) -> T.StructType:
    """The schema of a written table as read back: partition columns last."""
    kept = [f for f in schema.fields if f.name not in partition_by]
    return T.StructType(kept + [schema[c] for c in partition_by])


class NamedTables:
    """Tables and models kept under names at one location, for later jobs to open.

    Each write fills a folder of its own. Only when it is complete, a row in the
    name's list of versions points to it, so readers never see half a table, and a
    job that still reads the version before can finish. The list is a Parquet table
    itself, so any storage that Spark reaches will do.
    """

    VERSIONS = "version long, folder string, schema string, notes map<string,string>, published_at timestamp"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def new_folder(self, name: str) -> str:
        """A folder for the next version of ``name``, to be filled and then published."""
        return f"{self.location}/{name}/{uuid.uuid4().hex}"

    def publish(self, name: str, folder: str, schema: str = "", notes: dict[str, str] | None = None) -> None:
        """Make a filled folder the newest version of ``name``; ``notes`` are kept beside it."""
        before = self.latest(name)
        row = self.spark.range(1).select(
            F.lit(before.version + 1 if before else 1).cast("long").alias("version"), F.lit(folder.rsplit("/", 1)[-1]).alias("folder"),
            F.lit(schema).alias("schema"), F.from_json(F.lit(json.dumps(notes or {})), "map<string,string>").alias("notes"),
            F.current_timestamp().alias("published_at"))
        row.coalesce(1).write.mode("append").parquet(f"{self.location}/{name}/versions")

    def latest(self, name: str) -> Row | None:
        """The newest complete version of ``name`` with its notes, or None."""
        try:
            versions = self.spark.read.schema(self.VERSIONS).parquet(f"{self.location}/{name}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return versions.orderBy(F.desc("version"), F.desc("published_at"), "folder").first()

    def folder(self, name: str) -> str:
        """Where the newest complete version of ``name`` lies."""
        found = self.latest(name)
        if found is None:
            raise LookupError(f"nothing is saved as {name!r} at {self.location}")
        return f"{self.location}/{name}/{found.folder}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, notes: dict[str, str] | None = None) -> DataFrame:
        """Save ``df`` under ``name`` in place of any earlier table, and open it."""
        folder = self.new_folder(name)
        df.write.partitionBy(*(partition_by or [])).parquet(folder)
        self.publish(name, folder, _stored_schema(df.schema, partition_by or []).json(), notes)
        return self.open(name)

    def open(self, name: str) -> DataFrame:
        """The table saved under ``name`` most recently, by whatever job."""
        found = self.latest(name)
        folder = self.folder(name) if found is None else f"{self.location}/{name}/{found.folder}"
        return self.spark.read.schema(T.StructType.fromJson(json.loads(found.schema))).parquet(folder)
