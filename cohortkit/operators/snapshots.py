"""Tables kept as numbered snapshots in a shared folder.

Each merge writes version N from version N-1 under root/version=N. Writing a
version again replaces it, so re-running a batch after a failure is safe, and
every version is a written table that cuts the lineage of the merges before it.
Once version N is written, versions before N-1 that this table wrote in the
same run are deleted: a replay of batch N+1 needs only version N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def complete_versions(spark: SparkSession, folder: str) -> list[int]:
    """Versions completely written under folder so far (those with a _SUCCESS marker), ascending."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


class SnapshotTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keep_old: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keep_old = keep_old
        self._written: list[int] = []

    def path(self, version: int) -> str:
        return f"{self.root}/version={version:06d}"

    def read(self, version: int) -> DataFrame:
        """The table as of version; before version 0 it is empty."""
        if version < 0:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path(version))

    def versions(self) -> list[int]:
        return complete_versions(self.spark, self.root)

    def read_latest(self) -> DataFrame:
        """The newest complete version, or the empty table when none exists."""
        done = self.versions()
        return self.read(done[-1] if done else -1)

    def write(self, df: DataFrame, version: int) -> DataFrame:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.path(version))
        if version not in self._written:
            self._written.append(version)
        if not self.keep_old:
            self._drop_written_before(version - 1)
        return self.read(version)

    def _drop_written_before(self, version: int) -> None:
        """Delete versions below version that this table wrote in this run."""
        old = [v for v in self._written if v < version]
        if not old:
            return
        jvm = self.spark.sparkContext._jvm
        fs = jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        for v in old:
            fs.delete(jvm.org.apache.hadoop.fs.Path(self.path(v)), True)
            self._written.remove(v)


class AppendLog:
    """A table grown by appends, one folder per version: root/version=N holds
    only the rows added by version N.

    Reading through version N takes every folder up to N (a partition filter),
    so each append writes only its new rows; rewriting a version replaces just
    that version's rows, which keeps replays safe.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, version: int) -> DataFrame:
        path = f"{self.root}/version={version:06d}"
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(self.schema).parquet(path)

    def read_through(self, version: int) -> DataFrame:
        if version < 0:
            return self.spark.createDataFrame([], self.schema)
        with_version = T.StructType(self.schema.fields + [T.StructField("version", T.IntegerType())])
        return (
            self.spark.read.schema(with_version)
            .parquet(self.root)
            .where(F.col("version") <= version)
            .select(*self.schema.fieldNames())
        )

    def read_latest(self) -> DataFrame:
        """All rows up to the newest complete version; none when nothing was written."""
        done = complete_versions(self.spark, self.root)
        return self.read_through(done[-1] if done else -1)
