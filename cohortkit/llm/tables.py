"""Reading corpus tables and writing intermediate ones to the shared folder."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.session import new_run_dir


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Scratch:
    """Tables of one run under the folder that all executors share.

    Writing a table cuts its lineage: a lost executor costs only a re-read.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_run_dir(spark, name)
        self.written: list[str] = []
        self.newest: dict[str, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{len(self.written)}-{name}"
        self.written.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def rewrite(self, df: DataFrame, name: str) -> DataFrame:
        """Write df, then delete the table that the last call with this name wrote. For loops that need only the newest one."""
        old, table = self.newest.get(name), self.write(df, name)
        self.newest[name] = self.written[-1]
        if old:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(old)
            folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        return table


class Bitmap:
    """Tells which 64-bit hashes may be in a column, from a table of fixed size.

    Only bits come to the driver, never more than the given number, however many
    hashes there are. It lets some others through, so a join has to follow.
    """

    def __init__(self, hashes: DataFrame, column: str, bits: int):
        places = hashes.select(F.pmod(column, F.lit(bits)).alias("bit"))
        parts = places.groupBy(F.expr("bit DIV 32").alias("part")).agg(F.expr("bit_or(shiftleft(1L, int(bit % 32)))").alias("bits")).toPandas()
        table = np.zeros(bits // 32, np.uint32)
        table[parts.part.to_numpy(np.int64)] = parts.bits.to_numpy(np.int64).astype(np.uint32)
        self.bits, self.table = np.uint64(bits), table.view(np.uint8)

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        bit = hashes % self.bits
        return self.table[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1
