"""Intermediate tables in the shared work folder, so a lost executor never loses a finished step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbside.session import fresh_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the work folder and read back."""
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that only later steps of the same job read; they are removed when the job ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = fresh_path(spark, "llm", "steps")
        self._count = 0

    def keep(self, df: DataFrame, partitions: int | None = None) -> DataFrame:
        self._count += 1
        path = f"{self._root}/{self._count}"
        (df.coalesce(partitions) if partitions else df).write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        where = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._root)
        where.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
