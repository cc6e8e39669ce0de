"""A folder of stored tables that jobs append to or replace, safely across restarts.

Each write goes to a new subfolder and counts only once Spark has committed
it (its ``_SUCCESS`` marker exists), so a job stopped mid-write leaves
nothing visible and its rerun starts from the same committed state:

* appended tables: ``<root>/<table>/batch=<n>-<id>``; the table is a base
  DataFrame (the store as loaded earlier) plus every committed batch;
* replaced tables: ``<root>/<table>/version=<n>-<id>``; the newest committed
  version is the table, else the base.

``Snapshots`` holds tables that must change together, such as those of a full reload.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SUCCESS = "_SUCCESS"


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _committed(self, table: str, kind: str) -> list[tuple[int, str]]:
        folder = self._Path(f"{self.root}/{table}")
        if not self._fs.exists(folder):
            return []
        found = []
        for st in self._fs.listStatus(folder):
            name = st.getPath().getName()
            m = re.fullmatch(rf"{kind}=(\d+)-[0-9a-f]+", name)
            if m and self._fs.exists(self._Path(f"{self.root}/{table}/{name}/{_SUCCESS}")):
                found.append((int(m.group(1)), f"{self.root}/{table}/{name}"))
        return sorted(found)

    def _next_path(self, table: str, kind: str) -> str:
        folder = self._Path(f"{self.root}/{table}")
        seqs = [0]
        if self._fs.exists(folder):
            for st in self._fs.listStatus(folder):
                m = re.fullmatch(rf"{kind}=(\d+)-[0-9a-f]+", st.getPath().getName())
                if m:
                    seqs.append(int(m.group(1)))
        return f"{self.root}/{table}/{kind}={max(seqs) + 1:08d}-{uuid.uuid4().hex[:12]}"

    # appended tables
    def batches(self, table: str) -> list[str]:
        return [p for _, p in self._committed(table, "batch")]

    def appended(self, table: str, base: DataFrame) -> DataFrame:
        """The base rows plus every committed batch, in the base's columns."""
        paths = self.batches(table)
        if not paths:
            return base
        added = self.spark.read.schema(base.schema).parquet(*paths)
        return base.unionByName(added)

    def append(self, table: str, df: DataFrame) -> str:
        path = self._next_path(table, "batch")
        df.write.mode("errorifexists").parquet(path)
        return path

    # replaced tables
    def current(self, table: str, base: DataFrame | None = None) -> DataFrame | None:
        versions = self._committed(table, "version")
        if not versions:
            return base
        schema = base.schema if base is not None else None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(versions[-1][1])

    def replace(self, table: str, df: DataFrame) -> str:
        path = self._next_path(table, "version")
        df.write.mode("errorifexists").parquet(path)
        return path

    def side_path(self, *parts: str) -> str:
        """A new folder for side output such as rejected rows."""
        return "/".join([self.root, *parts, uuid.uuid4().hex])


@dataclass
class Snapshot:
    """What a commit made visible: the loads that make up each table, and reports of deliveries by name."""

    number: int = 0
    #: False if the loads come on top of tables kept elsewhere.
    complete: bool = False
    loads: dict[str, list[str]] = field(default_factory=dict)
    deliveries: dict[str, list] = field(default_factory=dict)


class Snapshots:
    """Tables that change together: readers see all tables of a commit, or none of its changes.

    A job writes each table once, to ``<root>/<table>/load=<id>``, with accepted and rejected
    rows in partitions of their own. Nothing of it is visible until ``commit`` adds the next
    file to ``<root>/_commits``, which lists the loads of every table. That file appears whole or
    not at all, and two jobs cannot both add the same one. Loads that no commit lists stay unread.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)
        self._files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._Path(self.root).toUri(), conf)
        self._no_overwrite = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)

    def latest(self) -> Snapshot:
        """The newest commit, or an empty snapshot."""
        folder = self._Path(f"{self.root}/_commits")
        names = [s.getPath().getName() for s in self._fs.listStatus(folder)] if self._fs.exists(folder) else []
        numbers = [int(n) for n in names if n.isdigit()]
        if not numbers:
            return Snapshot()
        return Snapshot(**json.loads(self.spark.read.text(f"{self.root}/_commits/{max(numbers):012d}", wholetext=True).first()[0]))

    def commit(self, snapshot: Snapshot) -> None:
        """Make ``snapshot`` the newest; fails if another job has committed its number."""
        draft = self._Path(f"{self.root}/_drafts/{uuid.uuid4().hex}")
        out = self._fs.create(draft)
        out.write(json.dumps(vars(snapshot)).encode())
        out.close()
        self._fs.mkdirs(self._Path(f"{self.root}/_commits"))
        self._files.rename(draft, self._Path(f"{self.root}/_commits/{snapshot.number:012d}"), self._no_overwrite)

    def write(self, table: str, load: str, rows: DataFrame) -> None:
        """Write a table's rows of one load; the boolean column ``rejected`` parts them."""
        rows.write.mode("errorifexists").partitionBy("rejected").parquet(f"{self.root}/{table}/load={load}")

    def read(self, table: str, loads: list[str], schema: T.StructType, rejected: bool = False) -> DataFrame:
        """A table's accepted or rejected rows in some loads, committed or not."""
        if not loads:
            return self.spark.createDataFrame([], schema)
        parted = T.StructType([*schema.fields, T.StructField("rejected", T.BooleanType())])
        return self.spark.read.schema(parted).option("basePath", f"{self.root}/{table}") \
            .parquet(*[f"{self.root}/{table}/load={x}" for x in loads]).where(F.col("rejected") == rejected).select(*schema.names)
