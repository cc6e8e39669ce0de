"""The sensor feed as a stream, with exact lateness and per-batch state.

The feed is read with Structured Streaming's file source from a folder of
deliveries (``parking_feed*.parquet``), in delivery order, with the
explicit feed schema. Each job handles micro-batches in ``foreachBatch``:

* Lateness is exact and independent of batch sizes: a row is late when its
  reading time lies more than an allowed span below the greatest time of
  all rows delivered before it (smaller ``row_ord``). Within a batch that is
  a running maximum over ``row_ord``; across batches the maximum so far is
  carried as one row of state. Deliveries must arrive in ``row_ord`` order;
  one that does not is an error, since its rows could be judged wrongly.
* Outputs and state are written per batch to ``<out>/<name>/batch=<id>``,
  overwriting on replay, and read back only when committed. After a stop,
  Spark replays the unfinished batch with the same id and data, so rows are
  neither lost nor repeated. The stream's own checkpoint is
  ``<out>/_checkpoint``.
* A batch reads the state of the batch before it and no other, and a run removes
  its own older states. Totals are kept as one partial table per batch and added
  up when read, so a batch costs the same however long the stream has run.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.feed_text import feed_time
from curbside.functions.time import ts_lit
from curbside.operators.sequences import running
from curbside.session import fresh_path
from curbside.sources.tables import FEED_SCHEMA, Tables

FEED_GLOB = "parking_feed*.parquet"
_BUCKET_ROWS = 1 << 20
# Deliveries that one batch takes unless a number of files is given.
MAX_BATCH_BYTES = 16 << 30


def feed_location(source: "str | Tables", feed_path: str | None = None) -> str:
    """The path or glob the stream watches: ``feed_path`` or the source folder's feed deliveries."""
    if feed_path:
        return feed_path
    folder = source.folder if isinstance(source, Tables) else source
    if folder is None:
        raise ValueError("a streaming job needs a source folder or feed_path")
    return f"{folder.rstrip('/')}/{FEED_GLOB}"


class BatchFolders:
    """Per-batch output and state folders below one job folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._states: set[str] = set()

    def path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/batch={batch_id:012d}"

    def committed(self, name: str, before: int | None = None) -> list[str]:
        folder = self._Path(f"{self.root}/{name}")
        if not self._fs.exists(folder):
            return []
        out = []
        for st in self._fs.listStatus(folder):
            m = re.fullmatch(r"batch=(\d+)", st.getPath().getName())
            if not m or (before is not None and int(m.group(1)) >= before):
                continue
            p = f"{self.root}/{name}/{m.group(0)}"
            if self._fs.exists(self._Path(f"{p}/_SUCCESS")):
                out.append((int(m.group(1)), p))
        return [p for _, p in sorted(out)]

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))

    def write_state(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Write what the next batch needs to know. A repeat of this batch reads the state before it; older ones of this run go."""
        self.write(name, batch_id, df)
        self._states.add(self.path(name, batch_id))
        old = self.path(name, batch_id - 2)
        if old in self._states:
            self._fs.delete(self._Path(old), True)
            self._states.remove(old)

    def latest(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        """The state that the batch before ``before`` left, or the newest one."""
        path = self.path(name, before - 1) if before else None
        if not path or not self._fs.exists(self._Path(f"{path}/_SUCCESS")):
            paths = self.committed(name, before)
            if not paths:
                return self.spark.createDataFrame([], schema)
            path = paths[-1]
        return self.spark.read.schema(schema).parquet(path)

    def union(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        paths = self.committed(name, before)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)


_MAX_SCHEMA = "max_time timestamp_ntz, last_row bigint"


def greatest_time_before(folders: BatchFolders, batch_id: int | None) -> object:
    """The greatest reading time of the batches before ``batch_id`` (None: of all), or None."""
    row = folders.latest("max_time", _MAX_SCHEMA, before=batch_id).first()
    return row["max_time"] if row else None


def with_lateness(folders: BatchFolders, batch: DataFrame, batch_id: int,
                  allowed_seconds: int | None) -> tuple[DataFrame, object]:
    """Add ``reading_time``, ``max_before`` and ``late``; record the new maximum time as state.

    Returns the marked batch and the new maximum reading time (or None).
    """
    state = folders.latest("max_time", _MAX_SCHEMA, before=batch_id).first()
    carried, last_row = state or (None, None)
    batch_max, first, last = batch.select(F.max(feed_time("Timestamp")), F.min("row_ord"), F.max("row_ord")).first()
    if last_row is not None and first is not None and first <= last_row:
        raise ValueError(f"a delivery begins with row {first}, but row {last_row} was delivered before it")
    timed = batch.withColumn("reading_time", feed_time("Timestamp")) \
        .withColumn("__b", F.floor(F.col("row_ord") / F.lit(_BUCKET_ROWS)))
    seq = running(timed, [], ["row_ord"], "reading_time", "__b", "max", "max_before", include_current=False)
    if carried is not None:
        seq = seq.withColumn("max_before", F.greatest(F.col("max_before"), ts_lit(carried)))
    if allowed_seconds is None:
        late = F.lit(False)
    else:
        limit = F.col("max_before") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(allowed_seconds))
        late = F.coalesce(F.col("reading_time") < limit, F.lit(False))
    seq = seq.withColumn("late", late).drop("__b")
    new_max = max([v for v in (carried, batch_max) if v is not None], default=None)
    newest = last if last is not None else last_row
    folders.write_state("max_time", batch_id, folders.spark.createDataFrame([(new_max, newest)], _MAX_SCHEMA))
    return seq, new_max


def run_feed_stream(spark: SparkSession, source: "str | Tables", out_dir: str | None, name: str,
                    handler: Callable[[BatchFolders, DataFrame, int], None],
                    feed_path: str | None = None, max_files_per_trigger: int | None = None,
                    trigger_seconds: float | None = None, run_seconds: float | None = None) -> BatchFolders:
    """Run ``handler`` over every micro-batch of the feed.

    By default the stream processes the deliveries available now, in batches of
    up to ``MAX_BATCH_BYTES`` or ``max_files_per_trigger`` files, and stops;
    rerunning with the same ``out_dir`` resumes from the checkpoint and
    processes only new deliveries. With ``trigger_seconds`` it instead keeps
    watching for deliveries, starting a batch at that interval, and stops
    after ``run_seconds`` (or runs until stopped from outside when that is
    None).
    """
    root = out_dir or fresh_path(spark, "streams", name)
    folders = BatchFolders(spark, root)
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    stream = reader.parquet(feed_location(source, feed_path))

    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            handler(folders, batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.queryName(f"{name}_{abs(hash(root)) % 10**8}").foreachBatch(each) \
        .option("checkpointLocation", f"{root}/_checkpoint")
    if trigger_seconds is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
        if run_seconds is None:
            query.awaitTermination()
        else:
            query.awaitTermination(run_seconds)
            query.stop()
    return folders
