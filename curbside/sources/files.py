"""Headered CSV: a writer, and a reader that splits large files without breaking quoted values.

Values may hold commas, quotes (written twice), backslashes and line breaks. A
line break lies inside a value when an odd number of quotes comes before it in its
file. Spark reads a file by splits, so each split first counts its quotes and the
records it would begin in either case; a running total over the splits, one row each,
then tells every split which case holds and how many records come before it.

A task reads the lines of a split in order, so it counts them as they pass. Only the
lines of records that hold line breaks are shuffled.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.functions.feed_text import MISSING_TOKENS
from curbside.operators.joins import bounded_broadcast
from curbside.sources.tables import FEED_COLUMNS

_CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_CSV_PARSE = {
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# One row per file; beyond this many files the headers are joined by shuffle.
MAX_BROADCAST_FILES = 200_000


def csv_sink(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headered CSV, spaces kept as sent and quotes inside values doubled."""
    df.write.mode("overwrite").options(**_CSV_WRITE).csv(path)


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines with their file, the start of their split and their order in it."""
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("line"))


def _counted_in_order(split: Column, quotes: Column, blank: Column) -> Column:
    """For lines as a task reads them: if an odd number of quotes comes before the line in its split (``before``), and the
    records begun so far in the split, if that begins outside (``begun0``) or inside (``begun1``) a value."""

    def running(values: np.ndarray, starts: np.ndarray, carried: int) -> np.ndarray:
        # Sums begin anew at each of ``starts``, the first of them with what the batch before left.
        total = np.cumsum(values)
        before = total[starts] - values[starts]
        before[0] = -carried
        return total - np.repeat(before, np.diff(starts, append=len(values)))

    def count(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        last, carried = None, (0, 0, 0)
        for split, quotes, blank in columns:
            split, quotes = split.to_numpy(), quotes.to_numpy().astype(np.int64)
            filled = ~blank.to_numpy(zero_copy_only=False).astype(bool)
            before, begun = quotes, [quotes, quotes]
            if len(split):
                starts = np.concatenate(([0], np.flatnonzero(split[1:] != split[:-1]) + 1))
                if split[0] != last:
                    carried = (0, 0, 0)
                seen = running(quotes, starts, carried[0])
                before = (seen - quotes) % 2
                begun = [running((filled & (before == k)).astype(np.int64), starts, carried[1 + k]) for k in (0, 1)]
                last, carried = split[-1], (seen[-1], begun[0][-1], begun[1][-1])
            yield pa.StructArray.from_arrays([pa.array(before), *map(pa.array, begun)], ["before", "begun0", "begun1"])

    # Not deterministic, so that no filter is moved before it.
    return F.arrow_udf(count, "before long, begun0 long, begun1 long").asNondeterministic()(split, quotes, blank)


def _records(lines: DataFrame) -> DataFrame:
    """One row per CSV record: ``file``, ``place`` (1..n over all files, headers left out) and ``text``."""
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    blank = F.col("value").isin("", "\r")
    lines = lines.withColumn("quotes", quotes).withColumn("counted", _counted_in_order(F.xxhash64("file", "split"), F.col("quotes"), blank))
    lines = lines.select("file", "split", "line", "value", "quotes", "counted.*")

    splits = lines.groupBy("file", "split").agg(
        (F.sum("quotes") % 2).alias("odd"), F.max("begun0").alias("records0"), F.max("begun1").alias("records1"))
    in_file, overall = Window.partitionBy("file").orderBy("split"), Window.orderBy("file", "split")
    earlier = Window.unboundedPreceding, -1
    splits = splits.withColumn("inside", F.coalesce(F.sum("odd").over(in_file.rowsBetween(*earlier)), F.lit(0)) % 2)
    splits = splits.withColumn("records", F.when(F.col("inside") == 0, F.col("records0")).otherwise(F.col("records1")))
    first = (F.col("records") > 0) & (F.coalesce(F.sum("records").over(in_file.rowsBetween(*earlier)), F.lit(0)) == 0)
    splits = splits.withColumn("has_header", first).select(
        "file", "split", "inside", "has_header", F.coalesce(F.sum("records").over(overall.rowsBetween(*earlier)), F.lit(0)).alias("offset"),
        F.count_if("has_header").over(overall).alias("headers"))

    # One row per split, fewer bytes than the list of files and splits that Spark's driver holds for the scan.
    lines = lines.join(F.broadcast(splits), ["file", "split"], "left")
    # Small files are split by the number of cores, which may change between the two scans.
    changed = F.raise_error(F.lit("files were split in another way while they were read; read them again")).cast("bigint")
    lines = lines.withColumn("inside", F.coalesce("inside", changed))
    begun = F.when(F.col("inside") == 0, F.col("begun0")).otherwise(F.col("begun1"))
    opens_inside = (F.col("inside") + F.col("before")) % 2 == 1
    ends_inside = (F.col("inside") + F.col("before") + F.col("quotes")) % 2 == 1
    header = F.col("has_header") & (begun == 1)
    lines = lines.where((opens_inside | ~blank) & ~header).select(
        "file", "split", "line", "value", (F.col("offset") + begun - F.col("headers")).alias("place"), (opens_inside | ends_inside).alias("part"))
    whole = lines.where(~F.col("part")).select("file", "place", F.col("value").alias("text"))
    parts = lines.where("part").groupBy("file", "place").agg(F.array_sort(F.collect_list(F.struct("split", "line", "value"))).alias("parts"))
    return whole.unionAll(parts.select("file", "place", F.array_join("parts.value", "\n"))) \
        .withColumn("text", F.regexp_replace("text", "\r\\z", ""))


def _headers(lines: DataFrame) -> tuple[DataFrame, list[tuple[str, list[str]]]]:
    """Each file's header line, and the different ones with their column names."""
    per_file = lines.where("split = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
    texts = [r.header for r in per_file.groupBy("header").agg(F.min("file").alias("file")).orderBy("file").collect()]
    return per_file, [(t, next(csv.reader([t.strip("\ufeff\r")]), [])) for t in texts]


def _scan(spark: SparkSession, path: str, columns: list[str] | None, null_tokens: bool) -> DataFrame:
    """``place`` and the text columns, bound by each file's own header."""
    lines = _lines(spark, path)
    per_file, headers = _headers(lines)
    columns = columns or (headers[0][1] if headers else [])
    width = max((len(names) for _, names in headers), default=1)
    values = F.from_csv("text", ", ".join(f"c{i} string" for i in range(width)), _CSV_PARSE)
    records = _records(lines)
    if len(headers) > 1:
        records = records.join(bounded_broadcast(per_file, MAX_BROADCAST_FILES), "file")
    records = records.select("place", values.alias("v"), *(["header"] if len(headers) > 1 else []))

    def value(column: str) -> Column:
        found = [(text, F.col(f"v.c{names.index(column)}")) for text, names in headers if column in names]
        if len(headers) == 1 and found:
            out = found[0][1]
        else:
            out = F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("header") == text, c) for text, c in found])
        return (F.when(~out.isin(MISSING_TOKENS), out) if null_tokens else out).alias(column)

    return records.select("place", *map(value, columns))


def csv_scan(spark: SparkSession, path: str, null_tokens: bool = True) -> DataFrame:
    """Read headered CSV with every column as text, binding columns by header name.

    Nothing is inferred, so the schema never depends on the data, and values stay as
    written; with ``null_tokens`` missing-value tokens become NULL. Files of one folder may
    order their columns differently. Callers cast by name.
    """
    return _scan(spark, path, None, null_tokens).drop("place")


def feed_csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """A raw feed delivery in CSV: ``row_ord``, numbered 1..n without gaps in file order, and the feed's text columns.

    Files follow each other by path. Columns that a file lacks are NULL, and others are left out.
    """
    rows = _scan(spark, path, FEED_COLUMNS, null_tokens=True)
    return rows.select(F.col("place").cast("bigint").alias("row_ord"), *FEED_COLUMNS)
