"""Full reload of the store from the feed, and additions to it, under type and key checks.

Normalizes the feed, then loads lot, driver, spot, sensor, reservation, stay
and reading tables in that order (parents first). Spots and sensors keep the
first row per spot, and readings the first per (spot, time), comparing the
values as sent, before any check; rows removed that way are repeats. Every
other row is either loaded or skipped with a reject reason:

* a present value fails conversion (keys to integers after trimming spaces,
  ``20.0`` allowed; times need a full date and round to the second; fees
  round half-up to cents within decimal(10,2); labels over 50 characters);
* a primary key is NULL or repeats an accepted key;
* a unique label repeats (NULLs may repeat);
* a spot has no lot;
* a non-null reference is absent from the parent's accepted rows.

Each table is written once, accepted and skipped rows in partitions of their
own, and all seven become visible together when the last one is written (see
``curbside.sources.store.Snapshots``). A load that stops before that changes nothing.
Generated keys (sensor, reservation, stay) are numbered without gaps over accepted
rows in feed order, from counts per range of the feed, so a second reload
gives identical tables and keys.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbside.functions.feed_text import amount, feed_time, integral_key, label_fits
from curbside.functions.time import ts_lit
from curbside.operators import constraints as C
from curbside.operators.keys import keep_first
from curbside.operators.sequences import running
from curbside.plans.normalize import STAGED_ORDER, Staged, normalize_feed, read_feed, stage
from curbside.session import fresh_path, job_path, path_exists
from curbside.sources.files import csv_scan
from curbside.sources.store import Snapshot, Snapshots
from curbside.sources.tables import LOAD_ORDER, STORED_TABLES, Tables, open_tables

PRESENT = "already stored"
# Feed rows per range for numbering generated keys.
_RANGE_ROWS = 1 << 17


def _convert(df: DataFrame, raw: str, typed, reason: str) -> DataFrame:
    """Replace text column ``raw`` by ``typed`` and keep the text as ``raw_<name>``; a present value that fails is a reject."""
    df = df.withColumns({f"raw_{raw}": F.col(raw), "__typed": typed})
    df = C.add_reason(df, F.col(raw).isNotNull() & F.col("__typed").isNull(), reason)
    return df.withColumn(raw, F.col("__typed")).drop("__typed")


def _label(df: DataFrame, col: str) -> DataFrame:
    return C.add_reason(df, F.col(col).isNotNull() & ~label_fits(col), f"{col} longer than 50")


class _Loader:
    """One load into a store; with ``stored`` tables, keys and references are checked against these as well."""

    def __init__(self, store: Snapshots, stored: Tables | None = None):
        self.store, self.stored = store, stored
        self.load = uuid.uuid4().hex
        self.report: dict[str, tuple[int, int, int]] = {}

    def accepted(self, table: str) -> DataFrame:
        """The parent rows that may be referred to: those of this load, and the stored ones."""
        new = self.store.read(table, [self.load], STORED_TABLES[table].schema)
        return new if self.stored is None else self.stored[table].select(*new.columns).unionAll(new)

    def set_aside(self, df: DataFrame, table: str, *keys: str) -> DataFrame:
        """Begin the checks: rows whose ``keys`` are stored take no part in them."""
        if self.stored is None:
            return df.withColumn(C.REASON, F.lit(None).cast("string"))
        known = self.stored[table]
        if "RecordTimestamp" in keys:
            # Only readings of the delivery's own period can be there already; older files are skipped by their statistics.
            lo, hi = df.agg(F.min("RecordTimestamp"), F.max("RecordTimestamp")).first()
            known = known.where(F.col("RecordTimestamp").between(ts_lit(lo), ts_lit(hi)) if lo else F.lit(False))
        known = known.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct().withColumn("__hit", F.lit(True))
        same = [F.col(k) == F.col(f"__{k}") for k in keys]
        df = df.join(known, same, "left").withColumn(C.REASON, F.when(F.col("__hit"), PRESENT))
        return df.drop("__hit", *[f"__{k}" for k in keys])

    def finish(self, table: str, checked: DataFrame, order: str) -> None:
        """Number generated keys and write accepted and skipped rows at once, counting both."""
        spec = STORED_TABLES[table]
        ok = C.ok(checked)
        # Only skipped rows keep their text as sent; the others leave it behind before they are shuffled to be numbered.
        raw = [c for c in checked.columns if c.startswith("raw_")]
        checked = checked.withColumns({c: F.when(~ok, F.col(c)) for c in raw})
        if spec.generated_key:
            greatest = 0 if self.stored is None else self.stored[table].agg(F.max(spec.generated_key)).first()[0] or 0
            checked = checked.withColumn("__range", F.floor(F.col(order) / F.lit(_RANGE_ROWS)))
            checked = running(checked, [], [order], ok.cast("bigint"), "__range", "sum", "__number")
            checked = checked.withColumn(spec.generated_key, F.when(ok, F.col("__number") + F.lit(greatest)))
        counts = Observation(f"loaded_{table}")
        checked = checked.observe(counts, F.count_if(ok).alias("loaded"), F.count_if(F.col(C.REASON) == PRESENT).alias("present"),
                                  F.count(F.lit(1)).alias("rows"))
        self.store.write(table, self.load, checked.where(ok | (F.col(C.REASON) != PRESENT)).select(
            *[F.col(f.name).cast(f.dataType) for f in spec.schema.fields], F.col(order).alias("feed_order"), C.REASON, *raw, (~ok).alias("rejected")))
        n = counts.get
        self.report[table] = n["loaded"], n["present"], n["rows"] - n["loaded"] - n["present"]

    def fk(self, df: DataFrame, col: str, parent: str, parent_col: str) -> DataFrame:
        return C.check_foreign_key(df, col, self.accepted(parent), parent_col, STORED_TABLES[parent].ddl_name)

    def fill(self, staged: Staged) -> None:
        """Check and write the seven staging tables, parents first."""
        lots = self.set_aside(staged.lots, "parking_lot", "LotID")
        lots = C.check_primary_key(_label(lots, "Zone"), ["LotID"], "first_ord")
        self.finish("parking_lot", C.check_unique(lots, ["Zone"], "first_ord", "duplicate Zone", allow_null=True), "first_ord")

        drivers = self.set_aside(staged.drivers, "driver", "DriverID")
        drivers = C.check_primary_key(_label(drivers, "UserType"), ["DriverID"], "first_ord")
        self.finish("driver", C.check_unique(drivers, ["UserType"], "first_ord", "duplicate UserType", allow_null=True), "first_ord")

        spots = self._keyed(keep_first(staged.spots, ["SpotID"], "first_ord"), "parking_spot", "SpotID")
        spots = C.check_not_null(_label(_label(spots, "SpotType"), "Status"), "LotID")
        spots = self.fk(spots, "LotID", "parking_lot", "LotID")
        self.finish("parking_spot", C.check_primary_key(spots, ["SpotID"], "first_ord"), "first_ord")

        sensors = self._keyed(keep_first(staged.sensors, ["SpotID"], "first_ord"), "sensor", "SpotID")
        sensors = self.fk(sensors, "SpotID", "parking_spot", "SpotID")
        self.finish("sensor", C.check_unique(sensors, ["SpotID"], "first_ord", "duplicate SpotID", allow_null=True), "first_ord")

        res = staged.reservations
        for c in ("StartTime", "EndTime"):
            res = _convert(res, c, feed_time(c), f"{c} not a date-time")
        res = _label(_convert(res, "SpotID", integral_key("SpotID"), "SpotID not an integer"), "Status")
        res = self.fk(res, "DriverID", "driver", "DriverID")
        self.finish("reservation", self.fk(res, "SpotID", "parking_spot", "SpotID"), "row_ord")

        ev = staged.events
        for c in ("EntryTime", "ExitTime"):
            ev = _convert(ev, c, feed_time(c), f"{c} not a date-time")
        ev = _convert(ev, "FeeCharged", amount("FeeCharged"), "FeeCharged not a decimal(10,2)")
        ev = _convert(ev, "SpotID", integral_key("SpotID"), "SpotID not an integer")
        ev = self.fk(ev, "DriverID", "driver", "DriverID")
        self.finish("parking_event", self.fk(ev, "SpotID", "parking_spot", "SpotID"), "row_ord")

        av = keep_first(staged.availability, ["SpotID", "RecordTimestamp"], "row_ord")
        av = self._keyed(av, "availability_record", "SpotID", "RecordTimestamp")
        av = self.fk(_label(av, "AvailabilityStatus"), "SpotID", "parking_spot", "SpotID")
        self.finish("availability_record", C.check_primary_key(av, ["SpotID", "RecordTimestamp"], "row_ord"), "row_ord")

    def _keyed(self, df: DataFrame, table: str, *keys: str) -> DataFrame:
        """Rows with typed keys; those already stored are set aside before a failed conversion can reject them."""
        typed = {"SpotID": integral_key("SpotID"), "RecordTimestamp": feed_time("RecordTimestamp")}
        df = df.withColumns({f"raw_{k}": F.col(k) for k in keys}).withColumns({k: typed[k] for k in keys})
        df = self.set_aside(df, table, *keys)
        for k, what in (("SpotID", "an integer"), ("RecordTimestamp", "a date-time")):
            if k in keys:
                df = C.add_reason(df, F.col(f"raw_{k}").isNotNull() & F.col(k).isNull(), f"{k} not {what}")
        return df


_REPORT = "table_name string, loaded long, skipped long"


def load_staged(spark: SparkSession, staged: Staged, store_dir: str) -> DataFrame:
    """Validate the staging tables and make them the store's tables; report loaded and skipped rows."""
    store = Snapshots(spark, store_dir)
    before = store.latest()
    loader = _Loader(store)
    loader.fill(staged)
    store.commit(Snapshot(before.number + 1, True, {t: [loader.load] for t in LOAD_ORDER}))
    return spark.createDataFrame([(STORED_TABLES[t].ddl_name, n, bad) for t, (n, _, bad) in loader.report.items()], _REPORT)


def refresh_from_feed(spark: SparkSession, source: "str | Tables", store_dir: str | None = None,
                      repair_hours: bool = False) -> DataFrame:
    """Replace the seven stored tables from the feed and report (table_name, loaded, skipped).

    The input is checked before any table changes, and readers see the old tables until all
    seven are written. ``store_dir`` defaults to a fixed store below the work folder, so repeated
    runs replace its tables; ``repair_hours`` first turns bare-hour stay times into full times.
    """
    t = open_tables(spark, source)
    if t.folder is not None and not path_exists(spark, t.path("parking_feed")):
        raise FileNotFoundError(t.path("parking_feed"))
    staged = stage(read_feed(spark, t, repair_hours))
    report = load_staged(spark, staged, store_dir or job_path(spark, "store"))
    staged.release()
    return report


def read_staged(spark: SparkSession, staging_dir: str) -> Staged:
    """The seven staging tables as ``normalize_feed`` wrote them (headered CSV, text kept as sent)."""
    frames = {}
    for name in STAGED_ORDER:
        df = csv_scan(spark, f"{staging_dir.rstrip('/')}/{name}")
        casts = {c: F.col(c).cast("bigint") for c in ("first_ord", "row_ord", "LotID", "DriverID") if c in df.columns}
        frames[name] = df.withColumns(casts)
    return Staged(**frames)


def load_from_staging(spark: SparkSession, staging_dir: str, store_dir: str) -> DataFrame:
    """Validate and load staging CSVs written by ``normalize_feed`` into ``store_dir``.

    All seven staging folders must exist before any table changes. Returns (table_name, staged, repeats,
    loaded, skipped): rows in the folder, those removed for an earlier one of the same
    spot (or spot and time), and the outcome of the others.
    """
    missing = [n for n in STAGED_ORDER if not path_exists(spark, f"{staging_dir.rstrip('/')}/{n}")]
    if missing:
        raise FileNotFoundError(f"staging tables missing: {missing}")
    staged = read_staged(spark, staging_dir)
    rows = []
    for (_, frame), table, done in zip(staged.items(), LOAD_ORDER, load_staged(spark, staged, store_dir).collect()):
        kept = done.loaded + done.skipped
        n = frame.count() if STORED_TABLES[table].dedup_on else kept
        rows.append((done.table_name, n, n - kept, done.loaded, done.skipped))
    return spark.createDataFrame(rows, "table_name string, staged long, repeats long, loaded long, skipped long")


def reload_through_staging(spark: SparkSession, source: "str | Tables", staging_dir: str | None = None,
                           store_dir: str | None = None) -> DataFrame:
    """Reload the store by way of staging files: write the feed's seven staging CSVs, then load from these alone.

    For sites where normalization and loading run apart, with files handed over between
    them. Both folders default to new ones below the work folder. Returns the report of ``load_from_staging``.
    """
    staging = staging_dir or fresh_path(spark, "staging")
    normalize_feed(spark, source, staging_dir=staging)
    return load_from_staging(spark, staging, store_dir or fresh_path(spark, "staged_store"))


def _delivery_name(feed: DataFrame) -> str:
    """A name that only the same rows with the same numbers share."""
    codes = F.xxhash64(*feed.columns).cast("decimal(38,0)")
    n, total = feed.agg(F.count(F.lit(1)), F.sum(codes)).first()
    return f"{n} rows, {total or 0}"


def add_feed_to_store(spark: SparkSession, source: "str | Tables", store_dir: str | None = None, delivery: str | None = None) -> DataFrame:
    """Add a feed delivery to the stored tables; rows stored before never change.

    Zones and user types keep the key of the stored row with the same text, and new ones get new
    keys. Lots, categories, spots, sensors and readings that are stored already are set aside as
    present; every reservation and stay is new. The other rows are checked as in a reload, against
    stored and new rows together, and generated keys continue above the greatest stored one.

    The tables are those of ``store_dir`` after a reload; in a store without one (by default a new
    store) they are those of ``source`` and what earlier deliveries added. All seven change together when the last
    one is written. The commit also keeps the report under the name of the ``delivery`` (by default a
    digest of its rows), so a job that is run again adds nothing twice. Returns (table_name,
    inserted, present, skipped, total).
    """
    t = open_tables(spark, source)
    store = Snapshots(spark, store_dir or fresh_path(spark, "growing_store"))
    before = store.latest()
    delivery = delivery or _delivery_name(t.parking_feed)
    if delivery not in before.deliveries:
        stored = _tables_of(spark, store, before, t)
        loader = _Loader(store, stored)
        staged = stage(read_feed(spark, t), stored.parking_lot, stored.driver)
        loader.fill(staged)
        staged.release()
        report = [(STORED_TABLES[n].ddl_name, *loader.report[n], stored[n].count() + loader.report[n][0]) for n in LOAD_ORDER]
        before = Snapshot(before.number + 1, before.complete, {n: [*before.loads.get(n, []), loader.load] for n in LOAD_ORDER},
                          before.deliveries | {delivery: report})
        store.commit(before)
    return spark.createDataFrame([tuple(r) for r in before.deliveries[delivery]],
                                 "table_name string, inserted long, present long, skipped long, total long")


def _tables_of(spark: SparkSession, store: Snapshots, snapshot: Snapshot, base: Tables | None) -> Tables:
    frames = {}
    for name in LOAD_ORDER:
        rows = store.read(name, snapshot.loads.get(name, []), STORED_TABLES[name].schema)
        if not snapshot.complete:
            if base is None:
                raise FileNotFoundError(f"{store.root} holds additions only; give the tables they were made to")
            rows = base[name].select(*rows.columns).unionAll(rows)
        frames[name] = rows
    return Tables.of(spark, **frames)


def stored_tables(spark: SparkSession, store_dir: str, base: Tables | None = None) -> Tables:
    """The tables of a store as of its latest commit; ``base`` holds those that deliveries were added to, if not a reload's."""
    store = Snapshots(spark, store_dir)
    return _tables_of(spark, store, store.latest(), base)


def skipped_rows(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """The rows of a table that the store's current loads skipped: typed and raw values, place in the feed and reason."""
    store = Snapshots(spark, store_dir)
    spec = STORED_TABLES[table]
    raw = {"parking_spot": ["SpotID"], "sensor": ["SpotID"], "reservation": ["StartTime", "EndTime", "SpotID"],
           "parking_event": ["EntryTime", "ExitTime", "FeeCharged", "SpotID"], "availability_record": ["SpotID", "RecordTimestamp"]}
    extra = [T.StructField("feed_order", T.LongType()), T.StructField(C.REASON, T.StringType()),
             *[T.StructField(f"raw_{c}", T.StringType()) for c in raw.get(table, [])]]
    return store.read(table, store.latest().loads.get(table, []), T.StructType([*spec.schema.fields, *extra]), rejected=True)
