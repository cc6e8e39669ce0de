"""The parking data model: the raw feed and the seven stored tables.

Stored tables are Parquet folders or files named ``<name>.parquet`` below a
store folder. ``Tables`` opens them lazily with their declared schema, so a
job only scans the tables and columns its plan needs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw feed columns in delivery order; every field but row_ord arrives as text.
FEED_COLUMNS = [
    "Timestamp",
    "Parking_Spot_ID",
    "Parking_Lot_Section",
    "Spot_Size",
    "Occupancy_Status",
    "User_Type",
    "Reserved_Status",
    "Entry_Time",
    "Exit_Time",
    "Payment_Amount",
]

FEED_SCHEMA = T.StructType(
    [T.StructField("row_ord", T.LongType(), False)]
    + [T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS]
)


@dataclass(frozen=True)
class TableSpec:
    """One stored table: file name, DDL name, schema and keys."""

    name: str
    ddl_name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)
    generated_key: str | None = None
    dedup_on: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_L, _S, _TS, _FEE = T.LongType(), T.StringType(), T.TimestampNTZType(), T.DecimalType(10, 2)

STORED_TABLES: dict[str, TableSpec] = {
    "parking_lot": TableSpec(
        "parking_lot", "ParkingLot", _schema(("LotID", _L), ("Zone", _S)),
        primary_key=("LotID",), unique=("Zone",)),
    "driver": TableSpec(
        "driver", "Driver", _schema(("DriverID", _L), ("UserType", _S)),
        primary_key=("DriverID",), unique=("UserType",)),
    "parking_spot": TableSpec(
        "parking_spot", "ParkingSpot",
        _schema(("SpotID", _L), ("SpotType", _S), ("Status", _S), ("LotID", _L)),
        primary_key=("SpotID",), not_null=("LotID",),
        foreign_keys=(("LotID", "parking_lot", "LotID"),), dedup_on=("SpotID",)),
    "sensor": TableSpec(
        "sensor", "Sensor", _schema(("SensorID", _L), ("SpotID", _L)),
        primary_key=("SensorID",), unique=("SpotID",),
        foreign_keys=(("SpotID", "parking_spot", "SpotID"),),
        generated_key="SensorID", dedup_on=("SpotID",)),
    "reservation": TableSpec(
        "reservation", "Reservation",
        _schema(("ReservationID", _L), ("StartTime", _TS), ("EndTime", _TS), ("Status", _S),
                ("DriverID", _L), ("SpotID", _L)),
        primary_key=("ReservationID",),
        foreign_keys=(("DriverID", "driver", "DriverID"), ("SpotID", "parking_spot", "SpotID")),
        generated_key="ReservationID"),
    "parking_event": TableSpec(
        "parking_event", "ParkingEvent",
        _schema(("EventID", _L), ("EntryTime", _TS), ("ExitTime", _TS), ("FeeCharged", _FEE),
                ("DriverID", _L), ("SpotID", _L)),
        primary_key=("EventID",),
        foreign_keys=(("DriverID", "driver", "DriverID"), ("SpotID", "parking_spot", "SpotID")),
        generated_key="EventID"),
    "availability_record": TableSpec(
        "availability_record", "AvailabilityRecord",
        _schema(("SpotID", _L), ("RecordTimestamp", _TS), ("AvailabilityStatus", _S)),
        primary_key=("SpotID", "RecordTimestamp"),
        foreign_keys=(("SpotID", "parking_spot", "SpotID"),),
        dedup_on=("SpotID", "RecordTimestamp")),
}

# Parents before children: the order in which a full reload fills the store.
LOAD_ORDER = ["parking_lot", "driver", "parking_spot", "sensor", "reservation",
              "parking_event", "availability_record"]

SCHEMAS: dict[str, T.StructType] = {n: s.schema for n, s in STORED_TABLES.items()}
SCHEMAS["parking_feed"] = FEED_SCHEMA


class Tables:
    """Lazy access to the feed and stored tables of one folder, or to given DataFrames.

    ``Tables.at(spark, folder)`` reads ``folder/<name>.parquet`` with the declared
    schema on first use. ``Tables.of(spark, name=df, ...)`` wraps DataFrames, as
    tests and callers holding catalog tables do.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/") if folder else None
        self._frames = dict(frames or {})

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "Tables":
        return cls(spark, folder=folder)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, frames=frames)

    def path(self, name: str) -> str:
        if self.folder is None:
            raise KeyError(f"table {name} was not given")
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            reader = self.spark.read
            if name in SCHEMAS:
                reader = reader.schema(SCHEMAS[name])
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]


def open_tables(spark: SparkSession, source: "str | Tables") -> Tables:
    """Accept a folder path or an existing ``Tables``."""
    return source if isinstance(source, Tables) else Tables.at(spark, source)
