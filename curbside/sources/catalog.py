"""The seven parking tables as catalog tables in a namespace.

Spark's file tables accept no key or identity clauses, so keys are checked
by the loader; here the tables only get their names, column types and order.
Inserts bind columns by name, as a header-driven loader does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.operators.sequences import number_rows
from curbside.session import fresh_path
from curbside.sources.tables import LOAD_ORDER, STORED_TABLES, Tables, open_tables


def _name(namespace: str, table: str) -> str:
    return f"`{namespace}`.`{STORED_TABLES[table].ddl_name}`"


def create_tables(spark: SparkSession, namespace: str) -> None:
    """Create the namespace if needed and every missing table, with its declared schema."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    for table in LOAD_ORDER:
        if not spark.catalog.tableExists(_name(namespace, table)):
            spark.catalog.createTable(_name(namespace, table), source="parquet",
                                      schema=STORED_TABLES[table].schema)


def drop_tables(spark: SparkSession, namespace: str) -> None:
    """Drop the seven tables where present, children first."""
    for table in reversed(LOAD_ORDER):
        spark.sql(f"DROP TABLE IF EXISTS {_name(namespace, table)}")


def truncate_tables(spark: SparkSession, namespace: str) -> None:
    """Empty the seven tables, keeping their definitions."""
    for table in reversed(LOAD_ORDER):
        if spark.catalog.tableExists(_name(namespace, table)):
            spark.sql(f"TRUNCATE TABLE {_name(namespace, table)}")


def insert_by_name(df: DataFrame, namespace: str, table: str, overwrite: bool = False) -> None:
    """Insert rows matching columns by name; extra columns are an error.

    A generated key that is left out is numbered without gaps, from 1 or above the
    greatest stored key. Other missing columns become NULL.
    """
    spec = STORED_TABLES[table]
    extra = set(df.columns) - set(spec.columns)
    if extra:
        raise ValueError(f"columns {sorted(extra)} are not in {table}")
    if spec.generated_key and spec.generated_key not in df.columns:
        df = _with_new_keys(df, spec.generated_key, None if overwrite else table_scan(df.sparkSession, namespace, table))
    cols = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in spec.schema.fields]
    df.select(*cols).write.insertInto(_name(namespace, table), overwrite=overwrite)


def _with_new_keys(df: DataFrame, key: str, stored: DataFrame | None) -> DataFrame:
    """``df`` with ``key`` numbered above that of ``stored``; rows are written first, so a repeated task keeps their order."""
    spark = df.sparkSession
    path = fresh_path(spark, "keyed_rows")
    df.withColumn("__place", F.monotonically_increasing_id()).write.parquet(path)
    greatest = stored.agg(F.max(key)).first()[0] if stored is not None else None
    numbered = number_rows(spark.read.parquet(path), "__place", key).drop("__place")
    return numbered.withColumn(key, F.col(key) + F.lit(greatest or 0))


def table_scan(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """Every column of a stored table in declared order."""
    return spark.table(_name(namespace, table)).select(*STORED_TABLES[table].columns)


def publish_tables(spark: SparkSession, tables: Tables, namespace: str) -> None:
    """Replace the catalog tables' contents with ``tables``, such as those of a reloaded store."""
    create_tables(spark, namespace)
    for table in LOAD_ORDER:
        insert_by_name(tables[table].select(*STORED_TABLES[table].columns), namespace, table, overwrite=True)


def catalog_round_trip(spark: SparkSession, source: "str | Tables", namespace: str = "curbside_round_trip") -> DataFrame:
    """Create, fill, scan, truncate and drop the seven tables, and report every column.

    Shows that a catalog holds the tables as declared before a store is published to
    it. Generated keys are left out of the inserted rows. Tables of an earlier run
    in ``namespace`` are dropped first, and none is left at the end. Returns
    (table_name, position, column_name, filled_rows, non_null, distinct_values, rows_after_truncate).
    """
    t = open_tables(spark, source)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{fresh_path(spark, 'catalog')}'")
    drop_tables(spark, namespace)
    create_tables(spark, namespace)
    filled = {}
    for table in LOAD_ORDER:
        spec = STORED_TABLES[table]
        insert_by_name(t[table].select(*[c for c in spec.columns if c != spec.generated_key]), namespace, table)
        counts = [f(c) for c in spec.columns for f in (F.count, F.count_distinct)]
        filled[table] = table_scan(spark, namespace, table).agg(F.count(F.lit(1)), *counts).first()
    truncate_tables(spark, namespace)
    rows = []
    for table, (n, *counts) in filled.items():
        left = table_scan(spark, namespace, table).count()
        rows += [(STORED_TABLES[table].ddl_name, k + 1, c, n, counts[2 * k], counts[2 * k + 1], left)
                 for k, c in enumerate(STORED_TABLES[table].columns)]
    drop_tables(spark, namespace)
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, filled_rows long, "
                                       "non_null long, distinct_values long, rows_after_truncate long")
