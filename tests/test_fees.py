"""Expected fees against simple estimates worked out in pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from curbside.plans.fees import expected_fees
from curbside.sources.tables import Tables

SINCE = pd.Timestamp("2025-11-01")


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_as_close_as_the_best_simple_estimate(spark, data_root, folder):
    source = f"{data_root}/{folder}"
    spots = pd.read_parquet(f"{source}/parking_spot.parquet")[["SpotID", "LotID"]]
    stays = pd.read_parquet(f"{source}/parking_event.parquet").merge(spots, on="SpotID")
    stays = stays[stays.ExitTime > stays.EntryTime]
    stays["fee"] = stays.FeeCharged.astype(float)
    stays["hours"] = (stays.ExitTime - stays.EntryTime).dt.total_seconds() / 3600
    stays["quarters"] = np.ceil(stays.hours * 4 - 1e-9)
    found = expected_fees(spark, source).toPandas()
    assert set(found.EventID) == set(stays[stays.fee.isna() | (stays.EntryTime >= SINCE)].EventID)
    assert found.EventID.is_unique and (found.expected_fee > 0).all()

    past, new = stays[(stays.EntryTime < SINCE) & (stays.fee > 0)], stays[(stays.EntryTime >= SINCE) & (stays.fee > 0)]
    whole = pd.Series(past.fee.median(), new.index)
    hourly = (new.LotID.map((past.fee / past.hours).groupby(past.LotID).median()) * new.hours).fillna(whole)
    length = new[["LotID", "quarters"]].merge(past.groupby(["LotID", "quarters"]).fee.median().reset_index(), how="left").fee
    length = pd.Series(length.to_numpy(), new.index).fillna(hourly)
    error = lambda estimate: np.abs(np.log(estimate) - np.log(new.fee)).mean()
    own = error(new.EventID.map(found.set_index("EventID").expected_fee))
    assert own <= (1.05 if len(new) >= 1000 else 1.2) * min(map(error, (whole, hourly, length)))


def test_later_fees_have_no_effect_and_no_fees_give_no_estimate(spark, small):
    t = {n: spark.read.parquet(f"{small}/{n}.parquet") for n in ("parking_event", "parking_spot")}
    late = F.col("EntryTime") >= F.lit("2025-11-01").cast("timestamp_ntz")
    changed = t["parking_event"].withColumn("FeeCharged", F.when(late, F.lit(999).cast("decimal(10,2)")).otherwise(F.col("FeeCharged")))
    before = {r.EventID: r.expected_fee for r in expected_fees(spark, small).collect()}
    after = {r.EventID: r.expected_fee for r in expected_fees(spark, Tables.of(spark, **t | {"parking_event": changed})).collect()}
    assert before.items() <= after.items() and before
    none = t["parking_event"].withColumn("FeeCharged", F.lit(None).cast("decimal(10,2)"))
    assert expected_fees(spark, Tables.of(spark, **t | {"parking_event": none})).where("expected_fee IS NOT NULL").isEmpty()
