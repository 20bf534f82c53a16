"""Incremental state: late cells, replays, stream restarts, repeated ids."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from hydroroll.plans import county, state
from hydroroll.plans.checks import latest_system_years
from hydroroll.streaming.rates import RateTotals, run_rate_stream
from hydroroll.streaming.supply import SupplyConsumption, SupplyWithdrawal, run_supply_consumption_stream
from tests.builders import SYSTEMS, VOLUMES, example_rates, example_state_crosswalk, example_wsa_crosswalk
from tests.frames import assert_same_rows


def test_rate_totals_with_late_cells_and_replay(spark, scratch):
    rates = example_rates(spark)
    xw = example_state_crosswalk(spark)
    # Cells of unit C in 2000 arrive last, after all of 2001.
    late = F.col("huc12").contains("10100000003") & (F.col("year") == 2000)
    batches = [rates.where(~late & (F.col("year") == 2000)), rates.where(~late & (F.col("year") == 2001)), rates.where(late)]
    totals = RateTotals(spark, os.path.join(scratch, "store"), crosswalk=xw)
    for i, b in enumerate(batches):
        assert totals.apply(b, i)
    assert not totals.apply(batches[2], 2)
    assert_same_rows(totals.unit_rates().toPandas(), state.unit_annual_rates(rates).toPandas())
    assert_same_rows(totals.state_totals().toPandas(), state.state_annual_from_rates(rates, xw).toPandas())


def test_rate_stream_restarts_without_loss(spark, scratch):
    rates = example_rates(spark)
    xw = example_state_crosswalk(spark)
    src = os.path.join(scratch, "arrivals")
    for m in range(1, 7):
        rates.where(F.col("month") == m).write.parquet(os.path.join(src, f"{m:02d}"))
    totals = RateTotals(spark, os.path.join(scratch, "store"), crosswalk=xw)
    ckpt = os.path.join(scratch, "ckpt")

    def stream():
        return spark.readStream.schema(rates.schema).option("maxFilesPerTrigger", 2).option("recursiveFileLookup", True).parquet(src)

    run_rate_stream(stream(), totals, ckpt)
    first = totals.store.last_committed()
    for m in range(7, 13):
        rates.where(F.col("month") == m).write.parquet(os.path.join(src, f"{m:02d}"))
    run_rate_stream(stream(), totals, ckpt)
    assert totals.store.last_committed() > first
    assert_same_rows(totals.state_totals().toPandas(), state.state_annual_from_rates(rates, xw).toPandas())


def test_supply_consumption_stream_applies_each_record_once(spark, scratch):
    t = dt.datetime(2021, 1, 1)
    rows = [(i, "F1", "W1", "10100000001", 2010, 1 + i % 12, 1000.0 * (i + 1), t) for i in range(24)]
    volumes = spark.createDataFrame(rows, VOLUMES)
    src = os.path.join(scratch, "arrivals")
    volumes.where("record_id < 12").write.parquet(os.path.join(src, "a"))
    volumes.where("record_id >= 8").write.parquet(os.path.join(src, "b"))  # 8..11 delivered again
    xw = example_wsa_crosswalk(spark)
    target = SupplyConsumption(spark, os.path.join(scratch, "store"), xw)
    stream = spark.readStream.schema(VOLUMES).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True).parquet(src)
    run_supply_consumption_stream(stream, target, os.path.join(scratch, "ckpt"))
    assert_same_rows(target.result().toPandas(), county.county_supply_consumption(volumes, xw).toPandas())


def test_withdrawal_upsert_replaces_revisions(spark, scratch):
    t0, t1 = dt.datetime(2020, 1, 1), dt.datetime(2021, 1, 1)
    first = spark.createDataFrame([("W1", 2010, 10000.0, 100.0, t0), ("W2", 2010, 20000.0, 150.0, t0)], SYSTEMS)
    revision = spark.createDataFrame([("W1", 2010, 12000.0, 100.0, t1)], SYSTEMS)
    xw = example_wsa_crosswalk(spark)
    target = SupplyWithdrawal(spark, os.path.join(scratch, "store"), xw)
    target.apply(first, 0)
    target.apply(revision, 1)
    assert not target.apply(revision, 1)
    everything = first.unionByName(revision)
    expected = county.county_supply_withdrawal_corrected(latest_system_years(everything).drop("n_versions"), xw)
    assert_same_rows(target.result().toPandas(), expected.select("state", "county", "year", "wdgpd").toPandas())
    got = {(r.county, r.state): r.wdgpd for r in target.result().collect()}
    assert abs(got[("Alpha", "AA")] - 0.9) < 1e-12


def test_stop_before_commit_is_invisible_and_reapplied_once(spark, scratch, monkeypatch):
    from hydroroll.sources import fs

    rates = example_rates(spark)
    xw = example_state_crosswalk(spark)
    totals = RateTotals(spark, os.path.join(scratch, "store"), crosswalk=xw)
    first, second = rates.where(F.col("year") == 2000), rates.where(F.col("year") == 2001)
    assert totals.apply(first, 0)
    real_write = fs.write_text

    def stop_at_commit(session, path, text):
        if "_commits" in path:
            raise RuntimeError("stopped before the commit record")
        real_write(session, path, text)

    monkeypatch.setattr(fs, "write_text", stop_at_commit)
    try:
        totals.apply(second, 1)
    except RuntimeError:
        pass
    monkeypatch.setattr(fs, "write_text", real_write)
    assert totals.store.last_committed() == 0
    assert_same_rows(totals.unit_rates().toPandas(), state.unit_annual_rates(first).toPandas())
    assert totals.apply(second, 1)
    assert_same_rows(totals.unit_rates().toPandas(), state.unit_annual_rates(rates).toPandas())
    assert_same_rows(totals.state_totals().toPandas(), state.state_annual_from_rates(rates, xw).toPandas())


def test_new_stream_on_an_old_store_is_an_error(spark, scratch):
    totals = RateTotals(spark, os.path.join(scratch, "store"))
    totals.store.claim(os.path.join(scratch, "first"))
    totals.store.claim(os.path.join(scratch, "first"))
    with pytest.raises(ValueError, match="another stream"):
        totals.store.claim(os.path.join(scratch, "second"))
    assert totals.apply(example_rates(spark), 0)
    with pytest.raises(ValueError, match="another stream"):
        totals.store.claim(os.path.join(scratch, "first"))  # its offsets are gone, so it would count from 0


def test_stop_while_the_commit_record_is_written(spark, scratch):
    """A part of a record has another name, so the batch still counts as open."""
    totals = RateTotals(spark, os.path.join(scratch, "store"))
    os.makedirs(os.path.join(scratch, "store", "_commits"))
    open(os.path.join(scratch, "store", "_commits", "_0.json.0123.part"), "w").close()
    assert totals.store.last_committed() is None
    assert totals.apply(example_rates(spark), 0) and totals.unit_rates().count() > 0
