"""Properties that hold for any input."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hydroroll.operators.reshape import pivot_years, unpivot_units
from hydroroll.plans import state
from tests.builders import RATES, STATE_XW

SETTINGS = settings(max_examples=4, deadline=None)


@SETTINGS
@given(rate=st.integers(min_value=0, max_value=10**6).map(lambda i: i / 1e4), year=st.integers(1990, 2030))
def test_constant_rate_annualizes_to_itself(spark, rate, year):
    rows = [("s", m, "010100000001", year, m, rate, dt.datetime(2021, 1, 1)) for m in range(1, 13)]
    got = state.unit_annual_rates(spark.createDataFrame(rows, RATES)).first().annual_rate
    assert abs(got - rate) < 1e-9


@SETTINGS
@given(
    rates=st.lists(st.integers(0, 10**5), min_size=1, max_size=6),
    split=st.lists(st.integers(1, 3), min_size=6, max_size=6),
)
def test_full_shares_conserve_totals(spark, rates, split):
    t = dt.datetime(2021, 1, 1)
    units = [f"0101000000{i:02d}" for i in range(len(rates))]
    rows = [("s", m, u, 2001, m, r / 100.0, t) for u, r in zip(units, rates) for m in range(1, 13)]
    xw = []
    for u, k in zip(units, split):
        xw += [(u, f"S{j}", 1.0 / k) for j in range(k)]
    out = state.state_annual_from_rates(spark.createDataFrame(rows, RATES), spark.createDataFrame(xw, STATE_XW))
    total = out.agg(F.sum("value")).first()[0]
    unit_total = state.unit_annual_rates(spark.createDataFrame(rows, RATES)).agg(F.sum("annual_rate")).first()[0]
    assert abs(total - unit_total) < 1e-6


def test_pivot_then_unpivot_round_trip(spark):
    long = spark.createDataFrame([("a", 2000, 1.0), ("a", 2001, 2.0), ("b", 2001, 3.0)], "k string, year int, v double")
    wide = pivot_years(long, ["k"], "v", "y", [2000, 2001])
    back = unpivot_units(wide, ["k"], "col", "v").where(F.col("v").isNotNull())
    got = sorted((r.k, int(r.col[1:]), r.v) for r in back.collect())
    assert got == [("a", 2000, 1.0), ("a", 2001, 2.0), ("b", 2001, 3.0)]


def test_row_order_and_partitioning_do_not_matter(spark):
    from tests.builders import example_rates, example_state_crosswalk

    rates = example_rates(spark)
    xw = example_state_crosswalk(spark)
    a = sorted(tuple(r) for r in state.state_annual_from_rates(rates, xw).collect())
    b = sorted(tuple(r) for r in state.state_annual_from_rates(rates.repartition(7).orderBy(F.rand(3)), xw.repartition(3)).collect())
    assert a == b


@SETTINGS
@given(values=st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=20))
def test_rounding_matches_scale_rint_unscale(spark, values):
    import numpy as np

    from hydroroll.functions.units import round_half_even

    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(round_half_even("v")).collect()]
    assert got == [float(np.rint(v * 1e4) / 1e4) for v in values]


@SETTINGS
@given(digits=st.integers(min_value=1, max_value=10**12 - 1))
def test_ids_with_the_same_digits_normalise_alike(spark, digits):
    from hydroroll.functions.ids import canonical_huc12, numeric_unit_id

    raw = [str(digits), str(digits).zfill(12), f'"{digits}"', f"{digits}.0", f" {digits} "]
    df = spark.createDataFrame([(r,) for r in raw], "v string")
    canon = {r[0] for r in df.select(canonical_huc12("v")).collect()}
    assert canon == {str(digits).zfill(12)}
    numeric = {r[0] for r in df.where(~F.col("v").startswith('"')).select(numeric_unit_id("v")).collect()}
    assert numeric == {str(digits).zfill(12)}
