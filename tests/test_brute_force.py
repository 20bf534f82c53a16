"""Queries without reference SQL, checked against brute-force versions."""

import numpy as np
import pytest

from hydroroll import jobs
from hydroroll.plans import export


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_quantiles_are_group_values_within_rank_error(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rates = jobs.unit_annual_rates(spark, path).toPandas()
    got = jobs.unit_rate_quantiles(spark, path).toPandas()
    groups = dict(tuple(rates.groupby(["dataset", "year"])))
    assert len(got) == len(groups)
    for row in got.itertuples(index=False):
        values = np.sort(groups[(row.dataset, row.year)]["annual_rate"].to_numpy())
        n = len(values)
        assert row.n == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            positions = np.nonzero(values == v)[0] + 1
            assert len(positions) > 0
            assert np.min(np.abs(positions - q * n)) <= 0.01 * n + 1


def test_unit_matrix_equals_pandas_pivot(spark, data_root, scratch):
    path = f"{data_root}/sf0.001"
    found = {(r.dataset, r.year, c.column): c.value for r in jobs.unit_matrix_export(spark, path, scratch).collect() for c in r.cells}
    header = {(r.dataset, r.column): r.huc12 for r in spark.read.parquet(f"{scratch}/header.parquet").collect()}
    rates = jobs.unit_annual_rates(spark, path).toPandas()
    for dataset, own in rates.groupby("dataset"):
        expected = own.pivot_table(index="year", columns="huc12", values="annual_rate", aggfunc="mean")
        columns = [header[dataset, i + 1] for i in range(expected.shape[1])]
        assert columns == sorted(expected.columns) and (dataset, len(columns) + 1) not in header
        got = [[found.get((dataset, year, i + 1), np.nan) for i in range(len(columns))] for year in expected.index]
        assert np.allclose(got, expected[columns].to_numpy(dtype=float), equal_nan=True)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unit_series_are_the_columns_of_the_matrix(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    cells = spark.read.parquet(f"{path}/watershed_rates.parquet").select("dataset", "source_row", "huc12", "rate").collect()
    expected = {}
    for dataset in {c.dataset for c in cells}:
        own = {(c.huc12, c.source_row): c.rate for c in cells if c.dataset == dataset}
        lines, units = (sorted({k[i] for k in own}) for i in (1, 0))
        expected |= {(dataset, u, n + 1): repr([own.get((u, line)) for line in lines]) for n, u in enumerate(units)}
    rows = jobs.unit_series_transpose(spark, path).collect()
    assert len(rows) == len(expected) and {(r.dataset, r.huc12, r.position): repr(r.rates) for r in rows} == expected


def test_a_changed_series_is_noticed(spark):
    matrix = spark.createDataFrame([("a", 1, [(1, 2.0), (3, 4.0)])], "dataset string, row long, cells array<struct<column: long, value: double>>")
    rows = [("a", 1, [2.0]), ("a", 2, [None]), ("a", 3, [4.0])]
    schema = "dataset string, position long, rates array<double>"
    export.check_transposed(spark.createDataFrame(rows, schema), matrix, "dataset", "rates")
    with pytest.raises(ValueError, match="row 1 of a"):
        export.check_transposed(spark.createDataFrame(rows[:2], schema), matrix, "dataset", "rates")
