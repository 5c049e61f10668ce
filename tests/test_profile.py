from pathlib import Path

import numpy as np
import pytest
from numpy.testing import assert_allclose

from skysift.functions.numeric import percent_half_even
from skysift.operators import density, profile, quantiles
from skysift.operators.correlation import correlations
from skysift.operators.execution import create_local_table
from skysift.plans import exploration
from skysift.sources.workspace import Workspace
from tests.helpers import INF, NAN, index_by_key, read_latest_report, read_rows


def get_finite_values(rows: list[dict], column: str) -> np.ndarray:
    values = np.array([row[column] for row in rows], float)
    return values[np.isfinite(values)]


@pytest.mark.parametrize(("n_bins", "max_sorted"), [(128, 1_000_000), (4, 20)])
def test_quantiles_are_exact(spark, monkeypatch, n_bins, max_sorted):
    monkeypatch.setattr(quantiles, "BINS_PER_OCTAVE", n_bins)
    monkeypatch.setattr(quantiles, "BINS_PER_DIVISION", n_bins)
    monkeypatch.setattr(quantiles, "MAX_SORTED_VALUES", max_sorted)
    rng = np.random.default_rng(2)
    groups = {
        "heavy tails": rng.standard_cauchy(30_001) ** 3,
        "few values": rng.integers(4, size=9000).astype(float),
        "hot value": np.where(rng.random(20_000) < 0.4, 0, rng.normal(size=20_000)),
        "two halves": np.repeat([1.0, 2.0], 3000),
        "sorted": np.arange(10_002.0),
        **{f"only {n}": rng.random(n) for n in (1, 2, 3, 4, 31)},
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    values = create_local_table(spark, rows, "name string, value double")
    probabilities = {
        "q0": 0,
        "q1": 0.001,
        "q25": 0.25,
        "q50": 0.5,
        "q70": 0.7,
        "q100": 1,
    }
    actual = index_by_key(
        quantiles.exact_quantiles(values, ["name"], probabilities), "name"
    )
    for name, values in groups.items():
        assert actual[name]["n_values"] == len(values)
        expected = np.quantile(values, list(probabilities.values()))
        assert_allclose([actual[name][q] for q in probabilities], expected, rtol=1e-10)


def test_density_curve_approximates_exact_kde(spark, any_dir):
    values = get_finite_values(read_rows(any_dir, "galaxies"), "redshift")
    actual = np.array(
        sorted(exploration.redshift_density_curve(spark, any_dir).collect())
    )
    if not len(values):
        assert not len(actual)
        return
    points = np.linspace(values.min(), values.max(), 200)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    offsets = (points[:, None] - values) / bandwidth
    kernels = np.exp(-0.5 * offsets**2) / (bandwidth * np.sqrt(2 * np.pi))
    assert_allclose(actual[:, :2], np.column_stack([range(200), points]), atol=1e-9)
    assert_allclose(
        actual[:, 2], kernels.mean(axis=1), atol=1e-3 * kernels.mean(axis=1).max()
    )


def test_statistics_handle_constant_column(spark):
    rows = [(0.1, i, "a") for i in range(999)] + [
        (NAN, 1, "a"),
        (INF, 2, "a"),
        (None, 3, "a"),
    ]
    df = create_local_table(spark, rows, "flat double, rising int, kind string")
    assert density.density_curve(df, "flat", 10).isEmpty()
    bins = sorted(density.histograms(df, {"flat": 2}).drop("feature").collect())
    assert_allclose(bins, [(0, -0.4, 0.1, 0), (1, 0.1, 0.6, 999)])
    assert correlations(df, ["flat", "rising"]).collect() == [
        ("rising", "flat", 999, None)
    ]
    assert profile.describe(df, ["flat"]).first()[3:] == (0.0, *[0.1] * 5)
    assert profile.box_statistics(df, ["flat"], "kind").first()[2:] == (
        999,
        *[0.1] * 5,
        0,
    )


def test_correlations_are_numerically_stable_across_batches(spark):
    df = spark.range(0, 90_000, 1, 3).selectExpr(
        "1e9 + id / 1e4 + sin(id) AS far_out",
        "if(id % 7 = 0, NULL, id / 1e4 + cos(3 * id)) AS gappy",
        "if(id % 7 = 0, id, 5D) AS flat_where_shared",
    )
    non_null_pdf = df.dropna().toPandas()
    actual = index_by_key(correlations(df, df.columns), "feature_a", "feature_b")
    expected = np.corrcoef(non_null_pdf["gappy"], non_null_pdf["far_out"])[0, 1]
    assert actual["gappy", "far_out"]["n_rows"] == len(non_null_pdf)
    assert actual["gappy", "far_out"]["correlation"] == pytest.approx(
        expected, rel=1e-7
    )
    assert actual["flat_where_shared", "gappy"]["correlation"] is None


def test_boxplot_whiskers_are_clamped_to_quartiles(spark):
    df = create_local_table(
        spark, [(x, "a") for x in (0.0, 0.0, 0.0, 100.0)], "x double, kind string"
    )
    assert profile.box_statistics(df, ["x"], "kind").first()[3:] == (0, 0, 25, 0, 25, 1)


def test_percentages_are_rounded_half_to_even_exactly(spark):
    expected = {(1, 800): 0.12, (3, 800): 0.38, (203, 20_000): 1.02}
    expected |= {(2, 3): 66.67, (10**18, 10**18): 100}
    df = create_local_table(spark, expected, "part bigint, whole bigint")
    actual = df.select("*", percent_half_even("part", "whole", 2)).collect()
    assert {row[:2]: row[2] for row in actual} == expected


def test_exploration_report_writes_all_tables(spark, tiny_dir, out_dir):
    summary = index_by_key(
        exploration.exploration_report(spark, tiny_dir, out_dir), "morph_class"
    )["ALL"]
    assert {file.parts[-3] for file in Path(out_dir).glob("reports/*/*/*.csv")} == {
        *(
            "catalog_describe",
            "null_profile",
            "class_distribution",
            "redshift_histogram",
        ),
        *(
            "redshift_density_curve",
            "class_histograms",
            "class_density_grids",
            "class_boxplots",
        ),
        *("correlation_pairwise", "class_summary"),
    }
    saved_summary = index_by_key(
        Workspace(spark, out_dir).read("reports/class_summary"), "morph_class"
    )["ALL"]
    assert (
        saved_summary["mean_g_r"]
        == round(summary["mean_g_r"], 3)
        != summary["mean_g_r"]
    )
    assert saved_summary["redshift_median"] == round(summary["redshift_median"], 4)
    shape = read_latest_report(out_dir, "catalog_shape")
    assert shape["n_rows"] == summary["n_rows"]
    assert (shape["n_columns"], len(shape["first_rows"])) == (34, 5)
