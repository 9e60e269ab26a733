"""Test series operators with no SQL equivalent against brute-force results, synthetic ground truth and held-out years."""

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from gridseries.operators.series import (
    anomalies,
    clusters,
    disaggregation,
    forecast,
    parents,
    trends,
)
from gridseries.plans import audits, learning, series, shared_sql, summaries_sql
from tests.support import (
    append_to_table,
    assert_same_rows,
    create_df,
    observations,
    quarter_date,
    collect_sorted_rows,
    run_sql,
    series_rows,
)


def generate_seasonal_values(seed, length, periods_per_year=4, noise=0.01):
    steps = np.arange(length)
    seasonality = 0.15 * np.sin(2 * np.pi * steps / periods_per_year + 1)
    return 100 * np.exp(
        0.06 * steps / periods_per_year
        + seasonality
        + np.random.default_rng(seed).normal(0, noise, length)
    )


def create_quarterly_series(spark, values_by_name):
    return observations(
        spark,
        [
            row
            for name, values in values_by_name.items()
            for row in series_rows(name, values)
        ],
    )


def load_sample_series(data_dir):
    points = defaultdict(dict)
    for row in run_sql(
        f"WITH {shared_sql.POINTS_CTE} SELECT * FROM points", data_dir
    ).to_pylist():
        points[row["indicator"], row["frequency"]][row["date"]] = row["value"]
    return points


def test_robust_trend_minimizes_huber_loss(spark, data_root):
    fits = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            series.robust_trend(spark, str(data_root / "sf0.01"))
        )
    }
    for key, points in load_sample_series(data_root / "sf0.01").items():
        time = np.array([day.year - 2000 + (day.month - 1) / 12 for day in points])
        value = np.array(list(points.values()))
        threshold = (
            2 * np.median(abs(value - np.polyval(np.polyfit(time, value, 1), time)))
            if len(time) >= 8
            else 0
        )
        if threshold <= 1e-9 * abs(value).max():
            assert key not in fits
            continue
        n_points, slope, intercept, loss = fits.pop(key)
        residual = value - intercept - slope * time
        losses = np.where(
            abs(residual) <= threshold,
            residual**2 / 2,
            threshold * (abs(residual) - threshold / 2),
        )
        assert (n_points, loss) == (len(time), pytest.approx(losses.sum(), rel=1e-9))
        # The Huber loss is convex, so a zero gradient implies a global minimum.
        influence = np.clip(residual / threshold, -1, 1)
        assert [
            influence.mean(),
            (influence * (time - time.mean())).mean(),
        ] == pytest.approx([0, 0], abs=1e-6)
    assert not fits


def test_robust_trend_is_insensitive_to_single_outlier(spark):
    baseline = np.arange(40) / 4 + np.random.default_rng(1).normal(0, 0.1, 40)
    with_outlier = np.where(np.arange(40) == 38, 60, baseline)
    df = create_quarterly_series(
        spark, {"spiked": with_outlier, "straight": range(20), "short": baseline[:7]}
    )
    assert collect_sorted_rows(trends.robust_trend(df), "indicator", "slope") == [
        ("spiked", pytest.approx(1, abs=0.1))
    ]


def test_robust_trend_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(trends, "_MAX_REWEIGHTINGS", 1)
    with pytest.raises(PythonException, match="has not settled"):
        trends.robust_trend(
            create_quarterly_series(
                spark, {"spiked": [*generate_seasonal_values(0, 20), 9000]}
            )
        ).collect()


def test_correlations_are_computed_only_for_parent_child_pairs(spark):
    values_by_name = {
        f"s{n:02}": generate_seasonal_values(n, 24, noise=0.1) for n in range(15)
    }
    parent_by_child = {f"s{n:02}": f"s{n // 4:02}" for n in range(1, 15)}
    df = create_quarterly_series(
        spark, {**values_by_name, "constant": [2] * 24, "short": range(11)}
    )
    hierarchy = {**parent_by_child, "constant": "s00", "short": "s00", "s00": None}
    dictionary_df = create_df(
        spark,
        "indicator_dictionary",
        [(name, *[None] * 5, parent) for name, parent in hierarchy.items()],
    )
    yoy_changes = {
        name: values[4:] - values[:-4] for name, values in values_by_name.items()
    }
    expected = [
        (a, b, 20, np.corrcoef(yoy_changes[a], yoy_changes[b])[0, 1])
        for a, b in parent_by_child.items()
    ]
    expected.append(("constant", "s00", 20, None))
    assert_same_rows(
        collect_sorted_rows(parents.compute_parent_correlations(df, dictionary_df)),
        expected,
    )


def smoothest_months(quarters):
    """Compute reference monthly values by solving the full constrained least-squares system."""
    n = len(quarters)
    diff_matrix = np.diff(np.eye(3 * n), axis=0)
    mean_matrix = np.kron(np.eye(n), np.full(3, 1 / 3))
    kkt_matrix = np.block(
        [[diff_matrix.T @ diff_matrix, mean_matrix.T], [mean_matrix, np.zeros((n, n))]]
    )
    return np.linalg.solve(kkt_matrix, [*np.zeros(3 * n), *quarters])[: 3 * n]


def test_disaggregation_matches_least_squares_per_contiguous_segment(spark):
    segments = [
        generate_seasonal_values(0, 60, noise=0.3) - 120,
        [7],
        [0, -3],
        [5, 5, 5],
    ]
    rows = series_rows(
        "a", [value for segment in segments for value in (*segment, None)]
    ) + series_rows("m", [1, 2], monthly=True)
    monthly_rows = collect_sorted_rows(
        disaggregation.disaggregate_quarters(observations(spark, rows))
    )
    assert [row[1] for row in monthly_rows[:4]] == [
        date(2015, month, 1) for month in (1, 2, 3, 4)
    ]
    assert [row[2] for row in monthly_rows] == list(
        np.repeat(np.concatenate(segments), 3)
    )
    assert [row[3] for row in monthly_rows] == pytest.approx(
        np.concatenate(list(map(smoothest_months, segments))), abs=1e-9
    )


@pytest.fixture(scope="module")
def shifted(spark):
    steps, months = np.arange(48), np.arange(120)
    quarterly_factors = {
        "steady": 1,
        "new unit": np.where(steps >= 20, 1000, 1),
        "two bases": np.where(steps >= 12, 0.6, 1) * np.where(steps >= 33, 1.5, 1),
        "spike": np.where(steps == 20, 10, 1),
        "plateau": np.where((steps >= 20) & (steps < 23), 3, 1),
        "slump": np.where(steps >= 20, 1 - 0.3 * 0.6 ** np.maximum(steps - 20, 0), 1),
        "zero and negative": np.where(steps == 9, 0, np.where(steps == 30, -1, 1)),
    }
    rows = []
    for seed, (name, factor) in enumerate(quarterly_factors.items()):
        rows += series_rows(name, generate_seasonal_values(seed, 48) * factor)
    monthly_values = generate_seasonal_values(9, 120, 12) * np.where(
        months >= 65, 0.7, 1
    )
    rows += series_rows(
        "monthly with gap",
        [None if 30 <= n < 35 else v for n, v in enumerate(monthly_values)],
        monthly=True,
    )
    return observations(
        spark, rows + series_rows("constant", [5] * 20) + series_rows("short", [1, 9])
    )


def test_detects_injected_level_shifts_without_false_positives(shifted):
    shifts_df = anomalies.detect_level_shifts(shifted)
    actual = collect_sorted_rows(
        shifts_df, "indicator", "break_date", "cause", "link_factor", "chain_factor"
    )
    assert [row[:3] for row in actual] == [
        ("monthly with gap", date(2020, 6, 1), "base"),
        ("new unit", quarter_date(2020, 1), "unit"),
        ("two bases", quarter_date(2018, 1), "base"),
        ("two bases", quarter_date(2023, 2), "base"),
    ]
    assert [row[3] for row in actual] == pytest.approx([0.7, 1000, 0.6, 1.5], rel=0.04)
    assert [row[4] for row in actual] == pytest.approx([0.7, 1000, 0.9, 1.5], rel=0.04)


def test_linking_corrects_unit_change(shifted):
    linked_df = anomalies.link_segments(
        shifted, anomalies.detect_level_shifts(shifted).where("cause = 'unit'")
    )
    values = defaultdict(list)
    for name, _, value in collect_sorted_rows(
        linked_df, "indicator", "date", "linked_value"
    ):
        values[name].append(value)
    assert values["new unit"] == pytest.approx(1000 * generate_seasonal_values(1, 48))
    assert values["steady"] == pytest.approx(generate_seasonal_values(0, 48))


UNIT_CHANGES = {"second point": (1, 1), "last point": (39, 1), "negative": (9, -1)}


@pytest.fixture(scope="module")
def economy(spark, tmp_path_factory):
    """Write 40 quarters of data in which most series drop by varying amounts in 2020 and take years to recover."""
    steps = np.arange(40)
    shock = np.where(steps >= 21, 0.97 ** (steps - 21), 0)
    rows = series_rows(
        "rebased", generate_seasonal_values(50, 40) * np.where(steps >= 8, 0.7, 1)
    )
    for n in range(15):
        rows += series_rows(
            f"slump {n}", generate_seasonal_values(n, 40) * (1 - 0.025 * n * shock)
        )
    gap_series = generate_seasonal_values(20, 40) * (1 - 0.33 * shock)
    rows += series_rows(
        "slump after a gap",
        [None if n in (21, 22) else value for n, value in enumerate(gap_series)],
    )
    for name, (break_idx, sign) in UNIT_CHANGES.items():
        scaled_rows = series_rows(
            name,
            sign
            * generate_seasonal_values(60, 40)
            * np.where(steps >= break_idx, 1000, 1),
        )
        rows += [
            (*row[:4], "units" if n >= break_idx else "thousands", row[5])
            for n, row in enumerate(scaled_rows)
        ]
    data_dir = tmp_path_factory.mktemp("economy")
    rows += series_rows("ends in a spike", [*generate_seasonal_values(70, 39), 170_000])
    append_to_table(
        data_dir, "observations", [(row_id, *row) for row_id, row in enumerate(rows)]
    )
    return str(data_dir)


def test_detects_unit_changes_at_any_position_and_separates_shared_shocks_from_rebasing(
    spark, economy
):
    actual = collect_sorted_rows(
        audits.detect_level_shifts(spark, economy),
        "cause",
        "indicator",
        "break_date",
        "chain_factor",
    )
    assert {row[2:] for row in actual if row[0] == "shared"} == {
        (quarter_date(2020, q), 1) for q in (2, 4)
    }
    assert [row for row in actual if row[0] != "shared"] == [
        ("base", "rebased", quarter_date(2017, 1), pytest.approx(0.7, rel=0.04)),
        ("unit", "last point", quarter_date(2024, 4), 1000),
        ("unit", "negative", quarter_date(2017, 2), 1000),
        ("unit", "second point", quarter_date(2015, 2), 1000),
    ]


def test_default_linking_corrects_unit_and_base_changes_but_preserves_shared_shocks(
    spark, economy
):
    factors = defaultdict(list)
    for name, _, factor in collect_sorted_rows(
        series.link_series_segments(spark, economy), "indicator", "date", "factor"
    ):
        factors[name].append(factor)
    assert factors.pop("rebased") == pytest.approx([0.7] * 8 + [1] * 32, rel=0.04)
    for name, (break_idx, _) in UNIT_CHANGES.items():
        assert factors.pop(name) == [1000] * break_idx + [1] * (40 - break_idx)
    assert factors.pop("slump after a gap") == [1] * 38
    assert list(factors.values()) == [[1] * 40] * 16


def test_forecasts_estimate_seasonality_from_full_history(spark):
    # Only Q1 has values from 1995 onward, so Q2-Q4 seasonality must be estimated from the earlier years.
    values = [100, 150, 100, 50] * 5 + [100, None, None, None] * 25
    forecasts_df = forecast.forecast_series(
        observations(spark, series_rows("a", values, 1990)), [2020]
    )
    assert [
        value for _, value in collect_sorted_rows(forecasts_df, "date", "forecast")
    ] == pytest.approx([100, 150, 100, 50], rel=0.1)


def test_forecasts_cover_all_eligible_series_and_beat_seasonal_naive_baseline(
    spark, data_root, tmp_path
):
    result_df = learning.forecast_series(
        spark, str(data_root / "sf0.01"), str(tmp_path)
    )
    forecasts = {
        row[:3]: row[3:]
        for row in collect_sorted_rows(
            result_df, "indicator", "frequency", "date", "forecast", "actual"
        )
    }
    expected_actuals, error_ratios = {}, []
    for key, points in load_sample_series(data_root / "sf0.01").items():
        for year in (2025, 2026):
            if sum(day.year < year for day in points) < 12 or not any(
                day.year == year - 1 for day in points
            ):
                continue
            is_monthly = key[1] == "Mensual"
            target_dates = [
                row[0]
                for row in series_rows(
                    "", range(12 if is_monthly else 4), year, is_monthly
                )
            ]
            expected_actuals |= {(*key, day): points.get(day) for day in target_dates}
            eval_dates = [
                day
                for day in target_dates
                if day in points and day.replace(year=year - 1) in points
            ]
            if naive_error := sum(
                abs(points[day] - points[day.replace(year=year - 1)])
                for day in eval_dates
            ):
                error_ratios.append(
                    sum(
                        abs(points[day] - forecasts[(*key, day)][0])
                        for day in eval_dates
                    )
                    / naive_error
                )

    assert {key: actual for key, (_, actual) in forecasts.items()} == expected_actuals
    assert all(math.isfinite(value) for value, _ in forecasts.values())
    assert len(error_ratios) >= 200 and np.median(error_ratios) < 0.7
    (report,) = pq.read_table(tmp_path / "backtest").to_pylist()
    assert report["n_series"] == len(error_ratios)
    assert report["median_error_ratio"] == pytest.approx(
        np.median(error_ratios), abs=0.01
    )


def test_forecasts_avoid_target_year_leakage_and_handle_edge_cases(spark):
    history = {
        "seasonal": generate_seasonal_values(1, 24, noise=0),
        "ends in a spike": [*generate_seasonal_values(1, 23, noise=0), 1e5],
        "constant": [5] * 24,
        "zero": [0] * 24,
        "falling": 10 - np.arange(24),
        "exploding": 10.0 ** (13 * np.arange(24)),
        "sparse": [*range(1, 13), *[None] * 11, 7],
        "too short": [None] * 13 + [1] * 11,
        "discontinued": [1] * 20 + [None] * 4,
    }

    def run_forecast(target_value):
        df = create_quarterly_series(
            spark,
            {name: [*values, *[target_value] * 4] for name, values in history.items()},
        )
        return collect_sorted_rows(
            forecast.forecast_series(df, [2021]), "indicator", "date", "forecast"
        )

    baseline_rows = run_forecast(None)
    assert_same_rows(run_forecast(-1e9), baseline_rows)
    forecasts_by_name = defaultdict(list)
    for name, _, value in baseline_rows:
        forecasts_by_name[name].append(value)
    assert forecasts_by_name.keys() == history.keys() - {"too short", "discontinued"}
    assert np.isfinite(list(forecasts_by_name.values())).all()
    assert (forecasts_by_name["constant"], forecasts_by_name["zero"]) == (
        pytest.approx([5] * 4),
        [0] * 4,
    )
    assert forecasts_by_name["falling"] == pytest.approx([-14, -15, -16, -17], abs=1)
    for name in ("seasonal", "ends in a spike"):
        assert forecasts_by_name[name] == pytest.approx(
            generate_seasonal_values(1, 28, noise=0)[24:], rel=0.03
        )


def best_kmeans_cost(features, n_clusters, n_restarts=10):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_restarts):
        centroids = rng.choice(features, n_clusters, replace=False)
        for _ in range(100):
            squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [features[labels == cluster].mean(axis=0) for cluster in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


def test_clustering_cost_is_close_to_kmeans_with_restarts(spark, data_root, tmp_path):
    annual_pdf = run_sql(summaries_sql.ANNUAL_MEAN, data_root / "sf0.01").to_pandas()
    means = annual_pdf.pivot(index="indicator", columns="year", values="value")[
        list(range(2020, 2026))
    ].dropna()
    means = means[
        means.max(axis=1) - means.min(axis=1) > 1e-9 * means.abs().max(axis=1)
    ].sort_index()
    features = (
        means.sub(means.mean(axis=1), axis=0).div(means.std(axis=1), axis=0).to_numpy()
    )

    assignments = collect_sorted_rows(
        learning.cluster_annual_paths(spark, str(data_root / "sf0.01"), str(tmp_path))
    )
    names, labels, distances = map(np.array, zip(*assignments))
    assert list(names) == list(means.index) and set(labels) == set(range(8))
    centroids = np.array([features[labels == n].mean(axis=0) for n in range(8)])
    assert distances == pytest.approx(
        np.linalg.norm(features - centroids[labels], axis=1)
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert (distances**2).sum() <= 1.25 * best_kmeans_cost(features, 8)
    clusters_table = pq.read_table(tmp_path / "clusters").sort_by("cluster")
    assert np.array(clusters_table["mean_path"].to_pylist()) == pytest.approx(centroids)
    assert clusters_table["size"].to_pylist() == np.bincount(labels).tolist()


@pytest.mark.parametrize("n_distinct", [0, 1, 3, 9])
def test_cluster_count_is_min_of_k_and_distinct_vectors(spark, n_distinct):
    rows = [
        (f"{value} {copy_idx}", [value, -value])
        for value in range(n_distinct)
        for copy_idx in range(1 if value else 300)
    ]
    assignments_df, _ = clusters.cluster_paths(
        create_df(spark, "indicator string, path array<double>", rows)
    )
    labels = collect_sorted_rows(assignments_df, "cluster")
    assert (len(labels), len(set(labels))) == (len(rows), min(n_distinct, 8))
