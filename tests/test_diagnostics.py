"""Tests for time series diagnostics with no SQL equivalent, using reference implementations and invariants."""

from collections import defaultdict

import numpy as np
import pytest

from flowtide.diagnostics import queries, tuning
from flowtide.plans.catalog import REPORTS
from flowtide.reports.queries import daily_bandwidth_per_app
from tests import textbook
from tests.support import (
    assert_same_rows,
    flow,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def load_response_series(data_dir: str, key_columns: str) -> dict[tuple, np.ndarray]:
    sql = f"""
        SELECT {key_columns}, list(y ORDER BY time_stamp)
        FROM (SELECT {key_columns}, time_stamp, avg(app_rsp_time) AS y FROM datapoint
              WHERE app_rsp_time <> 0 GROUP BY ALL)
        GROUP BY ALL HAVING count(*) > 100"""
    return {
        row[:-1]: np.array(row[-1])
        for row in collect_sorted_rows(run_sql(data_dir, sql))
    }


def group_rows_by_key(result, n_key_columns: int) -> dict[tuple, list[tuple]]:
    groups = defaultdict(list)
    for row in collect_sorted_rows(result):
        groups[row[:n_key_columns]].append(row[n_key_columns:])
    return groups


def test_partial_autocorrelation_matches_reference(spark, odd_dir):
    actual = group_rows_by_key(queries.partial_autocorrelation(spark, odd_dir), 2)
    series = load_response_series(odd_dir, "source, application")
    assert actual.keys() == series.keys()
    for key, y in series.items():
        confidence_band = 1.96 / len(y) ** 0.5
        expected = [
            (lag, len(y), pacf, confidence_band)
            for lag, pacf in enumerate(textbook.pacf(y, 40), 1)
        ]
        assert np.array(actual[key]) == pytest.approx(np.array(expected), abs=1e-8)


def test_stationarity_matches_reference_dickey_fuller(spark, odd_dir):
    actual = group_rows_by_key(queries.stationarity_test(spark, odd_dir), 2)
    series = load_response_series(odd_dir, "source, application")
    assert actual.keys() == series.keys()
    for key, y in series.items():
        ((lags, n, statistic, critical_value, is_stationary, p_value),) = actual[key]
        assert (lags, n, statistic) == pytest.approx(textbook.dickey_fuller(y))
        assert critical_value == pytest.approx(
            -2.86154 - 2.8903 / n - 4.234 / n**2 - 40.04 / n**3
        )
        assert is_stationary == (statistic < critical_value)
        assert 0 <= p_value < 0.05 if is_stationary else 0.04 < p_value <= 1


def test_all_significance_levels_use_same_statistic(spark, odd_dir):
    level_results = group_rows_by_key(queries.stationarity_by_level(spark, odd_dir), 2)
    adf_results = group_rows_by_key(queries.stationarity_test(spark, odd_dir), 2)
    assert level_results.keys() == adf_results.keys()
    for key, ((_, n, statistic, critical_5pct, *_),) in adf_results.items():
        critical_values = {
            1: -3.43035 - 6.5393 / n - 16.786 / n**2 - 79.433 / n**3,
            5: critical_5pct,
            10: -2.56677 - 1.5384 / n - 2.809 / n**2,
        }
        expected = [
            (level, n, statistic, c, statistic < c)
            for level, c in critical_values.items()
        ]
        assert_same_rows(level_results[key], expected)


def test_tuning_reproduces_report_backtest_and_flags_lowest_mape(spark, data_dir):
    trials_df = queries.tune_forecast_priors(spark, data_dir)
    backtest_df = (
        daily_bandwidth_per_app(spark, data_dir).filter("kind = 'valid'").drop("kind")
    )
    assert_same_rows(
        collect_sorted_rows(
            trials_df.filter("setting = 2").select(backtest_df.columns)
        ),
        collect_sorted_rows(backtest_df),
    )
    for rows in group_rows_by_key(trials_df, 2).values():
        errors = {
            n: [100 * abs(1 - r[4] / r[2]) for r in rows if r[0] == n]
            for n in range(1, 5)
        }
        mapes = {setting: np.mean(values) for setting, values in errors.items()}
        # Settings 3 and 4 share a seasonality prior scale, so they tie when neither fits a trend changepoint.
        assert (
            len({mapes[1], mapes[2], mapes[3]})
            == len({mapes[1], mapes[2], mapes[4]})
            == 3
        )
        best_setting = min(mapes, key=mapes.get)
        assert all(
            row[5:] == (pytest.approx(mapes[row[0]]), row[0] == best_setting)
            for row in rows
        )
    rigid_yhat, flexible_yhat = (
        collect_sorted_rows(trials_df.filter(f"setting = {n}").select("yhat"))
        for n in (3, 4)
    )
    assert rigid_yhat != flexible_yhat


def test_tuning_extrapolates_linear_trend_and_stores_best_priors(
    spark, tmp_path, warehouse
):
    flows = [flow(24 * day, byte_count=28800 * (100 + day)) for day in range(61)]
    trials_df = queries.tune_forecast_priors(
        spark, write_tables(tmp_path / "data", datapoint=flows)
    )
    assert (
        trials_df.filter("n_fit = 31 AND abs(yhat - y) < 1e-6").count()
        == trials_df.count()
        == 4 * 30
    )
    best_trial = trials_df.filter("best").first()
    priors_table = tuning.store_best_priors(
        warehouse, REPORTS["daily_bandwidth_per_app"], trials_df
    )
    expected = (
        "s1",
        "DNS",
        *tuning.PRIORS[best_trial.setting - 1],
        best_trial.test_mape,
    )
    assert collect_sorted_rows(priors_table.read()) == [expected]


def test_constant_series_have_undefined_autocorrelation_but_can_be_forecast(
    spark, tmp_path
):
    flows = [
        flow(h, source=f"s{n}", app_rsp_time=9) for n in (100, 101) for h in range(n)
    ]
    input_dir = write_tables(tmp_path, datapoint=flows)
    assert queries.autocorrelation(spark, input_dir).isEmpty()
    assert queries.stationarity_test(spark, input_dir).isEmpty()
    pacf_df = queries.partial_autocorrelation(spark, input_dir).select("source", "pacf")
    assert collect_sorted_rows(pacf_df) == [("s101", None)] * 40
    best_order_df = queries.arima_order_search(spark, input_dir).filter("best")
    assert collect_sorted_rows(best_order_df) == [
        ("s101", 1, 0, 1, 77, 24, 0.0, 0.0, True)
    ]


def test_arima_search_and_fitted_values_agree_and_beat_naive_baseline(spark, data_dir):
    series = load_response_series(data_dir, "source")
    trials = group_rows_by_key(queries.arima_order_search(spark, data_dir), 1)
    fitted = group_rows_by_key(queries.arima_fitted_values(spark, data_dir), 1)
    assert trials.keys() == fitted.keys() == series.keys()
    beats_baseline = []
    for key, y in series.items():
        n_train = 77 * len(y) // 100
        naive_mse = np.mean(np.diff(y)[n_train - 1 :] ** 2)
        assert len(trials[key]) == 32
        assert all(
            t[3:6] == pytest.approx((n_train, len(y) - n_train, naive_mse))
            for t in trials[key]
        )
        (best_trial,) = [trial for trial in trials[key] if trial[-1]]
        assert best_trial == min(trials[key], key=lambda trial: (trial[6], trial[:3]))

        assert [row[1] for row in fitted[key]] == pytest.approx(y)
        assert {row[2:5] for row in fitted[key]} == {best_trial[:3]}
        first_yhat, *remaining_yhat = [row[5] for row in fitted[key]]
        assert first_yhat is None and np.isfinite(remaining_yhat).all()
        beats_baseline += [
            best_trial[6] < naive_mse,
            np.mean((y[1:] - remaining_yhat) ** 2) < np.mean(np.diff(y) ** 2),
        ]
    assert np.mean(beats_baseline) > 0.9


def test_forecast_decomposes_into_piecewise_linear_trend_and_seasonality(
    spark, data_dir
):
    rows_by_source = group_rows_by_key(
        queries.changepoint_forecast_components(spark, data_dir), 1
    )
    assert rows_by_source
    for rows in rows_by_source.values():
        hours = np.array(
            [(row[0] - rows[0][0]).total_seconds() // 3600 for row in rows], dtype=int
        )
        y, trend, daily, weekly, yhat = np.array(
            [row[1:] for row in rows], dtype=float
        ).T
        n = len(rows) - 24
        assert n > 1400 and np.isnan(y[n:]).all() and np.isfinite(y[:n]).all()
        assert list(hours[n:] - hours[n - 1]) == list(range(1, 25))
        assert yhat == pytest.approx(trend + daily + weekly)

        changepoints = (
            np.flatnonzero(np.abs(np.diff(np.diff(trend) / np.diff(hours))) > 1e-10) + 1
        )
        assert len(changepoints) <= 25 and all(changepoints < 0.8 * n)
        for seasonality, period in ((daily, 24), (weekly, 168)):
            cycle = dict(zip(hours % period, seasonality, strict=True))
            assert seasonality == pytest.approx(
                [cycle[hour % period] for hour in hours]
            )
            assert sum(cycle.values()) == pytest.approx(0, abs=1e-9)

        linear_fit = np.polyval(np.polyfit(hours[:n], y[:n], 1), hours[:n])
        assert (
            np.mean((y - yhat)[:n] ** 2) <= np.mean((y[:n] - linear_fit) ** 2) + 1e-12
        )
