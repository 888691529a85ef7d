"""Boundary tests for minimum series length, holdout splits and outlier rules."""

import random
from dataclasses import replace
from fractions import Fraction

import pytest

from flowtide.functions.epoch import HOUR_MS
from flowtide.functions.quartiles import OutlierRule
from flowtide.models.additive import AdditiveModel
from flowtide.operators.fits import FORECAST, FitRules, prepare_fits, prepare_row_fits
from flowtide.operators.forecasting import predict_additive
from flowtide.runtime import create_literal_df
from tests.brute_force import MEDIAN, UPPER, remove_outliers
from tests.support import (
    assert_same_rows,
    hour_to_millis,
    millis_to_datetime,
    collect_sorted_rows,
)

RULES = FitRules(HOUR_MS, horizon=3, min_points=1)
MODEL = AdditiveModel(0.2)

parametrize_outlier_rules = pytest.mark.parametrize(
    ("rule", "share"),
    [(OutlierRule.MEDIAN, MEDIAN), (OutlierRule.UPPER_QUARTILE, UPPER)],
)


def make_points_df(spark, series: dict, value_type: str = "bigint"):
    """Build a points DataFrame from lists of consecutive hourly values or (hour, value) pairs."""
    rows = [
        (
            (str(key), hour_to_millis(point[0]), point[1])
            if isinstance(point, tuple)
            else (str(key), hour_to_millis(n), point)
        )
        for key, points in series.items()
        for n, point in enumerate(points)
    ]
    return create_literal_df(
        spark, rows, f"key string, time_stamp bigint, value {value_type}"
    )


def get_fit_sizes(points_df, rule: OutlierRule) -> dict[str, int]:
    fits_df = prepare_fits(
        points_df, ["key"], replace(RULES, forecast_rule=rule), [FORECAST]
    )
    return dict(collect_sorted_rows(fits_df.select("key", "n_fit")))


def collect_predictions(points_df, rules: FitRules) -> list[tuple]:
    predictions_df = predict_additive(
        prepare_fits(points_df, ["key"], rules), ["key"], MODEL
    )
    return collect_sorted_rows(predictions_df.select("key", "kind", "ds", "y", "n_fit"))


@parametrize_outlier_rules
def test_outlier_rules_compare_integers_exactly(spark, rule, share):
    large_value = 2**60
    series = {
        "reaches": [10, 10, 10, 10, 30],
        "falls short": [10, 10, 10, 10, 29],
        "huge": [large_value + 1] * 7 + [2 * large_value + 1, 3 * large_value + 3],
        "huge falls short": [large_value + 1] * 7 + [3 * large_value + 2],
        "threshold above 64 bits": [-(2**63), -(2**63), -(2**63), 2**62, 2**63 - 1],
        "threshold below 64 bits": [-(2**63)] * 5,
        "negative": [-1, -1, -1, 5],
    }
    expected = {
        key: len(remove_outliers(list(enumerate(v)), share))
        for key, v in series.items()
    }
    assert get_fit_sizes(make_points_df(spark, series), rule) == expected
    assert (expected["reaches"], expected["falls short"], expected["huge"]) == (4, 5, 8)


@parametrize_outlier_rules
def test_outlier_threshold_ties_on_doubles_match_exact_fractions(spark, rule, share):
    rng = random.Random(1)
    series = {
        str(key): [
            Fraction(rng.choice([*range(1, 12), 20, 30]), rng.choice([3, 3, 6, 7, 10]))
            for _ in range(rng.randint(4, 7))
        ]
        for key in range(6000)
    }
    as_doubles = {key: list(map(float, values)) for key, values in series.items()}
    expected = {
        key: len(remove_outliers(list(enumerate(v)), share))
        for key, v in series.items()
    }
    assert get_fit_sizes(make_points_df(spark, as_doubles, "double"), rule) == expected


def test_min_points_filters_series_and_last_points_truncates_history(spark):
    points_df = make_points_df(spark, {n: range(1, n + 1) for n in (8, 9, 10)})
    rows = collect_predictions(points_df, replace(RULES, min_points=9, last_points=9))
    assert {(key, kind, n_fit) for key, kind, _, _, n_fit in rows} == {
        (key, kind, n_fit)
        for key in ("9", "10")
        for kind, n_fit in (("forecast", 9), ("valid", 6))
    }


def test_held_out_points_beyond_the_horizon_are_not_scored(spark):
    points_df = make_points_df(
        spark, {"gap": [(0, 1), (1, 2), (2, 3), (4, 5), (5, 6), (6, 7)]}
    )
    validation_rows = [
        row[2:4] for row in collect_predictions(points_df, RULES) if row[1] == "valid"
    ]
    assert validation_rows == [
        (millis_to_datetime(hour_to_millis(4)), 5.0),
        (millis_to_datetime(hour_to_millis(5)), 6.0),
    ]


def test_trailing_outlier_sets_forecast_origin_and_is_scored_unmasked(spark):
    masking_rules = replace(
        RULES, forecast_rule=OutlierRule.MEDIAN, valid_rule=OutlierRule.MEDIAN
    )
    rows = collect_predictions(
        make_points_df(spark, {"spike": [1, 1, 1, 1, 1, 90]}), masking_rules
    )
    assert rows[0] == (
        "spike",
        "forecast",
        millis_to_datetime(hour_to_millis(6)),
        None,
        5,
    )
    assert rows[-1] == (
        "spike",
        "valid",
        millis_to_datetime(hour_to_millis(5)),
        90.0,
        3,
    )


def test_fits_below_min_fit_points_produce_no_predictions(spark):
    points_df = make_points_df(spark, {n: [5] * n for n in (1, 3, 9, 10, 12, 13)})
    kinds = {
        row[:2]
        for row in collect_predictions(points_df, replace(RULES, min_fit_points=10))
    }
    assert kinds == {
        ("10", "forecast"),
        ("12", "forecast"),
        ("13", "forecast"),
        ("13", "valid"),
    }


def test_applies_per_series_rules_in_one_pass(spark):
    points_df = make_points_df(
        spark, dict.fromkeys(["masked", "halved"], [2, 2, 2, 2, 90])
    )
    rules = {
        "masked": replace(RULES, forecast_rule=OutlierRule.MEDIAN),
        "halved": replace(RULES, divisor=2),
    }
    fits_df = prepare_fits(
        points_df, ["key"], FitRules.chosen_by("key", rules), [FORECAST]
    )
    assert collect_sorted_rows(fits_df.select("key", "history.y")) == [
        ("halved", [1.0, 1.0, 1.0, 1.0, 45.0]),
        ("masked", [2.0, 2.0, 2.0, 2.0]),
    ]
    with pytest.raises(ValueError, match="may differ only"):
        FitRules.chosen_by("key", {**rules, "longer": replace(RULES, horizon=9)})


@pytest.mark.parametrize("rule", OutlierRule)
def test_distributed_fits_match_packed_fits_for_oversized_series(
    spark, as_if_large, rule
):
    rng = random.Random(2)

    def make_random_points(count: int) -> list[tuple]:
        return [
            (rng.randrange(200), int(rng.paretovariate(1.5) * 100))
            for _ in range(count)
        ]

    series = {
        "small": make_random_points(90),
        "varied": make_random_points(900),
        "copies inside": make_random_points(150) + [(50, 170)] * 900,
        "copies at the border": make_random_points(150)
        + [(300, 120)] * 50
        + [(301, 9000), (302, 1)] * 3,
        "copies at the end": make_random_points(150) + [(300, 120)] * 50,
    }
    points_df = make_points_df(spark, series)
    rules = FitRules(HOUR_MS, 24, 50, forecast_rule=rule, valid_rule=rule, divisor=10)
    packed, distributed = (
        collect_sorted_rows(
            predict_additive(prepare(points_df, ["key"], rules), ["key"], MODEL)
        )
        for prepare in (prepare_fits, prepare_row_fits)
    )
    assert_same_rows(distributed, packed)
