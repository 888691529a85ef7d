"""Tests jobs against hand-computed results on small synthetic inputs with ties, nulls and boundary values.

Each case is named after its job and defines the input tables, a projection and the expected rows.
"""

from datetime import UTC, date
from math import sqrt
from typing import NamedTuple

import pytest

from flowtide.queries import discover_queries
from flowtide.sources.schemas import FLOW
from tests.support import (
    assert_same_rows,
    hour_to_millis,
    make_attribute_row,
    flow,
    millis_to_datetime,
    collect_sorted_rows,
    make_usage_row,
    write_tables,
)

BANDWIDTH_UNIT = 28800
APRIL_1 = date(2024, 4, 1)
APRIL_2 = date(2024, 4, 2)
CASES = {}


class Case(NamedTuple):
    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: str = "*"
    where: str = "true"


def case(factory):
    CASES[factory.__name__] = factory
    return factory


def score(report="p1", run_date=APRIL_1, attempt=1, **values) -> dict:
    return {"report": report, "run_date": run_date, "attempt": attempt, **values}


def make_combination_flows(n_rows: int, **keys) -> list[dict]:
    return [flow(0, **keys)] * n_rows + [flow(0, app_rsp_time=0, **keys)]


@case
def load_datapoint_dump():
    def make_line(**overrides):
        return "\t".join(
            str(flow(0, **overrides).get(name, "\\N")) for name in FLOW.names
        )

    lines = [
        make_line(zone=' "z" ', byte_count=-(2**63)),
        make_line(zone=""),
        None,
        make_line() + "\t",
        make_line(byte_count=2**63, source=""),
        make_line(byte_count="+1"),
        make_line(source="\\N"),
    ]
    dump = [
        {"line_id": n, "file_name": "f", "raw_line": text}
        for n, text in enumerate(lines)
    ]
    error_statuses = [
        "bad_shape",
        "bad_shape",
        "bad_number",
        "bad_number",
        "missing_value",
    ]
    expected = [(0, "ok", ' "z" ', -(2**63)), (1, "ok", None, 1)]
    expected += [(n, status, None, None) for n, status in enumerate(error_statuses, 2)]
    return Case({"datapoint_dump": dump}, expected, "line_id status zone byte_count")


def make_flow_and_attribute_tables() -> dict:
    flows = [
        flow(0, target_attribute_id=attribute_id)
        for attribute_id in (None, 9, 1, 1, 2, 3)
    ]
    locations = [(1, "a"), (1, "a"), (2, "a"), (2, ""), (3, None), (4, "unused")]
    return {
        "datapoint": flows,
        "target_attribute": [
            make_attribute_row(n, location=loc) for n, loc in locations
        ],
    }


@case
def enrich_datapoints():
    expected = [(None, None), (9, None), *[(1, "a")] * 4, (2, "a"), (2, ""), (3, None)]
    return Case(
        make_flow_and_attribute_tables(), expected, "target_attribute_id location"
    )


@case
def attribute_join_audit():
    return Case(make_flow_and_attribute_tables(), [("s1", 6, 1, 1, 3, 1, 1, 9)])


@case
def target_role_counts():
    flows = [flow(hour, target_attribute_id=1) for hour in (0, 1)] + [
        flow(0, application="Chat")
    ]
    join_keys = {"source": "s1", "target_address": "t1/"}
    attributes = [
        make_attribute_row(1, target_type=role, **join_keys)
        for role in ("SERVER", "SERVER", "client")
    ]
    attributes += [
        make_attribute_row(2, target_type="CLIENT", **join_keys),
        make_attribute_row(1, target_type="CLIENT"),
    ]
    expected = [("s1", "DNS", "t1/", 2, None), ("s1", "Chat", "t1/", None, None)]
    return Case({"datapoint": flows, "target_attribute": attributes}, expected)


@case
def location_user_percentiles():
    hourly_users = [
        (0, "aa", 1),
        (1, "ab", 1),
        (7, "abcdef", 1),
        (0, "a", 2),
        (0, "z", None),
    ]
    flows = [
        flow(h, target_address=u, target_attribute_id=n)
        for h, users, n in hourly_users
        for u in users
    ]
    attributes = [make_attribute_row(1, location="hq")] * 2 + [
        make_attribute_row(2, location="")
    ]
    expected = [
        ("hq", 3, 3.0, sqrt(7), 1, 6, 1.5, 2.0, 4.0, 5.6),
        ("", 1, 1.0, None, 1, 1, 1.0, 1.0, 1.0, 1.0),
    ]
    return Case({"datapoint": flows, "target_attribute": attributes}, expected)


@case
def time_coverage():
    tables = {
        "datapoint": list(map(flow, [0, 0, 2, 6])),
        "application_usage": [make_usage_row(3)],
    }
    expected = [
        (
            "datapoint",
            "s1",
            4,
            millis_to_datetime(hour_to_millis(0)),
            millis_to_datetime(hour_to_millis(6)),
            3,
            4,
            3,
        ),
        (
            "application_usage",
            "x",
            1,
            millis_to_datetime(hour_to_millis(3)),
            millis_to_datetime(hour_to_millis(3)),
            1,
            0,
            0,
        ),
    ]
    return Case(tables, expected)


@case
def duplicate_hour_check():
    flows = [flow(0), *[flow(1)] * 3, flow(2), flow(2, zone="")]
    flows += [flow(3, applicationgroup="x"), flow(3, user_data="x")]
    return Case({"datapoint": flows}, [("s1", "DNS", "t1/", 8, 4, 3, 3, 2)])


@case
def application_popularity():
    flows = [
        flow(0),
        flow(0, source="s2", app_rsp_time=-1),
        flow(0, target_address="t2/"),
    ]
    flows += [flow(0, application=name, app_rsp_time=0) for name in ("dns", "Web")]
    expected = [
        ("DNS", 3, 2, 2, 2, 3, 1),
        ("Web", 1, 0, 1, 1, 1, 2),
        ("dns", 1, 0, 1, 1, 1, 3),
    ]
    return Case({"datapoint": flows}, expected)


@case
def top_targets_per_source():
    flows = [flow(0, target_address=f"t{n:03}") for n in range(101)]
    flows += [
        flow(h, target_address="z", byte_count=b) for h, b in [(0, 5), (1, -2), (2, 0)]
    ]
    flows += [flow(0, target_address="a", byte_count=b) for b in (4, -4)]
    flows += [flow(hour, target_address="b", app_rsp_time=0) for hour in range(5)]
    expected = [
        ("s1", 1, "z", 2, 3),
        *(("s1", n + 2, f"t{n:03}", 1, 1) for n in range(99)),
    ]
    return Case({"datapoint": flows}, expected)


@case
def sample_per_application():
    flows = [flow(1)] * 12 + [
        flow(0, source="a"),
        flow(0, source="B"),
        flow(5, application=""),
    ]
    expected = [
        ("DNS", 1, "B"),
        ("DNS", 2, "a"),
        *(("DNS", n, "s1") for n in range(3, 13)),
    ]
    return Case(
        {"datapoint": flows},
        [*expected, ("", 1, "s1")],
        "application row_position source",
    )


@case
def list_available_combinations():
    flows = make_combination_flows(1401, target_address="a/x") + make_combination_flows(
        1402, target_address="a."
    )
    flows += make_combination_flows(
        1400, target_address="short"
    ) + make_combination_flows(1401, source="out")
    excluded_sources = [{"source": name} for name in ("out", None, "s1 ")]
    tables = {"datapoint": flows, "excluded_source": excluded_sources}
    return Case(tables, [("s1", "DNS", 2, 2803, "a.,a!x")])


@case
def top_combinations():
    keys = [("s3", "z"), *(("s1", name) for name in "abcdefghij"), ("s2", "a")]
    flows = [
        row
        for s, name in keys
        for row in make_combination_flows(1401, source=s, application=name)
    ]
    flows.append(flow(1, source="s3", application="z"))
    expected = [
        (n, s, name, name != "j", s != "s2") for n, (s, name) in enumerate(keys, 1)
    ]
    columns = "combination_rank source application application_chosen source_chosen"
    return Case({"datapoint": flows}, expected, columns)


@case
def usage_feature_table():
    rows = [
        make_usage_row(h, target=t)
        for h, t in [(0, "Total"), (0, "Total"), (47, ""), (167, "a")]
    ]
    rows += [
        make_usage_row(0, target="TOTAL"),
        make_usage_row(0, target="B", user_data=None),
    ]
    expected = [(0, 0, 1, 0), (0, 0, 1, 0), (23, 1, 0, 0), (23, 6, 2, 0)]
    return Case(
        {"application_usage": rows}, expected, "hour weekday target_code source_code"
    )


@case
def usage_value_counts():
    rows = [
        make_usage_row(0, target=name)
        for name in ("a", "TOTAL", "", "b", "b", None, None, None)
    ]
    expected = [("b", 2, 1), ("", 1, 2), ("TOTAL", 1, 3), ("a", 1, 4)]
    columns = "column_value n_rows value_rank"
    return Case(
        {"application_usage": rows}, expected, columns, "column_name = 'target'"
    )


@case
def usage_correlations():
    pairs = [(1, 1), (2, 3), (3, 2), (100, None)]
    rows = [
        make_usage_row(0, byte_count=a, flow_count=b, target=None) for a, b in pairs
    ]
    rows.append(make_usage_row(0, byte_count=-50, flow_count=900, target="FULL-TOTAL"))
    expected = [("flow_count", 3, 0.5), ("byte_count", 4, 1.0), ("hour", 4, None)]
    predicate = "variable_a = 'byte_count' AND variable_b IN ('flow_count', 'byte_count', 'hour')"
    return Case(
        {"application_usage": rows},
        expected,
        "variable_b n_pairs correlation",
        predicate,
    )


@case
def usage_totals_per_hour():
    rows = [
        make_usage_row(25, byte_count=n, flow_count=None, target=None)
        for n in (5, 5, -1, None)
    ]
    rows += [
        make_usage_row(25, target="TOTAL"),
        make_usage_row(26, target="FULL-TOTAL"),
    ]
    columns = "time_stamp hour weekday n_rows byte_count flow_count"
    return Case(
        {"application_usage": rows}, [(hour_to_millis(25), 1, 1, 4, 9, None)], columns
    )


@case
def run_score_summary():
    first_day = date(2024, 3, 30)
    rows = [
        score("p1", first_day, n, test_mape=v)
        for n, v in enumerate([1.0, 2.0, 6.0, None])
    ]
    rows += [score("p10", test_mape=9.0), score("p1", date(2024, 4, 6), test_mape=9.0)]
    mape_stats = {
        "mean": 3.0,
        "std": sqrt(7),
        "min": 1.0,
        "25%": 1.5,
        "50%": 2.0,
        "75%": 4.0,
    }
    expected = [
        (first_day, name, value, None)
        for name, value in {**mape_stats, "max": 6.0}.items()
    ]
    expected.append((first_day, "count", 3.0, 0.0))
    return Case(
        {"score_history": rows}, expected, "run_date statistic test_mape test_rmse"
    )


@case
def mean_scores_per_run():
    rows = [
        score(test_rmse=3.0),
        score(test_rmse=3.0),
        score(test_rmse=0.0, test_mape=7.0),
    ]
    expected = [
        ("p1", APRIL_1, 1, 3, 2.0, 7.0, None),
        ("p1", APRIL_1, 2, 1, None, None, None),
    ]
    return Case({"score_history": [*rows, score(attempt=2)]}, expected)


@case
def latest_scores_ranked():
    rows = [
        score(source="a", attempt=5, test_mape=0.5),
        score(source="out", test_mape=0.1),
    ]
    rows += [
        score(run_date=APRIL_2, source="a", test_mape=mape) for mape in (1.0, 2.0, None)
    ]
    rows += [
        score(source=None, test_mape=2.0),
        score(source="b", test_mape=3.0),
        score(source="c"),
    ]
    tables = {
        "score_history": rows,
        "excluded_source": [{"source": "out"}, {"source": None}],
    }
    expected = [("a", APRIL_2, 2.0, 1), (None, APRIL_1, 2.0, 1), ("b", APRIL_1, 3.0, 3)]
    expected.append(("c", APRIL_1, None, None))
    return Case(tables, expected, "source run_date test_mape mape_rank")


@case
def score_past_forecasts():
    def make_forecast_row(hour, yhat):
        ds = millis_to_datetime(hour_to_millis(hour)).replace(tzinfo=UTC)
        return score("p10", source="s1", application="DNS", ds=ds, yhat=yhat)

    flows = [flow(hour, byte_count=10 * BANDWIDTH_UNIT) for hour in range(4)] + [
        flow(4, app_rsp_time=0)
    ]
    predictions = [(0, 9.0), (0, 9.0), (1, 12.0), (2, 4.0), (3, None), (4, 1.0)]
    tables = {
        "datapoint": flows,
        "forecast_history": [
            make_forecast_row(*prediction) for prediction in predictions
        ],
    }
    scores = 3, sqrt(41 / 3), 30.0, sqrt(1400 / 3), 0.1, 0.2, 0.6, 15.0
    return Case(tables, [("p10", APRIL_1, 1, "s1", "DNS", *scores)])


@case
def rolling_statistics():
    flows = [flow(5 * n, app_rsp_time=n) for n in range(14)] + [flow(5, app_rsp_time=0)]
    expected = [(float(n), None, None) for n in range(1, 12)]
    expected += [(12.0, 6.5, sqrt(13)), (13.0, 7.5, sqrt(13))]
    return Case({"datapoint": flows}, expected, "y rolling_mean rolling_std")


@case
def autocorrelation():
    lengths = {"long": 42, "short": 40}
    flows = [
        flow(h, source=s, app_rsp_time=1 + h % 2)
        for s in lengths
        for h in range(lengths[s])
    ]
    expected = [
        ("long", lag, (-1) ** lag * (42 - lag) / 42, 1.96 / sqrt(42))
        for lag in range(41)
    ]
    return Case({"datapoint": flows}, expected, "source lag acf band")


@case
def trend_season_forecast():
    # Nine full weeks. Both seasonal effects are symmetric within a week, so the fitted slope stays at 1.
    def compute_bandwidth(hour):
        return 100 + hour + 12 * (hour % 24 in (0, 23)) + 7 * (hour // 24 % 7 in (0, 6))

    flows = [
        flow(hour, byte_count=BANDWIDTH_UNIT * compute_bandwidth(hour))
        for hour in range(1512)
    ]
    expected = [
        (
            millis_to_datetime(hour_to_millis(h)),
            100.0 + h + 1 + 2,
            float(compute_bandwidth(h)),
        )
        for h in range(1512, 1536)
    ]
    return Case({"datapoint": flows}, expected, "ds trend yhat")


@case
def trend_season_backtest():
    # With the outlier removed, the fit is constant at 10. Ten held-out days fall outside the 30-day horizon.
    peaks = (
        dict.fromkeys(range(31), 10)
        | {7: 30}
        | dict.fromkeys(range(41, 71), 8)
        | {60: 20}
    )
    flows = [
        flow(24 * day, byte_count=BANDWIDTH_UNIT * peak) for day, peak in peaks.items()
    ]
    flows += [flow(24 * day + 1) for day in peaks]
    scores = sqrt((19 * 4 + 100) / 20), (19 * 25 + 50) / 20, 0.25
    return Case({"datapoint": flows}, [("s1", "DNS", 61, 30, 20, *scores)])


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_result(spark, tmp_path, side_by_side, name):
    def run_case(job_name: str) -> list[tuple]:
        tables, _, columns, predicate = CASES[job_name]()
        result_df = discover_queries()[job_name](
            spark, write_tables(tmp_path / job_name, **tables)
        )
        return collect_sorted_rows(result_df.filter(predicate).select(columns.split()))

    assert_same_rows(side_by_side(run_case), CASES[name]().expected)
