"""Adversarial tables covering the edge cases their schemas allow. All values are synthetic.

Timestamps straddle the Unix epoch, sums cancel to zero, values tie, and strings differ only in
case or whitespace, sort differently in UTF-16, or look like null markers.
"""

import random
from datetime import date, timedelta
from pathlib import Path

from flowtide.functions.epoch import HOUR_MS
from flowtide.sources import schemas
from tests.support import millis_to_datetime, write_tables

TEXTS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "null",
    "\\N",
    'say "hi"',
    "x,y",
    "a\nb",
    "a\r\nb",
    "\\",
    "a/b",
]
TEXTS += ["a!b", "～", "\U0001f600", "é", "é", "100%", "long" * 3000]
SOURCES = ["192.0.2.1", "s2", "", "\U0001f600"]
APPLICATIONS = ["DNS", "LDAP", "dns", "DHCP ", ""]
TARGETS = ["t/", "t!", "", "～/", "\U0001f600/"]
HOURS = range(-1200, 1100)


def write_adversarial_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    flows = _generate_flows(rng, HOURS)
    attributes = [_generate_attribute(rng, rng.choice(HOURS)) for _ in range(40)]
    attributes += [_generate_attribute(rng, 5) for _ in range(20)]
    updates = [
        _generate_attribute(rng, rng.choice([5, 900, 1200]), ids=40) for _ in range(40)
    ]
    return write_tables(
        output_dir,
        datapoint=flows,
        datapoint_feed=rng.choices(flows[-300:], k=200)
        + _generate_flows(rng, range(1090, 1160)),
        target_attribute=attributes + attributes[:10],
        attribute_feed=attributes[::3] + updates,
        datapoint_dump=_generate_corrupted_dump(
            rng, flows[:300], "\t", _format_tsv_field
        ),
        attribute_dump=_generate_corrupted_dump(
            rng, attributes * 4, ",", _format_csv_field
        ),
        application_usage=_add_duplicates(
            rng, [_generate_usage_row(rng) for _ in range(500)]
        ),
        score_history=_add_duplicates(rng, [_generate_score(rng) for _ in range(400)]),
        forecast_history=_add_duplicates(rng, _generate_forecasts(rng)),
        series_request=[
            _generate_request(rng, request_id) for request_id in range(400)
        ],
        excluded_source=[
            {"source": source} for source in (None, "s2", "s2", "192.0.2.1 ")
        ],
        product_option=[
            {"option_key": "analytics.beta_features", "option_value": value}
            for value in (None, "false", "TRUE")
        ],
    )


def _choose_nullable(rng, values, null_probability=0.15):
    return None if rng.random() < null_probability else rng.choice(values)


def _add_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)


def _generate_flows(rng, hours):
    recurring_keys = [
        ("192.0.2.1", "DNS", "t/"),
        ("s2", "LDAP", ""),
        ("", "DNS", "\U0001f600/"),
    ]
    rows = []
    for hour in hours:
        random_keys = [
            tuple(map(rng.choice, (SOURCES, APPLICATIONS, TARGETS))) for _ in range(2)
        ]
        for keys in rng.choices(recurring_keys, k=4) + random_keys:
            row = dict.fromkeys(schemas.FLOW.names) | dict.fromkeys(
                schemas.TRAFFIC_MEASURES, 1
            )
            row |= dict(zip(schemas.COMBINATION_KEYS, keys, strict=True))
            row |= {
                "time_stamp": hour * HOUR_MS,
                "zone": _choose_nullable(rng, [""]),
                "target_attribute_id": _choose_nullable(
                    rng, [0, 0, 0, 1, 1, *range(-2, 34, 3)]
                ),
                "byte_count": rng.choice([-6, -3, 0, 3, 3, 6, 6, 9, 12, 2**33]),
                "app_rsp_time": rng.choice([-1, -1, 0, 1, 1, 2, 2, 3, 4, 10]),
                "user_data": _choose_nullable(rng, TEXTS[:-1], 0.9),
            }
            rows.append(row)
    return rows


def _generate_attribute(rng, hour, ids=30):
    row = {name: _choose_nullable(rng, TEXTS) for name in schemas.ATTRIBUTE.names}
    return row | {
        "attribute_id": rng.choice([0, 1, *range(ids)]),
        "time_stamp": hour * HOUR_MS,
        "source": _choose_nullable(rng, SOURCES[:2]),
        "target_address": _choose_nullable(rng, TARGETS[:3]),
        "target_type": _choose_nullable(rng, ["SERVER", "CLIENT", "client"]),
        "location": _choose_nullable(rng, TEXTS[:4], 0.3),
    }


def _format_tsv_field(value):
    return "\\N" if value is None else str(value)


def _format_csv_field(value):
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\n1') else text


def _generate_corrupted_dump(rng, rows, separator, format_field):
    """Serialize rows as delimited lines and deliberately corrupt about half of them."""
    bad_values = [
        "",
        "\\N",
        "+1",
        " 1",
        "1\n",
        "1.0",
        "-",
        "٣",
        str(2**63),
        str(-(2**63)),
        "007",
    ]
    bad_values += ['"', 'a"b', '"a"b', '""', '"""', separator, "\t", ","]
    lines = [None, "", separator.join(rows[0])]
    for row in rows:
        fields = [format_field(value) for value in row.values()]
        for _ in range(rng.choice([0, 0, 1, 2])):
            fields[rng.randrange(len(fields))] = rng.choice(bad_values)
        lines.append(separator.join(fields))
    return [
        {"line_id": n, "file_name": "f", "raw_line": line}
        for n, line in enumerate(lines)
    ]


def _generate_usage_row(rng):
    row = {name: _choose_nullable(rng, TEXTS, 0.05) for name in schemas.USAGE.names}
    row |= {
        name: _choose_nullable(rng, range(-1, 20), 0.02)
        for name in schemas.USAGE_MEASURES
    }
    return row | {
        "time_stamp": rng.choice([-721, -720, -2, -1, 0, 1, 30]) * HOUR_MS,
        "source": rng.choice(SOURCES),
        "target": _choose_nullable(rng, [*TEXTS, "TOTAL", "FULL-TOTAL", "Total"]),
        "server_count": 7,
        "byte_count": rng.choice([0, 10**15, 10**15 - 1, 10**16]),
    }


def _generate_score(rng):
    metrics = (*schemas.ERROR_SCORES, "total_run_time")
    return {
        name: _choose_nullable(rng, [0.0, 0.5, 1.25, 7.0, 1e12], 0.3)
        for name in metrics
    } | {
        "report": rng.choice(["p1", "p3", "p3", "p10", "P1", "", "a/b=100% é"]),
        "run_date": date(2024, 3, 29) + timedelta(rng.choice([0, 1, 7, 8])),
        "attempt": rng.choice([1, 1, 2, 10]),
        "source": _choose_nullable(rng, SOURCES),
        "application": _choose_nullable(rng, APPLICATIONS[:2]),
        "series_length": _choose_nullable(rng, [61, 1401], 0.8),
    }


def _generate_forecasts(rng):
    return [
        {
            "report": report,
            "run_date": date(1970, 1, 1) + timedelta(day),
            "attempt": attempt,
            "source": source,
            "application": "DNS",
            "ds": millis_to_datetime((24 * day + hour) * HOUR_MS),
            "yhat": _choose_nullable(rng, [-1.0, 0.0, 1.0, 2.5]),
        }
        for report in ("p3", "p10", "other")
        for day, attempt in ((-3, 1), (-3, 12), (4, 2), (4, 10))
        for source in rng.sample(SOURCES, 3)
        for hour in range(48)
    ]


def _generate_request(rng, request_id):
    return {
        "request_id": request_id,
        "report": _choose_nullable(rng, [f"p{code}" for code in range(1, 11)], 0.03),
        "source": _choose_nullable(rng, SOURCES[:3], 0.05),
        "application": _choose_nullable(rng, APPLICATIONS[:2], 0.05),
        "target_address": _choose_nullable(rng, ["t!", "", "\U0001f600!"], 0.05),
        "location": _choose_nullable(rng, TEXTS[:5]),
    }
