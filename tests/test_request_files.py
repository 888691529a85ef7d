"""Tests for the output files written by a batch of series requests."""

import gzip
import json

from flowtide.reports import queries
from tests.support import hour_to_millis, flow, millis_to_datetime, write_tables


def test_batch_writes_all_points_as_sorted_gzipped_json(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        queries, "new_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    flows = [flow(hour, source=source) for hour in range(200) for source in "ba"]
    requests = [
        {"request_id": n, "report": "p8", "source": source}
        for n, source in enumerate("ab")
    ]
    input_dir = write_tables(
        tmp_path / "tables", datapoint=flows, series_request=requests
    )
    queries.answer_series_requests(spark, input_dir)

    files = sorted((tmp_path / "requested-reports/data").glob("*.json.gz"))
    compressed = b"".join(file.read_bytes() for file in files)
    decompressed = gzip.decompress(compressed)
    points = [
        (p["source"], p["ds"]) for p in map(json.loads, decompressed.splitlines())
    ]
    hours = [
        f"{millis_to_datetime(hour_to_millis(hour)).isoformat()}Z"
        for hour in range(200)
    ]
    assert points == [(source, hour) for source in "ab" for hour in hours]
    assert len(compressed) < len(decompressed) / 10
