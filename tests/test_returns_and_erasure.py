"""The return forecast and the erasure of viewers against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

from watchlog.plans import audience_jobs, erasure, returns
from watchlog.session import fresh_work_dir
from watchlog.sources.tables import load_table

from .conftest import rows_of

CUTOFF = dt.date(2024, 3, 22)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_forecast_beats_a_constant(spark, tables):
    quality = audience_jobs.return_forecast_quality_job(spark, tables).first()
    forecast = {r.user_id: r.return_probability for r in audience_jobs.viewer_return_forecast_job(spark, tables).collect()}
    days = audience_jobs._dated_events(spark, tables, audience_jobs.DEFAULT_START, audience_jobs.LEARNED_UNTIL)
    assert set(forecast) == {r.user_id for r in days.collect()} and all(0 <= p <= 1 for p in forecast.values())
    assert quality.viewers == len(forecast) and 0 < quality.returned < quality.viewers
    assert quality.error <= 0.8 * quality.constant_error


def test_forecast_with_little_to_learn_from(spark):
    # Made-up viewers: none at all, one of the last week only, and one who always returns.
    until = dt.date(2024, 3, 21)
    frame = lambda rows: spark.createDataFrame(rows, "user_id string, folder_date date")
    assert returns.forecast_returns(frame([]), until).collect() == []
    assert [tuple(r) for r in returns.forecast_returns(frame([("u", until)]), until).collect()] == [("u", 0.5)]
    always = returns.forecast_returns(frame([("u", dt.date(2024, 3, d)) for d in (1, 9, 20)]), until).first()
    assert 0.5 < always.return_probability <= 1


def is_delivery(folder: str) -> bool:
    match = re.fullmatch(r"temp_(\d{8})_\d{5}", folder)
    try:
        return bool(match) and dt.datetime.strptime(match[1], "%Y%m%d").date() >= CUTOFF
    except ValueError:
        return False


def check_erasure(spark, events) -> None:
    viewer = lambda r: None if r.userid is None else re.sub("[A-Z]", lambda c: c[0].lower(), r.userid.strip(" "))
    rows = events.collect()
    active = {viewer(r) for r in rows if is_delivery(r.folder)} | {None}
    want = defaultdict(lambda: [0, 0])
    for r in rows:
        want[r.folder, r.file_name][viewer(r) not in active] += 1
    path = fresh_work_dir(spark, "erasure")
    copies = erasure.erase_inactive_viewers(events, CUTOFF, path)
    assert rows_of(copies) == Counter((*copy, *counts) for copy, counts in want.items())

    left = erasure.after_erasure(events, path)
    assert left.columns == events.columns
    assert rows_of(left) == rows_of(spark.createDataFrame([r for r in rows if viewer(r) in active], events.schema))
    again = erasure.erase_inactive_viewers(left, CUTOFF, fresh_work_dir(spark, "erasure"))
    assert again.where("erased_lines > 0").isEmpty()


def test_erasure(spark, tables):
    check_erasure(spark, load_table(spark, tables, "playback_events"))


def test_erasure_of_odd_rows(spark):
    # Made-up lines: ids that name one viewer, no user, an impossible date, a leftover folder, and a copy that becomes empty.
    rows = [
        ("temp_20240301_00001", "a", 1, "AB "), ("temp_20240322_00002", "b", 1, " ab"), ("temp_20240301_00001", "a", 2, None), ("temp_20240301_00001", "a", 2, None),
        ("temp_20240399_00001", "c", 1, "gone"), ("temp_00001", "c", 1, "gone"), ("temp_20240321_00001", "d", 1, "É"), ("temp_20240322_00001", "e", 1, "é"), ("temp_20240322_00001", "e", 2, ""),
    ]
    schema = "folder string, file_name string, line_no long, userid string"
    check_erasure(spark, spark.createDataFrame(rows, schema))
    check_erasure(spark, spark.createDataFrame([], schema))
