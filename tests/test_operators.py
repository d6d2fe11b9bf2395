"""Single steps on small tables, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from watchlog.operators.aggregates import agg_hour_list
from watchlog.operators.audits import folder_rows
from watchlog.operators.clean import add_stream_weight, clean_events, filter_content_type, project_columns, rename_event_columns
from watchlog.operators.language import filter_peak_usage_rows, window_peak_usage

from .test_profile import event, events_df


def listed(df):
    return [tuple(r) for r in df.collect()]


def test_weight_names_and_projection(spark):
    raw = spark.createDataFrame([("u1", "5"), (None, None)], "userid string, value string")
    named = rename_event_columns(add_stream_weight(raw))
    assert named.columns == ["user_id", "mou", "streams"]
    assert listed(project_columns(named, ("streams", "user_id"))) == [(1.0, "u1"), (1.0, None)]


def test_content_type_is_matched_exactly(spark):
    rows = spark.createDataFrame([("movie",), ("Movie",), ("movie ",), (None,), ("vod",)], "content_type string")
    assert listed(filter_content_type(rows, "movie")) == [("movie",)]
    assert filter_content_type(rows, "all").count() == 5


def test_largest_usage_of_a_pair_and_its_rows(spark):
    rows = [(1, "u1", "c1", 5.0), (2, "u1", "c1", 9.0), (3, "u1", "c1", 9.0), (4, "u1", None, 2.0), (5, "u1", None, None), (6, "u2", "c1", None)]
    found = window_peak_usage(spark.createDataFrame(rows, "line int, user_id string, content_id string, mou double"))
    assert {r.line: r.max_mou_in_group for r in found.collect()} == {1: 9.0, 2: 9.0, 3: 9.0, 4: 2.0, 5: 2.0, 6: None}
    assert sorted(r.line for r in filter_peak_usage_rows(found).collect()) == [2, 3, 4]


def test_hours_of_a_pair_keep_repeats(spark):
    rows = [("c1", "u1", 22), ("c1", "u1", 3), ("c1", "u1", 22), (None, "u1", 7)]
    found = agg_hour_list(spark.createDataFrame(rows, "content_id string, user_id string, hour_segment int"))
    assert {(r.content_id, r.user_id): r.hours for r in found.collect()} == {("c1", "u1"): [3, 22, 22], (None, "u1"): [7]}


def test_day_folders_within_a_range(spark):
    folders = ["temp_20240301_00001", "temp_20240303_00001", "temp_20240304_00001", "temp_00001"]
    rows = events_df(spark, [event("u", "c", "vod", "1", None, folder=f) for f in folders])
    found = folder_rows(rows, dt.date(2024, 3, 1), dt.date(2024, 3, 3))
    assert sorted((r.folder, r.folder_date) for r in found.collect()) == [(folders[0], dt.date(2024, 3, 1)), (folders[1], dt.date(2024, 3, 3))]


def test_other_time_offset_and_language_key(spark):
    rows = events_df(spark, [event("u", "c", "vod", "1", "2024-03-01T10:40:00", bag="{'selectedAudioLanguage': 'Tamil', 'dub': 'Hindi'}")])
    of = lambda **options: listed(clean_events(rows, **options).select("hour_segment", "selectedAudioLanguage"))
    assert of() == [(16, "Tamil")]
    assert of(offset_minutes=-60, language_key="dub") == [(9, "Hindi")]
