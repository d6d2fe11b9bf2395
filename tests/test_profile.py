"""Profile, language and enriched-event rules on small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from watchlog.operators import language
from watchlog.operators.clean import clean_events, filter_content_type
from watchlog.plans import table_jobs as jobs
from watchlog.plans.enriched import enriched_events
from watchlog.plans.profile import viewing_profile, viewing_profile_all_types
from watchlog.schema import EVENT_FIELDS

DAY = "temp_20240301_00001"


def event(user, title, ctype, value, ts, lang=None, bag=None, folder=DAY, file_name="events_a.csv", line=1):
    fields = {f: None for f in EVENT_FIELDS}
    if bag is None and lang is not None:
        bag = '{"selectedAudioLanguage": "%s"}' % lang
    fields.update(userid=user, content_id=title, content_type=ctype, value=value, ts=ts, additionalproperties=bag)
    return (folder, file_name, line, *[fields[f] for f in EVENT_FIELDS])


def events_df(spark, rows):
    schema = "folder string, file_name string, line_no long, " + ", ".join(f"{f} string" for f in EVENT_FIELDS)
    numbered = [r[:2] + (r[2] if r[2] else i + 1,) + r[3:] for i, r in enumerate(rows)]
    return spark.createDataFrame(numbered, schema)


def write_tables(spark, tmp_path, rows, files=None):
    """A tables directory holding the given event rows and a listing of their files."""
    d = str(tmp_path)
    ev = events_df(spark, rows)
    ev.write.mode("overwrite").parquet(os.path.join(d, "playback_events.parquet"))
    listing = files or sorted({(r[0], r[1]) for r in rows})
    spark.createDataFrame([(f, n, None, "test-host", None) for f, n in listing],
                          "folder string, file_name string, delivered_at timestamp, sender string, header string") \
        .write.mode("overwrite").parquet(os.path.join(d, "event_files.parquet"))
    return d


PIPELINE = [
    event("u1", "c1", "movie", "10.0", "2023-01-01T10:00:00", "English", line=1),
    event("u1", "c1", "movie", "20.0", "2023-01-01T11:30:00", "Hindi", line=2),
    event("u2", "c2", "tvepisode", "5.0", "2023-01-01T12:00:00", "Telugu", line=3),
    event("u3", "c3", "vod", "15.0", "2023-01-01T13:00:00", "Tamil", line=4),
    event("u4", "c4", None, "25.0", "2023-01-01T14:00:00", "Kannada", line=5),
]


def profile_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_pipeline_profile_movie_and_all(spark):
    clean = clean_events(events_df(spark, PIPELINE))
    assert profile_rows(viewing_profile(clean, "movie")) == [("c1", "u1", "Hindi", 30.0, 2.0, 15)]
    assert profile_rows(viewing_profile(clean, "all")) == [
        ("c1", "u1", "Hindi", 30.0, 2.0, 15),
        ("c2", "u2", "Telugu", 5.0, 1.0, 17),
        ("c3", "u3", "Tamil", 15.0, 1.0, 18),
    ]


def test_pipeline_enriched_events(spark):
    clean = clean_events(events_df(spark, PIPELINE))
    got = sorted(tuple(r)[3:] for r in enriched_events(clean, "movie").collect())
    assert got == [
        ("u1", "c1", 10.0, 1.0, 15, "Hindi"),
        ("u1", "c1", 20.0, 1.0, 17, "Hindi"),
        ("u2", "c2", 5.0, 1.0, 17, "Telugu"),
        ("u3", "c3", 15.0, 1.0, 18, "Tamil"),
    ]


def test_content_type_is_validated(spark):
    clean = clean_events(events_df(spark, PIPELINE))
    for call in (lambda: viewing_profile(clean, "bad_type"), lambda: enriched_events(clean, "Movie"),
                 lambda: filter_content_type(clean, "live")):
        with pytest.raises(ValueError, match="Invalid content type."):
            call()


def lang_df(spark, rows):
    return spark.createDataFrame(
        [("f", "n", i + 1, u, c, m, lang) for i, (u, c, m, lang) in enumerate(rows)],
        "folder string, file_name string, line_no long, user_id string, content_id string, mou double, selectedAudioLanguage string",
    )


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([("u1", "c1", 10.0, "Eng"), ("u1", "c1", 20.0, "Hin"), ("u2", "c1", 5.0, "Eng")], ["Hin", "Hin", "Eng"]),
        ([("u1", "c1", 20.0, "Eng"), ("u1", "c1", 10.0, "Hin"), ("u1", "c1", 20.0, "Tam")], ["Eng", "Eng", "Eng"]),
        ([("u1", "c1", 10.0, "Eng"), ("u1", "c1", None, "Hin")], ["Eng", "Eng"]),
        ([("u1", "c1", None, "Eng"), ("u1", "c1", None, "Hin"), ("u2", "c2", 10.0, "Tel")], [None, None, "Tel"]),
        ([("u1", "c1", 6.0, "Eng"), ("u1", "c1", 6.0, "Eng"), ("u1", "c1", 10.0, "Hin")], ["Hin", "Hin", "Hin"]),
        ([("u1", None, 6.0, "Eng")], [None]),
        ([("u1", "c1", 9.0, ""), ("u1", "c1", 3.0, "Hin")], ["", ""]),
    ],
    ids=["basic", "tie", "one_null", "all_null", "largest_event_not_total", "null_title", "empty_wins"],
)
def test_assign_peak_language(spark, rows, expected):
    got = language.assign_peak_language(lang_df(spark, rows)).orderBy("line_no").collect()
    assert [r["selectedAudioLanguage"] for r in got] == expected


def test_assign_peak_language_empty_and_idempotent(spark):
    empty = lang_df(spark, [])
    assert language.assign_peak_language(empty).count() == 0
    df = lang_df(spark, [("u1", "c1", 20.0, "Eng"), ("u1", "c1", 20.0, "Tam"), ("u1", "c2", 1.0, "Hin")])
    once = language.assign_peak_language(df)
    twice = language.assign_peak_language(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_language_chosen_before_type_filter(spark):
    rows = [event("u1", "c1", "movie", "5", "2024-03-01T10:00:00", "Eng", line=1),
            event("u1", "c1", "vod", "9", "2024-03-01T10:00:00", "Hin", line=2)]
    clean = clean_events(events_df(spark, rows))
    assert profile_rows(viewing_profile(clean, "movie")) == [("c1", "u1", "Hin", 5.0, 1.0, 15)]


def test_all_null_usage_and_modal_hour_ties(spark):
    rows = [event("u1", "c1", "movie", None, f"2024-03-01T{h:02d}:00:00", "Eng", line=i + 1)
            for i, h in enumerate([17 - 5, 15 - 5, 17 - 5, 15 - 5, 3])]
    # Local hours are UTC + 5:30, so these UTC hours give 17, 15, 17, 15 and 8 locally.
    got = profile_rows(viewing_profile(clean_events(events_df(spark, rows)), "all"))
    assert got == [("c1", "u1", None, 0.0, 5.0, 15)]


def test_null_title_kept_with_null_language(spark):
    rows = [event("u1", None, "movie", "4", "2024-03-01T10:00:00", "Eng", line=1),
            event("u1", None, "movie", "6", "2024-03-01T10:00:00", "Eng", line=2)]
    got = profile_rows(viewing_profile(clean_events(events_df(spark, rows)), "all"))
    assert got == [(None, "u1", None, 10.0, 2.0, 15)]


def test_all_types_share_language(spark):
    rows = [event("u1", "c1", "movie", "5", "2024-03-01T10:00:00", "Eng", line=1),
            event("u1", "c1", "vod", "9", "2024-03-01T10:00:00", "Hin", line=2),
            event("u1", "c1", "live", "99", "2024-03-01T10:00:00", "Tam", line=3)]
    got = sorted(tuple(r) for r in viewing_profile_all_types(clean_events(events_df(spark, rows))).collect())
    assert got == [("movie", "c1", "u1", "Tam", 5.0, 1.0, 15), ("vod", "c1", "u1", "Tam", 9.0, 1.0, 15)]


def test_folders_select_input_and_later_copy_wins(spark, tmp_path):
    rows = [
        event("u1", "c1", "movie", "5", "2024-02-20T10:00:00", "Eng", folder="temp_20240301_00001", file_name="events_x.csv", line=1),
        event("u1", "c1", "movie", "7", "2024-03-01T10:00:00", "Eng", folder="temp_20240302_00001", file_name="events_x.csv", line=1),
        event("u2", "c1", "movie", "1", "2024-03-01T10:00:00", "Eng", folder="temp_20240302_00002", file_name="events_y.csv", line=1),
        event("u3", "c1", "movie", "1", "2024-03-01T10:00:00", "Eng", folder="temp_20240302_00001", file_name="old_events_y.csv", line=1),
        event("u4", "c1", "movie", "2", "2024-03-01T10:00:00", "Eng", folder="temp_20240301_00001", file_name="events_z.csv", line=1),
    ]
    d = write_tables(spark, tmp_path, rows)
    got = profile_rows(jobs.viewing_profile_job(spark, d, dt.date(2024, 3, 1), dt.date(2024, 3, 2)))
    assert got == [("c1", "u1", "Eng", 7.0, 1.0, 15), ("c1", "u4", "Eng", 2.0, 1.0, 15)]
    only_first = profile_rows(jobs.viewing_profile_job(spark, d, dt.date(2024, 3, 1), dt.date(2024, 3, 1)))
    assert only_first == [("c1", "u1", "Eng", 5.0, 1.0, 15), ("c1", "u4", "Eng", 2.0, 1.0, 15)]
    assert jobs.viewing_profile_job(spark, d, dt.date(2024, 3, 2), dt.date(2024, 3, 1)).count() == 0


def test_missing_and_empty_root(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="overall_events folder not present"):
        jobs.viewing_profile_job(spark, str(tmp_path / "nowhere"))
    d = write_tables(spark, tmp_path, PIPELINE)
    spark.createDataFrame([], "folder string, file_name string, delivered_at timestamp, sender string, header string") \
        .write.mode("overwrite").parquet(os.path.join(d, "event_files.parquet"))
    with pytest.raises(FileNotFoundError, match="overall_events folder is empty"):
        jobs.viewing_profile_job(spark, d)


def test_profile_law_streams_equal_kept_events(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    prof = jobs.viewing_profile_job(spark, d)
    clean = jobs.drop_incomplete_events_job(spark, d)
    assert prof.agg(F.sum("streams")).first()[0] == clean.count()
    by_type = jobs.viewing_profile_job(spark, d, content_type="movie").alias("m")
    joined = by_type.join(prof.alias("a"), ["content_id", "user_id"])
    assert joined.where(~F.col("m.selectedAudioLanguage").eqNullSafe(F.col("a.selectedAudioLanguage"))).count() == 0


def test_results_ignore_partitioning(spark, data_dir):
    d = f"{data_dir}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        first = sorted(map(tuple, jobs.enriched_events_job(spark, d).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        second = sorted(map(tuple, jobs.enriched_events_job(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert first == second
