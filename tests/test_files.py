"""Reading event roots of real TSV files, and parsing raw event lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from watchlog.plans.root_jobs import read_enriched_events_data, read_events_data
from watchlog.schema import EVENT_FIELDS, EXPECTED_HEADER

START, END = dt.date(2024, 3, 1), dt.date(2024, 3, 3)


def line(user, title, ctype, value, ts, bag, **extra):
    fields = {f: "" for f in EVENT_FIELDS}
    fields.update(userid=user, content_id=title, content_type=ctype, value=value, ts=ts, additionalproperties=bag, **extra)
    return "\t".join(fields[f] for f in EVENT_FIELDS)


def write(root, folder, name, lines, header=EXPECTED_HEADER, ending="\n"):
    d = os.path.join(root, "events", "overall_events", folder)
    os.makedirs(d, exist_ok=True)
    with open(os.path.join(d, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(ending.join([header] + lines) + ending)


def make_project(tmp_path):
    root = str(tmp_path / "project")
    # Made-up events for the tests.
    write(root, "temp_20240301_00001", "events_a.csv", [
        line("user1", "c001", "movie", "120.5", "2024-03-01T10:00:00", "{'selectedAudioLanguage': 'English', 'otherProp': 'val'}"),
        line("user1", "c001", "movie", "150.0", "2024-03-01T11:00:00", "{'selectedAudioLanguage': 'Hindi', 'otherProp': 'val'}"),
        line("user2", "c002", "vod", "100.0", "2024-03-01T12:00:00", '"{""selectedAudioLanguage"": ""English""}"',
             originname='"Top\tPicks"'),
    ])
    write(root, "temp_20240301_00001", "events_redelivered.csv", [
        line("user3", "c003", "movie", "1", "2024-03-01T10:00:00", "{}"),
    ])
    write(root, "temp_20240301_00001", "events_odd name%+1.csv", [
        line("user8", "c008", "tvepisode", "2", "2024-03-01T10:00:00", "{}"),
    ])
    write(root, "temp_20240302_00001", "events_redelivered.csv", [
        line("user3", "c003", "movie", "2", "2024-03-01T10:00:00", "{}"),
    ])
    write(root, "temp_20240302_00001", "events_swapped.csv", [
        line("user4", "c004", "movie", "2024-03-01T10:00:00", "9", "{}"),
    ], header=EXPECTED_HEADER.replace("value\tts", "ts\tvalue"))
    write(root, "temp_20240302_00001", "old_events_b.csv", [line("user5", "c005", "movie", "1", "2024-03-01T10:00:00", "{}")])
    write(root, "temp_20240302_00002", "events_c.csv", [line("user6", "c006", "movie", "1", "2024-03-01T10:00:00", "{}")])
    write(root, "temp_20240303_00001", "events_d.csv", [], header=EXPECTED_HEADER)
    write(root, "temp_20240310_00001", "events_e.csv", [line("user7", "c007", "movie", "1", "2024-03-01T10:00:00", "{}")])
    return root


def test_jobs_from_root(spark, tmp_path):
    root = make_project(tmp_path)
    prof = sorted(tuple(r) for r in read_events_data(spark, root, start=START, end=END, content_type="all").result.collect())
    assert prof == [
        ("c001", "user1", "Hindi", 270.5, 2.0, 15),
        ("c002", "user2", "English", 100.0, 1.0, 17),
        ("c003", "user3", "", 2.0, 1.0, 15),
        ("c008", "user8", "", 2.0, 1.0, 15),
    ]
    enriched = read_enriched_events_data(spark, root, start=START, end=END, content_type="movie").result
    langs = sorted((r["user_id"], r["line_no"], r["selectedAudioLanguage"]) for r in enriched.collect())
    assert langs == [("user1", 1, "Hindi"), ("user1", 2, "Hindi"), ("user2", 3, "English"), ("user3", 1, ""), ("user8", 1, "")]


def test_root_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="overall_events folder not present"):
        read_events_data(spark, str(tmp_path / "none"), start=START, end=END)
    os.makedirs(tmp_path / "empty" / "events" / "overall_events")
    with pytest.raises(FileNotFoundError, match="overall_events folder is empty"):
        read_events_data(spark, str(tmp_path / "empty"), start=START, end=END)
    with pytest.raises(ValueError, match="Invalid content type."):
        read_events_data(spark, str(tmp_path / "none"), start=START, end=END, content_type="live")


def test_empty_range_gives_empty_profile(spark, tmp_path):
    root = make_project(tmp_path)
    got = read_events_data(spark, root, start=END, end=START).result
    assert got.count() == 0
    assert got.columns == ["content_id", "user_id", "selectedAudioLanguage", "mou", "streams", "hour_segment"]


def split_line(text):
    """A direct reading of the line rules: tabs split, quoted fields hold tabs and doubled quotes."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf = i + 1, []
            while j < n:
                if text[j] == '"' and j + 1 < n and text[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif text[j] == '"':
                    break
                else:
                    buf.append(text[j])
                    j += 1
            if j < n and (j + 1 == n or text[j + 1] == "\t"):
                fields.append("".join(buf))
                i = j + 1
            else:
                k = text.find("\t", i)
                k = n if k < 0 else k
                fields.append(text[i:k])
                i = k
        else:
            k = text.find("\t", i)
            k = n if k < 0 else k
            fields.append(text[i:k])
            i = k
        if i >= n:
            break
        i += 1
        if i == n:
            fields.append("")
            break
    return [f if f != "" else None for f in fields[:17]] + [None] * (17 - min(17, len(fields)))


def brute_force_lines(rows):
    by_file = {}
    for folder, name, no, text in rows:
        by_file.setdefault((folder, name), {})[no] = text
    out = []
    for (folder, name), lines in by_file.items():
        head = lines.get(1)
        if head is None:
            continue
        head = head[1:] if head.startswith("\ufeff") else head
        head = head[:-1] if head.endswith("\r") else head
        if head != EXPECTED_HEADER:
            continue
        for no, text in lines.items():
            if no == 1:
                continue
            text = text[:-1] if text.endswith("\r") else text
            if text == "":
                continue
            out.append((folder, name, no, *split_line(text)))
    return sorted(out, key=repr)


def test_union_keeps_both_sources_whole(spark, data_dir):
    from watchlog.plans import table_jobs

    d = f"{data_dir}/sf0.01"
    union = table_jobs.union_event_batches_job(spark, d)
    events = spark.read.parquet(f"{d}/playback_events.parquet").count()
    lines = table_jobs.scan_tsv_job(spark, d).count()
    counts = {r["origin"]: r["count"] for r in union.groupBy("origin").count().collect()}
    assert counts == {"events": events, "lines": lines}
    assert union.select("folder", "file_name", "line_no").distinct().count() == events + lines


def test_validated_events_split_the_read_set(spark, data_dir, tmp_path):
    from watchlog.plans import table_jobs

    d = f"{data_dir}/odd"
    clean_path, quarantine_path = table_jobs.write_validated_events(spark, d, str(tmp_path / "out"))
    clean = spark.read.parquet(clean_path).select("folder", "file_name", "line_no")
    quarantined = spark.read.parquet(quarantine_path).select("folder", "file_name", "line_no")
    read_set = table_jobs.load_read_set(spark, d, table_jobs.DEFAULT_START, table_jobs.DEFAULT_END)
    assert clean.count() + quarantined.count() == read_set.count()
    assert clean.join(quarantined, ["folder", "file_name", "line_no"]).count() == 0
