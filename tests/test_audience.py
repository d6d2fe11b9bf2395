"""Jobs on viewers and redeliveries against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from watchlog.plans import audience, audience_jobs, recommendations, redeliveries, table_jobs
from watchlog.schema import EVENT_FIELDS
from watchlog.sources.tables import load_table

from .conftest import rows_of

LOCAL = dt.timedelta(minutes=330)
MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def plays(spark, tables):
    return audience_jobs.timed_events(spark, tables).collect()


def test_sessions(spark, tables, plays):
    users = defaultdict(list)
    for p in plays:
        users[p.user_id].append(p)
    want = Counter()
    for user, own in users.items():
        own.sort(key=lambda p: p.event_time)
        sessions = [[own[0]]]
        for before, p in pairwise(own):
            if p.event_time - before.event_time > 30 * MINUTE:
                sessions.append([])
            sessions[-1].append(p)
        for s in sessions:
            titles = {p.content_id for p in s} - {None}
            want[user, s[0].event_time + LOCAL, s[-1].event_time + LOCAL, len(s), len(titles), round(sum(p.mou or 0 for p in s), 9)] += 1
    assert rows_of(audience_jobs.viewing_sessions_job(spark, tables)) == want


def test_session_gaps_are_exact(spark):
    # Made-up plays: 30 minutes apart, a microsecond more, before 1970, and repeated.
    start = dt.datetime(1969, 12, 31, 23, 50)
    times = [start, start, start + 30 * MINUTE, start + 60 * MINUTE + dt.timedelta(microseconds=1), start + 85 * MINUTE]
    frame = spark.createDataFrame([("u", None, None, t) for t in times], "user_id string, content_id string, mou double, event_time timestamp_ntz")
    found = sorted(tuple(r)[1:] for r in audience.viewing_sessions(frame).collect())
    assert found == [(times[0] + LOCAL, times[2] + LOCAL, 3, 0, 0.0), (times[3] + LOCAL, times[4] + LOCAL, 2, 0, 0.0)]


def test_also_watched(spark, tables, monkeypatch):
    monkeypatch.setattr(audience, "TITLES_AT_ONCE", 5)
    viewers = defaultdict(set)
    for r in audience_jobs.profile_of_titles(spark, tables).collect():
        viewers[r.content_id].add(r.user_id)
    related = defaultdict(list)
    for a, b in combinations(viewers, 2):
        if common := len(viewers[a] & viewers[b]):
            similarity = common / len(viewers[a] | viewers[b])
            related[a].append((-similarity, b.encode(), common))
            related[b].append((-similarity, a.encode(), common))
    want = Counter((a, i + 1, b.decode(), n, round(-s, 9)) for a, own in related.items() for i, (s, b, n) in enumerate(sorted(own)[:10]))
    assert rows_of(audience_jobs.also_watched_titles_job(spark, tables)) == want


def test_a_user_with_very_many_titles_lists_no_pairs(spark):
    # Made-up viewers: one who watched 3,000 titles, and pairs of titles watched by another one each.
    avid = spark.range(3000).selectExpr("'avid' AS user_id", "format_string('c%04d', id) AS content_id")
    others = spark.range(3000).selectExpr("format_string('u%d', id DIV 2) AS user_id", "format_string('c%04d', id) AS content_id")
    viewers = avid.union(others.where("content_id < 'c2000'"))
    assert audience.title_overlaps(viewers, 10).count() < 3000 * 12
    found = audience.also_watched_titles(viewers).where("content_id IN ('c0100', 'c2500')").orderBy("content_id", "rank").collect()
    alone = [f"c{i}" for i in range(2000, 2010)]
    assert [r.related_content_id for r in found] == ["c0101", *alone[:9], *alone]
    assert [(r.common_viewers, r.similarity) for r in found[:2]] == [(2, 1.0), (1, 0.5)]


def test_retention_and_active_viewers(spark, tables, plays):
    days = defaultdict(set)
    for p in plays:
        days[p.user_id].add((p.event_time + LOCAL).date())
    weeks = {u: {d - dt.timedelta(days=d.weekday()) for d in own} for u, own in days.items()}
    sizes = Counter(min(own) for own in weeks.values())
    viewers = Counter((min(own), w) for own in weeks.values() for w in own)
    want = Counter((c, w, sizes[c], n, round(n / sizes[c], 9)) for (c, w), n in viewers.items())
    assert rows_of(audience_jobs.viewer_retention_job(spark, tables)) == want
    want = Counter()
    for i in range(28):
        day = dt.date(2024, 3, 1) + dt.timedelta(days=i)
        daily, weekly, monthly = (sum(any(day - dt.timedelta(days=n) < d <= day for d in own) for own in days.values()) for n in (1, 7, 28))
        want[day, daily, weekly, monthly, round(daily / monthly, 9) if monthly else None] += 1
    assert rows_of(audience_jobs.rolling_active_viewers_job(spark, tables)) == want


def test_concurrent_plays(spark, tables, plays):
    spans = [(p.event_time + LOCAL, p.event_time + LOCAL + dt.timedelta(microseconds=round(p.mou * 60_000_000))) for p in plays if p.mou and 0 < p.mou <= 1440]
    hours = defaultdict(list)
    for begin, end in spans:
        hour = begin.replace(minute=0, second=0, microsecond=0)
        while hour < end:
            hours[hour].append((max(begin, hour), min(end, hour + 60 * MINUTE)))
            hour += 60 * MINUTE
    want = {}
    for hour, own in hours.items():
        running, best = 0, (0, None)
        for at, change in sorted([(b, 1) for b, _ in own] + [(e, -1) for _, e in own]):
            running += change
            best = max(best, (running, at), key=lambda x: x[0])
        want[hour] = (*best, sum((e - b) / MINUTE for b, e in own))
    found = {r.hour_start: tuple(r)[1:] for r in audience_jobs.concurrent_plays_job(spark, tables).collect()}
    assert found.keys() == want.keys()
    for hour, (peak, at, minutes) in want.items():
        assert found[hour][:2] == (peak, at) and abs(found[hour][2] - minutes) < 1e-6


def test_language_switchers(spark, tables):
    users = defaultdict(list)
    for r in audience_jobs.profile_of_titles(spark, tables).collect():
        if language := (r.selectedAudioLanguage or "").strip(" ").lower():
            users[r.user_id].append(language)
    want = Counter((u, tuple(sorted(set(own), key=str.encode)), len(own)) for u, own in users.items() if len(set(own)) > 1)
    assert rows_of(audience_jobs.language_switch_users_job(spark, tables)) == want


def test_redelivered_lines(spark, tables):
    copies = defaultdict(Counter)
    for r in load_table(spark, tables, "playback_events").collect():
        copies[r.folder, r.file_name][tuple(r[f] for f in EVENT_FIELDS)] += 1
    listed = table_jobs.event_file_selection_job(spark, tables).collect()
    kept = {r.file_name: r.folder for r in listed if r.read}
    want = {}
    for r in listed:
        if r.reason == "superseded":
            old, new = copies[r.folder, r.file_name], copies[kept[r.file_name], r.file_name]
            want[r.folder, r.file_name] = (kept[r.file_name], sum((old & new).values()), sum((old - new).values()), sum((new - old).values()))
    found = audience_jobs.redelivery_changes_job(spark, tables).collect()
    assert {(r.folder, r.file_name): tuple(r)[2:6] for r in found} == want and len(found) == len(want)


def test_repeated_lines_are_matched_one_to_one(spark):
    # Made-up deliveries: a line held three times before and twice after, one with a corrected value, nulls in different fields.
    old = [("u", "1", None)] * 3 + [("v", "2", None), (None, "x", "9"), ("x", None, "9")]
    new = [("u", "1", None)] * 2 + [("v", "2.5", None), ("x", None, "9")]
    row = lambda folder, i, r: (folder, "events_a.csv", i, r[0], r[1], r[2], *[None] * 14)
    events = [row("temp_20240301_00001", i, r) for i, r in enumerate(old)] + [row("temp_20240302_00001", i, r) for i, r in enumerate(new)]
    fields = ["userid", "value", "device", *[f for f in EVENT_FIELDS if f not in ("userid", "value", "device")]]
    frame = spark.createDataFrame(events, "folder string, file_name string, line_no long, " + ", ".join(f"{f} string" for f in fields))
    names = [("temp_20240301_00001", "events_a.csv"), ("temp_20240302_00001", "events_a.csv"), ("temp_20240301_00001", "events_b.csv"), ("temp_20240302_00001", "events_b.csv")]
    found = redeliveries.redelivery_changes(frame, spark.createDataFrame(names, "folder string, file_name string"), dt.date(2024, 3, 1), dt.date(2024, 3, 3))
    got = {r.file_name: tuple(r)[2:] for r in found.collect()}
    assert got == {"events_a.csv": ("temp_20240302_00001", 3, 3, 1, 5.0, 4.5), "events_b.csv": ("temp_20240302_00001", 0, 0, 0, 0.0, 0.0)}


def test_language_changes_equal_those_between_profiles(spark, tables):
    start, days = dt.date(2024, 3, 1), [dt.date(2024, 3, d) for d in range(14, 20)]
    profiles = [{(r.content_id, r.user_id): r.selectedAudioLanguage for r in table_jobs.viewing_profile_job(spark, tables, start, d).collect()} for d in days]
    want = Counter()
    for day, (old, new) in zip(days[1:], pairwise(profiles), strict=True):
        want += Counter((day, *pair, old[pair], new[pair]) for pair in old.keys() & new.keys() if old[pair] != new[pair])
    found = audience_jobs.pair_language_changes_job(spark, tables).where(F.col("folder_date").isin(days[1:]))
    assert rows_of(found) == want


def test_recommended_titles(spark, data_dir, monkeypatch):
    monkeypatch.setattr(audience, "TITLES_AT_ONCE", 12)
    monkeypatch.setattr(recommendations, "NEIGHBOURS", 5)
    viewers = audience_jobs._viewers(spark, f"{data_dir}/sf0.01", dt.date(2024, 3, 1), dt.date(2024, 3, 21))
    own, titles = defaultdict(set), defaultdict(set)
    for r in viewers.collect():
        own[r.user_id].add(r.content_id)
        titles[r.content_id].add(r.user_id)
    lifts = defaultdict(list)
    for a, b in combinations(titles, 2):
        common, expected = len(titles[a] & titles[b]), len(titles[a]) * len(titles[b]) / len(own)
        if common and (lift := math.log((common + 10) / (expected + 10))) > 0:
            lifts[a].append((-lift, b))
            lifts[b].append((-lift, a))
    best = {a: sorted(found)[:5] for a, found in lifts.items()}
    want = {}
    for user, seen in own.items():
        said = Counter({t: 0 for t in titles})
        for a in seen:
            for lift, b in best.get(a, []):
                said[b] -= lift
        scores = [math.log(len(titles[t])) + said[t] / math.sqrt(len(seen)) for t in titles if t not in seen]
        want[user] = [round(s, 9) for s in sorted(scores, reverse=True)[:10]]
    found = defaultdict(list)
    for r in recommendations.recommend_titles(viewers, recommendations.title_affinities(viewers)).orderBy("user_id", "rank").collect():
        assert r.content_id not in own[r.user_id] and r["rank"] == len(found[r.user_id]) + 1
        found[r.user_id].append(round(r.score, 9))
    assert found == want


def test_new_pairs_of_an_avid_viewer_are_judged(spark, monkeypatch):
    monkeypatch.setattr(audience, "TITLES_AT_ONCE", 2)
    # Made-up viewers: u1 takes up c4 later, u9 and c9 are not known, and u2 has seen c1 before.
    frame = lambda *rows: spark.createDataFrame([r.split() for r in rows], "user_id string, content_id string")
    viewers = frame("u1 c1", "u1 c2", "u1 c3", "u2 c1", "u2 c4", "u3 c4")
    recommended = recommendations.recommend_titles(viewers, recommendations.title_affinities(viewers))
    later = frame("u1 c4", "u9 c1", "u3 c9", "u2 c1", "u3 c2")
    assert tuple(recommendations.new_pairs_found(recommended, viewers, later).first()) == (2, 2)
