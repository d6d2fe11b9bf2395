"""Plan shape and skew: what the physical plans promise at scale."""

from __future__ import annotations

from pyspark.sql import functions as F

from watchlog.functions.properties import extract_audio_language
from watchlog.operators import language
from watchlog.operators.clean import clean_events
from watchlog.plans import table_jobs as jobs
from watchlog.plans.profile import viewing_profile
from watchlog.schema import EVENT_FIELDS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_is_one_partially_aggregated_shuffle_without_window(spark, data_dir):
    plan = plan_of(jobs.viewing_profile_job(spark, f"{data_dir}/sf0.01"))
    assert "partial_min_by" in plan and "partial_mode" in plan
    assert "hashpartitioning(content_id" in plan
    assert "SortMergeJoin" not in plan
    assert "windowspecdefinition(content_id" not in plan and "windowspecdefinition(user_id" not in plan


def test_pair_language_is_aggregated_before_the_join(spark, data_dir):
    plan = plan_of(jobs.enriched_events_job(spark, f"{data_dir}/sf0.01"))
    assert "partial_min_by" in plan
    assert "windowspecdefinition(user_id" not in plan and "windowspecdefinition(userid" not in plan


def test_no_python_without_fallback(spark, data_dir):
    events = spark.read.parquet(f"{data_dir}/sf0.01/playback_events.parquet")
    assert "ArrowEvalPython" not in plan_of(events.select(extract_audio_language("additionalproperties", fallback=False)))
    assert "ArrowEvalPython" in plan_of(events.select(extract_audio_language("additionalproperties")))


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    try:
        spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
        plan = plan_of(jobs.viewing_profile_job(spark, f"{data_dir}/sf0.01"))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)
    pushed = plan.split("PushedFilters: [")[1].split("], ReadSchema")[0]
    assert "In(folder, [temp_20240301_00001" in pushed
    assert "IsNotNull(userid)" in pushed and "IsNotNull(content_type)" in pushed
    assert "trackingid" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_hot_pair_gives_exact_results(spark):
    """A pair holding a third of all rows, under a low skew threshold, gives the same rows as a direct count."""
    rows = []
    for i in range(3000):
        hot = i % 3 == 0
        user, title = ("hot", "c0") if hot else (f"u{i % 97}", f"c{i % 13}")
        fields = {f: None for f in EVENT_FIELDS}
        fields.update(userid=user, content_id=title, content_type="movie", value=str((i * 7) % 50 / 2),
                      ts=f"2024-03-01T{i % 24:02d}:00:00", additionalproperties="{'selectedAudioLanguage': 'L%d'}" % (i % 5))
        rows.append(("temp_20240301_00001", f"events_{i % 4}.csv", i, *[fields[f] for f in EVENT_FIELDS]))
    schema = "folder string, file_name string, line_no long, " + ", ".join(f"{f} string" for f in EVENT_FIELDS)
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
                                             "spark.sql.adaptive.advisoryPartitionSizeInBytes",
                                             "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        clean = clean_events(spark.createDataFrame(rows, schema).repartition(6))
        assigned = language.assign_peak_language(clean).collect()
        prof = {(r["content_id"], r["user_id"]): r for r in viewing_profile(clean).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    by_pair = {}
    for r in clean.collect():
        by_pair.setdefault((r["user_id"], r["content_id"]), []).append(r)
    expected_lang = {}
    for key, evs in by_pair.items():
        best = min((e for e in evs if e["mou"] is not None), key=lambda e: (-e["mou"], e["folder"], e["file_name"], e["line_no"]))
        expected_lang[key] = best["selectedAudioLanguage"]
    assert len(assigned) == clean.count()
    assert all(r["selectedAudioLanguage"] == expected_lang[(r["user_id"], r["content_id"])] for r in assigned)
    hot = prof[("c0", "hot")]
    hot_events = by_pair[("hot", "c0")]
    assert hot["streams"] == len(hot_events) == 1000
    assert hot["mou"] == sum(e["mou"] for e in hot_events)
    assert hot["selectedAudioLanguage"] == expected_lang[("hot", "c0")]
    assert clean.agg(F.count(F.lit(1))).first()[0] == sum(r["streams"] for r in prof.values())
