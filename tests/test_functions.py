from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from watchlog.functions import (
    extract_audio_language,
    literal_property_value,
    local_hour_of,
    parse_event_time,
    parse_usage,
    python_literal_property,
)


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_usage_accepts_only_plain_numbers(spark):
    values = ["12", "45.50", "1.2e2", "-1.5", "+3", ".5", "7.", None, "abc", "n/a", "-", " 12", "12 ",
              "1,000", "12d", "1f", "NaN", "nan", "Infinity", "inf", "0x1p3", "12\n"]
    expected = [12.0, 45.5, 120.0, -1.5, 3.0, 0.5, 7.0] + [None] * 15
    assert one_column(spark, values, parse_usage) == expected


def test_parse_event_time_rules(spark):
    values = [
        "2024-03-05T10:00:00",
        "2024-03-05 10:00:00",
        "2024-03-05T10:00:00Z",
        "2024-03-05T10:00:00+05:30",
        "2024-03-05T01:00:00-02:00",
        "2024-03-05T10:00:00.1234567",
        "2024-03-05T10:00:00.5+05:30",
        "2024-03-05",
        "05/03/2024 10:22:31",
        "2024-13-01T00:00:00",
        "2024-02-30T00:00:00",
        "2024-03-05T24:00:00",
        "1709876543",
        " 2024-03-05T10:00:00",
        "bad",
        None,
    ]
    expected = [
        dt.datetime(2024, 3, 5, 10),
        dt.datetime(2024, 3, 5, 10),
        dt.datetime(2024, 3, 5, 10),
        dt.datetime(2024, 3, 5, 4, 30),
        dt.datetime(2024, 3, 5, 3),
        dt.datetime(2024, 3, 5, 10, 0, 0, 123456),
        dt.datetime(2024, 3, 5, 4, 30, 0, 500000),
    ] + [None] * 9
    assert one_column(spark, values, parse_event_time) == expected


def test_parse_event_time_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = one_column(spark, ["2024-03-10T10:30:00+05:30"], parse_event_time)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2024, 3, 10, 5, 0)]


def test_local_hour(spark):
    values = ["2024-01-01T18:30:00", "2024-01-01T10:00:00+05:30", "2023-01-01T10:00:00", "bad"]
    assert one_column(spark, values, local_hour_of) == [0, 10, 15, None]


# Property bags written the way clients write them; all made up for the tests.
BAGS = [
    ('{"selectedAudioLanguage": "English", "other": "data"}', "English"),
    ('{"otherProperty": "value"}', ""),
    ('{"selectedAudioLanguage": "", "other": "data"}', ""),
    ("", ""),
    ("{'selectedAudioLanguage': 'English', invalid}", ""),
    (None, ""),
    ("123", ""),
    ("{'selectedAudioLanguage': 'Hindi', 'hd': True}", "Hindi"),
    ('{"selectedAudioLanguage": "Hindi", "hd": true}', ""),
    ("{'selectedAudioLanguage': None}", None),
    ("{'selectedAudioLanguage': 5}", ""),
    ("{'selectedAudioLanguage': ['Hindi']}", ""),
    ("{'selectedAudioLanguage': 'Hindi', 'selectedAudioLanguage': 'English'}", "English"),
    ("{'SelectedAudioLanguage': 'English'}", ""),
    ("{'player': {'selectedAudioLanguage': 'x'}}", ""),
    ("{'player': {'v': 1}, 'selectedAudioLanguage': ' English'}", " English"),
    ("{'selectedAudioLanguage': 'English', 'tracks': ('stereo', '5.1'),}", "English"),
    ("{'selectedAudioLanguage': 'हिन्दी'}", "हिन्दी"),
    ("{'selectedAudioLanguage': 'English'", ""),
    ("selectedAudioLanguage=English", ""),
    ("['selectedAudioLanguage']", ""),
    ("{}", ""),
    # Shapes outside the JVM grammar, decided by Python's literal reader.
    ("{'selectedAudioLanguage': 'Eng\\'lish'}", "Eng'lish"),
    ("{'selectedAudioLanguage': u'Hindi'}", "Hindi"),
    ("  {'selectedAudioLanguage': 'Tamil'}", "Tamil"),
    ("{'a': {'b': {'c': 1}}, 'selectedAudioLanguage': 'Deep'}", "Deep"),
    ("{'selectedAudioLanguage': 'A' 'B'}", "AB"),
    ("{'selectedAudioLanguage': b'x'}", ""),
    ("{'x': 'a\\tb', 'selectedAudioLanguage': None}", None),
    ("({'selectedAudioLanguage': 'Paren'})", "Paren"),
    ("{'selectedAudioLanguage': 'x', [1]: 2}", ""),
]


def test_extract_audio_language_cases(spark):
    got = one_column(spark, [b for b, _ in BAGS], extract_audio_language)
    assert got == [e for _, e in BAGS]
    assert [literal_property_value(b) for b, _ in BAGS] == [e for _, e in BAGS]


def test_other_key_and_law_with_language_key(spark):
    bags = [b for b, _ in BAGS] + ["{'subtitleLanguage': 'English', 'selectedAudioLanguage': 'Hindi'}"]
    sub = one_column(spark, bags, lambda c: python_literal_property(c, "subtitleLanguage"))
    assert sub == [literal_property_value(b, "subtitleLanguage") for b in bags]
    lang = one_column(spark, bags, lambda c: python_literal_property(c, "selectedAudioLanguage"))
    assert lang == one_column(spark, bags, extract_audio_language)


def test_bag_grammar_matches_literal_reader_on_delivered_bags(spark, data_dir):
    """Every distinct delivered bag, read on the JVM alone, equals Python's literal reader."""
    events = spark.read.parquet(f"{data_dir}/sf0.01/playback_events.parquet").select("additionalproperties").distinct()
    got = events.select("additionalproperties", extract_audio_language("additionalproperties", fallback=False).alias("v"))
    for bag, value in got.collect():
        assert value == literal_property_value(bag), bag


def _bag_strategy():
    from hypothesis import strategies as st

    text = st.text(alphabet=st.sampled_from(list("abcXYZ _-.:'\"\\é हि{}[](),")), max_size=8)
    scalar = st.one_of(text, st.integers(-1000, 1000), st.floats(allow_nan=False, allow_infinity=False, width=32),
                       st.booleans(), st.none())
    value = st.one_of(scalar, st.lists(scalar, max_size=3), st.tuples(scalar, scalar),
                      st.dictionaries(text, scalar, max_size=2))
    keys = st.one_of(st.just("selectedAudioLanguage"), st.just("SelectedAudioLanguage"), text)
    pairs = st.lists(st.tuples(keys, value), max_size=5)

    def render(items, quote_style, trailing, json_words, cut):
        parts = []
        for k, v in items:
            rk = repr(k) if quote_style == 0 else '"' + k.replace("\\", "\\\\").replace('"', '\\"') + '"'
            rv = repr(v)
            if json_words:
                rv = rv.replace("True", "true").replace("None", "null")
            parts.append(f"{rk}: {rv}")
        body = "{" + ", ".join(parts) + ("," if trailing and parts else "") + "}"
        return body[: len(body) - cut] if cut else body

    return st.builds(render, pairs, st.integers(0, 1), st.booleans(), st.booleans(), st.integers(0, 3))


def test_bag_reader_equals_literal_reader_on_generated_bags(spark):
    """Generated bags (random keys, values, quoting, JSON words, truncation) read the same on the JVM and in Python."""
    from hypothesis import HealthCheck, given, settings

    samples = []

    @settings(max_examples=400, suppress_health_check=list(HealthCheck), deadline=None)
    @given(_bag_strategy())
    def collect(bag):
        samples.append(bag)

    collect()
    got = one_column(spark, samples, extract_audio_language)
    assert got == [literal_property_value(b) for b in samples]


def test_large_bags_keep_their_value(spark):
    # Bags made up for the test, with 20,000 other keys.
    many = ", ".join(f"'k{i}': {i}" for i in range(20_000))
    key = "'selectedAudioLanguage': "
    bags = [f"{{{key}'first', {many}}}", f"{{{many}, {key}'last'}}", f"{{{key}'a', {many}, {key}'b', {many}}}", f"{{{many}}}"]
    frame = spark.createDataFrame(list(enumerate(bags)), "i int, bag string")
    found = frame.select("i", extract_audio_language("bag", fallback=False).alias("language")).orderBy("i").collect()
    assert [r.language for r in found] == ["first", "last", "b", ""]
