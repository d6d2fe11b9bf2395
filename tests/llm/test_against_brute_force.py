"""Each operator against a plain version of it, over small tables and rows made up to be odd."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from watchlog.llm.decontamination import find_benchmark_passages
from watchlog.llm.licenses import find_licenses
from watchlog.llm.mixing import highest_quotients, mix_sources, source_targets
from watchlog.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from watchlog.llm.quality_rules import count_rules
from watchlog.llm.warc import read_warc, write_warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi omega"
# Made up for the test: null, empty, blank, short, repeated and very long texts, and a column that clashes.
ODD = [
    (1, BASE, "a", 1), (2, BASE.upper(), "a", 2), (3, BASE + " extra", None, 3), (3, BASE + " extra", None, 3), (4, None, "a", 4),
    (5, "", "b", None), (6, " \t\n ", "b", 6), (7, "one two", "", 7), (8, "ONE  two", "", 8), (None, "one", "c", 9), (9, "x y " * 30_000, "c", 0),
    (10, "w" * 40_000, "c", 0), (11, "of the of the of the\nof\n\nof\n \n", "é", 0), (12, BASE.replace("mu", "MU changed"), "é", 0),
]
SCHEMA = "doc_id long, text string, source string, size int"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module", params=["sf0.01", "odd rows"])
def documents(request, spark, odd, data_dir):
    return odd if request.param == "odd rows" else spark.read.parquet(os.path.join(data_dir, request.param, "documents.parquet"))


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def shingles(text, size):
    words = WORD.findall(lower(text))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def components(rows, size, threshold):
    """Smallest id reachable from each row, by comparing all pairs of distinct sets."""
    sets = defaultdict(list)
    for row in rows:
        sets[frozenset(shingles(row.text, size))].append(row.doc_id)
    sets.pop(frozenset(), None)
    parent = {s: s for s in sets}

    def root(s):
        while parent[s] != s:
            s = parent[s]
        return s

    for a, b in combinations(sets, 2):
        if min(len(a), len(b)) >= threshold * max(len(a), len(b)) and 100 * len(a & b) >= round(100 * threshold) * len(a | b):
            parent[root(a)] = root(b)
    smallest = defaultdict(list)
    for s, ids in sets.items():
        smallest[root(s)] += [i for i in ids if i is not None]
    return lambda text, doc_id: min(smallest[root(frozenset(shingles(text, size)))], default=None) if shingles(text, size) else doc_id


def test_near_duplicates(documents):
    rows = documents.collect()
    expected = components(rows, 3, 0.85)
    want = Counter((r.doc_id, len(shingles(r.text, 3)), expected(r.text, r.doc_id), r.doc_id == expected(r.text, r.doc_id)) for r in rows)
    found = near_duplicate_components(documents, 3, 0.85)
    assert Counter(tuple(r)[:4] for r in found.collect()) == want


def test_one_of_each_group_stays(odd):
    stays = drop_near_duplicates(odd, 3, 0.8)
    assert stays.columns == odd.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in stays.collect() if r.doc_id) == [(False, i) for i in (1, 4, 5, 6, 7, 9, 10, 11)]


def test_passages(spark, documents, data_dir):
    benchmark = spark.read.parquet(os.path.join(data_dir, "sf0.01", "benchmark.parquet")).select("item_id", "text")
    extra = [(900, "beta GAMMA,delta"), (901, None), (902, "  "), (903, " ".join(BASE.split()[3:15]))]
    benchmark = benchmark.union(spark.createDataFrame(extra, "item_id long, text string"))
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item in benchmark.collect():
        own = words.findall(lower(item.text))
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i : i + 10])].add(str(item.item_id))
    sizes = {len(w) for w in windows}
    want = []
    for row in documents.collect():
        own, hit, items = words.findall(lower(row.text)), set(), set()
        for n in sizes:
            for i in range(len(own) - n + 1):
                if (w := tuple(own[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    items |= windows[w]
        want.append((row.doc_id, len(hit), tuple(sorted(items))))
    found = find_benchmark_passages(documents, benchmark).collect()
    assert Counter((r.doc_id, r.n_hit, tuple(r["items"])) for r in found) == Counter(want)
    assert all((r.longest_match > 0) == (r.n_hit > 0) for r in found)


def test_longest_match_joins_neighbouring_windows(odd, spark):
    item = spark.createDataFrame([("i", BASE)], "item_id string, text string")
    found = {r.doc_id: (r.longest_match, r.longest_match_at) for r in find_benchmark_passages(odd, item).collect()}
    assert found[3] == (24, 0) and found[12] == (12, 0) and found[4] == (0, None)
    assert find_benchmark_passages(odd, item.limit(0)).where("n_hit > 0").count() == 0


def test_rule_counts(documents):
    want = []
    for row in documents.collect():
        text = row.text or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        want.append((row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)))
    found = count_rules(documents).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert Counter(map(tuple, found.collect())) == Counter(want)


def test_mix_meets_its_targets(documents):
    weigh = lambda sources: [(5, 2, 1)[i % 3] for i in range(len(sources))]
    rows = mix_sources(documents, weigh).collect()
    taken, texts = Counter(), {(r.doc_id, r.text): len(WORD.findall(r.text or "")) for r in documents.collect()}
    for r in rows:
        assert r.size == texts[r.doc_id, r.text] and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    for source, target, size in {(r.source, r.target, r.source_size) for r in rows}:
        assert abs(taken[source] - target) <= max(64, 0.03 * target) and target <= 2 * size
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(documents, weigh).collect()))


def test_seats_go_to_the_highest_quotient():
    for weights, seats in (([53, 24, 23], 7), ([5, 2, 1, 0], 40), ([1, 1, 1], 2), ([0, 0], 3), ([1e6, 1], 9)):
        given = [0] * len(weights)
        for _ in range(seats if max(weights) else 0):
            given[max(range(len(weights)), key=lambda i: (weights[i] / (2 * given[i] + 1), -i))] += 1
        assert highest_quotients(weights, seats) == given
    assert source_targets({"a": 10, "b": 100}, {"a": 5, "b": 1}, 100) == {"a": 20, "b": 80}


def test_archives_read_back_by_ranges(spark, tmp_path):
    # Made up for the test: equal, empty and null payloads, one with gzip magic inside, one longer than a range.
    noise = "".join(chr(33 + (i * i * 7 + i // 3) % 90) for i in range(60_000))
    pages = [(4, "u", "same"), (2, "u\nv", "same"), (3, None, "é\r\n\r\n"), (5, "u", None), (6, "u", ""), (7, "u", noise), (8, "u", "\x1f\x8b\x08 WARC/1.1"), (None, "u", "same")]
    for least in (0, 3):
        path = str(tmp_path / f"archives{least}")
        write_warc(spark.createDataFrame(pages, "id long, url string, html string"), path, "id", "html", "url", least)
        want = []
        for page, _, html in pages:
            data = (html or "").encode()
            first = min(p for p, _, h in pages if (h or "") == (html or "") and p is not None)
            other = len(data) >= least and first != page
            digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
            want.append((str(page) if page else None, len(data), digest, "revisit" if other else "response", str(first) if other else None, None if other else data))
        for size in (50, 1_000, 10_000_000):
            found = read_warc(spark, path, size).collect()
            assert Counter((r.record_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, r.payload and bytes(r.payload) if r.payload else r.payload if r.payload is None else b"") for r in found) == Counter(want)


def test_licenses(spark):
    texts = ["Intro text.\nReleased under the MIT License.\nMore", "licensed   under the Apache License, Version 2.0", "The MIT License is nice.", None, "",
             "You may not use this file except in compliance with the License.\nHm. You may obtain a copy of the License at: x", "You may obtain a copy of the License at\nYou may not use this file except in compliance with the License."]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == [["MIT"], ["Apache-2.0"], [], [], [], ["Apache-2.0"], []]


def test_wrapped_license_texts(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
    bsd_2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    bsd_3 = f"""{bsd_2}
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    gpl = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
"""
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
    expected = {mit: "MIT", bsd_2: "BSD-2-Clause", bsd_3: "BSD-3-Clause", gpl: "GPL-3.0-or-later", apache: "Apache-2.0"}
    for text, name in list(expected.items()):
        expected["".join(f" * {line}\r\n" for line in text.splitlines())] = name
    expected |= {
        "This project is released under the MIT License": "MIT",
        "Some heading\nLicensed under the GNU General Public License, version 3\nmore": "GPL-3.0-only",
        "It is licensed under the GPLv3+.": "GPL-3.0-or-later",
        "This is not released under the MIT License. It was released under the\n\nMIT License": None,
    }
    found = find_licenses(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.licenses for r in found] == [[name] if name else [] for name in expected.values()]
