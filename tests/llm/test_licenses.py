"""Licences planted in texts, and notices of a whole table against a plain search."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from watchlog.llm.licenses import find_licenses

BSD_START = """Copyright (c) 2021, Some Body
All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
GNU = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
TEXTS = {
    "MIT License\n\nCopyright (c) 2020 Some Body": ["MIT"],
    "SPDX-License-Identifier: MIT": ["MIT"],
    "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0-only"],
    "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
    "## License\n\nMIT": ["MIT"],
    "License: BSD-3-Clause": ["BSD-3-Clause"],
    GNU.format("General Public License", "2"): ["GPL-2.0-or-later"],
    GNU.format("Lesser General Public License", "3"): ["LGPL-3.0-or-later"],
    GNU.format("Affero General Public License", "3"): ["AGPL-3.0-or-later"],
    "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": ["GPL-3.0-only"],
    "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/": ["Apache-2.0"],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
    "1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software.\n2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.": ["Zlib"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "Released under MIT.": ["MIT"],
    BSD_START: ["BSD-2-Clause"],
    BSD_START + "3. " + BSD_NAMES: ["BSD-3-Clause"],
    BSD_START + "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software.\n4. " + BSD_NAMES: ["BSD-4-Clause"],
    # Not notices: made-up sentences that only speak of licences.
    "We compared the MIT License with the Apache License, Version 2.0.": [],
    "This is not licensed under the terms of the MIT License.": [],
    "Er kam mit. Mit wem? Under these terms, copyright is hard.": [],
    "A licence to fish costs 20 crowns.": [],
}


def wrapped(text: str, width: int, prefix: str) -> str:
    """The text with lines of about ``width`` characters that begin with ``prefix``."""
    lines = [re.sub(rf"(.{{{width},}}?) ", r"\1\n", line) for line in text.split("\n")]
    return "\n".join(prefix + line for line in "\n".join(lines).split("\n"))


def test_planted_licenses(spark):
    rng, rows = random.Random(5), []
    for text, names in TEXTS.items():
        rows.append((text, names))
        for prefix in ("", " * ", "# "):
            # A list's number must not end up at a line's start by wrapping, so widths stay above those of headings.
            between = "\n\nThe weather was fine. Nobody came\nto the harbour.\n\n"
            rows.append((between + wrapped(text, rng.randint(40, 90), prefix) + between, names))
    rows += [("\n\n".join(["x y."] * 20_000 + ["Released under the ISC license."]), ["ISC"]), (None, []), ("", [])]
    frame = spark.createDataFrame([(i, text, "old") for i, (text, _) in enumerate(rows)], "doc_id long, text string, Licenses string")
    found = {r.doc_id: r.licenses for r in find_licenses(frame).collect()}
    wrong = [(text, names, found[i]) for i, (text, names) in enumerate(rows) if found[i] != names]
    assert not wrong
    assert find_licenses(frame.union(frame)).count() == 2 * len(rows) and find_licenses(frame.limit(0)).collect() == []


def test_notices_of_a_table(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    notices = {"the apache license, version 2.0": "Apache-2.0", "the mit license": "MIT", "the gnu general public license, version 3": "GPL-3.0-only", "cc by-nc 4.0": "CC-BY-NC-4.0"}
    want = {}
    for r in documents.where(F.col("text").isNotNull()).collect():
        if names := {name for notice, name in notices.items() if re.search(f"(?:licensed|released) under {re.escape(notice)}", r.text.lower())}:
            want[r.doc_id] = sorted(names)
    found = {r.doc_id: r.licenses for r in find_licenses(documents).collect() if r.licenses}
    assert want and found == want
