"""Licences recognised by their sentences.

Texts are cut into normalised sentences, with wrapped lines joined.  Known licence
sentences become identifiers: sentences of licence texts, notices and tags that name a
licence, and headings.  A licence is reported where its identifiers follow one another as
a rule demands.  Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import free_name, others, quoted

#: What ends a sentence in normalised texts.
END = "\u2029"
VERSION = "(?:version |v ?)?"
LATER = " or (?:at your option )?(?:any )?later"
#: Licences and how normalised sentences name them.
NAMES = {
    "MIT": "(?:mit|expat)",
    "Apache-2.0": f"apache (?:software )?(?:license )?{VERSION}2(?: 0)?",
    "MPL-2.0": f"(?:mozilla public license|mpl) ?{VERSION}2(?: 0)?",
    "EPL-2.0": f"(?:eclipse public license|epl) ?{VERSION}2(?: 0)?",
    "BSD-2-Clause": "(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    "BSL-1.0": f"(?:boost software license|bsl) ?{VERSION}1(?: 0)?",
    "ISC": "isc",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "CC0-1.0": "(?:cc0|creative commons zero)(?: 1 0)?",
}
for family, words, versions in (
    ("GPL", "general public license|gpl", {"2.0": "2(?! 1)(?: 0)?+", "3.0": "3(?: 0)?+"}),
    ("LGPL", "(?:lesser|library) general public license|lgpl", {"2.1": "2 1", "3.0": "3(?: 0)?+"}),
    ("AGPL", "affero general public license|agpl", {"3.0": "3(?: 0)?+"}),
):
    for version, digits in versions.items():
        named = f"(?:gnu )?(?:{words})(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)? ?{VERSION}{digits}(?: of the license)?+"
        NAMES[f"{family}-{version}-or-later"] = named + LATER
        NAMES[f"{family}-{version}-only"] = f"{named}(?: only)?+(?!{LATER})"
TERMS = {"BY": "attribution", "NC": "non ?commercial", "SA": "share ?alike", "ND": "no ?deriv(?:ative)?s"}
for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    short, full = terms.lower().replace("-", " "), " ".join(TERMS[t] for t in terms.split("-"))
    for version in ("3.0", "4.0"):
        NAMES[f"CC-{terms}-{version}"] = f"(?:cc {short}|creative commons (?:{short}|{full}))(?: license)? {VERSION}{version.replace('.', ' ')}"

GIVEN = "(?:released|licensed|distributed|published|available|provided)"
UNDER = f"(?<!not )(?<!not {GIVEN} )(?:{GIVEN} under (?:the terms(?: and conditions)? of )?|(?:under|subject to) the terms(?: and conditions)? of )(?:either )?(?:of )?"
#: One more licence may be named before the one looked for.
ANOTHER = f"(?:the |an? )?(?:(?:{'|'.join(NAMES.values())})(?: license)? (?:or|and) (?:the |an? )?)?"
DATED = "(?:[0-9]{1,2} )?(?:january|february|march|april|may|june|july|august|september|october|november|december) [0-9]{4}"
#: Sentences of licence texts, as patterns of the whole normalised sentence.
SENTENCES = {
    "copyright": "copyright .*",
    "license": "(?:license|licensing)",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files .*",
    "mit-notice-kept": "the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license .*",
    "apache-2-compliance": "(?:.* the license )?you may not use this file except in compliance with the license",
    "apache-2-copy": "you may obtain a copy of the license at(?: .*)?",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following acknowledge?ment(?: .*)?",
    "bsd-names": ".* be used to endorse or promote products derived from this software(?: .*)?",
    "zlib-origin": "the origin of this software must not be misrepresented(?: .*)?",
    "zlib-altered": "altered source versions must be plainly marked as such and must not be misrepresented as being the original software",
    "public-domain": "this is free and unencumbered software released into the public domain",
}
#: Licences and the sentences that must follow one another; others may lie between where a rule says "..".
RULES = [
    ("MIT", "mit-notice-kept"),
    ("ISC", "isc-grant"),
    ("BSL-1.0", "boost-grant"),
    ("Apache-2.0", "apache-2-compliance .. apache-2-copy"),
    ("BSD-2-Clause", "bsd-source .. bsd-binary(?!(?: -)* bsd-names|(?: -)* bsd-advertising)"),
    ("BSD-3-Clause", "bsd-source .. bsd-binary .. bsd-names"),
    ("BSD-4-Clause", "bsd-source .. bsd-binary .. bsd-advertising .. bsd-names"),
    ("Zlib", "zlib-origin .. zlib-altered"),
    ("Unlicense", "public-domain"),
]
#: A named licence counts in a notice, in a heading that opens the text or stands before a copyright line, and below "License".
NAMED = "(?<= notice:| start heading:| license heading:| license name:)[^ ]+|(?<= heading:)[^ ]+(?= copyright )"
#: Every known sentence but headings around it holds one of these; texts without them are not cut into sentences.
CUE = "licen[sc]e|gpl|mpl|epl|bsl|\\bcc|creative|apache|redistributions|permission|advertising|endorse|misrepresented|unencumbered|\\b(?:under|of|either)[^\\p{L}\\p{N}]+(?:the[^\\p{L}\\p{N}]+|an?[^\\p{L}\\p{N}]+)?(?:mit|expat|isc|zlib|bsd|new|simplified|modified|revised|[23]-clause|unlicense)\\b"


def sentences(text: Column) -> Column:
    """The sentences of a text as lower-case words with single blanks between.

    A sentence ends at a line without words, before a numbered item, or at a full stop or the
    like with no letter or digit right after.  Other line breaks only wrap it.  A plus after a
    version means "or later".
    """
    flat = F.regexp_replace(F.lower(text), "(?<=[0-9])\\+", " or later ")
    flat = F.regexp_replace(flat, "licence", "license")
    flat = F.regexp_replace(flat, "\\bv(?:er)?\\.[^\\p{L}\\p{N}.]+(?=[0-9])", "v")
    flat = F.regexp_replace(flat, "\\n[^\\p{L}\\p{N}\\n]*(?:[0-9]{1,2}|[a-z])[.)](?=\\s)|[.!?]+(?![\\p{L}\\p{N}])|\\n[^\\p{L}\\p{N}\\n]*(?=\\n)", END)
    return F.filter(F.transform(F.split(F.regexp_replace(flat, f"[^\\p{{L}}\\p{{N}}{END}]+", " "), END), lambda s: F.trim(s)), lambda s: s != "")


def identifiers(sentence: Column) -> Column:
    """The identifiers of a normalised sentence, or "-" for one that is not known."""
    known = [F.when(sentence.rlike(f"^(?:{pattern})\\z"), F.lit(name)) for name, pattern in SENTENCES.items()]
    for name, words in NAMES.items():
        notice = f"(?:{UNDER}|spdx license identifier |^license (?:is )?){ANOTHER}{words}(?![^ ])|^(?:the )?{words}(?: license)? {DATED}"
        whole = sentence.rlike(f"^(?:the )?{words}(?: international)?(?: license)?\\z")
        heading = F.when(sentence.contains("license"), F.lit(f"heading:{name}")).otherwise(F.lit(f"name:{name}"))
        known.append(F.when(sentence.rlike(notice), F.lit(f"notice:{name}")).when(whole, heading))
    found = F.array_join(F.array_compact(F.array(*known)), " ")
    return F.when(sentence.rlike(f"copyright|{'|'.join(['mit', 'expat', 'isc', 'zlib', 'bsd'])}|{CUE}"), F.coalesce(F.nullif(found, F.lit("")), F.lit("-"))).otherwise(F.lit("-"))


def find_licenses(documents: DataFrame, text: str = "text") -> DataFrame:
    """Documents with ``license_sentences`` (identifiers in order) and ``licenses`` (sorted names).

    Both are empty for texts without licence sentences and for null and empty texts.
    Existing columns of these names, in any case, are replaced; repeated rows stay, and an
    empty table gives an empty one.
    """
    chain = free_name(documents, "chain")
    ids = F.concat(F.lit(" start "), F.array_join(F.transform(sentences(quoted(text)), identifiers), " "), F.lit(" "))
    found = documents.withColumn(chain, F.when(F.lower(quoted(text)).rlike(CUE), ids).otherwise(F.lit(" ")))
    by_text = [F.when(F.col(chain).rlike(f" {rule.replace(' .. ', '(?: -)* ')}(?= )"), F.lit(name)) for name, rule in RULES]
    named = F.regexp_extract_all(chain, F.lit(NAMED), F.lit(0))
    known = F.filter(F.split(chain, " "), lambda name: ~name.isin("", "-", "start"))
    added = {"license_sentences": known, "licenses": F.array_sort(F.array_distinct(F.concat(named, F.array_compact(F.array(*by_text)))))}
    return found.select(*others(documents, added), *[c.alias(name) for name, c in added.items()])
