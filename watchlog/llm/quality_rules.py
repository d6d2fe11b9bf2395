"""Quality rules for texts: plain counts, and how much a text reads like trusted text.

Everything is DataFrame functions. The likelihood rule compares two multinomials over
hashed words and pairs of words, one of trusted texts and one of the whole corpus: a document's score
is the mean log-likelihood ratio of its n-grams.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import free_name, others, quoted

BLANK = "\\x20\\x09-\\x0D"
BLANK_CHARS = " \t\n\x0b\x0c\r"
#: Slots that n-grams are hashed into. The model is one number for each.
SLOTS = 1 << 18
#: Occurrences as in the whole corpus that are added to each slot's counts, so that what is seen a few times says little.
PRIOR_COUNT = 5
#: Log-likelihood ratio per word from which a document is kept.
THRESHOLD = -0.4


def words(text: Column) -> Column:
    """The runs of characters other than blanks, none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"[{BLANK}]+"), "")


def ngram_slots(word_list: Column) -> Column:
    """For each word of a list, its slot and that of the pair it makes with the next word; null for the last one's."""
    slot = lambda *parts: F.pmod(F.xxhash64(*parts), F.lit(SLOTS)).cast("int")
    return F.zip_with(word_list, F.slice(word_list, 2, F.greatest(F.size(word_list), F.lit(1))), lambda a, b: F.struct(slot(a).alias("word"), F.when(b.isNotNull(), slot(a, b)).alias("pair")))


def slot_counts(texts: DataFrame) -> np.ndarray:
    """How many words and pairs of the column ``text`` fall into each slot, over all rows."""
    slots = texts.select(F.explode(ngram_slots(words(F.col("text")))).alias("s")).select(F.explode(F.array("s.word", "s.pair")).alias("slot"))
    found = slots.where("slot IS NOT NULL").groupBy("slot").agg(F.count("*").alias("n")).toArrow()
    counts = np.zeros(SLOTS)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    return counts


def fit_likelihood_ratio(documents: DataFrame, trusted: list[str], text: str = "text") -> np.ndarray:
    """Per slot, the log ratio of its count in trusted texts to the count expected from all documents.

    ``trusted`` is a bounded sample of texts known to be good; every document counts for
    the corpus. A slot's ratio depends on its own counts and on how large the sample is
    beside the corpus, not on how many slots there are, and is 0 for a slot never seen.
    Without trusted text every ratio is 0.
    """
    target = slot_counts(documents.sparkSession.createDataFrame([(t,) for t in trusted], "text string"))
    if not target.sum():
        return np.zeros(SLOTS)
    raw = slot_counts(documents.select(quoted(text).alias("text")))
    share = target.sum() / max(raw.sum(), 1)
    return np.log((target + PRIOR_COUNT) / (raw * share + PRIOR_COUNT))


def score_likelihood_ratio(documents: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """Documents with ``likelihood_ratio``, the sum over their words and pairs per word; 0 without words. An existing column is replaced."""
    table = F.from_json(F.lit(json.dumps(ratios.round(4).tolist())), "array<double>")
    word_list, slots = free_name(documents, "word_list"), free_name(documents, "slots")
    held = documents.withColumn(word_list, words(quoted(text))).withColumn(slots, ngram_slots(F.col(word_list)))
    total = F.aggregate(slots, F.lit(0.0), lambda sum_, s: sum_ + F.get(table, s.word) + F.coalesce(F.get(table, s.pair), F.lit(0.0)))
    return held.select(*others(documents, ["likelihood_ratio"]), (total / F.greatest(F.size(slots), F.lit(1))).alias("likelihood_ratio"))


def count_rules(documents: DataFrame, text: str = "text") -> DataFrame:
    """Documents with counts over their whole texts, all 0 for a null text.

    ``n_words``; ``word_chars`` in words; ``n_symbols`` of ``#*$%&|<>``; ``n_dup_lines``,
    lines with a word that equal an earlier one; ``n_repeat_words``, words inside
    three-word sequences that the text holds at least twice. Existing columns are replaced.
    """
    value = F.coalesce(quoted(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(f"[^{BLANK}]"))
    word_list, line_list = free_name(documents, "word_list"), free_name(documents, "line_list")
    hashes, repeats = free_name(documents, "hashes"), free_name(documents, "repeats")
    w, h = F.col(word_list), F.col(hashes)
    triples = F.transform(
        F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("at")),
    )
    again = lambda x, i: (x.h == F.get(h, i + 1).h) | (i > 0) & (x.h == F.get(h, i - 1).h)
    covered = F.aggregate(
        F.sort_array(F.transform(F.filter(h, lambda x, i: F.coalesce(again(x, i), F.lit(False))), lambda x: x["at"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, at: F.struct((at + 3).alias("end"), (seen.n + at + 3 - F.greatest(seen.end, at)).alias("n")),
        lambda seen: seen.n,
    )
    counted = (
        documents.withColumn(word_list, words(quoted(text)))
        .withColumn(line_list, lines)
        .withColumn(hashes, F.sort_array(triples))
        .withColumn(repeats, covered)
    )
    added = {
        "n_words": F.size(w),
        "word_chars": F.length(F.translate(value, BLANK_CHARS, "")),
        "n_symbols": F.length(value) - F.length(F.translate(value, "#*$%&|<>", "")),
        "n_dup_lines": F.size(line_list) - F.size(F.array_distinct(line_list)),
        "n_repeat_words": F.col(repeats),
    }
    return counted.select(*others(documents, added), *[c.cast("long").alias(name) for name, c in added.items()])
