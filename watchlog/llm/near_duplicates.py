"""Near-duplicate documents: texts whose sets of word sequences are nearly equal.

Equal sets are one class from the start. Each class has a HyperMinHash sketch: buckets
that hold the smallest hash of theirs in short form, its leading zeros and a few bits
after them. Classes that agree on a band of registers are candidates; candidates that
hang together form groups. Inside a group the Jaccard similarity is estimated from the
registers, corrected for registers that agree by chance, and every link is confirmed on
the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import free_name, quoted, text_columns
from .components import connected_components
from .hash_filter import may_have_hash_of
from .storage import passing_tables, stored
from .words import blocks, mix, windows_of, words_of

#: Two sets of similarity 0.8 share no band of 6 registers in 32 with a chance of 6 in 100,000, at 0.85 of 3 in 10 million.
BANDS, BAND_REGISTERS = 32, 6
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: Chance that registers of different hashes agree.
COLLISION = 2.0 ** -(MANTISSA_BITS + 2)
#: How far an estimate may be below the threshold, over five times its standard deviation.
MARGIN = 0.16
#: Characters of text that a task compares at a time; a larger group is compared part by part.
PART_CHARS = 12_000_000

SIGNATURE = {"n_shingles": "bigint", "set_a": "bigint", "set_b": "bigint", "registers": "binary"}


def shingle_sets(block: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and where each text begins."""
    words = words_of(block)
    hashes, starts = windows_of(words, size, short_texts=True)
    text = words.text[starts]
    bounds = np.searchsorted(text, np.arange(len(block) + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(block) + 1))


def sketch(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The registers of each set, one row per set; those of an empty set mean nothing."""
    n = len(bounds) - 1
    least = np.full(n * REGISTERS, 0xFFFFFFFFFFFFFFFF, dtype=np.uint64)
    bucket = (((hashes & np.uint64(0xFFFFFFFF)) * np.uint64(REGISTERS)) >> np.uint64(32)).astype(np.int64)
    owner = np.repeat(np.arange(n), np.diff(bounds))
    np.minimum.at(least, owner * REGISTERS + bucket, mix(hashes + np.uint64(1)))
    least = least.reshape(n, REGISTERS)
    # A bucket that no shingle fell into takes the smallest of all shingles under a hash of its own.
    seeds = mix(np.arange(2, REGISTERS + 2, dtype=np.uint64) << np.uint64(20))
    for i in np.flatnonzero((least == 0xFFFFFFFFFFFFFFFF).any(axis=1) & (np.diff(bounds) > 0)):
        empty = np.flatnonzero(least[i] == 0xFFFFFFFFFFFFFFFF)
        least[i, empty] = mix(hashes[bounds[i] : bounds[i + 1], None] ^ seeds[empty]).min(axis=0)
    zeros = 63 - np.minimum(np.frexp(np.maximum(least >> np.uint64(11), 1).astype(np.float64))[1] + 10, 63)
    mantissa = ((least << (zeros + 1).astype(np.uint64)) >> np.uint64(64 - MANTISSA_BITS)).astype(np.uint16)
    return (zeros.astype(np.uint16) << MANTISSA_BITS) | mantissa


def signatures(documents: DataFrame, size: int, text: str = "text") -> DataFrame:
    """Documents with the size, two hashes and the sketch of their shingle sets."""

    def compute(texts: list) -> dict[str, list]:
        out: dict[str, list] = {name: [] for name in SIGNATURE}
        for block in blocks(texts):
            hashes, bounds = shingle_sets(block, size)
            registers = sketch(hashes, bounds)
            sums = [np.concatenate(([0], np.cumsum(mix(hashes ^ np.uint64(k)).view(np.int64)))) for k in (3, 5)]
            with np.errstate(over="ignore"):
                ids = [s[bounds[1:]] - s[bounds[:-1]] for s in sums]
            out["n_shingles"] += np.diff(bounds).tolist()
            out["set_a"] += ids[0].tolist()
            out["set_b"] += ids[1].tolist()
            out["registers"] += [r.tobytes() for r in registers]
        return out

    return text_columns(documents, text, SIGNATURE, compute)


def near_duplicate_components(documents: DataFrame, size: int = 5, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept, and text_hash, a hash of its text.

    Documents are linked if the Jaccard similarity of their sets of ``size``-word
    shingles is at least ``threshold``; a text of fewer words is one shingle.
    ``component_id`` is the smallest doc_id that links lead to, and ``kept`` marks that
    document. Null and empty texts and texts without words are linked with nothing. A
    null doc_id is never a component's id, unless all of its documents have none; of
    these each is kept. Rows that repeat a doc_id are each treated as a document. The
    result is written to the shared folder; it is empty for an empty table.
    """
    docs = documents.select(quoted(doc_id).cast("long").alias("doc_id"), quoted(text).alias("text"), F.xxhash64(quoted(text)).alias("text_hash"), F.length(quoted(text)).alias("chars"))
    with passing_tables(documents.sparkSession) as passing:
        rows = passing(signatures(docs, size).drop("text"), "signatures")
        first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "chars"))
        classes = rows.where("n_shingles > 0").groupBy("set_a", "set_b").agg(first.alias("one"), F.first("registers").alias("registers"))
        classes = passing(classes.select(F.monotonically_increasing_id().alias("node"), "set_a", "set_b", "one.doc_id", "one.text_hash", "one.chars", "registers"), "classes")

        groups = connected_components(_candidates(classes), passing)
        groups = groups.union(groups.select(F.col("component"), "component").distinct())
        members = passing(classes.join(groups, "node").withColumnRenamed("component", "group"), "members")
        components = connected_components(_confirmed_links(docs, members, size, threshold), passing)

        label = classes.join(components, "node", "left").select("set_a", "set_b", "doc_id", F.coalesce("component", "node").alias("component"))
        smallest = label.groupBy("component").agg(F.min("doc_id").alias("component_id"))
        label = label.join(smallest, "component").select("set_a", "set_b", "component_id")
        found = rows.select("doc_id", "text_hash", "n_shingles", "set_a", "set_b").join(label, ["set_a", "set_b"], "left")
        component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
        kept = F.col("doc_id").eqNullSafe(component).alias("kept")
        return stored(found.select("doc_id", "n_shingles", component.alias("component_id"), kept, "text_hash"), "near-duplicates")


def drop_near_duplicates(documents: DataFrame, size: int = 5, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that stay when one of each group of near duplicates does; of repeated rows too.

    An empty table stays empty. Only rows that may have to go are shuffled.
    """
    found = near_duplicate_components(documents, size, threshold, doc_id, text)
    key, hashed, may_go = (free_name(documents, n) for n in ("row_id", "row_hash", "may_go"))
    rows = found.groupBy("doc_id", "text_hash").agg(F.bool_or("kept").alias("stays"), F.count("*").alias("n")).where("NOT stays OR n > 1")
    keyed = documents.withColumn(hashed, F.xxhash64(quoted(text))).withColumn(key, quoted(doc_id).cast("long"))
    keyed = keyed.withColumn(may_go, may_have_hash_of(rows, "text_hash", F.col(hashed)))
    gone = rows.where("NOT stays").select(F.col("doc_id").alias("gone_id"), F.col("text_hash").alias("gone_hash"))
    same = keyed[hashed].eqNullSafe(gone["gone_hash"]) & keyed[key].eqNullSafe(gone["gone_id"])
    columns = [quoted(c) for c in documents.columns]
    rest = keyed.where(F.col(may_go)).join(gone, same, "left_anti").dropDuplicates([hashed, key])
    return keyed.where(~F.col(may_go)).select(*columns).union(rest.select(*columns))


def _candidates(classes: DataFrame) -> DataFrame:
    """Edges from each class to the first class with the same registers in a band."""

    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if not len(rows):
                continue
            registers = np.frombuffer(b"".join(rows.registers), dtype=np.uint16).reshape(len(rows), BANDS, BAND_REGISTERS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), registers.shape[:2])
            for k in range(BAND_REGISTERS):
                keys = mix(keys ^ (registers[:, :, k] + np.uint64(k << 20)))
            yield pd.DataFrame({"band": keys.ravel().view(np.int64), "node": np.repeat(rows.node.to_numpy(), BANDS)})

    keyed = classes.select("node", "registers").mapInPandas(bands, "band long, node long")
    shared = keyed.groupBy("band").agg(F.min("node").alias("a"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(shared, "band").select("a", F.col("node").alias("b")).distinct()


def _confirmed_links(docs: DataFrame, members: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links (a, b) that connect all classes of a group that similar pairs connect, each confirmed on the full sets.

    Small groups share a task. A group of more than PART_CHARS is dealt into parts and
    every two parts meet in a task, so that no task holds a whole large group.
    """
    total = members.groupBy("group").agg(F.sum("chars").alias("group_chars"))
    chars = total.agg(F.sum("group_chars")).first()[0] or 0
    tasks = int(chars // PART_CHARS * 4 + docs.sparkSession.sparkContext.defaultParallelism)
    parts = F.ceil(2 * F.col("group_chars") / PART_CHARS).cast("int")
    dealt = members.join(total, "group").withColumn("parts", F.greatest(F.lit(1), parts)).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    texts = docs.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "text").where(may_have_hash_of(members, "text_hash", F.col("hash")))
    dealt = dealt.join(texts, (F.col("text_hash") == F.col("hash")) & F.col("doc_id").eqNullSafe(F.col("id"))).dropDuplicates(["hash", "id", "node"])
    met = F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(F.least(k, "part").alias("low"), F.greatest(k, "part").alias("high"))))
    units = dealt.select("group", "node", "registers", "text", "parts", met.alias("pair"))
    task = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks))).otherwise(F.xxhash64("group", "pair"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, own in rows.groupby(["group", "low", "high"], sort=False):
            found += similar_links(own.node.to_numpy(), own.text.tolist(), own.registers.tolist(), size, threshold)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    units = units.select("group", "node", "registers", "text", "pair.low", "pair.high", task.alias("task"))
    return units.groupBy("task").applyInPandas(compare, "a long, b long")


def similar_links(nodes: np.ndarray, texts: list[str], registers: list[bytes], size: int, threshold: float) -> list[tuple[int, int]]:
    """A tree of confirmed links for each set of texts that similar pairs connect.

    From each text reached, only texts not reached yet are compared.
    """
    sets = []
    for block in blocks(texts):
        hashes, bounds = shingle_sets(block, size)
        sets += [hashes[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.array([len(s) for s in sets])
    sketches = np.frombuffer(b"".join(registers), dtype=np.uint16).reshape(len(sets), REGISTERS)
    left = np.arange(len(sets))
    links = []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            agree = (sketches[left] == sketches[at]).mean(axis=1)
            estimate = (agree - COLLISION) / (1 - COLLISION)
            near = (estimate >= threshold - MARGIN) & (np.minimum(sizes[left], sizes[at]) >= threshold * np.maximum(sizes[left], sizes[at]) - 1e-9)
            candidates = left[near]
            if not len(candidates):
                continue
            joined = np.concatenate([sets[i] for i in candidates])
            place = np.minimum(np.searchsorted(sets[at], joined), sizes[at] - 1)
            common = np.add.reduceat((sets[at][place] == joined).astype(np.int64), np.cumsum(sizes[candidates]) - sizes[candidates])
            union = sizes[candidates] + sizes[at] - common
            linked = candidates[common * 10_000 >= round(threshold * 10_000) * union]
            links += [(int(nodes[at]), int(nodes[i])) for i in linked]
            reached += linked.tolist()
            left = left[~np.isin(left, linked)]
    return links
