"""Mixing text sources to target weights, in words.

The words that the mix takes are counted in blocks of equal size. Blocks are allotted to
sources, and each source's blocks to its shards, by the highest quotients of the
Sainte-Laguë method. In every shard the blocks are then taken from a seeded place on, in
seeded document order, round the shard at most as often as repeats are allowed.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Hashable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .columns import free_name, others, quoted
from .storage import passing_tables

#: Words in a block; a source's share is met to about this many.
BLOCK_WORDS = 16
#: Shards that each source's documents are dealt into. The driver holds one number for each.
SHARDS = 128


def highest_quotients(weights: list[float], seats: int) -> list[int]:
    """Seats for each weight: the next one always goes to the highest weight / (2 * seats so far + 1), ties to the first."""
    w = np.asarray(weights, dtype=float)
    if seats <= 0 or not len(w) or w.max() <= 0:
        return [0] * len(w)
    held = lambda quotient: np.floor((w / quotient + 1) / 2).astype(np.int64)
    # The quotient at which all but a few seats are given, found by bisection instead of seat by seat.
    low, high = w.sum() / (4 * seats + 4 * len(w)), 2 * w.max()
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if held(middle).sum() > seats else (low, middle)
    given = held(high)
    queue = [(-w[i] / (2 * given[i] + 1), i) for i in range(len(w)) if w[i] > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(given.sum())):
        _, i = heapq.heappop(queue)
        given[i] += 1
        heapq.heappush(queue, (-w[i] / (2 * given[i] + 1), i))
    return given.tolist()


def source_targets(sizes: dict[Hashable, int], weights: dict[Hashable, float], total: float, repeats: float = 2) -> dict[Hashable, float]:
    """Words for each source: the total shared by weight, none above ``repeats`` times its size; what is over goes to the others."""
    targets: dict[Hashable, float] = {}
    open_, left = set(sizes), total
    while open_:
        share = left / (sum(weights[s] for s in open_) or 1)
        full = [s for s in open_ if weights[s] * share > repeats * sizes[s]]
        for s in full or open_:
            targets[s] = float(repeats * sizes[s] if full else weights[s] * share)
        if not full:
            break
        left = max(0.0, total - sum(targets.values()))
        open_ -= set(full)
    return targets


def mix_sources(
    documents: DataFrame,
    weigh: Callable[[list[str | None]], list[float]],
    share: float = 1.5,
    repeats: int = 2,
    seed: int = 17,
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Documents with what a mix of ``share`` times all words takes of each.

    ``weigh`` gets the sources in order of code points, null last, and returns a weight
    for each. Adds ``size`` (words), ``source_size``, ``target`` (words wanted from the
    source), ``taken`` (words taken, repeats counted, at most ``repeats`` times the size)
    and ``taken_from`` (index of the first word taken if the document is cut). Null
    texts have no words, null is a source of its own, and repeated rows count each.
    Without documents the result is empty. Existing columns of these names are replaced.
    """
    added = ["size", "source_size", "target", "taken", "taken_from"]
    key, shard, order = (free_name(documents, n) for n in ("source_key", "shard", "shard_order"))
    ids = [quoted(c) for c in documents.columns if c.lower() == "doc_id"]
    sized = documents.select(
        *others(documents, added),
        F.regexp_count(F.coalesce(quoted(text), F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("="), quoted(source).cast("string")), F.lit("")).alias(key),
        F.xxhash64(F.lit(seed), quoted(text), *ids).alias(order),
    ).withColumn(shard, F.pmod(order, F.lit(SHARDS)).cast("int"))

    with passing_tables(documents.sparkSession) as passing:
        # Everything but the last step works on these few numbers per document; texts are never moved.
        sizes_only = sized.select(F.col(key).alias("source"), F.col(shard).alias("shard"), F.col(order).alias("at"), "size")
        places = passing(sizes_only.groupBy("source", "shard", "at").agg(F.sum("size").alias("words"), F.count("*").alias("copies")), "sizes")
        quotas = _quotas(places, weigh, share, repeats, seed)
        table = documents.sparkSession.createDataFrame(_with_cuts(places, quotas, repeats), f"{key} string, {shard} int, {CUTS}")

    placed = sized.join(F.broadcast(table), [key, shard])
    first, second = F.col("first"), F.col("second")
    cut = F.when(F.col(order) == first.at, first.taken).when(F.col(order) == second.at, second.taken)
    rounds = F.when(F.col(order) < first.at, F.col("before")).when(F.col(order) < second.at, F.col("between")).otherwise(F.col("after"))
    return placed.select(
        *others(documents, added),
        "size",
        "source_size",
        "target",
        F.coalesce(cut, rounds * F.col("size")).alias("taken"),
        F.when(F.col(order) == F.col("begins_at"), F.col("begins_from")).otherwise(F.lit(0)).cast("long").alias("taken_from"),
    )


#: What is taken of a shard: how often the documents before, between and after two cuts are taken whole, and what of the two that are cut.
CUT = "struct<at:bigint,taken:bigint>"
CUTS = f"before int, between int, after int, first {CUT}, second {CUT}, begins_at long, begins_from long, source_size long, target double"


def _quotas(places: DataFrame, weigh: Callable, share: float, repeats: int, seed: int) -> dict[tuple[str, int], tuple]:
    """Per source and shard: its words, the words to take, the word to begin at, and the source's size and target."""
    shards: dict[str, list] = {}
    for row in places.groupBy("source", "shard").agg(F.sum("words").alias("words")).orderBy("source", "shard").collect():
        shards.setdefault(row.source, []).append(row)
    sizes = {name: sum(r.words for r in own) for name, own in shards.items()}
    sources = sorted(sizes, key=lambda k: (k == "", k))
    weights = dict(zip(sources, weigh([k[1:] or ("" if k else None) for k in sources]), strict=True))
    targets = source_targets(sizes, weights, share * sum(sizes.values()), repeats)
    blocks = highest_quotients([targets[k] for k in sources], round(sum(targets.values()) / BLOCK_WORDS))
    quotas = {}
    for name, allotted in zip(sources, blocks, strict=True):
        own = shards[name]
        for row, n in zip(own, highest_quotients([r.words for r in own], allotted), strict=True):
            place = np.random.default_rng([seed, row.shard, len(quotas)]).integers(0, max(1, row.words // BLOCK_WORDS))
            quotas[name, row.shard] = (row.words, min(n * BLOCK_WORDS, repeats * row.words), int(place) * BLOCK_WORDS, sizes[name], targets[name])
    return quotas


def _with_cuts(places: DataFrame, quotas: dict[tuple[str, int], tuple], repeats: int) -> list[tuple]:
    """A row of ``CUTS`` for each source and shard. Only documents that hold the first or the last word taken are looked up."""
    spark = places.sparkSession
    ends = [(*key, words, begin, (begin + take) % words) for key, (words, take, begin, *_) in quotas.items() if words]
    wanted = spark.createDataFrame(ends, "source string, shard int, shard_words long, begin long, end long")
    upto = F.sum("words").over(Window.partitionBy("source", "shard").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    placed = places.withColumn("upto", upto).join(F.broadcast(wanted), ["source", "shard"])
    holds = lambda word: (F.col("upto") - F.col("words") <= F.col(word)) & (F.col(word) < F.col("upto"))
    held: dict[tuple[str, int], list] = {}
    for row in placed.where(holds("begin") | holds("end")).collect():
        held.setdefault((row.source, row.shard), []).append(row)
    rows = []
    for key, (words, take, begin, source_size, target) in quotas.items():

        def taken_before(word: int, words: int = words, take: int = take, begin: int = begin) -> int:
            """Words taken before a place of the shard, over all rounds."""
            return sum(max(0, min(begin + take, words * k + word) - max(begin, words * k)) for k in range(repeats + 1))

        cuts = sorted(held.get(key, []), key=lambda r: r.at)
        # Equal rows can't be told apart, so each gives the same share of what is taken of them.
        whole = [(r.at, (taken_before(r.upto) - taken_before(r.upto - r.words)) // r.copies) for r in cuts]
        first, second = (*whole, *whole[-1:], (None, None), (None, None))[:2] if whole else ((None, None), (None, None))
        edges = [0, *(x for r in cuts for x in (r.upto - r.words, r.upto)), words]
        rounds = [taken_before(a + 1) - taken_before(a) if a < b else 0 for a, b in zip(edges[::2], edges[1::2], strict=True)]
        before, after = rounds[0], rounds[-1]
        between = rounds[1] if len(rounds) == 3 else after
        opening = next((r for r in cuts if r.upto - r.words <= begin < r.upto), None)
        begins = (opening.at, begin - opening.upto + opening.words if opening.copies == 1 else 0) if opening and take else (None, None)
        rows.append((*key, before, between, after, first, second, *begins, source_size, target))
    return rows
