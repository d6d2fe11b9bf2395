"""Ready-made jobs over a folder of tables: functions of the session and the folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_work_dir
from ..sources.tables import load_table
from .centroids import cluster_vectors
from .columns import text_columns
from .compression_quality import QualityModel, fit_quality_model, score_quality
from .decontamination import find_benchmark_passages
from .fill_in_middle import fill_in_middle, restore
from .licenses import find_licenses
from .mixing import mix_sources
from .near_duplicates import near_duplicate_components
from .quality_rules import THRESHOLD, count_rules, fit_likelihood_ratio, score_likelihood_ratio
from .samples import sampled_texts
from .secrets import scan_secrets
from .storage import stored
from .toxicity import fit_toxicity_model, score_toxicity
from .warc import read_warc, write_warc

#: Texts of each kind that the models are learned from, at most.
QUALITY_TEXTS, TOXICITY_TEXTS, TRUSTED_TEXTS = 3_000, 4_000, 8_000


def cyclic_weights(sources: list[str | None]) -> list[float]:
    """Weights 5, 2, 1 and again, in the order of the sources."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents, half again as large as they are, takes of each."""
    mixed = mix_sources(load_table(spark, tables_dir, "documents"), cyclic_weights)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "taken_from")


def archive_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages written to web archives and read back: sizes, digests and which page each revisit refers to."""
    path = fresh_work_dir(spark, "archives")
    write_warc(load_table(spark, tables_dir, "pages"), path, "page_id", "html", "url")
    return read_warc(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to")
    )


def find_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences whose notices each document holds."""
    return find_licenses(load_table(spark, tables_dir, "documents")).select("doc_id", "licenses", "license_sentences")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of each document: three-word shingles, similarity 0.85."""
    return near_duplicate_components(load_table(spark, tables_dir, "documents"), size=3, threshold=0.85).drop("text_hash")


def fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string")) % folds


def learn_quality(spark: SparkSession, tables_dir: str, documents: DataFrame) -> QualityModel:
    """A quality model from the labels of four fifths of all ids."""
    labels = load_table(spark, tables_dir, "labels").where(fold(5) != 0)
    texts = sampled_texts(documents, labels.select("doc_id", F.col("quality").alias("kind")), QUALITY_TEXTS)
    return fit_quality_model(texts.get(1, []), texts.get(0, []))


def score_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learned without the labels of a fifth of them."""
    documents = load_table(spark, tables_dir, "documents")
    scored = score_quality(documents, learn_quality(spark, tables_dir, documents))
    return scored.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score", "predicted")


def score_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned without the labels of a quarter of them."""
    documents = load_table(spark, tables_dir, "documents")
    learned = load_table(spark, tables_dir, "labels").where(fold(4) != 2)
    prior = learned.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    # Kind 1 are confirmed texts; kind 0 are drawn from all documents, whatever their label.
    kinds = learned.where("toxic = 1").select("doc_id", F.lit(1).alias("kind")).union(documents.select("doc_id", F.lit(0)))
    texts = sampled_texts(documents, kinds, TOXICITY_TEXTS)
    scored = score_toxicity(documents, fit_toxicity_model(texts.get(1, []), texts.get(0, []), prior))
    return scored.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted")


def benchmark_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document inside ten-word passages of benchmark items."""
    documents, benchmark = (load_table(spark, tables_dir, name) for name in ("documents", "benchmark"))
    return find_benchmark_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        "longest_match_at",
    )


def scan_secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds secrets, with counts and a digest of those found by pattern."""
    found = scan_secrets(load_table(spark, tables_dir, "documents"))
    of = lambda *kinds: F.filter("secrets", lambda s: F.split_part(s, F.lit(":"), F.lit(1)).isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    digest = F.sha2(F.array_join(of("assign", "access", "hex"), ","), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), F.array_join("secrets", ",").alias("spans"))


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts of each document, and whether it has enough fresh text that reads like text labelled good."""
    documents = load_table(spark, tables_dir, "documents").select("doc_id", "text")
    good = load_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id", F.lit(1).alias("kind"))
    ratios = fit_likelihood_ratio(documents, sampled_texts(documents, good, TRUSTED_TEXTS).get(1, []))
    scored = score_likelihood_ratio(count_rules(documents), ratios)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("likelihood_ratio") >= THRESHOLD)).alias("kept"), "likelihood_ratio",
    )


def cluster_embeddings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings in 40 clusters after five rounds, with how far each vector, cluster and the whole table is from its centroids."""
    assigned, centroids = cluster_vectors(load_table(spark, tables_dir, "embeddings"), count=40, rounds=5)
    assigned = stored(assigned, "clusters")
    sums = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    rows = [(i, total, sum(sums.values()), digests[i]) for i, total in sums.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def fill_in_middle_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document prepared for filling in its middle: where it was cut, and digests of the result and of the text restored from it."""
    made = fill_in_middle(load_table(spark, tables_dir, "documents"))
    back = lambda outputs, forms: {"restored": [restore(o, f) for o, f in zip(outputs, forms, strict=True)]}
    digests = [F.sha2(c, 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return text_columns(made, [F.col("output"), F.col("form")], {"restored": "string"}, back).select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
