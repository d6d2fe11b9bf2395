"""A corpus made ready for training, stage by stage.

Documents of poor quality go, then near duplicates, then documents that hold benchmark
passages; secrets are cut out of the texts, and the sources are mixed to target weights.

Each stage takes documents with doc_id, text, source and any other columns, and all but
the last return exactly these. Null and empty texts, repeated rows and empty tables are
allowed: a text without words counts as neither bad, repeated nor contaminated unless its
operator says otherwise, of repeated rows one stays, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchlog.llm.compression_quality import score_quality
from watchlog.llm.decontamination import find_benchmark_passages
from watchlog.llm.jobs import cyclic_weights, learn_quality
from watchlog.llm.mixing import mix_sources
from watchlog.llm.near_duplicates import drop_near_duplicates
from watchlog.llm.secrets import redact_secrets
from watchlog.llm.storage import stored
from watchlog.sources.tables import load_table


def rows_and_texts(docs: DataFrame) -> DataFrame:
    """Whole rows as the column ``row``, out of the way of columns that an operator adds, and their ids and texts."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that compress like text labelled good."""
    return score_quality(rows_and_texts(docs), learn_quality(spark, tables_dir, docs)).where("predicted = 1").select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    found = find_benchmark_passages(rows_and_texts(docs), load_table(spark, tables_dir, "benchmark"))
    return found.where("n_hit = 0").select("row.*")


def cut_out_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced by a mark."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes words of, with how many."""
    return mix_sources(docs, cyclic_weights).where("taken > 0")


STAGES = [
    ("quality", keep_good_text),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", keep_uncontaminated),
    ("secrets", cut_out_secrets),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result of all stages over the table ``documents``; each stage is written to the shared folder."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
