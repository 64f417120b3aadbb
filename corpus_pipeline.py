"""From raw documents to packed training sequences: the stages of the corpus and a function that runs them.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All but the last return
documents with the columns they came with. Labels to learn from are read from data_dir.
Null texts are judged as empty ones, and an empty table passes through every stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm.classifiers import score_documents
from tabulon.llm.decontamination import contaminated, find_benchmark_passages
from tabulon.llm.frames import stored, whole_row
from tabulon.llm.minhash import find_near_duplicates
from tabulon.llm.packing import pack_documents
from tabulon.llm.quality import fit_quality_model
from tabulon.llm.toxicity import fit_toxicity_model

LEAST_QUALITY, MOST_TOXICITY = 0.5, 0.3
COPY_PERCENT = 80


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_documents(docs, model, whole_row(docs)).where(F.col("score") >= LEAST_QUALITY).select("id.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = fit_toxicity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_documents(docs, model, whole_row(docs)).where(F.col("score") < MOST_TOXICITY).select("id.*")


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id.

    Of rows that repeat both doc_id and text, one stays.
    """
    found = find_near_duplicates(docs, percent=COPY_PERCENT)
    kept = found.where(F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("id").alias("kept_id"))
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates(["doc_id", "text"])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without noteworthy passages of benchmark items."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), id_col=whole_row(docs))
    return found.where(~contaminated(found)).select("id.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each result written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
