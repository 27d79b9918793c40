"""Turns raw documents into packed training sequences, one stage after another.

Each stage takes (spark, docs, folder with the other tables) and works on all documents that the one
before it kept. Its result is written and read again before the next stage starts, so a lost executor
or a failed stage never costs the work of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripintent.llm.contamination import contaminated, find_passages
from tripintent.llm.encode import tokenizer_path
from tripintent.llm.line_runs import drop_repeated_lines
from tripintent.llm.packing import pack
from tripintent.llm.quality import fit_quality, judge_quality
from tripintent.llm.simhash import near_duplicates
from tripintent.sources.storage import new_folder


def quality_rules(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the fixed limits and the learned quality model."""
    model = fit_quality(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return judge_quality(docs, model).where("kept").select("row.*")


def line_dedup(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the runs of at least 50 words in whole lines that an earlier one has too."""
    return drop_repeated_lines(docs, min_words=50).drop("lines_removed").withColumn("n_chars", F.length("text").cast("long"))


def near_dedup(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints lie within 2 bits of a neighbour's."""
    return near_duplicates(docs, shingle=3, distance=2).where("first").select("row.*")


def decontamination(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents of which less than a twentieth lies in passages of the benchmark."""
    found = find_passages(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    return found.where(~contaminated()).select("row.*")


def packing(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pieces of documents, with their token ids, in sequences of 4,096 tokens."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"), window=4096)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near-duplicates", near_dedup),
    ("benchmark decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the documents under ``base`` and returns the packed pieces."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        folder = new_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, base).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
