"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each is a function of (spark, docs, folder of tables) that
works on all the documents its predecessor kept; all but the last return the columns of
``documents``. ``run`` applies them, writing each result to shared storage before the next step
reads it, so that a failure never repeats a finished step.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.decontaminate import drop_contaminated
from latentrec.llm.jobs import tokenizer_file
from latentrec.llm.line_dedup import drop_common_lines
from latentrec.llm.packing import pack_documents
from latentrec.llm.quality import judge_quality
from latentrec.llm.simhash import one_per_group
from latentrec.sources.sinks import fresh_output_path
from latentrec.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Only documents that pass the quality rules."""
    return judge_quality(docs).where("quality.kept").select(docs.columns)


def remove_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return drop_common_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_per_group(docs, shingle_words=3, max_bits=2).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, packed into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality_rules", keep_quality),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_leaks", remove_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``folder``."""
    docs, output = read_table(spark, folder, "documents"), fresh_output_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        path = os.path.join(output, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
