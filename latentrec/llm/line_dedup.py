"""Removing lines that many documents share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.llm.text import WHITE_SPACE, ascii_lower, hash_pair
from latentrec.plans.lineage import Materializer


def drop_common_lines(documents: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """Drop lines whose normalised form occurs in at least ``min_documents`` documents.

    A line's key is the line without white space at its ends and with A-Z lower-cased. Keys
    shorter than ``min_chars`` characters never count. A common line stays in the largest
    ``doc_id`` that holds it and goes everywhere else; the other lines keep their order.

    Returns every input row with ``text`` rebuilt, plus ``n_lines`` (before dropping) and
    ``n_dropped``; other columns pass through, and columns of those two names are replaced.
    A null or empty text is one empty line and comes back as an empty text. Rows that share
    a ``doc_id`` count as one document, and each loses the common lines it holds. Rows with a
    null ``doc_id`` are never counted and keep all lines.

    Only hashes and positions of lines are shuffled and counted, first per (line, document),
    then per line, so a line that occurs everywhere arrives as one partial row per task. The
    texts move once, to meet the positions they lose.
    """
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
    keyed = F.transform(lines, lambda x, i: F.struct(i.alias("at"), ascii_lower(F.btrim(x, F.lit(WHITE_SPACE))).alias("key")))
    documents = documents.withColumn("_version", F.xxhash64("text"))  # tells rows that share a doc_id apart
    long_enough = (
        documents.where(F.col("doc_id").isNotNull())
        .select("doc_id", "_version", F.explode(F.filter(keyed, lambda x: F.length(x["key"]) >= min_chars)).alias("line"))
        .select("doc_id", "_version", F.col("line.at").alias("at"), *hash_pair(F.col("line.key")))
    )
    common = (
        long_enough.groupBy("hash_a", "hash_b", "doc_id").agg(F.lit(1).alias("one"))
        .groupBy("hash_a", "hash_b").agg(F.count("one").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents)
        .select("hash_a", "hash_b", "keeper")
    )
    # Written out, the short table meets the lines as a plain join whose hot keys Spark can split.
    common = Materializer(documents.sparkSession, cut_every=1)(common, final=True)
    gone = (
        long_enough.join(common, ["hash_a", "hash_b"])
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", "_version").agg(F.collect_set("at").alias("_gone"))
    )
    left = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.coalesce("_gone", F.array().cast("array<int>")))
    return (
        documents.join(gone, ["doc_id", "_version"], "left")
        .withColumn("_lines", lines)
        .withColumn("_left", left)
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dropped", (F.size("_lines") - F.size("_left")).cast("long"))
        .withColumn("text", F.array_join(F.transform("_left", lambda i: F.get(F.col("_lines"), i)), "\n"))
        .drop("_lines", "_left", "_gone", "_version")
    )
