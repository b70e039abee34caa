"""The corpus jobs: each takes (spark, folder of tables), applies one operator with its
production parameters to the whole table and returns the full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from latentrec.llm.conversations import collapse_snapshots, render_chat
from latentrec.llm.decontaminate import contaminated_documents
from latentrec.llm.fill_in_middle import fill_in_middle, restored
from latentrec.llm.line_dedup import drop_common_lines
from latentrec.llm.main_text import extract_main_text
from latentrec.llm.mixing import mix_sources
from latentrec.llm.packing import pack_documents
from latentrec.llm.quality import judge_quality
from latentrec.llm.repeats import drop_repeats
from latentrec.llm.simhash import near_duplicate_groups
from latentrec.llm.url_rules import HostRule, judge_urls
from latentrec.llm.whitening import as_integers, whiten
from latentrec.sources.tables import read_table

HOST_RULES = (
    HostRule("allow", "org", "/"),
    HostRule("block", "example.org", "/es/"),
    HostRule("block", "example.org", "/en/1"),
    HostRule("allow", "com", "/fr/"),
    HostRule("block", "com", "/de/"),
)


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 512 to 4096 tokens; one row per piece."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file())


def common_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines it has and loses, and the digest of the text it keeps."""
    kept = drop_common_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its quality statistics and whether it is worth keeping."""
    judged = judge_quality(read_table(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "quality.*")


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """The conversations that are not the beginning of a longer one, as chat training text."""
    return render_chat(collapse_snapshots(read_table(spark, folder, "conversations")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's url."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    # The number that ends a url's path is the id of the page's document.
    document = F.regexp_extract("url", r"^[^?#]*/(\d+)[^/?#]*(?:[?#]|$)", 1).try_cast("long")
    return judge_urls(pages, read_table(spark, folder, "labels"), HOST_RULES, document)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold passages of benchmark items, and which items."""
    return contaminated_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its words, those in 20-word passages seen earlier, and the digest of the rest."""
    kept = drop_repeats(read_table(spark, folder, "documents"), "word", 20)
    return kept.select("doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_bytes_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its bytes, those in 100-byte strings seen earlier, and the digest of the rest."""
    kept = drop_repeats(read_table(spark, folder, "documents"), "byte", 100)
    return kept.select("doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates along the eight widest principal components, whitened."""
    vectors = read_table(spark, folder, "embeddings")
    return whiten(vectors.select("vec_id", as_integers(F.col("embedding")).alias("x")), components=8)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its source's size and target and how many of its words the mix takes."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p["length"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def middles_to_fill_in(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, where it was cut, and the digests of its rearranged and its restored text."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    back = F.sha2(restored(F.col("output"), F.col("form")), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), back.alias("restored_sha256"))
