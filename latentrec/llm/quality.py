"""Rule-based document quality: one projection of text statistics and threshold checks."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentrec.llm.text import WHITE_SPACE, ascii_lower, let, words

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "on", "be", "by", "are",
    "der", "die", "und", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "ist", "im", "dem", "nicht", "ein",
    "le", "la", "les", "et", "un", "une", "du", "dans", "que", "qui", "pour", "pas", "sur", "par", "est", "au",
    "el", "los", "las", "y", "del", "se", "por", "con", "no", "una", "su", "para", "al", "lo", "como", "de", "en",
)


class Threshold(NamedTuple):
    """A document fails when ``measure`` lies outside [lowest, highest]; None is open."""

    measure: str
    lowest: float | None = None
    highest: float | None = None


THRESHOLDS = (
    Threshold("mean_word_chars", 2.0, 14.0),
    Threshold("symbols_per_word", None, 0.1),
    Threshold("stop_word_ratio", 0.02, None),
    Threshold("alpha_word_ratio", 0.7, None),
    Threshold("dup_line_ratio", None, 0.5),
)


def _repeat_words(w: Column) -> Column:
    """Words covered by three-word windows that occur at least twice among words ``w``.

    Windows are compared by 64-bit hash. Sorting (hash, position) puts equal windows side by
    side, so the cost is n log n in the length of the text, whatever repeats.
    """

    def covered(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def among(s: Column) -> Column:
            repeated = F.filter(
                s,
                lambda x, k: ((k > 0) & (F.get(s, k - 1)["h"] == x["h"])) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)),
            )
            return F.size(F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(ranked, among))

    starts = F.sequence(F.lit(0), F.size(w) - 3)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return F.when(F.size(w) < 4, F.lit(0)).otherwise(let(hashes, covered))


def _measures(text: Column) -> Column:
    """All statistics of one text as a struct."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    bare = F.translate(text, WHITE_SPACE, "")

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(bare).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
            F.size(F.filter(w, lambda x: ascii_lower(x).isin(*STOP_WORDS))).cast("long").alias("n_stop_words"),
            F.size(F.filter(w, lambda x: x.rlike(r"\p{L}"))).cast("long").alias("n_alpha_words"),
        )

    return let(words(text), of_words)


def judge_quality(documents: DataFrame, thresholds: tuple[Threshold, ...] = THRESHOLDS, text: str = "text") -> DataFrame:
    """Add quality statistics and a verdict to every row of ``documents``.

    Adds the struct ``quality`` with the counts ``n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words``, the ratios named in the threshold table, ``base_failed``
    (fewer than 50 words, or over half of them inside repeated three-word windows),
    ``failed`` (names of the thresholds missed) and ``kept``. A null text counts as empty
    and fails; repeated rows are judged alike; all other columns pass through (a column
    already named ``quality`` is replaced).

    Everything is one expression: no shuffle and no user function. Its parts are bound to the
    values they share, so a filter on the verdict evaluates the text's statistics once, too.
    """

    def judged(m: Column) -> Column:
        n = F.greatest(m["n_words"], F.lit(1))
        ratios = {
            "mean_word_chars": m["word_chars"] / n,
            "symbols_per_word": m["n_symbols"] / n,
            "stop_word_ratio": m["n_stop_words"] / n,
            "alpha_word_ratio": m["n_alpha_words"] / n,
            "dup_line_ratio": m["lines"]["dup"] / F.greatest(m["lines"]["n"], F.lit(1)),
        }
        limits = [(t.measure, ratios[t.measure] < t.lowest) for t in thresholds if t.lowest is not None]
        limits += [(t.measure, ratios[t.measure] > t.highest) for t in thresholds if t.highest is not None]
        missed = F.array_compact(F.array(F.lit(None).cast("string"), *[F.when(outside, F.lit(name)) for name, outside in limits]))
        base_failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
        return F.struct(
            m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
            m["lines"]["dup"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"), *[v.alias(k) for k, v in ratios.items()],
            base_failed.alias("base_failed"), missed.alias("failed"), (~base_failed & (F.size(missed) == 0)).alias("kept"),
        )

    return documents.withColumn("quality", let(_measures(F.coalesce(F.col(text), F.lit(""))), judged))
