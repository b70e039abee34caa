"""Rearranging documents so that a model learns to fill in a missing middle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a text is cut into: a line with its line feed, or a last line without one. Possessive, so
# that matching never goes back, and Java repeats it in a loop, not by recursion.
_LINE = r"[^\n]*+\n|[^\n]++"
_MARKS = "<[PSM]>"


def _hex_group(digest: Column, i: int) -> Column:
    """The ``i``-th group of eight hexadecimal digits, as a number."""
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    part = F.split(output, _MARKS, -1)
    back = lambda *order: F.concat(*[F.get(part, F.lit(i)) for i in order])
    return F.when(form == "psm", back(1, 3, 2)).when(form == "spm", back(2, 3, 1)).otherwise(output)


def fill_in_middle(documents: DataFrame, seed: int = 7, percent: int = 100, percent_spm: int = 50) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every row of ``documents``.

    A text of ``n`` lines is cut after two of its lines, or before the first, into prefix, middle
    and suffix. ``output`` is ``<P>``prefix``<S>``suffix``<M>``middle (form 'psm') or
    ``<S>``suffix``<P>``prefix``<M>``middle ('spm'). ``percent`` of the documents are rearranged,
    ``percent_spm`` of these as 'spm'; the others, empty texts, and texts that hold a mark already
    stay as they are ('plain', with null lengths).

    Cuts and form follow from a hash of ``seed`` and ``doc_id``, so reruns agree and rows that share
    an id are cut alike in number; a null id hashes like an empty one. A null text counts as empty;
    repeated rows are all returned; other columns are ignored.

    The line count gives each row its own pattern with two counted groups, and one match of it
    captures all three parts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    rows = documents.select("doc_id", text.alias("text"), F.regexp_count(text, F.lit(_LINE)).cast("long").alias("n"), digest.alias("digest"))

    cut = [_hex_group(F.col("digest"), i) % (F.col("n") + 1) for i in (0, 1)]
    plain = (F.col("text") == "") | F.col("text").rlike(_MARKS) | (_hex_group(F.col("digest"), 2) % 100 >= percent)
    form = F.when(plain, "plain").when(_hex_group(F.col("digest"), 3) % 100 < percent_spm, "spm").otherwise("psm")
    rows = rows.select("doc_id", "text", "n", F.least(*cut).alias("a"), F.greatest(*cut).alias("b"), form.alias("form"))

    lines = lambda count: F.concat(F.lit(f"((?:{_LINE}){{"), count.cast("string"), F.lit("}+)"))
    pattern = F.concat(F.lit(r"\A"), lines(F.col("a")), lines(F.col("b") - F.col("a")), F.lit(r"([\s\S]*+)\z"))
    order = F.when(F.col("form") == "spm", "<S>$3<P>$1<M>$2").otherwise("<P>$1<S>$3<M>$2")
    output = F.when(F.col("form") == "plain", F.col("text")).otherwise(F.regexp_replace("text", pattern, order))
    rows = rows.select("doc_id", "n", "form", output.alias("output"))

    part = F.split("output", _MARKS, -1)
    chars = lambda psm, spm: F.when(F.col("form") == "psm", F.length(F.get(part, F.lit(psm)))).when(F.col("form") == "spm", F.length(F.get(part, F.lit(spm)))).cast("long")
    return rows.select("doc_id", "n", "form", chars(1, 2).alias("prefix_chars"), chars(3, 3).alias("middle_chars"), "output")
