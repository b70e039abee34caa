"""Finding benchmark questions in a corpus, also with their numbers and names exchanged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latentrec.llm.text import let
from latentrec.operators.joins import join_small
from latentrec.plans.lineage import Materializer

WINDOW_WORDS = 13
# A template of slots alone would match anything, so a window with fewer plain words than this is
# looked up by its actual words and values alone.
MIN_PLAIN_WORDS = 8
# Items with fewer words than this are too common a phrase to remove documents for.
MIN_REMOVING_WORDS = 5

UNITS = (
    "mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "mile", "miles", "mg", "g", "kg", "tons", "lb", "lbs", "pounds", "ounces",
    "ml", "l", "liters", "litres", "gallons", "s", "seconds", "min", "minutes", "h", "hours", "days", "weeks", "months", "years",
    "dollars", "euros", "cents", "percent", "degrees", "mph", "kmh", "watts", "volts", "joules", "newtons",
)
# Private-use characters that open a slot in front of its value.
_NAME, _NUMBER, _UNIT = "", "", ""
_SLOTS = f"[{_NAME}-{_UNIT}]"


def _marked_words(text: Column, values: bool) -> Column:
    """A text as lower-cased words without punctuation, parted by spaces. A number, a unit behind
    a number, and capitalised words in a row inside a sentence become their slot's character,
    followed by their own text if ``values`` are wanted."""
    own = (lambda group: f"${group}") if values else (lambda group: " ")
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"(\p{Lu}(?<=[\p{L}\p{N},;] .)\p{Ll}[\p{L}\p{M}]*)", f"{_NAME}{own(1)}")
    next_name = rf"(?<={_NAME}[\p{{L}}\p{{M}}]{{1,60}})\s+{_NAME}" if values else rf"(?<={_NAME})\s+{_NAME}"
    text = F.regexp_replace(text, next_name, "")
    text = F.regexp_replace(F.lower(text), r"(\p{N}+(?:[.,]\p{N}+)*)", f" {_NUMBER}{own(1)} ")
    text = F.regexp_replace(text, rf"({_NUMBER}\S*\s+)({'|'.join(UNITS)})(?![\p{{L}}\p{{M}}])", f"$1{_UNIT}{own(2)}")
    inside = r"(?:(?<!\p{N})[.,]|[.,](?!\p{N})|[^\p{L}\p{M}\p{N}.,%s-%s])+" if values else r"[^\p{L}\p{M}\p{N}%s-%s]+"
    return F.regexp_replace(text, inside % (_NAME, _UNIT), " ")


def _split(text: Column) -> Column:
    return F.array_remove(F.split(text, " "), "")


def _actual_words(text: Column) -> Column:
    """The words of ``_marked_words`` with values, without the slots' characters."""
    text = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"(\p{N}+(?:[.,]\p{N}+)*)", " $1 ")
    return F.regexp_replace(text, r"(?:(?<!\p{N})[.,]|[.,](?!\p{N})|[^\p{L}\p{M}\p{N}.,])+", " ")


def _windows(words: Column, size: int | Column, of, step: int = 1) -> Column:
    """``of(window)`` for every ``step``-th run of ``size`` words."""
    return let(
        words,
        lambda w: F.when(
            F.size(w) >= size, F.transform(F.sequence(F.lit(1), F.size(w) - size + 1, F.lit(step)), lambda i: of(F.slice(w, i, size)))
        ).otherwise(F.array()),
    )


def _template(window: Column) -> Column:
    return F.xxhash64(F.transform(window, lambda w: F.when(w.rlike(f"^{_SLOTS}"), F.substring(w, 1, 1)).otherwise(w)))


def _slot_pattern(window: Column) -> Column:
    """Which slots of a window hold equal values, whatever the values are."""
    slots = F.filter(window, lambda w: w.rlike(f"^{_SLOTS}"))
    return let(slots, lambda s: F.array_join(F.transform(s, lambda v: F.array_position(s, v)), ","))


def _part(size: int) -> int:
    """Words of the shorter runs by which windows of ``size`` are searched for first: one that matches
    holds a shorter one at every place, so it is enough to look these up some words apart."""
    return min(size, size // 2 + 2)


def _hashes(words: Column, sizes: list[int], kind: str, length=lambda n: n, apart=lambda n: 1) -> Column:
    """The hashed runs for windows of the given sizes, told apart by ``kind`` and size: runs of
    ``length(size)`` words, ``apart(size)`` words apart."""
    of = lambda n: lambda w: F.xxhash64(F.lit(kind), F.lit(n), w)
    runs = [_windows(words, length(n), of(n), apart(n)) for n in sizes]
    return F.concat(*runs) if runs else F.array().cast("array<bigint>")


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id, item_id, n_windows, class_id`` for documents that hold passages of benchmark items.

    Two kinds of windows of ``window_words`` words are joined by hash. Windows as they are, but for
    case and punctuation, find copies. Templates, in which typed placeholders replace numbers, units
    and names, find questions asked again with other values: a hit counts only if the slots agree, so
    values equal in the question must be equal in the document and different ones different. Items
    shorter than a window are looked up as a window of their own length, however short. Windows with
    few words besides numbers, units and names are looked up as they are only.

    The items that share a window form a class, ``class_id``. There is a row for every document and
    class it holds windows of, ``n_windows`` of them, with the smallest ``item_id``; the class's
    other items have a row each at the smallest such ``doc_id``. So every item is named, and a phrase
    common to many items and documents makes no pairs of them all.

    Null and empty texts match nothing; repeated rows of a document add up; other columns are
    ignored. Documents without a hit are not returned. The corpus is read once to find the documents
    in question and once to look at these closely, whatever lengths the items have.
    """
    keep = Materializer(documents.sparkSession, cut_every=1)
    plain = lambda window: F.size(F.filter(window, lambda w: ~w.rlike(f"^{_SLOTS}")))
    text = F.col("text")
    actual, marked, valued = _split(_actual_words(text)), _split(_marked_words(text, values=False)), _split(_marked_words(text, values=True))

    items = keep(benchmark.select("item_id", actual.alias("actual"), marked.alias("marked"), valued.alias("valued")), final=True)
    lengths = items.select(F.least(F.size("actual"), F.lit(window_words)).alias("a"), F.least(F.size("marked"), F.lit(window_words)).alias("m")).distinct().collect()
    sizes = sorted({r.a for r in lengths} - {0})
    template_sizes = sorted({r.m for r in lengths if r.m >= MIN_PLAIN_WORDS})

    def own(words: str, found: list[int], make) -> Column:
        """An item's windows of its own length."""
        return F.coalesce(*[F.when(F.least(F.size(words), F.lit(window_words)) == n, make(n)) for n in found], make(None))

    def templates(words: Column, n: int) -> Column:
        return _windows(words, n, lambda w: F.when(plain(w) >= MIN_PLAIN_WORDS, F.xxhash64(F.lit("template"), F.lit(n), _template(w), _slot_pattern(w))))

    one = lambda words, **runs: lambda n: _hashes(F.col(words), [n] if n else [], words, **runs)
    parts = F.concat(own("actual", sizes, one("actual", length=_part)), own("marked", template_sizes, one("marked", length=_part)))
    parts = items.select(F.explode(parts).alias("run")).distinct()
    windows = F.concat(
        own("actual", sizes, one("actual")),
        own("valued", template_sizes, lambda n: templates(F.col("valued"), n) if n else F.array().cast("array<bigint>")),
    )
    shared = items.select("item_id", F.explode(windows).alias("run")).where("run is not null")
    shared = shared.groupBy("run").agg(F.sort_array(F.collect_set("item_id")).alias("items")).withColumn("class_id", F.xxhash64("items"))
    index = keep(shared, final=True)

    step = lambda n: n - _part(n) + 1
    runs = F.concat(_hashes(F.col("actual"), sizes, "actual", _part, step), _hashes(F.col("marked"), template_sizes, "marked", _part, step))
    worded = documents.select("doc_id", actual.alias("actual"), marked.alias("marked"))
    suspects = keep(join_small(worded.select("doc_id", F.explode(runs).alias("run")), parts, "run").select("doc_id").distinct(), final=True)
    closely = F.concat(
        F.transform(_hashes(F.col("actual"), sizes, "actual"), lambda r: F.struct(F.lit(0).alias("kind"), r.alias("run"))),
        *[F.transform(templates(F.col("valued"), n), lambda r: F.struct(F.lit(1).alias("kind"), r.alias("run"))) for n in template_sizes],
    )
    checked = join_small(documents.select("doc_id", "text"), suspects, "doc_id").select("doc_id", actual.alias("actual"), valued.alias("valued"))
    checked = checked.select("doc_id", F.inline(closely))
    found = join_small(checked, index.select("run", "class_id", F.get("items", F.lit(0)).alias("item_id")), "run")
    # A copy is found both ways; it counts once.
    found = found.groupBy("doc_id", "class_id", "item_id", "kind").agg(F.count("*").alias("n")).groupBy("doc_id", "class_id", "item_id").agg(F.max("n").alias("n_windows"))
    hits = keep(found, final=True)
    first = hits.groupBy("class_id").agg(F.min_by(F.struct("doc_id", "n_windows"), "doc_id").alias("first"))
    others = first.join(index.select("class_id", "items").where(F.size("items") > 1).dropDuplicates(["class_id"]), "class_id")
    others = others.select("first.doc_id", F.explode(F.slice("items", F.lit(2), F.size("items"))).alias("item_id"), "first.n_windows", "class_id")
    return hits.select("doc_id", "item_id", "n_windows", "class_id").union(others)


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, min_item_words: int = MIN_REMOVING_WORDS) -> DataFrame:
    """``documents`` without those that hold passages of benchmark items of at least
    ``min_item_words`` words; rows without a ``doc_id`` stay."""
    long_enough = benchmark.where(F.size(_split(_actual_words(F.col("text")))) >= min_item_words)
    found = contaminated_documents(documents, long_enough, window_words).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti")
