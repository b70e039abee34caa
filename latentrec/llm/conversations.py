"""Collapsing logged conversation snapshots and rendering what remains for chat training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_TEMPLATE = "<|im_start|>{role}\n{text}<|im_end|>\n"


def _turn(template: str, role: Column, text: Column) -> Column:
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")
    return F.concat(F.lit(before), role, F.lit(between), text, F.lit(after))


def collapse_snapshots(conversations: DataFrame) -> DataFrame:
    """Keep only conversations that no longer conversation starts with.

    Chat logs are often saved again after every turn, so most entries are the beginning of a
    later one. Each turn is hashed with its place, and the running combination of a
    conversation's hashes names each of its beginnings. A conversation whose whole content
    equals a proper beginning of another is dropped; of equal ones the smallest ``conv_id``
    stays.

    ``conversations`` has ``conv_id, turn, role, text``, other columns are ignored. Returns
    ``conv_id`` and ``turns`` (role and text in order). Turns are ordered by number, ties by
    role and text; rows repeated exactly count once; a null role or text counts as empty; rows
    without a ``conv_id`` form one conversation.

    Beginnings and whole conversations are reduced to distinct hashes before they meet, so a
    first turn or a conversation that is logged everywhere is one row in the join.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    logged = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_set(row)).alias("turns"))

    up_to_here = Window.partitionBy("conv_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    hashed = F.transform("turns", lambda t, i: F.struct(F.xxhash64(i, t["role"], t["text"]).alias("a"), F.xxhash64(F.lit(1), i, t["role"], t["text"]).alias("b")))
    beginnings = logged.select("conv_id", F.size("turns").alias("n"), F.posexplode(hashed).alias("at", "h")).select(
        "conv_id", "n", (F.col("at") + 1).alias("length"),
        F.bit_xor("h.a").over(up_to_here).alias("hash_a"), F.bit_xor("h.b").over(up_to_here).alias("hash_b"),
    )
    key = ["length", "hash_a", "hash_b"]
    whole = beginnings.where("length = n").groupBy(*key).agg(F.min("conv_id").alias("kept_id"))
    maximal = whole.join(beginnings.where("length < n").select(*key).distinct(), key, "left_anti").select("kept_id")
    return logged.join(maximal, F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi").select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns")
    )


def render_chat(conversations: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """``conv_id, n_turns, chat``: the turns of each row of ``collapse_snapshots`` written with
    ``template``. A turn that contains the template's own markers has them broken up by a
    space, so that no text can open or close a turn."""
    markers = [m for m in template.replace("{role}", "\n").replace("{text}", "\n").split("\n") if m]

    def safe(text: Column) -> Column:
        for m in markers:
            text = F.replace(text, F.lit(m), F.lit(f"{m[0]} {m[1:]}"))
        return text

    turns = F.transform("turns", lambda t: _turn(template, safe(t["role"]), safe(t["text"])))
    return conversations.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.array_join(turns, "").alias("chat"))
