"""Removing passages that occur earlier in the corpus, in words or in bytes.

A window is a fixed number of consecutive symbols (words or bytes) of one document. A symbol is
removed if some window over it has the same content as a window that starts earlier: in a
document with a smaller id, or further up in the same one. All windows are judged on the input.

Comparing every window would mean moving each text many times over, so suffixes are grouped by a
short prefix that windows choose from their own content: the run of ``prefix`` symbols with the
smallest hash inside the window. Equal windows choose the same prefix at the same place. Then:

0. Set whole copies of earlier texts aside: they go completely.
1. Count every chosen prefix. One that occurs once belongs to windows that occur once.
2. Send only the windows with a repeated prefix to the group of that prefix. A group that is too
   large for one task is split; each part finds its first windows. These are dealt by their own
   content in a second step, so that only equal ones meet, however many share the prefix.
3. In a group, sort the windows; all but the first of equal ones are repeats.
4. Join the repeated spans of each document, and cut them out of its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from latentrec.llm.text import hash_pair

# Symbols looked at together; longer texts are read in overlapping stretches of this size.
_STRETCH = 1 << 22
_PLACE = np.uint64((1 << 24) - 1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
# A group's place is its first window's start and, in the lower bits, its number of windows: one
# column, as the places of all groups are shuffled.
_PLACE_BITS = 16
_MOST_WINDOWS = (1 << _PLACE_BITS) - 1


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    return x ^ (x >> np.uint64(29))


_BYTE_VALUES = _mixed(_mixed(np.arange(1, 257, dtype=np.uint64) * _ODD))


# One odd factor for each doubling of a run and one for joining runs of unlike length.
_FACTORS = _mixed(_mixed(np.arange(300, 364, dtype=np.uint64) * _ODD)) | np.uint64(1)


def run_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` symbols, summed up from runs of doubling length."""
    power, level, out, done = symbols, 0, None, 0
    while True:
        size = 1 << level
        if length & size:
            if out is None:
                out = power
            else:
                n = max(0, len(power) - done)
                out = out[:n] * _FACTORS[32 + level] + power[len(power) - n :]
            done += size
        if done == length:
            return _mixed(out)
        n = max(0, len(power) - size)
        power = power[:n] * _FACTORS[level] + power[len(power) - n :]
        level += 1


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


class Symbols:
    """What windows are made of, how long they are, and how long the prefix they choose."""

    def __init__(self, unit: str, window: int, prefix: int | None = None):
        if unit not in ("word", "byte"):
            raise ValueError("unit must be 'word' or 'byte'")
        if not 1 <= window <= _MOST_WINDOWS:
            raise ValueError(f"window must be 1 to {_MOST_WINDOWS}")
        self.unit, self.window, self.prefix = unit, window, prefix or 1 << max(0, (window * 2 // 5).bit_length() - 1)

    def split(self, text: str) -> list[bytes] | bytes:
        return text.encode().split() if self.unit == "word" else text.encode()

    def values(self, parts: list[bytes] | bytes) -> np.ndarray:
        if self.unit == "word":
            return np.fromiter((xxhash.xxh64_intdigest(w) for w in parts), np.uint64, len(parts))
        return _BYTE_VALUES[np.frombuffer(parts, np.uint8)]

    def groups(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Neighbouring windows that choose the same prefix: the prefix's hash, the first
        window's start and the number of windows."""
        found = []
        for at in range(0, max(0, len(values) - self.window + 1), _STRETCH):
            hashes = run_hashes(values[at : at + _STRETCH + self.window - 1], self.prefix)
            ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
            chosen = (_smallest(ranked, self.window - self.prefix + 1) & _PLACE).astype(np.int64)
            starts = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
            found.append((hashes[chosen[starts]].view(np.int64), starts + at, np.diff(np.r_[starts, len(chosen)])))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3

    def payload(self, parts: list[bytes] | bytes, starts: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """What a group needs to compare the given windows: bytes as they are, or the hashes of
        the windows of words."""
        if self.unit == "byte":
            return [parts[s : s + n + self.window - 1] for s, n in zip(starts, counts)]
        hashes = run_hashes(self.values(parts), self.window)
        return [hashes[s : s + n].tobytes() for s, n in zip(starts, counts)]

    def window_hashes(self, payloads: pa.Array, counts: np.ndarray) -> np.ndarray:
        """The hashes of all windows of a batch of payloads, one after the other."""
        offsets = np.frombuffer(payloads.buffers()[1], np.int32)[payloads.offset : payloads.offset + len(payloads) + 1]
        data = np.frombuffer(payloads.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        if self.unit == "word":
            return np.frombuffer(data.tobytes(), np.uint64)
        hashes = run_hashes(_BYTE_VALUES[data], self.window)
        return hashes[np.repeat(offsets[:-1] - offsets[0], counts) + _places(counts)]


def _places(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


_GROUPS = "doc_id long, version int, prefix long, place long"
_MEMBERS = "doc_id long, version int, prefix long, start int, windows int, parts int, payload binary"
_SEEN = "doc_id long, version int, prefix long, spans array<struct<start:int,end:int>>, firsts array<struct<hash:long,start:int>>"


def _batch(schema: str, columns: list) -> pa.RecordBatch:
    return pa.record_batch(columns, [c.split()[0] for c in schema.split(", ")][: len(columns)])


def _window_groups(symbols: Symbols):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            found = [symbols.groups(symbols.values(symbols.split("" if copy else t))) for t, copy in texts]
            if found:
                rows = np.repeat(np.arange(batch.num_rows), [len(f[0]) for f in found])
                prefix, start, windows = (np.concatenate(x) for x in zip(*found))
                yield _batch(_GROUPS, [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(prefix), pa.array(start << _PLACE_BITS | windows)])

    return read


def _members(symbols: Symbols):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            for i in range(batch.num_rows):
                if lists[i].is_valid:
                    prefix, place, parts = lists[i].values.flatten()
                    start, windows = place.to_numpy() >> _PLACE_BITS, place.to_numpy() & _MOST_WINDOWS
                    payload = symbols.payload(symbols.split(batch.column(2)[i].as_py()), start, windows)
                    row = pa.array(np.full(len(start), i))
                    spot = [pa.array(start.astype(np.int32)), pa.array(windows.astype(np.int32))]
                    yield _batch(_MEMBERS, [batch.column(0).take(row), batch.column(1).take(row), prefix, *spot, parts, pa.array(payload, pa.binary())])

    return read


def _repeats_in_groups(symbols: Symbols, split_only: bool = False):
    """Marks the windows that repeat an earlier one of their group, and lists the first windows of
    a part of a split group. Rows arrive sorted by group, document and start. Of a group that spans
    batches only its distinct windows are held. ``split_only`` passes over groups that are whole."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64)] + [np.zeros(0, np.int64)] * 4  # hash, prefix, doc_id, version, start
        for batch in batches:
            if split_only:
                batch = batch.filter(pa.compute.greater(batch.column(5), 1))
            if not batch.num_rows:
                continue
            doc, version, prefix, start, windows = (batch.column(i).to_numpy() for i in range(5))
            rows, place = np.repeat(np.arange(len(doc)), windows), _places(windows)
            own = [symbols.window_hashes(batch.column(6), windows), prefix[rows], doc[rows], version[rows], start[rows] + place]
            every = [np.concatenate(x) for x in zip(held, own)]
            _, first, which = np.unique(every[0], return_index=True, return_inverse=True)
            earlier = first[which]
            same_window = reduce(np.logical_and, (x[earlier] == x for x in every[2:]))
            seen = ((every[1][earlier] == every[1]) & ~same_window)[len(held[0]) :]
            held = [x[first][every[1][first] == prefix[-1]] for x in every]

            # Neighbouring repeats of a row make one span.
            at = np.flatnonzero(seen)
            opens = np.r_[True, (np.diff(at) > 1) | (np.diff(rows[at]) > 0)] if len(at) else np.zeros(0, bool)
            begin, end = at[opens], at[np.r_[opens[1:], True]] if len(at) else at
            spans = pa.StructArray.from_arrays(
                [pa.array((start[rows[begin]] + place[begin]).astype(np.int32)), pa.array((start[rows[begin]] + place[end] + symbols.window).astype(np.int32))], ["start", "end"]
            )
            offsets = np.searchsorted(rows[begin], np.arange(len(doc) + 1)).astype(np.int32)
            # Only first windows of a part of a split group are looked at again.
            left = np.flatnonzero(~seen & (batch.column(5).to_numpy() > 1)[rows])
            firsts = pa.StructArray.from_arrays([pa.array(own[0][left].view(np.int64)), pa.array(own[4][left].astype(np.int32))], ["hash", "start"])
            ends = np.searchsorted(rows[left], np.arange(len(doc) + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(offsets), spans), pa.ListArray.from_arrays(pa.array(ends), firsts)]
            yield _batch(_SEEN, [*(batch.column(i) for i in range(3)), *lists])

    return read


def mark_copies(texts: DataFrame) -> DataFrame:
    """``texts(doc_id, version, text)`` with ``copy``: true where a smaller ``doc_id`` has the same
    text, null elsewhere.

    The texts are dealt by document here, once; every later step that reads them or joins
    something to them finds them in place."""
    key = hash_pair(F.col("text"))
    hashed = texts.select("doc_id", "version", *key)
    first = hashed.groupBy("hash_a", "hash_b").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = hashed.join(first, ["hash_a", "hash_b"]).where("doc_id > first").select("doc_id", "version").distinct()
    return texts.join(copies.withColumn("copy", F.lit(True)), ["doc_id", "version"], "left")


def repeated_spans(texts: DataFrame, symbols: Symbols, group_rows: int = 50_000) -> DataFrame:
    """``doc_id, version, spans`` of the symbols to remove from texts that are no copies, for the
    result of ``mark_copies``. ``group_rows`` bounds the rows of a group that one task compares."""
    groups = texts.select("doc_id", "version", "text", "copy").mapInArrow(_window_groups(symbols), _GROUPS).where("doc_id is not null")
    # The counts are dealt by prefix already. Joined on another form of it they are dealt anew, and
    # Spark can split the hot keys of a join only where both sides are. Writing the counts out would
    # do so too, but the texts would be shuffled, and their shuffle kept on disk, twice. Only one
    # form is shipped with a group; the other follows from it.
    key = F.bitwise_not("prefix").alias("key")
    parts = F.ceil(F.col("n") / group_rows).cast("int").alias("parts")
    repeated = groups.groupBy("prefix").agg(F.count("*").alias("n")).where("n > 1").select(key, parts)
    found = groups.select("doc_id", "version", "place", key).join(repeated, "key")
    member = F.struct(F.bitwise_not("key").alias("prefix"), "place", "parts")
    wanted = found.groupBy("doc_id", "version").agg(F.collect_list(member).alias("wanted"))
    members = texts.join(wanted, ["doc_id", "version"], "left").select("doc_id", "version", "text", "wanted").mapInArrow(_members(symbols), _MEMBERS)

    part = F.pmod(F.xxhash64("doc_id", "version"), F.col("parts"))
    dealt = members.withColumn("part", part).repartition("prefix", "part").drop("part")
    # One task may hold several parts of a group; they are compared as one, in order of document.
    dealt = dealt.sortWithinPartitions("prefix", "doc_id", "version", "start")
    marked = dealt.mapInArrow(_repeats_in_groups(symbols), _SEEN)
    firsts = dealt.mapInArrow(_repeats_in_groups(symbols, split_only=True), _SEEN).select("doc_id", "version", "prefix", F.inline("firsts"))
    nth = F.row_number().over(Window.partitionBy("prefix", "hash").orderBy("doc_id", "version", "start"))
    span = F.struct("start", (F.col("start") + symbols.window).alias("end"))
    across = firsts.withColumn("nth", nth).where("nth > 1").select("doc_id", "version", F.array(span).alias("spans"))
    both = marked.select("doc_id", "version", "spans").union(across)
    return both.where(F.size("spans") > 0).groupBy("doc_id", "version").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def drop_repeats(documents: DataFrame, unit: str, window: int) -> DataFrame:
    """Remove from every text the words or bytes that lie in a window of ``window`` such units
    with an earlier equal.

    ``unit`` is 'word' (runs without ASCII white space; the words kept are joined by one space)
    or 'byte' (of the UTF-8 text). Returns ``doc_id, kept`` (binary, as bytes may be cut inside a
    character), ``n_units`` before, ``n_removed`` and ``n_spans`` (maximal removed runs) for every
    row; other columns are ignored. A null text counts as empty. Rows repeated exactly count as
    one document, so they do not remove each other; other rows that share a ``doc_id`` are
    documents of their own, in a fixed order. Rows without a ``doc_id`` are returned whole.
    """
    symbols = Symbols(unit, window)
    # Sixteen bits tell rows that share a doc_id apart, and travel with every window.
    version = F.xxhash64("text").bitwiseAND(0xFFFF).cast("int").alias("version")
    texts = mark_copies(documents.select(F.col("doc_id").cast("long"), version, F.coalesce("text", F.lit("")).alias("text")))
    gone = repeated_spans(texts, symbols)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, copy, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), batch.column(3)):
                parts = symbols.split(text)
                if copy and len(parts) >= window:
                    out.append((b"", len(parts), len(parts), 1))
                    continue
                keep, removed, runs, end = [], 0, 0, 0
                if spans.is_valid:
                    start, stop = (x.to_numpy() for x in spans.values.flatten())
                    order = np.argsort(start)
                    start, stop = start[order], np.maximum.accumulate(stop[order])
                    new = np.r_[True, start[1:] > stop[:-1]]
                    for s, e in zip(start[new].tolist(), stop[np.r_[new[1:], True]].tolist()):
                        keep.append(parts[end:s])
                        removed, runs, end = removed + e - s, runs + 1, e
                keep.append(parts[end:])
                out.append((b"".join(keep) if unit == "byte" else b" ".join(w for k in keep for w in k), len(parts), removed, runs))
            if out:
                kept, *counts = zip(*out)
                yield pa.record_batch([batch.column(0), pa.array(kept, pa.binary()), *(pa.array(c, pa.int64()) for c in counts)], ["doc_id", "kept", "n_units", "n_removed", "n_spans"])

    rows = texts.join(gone, ["doc_id", "version"], "left").select("doc_id", "text", "copy", "spans")
    return rows.mapInArrow(cut, "doc_id long, kept binary, n_units long, n_removed long, n_spans long")
