"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latentrec.llm.components import connected_components
from latentrec.plans.lineage import Materializer

_BYTES = 8
# Above this many members, a posting list looks its neighbours up instead of comparing pairs.
_COMPARED_MEMBERS = 256


def simhash(text: str, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text: a bit is set where over half of the shingle hashes have
    it. A-Z are lower-cased, words are runs without ASCII white space, a text of fewer words is
    one shingle, and a text without words has fingerprint 0."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of every row; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([simhash(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def _close_pairs(prints: np.ndarray, lists: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of members of one list that differ in at most ``max_bits`` bits. ``lists``
    holds the ascending list number of each member."""
    starts = np.flatnonzero(np.r_[True, lists[1:] != lists[:-1]])
    sizes = np.diff(np.r_[starts, len(lists)])
    short = np.repeat(sizes <= _COMPARED_MEMBERS, sizes)
    at = np.flatnonzero(short)
    for apart in range(1, int(sizes[sizes <= _COMPARED_MEMBERS].max(initial=1))):
        left, right = at[:-apart], at[apart:]
        near = (lists[left] == lists[right]) & (np.bitwise_count(prints[left] ^ prints[right]) <= max_bits)
        yield left[near], right[near]
    for start, size in zip(starts[sizes > _COMPARED_MEMBERS], sizes[sizes > _COMPARED_MEMBERS]):
        order = start + np.argsort(prints[start : start + size])
        members = prints[order]
        free = [b for b in range(64) if ((members ^ members[0]) >> np.uint64(b) & np.uint64(1)).any()]
        for bits in range(1, max_bits + 1):
            for flipped in combinations(free, bits):
                other = members ^ np.uint64(sum(1 << b for b in flipped))
                found = np.searchsorted(members, other).clip(max=size - 1)
                hit = (members[found] == other) & (members < other)
                yield order[hit], order[found[hit]]


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between the ids of fingerprints that differ in 1 to ``max_bits`` bits.

    ``prints`` has distinct ``fingerprint`` values and an ``id`` each. Fingerprints that differ
    in at most d bits share at least 8 - d of their 8 bytes in place. So the inverted index has
    a posting list for every choice of 8 - d byte positions and their values: two fingerprints
    meet in one exactly when their count of shared bytes reaches that minimum, which spares
    counting the pairs that share a single byte. Those that meet are verified bit by bit.

    A list's members differ in d bytes only: it holds at most 256^d of them, and each has at most
    as many links as there are ways to flip d of 8 d bits, however many copies the corpus has.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3: with more, too few bytes stay the same to index")
    masks = [sum(0xFF << 8 * b for b in kept) for kept in combinations(range(_BYTES), _BYTES - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])
    postings = (
        prints.select("fingerprint", "id", F.posexplode(keys).alias("positions", "bytes"))
        .groupBy("positions", "bytes").agg(F.collect_list(F.struct("fingerprint", "id")).alias("members"))
        .where(F.size("members") > 1)
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            members = batch.column(0)
            found, ids = (x.to_numpy() for x in members.flatten().flatten())
            found = found.view(np.uint64)
            lists = np.repeat(np.arange(batch.num_rows), np.diff(members.offsets.to_numpy()))
            for a, b in _close_pairs(found, lists, max_bits):
                if len(a):
                    yield pa.record_batch([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    return postings.select("members").mapInArrow(verify, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable by links, the document's own
    included. ``fingerprint`` is written as 16 hexadecimal digits. Null and empty texts share
    fingerprint 0 and are linked like others. Rows that share a ``doc_id`` are fingerprinted each
    and join their groups; a row without ``doc_id`` takes its group's id but links nothing.

    Copies have one fingerprint, so a group of any size enters the search as one row.
    """
    keep = Materializer(documents.sparkSession, cut_every=1)
    found = keep(fingerprints(documents, shingle_words), final=True)
    prints = keep(found.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), final=True)
    same_id = found.where("doc_id is not null").join(prints, "fingerprint").where("doc_id <> id")
    repeated = found.groupBy("doc_id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).where("x <> y").select("doc_id")
    links = close_fingerprints(prints.where("id is not null"), max_bits)
    links = links.union(same_id.join(repeated, "doc_id").select("doc_id", "id"))
    groups = connected_components(links).withColumnRenamed("node", "id")
    named = prints.join(groups, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return found.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def one_per_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``documents`` without near duplicates: of each group the smallest ``doc_id`` stays, with
    all its rows and columns, and so do rows without a ``doc_id``."""
    groups = near_duplicate_groups(documents.select("doc_id", "text"), shingle_words, max_bits)
    return documents.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")
