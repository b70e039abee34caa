"""Packing tokenised documents into training sequences of several context sizes."""

from __future__ import annotations

import os
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIERS = (512, 1024, 2048, 4096)
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context int, step_group long"
)
# Words whose ids one worker process remembers; beyond it the process starts afresh.
_REMEMBERED_WORDS = 2_000_000


def _byte_characters() -> str:
    """The character that byte-level vocabularies write for each byte: printable Latin-1
    characters stand for themselves, the other bytes for the characters from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


@cache
def word_encoder(tokenizer_file: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids as little-endian unsigned 32-bit bytes.

    For byte-level vocabularies with lower-cased words and word ends, whose ids of a text are
    its words' ids in a row. Each distinct word is encoded once per worker process.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    model, characters = tokenizer.model, _byte_characters()
    known: dict[bytes, bytes] = {}

    def packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def merged(letters: str) -> bytes:
        """The ids of a run of lower-case letters, which needs no normalising or splitting."""
        tokens = model.tokenize(letters if letters.isascii() else letters.encode().decode("latin-1").translate(characters))
        return packed([t.id for t in tokens])

    def ids_of(word: bytes) -> bytes:
        text = word.decode()
        body = text.rstrip(punctuation)
        letters = body.lower()  # as the tokenizer does, but for capital sigma, which Python fits to its place
        if not letters.isalpha() or "\u03a3" in body or not is_normalized("NFC", body):
            return packed(tokenizer.encode(text, add_special_tokens=False).ids)
        if letters == text:
            return merged(letters)
        ids = b""
        for part, ids_of_part in ((letters, merged), (text[len(body) :], lambda x: packed(tokenizer.encode(x, add_special_tokens=False).ids))):
            if part:
                if (key := part.encode()) not in known:
                    known[key] = ids_of_part(part)
                ids += known[key]
        return ids

    def encode(texts: list[str]) -> list[bytes]:
        if len(known) > _REMEMBERED_WORDS:
            known.clear()
        split = [t.encode().split() for t in texts]
        for word in set().union(*split).difference(known):
            known[word] = ids_of(word)
        return [b"".join(map(known.__getitem__, ws)) for ws in split]

    return encode


class Packer:
    """Packs pieces of documents into windows of a few sizes, for one task.

    A document is cut into full windows of the longest size; what is left goes to the
    smallest tier that holds it. Each tier's pieces wait until a window can be filled to the
    last token: the piece itself first, then the longest waiting pieces of shorter tiers that
    fit the gap, and at last one of them cut to size. Only the last window of a task is
    padded. Finished windows of one size are sorted by attention cost (the sum of squared
    piece lengths) and dealt into step groups of ``group`` windows, so that the windows one
    training step runs side by side take equally long.
    """

    def __init__(self, first_id: int, tiers: tuple[int, ...] = TIERS, group: int = 8, waiting_tokens: int = 1 << 20):
        self.tiers, self.group, self.most = sorted(tiers), group, waiting_tokens
        self.waiting: list[list[tuple]] = [[] for _ in tiers]  # per tier, by length: (length, doc, start)
        self.tokens = 0
        self.next_id = self.next_group = first_id
        self.ready: dict[int, list] = defaultdict(list)

    def add(self, doc, n_tokens: int) -> None:
        longest = self.tiers[-1]
        full = n_tokens - n_tokens % longest
        for start in range(0, full, longest):
            self._close([(longest, doc, start)], longest)
        if full < n_tokens:
            self._wait((n_tokens - full, doc, full))
        if self.tokens > self.most:
            self._pack(self.most // 2)

    def _wait(self, piece: tuple) -> None:
        at = self.waiting[bisect_left(self.tiers, piece[0])]
        at.insert(bisect_right(at, piece[0], key=lambda p: p[0]), piece)
        self.tokens += piece[0]

    def _take(self, most: int) -> tuple | None:
        """The longest waiting piece of at most ``most`` tokens."""
        for at in reversed(self.waiting[: bisect_left(self.tiers, most) + 1]):
            if i := bisect_right(at, most, key=lambda p: p[0]):
                self.tokens -= at[i - 1][0]
                return at.pop(i - 1)
        return None

    def _cut(self, size: int) -> tuple | None:
        """``size`` tokens off the shortest waiting piece that is longer than that."""
        for at in self.waiting[bisect_left(self.tiers, size) :]:
            if (i := bisect_right(at, size, key=lambda p: p[0])) < len(at):
                length, doc, start = at.pop(i)
                self.tokens -= length
                self._wait((length - size, doc, start + size))
                return (size, doc, start)
        return None

    def _pack(self, down_to: int) -> None:
        """Fill windows, tier by tier in turn, until ``down_to`` tokens wait."""
        while self.tokens > max(down_to, self.tiers[-1]):
            for size, at in zip(reversed(self.tiers), reversed(self.waiting)):
                if at and self.tokens >= size:
                    first = at.pop()
                    self.tokens -= first[0]
                    self._fill([first], size)

    def _fill(self, pieces: list[tuple], size: int) -> None:
        gap = size - sum(p[0] for p in pieces)
        while gap and (piece := self._take(gap) or self._cut(gap)):
            pieces.append(piece)
            gap -= piece[0]
        self._close(pieces, size)

    def _close(self, pieces: list[tuple], size: int) -> None:
        self.ready[size].append((sum(p[0] ** 2 for p in pieces), self.next_id, pieces))
        self.next_id += 1

    def finished(self, last: bool = False) -> Iterator[tuple]:
        """(piece, sequence id, offset, context size, step group) of all full step groups;
        with ``last``, of everything that is left."""
        if last:
            self._pack(0)
            if self.tokens:
                self._fill([], self.tiers[-1])
        for size, windows in self.ready.items():
            if last or len(windows) >= 64 * self.group:
                windows.sort()
                for i in range(0, len(windows), self.group):
                    for _, sequence, pieces in windows[i : i + self.group]:
                        offset = 0
                        for piece in pieces:
                            yield piece, sequence, offset, size, self.next_group
                            offset += piece[0]
                    self.next_group += 1
                windows.clear()


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 2, tiers: tuple[int, ...] = TIERS) -> DataFrame:
    """Pack every document's tokens (its ids, then ``end_id``) into sequences of the sizes in
    ``tiers``, one output row per piece.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece), ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers), ``doc_tokens``,
    ``sequence_id``, ``offset`` (place in the sequence), ``context`` (the tier's size) and
    ``step_group``. A null or empty text is a document of the end id alone. Repeated rows are
    packed as often as they occur; a null ``doc_id`` stays null; other columns are ignored.

    Each task packs the rows it reads, so nothing is shuffled and memory is bounded by the
    pieces that wait. At most one sequence per task is padded. A lost task packs the same rows
    into the same sequences again, because ids come from its partition number.
    """
    file = os.fspath(tokenizer_file)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = word_encoder(file)
        end = np.array([end_id], "<u4").tobytes()
        packer = Packer(TaskContext.get().partitionId() << 40, tiers)
        ids: dict[int, list] = {}  # row number: doc_id, ids, tokens not yet written
        row = 0

        def write(last: bool = False) -> Iterator[pa.RecordBatch]:
            out = []
            for (length, at, start), sequence, offset, size, group in packer.finished(last):
                doc = ids[at]
                piece = doc[1][4 * start : 4 * (start + length)]
                out.append((doc[0], start, length, zlib.crc32(piece), len(doc[1]) // 4, sequence, offset, size, group))
                doc[2] -= length
                if not doc[2]:
                    del ids[at]
            if out:
                types = [pa.int64()] * 7 + [pa.int32(), pa.int64()]
                names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                for doc_id, tokens in zip(part.column(0).to_pylist(), encode(part.column(1).to_pylist())):
                    tokens += end
                    ids[row] = [doc_id, tokens, len(tokens) // 4]
                    packer.add(row, len(tokens) // 4)
                    row += 1
                yield from write()
        yield from write(last=True)

    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(pack, PIECE_SCHEMA)
