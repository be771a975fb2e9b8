"""Byte-level BPE encoding and decoding with segment trees.

Each piece of text has a segment tree over its byte positions.  A leaf holds the rank of
the pair that starts there, a node the smallest rank below it, leftmost on a tie.  A merge
takes the root and updates the merged position and its live neighbours, each in a
logarithmic number of steps, so a piece of n bytes takes O(n log n) even where it is one
endless word.  Trees of pieces of similar length are worked on side by side.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .text_chunks import SPLIT_PATTERN, ChunkEncoder, slices

NO_PAIR = np.iinfo(np.int64).max


class ByteBPE:
    """Encoder and decoder for a table of token ranks; a token's rank is its id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.base = ranks, max(ranks.values()) + 1
        self.tokens = [b""] * self.base
        for token, i in ranks.items():
            self.tokens[i] = token
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = sorted((ranks[t[:k]] * self.base + ranks[t[k:]], i) for t, i in ranks.items()
                       for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks)
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*pairs)) if pairs else (np.zeros(1, np.int64) - 1,) * 2
        self.split = regex.compile(SPLIT_PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

    @classmethod
    def from_file(cls, path: str) -> ByteBPE:
        """Read a rank file: a token in base 64 and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in (line.split() for line in lines if line.strip())})

    def pair_keys(self, left: np.ndarray, right: np.ndarray, place: np.ndarray, shift: int) -> np.ndarray:
        """Rank and place of the pairs, or NO_PAIR where they don't merge."""
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at] << shift | place, NO_PAIR)

    def merge(self, pieces: list[bytes], shift: int) -> list[bytes]:
        """Packed ids of pieces of 2 to 2**shift bytes."""
        width, many = 1 << shift, len(pieces)
        size = np.fromiter(map(len, pieces), np.int64, many)
        column = np.arange(width)
        live = column < size[:, None]
        ids = np.zeros((many, width + 1), np.int64)
        ids[:, :width][live] = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(column + 1, (many, 1))
        before = column - 1 + np.zeros((many, 1), np.int64)
        tree = np.full((many, 2 * width), NO_PAIR)
        row, col = np.nonzero(column < size[:, None] - 1)
        tree[row, width + col] = self.pair_keys(ids[row, col], ids[row, col + 1], col, shift)
        for level in reversed(range(shift)):
            tree[:, 1 << level:2 << level] = tree[:, 2 << level:4 << level].reshape(many, -1, 2).min(axis=2)
        # Flat views: a row's part of each array begins at its number times the row length.
        flat_ids, flat_tree, alive = ids.ravel(), tree.ravel(), live.ravel()
        after, before = after.ravel(), before.ravel()
        rows = np.arange(many)
        while len(rows := rows[(best := flat_tree[rows * 2 * width + 1]) != NO_PAIR]):
            best = best[best != NO_PAIR]
            at, at_ids, at_tree = rows * width, rows * (width + 1), rows * 2 * width + width
            here, merged = best & (width - 1), best >> shift
            gone = after[at + here]
            then = after[at + gone]
            flat_ids[at_ids + here] = merged
            alive[at + gone] = False
            after[at + here] = then
            inner = then < size[rows]
            before[(at + then)[inner]] = here[inner]
            prior = before[at + here]
            led = prior >= 0
            prior = np.where(led, prior, 0)
            flat_tree[at_tree + gone] = NO_PAIR
            flat_tree[at_tree + here] = np.where(
                inner, self.pair_keys(merged, flat_ids[at_ids + then], here, shift), NO_PAIR)
            flat_tree[(at_tree + prior)[led]] = self.pair_keys(
                flat_ids[(at_ids + prior)[led]], merged[led], prior[led], shift)
            node = np.concatenate([gone, here, prior]) + width
            root = np.tile(at_tree - width, 3)
            for _ in range(shift):
                node >>= 1
                below = root + 2 * node
                flat_tree[root + node] = np.minimum(flat_tree[below], flat_tree[below + 1])
        packed = ids[:, :width][live].astype("<u4").tobytes()
        ends = (np.cumsum(live.sum(axis=1)) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Packed ids of the distinct ``pieces``."""
        found, by_size = {b"": b""}, {}
        for piece in set(pieces):
            if piece in self.ranks:
                found[piece] = self.ranks[piece].to_bytes(4, "little")
            elif piece:
                by_size.setdefault((len(piece) - 1).bit_length(), []).append(piece)
        for shift, group in by_size.items():
            step = max(1, (1 << 16) >> shift)
            for at in range(0, len(group), step):
                part = group[at:at + step]
                found.update(zip(part, self.merge(part, shift)))
        return found

    def encode_chunks(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text; every match of the split pattern is encoded by itself."""
        words = [t.encode() if t[1:].isalpha() and t[0] == " " else None for t in texts]  # these are one match
        split = [[p.encode("utf-8", "replace") for p in self.split.findall(t)] for t, w in zip(texts, words) if w is None]
        found = self.encode_pieces([*filter(None, words), *(p for pieces in split for p in pieces)])
        rest = iter(split)
        return [b"".join(map(found.__getitem__, next(rest))) if w is None else found[w] for w in words]

    def decode(self, ids: bytes) -> bytes:
        return joined(self.tokens, ids)


def joined(tokens: list[bytes], ids: bytes) -> bytes:
    """The bytes that packed ids stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _bytes_column(docs: DataFrame, source: str, target: str, function) -> DataFrame:
    """``docs`` with binary ``target`` in place of ``source``; ``function`` gives for an
    Arrow array an iterator of (first row, packed values)."""
    schema = T.StructType([f for f in docs.schema if f.name not in (source, target)]
                          + [T.StructField(target, T.BinaryType())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = function()
        for batch in batches:
            kept = batch.select([f.name for f in schema][:-1])
            for start, values in work(batch.column(source)):
                part = kept.slice(start, len(values))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(values, pa.binary())], [f.name for f in schema])

    return docs.mapInArrow(scan, schema)


def encoded(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``ids_col`` in place of the text: its token ids, each a little-endian
    unsigned 32-bit integer.  Null and empty texts give no ids.  A column already named
    ``ids_col`` is replaced.  The rank file is read once on the driver."""
    ranks = docs.sparkSession.sparkContext.broadcast(ByteBPE.from_file(ranks_path).ranks)

    def work():
        encode = ChunkEncoder(ByteBPE(ranks.value).encode_chunks)

        def run(column):
            texts = [t or "" for t in column.to_pylist()]
            for a, b in slices(texts):
                yield a, encode(texts[a:b])
        return run

    return _bytes_column(docs, text_col, ids_col, work)


def decoded(tokens: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """``tokens`` with ``bytes_col``, the bytes that its ids stand for, in place of ``ids_col``."""
    table = tokens.sparkSession.sparkContext.broadcast(ByteBPE.from_file(ranks_path).tokens)

    def work():
        def run(column):
            for start in range(0, len(column), 500):
                yield start, [joined(table.value, ids) for ids in column.slice(start, 500).to_pylist()]
        return run

    return _bytes_column(tokens, ids_col, bytes_col, work)
