"""Words that are spelling variants of more frequent ones.

Letters are hashed to a few symbols.  Two words one edit apart are then equal or one edit
apart in the reduced alphabet too, and there a word has few neighbours: all of them are
generated and joined to the reduced vocabulary.  The words met that way are compared in their
own spelling.  Reduced words are handled as 64-bit hashes, so a word of a million letters costs
a few numbers per letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import Workspace

RUN = re.compile("[A-Za-zÀ-ÿ]+")
SYMBOLS = 8
# Letters by how frequent they are in European languages, dealt out to the symbols in turn.
FREQUENT_FIRST = "eanirtsolduchmgpbfvkwzyjxq"
_SYMBOL = (np.arange(256) % SYMBOLS).astype(np.uint64)
_SYMBOL[[ord(c) for c in FREQUENT_FIRST]] = np.arange(len(FREQUENT_FIRST)) % SYMBOLS
BASE = np.uint64(0x9E3779B97F4A7C15)


def word_counts(docs: DataFrame, text_col: str = "text", most: int = 200_000) -> DataFrame:
    """(word, n) over whole texts: runs of Latin letters with A-Z lower-cased.  Tasks add up
    their own texts first, ``most`` different words at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(seen: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())],
                                              ["word", "n"])

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(RUN.findall((text.as_py() or "").encode("utf-8", "replace").lower().decode()))
                if len(seen) > most:
                    yield sent(seen)
                    seen = Counter()
        yield sent(seen)

    return docs.select(text_col).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Spread the hash over all bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


class ReducedWords:
    """Reduced forms of words of one length, as polynomial hashes."""

    def __init__(self, words: list[str]):
        length = len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)
        self.symbols = _SYMBOL[codes % 256]
        self.powers = np.ones(length + 2, np.uint64)
        self.powers[1:] = np.multiply.accumulate(np.full(length + 1, BASE))
        terms = (self.symbols + np.uint64(1)) * self.powers[length - 1::-1][:length]
        ends = np.zeros((len(words), length + 1), np.uint64)
        np.cumsum(terms[:, ::-1], axis=1, out=ends[:, 1:])
        self.rest = ends[:, ::-1]  # hash of the symbols from each place on
        self.before = self.rest[:, :1] - self.rest  # of those before it, at their own places
        self.keys = _mixed(self.rest[:, 0])

    def neighbours(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(which of the words, hash) of every reduced form at most one edit away, each once."""
        count, length = self.symbols.shape
        each = np.arange(count)
        yield each, self.keys
        low = self.powers[length - 1::-1][:length]
        differs = np.ones((count, length), bool)  # of equal symbols in a row, delete the last
        differs[:, :-1] = self.symbols[:, :-1] != self.symbols[:, 1:]
        # Symbols before a deleted one move down a place: divide by the base, modulo 2^64.
        shorter = self.before[:, :length] * np.uint64(pow(int(BASE), -1, 1 << 64)) + self.rest[:, 1:]
        yield np.nonzero(differs)[0], _mixed(shorter[differs])
        for symbol in range(SYMBOLS):
            s = np.uint64(symbol + 1)
            other = self.symbols != symbol
            yield np.nonzero(other)[0], _mixed((self.before[:, :length] + s * low + self.rest[:, 1:])[other])
            # Next to an equal symbol, insert only behind it.
            places = np.column_stack([other, np.ones(count, bool)])
            longer = self.before * BASE + s * self.powers[length::-1][:length + 1] + self.rest
            yield np.nonzero(places)[0], _mixed(longer[places])


def _by_length(words: list[str], most: int = 1 << 18) -> Iterator[tuple[np.ndarray, ReducedWords]]:
    """Places in ``words`` and reduced forms, for words of one length and about ``most`` letters at a time."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths > 0]):
        at = np.nonzero(lengths == length)[0]
        step = max(1, most // int(length))
        for i in range(0, len(at), step):
            yield at[i:i + step], ReducedWords([words[j] for j in at[i:i + step]])


def _with_keys(words: DataFrame) -> DataFrame:
    """``words`` with key, the hash of the reduced form."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.zeros(len(batch), np.uint64)
            for at, reduced in _by_length(batch.column("word").to_pylist()):
                keys[at] = reduced.keys
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], ["word", "n", "key"])

    return words.select("word", "n").mapInArrow(reduce, "word string, n long, key long")


def _known_keys(words: DataFrame, bits: int) -> np.ndarray:
    """A bitmap of the keys' lowest ``bits`` bits.  Its size is fixed; more words only mean that
    it rules out fewer neighbours."""
    low = F.col("key").bitwiseAND((1 << bits) - 1) + 1
    parts = (words.groupBy(F.bitmap_bucket_number(low).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(low)).alias("bitmap")).collect())
    known = np.zeros(max(1 << bits, 1 << 15) // 8, np.uint8)
    for r in parts:
        known[(r.part - 1) * 4096:r.part * 4096] = np.frombuffer(r.bitmap, np.uint8)
    return known


def _neighbour_keys(words: DataFrame, bits: int) -> DataFrame:
    """(word, n, key) for every neighbour of a word's reduced form that some word may have."""
    known = words.sparkSession.sparkContext.broadcast(_known_keys(words, bits))

    def generate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, mask = known.value, np.uint64((1 << bits) - 1)
        for batch in batches:
            for at, reduced in _by_length(batch.column("word").to_pylist()):
                for which, keys in reduced.neighbours():
                    low = keys & mask
                    hit = (bitmap[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    rows = pa.array(at[which[hit]])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("word").take(rows), batch.column("n").take(rows), pa.array(keys[hit].view(np.int64))],
                        ["word", "n", "key"])

    return words.select("word", "n").mapInArrow(generate, "word string, n long, key long")


def near_words(words: DataFrame, bits: int = 27) -> DataFrame:
    """Per word of ``words`` (word, n; each word once) with words one edit away: word, n_near, how
    many there are, and best, the one of largest n as (-n, word)."""
    others = words.select("key", F.col("word").alias("other"), F.col("n").alias("other_n"))
    return (_neighbour_keys(words, bits).join(others, "key")
            .where(F.levenshtein("word", "other", 1) == 1)
            .groupBy("word", "n").agg(F.count_distinct("other").alias("n_near"),
                                      F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best")))


def _roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """(word, root): where the chain of ``forms`` (word, form) from each word ends.  Every step
    doubles the length followed."""
    roots = work.keep(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        step = work.keep(roots.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"),
                                                                    F.col("_next").isNotNull().alias("moved")))
        if step.where("moved").isEmpty():
            return roots
        roots = step.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3,
                      times: int = 2) -> DataFrame:
    """One row per word of the whole texts with at least ``least_length`` letters and
    ``least_count`` occurrences: word, form, root, n, n_near, form_n.

    A word's form is the most frequent word one edit away (ties: the smallest), if that is at
    least ``times`` as frequent (2 or more); root is where following forms ends.  Words without
    a form are their own root.  Null and empty texts have no words; repeated rows count as
    often as they occur; an empty table gives an empty result.  Only ``text_col`` is read.
    """
    work = Workspace(docs.sparkSession, "spelling")
    counted = word_counts(docs, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = work.keep(_with_keys(counted))
    near = work.keep(near_words(words))
    form_n = -F.col("best.n")
    forms = near.where(form_n >= times * F.col("n")).select("word", F.col("best.word").alias("form"), form_n.alias("form_n"))
    return (words.select("word", "n").join(near.select("word", "n_near"), "word", "left").join(forms, "word", "left")
            .join(_roots(forms, work), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
