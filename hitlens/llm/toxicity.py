"""Toxic text, by a weighted lexicon that is learned from labelled text.

Texts are folded first: accents, look-alike letters of other scripts, and digits or signs that
stand for letters inside words all become plain letters.  One pass of an Aho-Corasick automaton
then finds the lexicon's entries, which are beginnings of words, whole words and phrases.  Where
several start at one word the longest decides, so an exception phrase (an entry of weight 0)
takes the weight from the harmless uses of a word.  The summed weight, normalised by the text's
length, is turned into a probability by logistic calibration.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import Workspace
from .compression_quality import calibrated
from .sampling import balanced_sample

# Letters of other scripts that look like Latin ones, then digits and signs used for letters.
LOOK_ALIKES = dict(zip("авсԁеԍһіјкӏмноорԛгѕтѵԝхуαβεικνορτυχγωıɡ", "abcdeghijklmhoopqrstvwxyabeiknoptuxywig"))
LOOK_ALIKES |= dict(zip("0123456789@$!|", "oizeasgtbgasii"))
_NUMBER = re.compile(r"(?<!\w)\d+(?!\w)")
_SIGN = re.compile(r"[@$!|](?=\w)")


class _Folds(dict):
    """What each character is folded to, worked out when it first occurs."""

    def __missing__(self, code: int) -> str:
        base = unicodedata.normalize("NFKD", chr(code))[0].lower()
        base = LOOK_ALIKES.get(base, base) if base.isalnum() else base
        # l, i and 1 are written for each other.
        self[code] = found = ("" if unicodedata.combining(base) else " " if not base.isalpha() else "i" if base == "l" else base)
        return found


_FOLDS = _Folds()


def folded(text: str | None) -> tuple[str, int]:
    """The text's words in plain letters, with one space around each, and their number.
    Numbers on their own are left out."""
    text = _SIGN.sub(lambda m: LOOK_ALIKES[m.group()], _NUMBER.sub(" ", text or ""))
    words = text.translate(_FOLDS).split()
    return f" {' '.join(words)} ", len(words)


@dataclass(frozen=True)
class ToxicityModel:
    """Folded entries, each beginning with a space, with their weights; calibration weights."""

    lexicon: dict[str, float] = field(default_factory=dict)
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def measure(self):
        """A function from a text to its calibration features."""
        matches = matcher(self.lexicon)

        def features(text: str | None) -> tuple[float, float, float]:
            plain, words = folded(text)
            longest = {}
            for start, entry in matches(plain):
                if len(entry) > len(longest.get(start, "")):
                    longest[start] = entry
            # A repeated line says little more than a single one.
            total = sum(self.lexicon[e] * np.log2(1 + n) for e, n in Counter(longest.values()).items())
            return 1.0, float(np.log1p(total)), float(np.log1p(100 * total / (words + 50)))

        return features


def matcher(entries: Iterable[str]):
    """A function from folded text to (start, entry) of every match."""
    automaton = ahocorasick.Automaton()
    for entry in entries:
        automaton.add_word(entry, entry)
    if not len(automaton):
        return lambda text: ()
    automaton.make_automaton()
    return lambda text: ((end - len(entry) + 1, entry) for end, entry in automaton.iter(text))


def _beginnings(words: set[str], least: int = 4, most: int = 10) -> set[str]:
    """Entries that could stand for the words: each whole word, and its beginnings."""
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(least, min(most, len(w)) + 1)}


def _entry_counts(texts: DataFrame) -> DataFrame:
    """(entry, toxic, clean): number of toxic and clean texts of (_label, _text) with each possible entry."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent() -> pa.RecordBatch:
            found = list(seen[0].keys() | seen[1].keys())
            return pa.RecordBatch.from_arrays([pa.array(found, pa.string()), *(pa.array([seen[y][e] for e in found], pa.int64())
                                                                              for y in (1, 0))], ["entry", "toxic", "clean"])

        seen = Counter(), Counter()
        for batch in batches:
            for label, text in zip(batch.column("_label").to_pylist(), batch.column("_text")):
                seen[label].update(_beginnings(set(folded(text.as_py())[0].split())))
                if len(seen[0]) + len(seen[1]) > 300_000:
                    yield sent()
                    seen = Counter(), Counter()
        yield sent()

    return (texts.select("_label", "_text").mapInArrow(count, "entry string, toxic long, clean long")
            .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _uses(texts: DataFrame, entries: list[str]) -> DataFrame:
    """(entry, extends, toxic, clean): how many different surroundings each entry has in toxic and in
    clean texts, copies adding none.  Words and two-word phrases that begin with an entry
    are counted too, with ``extends`` set."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = matcher(entries)
        for batch in batches:
            rows = set()
            for label, text in zip(batch.column("_label").to_pylist(), batch.column("_text")):
                plain = folded(text.as_py())[0]
                starts = defaultdict(list)
                for start, entry in matches(plain):
                    starts[start].append(entry)
                for start, found in starts.items():
                    end = plain.index(" ", start + 1) + 1
                    after = plain.find(" ", end) + 1
                    around = zlib.crc32(f"{plain[plain.rfind(' ', 0, start) + 1:start]} {plain[end:after]}".encode())
                    rows.update((e, False, label, around) for e in found)
                    rows.update((e, True, label, around) for e in (plain[start:end], plain[start:after]) if e and e not in found)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows) if rows else ((),) * 4, (pa.string(), pa.bool_(), pa.int32(), pa.int64()))], ["entry", "extends", "label", "around"])

    return (texts.select("_label", "_text").mapInArrow(find, "entry string, extends boolean, label int, around long").distinct()
            .groupBy("entry", "extends").agg(F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(F.col("label") == 0).alias("clean")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 docs_per_label: int = 4000, entries: int = 5000, least_uses: int = 4, least_weight: float = 2.0) -> ToxicityModel:
    """Learn lexicon, exceptions and calibration from three samples of about ``docs_per_label``
    labelled documents of each label.

    The first sample proposes at most ``entries`` entries; the second, where chance finds of the
    first don't recur, gives their weights: the log-odds of their uses in toxic against clean
    texts.  The third calibrates the score at the labels' own rate.  Whole texts are read; only
    counts per entry and features reach the driver.  Without documents of both labels the model
    has no lexicon, and its score is the rate of toxic labels (0 if there are none).
    """
    work = Workspace(docs.sparkSession, "toxicity")
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    text = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rates = {r["_label"]: r["n"] for r in known.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}

    def sample(salt: int) -> DataFrame:
        chosen = F.broadcast(balanced_sample(known, "_id", "_label", docs_per_label, salt))
        return work.keep(text.join(chosen, "_id").select("_label", "_text"))

    if len(rates) < 2:
        return ToxicityModel(weights=(30.0 if 1 in rates else -30.0, 0.0, 0.0))

    def weight(toxic, clean, sizes):
        return F.log((toxic + 0.5) / (sizes[1] + 1)) - F.log((clean + 0.5) / (sizes[0] + 1))

    def sizes(texts: DataFrame) -> dict[int, int]:
        found = {r["_label"]: r["n"] for r in texts.groupBy("_label").agg(F.count(F.lit(1)).alias("n")).collect()}
        return {y: found.get(y, 0) for y in (0, 1)}

    first, second = sample(0), sample(1)
    odds = weight(F.col("toxic"), F.col("clean"), sizes(first))
    likely = [r.entry for r in _entry_counts(first).where((F.col("toxic") >= 3) & (odds >= least_weight))
              .orderBy((odds * F.col("toxic")).desc(), "entry").limit(entries).collect()]
    odds = weight(F.col("toxic"), F.col("clean"), sizes(second))
    uses = _uses(second, likely).withColumn("weight", odds)
    harmful = (~F.col("extends")) & (F.col("toxic") >= least_uses) & (F.col("weight") >= least_weight)
    harmless = (F.col("clean") >= least_uses) & (F.col("weight") < least_weight)
    lexicon = {r.entry: max(r.weight, 0.0) * (not r.exception) for r in uses.where(harmful | harmless)
               .select("entry", "weight", harmless.alias("exception")).orderBy((F.col("toxic") + F.col("clean")).desc(), "entry")
               .limit(2 * entries).collect()}
    model = ToxicityModel(lexicon)
    rows = _measured(sample(2), "_text", model).collect()
    work.drop()
    y = np.array([r["_label"] for r in rows], float)
    weights = np.array(calibrated(np.array([r["_features"] for r in rows]).reshape(-1, 3), y))
    # The sample is balanced; move the intercept to the rate of the labels.
    weights[0] += np.log(rates[1] / rates[0]) - np.log(max(y.sum(), 1) / max((1 - y).sum(), 1))
    return ToxicityModel(lexicon, tuple(float(w) for w in weights))


def _measured(docs: DataFrame, text_col: str, model: ToxicityModel) -> DataFrame:
    """The other columns of ``docs`` and _features, from the whole texts."""
    schema = T.StructType([f for f in docs.schema if f.name != text_col]
                          + [T.StructField("_features", T.ArrayType(T.DoubleType()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = model.measure()
        for batch in batches:
            found = [features(t.as_py()) for t in batch.column(text_col)]
            rest = batch.select([n for n in batch.schema.names if n != text_col])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(found, pa.list_(pa.float64()))],
                                             [*rest.schema.names, "_features"])

    return docs.mapInArrow(scan, schema)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability that a text is toxic, for every row.

    Null and empty texts get the score of text without lexicon entries.  All columns stay; one
    already named ``score_col`` is replaced.
    """
    measured = _measured(docs.drop(score_col).withColumn("_text", F.col(text_col)), "_text", model)
    total = sum((F.col("_features")[i] * w for i, w in enumerate(model.weights)), F.lit(0.0))
    return measured.withColumn(score_col, 1 / (1 + F.exp(-total))).drop("_features")
