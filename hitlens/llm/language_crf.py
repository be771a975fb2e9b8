"""Language of every word by a linear-chain conditional random field.

Words are runs of letters.  A word's features are its letter trigrams, its affixes of two
and three letters and the word itself, each with a weight per language; transition weights
between neighbouring words are learned with them.  Forward-backward gives each word's
language probabilities in its context, so switches inside a text are found, and short
words that several languages share follow their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .sampling import balanced_sample, window_of
from .text_chunks import slices

UNDETERMINED = "und"
CHAIN = 64  # words whose labels are inferred together
BUCKETS = 1 << 17


def letter_codes() -> np.ndarray:
    """Lower-case code of every letter, zero for all other characters."""
    table = np.zeros(0x110000, np.int32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            table[i] = ord(c.lower()[0])
    return table


def _bucket(*parts: np.ndarray) -> np.ndarray:
    mixed = np.zeros_like(parts[0])
    for part in parts:
        mixed = (mixed + part) * 0x2545F4914F6CDD1D
    return (mixed >> 40) & (BUCKETS - 1)


def words_of(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of the texts' words: text number, first letter and number of trigrams; and the features:
    one row of trigram buckets for each letter, then three for each word (affixes, word)."""
    joined = "\n\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass")
    code = letters[np.frombuffer(joined, "<u4")].astype(np.int64)
    is_letter = code > 0
    starts = np.flatnonzero(is_letter[1:] & ~is_letter[:-1]) + 1
    ends = np.flatnonzero(~is_letter[1:] & is_letter[:-1]) + 1
    begins = np.cumsum([2, *(len(t) + 2 for t in texts)])
    text = np.searchsorted(begins, starts, "right") - 1
    at = np.flatnonzero(is_letter)
    trigrams = _bucket(code[at - 1], code[at], code[at + 1])
    size = ends - starts
    first = np.cumsum(size) - size
    place = np.arange(len(at)) - np.repeat(first, size)
    with np.errstate(over="ignore"):
        whole = np.add.reduceat(code[at] * (2 * place + 3) ** 5, first) if len(at) else first
    affixes = np.stack([_bucket(np.full_like(starts, 1), code[starts], code[starts + 1], code[np.minimum(starts + 2, ends)]),
                        _bucket(np.full_like(starts, 2), code[ends - 1], code[ends - 2], code[np.maximum(ends - 3, starts - 1)]),
                        _bucket(np.full_like(starts, 3), whole)], axis=1)
    return text, first, trigrams, affixes


def evidence(weights: np.ndarray, first: np.ndarray, trigrams: np.ndarray, affixes: np.ndarray) -> np.ndarray:
    """Score of each word in each language without its context."""
    if not len(first):
        return np.zeros((0, weights.shape[1]), weights.dtype)
    return np.add.reduceat(weights[trigrams], first, axis=0) + weights[affixes].sum(axis=1)


def forward_backward(scores: np.ndarray, size: np.ndarray, moves: np.ndarray,
                     learning: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities [chain, place, label] and, if ``learning``, expected transitions.

    ``scores`` has that shape, ``size`` the chains' lengths, ``moves`` the transition scores.
    """
    chains, places, labels = scores.shape
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves)
    ahead = np.empty_like(local)
    now = np.full((chains, labels), 1 / labels, local.dtype)
    for t in range(places):
        now = (now @ step if t else now) * local[:, t]
        now /= now.sum(axis=1, keepdims=True)
        ahead[:, t] = now
    back = np.ones((chains, labels), local.dtype)
    transitions = np.zeros((labels, labels))
    for t in range(places - 1, -1, -1):
        if t < places - 1:
            inner = size > t + 1
            later = local[:, t + 1] * back
            if learning:
                alpha = ahead[:, t]
                total = ((alpha @ step) * later).sum(axis=1, keepdims=True)
                transitions += step * (alpha[inner].T @ (later / total)[inner])
            back = np.where(inner[:, None], later @ step.T, 1)
            back /= back.sum(axis=1, keepdims=True)
        ahead[:, t] *= back
    return ahead / ahead.sum(axis=2, keepdims=True), transitions


def in_chains(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut each text's words into chains: chain and place of every word, and chain sizes."""
    if not len(text):
        return text, text, text
    start = np.flatnonzero(np.diff(text, prepend=-1))
    inside = np.arange(len(text)) - np.repeat(start, np.diff(start, append=len(text)))
    chain = np.cumsum(inside % CHAIN == 0) - 1
    return chain, inside % CHAIN, np.bincount(chain)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray  # [bucket, language]
    moves: np.ndarray  # [language, next language]
    letters: np.ndarray  # see letter_codes

    def label_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Text number and language probabilities of every word."""
        text, *features = words_of(texts, self.letters)
        chain, place, size = in_chains(text)
        scores = np.zeros((len(size), CHAIN, len(self.languages)), np.float32)
        scores[chain, place] = evidence(self.weights, *features)
        if not len(text):
            return text, scores.reshape(0, len(self.languages))
        return text, forward_backward(scores, size, self.moves)[0][chain, place]

    def identify(self, texts: list[str]) -> list[tuple[str, float]]:
        """The language of most words of each text, and its share of them."""
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        text, chances = self.label_words(texts)
        totals = np.stack([np.bincount(text, c, len(texts)) for c in chances.T], axis=1)
        words, best = totals.sum(axis=1), totals.argmax(axis=1)
        return [(self.languages[b], min(float(t[b] / n), 1.0)) if n else (UNDETERMINED, 0.0)
                for t, n, b in zip(totals, words, best)]


def train(examples: list[tuple[str, str]], steps: int = 30, seed: int = 0) -> LanguageModel:
    """Learn from (text, language) pairs.  Their words are dealt into code-switched chains:
    spans of one to ``CHAIN`` words from texts of all languages, one after another."""
    languages, letters = tuple(sorted({lang for _, lang in examples})), letter_codes()
    weights = np.zeros((BUCKETS, len(languages)), np.float32)
    moves = np.zeros((len(languages), len(languages)), np.float32)
    text, first, trigrams, affixes = words_of([t for t, _ in examples], letters)
    if not len(text):
        return LanguageModel(languages, weights, moves, letters)
    rng = np.random.default_rng(seed)
    truth = np.array([languages.index(lang) for _, lang in examples])[text]
    cuts = np.unique(np.concatenate([np.flatnonzero(np.diff(text, prepend=-1)),
                                     np.cumsum(rng.integers(1, CHAIN + 1, len(text) // 8 + 1))]))
    cuts = cuts[cuts < len(text)]
    spans = np.split(np.arange(len(text)), cuts[1:])
    order = np.concatenate([spans[i] for i in rng.permutation(len(spans))])
    place_of = np.empty(len(text), np.int64)
    place_of[order] = np.arange(len(text))
    chain, place = place_of // CHAIN, place_of % CHAIN
    size = np.bincount(chain)
    wanted = np.eye(len(languages), dtype=np.float32)[truth]
    ordered = truth[order]
    inner = np.arange(1, len(order)) % CHAIN > 0
    seen = np.zeros(moves.shape)
    np.add.at(seen, (ordered[:-1][inner], ordered[1:][inner]), 1)
    lengths = np.diff(first, append=len(trigrams))
    history, moves_history = np.full(weights.shape, 1e-8, np.float32), np.full(moves.shape, 1e-8)
    for _ in range(steps):
        scores = np.zeros((len(size), CHAIN, len(languages)), np.float32)
        scores[chain, place] = evidence(weights, first, trigrams, affixes)
        chances, transitions = forward_backward(scores, size, moves, learning=True)
        miss = (wanted - chances[chain, place]) / len(text)
        slope = np.stack([np.bincount(np.concatenate([trigrams, affixes.ravel()]), np.concatenate(
            [np.repeat(m, lengths), np.repeat(m, 3)]), BUCKETS) for m in miss.T], axis=1) - 1e-7 * weights
        history += slope ** 2
        weights += (0.5 * slope / np.sqrt(history)).astype(np.float32)
        slope = (seen - transitions) / len(text)
        moves_history += slope ** 2
        moves += (0.5 * slope / np.sqrt(moves_history)).astype(np.float32)
    return LanguageModel(languages, weights, moves, letters)


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  per_language: int = 400, chars: int = 600) -> LanguageModel:
    """Learn from windows of ``chars`` characters of about ``per_language`` documents of each
    language.  Rows without a language or a text are left out."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    window = window_of(F.col("text"), F.col("id"), chars)
    return train([(r.text, r.lang) for r in balanced_sample(rows, "id", "lang", per_language)
                  .select(window.alias("text"), "lang").where("text is not null").orderBy("lang", "text").collect()])


def with_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred and lang_score: the language of most of the words of the whole
    text, and their share.  Texts that are null or have no letter get ``und`` and 0.  Columns
    already so named are replaced."""
    kept = docs.drop("lang_pred", "lang_score")
    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()),
                           T.StructField("lang_score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.moves, model.letters))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identify = LanguageModel(*shared.value).identify
        for batch in batches:
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            found = [x for a, b in slices(texts, 1_000_000) for x in identify(texts[a:b])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([x[0] for x in found], pa.string()),
                                              pa.array([x[1] for x in found], pa.float64())], schema.names)

    return kept.mapInArrow(scan, schema)
