"""Personal data, and the terms that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  Other words of
a document can reveal them too.  Over the whole corpus, the documents with a term and a value
and all documents with the term estimate P(value | term).  Any rare word that happens to stand in a
value's only document would seem to give it away, so one document is taken off the evidence: a
term must meet the value in at least two different surroundings to count.  The information the term gives, as a share of the value's own information, is

    PMI(value; term) / IC(value) = 1 + log P(value | term) / IC(value),   IC = -log P(value)

Terms above a threshold are reported wherever they stand in a document with the value, and
replaced by a general word, as the values are.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sizing import broadcast_if_small, heavy_keys, skew_join
from ..session import Workspace
from .tasks import map_batches

KINDS = ("email", "ip", "card", "phone", "term")
SPAN = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("kind", T.IntegerType()),
                     T.StructField("end", T.IntegerType())])

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\w+")


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """(start, number of the kind, end) of every value, by start, then kind."""
    found, last = [], 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < match.start():
            last = match.end()
            found.append((start, 0, last))
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m.group().split("."))]
    for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(filter(str.isdecimal, m.group()))
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def terms_outside(text: str, values: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(hash, start, end) of every word outside all values, which come by start."""
    ahead, last = 0, 0
    for m in _WORD.finditer(text):
        while ahead < len(values) and values[ahead][0] < m.end():
            last = max(last, values[ahead][2])
            ahead += 1
        if m.start() >= last:
            yield _hash(m.group().lower()), m.start(), m.end()


def surroundings(text: str, values: list[tuple[int, int, int]], reach: int = 8) -> dict[str, int]:
    """Every value, in lower case, with a hash of up to ``reach`` words on either side of its
    first place.  Copies of a document share it even where they differ elsewhere."""
    width, found = 40 * reach, {}
    for start, _, end in values:
        if (value := text[start:end].lower()) not in found:
            words = _WORD.findall(text[max(0, start - width):start])[-reach:] + _WORD.findall(text[end:end + width])[:reach]
            found[value] = zlib.crc32(" ".join(words).encode("utf-8", "replace"))
    return found


def _hash(term: str) -> int:
    """As Spark's xxhash64 of the string."""
    digest = xxhash.xxh64_intdigest(term, 42)
    return digest - (digest >> 63 << 64)


def _key(id_col: str, text_col: str):
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))


def _scan(docs: DataFrame) -> DataFrame:
    """Values of every text; for texts that have some also the text, and its values with their
    surroundings."""
    schema = T.StructType([docs.schema["key"], T.StructField("spans", T.ArrayType(SPAN)), T.StructField("text", T.StringType()),
                           T.StructField("values", T.MapType(T.StringType(), T.LongType()))])
    span_type = pa.list_(pa.struct([(f.name, pa.int32()) for f in SPAN]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, texts, values = [], [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                found = personal_data(text)
                spans.append([dict(zip(("start", "kind", "end"), s)) for s in found])
                texts.append(text if found else None)
                values.append(list(surroundings(text, found).items()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(spans, span_type), pa.array(texts, pa.string()),
                                              pa.array(values, pa.map_(pa.string(), pa.int64()))], schema.names)

    return map_batches(docs, scan, schema)


def _terms(texts: DataFrame) -> DataFrame:
    """(hash, most, term) of every text and each different term outside its values."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hash, most, text in zip(*(batch.column(c) for c in ("hash", "most", "text"))):
                found = list({t for t, _, _ in terms_outside(text.as_py(), personal_data(text.as_py()))})
                yield pa.RecordBatch.from_arrays([pa.array([hash.as_py()] * len(found), pa.int64()),
                                                  pa.array([most.as_py()] * len(found), pa.float64()),
                                                  pa.array(found, pa.int64())], ["hash", "most", "term"])

    return map_batches(texts.select("hash", "most", "text"), terms, "hash long, most double, term long")


def _places(texts: DataFrame) -> DataFrame:
    """(hash, added): the spans of all places of each text's ``telling`` terms."""
    kind, span_type = KINDS.index("term"), pa.list_(pa.struct([(f.name, pa.int32()) for f in SPAN]))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            added = []
            for text, telling in zip(batch.column("text"), batch.column("telling")):
                text, telling = text.as_py(), set(telling.as_py())
                added.append([{"start": a, "kind": kind, "end": b} for t, a, b in terms_outside(text, personal_data(text))
                              if t in telling])
            yield pa.RecordBatch.from_arrays([batch.column("hash"), pa.array(added, span_type)], ["hash", "added"])

    return map_batches(
        texts.select("hash", "text", "telling"), places, T.StructType([T.StructField("hash", T.LongType()), T.StructField("added", T.ArrayType(SPAN))]))


def document_counts(docs: DataFrame, text_col: str = "text", most: int = 400_000) -> DataFrame:
    """Number of documents with each lower-case word, over whole texts: (term, docs), the
    term as a 64-bit hash.  Tasks add up their own documents first, ``most`` words at a time."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(seen: Counter) -> pa.RecordBatch:
            digest = xxhash.xxh64_intdigest
            terms = np.fromiter((digest(t, 42) for t in seen), np.uint64, len(seen)).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(terms), pa.array(list(seen.values()), pa.int64())], ["term", "docs"])

        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(set(_WORD.findall((text.as_py() or "").lower())))
                if len(seen) > most:
                    yield sent(seen)
                    seen.clear()
        yield sent(seen)

    return (map_batches(docs.select(text_col), count, "term long, docs long")
            .groupBy("term").agg(F.sum("docs").alias("docs")))


def distinct_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every text once.  Only texts that occur repeatedly are shuffled."""
    texts = docs.select(F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text"))
    repeated = broadcast_if_small(texts.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"))
    return (texts.join(repeated, "hash", "left_anti")
            .unionByName(texts.join(repeated, "hash", "left_semi").dropDuplicates(["hash"])).select("text"))


def disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.9) -> DataFrame:
    """One row per input row: ``id_col``, text_hash and spans, an array of (start, kind, end)
    in code points with the kinds numbered as in ``KINDS``, by start, then kind.

    A term is reported at all its places in a document when it gives at least ``threshold`` of
    the information of a value there.  Copies are no further evidence: equal texts count once,
    and so do texts with the value in the same surroundings.  Null and empty texts have no
    spans.  Repeated rows get the same spans.
    """
    work = Workspace(docs.sparkSession, "disclosure")
    source = docs.select(_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"))
    scanned = work.keep(_scan(source))
    total = float(max(scanned.select("key.text").distinct().count(), 2))
    texts = work.keep(scanned.where("text is not null").select(F.col("key.text").alias("hash"), "text", "values")
                      .dropDuplicates(["hash"]))
    held = work.keep(texts.select("hash", F.explode("values").alias("value", "around")))
    values = (held.groupBy("value", "around").agg(F.count(F.lit(1)).alias("texts"))
              .groupBy("value").agg(F.sum("texts").alias("texts"), F.count(F.lit(1)).alias("seen")))
    # A term in more than ``most`` documents can't give enough of the value, however often they meet.
    share = F.col("seen") / total
    values = values.withColumn("most", (F.col("seen") + share) / F.pow(share, 1 - threshold) + F.col("texts") - F.col("seen"))
    held = work.keep(skew_join(held, values, "value", heavy_keys(held, "value")))
    terms = _terms(texts.join(held.groupBy("hash").agg(F.max("most").alias("most")), "hash"))
    terms = work.keep(terms)
    counts = work.keep(document_counts(distinct_texts(docs, text_col)))
    rare = work.keep(skew_join(terms, counts, "term", heavy_keys(terms, "term")).where("docs <= most").drop("most"))
    pairs = work.keep(rare.join(held, "hash").where("docs <= most").withColumn("pair", F.struct("value", "term")))
    joint = (pairs.groupBy("pair", "around").agg(F.count(F.lit(1)).alias("texts"), F.first("docs").alias("docs"), F.first("seen").alias("seen"))
             .groupBy("pair").agg(F.sum("texts").alias("joint"), F.count(F.lit(1)).alias("places"),
                                  F.first("docs").alias("docs"), F.first("seen").alias("seen")))
    own = F.log2(total / F.col("seen"))
    given = F.log2((F.col("places") - 1 + F.col("seen") / total) / (F.col("docs") - F.col("joint") + F.col("places")))
    telling = work.keep(joint.where((own > 0) & (1 + given / own >= threshold)).select("pair"))
    found = (skew_join(pairs.select("hash", "pair"), telling, "pair", heavy_keys(pairs, "pair"))
             .groupBy("hash").agg(F.collect_set("pair.term").alias("telling")))
    added = work.keep(_places(texts.join(found, "hash")))
    spans = scanned.select("key", "spans", F.col("key.text").alias("hash"))
    none = F.array().cast(T.ArrayType(SPAN))
    plain = spans.where(F.size("spans") == 0)
    marked = spans.where(F.size("spans") > 0)
    marked = (skew_join(marked, added, "hash", heavy_keys(marked, "hash"), "left")
              .withColumn("spans", F.array_sort(F.concat("spans", F.coalesce("added", none)))).drop("added"))
    return plain.unionByName(marked).select(F.col("key.id").alias(id_col), F.col("hash").alias("text_hash"), "spans")


def written_out(spans: Column) -> Column:
    """An array of spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def generalised(text: str, spans: list[dict]) -> str:
    """The text with a general word in place of every span; of overlapping ones the first."""
    parts, last = [], 0
    for span in spans:
        if span["start"] >= last:
            parts += [text[last:span["start"]], f"<{KINDS[span['kind']].upper()}>"]
        last = max(last, span["end"])
    return "".join([*parts, text[last:]])


def sanitised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with values and telling terms replaced by <EMAIL>, <IP>, <CARD>, <PHONE> and
    <TERM> in ``text_col``.  Other columns, and rows without spans, stay as they are."""
    found = (disclosures(docs, id_col, text_col, **options).where(F.size("spans") > 0)
             .select(F.struct(F.col(id_col).alias("id"), F.col("text_hash").alias("text")).alias("_key"),
                     F.col("spans").alias("_spans")).dropDuplicates(["_key"]))
    keyed = docs.withColumn("_key", _key(id_col, text_col)).join(found, "_key", "left").drop("_key")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [generalised(t.as_py(), s.as_py()) if s.is_valid else t.as_py()
                     for t, s in zip(batch.column(text_col), batch.column("_spans"))]
            names = [n for n in batch.schema.names if n != "_spans"]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == text_col else batch.column(n)
                                              for n in names], names)

    return map_batches(keyed, replace, docs.schema)
