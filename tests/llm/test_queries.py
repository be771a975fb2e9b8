"""The table jobs against direct computations, over invented documents with odd rows."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash

from hitlens.llm import queries

WORDS = "river stone bridge garden winter letter market window silver morning teacher harbour".split()
# Invented personal data, with matches that the checks refuse.
PERSONAL = ["write to a.b@mail.example.com or c@d.example, from 10.0.0.1 and 10.0.0.256",
            "card 4111 1111 1111 1111 or 4111 1111 1111 1112, call +49 (30) 1234-567 or +1 2",
            "é\U0001f600 a@b.example 1.2.3.4.5.6.7.8"]


def texts():
    rng = np.random.default_rng(11)
    made = [" ".join(rng.choice(WORDS, rng.integers(1, 60))) for _ in range(60)]
    near = " ".join(WORDS * 30)
    return [None, "", " \t\n", "123 !", *PERSONAL, near, near + " end", near, near.replace(" ", "\n"), "x" * 5000,
            "River  STONE bridge", "river stone bridge", " ".join(WORDS * 900), *made]


TEXTS = texts()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, ("en", "de", None)[i % 3], "own", len(t or "")) for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    write_labels(spark, folder, flipped=False)
    return folder


def held_out(doc_id, folds=5, part=0):
    return zlib.crc32(str(doc_id).encode()) % folds == part


def write_labels(spark, folder, flipped):
    """Labels of all documents; those of held-out ones may be turned round."""
    rows = [(i, bad, bad) for i in range(len(TEXTS)) for bad in [(i % 2) ^ int(flipped and held_out(i))]]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(f"{folder}/labels.parquet")


def by_document(found):
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    return {r.doc_id: r for r in rows}


def sha(data):
    return hashlib.sha256(data).hexdigest()


def test_token_digests(spark, tables):
    import tiktoken
    from tiktoken.load import load_tiktoken_bpe

    from hitlens.llm.text_chunks import SPLIT_PATTERN

    ranks = load_tiktoken_bpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    reference = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, r in by_document(queries.token_digests(spark, tables)).items():
        ids = reference.encode_ordinary(TEXTS[i] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha((TEXTS[i] or "").encode()))


def test_document_shards(spark, tables):
    slots = defaultdict(list)
    for i, r in by_document(queries.document_shards(spark, tables)).items():
        text = (TEXTS[i] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(text) + 16, zlib.crc32(text), "rows", None)
        slots[r.shard].append(r.slot)
    assert set(slots) == set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_simhash_groups(spark, tables):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        parts = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        group = [min(g for g, q in zip(group, prints) if (p ^ q).bit_count() <= 2) for p in prints]
    for i, r in by_document(queries.simhash_groups(spark, tables)).items():
        assert (r.fingerprint, r.component_id) == (f"{prints[i]:016x}", group[i])


def test_personal_data_spans(spark, tables):
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    def digits(text):
        return re.sub("[^0-9]", "", text)

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 12 <= len(digits(s)) <= 19 and luhn(digits(s))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}
    for i, r in by_document(queries.personal_data_spans(spark, tables)).items():
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (pattern, passes)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, TEXTS[i] or "") if passes(m[0])]
        base = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        assert r.base_sha256 == sha(",".join(base).encode()) and set(base) <= set(r.spans.split(",") if r.spans else [])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[2] == kind for s in spans) for kind in kinds]


def test_exact_groups(spark, tables):
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in TEXTS]
    for i, r in by_document(queries.exact_groups(spark, tables)).items():
        group = [j for j, p in enumerate(plain) if p == plain[i]]
        keep = min(group, key=lambda j: (-len(TEXTS[j] or ""), j))
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (keep, len(group), i == keep, sha(plain[i].encode()))


def test_packed_documents(spark, tables):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, places = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, tables).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    total = 0
    for i, text in enumerate(TEXTS):
        ids = np.array(reference.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        total += len(ids)
        mine = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(-(-len(ids) // 1024)))
        assert [r.start for r in mine] == [0, *np.cumsum([r.length for r in mine])[:-1]] and sum(r.length for r in mine) == len(ids)
        assert all(r.length == 1024 for r in mine[1:])
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in mine)
    for held in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(held)])]
        assert [o for o, _ in sorted(held)] == ends[:-1] and ends[-1] <= 1024
    assert len(places) <= 1.1 * total / 1024 + 1


@pytest.mark.parametrize("job, limit", [(queries.quality_scores, 0.3), (queries.toxicity_scores, 0.5)])
def test_held_out_labels_are_not_learned(spark, tables, job, limit):
    found = by_document(job(spark, tables))
    assert all(r.held_out == held_out(i) and 0 <= r.score <= 1 and r.predicted == int(r.score >= limit) for i, r in found.items())
    write_labels(spark, tables, flipped=True)
    try:
        again = by_document(job(spark, tables))
    finally:
        write_labels(spark, tables, flipped=False)
    assert {i: r.score for i, r in again.items()} == pytest.approx({i: r.score for i, r in found.items()})


def test_language_predictions(spark, tables):
    for i, r in by_document(queries.language_predictions(spark, tables)).items():
        letters = any(c.isalpha() for c in TEXTS[i] or "")
        assert r.held_out == held_out(i, 4, 2) and 0 <= r.score <= 1 and r.lang_pred in (("en", "de") if letters else ("und",))
