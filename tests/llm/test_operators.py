"""Each operator against a direct computation on small made-up rows."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hitlens.llm import (binary_codes, byte_bpe, compression_quality, covering_simhash, disclosure, exact_dedup,
                         language_crf, quote_threads, sequence_packing, uniform_shards)
from hitlens.llm.text_chunks import SPLIT_PATTERN

# Texts made up for these tests: nulls, blanks, copies, near copies, odd spaces and one very long word.
WORDS = "the quick brown fox jumps over a lazy dog near the old river bank while rain falls on grey stones".split()
TEXTS = [None, "", " \n\t", " ".join(WORDS), "  ".join(WORDS), " ".join(WORDS), " ".join(WORDS * 40),
         " ".join(WORDS * 40 + ["end"]), "x" * 9000, "a \n b", "tail  ", "été 日本 \U0001f600!", "one", "one two"]
SCHEMA = "doc_id long, text string, lang string, shard string, label string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, "own", "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def ranks(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_duplicates(docs, nothing):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i))
    want = {i: (min(g)[1], len(g)) for g in groups.values() for _, i in g}
    got = exact_dedup.exact_duplicates(docs, fan_in=2).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)
    assert exact_dedup.without_duplicates(docs).columns == docs.columns
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_shards_are_even_and_gapless(spark, nothing):
    rows = spark.range(0, 1003, numPartitions=7).select(F.lit(None).cast("string").alias("slot"), "id")
    places = defaultdict(list)
    for r in uniform_shards.uniform_shards(rows, 10, rows_per_cell=30).collect():
        places[r.shard].append(r.slot)
    assert sorted(map(len, places.values())) == [100] * 7 + [101] * 3
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert uniform_shards.uniform_shards(nothing, 4).count() == 0


def test_matrix_follows_the_hypergeometric_law():
    drawn = np.array([uniform_shards.communication_matrix([30, 10], 4, seed)[1, 0] for seed in range(4000)])
    assert abs(drawn.mean() - 2.5) < 0.1
    assert abs(drawn.var() - 10 * 0.25 * 0.75 * 30 / 39) < 0.15


def test_large_draws_are_exact():
    matrix = uniform_shards.communication_matrix([10**10 - 7, 10**9, 0, 3], 7, 0)
    assert matrix.sum(axis=1).tolist() == [10**10 - 7, 10**9, 0, 3]
    sizes = matrix.sum(axis=0)
    assert sizes.max() - sizes.min() <= 1 and (matrix >= 0).all()
    # The same way of drawing from few balls, against numpy's law.
    rng = np.random.default_rng(0)
    found = np.array([uniform_shards.drawn(rng, np.array([300, 100, 0, 600]), 200, largest=100)[:2] for _ in range(4000)])
    want = [200 * c / 1000 * (1 - c / 1000) * 800 / 999 for c in (300, 100)]
    assert np.allclose(found.mean(axis=0), [60, 20], atol=0.4) and np.allclose(found.var(axis=0), want, rtol=0.1)


@pytest.mark.parametrize("radius", [2, 4])
def test_masks_cover_every_pair(radius):
    rng, tables = np.random.default_rng(0), covering_simhash.masks(radius)
    for _ in range(2000):
        flipped = sum(1 << int(i) for i in rng.choice(64, radius, replace=False))
        assert any(flipped & (m % (1 << 64)) == 0 for m in tables)


def test_simhash_links_equal_brute_force(spark, docs, nothing):
    rng = np.random.default_rng(1)
    values = [int(v) for v in rng.integers(-2**63, 2**63 - 1, 40)]
    values += [v ^ (1 << int(a)) ^ (1 << int(b)) for v in values[:20] for a, b in [rng.integers(0, 63, 2)]]
    links = covering_simhash.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    got = {frozenset(r) for r in links.collect()}
    assert got == {frozenset((a, b)) for a in values for b in values if a != b and ((a ^ b) % 2**64).bit_count() <= 2}
    found = {r.doc_id: r for r in covering_simhash.near_duplicates(docs).collect()}
    assert found[0].fingerprint == "0" * 16 and found[1].component_id == found[2].component_id == 0
    assert found[4].component_id == found[5].component_id == 3
    assert covering_simhash.near_duplicates(nothing).count() == 0


def test_near_copies_keep_texts_without_id(spark):
    rows = [(None, TEXTS[3]), (None, "one two three four"), (1, TEXTS[6]), (2, TEXTS[6])]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[2]], key=str)


def test_bpe_equals_tiktoken_and_round_trips(docs, nothing):
    import tiktoken

    path = ranks("byte_bpe_multi_50k.tiktoken")
    want = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_bpe.ByteBPE.from_file(path).ranks,
                             special_tokens={})
    tokens = byte_bpe.encoded(docs, path)
    for r in tokens.collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == want.encode_ordinary(TEXTS[r.doc_id] or "")
    assert all(r.decoded.decode() == (TEXTS[r.doc_id] or "") for r in byte_bpe.decoded(tokens, path).collect())
    assert byte_bpe.encoded(nothing, path).count() == 0


def test_packing_keeps_every_token(docs, nothing):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(ranks("byte_bpe_50k.json"))
    pieces = sequence_packing.packed(sequence_packing.token_pieces(docs, ranks("byte_bpe_50k.tiktoken"), 64), 64)
    rows, places = defaultdict(list), defaultdict(list)
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        rows[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(r.ids)
    for i, text in enumerate(TEXTS):
        ids = reference.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(r.ids for r in rows[i]), "<u4").tolist() == ids
    for held in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(held)])]
        assert [o for o, _ in sorted(held)] == ends[:-1] and ends[-1] <= 64
    assert sequence_packing.packed(sequence_packing.token_pieces(nothing, ranks("byte_bpe_50k.tiktoken"))).count() == 0


def test_packing_plan_is_near_the_bound():
    counts = {int(n): int(c) for n, c in enumerate(np.random.default_rng(3).integers(0, 50, 101)) if n}
    plan = sequence_packing.packing_plan(counts, 100)
    assert {n: sum(p[1] for p in places) for n, places in plan.items()} == {n: c for n, c in counts.items() if c}
    used = max(p[3] + -(-p[1] // p[2]) for places in plan.values() for p in places)
    assert used <= 1.05 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_quality_separates_held_out_text(spark, docs):
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(w + "%%%" * (i % 2) for w in rng.choice(WORDS, 60)), i % 2) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, bad int")
    labels = table.where("doc_id < 300").select("doc_id", (1 - F.col("bad")).alias("quality"))
    model = compression_quality.fit_quality(table, labels, dictionary_bytes=4096)
    held = compression_quality.scored(table.where("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.5) == (r.bad == 0) for r in held)
    assert all(0 <= r.score <= 1 for r in compression_quality.scored(docs, model).collect())


def test_quality_without_both_labels(spark, docs, nothing):
    for table, labels in ((docs, []), (docs, [(1, 1)]), (docs, [(0, 0), (1, 1)]), (nothing, [(0, 0), (1, 1)])):
        model = compression_quality.fit_quality(table, spark.createDataFrame(labels, "doc_id long, quality int"))
        assert {r.score for r in compression_quality.scored(docs, model).collect()} == {0.5}


def test_language_of_mixed_text(spark, docs):
    english, german = "the and with from river stones rain".split(), "der und mit aus fluss steine regen".split()
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(german if i % 2 else english, 30)), "de" if i % 2 else "en") for i in range(80)]
    model = language_crf.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    text, chances = model.label_words([" ".join(english * 3 + german * 3)])
    assert chances.argmax(axis=1).tolist() == [1] * 21 + [0] * 21
    found = {r.doc_id: r for r in language_crf.with_language(docs, model).collect()}
    assert found[0].lang_pred == found[2].lang_pred == "und" and found[3].lang_pred == "en"


def test_forward_backward_equals_enumeration():
    from itertools import product

    rng = np.random.default_rng(6)
    scores, moves = rng.normal(size=(1, 4, 3)), rng.normal(size=(3, 3))
    want = np.zeros((4, 3))
    for path in product(range(3), repeat=4):
        weight = np.exp(sum(scores[0, t, y] for t, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for t, y in enumerate(path):
            want[t, y] += weight
    got, _ = language_crf.forward_backward(scores, np.array([4]), moves)
    assert np.allclose(got[0], want / want.sum(axis=1, keepdims=True))


def test_personal_data_and_telling_terms(spark, nothing):
    # Invented addresses and numbers.
    text = "write a.b@mail.example.com or 10.0.0.256 1.2.3.4, card 4111 1111 1111 1111, call +49 (30) 1234-567."
    found = [(text[a:b], disclosure.KINDS[k]) for a, k, b in disclosure.personal_data(text)]
    assert found == [("a.b@mail.example.com", "email"), ("1.2.3.4", "ip"), ("4111 1111 1111 1111", "card"),
                     ("+49 (30) 1234-567", "phone")]
    rows = [(i, f"{WORDS[i % 19]} note {i} zorblax owns zb@mail.example.com and more {WORDS[i % 7]}") for i in range(6)]
    rows += [(i, f"the note {i} and more owns nothing {WORDS[i % 5]}") for i in range(6, 60)] + [(60, None), (61, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in disclosure.sanitised(table).collect()}
    assert clean[0] == "the note 0 <TERM> owns <EMAIL> and more the"
    assert clean[7] == dict(rows)[7] and clean[60] is None
    assert disclosure.disclosures(nothing).count() == 0


def test_terms_beside_rare_values(spark):
    # Invented names and addresses: one address occurs twice, one once.
    rows = [(0, "ask mirella at mq@mail.example.com for the map"), (1, "the bill of mirella goes to mq@mail.example.com today"),
            (2, "only tobrin reads tb@mail.example.com at night")]
    rows += [(i, "ask for the map and the bill today at night only he reads of it and goes to town") for i in range(3, 9)]
    rows += [(i, f"the bill goes to town today only he reads at night and of it ask for the map {i}") for i in range(9, 3000)]
    clean = {r.doc_id: r.text for r in disclosure.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == "ask <TERM> at <EMAIL> for the map"
    assert clean[1] == "the bill of <TERM> goes to <EMAIL> today"
    # One document is no evidence: any word in it may be rare by chance.
    assert clean[2] == "only tobrin reads <EMAIL> at night"
    assert clean[3] == rows[3][1]


def test_telling_terms_are_hidden_in_whole_texts(spark):
    # Invented letters: the name that gives the address away stands far from it; odd words of one letter stay.
    far = "and so it goes on for the whole of the day " * 30
    rows = [(0, f"Dear Mirella, {far}mq@mail.example.com {far}Mirella"), (1, f"Mirella quaffs {far} at home: mq@mail.example.com")]
    rows += [(i, f"dear all, {far}{i}") for i in range(2, 3000)]
    clean = {r.doc_id: r.text for r in disclosure.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == f"Dear <TERM>, {far}<EMAIL> {far}<TERM>"
    assert clean[1] == f"<TERM> quaffs {far} at home: <EMAIL>" and clean[2] == rows[2][1]


def test_copies_are_counted_once(spark):
    rows = [(i, t) for i, t in enumerate(["a b", "a b", "b c", None, None, "c"])]
    texts = disclosure.distinct_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text or "" for r in texts.collect()) == ["", "a b", "b c", "c"]


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(60, 16))
    vectors = np.concatenate([centres, centres[:30] + 0.05 * rng.normal(size=(30, 16)), centres[:1].repeat(300, 0)])
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r.vec_id: r for r in binary_codes.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    assert [got[i].n_links for i in range(len(vectors))] == near.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(vectors))] == binary_codes.block_links(near, np.arange(len(vectors))).tolist()
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(odd)))


def test_quotes_link_replies(spark):
    # Invented mails: a thread, a reply with a trimmed quote, and texts that link with nothing.
    rows = [(1, 1, "Shall we meet on Monday at the station?\nBring the map."), (2, 2, "Yes.\n> Shall we meet on\n> Monday at the station?\n> Bring the map."),
            (3, 3, "Good.\n> Yes.\n> > Shall we meet on Monday at the station?\n>> Bring the map."),
            (4, 4, "Which map?\n> Shall we meet on Monday at the station?"), (5, 5, None), (6, 6, ""), (7, 7, "> never sent by anyone here")]
    got = {r.message_id: r for r in quote_threads.conversations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()}
    assert {i: (r.conversation_id, r.turn, r.reply_to) for i, r in got.items()} == {
        1: (1, 0, None), 2: (1, 1, 1), 3: (1, 2, 2), 4: (1, 1, 1), 5: (5, 0, None), 6: (6, 0, None), 7: (7, 0, None)}
    assert got[3].body == "Good."


def test_quotes_of_lost_messages(spark):
    # Invented mails: what 2, 3 and 4 answer is blank or was never kept, but deeper quotes are known.
    rows = [(1, 1, "Is the bridge open?"), (2, 2, "Good.\n> It is, I was told.\n> > Is the bridge open?"),
            (3, 3, "Thanks.\n> \n>> Is the bridge open?"), (4, 4, "Well.\n> Lost.\n>> Lost too.\n>>> Is the bridge open?"),
            (5, 5, "Fine.\n> Good.\n>> It is, I was told.\n>>> Is the bridge open?")]
    got = quote_threads.conversations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.reply_to) for r in got} == {1: (1, None), 2: (1, 1), 3: (1, 1), 4: (1, 1), 5: (1, 2)}


def test_trimmed_quotes_find_the_message_with_the_rarest_lines(spark):
    # Invented mails that share a notice; replies keep only some lines of what they answer.
    notice, plan = "This message is meant for its readers alone.", "The plan has three parts, see below."
    rows = [(1, 1, f"Lunch is at noon today.\n{notice}"), (2, 2, f"{plan}\nThe well is dry again this week.\n{notice}"),
            (3, 3, f"{plan}\nThe old mill needs a new roof.\n{notice}"),
            (4, 4, f"Too bad.\n> The well is dry again this week.\n> {notice}"), (5, 5, f"Which?\n> {notice}"),
            (6, 6, f"Good.\n> {plan}\n> {notice}"), (7, 7, f"Roof?\n> {plan}\n> [...]\n> The old mill needs a new roof."),
            (8, 8, "So?\n> The barn will be painted in spring.\n> Lunch is at noon today."), (9, 9, "The barn will be painted in spring.\nSoon.")]
    rows += [(100 + i, 100 + i, f"Note {i}.\n{notice}") for i in range(30)]
    got = quote_threads.conversations(spark.createDataFrame(rows, "message_id long, sent long, text string")).collect()
    assert {r.message_id: r.reply_to for r in got if r.reply_to} == {4: 2, 5: 1, 6: 2, 7: 3, 8: 1}


def test_quotes_with_odd_rows(spark):
    # Invented mails: a repeated id, rows without an id or a time, a clashing column, and a long thread.
    said = "This very sentence is said by everyone."
    rows = [(1, 1, said), (1, 5, f"Again.\n> {said}"), (2, 3, f"So it is.\n> {said}"), (None, 4, f"Lost.\n> {said}"),
            (3, None, said), (4, 9, f"> {said}")]
    rows += [(100 + i, 100 + i, f"answer number {i}" + (f"\n> answer number {i - 1}" if i else "")) for i in range(37)]
    mails = spark.createDataFrame(rows, "message_id long, sent long, text string").withColumn("turn", F.lit("x"))
    got = quote_threads.conversations(mails).collect()
    assert len(got) == len(rows)
    assert {(r.message_id, r.conversation_id, r.turn) for r in got if (r.message_id or 0) < 100} == {
        (1, 3, 1), (2, 3, 1), (None, None, None), (3, 3, 0), (4, 3, 1)}
    assert {(r.message_id, r.conversation_id, r.turn) for r in got if (r.message_id or 0) >= 100} == {
        (100 + i, 100, i) for i in range(37)}
    assert quote_threads.conversations(mails.limit(0)).isEmpty()


@pytest.mark.parametrize("rows", [0, 1])
def test_pipeline_on_odd_and_empty_tables(spark, docs, tmp_path, rows):
    """Every stage in turn on null, blank, repeated and very long texts, and on no text at all."""
    table = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", F.lit(None).cast("long"))).where(F.lit(rows == 1)) \
        .withColumn("n_chars", F.length("text"))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(3, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({r.doc_id for r in pieces if r.doc_id is not None}) == ([2, 4, 7, 8, 9, 10, 11, 12, 13] if rows else [])
