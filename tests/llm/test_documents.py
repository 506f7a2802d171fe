"""Corpus operators on small made-up documents: brute-force comparisons, round trips and odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatekit.llm import (common, credentials, decontamination, licences, ngram_join, packing, perplexity,
                           quality_rules, repeats, suffix_array, token_files, toxicity)

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
# Extra columns whose names the operators use themselves.
COLUMNS = "doc_id long, text string, lang string, start int, n int, spans string, row int, component string"


def made_up(words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioustnrl") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    long_, passage = made_up(300, 1), made_up(90, 2)
    near = long_.split(" ")
    near[150] = "changed"
    return [None, "", " \n ", "one", "two words", long_, long_, " ".join(near), made_up(40, 3) + passage,
            passage + "\n" + made_up(60, 4), "ab" * 400, "é" * 500, "x" * 30_000 + " end", made_up(4000, 5),
            "tab\tand  two spaces\r\n\r\nlines ", "it's 12½ <|endoftext|> été　\U0001F600"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, 1, 1, "s", 1, "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_repeated_strings_match_brute_force(docs, texts, empty):
    data = [(t or "").encode() for t in texts]
    places: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - 399):
            places[d[i:i + 400]] = places.get(d[i:i + 400], 0) + 1
    expected = {}
    for n, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - 399):
            if places[d[i:i + 400]] > 1:
                gone[i:i + 400] = True
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[n] = (bytes(b for b, g in zip(d, gone) if not g), len(d), int(gone.sum()), runs)
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in repeats.without_repeats(docs).collect()}
    assert got == expected
    assert repeats.without_repeats(empty).count() == 0


@pytest.mark.parametrize("setting, value", [("SHARD_BYTES", 1000), ("FREQUENT", 2)])
def test_crowded_and_frequent_anchors_change_nothing(docs, monkeypatch, setting, value):
    whole = sorted(map(tuple, repeats.without_repeats(docs).collect()))
    monkeypatch.setattr(repeats, setting, value)
    assert sorted(map(tuple, repeats.without_repeats(docs).collect())) == whole


@pytest.mark.parametrize("setting, value", [("FREQUENT", 1000), ("FREQUENT", 2), ("PIECE_BYTES", 1200)])
def test_shared_passages_too_short_to_remove(spark, monkeypatch, setting, value):
    monkeypatch.setattr(repeats, setting, value)
    passage, other, third = (made_up(60, n).split(" ") for n in (21, 22, 23))
    own = lambda n: made_up(70, 100 + n)
    texts = [f"{own(0)} {' '.join(passage[:51])} {own(1)}", f"{own(2)} {' '.join(passage[:51])}",
             "\n ".join(passage[:51]).upper() + " " + own(3),
             f"{own(4)} {' '.join(other[:50])} {own(5)}", f"{own(6)} {' '.join(other[:50])} {own(7)}",
             f"{' '.join(third)} {own(8)} {' '.join(third)}", own(9), " ".join(passage[:30]), "", None, "word " * 50, "word " * 50]
    assert len(" ".join(passage[:51])) < repeats.REPEAT_BYTES
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.shares_passage, r.n_removed) for r in repeats.without_repeats(docs).collect()}
    assert got == {i: (i < 3, 0) for i in range(len(texts))}


def test_shared_passages_match_brute_force(docs, texts):
    owners: dict[tuple, set[int]] = {}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        for k in range(len(words) - 50):
            owners.setdefault(tuple(words[k:k + 51]), set()).add(i)
    expected = {i for o in owners.values() if len(o) > 1 for i in o}
    assert expected and {r.doc_id for r in repeats.without_repeats(docs).where("shares_passage").collect()} == expected


def test_suffix_array_and_common_prefixes():
    rng = random.Random(3)
    for _ in range(300):
        text = np.array([rng.randint(1, rng.choice([1, 3, 255])) for _ in range(rng.randint(0, 40))] * 2 + [0], np.int16)
        order = suffix_array.suffix_array(text)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
        before, shared = suffix_array.common_prefixes(text, order)
        for a, b in zip(order, order[1:]):
            same = os.path.commonprefix([text[a:].tolist(), text[b:].tolist()])
            assert (before[b], shared[b]) == (a, len(same))


@pytest.mark.parametrize("piece_bytes", [1 << 21, 700])
def test_stretches_of_many_texts_hold_every_string_once(texts, monkeypatch, piece_bytes):
    monkeypatch.setattr(repeats, "PIECE_BYTES", piece_bytes)
    data = [(t or "").encode() for t in texts]
    found = [row for part in repeats.stretches(data, 400) for row in zip(*(c.tolist() for c in part))]
    strings = [(n, i) for n, _, start, end, _ in found for i in range(start, end - 399)]
    assert sorted(strings) == [(n, i) for n, d in enumerate(data) for i in range(len(d) - 399)]
    anchors: dict[bytes, set[int]] = {}
    for n, anchor, start, end, _ in found:
        for i in range(start, end - 399):
            anchors.setdefault(data[n][i:i + 400], set()).add(anchor)
    assert all(len(a) == 1 for a in anchors.values())


def components(sets: dict[int, frozenset], percent: int) -> dict[int, int]:
    first = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    first[i] = first[j] = min(first[i], first[j])
    return first


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
@pytest.mark.parametrize("group_sets", [2500, 3])
def test_similar_documents_match_brute_force(spark, texts, group_sets, n, percent, monkeypatch):
    monkeypatch.setattr(ngram_join, "GROUP_SETS", group_sets)
    rng, base = random.Random(5), made_up(80, 6).split(" ")
    copies = []
    for _ in range(40):  # near copies with one to four changed words
        words = list(base)
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(80)] = made_up(1, rng.random())
        copies.append(" ".join(words).upper())
    everything = texts + copies
    sets = {}
    for i, t in enumerate(everything):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = frozenset(tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))) if w else frozenset()
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(everything)], "doc_id long, text string, set_key string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(rows, n, percent).collect()}
    expected = components(sets, percent)
    assert got == {i: (len(s), expected[i]) for i, s in sets.items()}


def test_one_document_of_each_group_stays(docs, empty):
    kept = ngram_join.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(16)) - {6, 7}
    assert ngram_join.one_of_each(empty).count() == 0


def test_documents_without_an_id_stay(spark):
    rows = [(None, made_up(40, 1)), (None, None), (1, made_up(40, 2)), (2, made_up(40, 2))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, ngram_join.one_of_each(docs).collect())) == sorted(map(str, docs.where("doc_id is null or doc_id = 1").collect()))


def test_perplexity_separates_noise(spark):
    words, rng = made_up(50, 1).split(" "), random.Random(1)
    sentence = lambda: " ".join(rng.choice(words) for _ in range(80))
    good = [(i, sentence(), "en") for i in range(60)]
    noise = [(100 + i, "".join(rng.choice("QXZ#%&91") for _ in range(300)), "en") for i in range(5)]
    odd = [(200, None, None), (201, "", "en"), (202, " ".join(words), "fr")]
    docs = spark.createDataFrame(good + noise + odd, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in perplexity.classify(docs, docs.where("doc_id < 60").select("doc_id")).collect()}
    assert len(got) == 68 and not any(got[i].kept for i in [*range(100, 105), 200, 201]) and len(got) == 68
    assert sum(got[i].kept for i in range(60)) >= 58
    assert perplexity.classify(docs.where("doc_id >= 200"), docs.where("false")).where("kept").count() == 1


def test_perplexity_matches_brute_force(spark):
    """Kneser-Ney over word pairs, computed from dictionaries of words instead of arrays and joins."""
    known = ["the cat sat on the mat", "The dog sat on the cat", "a dog ate the mat", "on the mat sat a dog", "", None]
    asked = ["the cat ate the dog", "on the mat", "zebra the zebra", "the the the the", " \n", None, "the cat"]
    pairs, words = Counter(), {w for t in known + asked if t for w in t.lower().split()}
    for t in known:
        line = ["", *(t or "").lower().split(), ""]
        pairs.update(zip(line, line[1:]) if len(line) > 2 else [])

    def cut(counts):
        t = [max(1, sum(c == k for c in counts)) for k in range(1, 5)]
        steps = [min(k, max(0.1, k - (k + 1) * t[0] / (t[0] + 2 * t[1]) * t[k] / t[k - 1])) for k in (1, 2, 3)]
        return lambda c: steps[min(c, 3) - 1] if c else 0

    before = Counter(w for _, w in pairs)
    low, high = cut(before.values()), cut(pairs.values())

    def chance(v, w):
        alone = (before[w] - low(before[w]) + sum(map(low, before.values())) / perplexity.CLASSES) / len(pairs)
        after = {b: n for (a, b), n in pairs.items() if a == v}
        total = sum(after.values())
        return (after.get(w, 0) - high(after.get(w, 0)) + sum(map(high, after.values())) * alone) / total if total else alone

    assert len({int(perplexity.word_classes(w)[1]) for w in words}) == len(words)  # no two share a class
    schema = "doc_id long, text string"
    counts = perplexity.count_pairs(spark.createDataFrame(list(enumerate(known)), schema), 3)
    rows = spark.createDataFrame([*enumerate(asked[:-1]), (None, asked[-1])], schema).repartition(3)
    got = {r.doc_id: r.perplexity for r in perplexity.score(rows, counts, 3).collect()}
    assert len(got) == len(asked)
    for i, text in zip([*range(len(asked) - 1), None], asked):
        line = ["", *(text or "").lower().split(), ""]
        bits = [-math.log2(chance(v, w)) for v, w in zip(line, line[1:])]
        assert got[i] == (pytest.approx(2 ** (sum(bits) / len(bits))) if len(line) > 2 else None)


def test_word_model_sums_to_one(docs):
    counts = perplexity.count_pairs(docs, 2)
    model, rows = perplexity.WordModel.of(perplexity.class_totals(counts)), counts.collect()
    pairs = np.concatenate([np.cumsum(perplexity.unpacked(r.pairs)) for r in rows])
    n = np.concatenate([perplexity.unpacked(r.n) for r in rows])
    for first in [0, 5, *(pairs[:3] >> perplexity.CLASS_BITS)]:
        every = (np.int64(first) << perplexity.CLASS_BITS) | np.arange(perplexity.CLASSES)
        chance, own = model.without_pair(every), pairs >> perplexity.CLASS_BITS == first
        chance[pairs[own] & (perplexity.CLASSES - 1)] = model.with_pair(pairs[own], n[own])
        assert chance.sum() == pytest.approx(1)


def test_rows_with_equal_or_no_ids_are_all_judged(spark, docs, empty):
    rows = docs.select("doc_id", "text", "lang").unionByName(docs.selectExpr("doc_id % 4 doc_id", "text", "lang"))
    rows = rows.unionByName(docs.selectExpr("null doc_id", "text", "lang"))
    assert perplexity.classify(rows, docs.select("doc_id")).count() == 3 * docs.count()
    assert perplexity.classify(empty, docs.select("doc_id")).count() == 0


def test_credentials_link_their_parts(spark, empty):
    # All credentials below are made up for the test.
    bare = "aB3" * 12
    texts = [None, "", f"plain {bare} text", f"id AKIA{'Q7' * 8} and {bare}", f"id AKIA{'Q7' * 8} {'w ' * 400}{bare}",
             "password = 'hunter22x' at db://host/x, user=ann", "token=abc Token: abcdef", "f" * 24 + " " + "f" * 23,
             "visit http://host/page or user=ann"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = credentials.find_credentials(docs).select("doc_id", credentials.spelled("spans").alias("s"))
    assert {r.doc_id: r.s for r in found.collect()} == {
        0: "", 1: "", 2: "", 3: "access:3:23,bare:28:64", 4: "access:3:23",
        5: "assign:0:21,endpoint:26:38,account:39:47", 6: "assign:10:23", 7: "hex:0:24", 8: ""}
    clean = {r.doc_id: r.text for r in credentials.redact(docs).collect()}
    assert clean[3] == "id [access] and [bare]" and clean[2] == texts[2] and clean[0] is None
    assert credentials.redact(empty).columns == empty.columns and credentials.redact(empty).count() == 0


def test_redaction_needs_no_ids(spark):
    # The passwords are made up for the test.
    rows = [(None, "password=hunter22x", 1), (7, "nothing here", 2), (7, "token: abcdef99", 3), (None, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _spans int")
    assert {r["_spans"]: r.text for r in credentials.redact(docs).collect()} == {
        1: "[assign]", 2: "nothing here", 3: "[assign]", 4: None}


def test_endpoints_match_the_plain_pattern():
    plain = re.compile(r"\b[a-z][a-z0-9+.-]*://[^\s\"'<>]+|\b\d{1,3}(?:\.\d{1,3}){3}:\d{2,5}\b", re.A)
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "B", "9", ".", "-", "://", " ", '"', "10.0.0.1:80", "é", "_"]) for _ in range(12))
        assert sorted(credentials.endpoints(text)) == [m.span() for m in plain.finditer(text)], text


@pytest.mark.parametrize("unit", ["a.", "f" * 24 + " http://h/x ", "aB3" * 12 + " user=ann ", "token   "])
def test_credentials_in_very_long_texts(unit):
    text = unit * (1_000_000 // len(unit))
    started = time.process_time()
    credentials.redacted(text)
    assert time.process_time() - started < 10


@pytest.mark.parametrize("equals", ["=", " = "])
def test_both_spellings_of_a_key_file(spark, equals):
    # The keys below are made up for the test.
    secret, key = "wJ4/" * 10, "Zk7+" * 21 + "Qg=="
    texts = [f"aws_access_key_id{equals}AKIA{'Q7' * 8}\naws_secret_access_key{equals}{secret}\n",
             f"AccountName{equals}estates;AccountKey{equals}{key};Suffix{equals}net"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in credentials.redact(docs).collect()} == {
        0: f"aws_access_key_id{equals}[access]\naws_secret_access_key{equals}[bare]\n",
        1: f"[account];AccountKey{equals}[bare];Suffix{equals}net"}


def test_toxicity_on_held_out_documents(spark, empty):
    # "grumlo" and the like stand for insults.
    bad, rng = ["grumlo", "vexnit", "snarbo"], random.Random(2)
    rows = []
    for i in range(600):
        words, toxic = made_up(30, i).split(" ")[:30], i % 4 == 0
        for _ in range(rng.randint(1, 5) * toxic):
            words[rng.randrange(30)] = rng.choice(bad)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.drop("toxic"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert all(got[i].toxic == (i % 4 == 0) for i in range(400, 600)) and not got[900].toxic and not got[901].toxic
    marks = {i: sum(w in bad for w in t.split(" ")) for i, t, toxic in rows if toxic and i >= 400}
    mean = lambda low, high: np.mean([got[i].expected_severity for i, m in marks.items() if low <= m <= high])
    assert mean(1, 1) < mean(2, 3) < mean(4, 5)
    assert np.all(np.diff(model.bars) > 0)
    assert toxicity.score(empty, toxicity.train(empty, docs.select("doc_id", "toxic"))).count() == 0


def test_benchmark_items_with_edits(spark, empty):
    item, other = made_up(30, 7), made_up(25, 8)
    edited = item[:40] + "x" + item[41:90] + item[92:]
    texts = [None, "", made_up(50, 9) + " " + item.upper() + " " + made_up(9, 1), "so " + edited.replace(" ", "\n") + " on",
             item[:len(item) // 2], made_up(200, 10)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, item), (2, other), (3, None), (4, " ")], "item_id long, text string")
    for block in (decontamination.BLOCK_CHARS, 10):
        found = {(r.doc_id, r.item_id): r.distance for r in decontamination.find_leaks(docs, items, block_chars=block).collect()}
        assert found == {(2, 1): 0, (3, 1): 3}
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {0, 1, 4, 5}
    assert {r.doc_id for r in decontamination.without_leaks(docs, items, block_chars=10).collect()} == {0, 1, 4, 5}
    assert decontamination.without_leaks(empty, items).count() == 0
    without_ids = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert decontamination.without_leaks(without_ids, items).count() == 4


def test_bit_parallel_distance_matches_table():
    rng = random.Random(4)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(a, 25))) for a in (1, 0))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            new = [i]
            for j, e in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != e)))
            row = new
        found = decontamination.best_match(item, text, len(item) - 1)
        assert found == ((min(row), row.index(min(row))) if min(row) < len(item) else None)


@needs_tokenizer
def test_token_file_round_trip(spark, docs, texts, empty, tmp_path):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(common.tokenizer_path())
    whole.encode_special_tokens = True
    token_files.write_token_file(docs, f"{tmp_path}/tokens", common.tokenizer_path())
    got = {r.doc_id: r for r in token_files.read_token_file(spark, f"{tmp_path}/tokens").collect()}
    start = 0
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32, got[i].ids) == (start, len(ids) // 4, zlib.crc32(ids), ids)
        start += len(ids) // 4
    token_files.write_token_file(empty, f"{tmp_path}/none", common.tokenizer_path())
    assert token_files.read_token_file(spark, f"{tmp_path}/none").count() == 0


def test_blocks_decode_alone_and_show_damage():
    tokens = np.random.default_rng(1).zipf(1.4, token_files.BLOCK_TOKENS + 5000).astype(np.uint32) % 50_000
    segment = token_files.encode_segment(tokens) | {"first_doc": 0}
    assert (token_files.decode_segment(segment, [1]) == tokens[token_files.BLOCK_TOKENS:]).all()
    payload = bytearray(segment["payload"])
    payload[100] ^= 255
    with pytest.raises(ValueError):
        token_files.decode_segment(segment | {"payload": bytes(payload)})


@needs_tokenizer
def test_packing_places_every_piece_once(docs, empty):
    packed = packing.pack_documents(docs).toPandas()
    per_doc = packed.sort_values(["doc_id", "piece"]).groupby("doc_id")
    assert (per_doc["length"].cumsum() - packed["length"] == packed["start"]).all()
    assert (packed[packed["piece"] > 0]["length"] == 2048).all()
    placed = packed.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id")["length"].cumsum() - placed["length"] == placed["offset"]).all()
    assert placed.groupby("sequence_id")["length"].sum().max() <= 2048
    assert packing.pack_documents(empty).count() == 0


@needs_tokenizer
def test_packed_pieces_hold_the_tokens(docs, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(common.tokenizer_path())
    whole.encode_special_tokens = True
    packed = packing.pack_documents(docs.unionAll(docs.where("doc_id = 3"))).orderBy("doc_id", "piece").collect()
    assert all(len(r.ids) == 4 * r.length for r in packed)
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, packing.END_ID], "<u4").tobytes()
        assert b"".join(r.ids for r in packed if r.doc_id == i) == ids * (2 if i == 3 else 1)


def test_packing_finds_full_sequences():
    lengths = np.array([9, 1, 6, 4, 5, 3, 2, 7, 3, 10])
    sequence, offset = packing.pack_lengths(lengths, 10)
    assert len(set(sequence)) == 5
    rng = np.random.default_rng(2)
    lengths = rng.integers(1, 2049, 5000)
    sequence, _ = packing.pack_lengths(lengths)
    assert np.bincount(sequence, lengths).max() <= 2048 and len(set(sequence)) <= -(-lengths.sum() // 2048) * 1.02


def test_quality_ledger_and_policies(spark, docs, texts, empty):
    ledger = quality_rules.rule_ledger(docs)
    got = {r.doc_id: r for r in ledger.collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        twice = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 500 else set()
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(words), sum(map(len, words)), len(twice))
    phrase = made_up(10, 3)
    made = spark.createDataFrame([(1, f"{phrase} {phrase} {made_up(5, 1)}"), (2, f"a b\n \na b\n\n{phrase}")],
                                 "doc_id long, text string")
    assert [(r.n_repeat_words, r.n_dup_lines) for r in quality_rules.rule_ledger(made).orderBy("doc_id").collect()] == [(20, 0), (0, 1)]
    kept = quality_rules.accepted(docs)
    assert kept.columns == docs.columns and kept.count() == quality_rules.apply_policy(ledger).where("kept").count()
    rows = {r.rule: r.rejected for r in quality_rules.ablation(ledger).collect()}
    assert rows["too_few_words"] == sum(len((t or "").split()) < 20 for t in texts)
    assert quality_rules.rule_ledger(empty).count() == 0 and quality_rules.ablation(quality_rules.rule_ledger(empty)).count() == 0


def test_licences_of_held_out_wording(spark, empty):
    background = [(i, "\n".join(made_up(12, 10 * i + k) for k in range(5)), 1) for i in range(60)]
    notices = {100: ("This code is released under the MIT License, enjoy.", "MIT"),
               101: (made_up(9, 1) + "\nLicensed under CC BY-NC 4.0.\n" + made_up(9, 2), "CC-BY-NC"),
               102: ("Copyright Ann. Licensed under the Apache License, Version 2.0 (the License)", "Apache-2.0"),
               103: ("SPDX-License-Identifier: MIT", "MIT"), 104: ("License: MIT", "MIT"),
               105: ("Licensed under the MIT License", "MIT"), 106: ("# SPDX-License-Identifier: BSD-3-Clause", "BSD"),
               107: ("Lizenziert unter der MIT-Lizenz.", "MIT"), 108: ("Released under a proprietary licence.", "unknown")}
    rows = background + [(i, t, 1) for i, (t, _) in notices.items()] + [(200, None, 1), (201, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words int")
    model, bar = licences.train(docs)
    found = licences.find_licences(docs, model, bar).collect()
    assert {r.doc_id: r.family for r in found} == {i: family for i, (_, family) in notices.items()}
    assert licences.find_licences(empty, model, bar).count() == 0


def test_digest_of_kept_bytes(docs, texts):
    digests = repeats.without_repeats(docs).selectExpr("doc_id", "sha2(kept, 256) AS d").where("doc_id = 3").first()
    assert digests.d == hashlib.sha256(texts[3].encode()).hexdigest()
