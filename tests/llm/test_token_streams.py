"""Streaming BPE, tokenizer alignment and the prefix trie against brute force, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
from array import array
from collections import Counter, defaultdict

import numpy as np
import pytest

from estatekit.llm import alignment, common, conversation_trie, transducer

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
TEXTS = [None, "", " \n\t ", "one", "Two words, it's 12½ <|endoftext|> <|ENDOFTEXT|>", "été été 漢字 \U0001F600\U0001F468‍\U0001F469",
         "a\x1cb\x85c　d", "x" * 9000, "the " * 3000, " lead  and trail ", "▁ <0x41> \x00", "ΑΣ İstanbul"]
COLUMNS = "doc_id long, text string, row int, ids string, groups int, n int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "x", 1, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + [rows[4], (None, "no id", None, None, None, None)], COLUMNS).repartition(3)


@needs_tokenizer
def test_byte_encoder_matches_the_library():
    encoder = common.ByteEncoder(common.tokenizer_path())
    for text in [*filter(None, TEXTS), " " * 150_000 + "x", "\n" * 1500 + "y"]:
        assert encoder.ids(text) == encoder.plain.encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_streams_match_the_library(docs):
    from tokenizers import Tokenizer

    path = common.tokenizer_path("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    coded = transducer.encode_documents(docs, path)
    found = transducer.decode_documents(coded, path).collect()
    assert len(found) == len(TEXTS) + 2
    for r in found:
        ids = whole.encode((TEXTS[r.doc_id] or "") if r.doc_id is not None else "no id", add_special_tokens=False).ids
        assert (r.ids, r.text) == (ids, whole.decode(ids, skip_special_tokens=False))
    words = {r.doc_id: r.text for r in transducer.decode_documents(coded, path, spelled=False).collect()}
    assert words[9] == "lead and trail " and words[5].startswith("été été 漢字 \U0001F600")
    assert transducer.encode_documents(docs.where("false"), path).count() == 0


@needs_tokenizer
def test_short_windows_give_the_same_tokens():
    encoder = transducer.StreamingEncoder(common.tokenizer_path("word_bpe_49k.json"))
    encoder.WINDOW, rng = encoder.lookahead + 40, random.Random(1)
    for _ in range(200):
        part = rng.choice(["a", "th", "ing", "lo", "".join(rng.choice("aeinorst") for _ in range(300))])
        word = part * rng.randint(1, 400 // len(part) + 2)
        assert array("I", encoder.whole_word(word)).tolist() == encoder.tokenizer.encode(word, add_special_tokens=False).ids


@needs_tokenizer
def test_usual_texts_are_cut_as_the_library_does():
    encoder, rng = transducer.StreamingEncoder(common.tokenizer_path("word_bpe_49k.json")), random.Random(3)
    usual = [c for c in map(chr, [*range(0x180), *range(0x2010, 0x2028)]) if encoder.usual(c)]
    assert len(usual) == 0x180 - 1 + 24
    texts = [f"a{c}1{c}{c} {c}b" for c in usual] + ["".join(rng.choices([*usual, *"sStTreRElLdDmM", *"' " * 9], k=60)) for _ in range(3000)]
    for text in texts:
        ids = array("I", b"".join(encoder.encode(text))).tolist()
        assert ids == encoder.tokenizer.encode(text, add_special_tokens=False).ids


@needs_tokenizer
def test_words_share_an_encoding_whatever_stands_around_them():
    encoder = transducer.StreamingEncoder(common.tokenizer_path("word_bpe_49k.json"))
    b"".join(encoder.encode('Garden garden, "garden" (garden) garden. GARDEN; garden'))
    assert sum("garden" in word.lower() for word in encoder.words) == 1


def test_lookahead_of_a_chain_of_merges():
    # "ab" forms unless "bc" does, which forms unless "cd" does.
    assert transducer.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert transducer.sufficient_lookahead([]) == 0


def test_merge_path_pieces_are_equal_and_whole():
    rng = np.random.default_rng(2)
    for piece in (1, 3, 7, 1000):
        a, b = (np.unique(np.append(rng.integers(1, 90, rng.integers(1, 60)), 100)) for _ in "ab")
        i, j = alignment.merge_path(a, b, piece)
        assert (np.diff(i + j)[:-1] == piece).all() and (i[-1], j[-1]) == (len(a), len(b))
        links, x, y = {(0, 0)}, 0, 0
        while x < len(a) - 1 or y < len(b) - 1:
            x, y = x + (a[x] <= b[y]), y + (b[y] <= a[x])
            links.add((x, y))
        of_a, of_b = alignment.overlaps(a, b, piece)
        found = [*enumerate(of_a.tolist()), *((k, n) for n, k in enumerate(of_b.tolist()) if k >= 0)]
        assert len(found) == len(links) and set(found) == links


@needs_tokenizer
@pytest.mark.parametrize("frequent", [1 << 20, 3])
def test_alignment_matches_brute_force(docs, frequent, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT_PAIRS", frequent)
    paths = common.tokenizer_path(), common.tokenizer_path("piece_bpe_32k.model")
    sides = alignment.byte_level(paths[0]), alignment.pieces(paths[1])
    expected, every = {}, Counter()
    for i, text in [*enumerate(TEXTS), (4, TEXTS[4]), (None, "no id")]:
        coded = [side.encode(text) if text else [] for side in sides]
        if any(b"".join(side.tokens[t] for t in ids) != f" {text}".encode() for side, ids in zip(sides, coded)):
            coded = [[], []]
        owner = [[k for k, t in enumerate(ids) for _ in side.tokens[t]] for side, ids in zip(sides, coded)]
        links = [(coded[0][x], coded[1][y]) for x, y in sorted(set(zip(*owner)))]
        every.update(links)
        expected[i] = (len(coded[0]), len(coded[1]), links)
    best = defaultdict(int)
    for (_, b), n in every.items():
        best[b] = max(best[b], n)
    got = alignment.align_documents(docs, *paths, "groups").collect()
    assert len(got) == len(TEXTS) + 2
    for r in got:
        n_a, n_b, links = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.n_links) == (n_a, n_b, len(links))
        assert r.n_best == sum(every[x] == best[x[1]] for x in links) and r.count_sum == sum(every[x] for x in links)
        groups = [[side.split(",") for side in g.split("|")] for g in r.groups.split(";")] if r.groups else []
        assert len(groups) == r.n_groups and sum(len(g[0]) for g in groups) == n_a and sum(len(g[1]) for g in groups) == n_b
    assert alignment.align_documents(docs.where("false"), *paths, "groups").count() == 0


@pytest.mark.parametrize("run", [1 << 17, 2, 1])
def test_trie_matches_brute_force(spark, run, monkeypatch):
    monkeypatch.setattr(conversation_trie, "RUN_CONVERSATIONS", run)
    # Made-up chat turns: many equal ones, one without role or text, and conversations without turns.
    talks = {1: "ab", 2: "abc", 3: "abd", 4: "ab", 5: "", 6: "x", 7: "abc", 8: "a", 9: "abc", 10: "xyz", 11: "abc"}
    rows = [(c, None if not i else i, None if t == "x" else "user", None if t == "x" else t * 3, 1) for c, talk in talks.items()
            for i, t in enumerate(talk)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 1)], "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    members = defaultdict(list)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
    expected = []
    for p, found in members.items():
        below = [q for q in members if q.startswith(p)]
        leaves = [q for q in below if not any(len(r) == len(q) + 1 and r.startswith(q) for r in members)]
        ends = ",".join(str(c) for c in sorted(found) if talks[c] == p)
        expected.append((min(found), len(p), min(members[p[:-1]]) if p else None, len(found),
                         sum(len(q) == len(p) + 1 for q in below), len(leaves),
                         sum((len(members[q]) - 1) * (0 if q[-1:] in ("", "x") else 3) for q in below),
                         hashlib.sha256(ends.encode()).hexdigest()))
    got = [tuple(r) for r in conversation_trie.prefix_trie(turns, ids).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))
    assert conversation_trie.prefix_trie(turns.where("false")).count() == 0
