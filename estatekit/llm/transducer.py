"""BPE encoding and decoding as streams, with bounded memory for texts of any length.

A merge can only be prevented by a merge of a lower rank to its right, which in turn
depends on still lower ones further right. The merge list therefore bounds how far
ahead any token depends on its word: the sufficient lookahead. The encoder keeps a
short window of a word, and emits a token once that many bytes behind it are known.
Tokens on both sides of a final boundary never influence each other, so the rest of
the word is encoded as if it started there.

The decoder is a state machine over bytes: a character whose bytes are spread over
several tokens is written with the last of them.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from functools import lru_cache
from typing import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.llm import common


def sufficient_lookahead(merges: Iterable[tuple[str, str]], word_end: str = "") -> int:
    """How many symbols behind a token can decide whether it stands in the encoding of a word.

    For each merge in order of rank: the symbols that decide over it are those that
    decide over its parts, and those of any earlier merge that takes one of them away.
    """
    forms: dict[str, int] = {}  # symbols behind a token that decide whether it forms
    taken: dict[str, int] = {}  # symbols behind a token that decide whether it is taken to the right
    for left, right in merges:
        size = len(right.removesuffix(word_end))
        behind = max(forms.get(right, 0), taken.get(right, 0), forms.get(left, 0) - size, taken.get(left, 0) - size)
        taken[left] = max(taken.get(left, 0), size + behind)
        forms[left + right] = max(forms.get(left + right, 0), behind)
    return max([0, *forms.values(), *taken.values()])


class WordCache(dict):
    """Encoded words, most of them found in one lookup; rare words are forgotten when it fills up."""

    def __init__(self, encode, kept: int):
        super().__init__()
        self.encode, self.kept, self.before = encode, kept, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.before.get(word)
        if ids is None:
            ids = self.encode(word)
        self[word] = ids
        return ids

    def tidy(self) -> None:
        """Keep only the words of the last period and of this one."""
        if len(self) > self.kept:
            self.before = dict(self)
            self.clear()


class StreamingEncoder:
    """Encodes with a word-level BPE file of the tokenizers library, which drops white space.

    The library merges the symbols of a window; the windows, and which of their tokens
    are final, are settled here. Texts of usual characters are also normalized and cut
    here, if the file has the known rules for that. Words with different punctuation
    around them then share one encoding.
    """

    WINDOW = 4096
    BLOCK = 1 << 20
    WORDS_KEPT = 150_000
    LONGEST_KEPT = 64
    # White space, without the separators that only Python counts as such.
    SPACE = re.compile(r"[^\S\x1c-\x1f]+")
    SEPARATORS = re.compile(r"[\x1c-\x1f]")
    # Latin letters and common punctuation: composed already, and lower-cased one by one within the same range.
    UNUSUAL = re.compile("[^\0-\u012f\u0131-\u017f\u2010-\u2027]")
    NORMALIZERS = ["NFC", "Replace", "Lowercase"]
    CUT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        model = settings["model"]
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.lookahead = sufficient_lookahead(map(tuple, model["merges"]), model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else "(?!)")
        self.words = WordCache(self.whole_word, self.WORDS_KEPT)
        as_byte = common.byte_characters()
        self.byte_symbols = "".join(sorted(as_byte, key=as_byte.get))
        self.known_rules = (
            [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])] == self.NORMALIZERS
            and [p.get("pattern", {}).get("Regex") for p in (settings["pre_tokenizer"] or {}).get("pretokenizers", [])] == [self.CUT, None])
        usual = [chr(i) for i in range(0x180)]
        self.cut = re.compile(self.CUT.replace(r"\p{L}", "".join(filter(str.isalpha, usual)))
                              .replace(r"\p{N}", "".join(filter(str.isnumeric, usual))).replace(r"\s", r"\t-\r \x85\xa0"))

    def usual(self, text: str) -> bool:
        """Whether ``cut`` finds the words of the lower-cased text as the library does."""
        return (self.known_rules and (text.isascii() or not self.UNUSUAL.search(text))
                and not any(token in text for token in self.special))

    def symbols(self, word: str) -> Iterator[int]:
        """Ids of a word of byte symbols, of which never more than a window is merged at once."""
        start = 0
        while len(word) - start > self.WINDOW:
            # The window's last symbol is merged as a word's end, which it isn't, so it counts as unknown.
            known, end = start + self.WINDOW - 1, start
            for token in self.merge(word[start:known + 1]):
                if end + len(token.value) + self.lookahead > known:
                    break
                end += len(token.value)
                yield token.id
            start = end
        yield from (token.id for token in self.merge(word[start:]))

    def run(self, text: str) -> Iterator[int]:
        """Ids of a text without white space."""
        if self.usual(text):
            for word in self.cut.findall(text.lower()):
                yield from self.symbols(word.encode().decode("latin-1").translate(self.byte_symbols))
            return
        for part in self.specials.split(text):
            if part in self.special:
                yield self.special[part]
            elif part:
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(part)):
                    yield from self.symbols(word)

    def whole_word(self, text: str) -> bytes:
        return array("I", self.run(text)).tobytes()

    def encode(self, text: str) -> Iterator[bytes]:
        """The text's ids as little-endian unsigned 32-bit integers, block by block."""
        start = 0
        while start < len(text):
            end = start + self.BLOCK
            if end < len(text):
                space = self.SPACE.search(text, end)
                end = space.end() if space else len(text)
            block = text[start:end]
            if self.usual(block):
                runs = self.cut.findall(block.lower())
            else:
                runs = self.SPACE.split(block) if self.SEPARATORS.search(block) else block.split()
            if max(map(len, runs), default=0) > self.LONGEST_KEPT:
                yield from (self.words[run] if len(run) <= self.LONGEST_KEPT else self.whole_word(run) for run in runs)
            else:
                yield b"".join(map(self.words.__getitem__, runs))
            self.words.tidy()
            start = end


class StreamingDecoder:
    """Turns ids into text piece by piece; ``feed`` takes any number of ids, ``end`` closes the text.

    As the file names no decoder, the library writes the tokens as they are spelled,
    with spaces between them. ``spelled=False`` gives the words instead: normalized text
    with a space behind each word.
    """

    def __init__(self, path: str, spelled: bool = True):
        self.tokens = token_bytes(path, spelled)
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")
        self.skip = int(spelled)

    def feed(self, ids: Iterable[int]) -> str:
        data = b"".join(map(self.tokens.__getitem__, ids))
        if self.skip and data:  # no space before the first token
            data, self.skip = data[1:], 0
        return self.characters.decode(data)

    def end(self) -> str:
        return self.characters.decode(b"", final=True)


@lru_cache
def token_bytes(path: str, spelled: bool) -> list[bytes]:
    """What each id adds to a decoded text."""
    with open(path, encoding="utf-8") as file:
        settings = json.load(file)
    model, as_byte = settings["model"], common.byte_characters()
    word_end = model["end_of_word_suffix"] or ""
    names = {i: token for token, i in model["vocab"].items()}
    special = {t["id"]: t["content"] for t in settings["added_tokens"]}
    if spelled:
        table = {i: b" " + token.encode() for i, token in (names | special).items()}
    else:
        table = {i: bytes(as_byte[c] for c in token.removesuffix(word_end)) + b" " * bool(word_end and token.endswith(word_end))
                 for i, token in names.items() if i not in special} | {i: t.encode() + b" " for i, t in special.items()}
    return [table.get(i, b"") for i in range(max(table) + 1)]


# Documents that a worker holds in coded form at once.
SLICE = 500


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, batch.num_rows, SLICE):
            yield batch.slice(i, SLICE)


@lru_cache
def encoder(path: str) -> StreamingEncoder:
    """One encoder for each file and Python worker."""
    return StreamingEncoder(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs``, as the tokenizers library encodes the whole text.

    A null or empty text has no ids. Repeated rows stay repeated.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            coded = [b"".join(encoder(path).encode(text)) for text in batch.column(1).to_pylist()]
            offsets = pa.array([0, *map(len, coded)], pa.int64()).to_numpy().cumsum() // 4
            values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, pa.py_buffer(b"".join(coded))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)], names=["doc_id", "ids"])

    return common.texts_of(docs).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, path: str, spelled: bool = True) -> DataFrame:
    """Add ``text``, the decoded ``ids``, to rows of ``doc_id, ids``; see :class:`StreamingDecoder`."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for ids in batch.column(1):
                machine, ids = StreamingDecoder(path, spelled), ids.values
                parts = [machine.feed(ids.slice(i, 1 << 16).to_pylist()) for i in range(0, len(ids), 1 << 16)]
                texts.append("".join([*parts, machine.end()]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def round_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, with digests of the ids and of the decoded text."""
    path = common.tokenizer_path("word_bpe_49k.json")
    return decode_documents(encode_documents(common.documents(spark, data_dir), path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
