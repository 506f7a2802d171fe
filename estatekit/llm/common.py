"""Shared pieces: intermediate tables, document input and tokenizing."""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatekit.session import shared_dir
from estatekit.sources.tables import read_table


def work_path(spark: SparkSession, name: str) -> str:
    """A new folder path, used by no other run, in the cluster's shared folder."""
    return f"{shared_dir(spark)}/corpus-work/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the table read back.

    Cuts the lineage, so a lost executor costs a re-read and not a new
    computation, and lets several consumers share one computation.
    """
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` alone; a null text counts as empty."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def hashed_share(df: DataFrame, columns: list[str], size: int) -> DataFrame:
    """About twice ``size`` rows, those with the smallest hashes of ``columns``; all rows if there are no more."""
    share = (2 * size + 100) / max(df.count(), 1)
    return df.where(F.xxhash64(*columns) < int(share * (1 << 64)) - (1 << 63)) if share < 1 else df


def hashed_sample(df: DataFrame, columns: list[str], size: int) -> DataFrame:
    """The ``size`` rows with the smallest hashes of ``columns``; the task that orders them never gets many more."""
    return hashed_share(df, columns, size).orderBy(F.xxhash64(*columns), *columns).limit(size)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves; all other bytes, in order, take the characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteEncoder:
    """Encodes texts with the vocabulary of a byte-level BPE file, with the same ids as the tokenizers library.

    The vocabulary is given to tiktoken, which needs a quarter of the time. Special
    tokens in a text are ordinary text.
    """

    # How these vocabularies cut texts before merging.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    # A run of white space longer than this overflows the stack of tiktoken's pattern matcher.
    LONGEST_SPACE = 100_000
    _loaded: dict[str, "ByteEncoder"] = {}

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        special = {t["content"] for t in settings["added_tokens"]}
        as_byte = byte_characters()
        # The bytes of each token, by id.
        self.tokens = {i: bytes(as_byte[c] for c in token)
                       for token, i in settings["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=self.PATTERN, special_tokens={},
                                      mergeable_ranks={token: i for i, token in self.tokens.items()})

    @classmethod
    def load(cls, path: str) -> "ByteEncoder":
        """One encoder for each file and Python worker."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    @cached_property
    def plain(self):
        """The library's own tokenizer, for texts that tiktoken can't take."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def ids(self, text: str) -> list[int]:
        if len(text) > self.LONGEST_SPACE and max(map(len, re.findall(r"\s{1000,}", text)), default=0) > self.LONGEST_SPACE:
            return self.plain.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        return [array("I", self.ids(text)).tobytes() for text in texts]
