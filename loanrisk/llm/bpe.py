"""Byte-pair encoding and decoding of whole documents.

Each word is merged with a segment tree over the ranks of its adjacent pairs: the
root always holds the leftmost pair of lowest rank, and a merge changes three
leaves, so a word of n symbols costs O(n log n) however long it is.

The vocabulary is a word-level BPE file of the `tokenizers` JSON format: text is
normalised (NFC, lower case), split into words, and the last symbol of each word
carries an end-of-word mark. Tokens are decoded joined by single spaces, which is
what a file without a decoder section asks for.
"""

from __future__ import annotations

import json
import os
import struct
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.llm.words import RecentWords
from loanrisk.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words of a text, as the vocabulary's split rule defines them; white space is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
#: Words, and pieces of text between white space, whose ids a worker keeps, and as many older ones, in about 40 MB.
CACHED_WORDS = 50_000
DOCUMENTS_TOGETHER = 200
NO_PAIR = 1 << 62
#: Children of a tree node; one node covers most words.
FAN = 16
#: Characters that `str.split` takes for white space and the vocabulary's split rule does not.
SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others follow from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def merge_symbols(symbols: list[int], merges: dict[int, tuple[int, int]]) -> list[int]:
    """Merge one word's symbols, always the leftmost pair of lowest rank first.

    `merges` maps a pair, `left << 32 | right`, to its rank and merged symbol. The leaves
    of the tree hold `rank * n + position`, every node the least of its FAN children, so
    the root names the next merge and a merge touches one path for each of three leaves.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    after, before, find = list(range(1, n + 1)), list(range(-1, n - 1)), merges.get
    leaves = []
    for i in range(n - 1):
        made = find(symbols[i] << 32 | symbols[i + 1])
        leaves.append(made[0] * n + i if made else NO_PAIR)
    tree = [leaves]
    while len(tree[-1]) > FAN:
        tree.append([min(tree[-1][i : i + FAN]) for i in range(0, len(tree[-1]), FAN)])
    top, deep = tree[-1], len(tree) > 1

    symbols = list(symbols)
    while (low := min(top)) != NO_PAIR:
        left = low % n
        right = after[left]
        merged = symbols[left] = find(symbols[left] << 32 | symbols[right])[1]
        symbols[right] = -1
        following = after[left] = after[right]
        previous = before[left]
        if following < n:
            before[following] = left
            made = find(merged << 32 | symbols[following])
            leaves[left] = made[0] * n + left if made else NO_PAIR
            leaves[right] = NO_PAIR
        else:
            leaves[left] = NO_PAIR
        if previous >= 0:
            made = find(symbols[previous] << 32 | merged)
            leaves[previous] = made[0] * n + previous if made else NO_PAIR
        if deep:
            for position in {max(previous, 0) // FAN, left // FAN, min(right, n - 2) // FAN}:
                for below, level in zip(tree, tree[1:]):
                    level[position] = min(below[position * FAN : position * FAN + FAN])
                    position //= FAN
    return [s for s in symbols if s >= 0]


class WordEncoder:
    """Encodes and decodes texts with one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab = spec["model"]["vocab"]
        self.end = spec["model"]["end_of_word_suffix"]
        self.merges = {
            vocab[a] << 32 | vocab[b]: (rank, vocab[a + b]) for rank, (a, b) in enumerate(spec["model"]["merges"])
        }
        symbols = byte_symbols()
        self.inner = [vocab[s] for s in symbols]
        self.final = [vocab[s + self.end] for s in symbols]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.known = RecentWords(CACHED_WORDS)
        self.words = RecentWords(CACHED_WORDS)

    def _piece(self, piece: str) -> bytes:
        """Ids of a text without white space."""
        if ids := self.known.again(piece):
            return ids
        # Letters are lower-cased one by one, so a final sigma keeps its usual form.
        plain = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        packed = [self.words.get(word) or self._word(word) for word in WORDS.findall(plain)]
        ids = packed[0] if len(packed) == 1 else b"".join(packed)
        self.known.put(piece, ids)
        return ids

    def _word(self, word: str) -> bytes:
        if found := self.words.again(word):
            return found
        data = word.encode()
        ids = merge_symbols([self.inner[b] for b in data[:-1]] + [self.final[data[-1]]], self.merges)
        found = struct.pack(f"<{len(ids)}I", *ids)
        self.words.put(word, found)
        return found

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; an absent text has none."""
        if not text:
            return b""
        out: list[bytes] = []
        known = self.known
        for part in self.marks.split(text) if self.marks else [text]:
            if part in self.special:
                out.append(self.special[part].to_bytes(4, "little"))
            elif SEPARATORS.search(part):
                out += [self._piece(piece) for piece in regex.split(r"\p{White_Space}+", part)]
            else:
                out += [known.get(piece) or self._piece(piece) for piece in part.split()]
        return b"".join(out)

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _encoder(path: str) -> WordEncoder:
    """One encoder for each worker process and file."""
    held = sys.modules.setdefault("_word_encoders", type(sys)("_word_encoders")).__dict__
    if path not in held:
        held[path] = WordEncoder(path)
    return held[path]


def in_parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The batches in parts of few documents, since their tokens take several times the space."""
    for batch in batches:
        for at in range(0, len(batch), DOCUMENTS_TOGETHER):
            yield batch.iloc[at : at + DOCUMENTS_TOGETHER]


def _with_vocabulary(spark: SparkSession, vocabulary: str) -> str:
    """Send the vocabulary file to every executor; returns the name it has there."""
    spark.sparkContext.addFile(vocabulary)
    return os.path.basename(vocabulary)


def encode_texts(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add column `ids` (binary, little-endian unsigned 32-bit token ids) to every row.

    NULL and empty texts have no tokens. Rows, their order and the other columns stay;
    a column already named `ids` is replaced. No row needs another, so nothing is shuffled.
    """
    name = _with_vocabulary(df.sparkSession, vocabulary)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(SparkFiles.get(name))
        for texts in in_parts(batches):
            yield pd.Series([encoder.encode(t) for t in texts], dtype=object)

    return df.withColumn(ids, encode(F.col(text)))


def decode_texts(df: DataFrame, vocabulary: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add column `text`, the tokens of `ids` joined by spaces (NULL ids: empty text)."""
    name = _with_vocabulary(df.sparkSession, vocabulary)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(SparkFiles.get(name))
        for packed in in_parts(batches):
            yield pd.Series([encoder.decode(p or b"") for p in packed], dtype=object)

    return df.withColumn(text, decode(F.col(ids)))


def encode_and_decode(df: DataFrame, vocabulary: str) -> DataFrame:
    """Add `token_ids` and `decoded` as `encode_texts` and `decode_texts` do, in one worker. Columns of these names are replaced."""
    name = _with_vocabulary(df.sparkSession, vocabulary)

    @F.pandas_udf("token_ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(SparkFiles.get(name))
        for texts in in_parts(batches):
            ids = [encoder.encode(t) for t in texts]
            yield pd.DataFrame({"token_ids": ids, "decoded": [encoder.decode(i) for i in ids]})

    return df.drop("token_ids", "decoded").withColumn("_both", both(F.col("text"))).select("*", "_both.*").drop("_both")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def tokenize(df: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """`doc_id`, the token count and digests of the ids and of the decoded text."""
    path = vocabulary or default_vocabulary()
    both = encode_and_decode(df.select("doc_id", "text"), path)
    return both.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and content digests of every document, for auditing a tokenised corpus."""
    return tokenize(read_table(spark, data_dir, "documents"))
