"""Encode texts with a byte-pair vocabulary that marks word ends, and decode them again.

The tokenizer file's rules are followed exactly: special tokens are cut out first, the rest
is composed (NFC), lower-cased and split into words. The words of many texts are then merged
together: their symbols lie in one flat array, each round looks up the rank of every pair of
neighbours by binary search over the sorted pairs of the vocabulary, and every word merges
its lowest-ranking pair, until no pair is left.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwise.llm.text_bytes import ragged, text_groups

#: A task remembers so many words before it starts afresh.
REMEMBERED_WORDS = 400_000
NO_RANK = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """A tokenizer file as arrays, small enough to go to every task."""

    split: str
    special: dict[str, int]
    first_ids: np.ndarray  #: the symbol of each byte inside a word
    last_ids: np.ndarray  #: the symbol of each byte at the end of a word
    pairs: np.ndarray  #: left * size + right of every merge, ascending
    ranks: np.ndarray
    merged: np.ndarray
    size: int
    pieces: np.ndarray  #: the tokens' own strings in UTF-8, one after the other, each with a space behind it
    piece_bounds: np.ndarray


def byte_signs() -> list[str]:
    """The printable sign that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as file:
        rules = json.load(file)
    ids, end = rules["model"]["vocab"], rules["model"]["end_of_word_suffix"]
    special = {t["content"]: t["id"] for t in rules["added_tokens"]}
    size = max([*ids.values(), *special.values()]) + 1
    merges = [m if isinstance(m, list) else m.split(" ") for m in rules["model"]["merges"]]
    pairs = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    names = [b""] * size
    for name, i in [*ids.items(), *special.items()]:
        names[i] = name.encode() + b" "
    splits = [s["pattern"]["Regex"] for s in rules["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"]
    return Vocabulary(
        splits[0], special, np.array([ids[s] for s in byte_signs()]), np.array([ids[s + end] for s in byte_signs()]),
        pairs[order], order.astype(np.int32), np.array([ids[a + b] for a, b in merges])[order], size,
        np.frombuffer(b"".join(names), np.uint8), np.concatenate(([0], np.cumsum([len(n) for n in names]))))


def merge_words(words: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words in one array, and where each word's begin."""
    lengths = np.array([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    symbols, word = vocabulary.first_ids[data], np.repeat(np.arange(len(words)), lengths)
    last = np.cumsum(lengths) - 1
    symbols[last] = vocabulary.last_ids[data[last]]
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        key = symbols[:-1] * vocabulary.size + symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.pairs, key), len(vocabulary.pairs) - 1)
        known = (vocabulary.pairs[at] == key) & (word[1:] == word[:-1])
        rank = np.append(np.where(known, vocabulary.ranks[at], NO_RANK), NO_RANK)
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        many = np.diff(np.append(first, len(word)))
        lowest = np.repeat(np.minimum.reduceat(rank, first), many)
        whole = lowest == NO_RANK
        done.append((word[whole], symbols[whole]))

        merge = np.flatnonzero((rank == lowest) & ~whole)
        if not len(merge):
            break
        # In a run of the same sign, such as "aaaa", pairs overlap; every other one merges.
        opens = np.concatenate(([True], np.diff(merge) > 1))
        merge = merge[(merge - merge[opens][np.cumsum(opens) - 1]) % 2 == 0]
        symbols[merge] = vocabulary.merged[at[merge]]
        stays = ~whole
        stays[merge + 1] = False
        symbols, word = symbols[stays], word[stays]
    word, symbols = (np.concatenate(x) for x in zip(*done)) if done else (word, symbols)
    order = np.argsort(word, kind="stable")
    return symbols[order], np.searchsorted(word[order], np.arange(len(words) + 1))


class Encoder:
    """Encodes texts in one task and remembers the tokens of the words that it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.split = regex.compile(vocabulary.split)
        self.special = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")") if vocabulary.special else None
        self.forget()

    def forget(self) -> None:
        """Start afresh with the special tokens only, which are numbered before all words."""
        self.numbers = {("special", name): i for i, name in enumerate(self.vocabulary.special)}
        self.tokens = np.array([*self.vocabulary.special.values()], np.int64)
        self.bounds = np.arange(len(self.tokens) + 1)

    def words(self, text: str) -> list:
        parts = self.special.split(text) if self.special and "<" in text else [text]
        found: list = []
        for i, part in enumerate(parts):
            if i % 2:
                found.append(("special", part))
            else:
                part = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
                found += self.split.findall(part.lower())
        return found

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts in one array, and where each text's begin."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self.forget()
        found = [self.words(t) for t in texts]
        every = [w for words in found for w in words]
        if new := list(set(every).difference(self.numbers)):
            tokens, bounds = merge_words([w.encode("utf-8", "replace") for w in new], self.vocabulary)
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.bounds = np.concatenate((self.bounds, bounds[1:] + len(self.tokens)))
            self.tokens = np.concatenate((self.tokens, tokens))
        number = np.fromiter(map(self.numbers.__getitem__, every), np.int64, len(every))
        lengths = self.bounds[number + 1] - self.bounds[number]
        upto = np.concatenate(([0], np.cumsum(lengths)))
        return self.tokens[ragged(self.bounds[number], lengths)], upto[np.cumsum([0, *map(len, found)])]


def _binary(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow column of byte spans that lie one after the other."""
    return pa.Array.from_buffers(kind, len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(values)])


def encode_texts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document row: doc_id, n_tokens and token_ids, packed as little-endian 32-bit numbers.

    Null and empty texts have no tokens. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch, _, _ in text_groups(batches):
            tokens, bounds = encoder.encode([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), _binary(tokens.astype("<u4"), 4 * bounds, pa.binary())],
                ["doc_id", "n_tokens", "token_ids"])

    return documents.select("doc_id", "text").mapInArrow(rows, "doc_id long, n_tokens long, token_ids binary")


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add text: the strings of the tokens with spaces between them, word-end marks included."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, name_bounds = shared.value.pieces, shared.value.piece_bounds
        for batch, data, bounds in text_groups(batches, "token_ids"):
            tokens = np.frombuffer(data.tobytes(), "<u4").astype(np.int64)
            lengths = name_bounds[tokens + 1] - name_bounds[tokens]
            text = names[ragged(name_bounds[tokens], lengths)]
            ends = np.concatenate(([0], np.cumsum(lengths)))[bounds // 4]
            keep = np.ones(len(text), bool)
            keep[ends[1:][np.diff(ends) > 0] - 1] = False
            upto = np.concatenate(([0], np.cumsum(keep)))[ends]
            yield pa.RecordBatch.from_arrays([*batch.columns, _binary(text[keep], upto, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(rows, T.StructType([*encoded.schema, T.StructField("text", T.StringType())]))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, with digests of both to compare copies by."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    decoded = decode_tokens(encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), vocabulary), vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
