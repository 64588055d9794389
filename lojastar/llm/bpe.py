"""Byte-level byte-pair encoding: text to token ids and back.

The vocabulary comes from a tokenizer file in the JSON format of public
byte-level tokenizers. Merges are applied with a priority queue of merge ranks
over a doubly linked list of symbols; queue entries whose symbols have changed
since are skipped. Decoding concatenates the byte strings of the vocabulary.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojastar.llm.batches import map_columns

#: Splits text into the words that merges never cross.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Each worker remembers the ids of about twice so many words.
REMEMBERED_WORDS = 200_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Codec:
    """One tokenizer file, ready to encode and decode."""

    def __init__(self, spec: str) -> None:
        parsed = json.loads(spec)
        vocabulary, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
        characters = byte_characters()
        byte_of = {character: b for b, character in enumerate(characters)}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.byte_ids = [vocabulary[c] for c in characters]
        self.merged = [vocabulary[a + b] for a, b in pairs]
        #: For each symbol, the ranks of its pairs by the symbol that follows.
        self.follow: list[dict[int, int]] = [{} for _ in range(max(vocabulary.values()) + 1)]
        for rank, (a, b) in enumerate(pairs):
            self.follow[vocabulary[a]][vocabulary[b]] = rank
        self.byte_follow = [
            {b: self.follow[i][j] for b, j in enumerate(self.byte_ids) if j in self.follow[i]}
            for i in self.byte_ids
        ]
        added = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.added = added
        longest_first = sorted(added, key=len, reverse=True)
        self.split = re.compile(f"({'|'.join(map(re.escape, longest_first))})") if added else None
        tokens = vocabulary | added
        self.bytes = [b""] * (max(tokens.values()) + 1)
        for token, i in tokens.items():
            known = all(c in byte_of for c in token)
            self.bytes[i] = bytes(map(byte_of.get, token)) if known else token.encode()
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}
        self.wanted: set[str] = set()

    def merge(self, word: str) -> tuple[int, ...]:
        """The ids of a word: the lowest rank merges first, the leftmost among equal ones."""
        data = word.encode()
        size = len(data)
        bits = size.bit_length()
        place = (1 << bits) - 1
        follow, merged = self.follow, self.merged
        ids = [self.byte_ids[b] for b in data] + [-1]
        before, after = list(range(-1, size)), list(range(1, size + 2))
        #: The rank of the pair that begins at each symbol, -1 for none.
        current = [self.byte_follow[a].get(b, -1) for a, b in zip(data, data[1:])] + [-1]
        queue = [rank << bits | i for i, rank in enumerate(current) if rank >= 0]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i, rank = entry & place, entry >> bits
            if current[i] != rank:
                continue  # a stale entry: one of its symbols has been merged since
            gone = after[i]
            own = ids[i] = merged[rank]
            ids[gone] = current[gone] = -1
            j = after[i] = after[gone]
            before[j] = i
            rank = current[i] = follow[own].get(ids[j], -1)
            if rank >= 0:
                heappush(queue, rank << bits | i)
            h = before[i]
            if h >= 0:
                rank = current[h] = follow[ids[h]].get(own, -1)
                if rank >= 0:
                    heappush(queue, rank << bits | h)
        return tuple([i for i in ids if i >= 0])

    def learn(self, words: set[str]) -> None:
        """Remember the ids of words; the ones not met for long are forgotten."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.older = {}, self.known
            words = words.union(self.wanted)
        for word in words:
            self.known[word] = self.older.get(word) or self.merge(word)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for k, part in enumerate(self.split.split(text) if self.split else [text]):
            if k % 2:
                ids.append(self.added[part])
                continue
            words = WORDS.findall(part)
            self.wanted = set(words)
            if missing := self.wanted.difference(self.known):
                self.learn(missing)
            ids.extend(chain.from_iterable(map(self.known.__getitem__, words)))
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(spec: str) -> Codec:
    """One codec for each worker and tokenizer, with the words it remembers."""
    return Codec(spec)


def tokenizer_spec(path: str | None = None) -> str:
    """Read a tokenizer file; without a path the 50k byte-level one of TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Every document's doc_id with the token ids of its whole text.

    A null or empty text has no ids. Repeated rows stay; other columns go.
    """
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_spec(path))

    def rule(doc_ids: list, texts: list) -> list:
        own = codec(spec.value)
        ids = [np.array(own.encode(text or ""), np.int32) for text in texts]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return [doc_ids, pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.empty(0, np.int32)]))]

    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_columns(columns, {"doc_id": "bigint", "ids": "array<int>"}, rule)


def id_lists(ids: pa.ListArray) -> Iterator[list[int]]:
    """The ids of each row; none where they are null."""
    values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
    for start, end in zip(ends, ends[1:]):
        yield values[start:end].tolist()


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """encoded with the text that the ids of each row stand for; null ids give an empty text.

    All columns stay; one named text is replaced.
    """
    spec = encoded.sparkSession.sparkContext.broadcast(tokenizer_spec(path))

    def rule(ids: pa.Array) -> pa.Array:
        own = codec(spec.value)
        return pa.array([own.decode(row) for row in id_lists(ids)], pa.string())

    return encoded.withColumn("text", F.arrow_udf(rule, "string")("ids"))


def ids_digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of each row's ids in decimal digits, joined by commas."""
    digests = [sha256(",".join(map(str, row)).encode()).hexdigest() for row in id_lists(ids)]
    return pa.array(digests, pa.string())


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: the number of tokens and digests of its ids and decoded text."""
    encoded = encode(docs, path)
    digests = encoded.withColumn("ids_sha256", F.arrow_udf(ids_digest, "string")("ids"))
    return decode(digests, path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("text", 256).alias("decoded_sha256"),
    )
