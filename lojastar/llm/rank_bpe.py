"""Byte-level byte-pair encoding by ranks: text to token ids and back.

The vocabulary is a rank file: one token for each line, its bytes in base 64 and
its rank, which is also its id. A text is split into words. Most words are tokens
themselves; a minimal perfect hash of the vocabulary finds their ids for a whole
batch at once. The bytes of any other word form a linked list, and a heap of
ranks says which neighbours join next.
"""

from __future__ import annotations

import os
from base64 import b64decode
from collections.abc import Iterator
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojastar.llm.batches import arrow_schema, ddl
from lojastar.llm.columns import expanded, slices
from lojastar.llm.perfect_hash import WordTable

#: Splits a text into the words that joined bytes never cross.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Each worker remembers the ids of so many words that are no tokens.
REMEMBERED_WORDS = 200_000
#: Texts are encoded in slices of about so many bytes, since their words take many times as much.
SLICE_BYTES = 1 << 21


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a rank file; without a path the 50k byte-level one of TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        return {b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class RankCodec:
    """One vocabulary of ranks, ready to encode and decode."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.pattern = pattern
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        #: For each token, the ranks of the tokens that it forms with a second one.
        self.joins: list[dict[int, int]] = [{} for _ in self.tokens]
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    self.joins[left][right] = rank
        words = [(word, rank) for token, rank in ranks.items() if (word := readable(token)) is not None]
        self.table = WordTable(pa.array([word for word, _ in words], pa.string()))
        ids = np.array([rank for _, rank in words], np.int32)
        self.table_ids = np.empty_like(ids)
        self.table_ids[self.table.find(pa.array([word for word, _ in words], pa.string()))] = ids
        self.remembered: dict[str, list[int]] = {}

    def join(self, word: str) -> list[int]:
        """The ids of a word: the lowest rank joins first, the leftmost among equal ones."""
        joins = self.joins
        ids = [self.byte_ids[b] for b in word.encode()]
        end = len(ids)
        ids.append(-1)
        before, after = list(range(-1, end)), list(range(1, end + 2))
        #: For each place, the rank that its token forms with the next one.
        formed = [joins[a].get(b, -1) for a, b in zip(ids, ids[1:])]
        heap = [rank * end + i for i, rank in enumerate(formed) if rank >= 0]
        heapify(heap)
        while heap:
            rank, i = divmod(heappop(heap), end)
            if formed[i] != rank:
                continue  # one of the two has joined another since
            j = after[i]
            k = after[i] = after[j]
            before[k] = i
            ids[i], ids[j], formed[j] = rank, -1, -1
            new = formed[i] = joins[rank].get(ids[k], -1)
            if new >= 0:
                heappush(heap, new * end + i)
            h = before[i]
            if h >= 0:
                new = formed[h] = joins[ids[h]].get(rank, -1)
                if new >= 0:
                    heappush(heap, new * end + h)
        return [i for i in ids if i >= 0]

    def recall(self, word: str) -> list[int]:
        ids = self.remembered.get(word)
        if ids is None:
            if len(self.remembered) >= REMEMBERED_WORDS:
                self.remembered.clear()
            ids = self.remembered[word] = self.join(word)
        return ids

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The token ids of each text."""
        found = [regex.findall(self.pattern, text) for text in texts]
        ends = np.cumsum([0, *map(len, found)])
        words = pa.chunked_array([pa.array(own, pa.string()) for own in found], pa.string())
        encoded = words.combine_chunks().dictionary_encode()
        codes, distinct = encoded.indices.to_numpy(), encoded.dictionary
        numbers = self.table.find(distinct)
        known = numbers >= 0
        others = [self.recall(word) for word in distinct.filter(pa.array(~known)).to_pylist()]
        lengths = np.ones(len(distinct), np.int64)
        lengths[~known] = list(map(len, others))
        starts = np.cumsum(lengths) - lengths
        ids = np.empty(int(lengths.sum()), np.int32)
        ids[starts[known]] = self.table_ids[numbers[known]]
        ids[expanded(lengths[~known], starts[~known])] = [i for own in others for i in own]
        sizes = lengths[codes]
        places = np.r_[0, np.cumsum(sizes)][ends].astype(np.int32)
        return pa.ListArray.from_arrays(places, ids[expanded(sizes, starts[codes])])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def readable(token: bytes) -> str | None:
    """The text of a token; None if its bytes are only a part of a character."""
    try:
        return token.decode()
    except UnicodeDecodeError:
        return None


def encode(docs: DataFrame, path: str | None = None, pattern: str = PATTERN) -> DataFrame:
    """Every document's doc_id with the token ids of its whole text.

    A null or empty text has no ids; strings of special tokens are ordinary
    text. Repeated rows stay; other columns go.
    """
    codec = docs.sparkSession.sparkContext.broadcast(RankCodec(read_ranks(path), pattern))
    fields = {"doc_id": "bigint", "ids": "array<int>"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE_BYTES):
            texts = [text or "" for text in part["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], codec.value.encode(texts)], schema=arrow_schema(fields)
            )

    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return columns.mapInArrow(run, ddl(fields))


def id_lists(ids: pa.ListArray) -> Iterator[list[int]]:
    """The ids of each row; none where they are null."""
    values, ends = ids.values.to_numpy(), ids.offsets.to_numpy()
    for start, end in zip(ends, ends[1:]):
        yield values[start:end].tolist()


def decode(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """encoded with the bytes that the ids of each row stand for; null ids give none.

    The column is named data, since ids cut from a longer text need not end at a
    whole character. All other columns stay.
    """
    codec = encoded.sparkSession.sparkContext.broadcast(RankCodec(read_ranks(path)))

    def rule(ids: pa.Array) -> pa.Array:
        return pa.array(map(codec.value.decode, id_lists(ids)), pa.binary())

    return encoded.withColumn("data", F.arrow_udf(rule, "binary")("ids"))


def ids_digest(ids: pa.Array) -> pa.Array:
    """SHA-256 of each row's ids in decimal digits, joined by spaces."""
    return pa.array([sha256(" ".join(map(str, row)).encode()).hexdigest() for row in id_lists(ids)])


def rank_token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: the number of tokens and digests of its ids and decoded bytes."""
    encoded = encode(docs, path)
    digests = encoded.withColumn("ids_sha256", F.arrow_udf(ids_digest, "string")("ids"))
    return decode(digests, path).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        "ids_sha256",
        F.sha2("data", 256).alias("decoded_sha256"),
    )
