"""Corpus counts against brute force, and byte-pair encoding by ranks against the public library."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lojastar.llm import collocations, rank_bpe, vocabulary_audit
from lojastar.llm.perfect_hash import WordTable
from lojastar.llm.quotient_filter import QuotientFilter, merged, permuted


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


@pytest.fixture(scope="module")
def twice(docs):
    """The documents with some rows repeated, in other partitions and in the same one."""
    return docs.union(docs.where("doc_id % 7 = 0 OR doc_id > 899")).union(docs.where("doc_id = 10")).repartition(5)


def phrases_by_brute_force(rows: list, least: int, longest: int, listed: int) -> list[tuple]:
    found, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", lower(text)):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, counts in found.items():
        often = {phrase: a for phrase, a in counts.items() if a >= least and len(phrase) > 1}
        inside = {
            phrase[i : i + size]
            for phrase, a in often.items()
            for size in range(2, len(phrase))
            for i in range(len(phrase) - size + 1)
            if a >= counts[phrase[i : i + size]]
        }
        rows = []
        for phrase in often.keys() - inside:
            a = often[phrase]
            cuts = [(counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase))]
            score, k = min((1000 * a * n[lang] // (l * r), k) for k, (l, r) in enumerate(cuts))
            rows.append((-score, -a, " ".join(phrase).encode(), *cuts[k]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:listed], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("least, longest, listed", [(12, 5, 2000), (3, 3, 10), (10**6, 5, 10)])
def test_phrases_match_brute_force(twice, least, longest, listed):
    rows = twice.select("lang", "text").collect()
    found = collocations.collocations(twice, least, longest, listed).collect()
    assert sorted(map(tuple, found)) == phrases_by_brute_force(rows, least, longest, listed)


def test_phrase_scores_pass_64_bits(spark):
    from pyspark.sql import functions as F

    n = 4 * 10**12
    row = spark.createDataFrame(
        [(["a", "b", "c"], n - 5, n, [n - 1, n - 3, n - 5], [n - 2, n - 4, n - 5])],
        "words array<string>, a bigint, n bigint, firsts array<bigint>, lasts array<bigint>",
    )
    cut = row.select(collocations.weakest_cut().alias("cut")).select(F.col("cut.*")).first()
    cuts = [(1000 * (n - 5) * n // (l * r), k, l, r) for k, l, r in ((1, n - 1, n - 4), (2, n - 3, n - 2))]
    assert tuple(cut) == min(cuts)


def audit_by_brute_force(rows: list, least: int, listed: int) -> list[tuple]:
    documents, uses = Counter(), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        uses[lang or "", source or ""].update(terms)
        documents.update({(lang or "", term) for term in terms})
    kept = defaultdict(list)
    for (lang, term), n in documents.items():
        if n >= least:
            kept[lang].append(term)

    def shares(counts: Counter, terms: list) -> dict:
        whole = sum(counts[term] for term in terms) + 5 * len(terms)
        return {term: 1 + 10**9 * (counts[term] + 5) // whole for term in terms}

    result = []
    for (lang, source), counts in uses.items():
        terms, own = kept[lang], shares(counts, kept[lang])
        rest = {name: shares(other, terms) for (l, name), other in uses.items() if l == lang}
        whole = shares(sum((other for (l, _), other in uses.items() if l == lang), Counter()), terms)
        pairs = [(-sum(abs(own[t] - q[t]) for t in terms), s.encode()) for s, q in rest.items() if s != source]
        above = [(whole[t] - own[t], t.encode()) for t in terms if counts[t] and own[t] > whole[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(above)[:listed])):
            result += [(lang, source, part, i.decode(), -v, rank) for rank, (v, i) in enumerate(found, 1)]
    return sorted(result)


@pytest.mark.parametrize("small", [False, True])
def test_source_audit_matches_brute_force(twice, monkeypatch, small):
    if small:  # several tables, passes, blocks and tiles
        sizes = {"TABLE_TERMS": 4, "PASS_TERMS": 9, "BLOCK_TERMS": 3, "TILE_SOURCES": 2}
        for name, value in sizes.items():
            monkeypatch.setattr(vocabulary_audit, name, value)
    sources = "CASE WHEN doc_id % 5 = 0 THEN NULL ELSE concat('s', doc_id % 6) END"
    rows = twice.selectExpr("doc_id", "lang", "text", f"{sources} AS source", "'own' AS rank", "1 AS n")
    found = vocabulary_audit.audit_sources(rows, least=9, listed=7).collect()
    plain = rows.select("lang", "source", "text").collect()
    assert sorted(map(tuple, found)) == audit_by_brute_force(plain, least=9, listed=7)


def test_shares_pass_64_bits(spark):
    row = spark.createDataFrame([(10**13, 4 * 10**13, 3)], "n bigint, all bigint, size bigint")
    assert row.select(vocabulary_audit.share("n")).first()[0] == 1 + 10**9 * (10**13 + 5) // (4 * 10**13 + 15)


def test_ranks_encode_like_the_public_library(twice):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = rank_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=rank_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = {row.doc_id: row.text or "" for row in twice.collect()}
    found = rank_bpe.decode(rank_bpe.encode(twice)).collect()
    assert len(found) == twice.count()
    for row in found:
        assert row.ids == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.data) == texts[row.doc_id].encode()
    rng = random.Random(2)
    odd = ["".join(rng.choices("ab \n\t's.é漢1\x1c\x85\U0001f600", k=rng.randint(0, 40))) for _ in range(3000)]
    odd += ["<|endoftext|>", "ab" * 300_000]
    codec = rank_bpe.RankCodec(ranks)
    assert codec.encode(odd).to_pylist() == [library.encode_ordinary(text) for text in odd]


def test_empty_tables_give_no_rows(docs):
    none = docs.limit(0)
    assert rank_bpe.rank_token_digests(none).collect() == []
    assert collocations.collocations(none).collect() == []
    assert vocabulary_audit.audit_sources(none).collect() == []


def test_perfect_hash_numbers_every_word_once():
    rng = random.Random(3)
    words = list({"".join(rng.choices("abcé", k=rng.randint(0, 9))) for _ in range(20_000)})
    table = WordTable(pa.array(words))
    assert len(table.words) == len(words)
    numbers = table.find(pa.array(words))
    assert sorted(numbers) == list(range(len(words)))
    assert [table.words[int(i)].as_py() for i in numbers[:50]] == words[:50]
    assert set(table.find(pa.array(["x", "y" * 5000]))) == {-1}


@pytest.mark.parametrize("bits", [6, 30, 37, 64])
def test_quotient_filters_lose_nothing(bits):
    rng = np.random.default_rng(4)
    top = min(1 << bits, 3000)
    parts = [np.unique(rng.integers(0, top, 2000).astype(np.uint64), return_counts=True) for _ in range(3)]
    filters, total = [], Counter()
    for keys, counts in parts:
        counts = counts * rng.integers(1, 400, len(counts))
        total.update(dict(zip(keys.tolist(), counts.tolist())))
        mixed = permuted(keys, bits)
        order = np.argsort(mixed)
        filters.append(QuotientFilter.loads(QuotientFilter.of(mixed[order], counts[order], bits).dumps()))
    keys, counts, places = merged(filters)
    assert dict(zip(permuted(keys, bits, back=True).tolist(), counts.tolist())) == total
    assert np.array_equal(keys[places], np.concatenate([one.items()[0] for one in filters]))
