"""Operators that compare documents, each against a brute-force version."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from lojastar.llm import (
    decontamination,
    fingerprints,
    line_dedup,
    simhash,
    substring_dedup,
)
from lojastar.llm.batches import NO_ID
from lojastar.llm.components import connected_components


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lowered(text: str) -> str:
    return text.encode().lower().decode()


def test_lines(docs, rows):
    holders = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[lowered(line.strip(" \t\n\v\f\r"))].add(NO_ID if doc_id is None else doc_id)
    found = {row.doc_id: row for row in line_dedup.line_report(docs).collect()}
    dropped = 0
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = lowered(line.strip(" \t\n\v\f\r"))
            if len(key) < 20 or len(holders[key]) < 3 or max(holders[key]) == doc_id:
                kept.append(line)
        dropped += len(lines) - len(kept)
        assert found[doc_id][1:] == (len(lines), len(lines) - len(kept), sha256("\n".join(kept)))
    assert dropped > 20 and line_dedup.line_report(docs.limit(0)).count() == 0


def test_passages(docs, rows):
    first = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - 49):
            window = tuple(words[i : i + 50])
            own = NO_ID if doc_id is None else doc_id
            first[window] = min(first.get(window, own), own)
    found = {row.doc_id: row for row in substring_dedup.passage_report(docs).collect()}
    removed = 0
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - 49):
            if first[tuple(words[i : i + 50])] < (NO_ID if doc_id is None else doc_id):
                gone |= set(range(i, i + 50))
        removed += len(gone)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert found[doc_id][1:] == (len(words), len(gone), sha256(kept))
    assert removed > 500 and substring_dedup.passage_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shard_size", [simhash.SHARD_SIZE, 8])
def test_near_duplicates(docs, rows, monkeypatch, shard_size):
    monkeypatch.setattr(simhash, "SHARD_SIZE", shard_size)
    monkeypatch.setattr(simhash, "SAMPLE_PER_SHARD", 4)
    monkeypatch.setattr(simhash, "LEAF_SIZE", 16)
    prints = {doc_id: simhash.fingerprint(text) for doc_id, text, *_ in rows}
    expected = dict.fromkeys(prints)
    for start in sorted(prints, key=lambda i: (i is None, i or 0)):
        waiting = [start] if expected[start] is None else []
        while waiting:
            own = waiting.pop()
            expected[own] = (start,)
            near = [o for o in prints if expected[o] is None and (prints[o] ^ prints[own]).bit_count() <= 3]
            expected.update(dict.fromkeys(near, (start,)))
            waiting += near
    found = simhash.near_duplicate_report(docs).collect()
    assert {row.doc_id: (row.fingerprint, row.component_id) for row in found} == {
        i: (f"{prints[i]:016x}", expected[i][0]) for i in prints
    }
    assert len({row.component_id for row in found}) < len(found)


def test_one_document_of_each_group_stays(docs):
    kept = simhash.drop_near_duplicates(docs.union(docs))
    groups = simhash.near_duplicate_report(docs).select("component_id").distinct()
    assert kept.count() == groups.count() and kept.columns == docs.columns
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(40).selectExpr("id * 7 % 41 AS a", "(id + 1) * 7 % 41 AS b")
    more = spark.createDataFrame([(100, 101), (101, 101), (103, 101)], "a bigint, b bigint")
    found = {row.node: row.component for row in connected_components(chain.union(more)).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 0), 101: 100, 103: 100}


def test_fingerprints(docs, rows):
    order = sorted(rows, key=lambda row: NO_ID if row[0] is None else row[0], reverse=True)
    found = {row.doc_id: row for row in fingerprints.fingerprint_report(docs, n_ranges=7).collect()}
    assert len(found) == len(rows)
    for own, following in zip(order, order[1:] + order[:1]):
        text, other = own[1] or "", following[1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + other[:third]
        row = found[own[0]]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(edited))
        exact = []
        for one in (edited, other):
            a, b = ({*fingerprints.shingle_hashes(t, 5).tolist()} for t in (text, one))
            exact.append(len(a & b) / len(a | b) if a | b else 1.0)
        assert (row.near_edited, row.near_next) == pytest.approx(exact, abs=0.2)
    assert fingerprints.fingerprint_report(docs.limit(0)).count() == 0


def test_sketches_merge():
    one, other = (" ".join(f"{k}{i}" for i in range(5000)) for k in "ab")
    a, b = fingerprints.sketch(one), fingerprints.sketch(other)
    together = fingerprints.merge(a, b)
    assert fingerprints.containment(a, together) == 1.0
    assert fingerprints.likeness(a, together) == pytest.approx(0.5, abs=0.1)
    assert (fingerprints.parsed(fingerprints.written(a)) == a).all()


def test_benchmark_items(spark, docs, rows):
    long_text = rows[5][1]
    items = [(1, " ".join(long_text.split()[:30]).upper() + "!"), (2, "nothing like it is anywhere here"), (3, None), (4, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = set()
    for item_id, item in items:
        wanted = decontamination.shingles(decontamination.plain(item).split())
        for doc_id, text, *_ in rows:
            held = decontamination.shingles(decontamination.plain(text).split())
            if wanted and len(wanted & held) / len(wanted) >= 0.8:
                expected.add((doc_id, item_id))
    found = decontamination.leaks(docs, benchmark).collect()
    assert {(row.doc_id, row.item_id) for row in found} == expected and (5, 1) in expected
    clean = decontamination.drop_leaks(docs, benchmark)
    assert clean.count() == docs.count() - len({d for d, _ in expected}) and clean.columns == docs.columns
    assert decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_short_items_are_found_in_longer_documents(spark):
    texts = ["So, what is light? Nobody in the room knew.", "What is light", "what is the light of day here", "light", ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "What is light?"), (2, "light"), (3, "?")], "item_id bigint, text string")
    found = {(row.doc_id, row.item_id, row.containment) for row in decontamination.leaks(frame, items).collect()}
    assert found == {(0, 1, 1.0), (0, 2, 1.0), (1, 1, 1.0), (1, 2, 1.0), (2, 2, 1.0), (3, 2, 1.0)}
    left = decontamination.drop_leaks(frame, items).collect()
    assert [row.doc_id for row in left] == [0, 2, 4]


def test_pipeline(spark, docs, rows, tmp_path):
    import corpus_pipeline

    docs.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark = spark.createDataFrame([(1, rows[7][1])], "item_id bigint, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    left = {row.doc_id: row for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 7 not in left and 900 not in left and 902 not in left
    assert 9 in left and len(left[9].ids) == left[9].n_tokens > 0


@pytest.mark.parametrize("parts", [1, 5])
def test_repeated_rows_keep_their_passages(spark, parts):
    """Rows with one doc_id take nothing from each other, wherever they stand."""
    words = [f"w{i}" for i in range(80)]
    text = " ".join(words)
    rows = [(1, text), (1, text), (1, f"{text} more"), (2, f"start {text}"), (2, f"start {text}"), (3, " ".join(words[:49]))]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(parts)
    found = sorted(tuple(row)[::2] + (row.n_removed,) for row in substring_dedup.drop_repeated_passages(frame).collect())
    assert found == [(1, 80, 0), (1, 80, 0), (1, 81, 0), (2, 81, 80), (2, 81, 80), (3, 49, 0)]
