"""Licence detection with a generalised suffix automaton of licence texts.

The automaton holds the words of every licence template. A document streams
through it word by word, which gives at each word the longest match that ends
there. Long matches are chained into spans of one template.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lojastar.llm.batches import map_columns

#: Words of lower-cased UTF-8 text: runs of ASCII letters, digits and non-ASCII characters.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")

#: Short phrases that name a licence; each place where they stand counts.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Texts by which licences are granted, each with its label.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
        "to whom the Software is furnished to do so, subject to the following conditions: The above "
        "copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU General Public License as published by the Free Software Foundation, either version "
        "3 of the License, or (at your option) any later version.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at "
        "http://mozilla.org/MPL/2.0/.",
    ),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0."),
    (
        "cc-by",
        "This work is licensed under the Creative Commons Attribution 4.0 International License.",
    ),
    ("proprietary", "All rights reserved."),
]


def words_of(text: str | None) -> list[bytes]:
    return WORDS.findall((text or "").encode().lower())


@dataclass
class Span:
    """Part of a document that follows a licence template."""

    label: str
    start: int  # first word in the document
    end: int  # after the last word
    covered: int  # words of the template that match
    share: float  # covered, of all words of the template


@dataclass
class Found:
    n_words: int
    places: list[tuple[int, str]] = field(default_factory=list)  # start and label of each phrase
    spans: list[Span] = field(default_factory=list)


class Automaton:
    """Generalised suffix automaton over words.

    templates are pairs of label and text, phrases map a phrase to its label.
    A match of fewer than shortest words never joins a chain; a chain may skip
    up to gap words; spans that cover less than share of a template are noise
    unless they cover long words or more.
    """

    def __init__(
        self,
        templates: list[tuple[str, str]],
        phrases: dict[str, str],
        shortest: int = 3,
        gap: int = 8,
        share: float = 0.8,
        long: int = 20,
    ) -> None:
        self.shortest, self.gap, self.share, self.long = shortest, gap, share, long
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[dict[int, int]] = [{}]  # template -> where a match in it ends
        self.labels = [label for label, _ in templates]
        self.sizes = []
        own = {}
        for number, (_, text) in enumerate(templates):
            words = words_of(text)
            self.sizes.append(len(words))
            last = 0
            for position, word in enumerate(words):
                last = self.add(last, word)
                self.ends[last].setdefault(number, position + 1)
        for phrase, label in phrases.items():
            last = 0
            for word in words_of(phrase):
                last = self.add(last, word)
            own[last] = (len(words_of(phrase)), label)
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True)
        for state in order:
            for number, position in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, position)
        #: The phrases that end wherever a state is reached: length and label.
        self.phrases: list[tuple[tuple[int, str], ...]] = [()] * len(self.next)
        for state in reversed(order):
            above = self.phrases[self.link[state]]
            self.phrases[state] = (*above, own[state]) if state in own else above

    def state(self, length: int, link: int, source: int | None = None) -> int:
        self.next.append(dict(self.next[source]) if source is not None else {})
        self.ends.append({})
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def split(self, p: int, word: bytes) -> int:
        """The state of the longest string of p and word, split off where it shares one."""
        q = self.next[p][word]
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self.state(self.length[p] + 1, self.link[q], q)
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def add(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self.split(last, word)
        new, p = self.state(self.length[last] + 1, 0), last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self.split(p, word)
        return new

    def scan(self, text: str | None) -> Found:
        words = words_of(text)
        found = Found(len(words))
        matches = []  # (end in the document, length, state) of matches that cannot go on
        follow, link, length, root = self.next, self.link, self.length, self.next[0]
        state = matched = 0
        for i, word in enumerate(words):
            if not state and word not in root:
                continue
            if word not in follow[state]:
                if matched >= self.shortest:
                    matches.append((i, matched, state))
                while state and word not in follow[state]:
                    state = link[state]
                    matched = length[state]
                if word not in follow[state]:
                    continue
            state = follow[state][word]
            matched += 1
            for size, label in self.phrases[state]:
                if matched >= size:
                    found.places.append((i + 1 - size, label))
        if matched >= self.shortest:
            matches.append((len(words), matched, state))
        if matches:
            found.spans = self.chain(matches)
        return found

    def chain(self, matches: list[tuple[int, int, int]]) -> list[Span]:
        """Join matches that follow one template in order, with short gaps, into spans."""
        spans: list[Span] = []
        open_chains: dict[int, list[int]] = {}  # template: start, end, its own end, covered

        def close(number: int) -> None:
            start, end, _, covered = open_chains.pop(number)
            share = covered / self.sizes[number]
            if share >= self.share or covered >= self.long:
                spans.append(Span(self.labels[number], start, end, covered, share))

        for end, size, state in matches:
            for number, own_end in self.ends[state].items():
                start, chain = end - size, open_chains.get(number)
                if chain and start - chain[1] <= self.gap and own_end > chain[2]:
                    covered = min(size, own_end - chain[2], end - chain[1])
                    open_chains[number] = [chain[0], end, own_end, chain[3] + covered]
                    continue
                if chain:
                    close(number)
                open_chains[number] = [start, end, own_end, size]
        for number in list(open_chains):
            close(number)
        return sorted(spans, key=lambda span: (span.start, span.end, span.label))


@lru_cache(maxsize=1)
def automaton() -> Automaton:
    return Automaton(TEMPLATES, PHRASES)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence phrases and template spans of every document, one row for each input row.

    A null or empty text has no words. phrase_starts and phrase_labels list the
    places of licence phrases in order; spans are written "label:start:end",
    counted in words, and score is the largest share of a template or phrase
    that the document repeats. Other columns of docs go.
    """
    fields = {
        "doc_id": "bigint",
        "n_words": "bigint",
        "phrase_starts": "array<int>",
        "phrase_labels": "array<string>",
        "span_labels": "array<string>",
        "spans": "array<string>",
        "score": "double",
    }

    def rule(doc_ids: list, texts: list) -> list:
        own = automaton()
        found = [own.scan(text) for text in texts]
        return [
            doc_ids,
            [f.n_words for f in found],
            [[start for start, _ in f.places] for f in found],
            [[label for _, label in f.places] for f in found],
            [[span.label for span in f.spans] for f in found],
            [[f"{span.label}:{span.start}:{span.end}" for span in f.spans] for f in found],
            [1.0 if f.places else min(1.0, max((s.share for s in f.spans), default=0.0)) for f in found],
        ]

    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return map_columns(columns, fields, rule)


def license_report(docs: DataFrame) -> DataFrame:
    """Per document: how often and where licence phrases stand, and all labels found."""

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size("phrase_starts").cast("bigint").alias("n_base"),
        F.array_min("phrase_starts").cast("bigint").alias("first_word"),
        F.array_max("phrase_starts").cast("bigint").alias("last_word"),
        joined(F.col("phrase_labels")).alias("base_labels"),
        joined(F.concat("phrase_labels", "span_labels")).alias("labels"),
        "score",
        "spans",
    )
