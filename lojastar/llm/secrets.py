"""Credentials in documents, found through a trigram index.

From the regular expression of each rule follows a Boolean query over the
trigrams that any match must contain. An inverted index holds the documents of
every such trigram; intersecting its postings leaves the documents in which a
rule is tried at all. Rules without mandatory trigrams are tried everywhere.
Everything runs as DataFrame functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from re import _parser as parser

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lojastar.llm.batches import NO_ID, identified


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of pattern whose group has at least shortest characters."""

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


RULES = [
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        group=2,
        shortest=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    # Formats of keys that well-known services and tools hand out.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud", r"AIza[0-9A-Za-z_-]{35,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
]

#: The most strings that one part of a pattern is spelled out to.
SPELLED = 64

#: All alternatives of which one must hold; each is a set of trigrams that stand together.
Clause = frozenset[frozenset[str]]


def spelled(items) -> set[str] | None:
    """All strings that a parsed pattern matches, None if they are many or unbounded."""
    found = {""}
    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            options = {chr(value)}
        elif name == "IN":
            options = {chr(v) for k, v in value} if all(str(k) == "LITERAL" for k, _ in value) else None
        elif name == "SUBPATTERN":
            options = spelled(value[3])
        elif name == "BRANCH":
            each = [spelled(branch) for branch in value[1]]
            options = None if None in each else set().union(*each)
        elif name == "MAX_REPEAT" and value[1] == 1:
            options = spelled(value[2])
            options = options | {""} if options is not None and value[0] == 0 else options
        else:
            options = None
        if options is None or len(found) * len(options) > SPELLED:
            return None
        found = {start + end for start in found for end in options}
    return found


def trigram_query(pattern: str) -> set[Clause]:
    """Clauses over lower-case trigrams that all hold in every text with a match."""
    clauses, found = set(), {""}

    def close() -> None:
        if all(len(text) > 2 for text in found):
            sets = {frozenset(t[i : i + 3].lower() for i in range(len(t) - 2)) for t in found}
            clauses.add(frozenset(s for s in sets if not any(other < s for other in sets)))

    for item in parser.parse(pattern):
        options = spelled([item])
        if options is None or len(found) * len(options) > SPELLED:
            close()
            found = options if options and len(options) <= SPELLED else {""}
        else:
            found = {start + end for start in found for end in options}
    close()
    return clauses


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index: one row for each trigram and document (order_id, text_hash) that holds it."""
    any_of = "(?=(" + "|".join(map(re.escape, trigrams)) + "))"
    held = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(any_of), F.lit(1)))
    return docs.select(F.explode(held).alias("trigram"), "order_id", "text_hash")


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Documents that at least one rule's trigrams allow, with the kinds of those rules.

    Each trigram is one bit; the postings of a document come together as the
    union of its bits, and a set of trigrams holds if all its bits are there.
    """
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({t for query in queries.values() for c in query for s in c for t in s})
    place = {trigram: divmod(i, 63) for i, trigram in enumerate(trigrams)}
    words = range(len(trigrams) // 63 + 1)
    bit = F.create_map(*[F.lit(x) for t, (_, b) in place.items() for x in (t, 1 << b)])
    word = F.create_map(*[F.lit(x) for t, (w, _) in place.items() for x in (t, w)])
    marked = postings(docs, trigrams).select(
        "order_id",
        "text_hash",
        bit[F.col("trigram")].cast("bigint").alias("bit"),
        word[F.col("trigram")].alias("word"),
    )
    held = marked.groupBy("order_id", "text_hash").agg(
        *[
            F.coalesce(F.bit_or(F.when(F.col("word") == w, F.col("bit"))), F.lit(0)).alias(f"held_{w}")
            for w in words
        ]
    )

    def holds(trigrams: frozenset[str]) -> Column:
        masks = [sum(1 << place[t][1] for t in trigrams if place[t][0] == w) for w in words]
        tests = [F.col(f"held_{w}").bitwiseAND(F.lit(m)) == m for w, m in enumerate(masks) if m]
        return reduce(Column.__and__, tests)

    def allowed(query: set[Clause]) -> Column:
        return reduce(Column.__and__, [reduce(Column.__or__, map(holds, clause)) for clause in query])

    kinds = F.array_compact(F.array(*[F.when(allowed(q), F.lit(kind)) for kind, q in queries.items()]))
    return held.select("order_id", "text_hash", kinds.alias("kinds")).where(F.size("kinds") > 0)


def matches(rule: Rule, number: int) -> Column:
    """All matches of a rule in text, leftmost first and without overlaps.

    Each has its place among them, the characters skipped since the last one,
    its own and those of the group that must be long enough.
    """
    pattern = F.lit(rule.pattern)
    each = F.arrays_zip(
        F.split("text", pattern, -1).alias("skipped"),
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
    )
    return F.transform(
        F.filter(each, lambda m: m["whole"].isNotNull()),
        lambda m, i: F.struct(
            F.lit(number).alias("rule"),
            i.alias("place"),
            F.length(m["skipped"]).alias("skipped"),
            F.length(m["whole"]).alias("size"),
            (F.length(m["value"]) >= rule.shortest).alias("valid"),
        ),
    )


def scan_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """doc_id and spans (start, end, kind) of all secrets in every document.

    start and end count characters, end exclusive; spans are sorted by start,
    then in the order of the rules. A document without secrets has no spans. A
    null text counts as empty. Repeated rows stay. Other columns go.
    """
    texts = identified(docs).select("order_id", "text_hash", "text")
    kinds = candidates(texts, rules)
    # Repeated rows are told apart, so that each has its own spans.
    document = ["order_id", "text_hash", "row"]
    searched = texts.join(kinds, document[:2], "left").withColumn("row", F.monotonically_increasing_id())
    none = F.array().cast("array<struct<rule:int,place:int,skipped:int,size:int,valid:boolean>>")
    found = []
    for number, rule in enumerate(rules):
        if trigram_query(rule.pattern):
            wanted = F.array_contains("kinds", rule.kind)
        else:
            wanted = F.col("text").rlike(rule.pattern)
        found.append(F.when(wanted, matches(rule, number)).otherwise(none))
    each = searched.select(*document, F.explode_outer(F.concat(*found)).alias("m")).select(*document, "m.*")
    before = Window.partitionBy(*document, "rule").orderBy("place")
    end = F.sum(F.col("skipped") + F.col("size")).over(before.rowsBetween(Window.unboundedPreceding, 0))
    named = F.array(*[F.lit(rule.kind) for rule in rules])
    span = F.struct(
        (F.col("end") - F.col("size")).alias("start"), "rule", "end", named[F.col("rule")].alias("kind")
    )
    spans = (
        each.withColumn("end", end)
        .groupBy(*document)
        .agg(F.sort_array(F.collect_list(F.when(F.col("valid"), span))).alias("spans"))
    )
    return spans.select(
        F.nullif("order_id", F.lit(NO_ID)).alias("doc_id"),
        F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("spans"),
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of basic secrets of each kind, a digest of them, and all spans."""
    basic = ["assign", "access", "hex"]

    def written(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return scan_secrets(docs).select(
        "doc_id",
        *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in basic],
        F.sha2(written(of(*basic)), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )
