"""Secrets in texts, found with regular expressions behind a trigram index.

For each rule a Boolean query over trigrams follows from its expression: which
trigrams every match must contain. The inverted index lists, for each trigram that some
rule asks for, the texts that hold it. Intersecting these postings leaves the candidates
of each rule, and the expression itself runs only on them. Rules without
mandatory trigrams run on every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import free_name, small_side, stage


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds spans; one counts if its group ``value`` has ``min_value`` characters."""

    kind: str
    pattern: str
    value: int = 0
    min_value: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

#: A disjunction of conjunctions of trigrams.
Clause = frozenset[frozenset[str]]
#: Alternatives that are spelled out before a query gives up on being exact.
MAX_STRINGS = 16
#: Matches whose positions are added up together.
BLOCK = 256


def trigram_query(pattern: str) -> list[Clause]:
    """Conditions, all of them necessary, on the lower-case trigrams of a text with a match."""
    from re import _parser as parser

    clauses: list[Clause] = []

    def close(strings: set[str]) -> None:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        if sets and frozenset() not in sets:
            clauses.append(frozenset(sets))

    def strings_of(node) -> set[str] | None:
        """All strings that a node can match, if they are few."""
        kind, arg = str(node[0]), node[1]
        if kind == "LITERAL":
            return {chr(arg).lower()}
        if kind == "IN" and all(str(k) == "LITERAL" for k, _ in arg):
            return {chr(c).lower() for _, c in arg}
        if kind == "SUBPATTERN":
            return strings_of_all(arg[-1])
        if kind == "BRANCH":
            parts = [strings_of_all(p) for p in arg[1]]
            return None if None in parts else set().union(*parts)
        if kind == "MAX_REPEAT" and arg[1] == 1:
            inner = strings_of_all(arg[2])
            return None if inner is None else inner | ({""} if arg[0] == 0 else set())
        return None

    def strings_of_all(nodes) -> set[str] | None:
        result = {""}
        for node in nodes:
            more = strings_of(node)
            if more is None or len(more) * len(result) > MAX_STRINGS:
                return None
            result = {a + b for a, b in product(result, more)}
        return result

    run = {""}
    for node in parser.parse(pattern):
        more = strings_of(node)
        if more is None or len(more) * len(run) > MAX_STRINGS:
            close(run)
            run = {""} if more is None or len(more) > MAX_STRINGS else more
        else:
            run = {a + b for a, b in product(run, more)}
    close(run)
    return clauses


def postings(texts: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index: (trigram, text_key) for each of the numbered trigrams that a text (text_key, text) holds in lower case."""
    # A column of its own, so that a text is put in lower case once and not for every trigram.
    lower = texts.select(F.lower("text").alias("lower"), "text_key")
    held = F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(i)) for i, t in enumerate(trigrams)))
    return lower.select(held.alias("held"), "text_key").select(F.explode("held").alias("trigram"), "text_key").where("trigram IS NOT NULL")


def candidates(index: DataFrame, trigrams: Sequence[str], queries: Sequence[list[Clause]]) -> DataFrame:
    """(candidate_key, rules): for each text in the index, the numbers of the rules whose query its postings satisfy."""
    held = F.col("held")

    def holds(query: list[Clause]) -> Column:
        every = lambda needed: F.size(F.array_except(F.array(*(F.lit(trigrams.index(t)) for t in sorted(needed))), held)) == 0
        return reduce(lambda a, b: a & b, (reduce(lambda a, b: a | b, map(every, sorted(clause, key=sorted))) for clause in query))

    met = F.array_compact(F.array(*(F.when(holds(q), F.lit(i)) for i, q in enumerate(queries) if q)))
    texts = index.groupBy("text_key").agg(F.collect_set("trigram").alias("held"))
    return texts.select(F.col("text_key").alias("candidate_key"), met.alias("rules")).where(F.size("rules") > 0)


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of one rule as (start, order, end, kind): lengths of matches and of the gaps between them add up to positions.

    They are added up by blocks, first the blocks' lengths and then the matches within
    each, so a list that grows is never longer than a block or the number of blocks.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    good = lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.value)) >= rule.min_value if rule.min_value else F.lit(True)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda g: F.length(g)).alias("gap"),
        F.transform(matches, lambda m: F.struct(F.length(m).alias("n"), good(m).alias("good"))).alias("match"),
    )
    length = lambda part: part["gap"] + F.coalesce(part["match"]["n"], F.lit(0))
    span = lambda start, end: F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def add_block(state: Column, block: Column) -> Column:
        end = F.aggregate(block, state["at"], lambda at, part: at + length(part))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(state["at"].alias("at"), block.alias("parts")))).alias("found"))

    def add(state: Column, part: Column) -> Column:
        start, end = state["at"] + part["gap"], state["at"] + length(part)
        return F.struct(end.alias("at"), F.when(part["match"]["good"], F.concat(state["found"], F.array(span(start, end)))).otherwise(state["found"]).alias("found"))

    def in_blocks(parts: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / BLOCK).cast("int")), lambda i: F.slice(parts, i * BLOCK + 1, F.lit(BLOCK)))
        placed = F.aggregate(blocks, F.struct(F.lit(0).alias("at"), F.slice(F.transform(blocks, lambda b: F.struct(F.lit(0).alias("at"), b.alias("parts"))), 1, 0).alias("found")), add_block, lambda s: s["found"])
        return F.flatten(F.transform(placed, lambda b: F.aggregate(b["parts"], F.struct(b["at"].alias("at"), none.alias("found")), add, lambda s: s["found"])))

    # The one-element array keeps the matches from being searched for again wherever they are used.
    return F.flatten(F.transform(F.array(parts), in_blocks))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, text_col: str = "text", spans_col: str = "secrets") -> DataFrame:
    """``docs`` with an array of (start, order, end, kind), sorted by start and the order of the rules.

    Positions count code points; ``end`` is exclusive. Matches of one rule do not
    overlap. Null and empty texts have none. If ``docs`` has a column ``spans_col``, underscores are
    added to the new one. Texts meet the index by a hash; texts that share one can only add candidates.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    trigrams = sorted({t for q in queries for c in q for s in c for t in s})
    text, none = F.coalesce(docs[text_col], F.lit("")), F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    names, output = docs.columns, free_name(docs, spans_col)
    keyed = docs.select(F.struct(*(docs[c] for c in names)).alias("row"), text.alias("text"), F.xxhash64(text).alias("text_key"))
    if trigrams:
        found = small_side(stage(candidates(postings(keyed, trigrams), trigrams, queries), "secret-candidates"))
        keyed = keyed.join(found, F.col("text_key") == F.col("candidate_key"), "left")
    spans = [F.when(F.array_contains("rules", F.lit(i)), _spans(F.col("text"), r, i)).otherwise(none) if q else _spans(F.col("text"), r, i) for i, (r, q) in enumerate(zip(rules, queries, strict=True))]
    return keyed.select("row", F.array_sort(F.concat(*spans)).alias("spans")).select(*(F.col("row")[c].alias(c) for c in names), F.col("spans").alias(output))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
