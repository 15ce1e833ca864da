"""Find credentials in texts with a trigram index over the rules' own words.

Most rules can only match a text that holds certain words. From each regular
expression follows a Boolean query: some alternative must have all its
trigrams in the text. Postings of just those trigrams are intersected, and
only the remaining texts are searched with the expression. A rule without
mandatory trigrams searches every text.
"""

from __future__ import annotations

from itertools import product
from re import _parser as regex
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.linking import matching

#: Stands for any text, also none, between the fixed parts of an expression.
_GAP = "\0"


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` count if ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


RULES = [
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
]


def _texts(parsed: regex.SubPattern) -> list[str]:
    """What an expression can match, with gaps where that isn't fixed."""
    parts = []
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            parts.append([chr(value).lower()])
        elif name == "SUBPATTERN":
            parts.append(_texts(value[-1]))
        elif name == "BRANCH":
            parts.append([text for branch in value[1] for text in _texts(branch)])
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            parts.append(["", *_texts(value[2])])
        elif name == "MAX_REPEAT" and value[0] > 0:
            parts.append([text + _GAP for text in _texts(value[2])])
        else:
            parts.append([_GAP])
        if len(parts[-1]) > 16:
            parts[-1] = [_GAP]  # too many to list: ask for less
    return ["".join(p) for p in product(*parts)]


def trigram_query(pattern: str) -> list[set[str]]:
    """Lower-case trigrams of each alternative, all of which a match must hold; empty if any text may match."""
    found = [{t[i : i + 3] for i in range(len(t) - 2) if _GAP not in t[i : i + 3]} for t in _texts(regex.parse(pattern))]
    return found if all(found) else []


def postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (trigram, key) for each listed trigram in a text. ``texts`` has key and text."""
    lower = texts.select("key", F.lower("text").alias("lower"))
    present = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select("key", F.explode(present).alias("trigram"))


def candidates(index: DataFrame, rules: list[Rule]) -> DataFrame:
    """Texts that may match a rule: key and the kinds. Rules without a query are left out."""
    held = index.groupBy("key").agg(F.collect_set("trigram").alias("held"))
    kinds = []
    for rule in rules:
        for wanted in trigram_query(rule.pattern):
            missing = F.array_except(F.array(*map(F.lit, sorted(wanted))), "held")
            kinds.append(F.when(F.size(missing) == 0, F.lit(rule.kind)))
    return held.select("key", F.array_distinct(F.array_compact(F.array(*kinds))).alias("kinds")).where("size(kinds) > 0")


def _spans(rule: Rule, order: int) -> Column:
    """Places of all matches, from the pieces between them."""
    kept = "array<struct<start: int, rank: int, end: int>>"
    parts = F.arrays_zip(F.col("gaps"), F.col("hits"), F.col("values"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gaps"])
        end = start + F.coalesce(F.length(part["hits"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end")))
        good = F.length(part["values"]) >= rule.least
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(kept).alias("spans"))
    return F.aggregate(parts, first, add, lambda state: state["spans"])


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: list[Rule] = RULES
) -> DataFrame:
    """Secrets of every text: one row per document with its id and ``spans``.

    Spans are structs (start, rank, end): code points, end exclusive, and the
    rule's place in ``rules``, sorted by start, then rank. Matches of a rule
    are the leftmost ones that don't overlap. A null text counts as empty.
    Other columns are ignored, and repeated rows are each reported.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for wanted in query for t in wanted})
    if trigrams:
        # A key is a hash of the text: copies share it, and a collision only costs a search.
        found = candidates(postings(rows, trigrams), rules).checkpoint()
        rows = matching(rows, found, "key", "left")
    else:
        rows = rows.withColumn("kinds", F.array().cast("array<string>"))
    for n, rule in enumerate(rules):
        ask = F.array_contains("kinds", rule.kind) if queries[rule.kind] else F.lit(True)
        hits = F.when(ask, F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0)))
        rows = rows.withColumn("hits", F.coalesce(hits, F.array().cast("array<string>")))
        some = F.size("hits") > 0
        rows = rows.withColumns({
            "gaps": F.when(some, F.split("text", rule.pattern)),
            "values": F.when(some, F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group))),
        })
        rows = rows.withColumn(f"spans{n}", F.when(some, _spans(rule, n)))
    none = F.array().cast("array<struct<start: int, rank: int, end: int>>")
    every = F.concat(none, *[F.coalesce(f"spans{n}", none) for n in range(len(rules))])
    return rows.select(F.col("id").alias(id_col), F.array_sort(every).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """doc_id, matches of each rule, and all spans as kind:start:end, comma-joined, with their digest."""
    kinds = F.array(*[F.lit(r.kind) for r in RULES])

    def told(span: Column) -> Column:
        return F.concat_ws(":", F.element_at(kinds, span["rank"] + 1), span["start"], span["end"])

    listed = find_secrets(docs).withColumn("told", F.array_join(F.transform("spans", told), ","))
    ranks = F.transform("spans", lambda s: s["rank"])
    counts = [
        (F.size(ranks) - F.size(F.array_remove(ranks, n))).cast("long").alias(f"n_{r.kind}") for n, r in enumerate(RULES)
    ]
    return listed.select("doc_id", *counts, F.sha2("told", 256).alias("base_sha256"), F.col("told").alias("spans"))
