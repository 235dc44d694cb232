"""Secret scanning with a trigram index, in DataFrame operations only.

Each rule is a regular expression.  From it follow strings of which a match must
hold one, and from those a Boolean query over trigrams.  The index lists, for
every trigram that some query needs, the texts that hold it (ignoring case);
intersecting its postings leaves few candidates, in which the expression itself
is then searched.  Rules without a mandatory trigram search every text.

Spans are half-open and count characters.  Null and empty texts have none.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import product
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "array<struct<kind:string,start:int,end:int>>"
MAX_STRINGS = 64
MAX_GRAMS = 62


class Rule(NamedTuple):
    """A kind of secret.  A match counts if ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("url_login", r"://[^\s:/@]+:[^\s:/@]+@"),
)
ALL_RULES = BASE_RULES + MORE_RULES


def _all_strings(parsed: Iterable) -> set[str] | None:
    """Every string that a piece of an expression matches, in lower case; None if too many."""
    strings = {""}
    for kind, value in parsed:
        if kind is op.LITERAL:
            found = {chr(value).lower()}
        elif kind is op.IN and all(item[0] is op.LITERAL for item in value):
            found = {chr(item[1]).lower() for item in value}
        elif kind is op.SUBPATTERN:
            found = _all_strings(value[-1])
        elif kind is op.BRANCH:
            parts = [_all_strings(part) for part in value[1]]
            found = None if None in parts else set().union(*parts)
        elif kind is op.MAX_REPEAT and value[1] == 1:
            found = _all_strings(value[2])
            found = found and found | ({""} if value[0] == 0 else set())
        else:
            found = None
        if found is None or len(found) * len(strings) > MAX_STRINGS:
            return None
        strings = {a + b for a, b in product(strings, found)}
    return strings


def mandatory_strings(pattern: str) -> list[set[str]]:
    """Sets of lower-case strings: every match holds a string of each set."""
    found, current = [], {""}
    for item in [*_parser.parse(pattern), None]:
        strings = item and _all_strings([item])
        if strings and len(strings) * len(current) <= MAX_STRINGS:
            current = {a + b for a, b in product(current, strings)}
            continue
        if min(map(len, current)) >= 3:
            found.append({a for a in current if not any(b != a and b in a for b in current)})
        current = strings or {""}
    return found


def trigrams(string: str) -> set[str]:
    """All runs of three characters."""
    return {string[i:i + 3] for i in range(len(string) - 2)}


def text_key() -> Column:
    """A key for a row's doc_id and text; never null.  Repeated rows share it, and a chance match only adds candidates."""
    return F.xxhash64("doc_id", "text")


def trigram_index(docs: DataFrame, grams: Sequence[str]) -> DataFrame:
    """Postings (gram, key) of the given lower-case trigrams in ``docs`` (doc_id, text)."""
    lower = docs.select(text_key().alias("key"), F.lower("text").alias("text"))
    held = F.array_compact(F.array(*(F.when(F.contains("text", F.lit(gram)), F.lit(gram)) for gram in grams)))
    return lower.select("key", F.explode(held).alias("gram"))


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """For texts that can match a rule with mandatory trigrams: their key and ``kinds``, those rules.

    Each trigram of a string has its own bit, so a posting that occurs in several
    rows counts once.  Strings with more trigrams than bits are looked up by the first ones.
    """
    queries = [(rule.kind, part, string, gram, 1 << place) for rule in rules
               for part, strings in enumerate(mandatory_strings(rule.pattern))
               for string in sorted(strings) for place, gram in enumerate(sorted(trigrams(string))[:MAX_GRAMS])]
    query = docs.sparkSession.createDataFrame(queries, "kind string, part int, string string, gram string, bit long")
    wanted = query.groupBy("kind", "part", "string").agg(F.bit_or("bit").alias("wanted"))
    parts = query.groupBy("kind").agg(F.countDistinct("part").alias("parts"))
    held = (trigram_index(docs, sorted({gram for _, _, _, gram, _ in queries})).join(F.broadcast(query), "gram")
            .groupBy("key", "kind", "part", "string").agg(F.bit_or("bit").alias("found"))
            .join(F.broadcast(wanted), ["kind", "part", "string"]).where("found = wanted"))
    return (held.groupBy("key", "kind").agg(F.countDistinct("part").alias("found"))
            .join(F.broadcast(parts), "kind").where("found = parts")
            .groupBy("key").agg(F.collect_set("kind").alias("kinds")))


def matches(text: Column, rule: Rule) -> Column:
    """Spans of a rule's matches in a text, from left to right."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    sizes = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.length)
    parts = F.arrays_zip(F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
                         F.transform(found, F.length).alias("size"), sizes.alias("counted"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.array(F.struct(F.lit(rule.kind).alias("kind"), start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part["counted"] >= rule.min_length, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.aggregate(parts, start, step, lambda s: s["spans"])
                  ).otherwise(F.array().cast(SPAN))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = ALL_RULES) -> DataFrame:
    """``docs`` with ``secrets``: all spans by start, then by the order of the rules.

    ``docs`` needs a doc_id, which may be null or repeated, and a text; other columns
    stay as they are, except that one named ``secrets`` is replaced.
    """
    open_rules = {rule.kind for rule in rules if not mandatory_strings(rule.pattern)}
    likely = candidates(docs.select("doc_id", "text"), [rule for rule in rules if rule.kind not in open_rules])
    likely = likely.select(F.col("key").alias("_likely_key"), F.col("kinds").alias("_likely_kinds"))
    text = F.coalesce("text", F.lit(""))
    spans = F.concat(*(
        matches(text, rule) if rule.kind in open_rules else
        F.when(F.array_contains("_likely_kinds", rule.kind), matches(text, rule)).otherwise(F.array().cast(SPAN))
        for rule in rules))
    rank = F.create_map(*(F.lit(x) for i, rule in enumerate(rules) for x in (rule.kind, i)))
    order = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    ordered = F.transform(F.array_sort(order), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return (docs.join(likely, text_key() == F.col("_likely_key"), "left")
            .withColumn("secrets", ordered).drop("_likely_key", "_likely_kinds"))


def span_list(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """Text with every span replaced by ``mark``; spans must be ordered by start and may overlap."""
    def step(state: Column, span: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = F.when(span["start"] >= state["at"], F.lit(mark)).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], kept, fresh).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)
