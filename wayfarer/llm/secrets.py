"""Secret scans with a trigram index, in DataFrame functions only.

Each rule is a regular expression. The strings that any match must hold are read off the
expression's own parse tree and cut into trigrams: a Boolean query, alternatives of
trigrams that must all occur. The index lists, for each trigram of any query, the documents
that hold it. Joining queries with the index and counting trigrams per document intersects
the lists; only the documents left are searched for that rule. Rules without mandatory
trigrams search every document.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfarer.llm.tables import unused


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds leftmost matches one after the other; those with a shorter ``group`` are dropped."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         least=8, group=2),
    Rule("access", r"AKIA[A-Z0-9]{12,}", least=16),
    Rule("hex", r"[0-9a-f]{32,}", least=32),
)
# From the BEGIN line to the matching END line, or over the header and base64 lines that follow
# where it is missing. Line breaks may be written as \n, as in JSON.
_BREAK = r"(?:\s|\\[rn])"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{_BREAK}++[A-Z][A-Za-z-]*+:\x20[^\n\\]*+)*+(?:{_BREAK}++[A-Za-z0-9+/=]{{40,}}+)*+"
    rf"(?:{_BREAK}++(?:[A-Za-z0-9+/]{{4}})*+(?:[A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=))?+)")
MORE_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private-key", PRIVATE_KEY),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"[rs]k_live_[0-9A-Za-z]{24,}"),
)
RULES = BASE_RULES + MORE_RULES


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match holds in full.

    An empty list means that some match may hold no known trigram.
    """
    parser = re._parser

    def grams(text: str) -> frozenset[str]:
        low = text.lower()
        return frozenset(low[i:i + 3] for i in range(len(low) - 2))

    def walk(items) -> list[tuple[str | None, frozenset[str]]]:
        """``(text if it is exact, trigrams within)`` of every alternative of a sequence."""
        found: list[tuple[list[str], frozenset[str], bool]] = [([""], frozenset(), True)]
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                options = [(chr(value), frozenset())]
            elif name == "SUBPATTERN":
                options = walk(value[3])
            elif name == "BRANCH":
                options = [o for branch in value[1] for o in walk(branch)]
            elif name == "MAX_REPEAT" and value[0] > 0:
                options = [(None, o[1] | grams(o[0] or "")) for o in walk(value[2])]
            else:
                options = [(None, frozenset())]
            found = [((runs[:-1] + [runs[-1] + text], held | more, exact) if text is not None
                      else (runs + [""], held | more, False))
                     for runs, held, exact in found for text, more in options]
        return [(runs[0] if exact else None, held.union(*map(grams, runs))) for runs, held, exact in found]

    options = [held | grams(text or "") for text, held in walk(parser.parse(pattern))]
    return sorted(set(options), key=sorted) if all(options) else []


def _candidates(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``_key, rules``: for each document, the indexed rules whose trigram query it meets."""
    spark = rows.sparkSession
    queries = [(rule.kind, number, gram, len(option)) for rule in rules
               for number, option in enumerate(trigram_query(rule.pattern)) for gram in sorted(option)]
    wanted = sorted({gram for _, _, gram, _ in queries})
    low = rows.select("_key", F.lower("_text").alias("_low"))
    index = low.select("_key", F.explode(F.array_compact(F.array(
        *[F.when(F.col("_low").contains(g), F.lit(g)) for g in wanted]))).alias("gram"))
    # A few rows for each rule, so sending them to every task costs nothing.
    query = F.broadcast(spark.createDataFrame(queries, "kind string, option int, gram string, needed int"))
    met = index.join(query, "gram").groupBy("_key", "kind", "option", "needed").agg(
        F.count_distinct("gram").alias("held")).filter("held = needed")
    return met.groupBy("_key").agg(F.collect_set("kind").alias("rules"))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """``(start, order, kind, end)`` of each match, in code points.

    What lies between the matches gives their places: a match starts after all earlier
    matches and everything between them.
    """
    pattern = F.lit(rule.pattern)
    between, found = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    kept = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    each = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("gap"), found.alias("all"), kept.alias("part"))
    kind = "array<struct<start:int,order:int,kind:string,end:int>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def add(held: Column, item: Column) -> Column:
        begin = held["at"] + F.length(item["gap"])
        end = begin + F.length(item["all"])
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"),
                        end.alias("end"))
        return F.struct(end.alias("at"), F.when(F.length(item["part"]) >= rule.least, F.concat(
            held["spans"], F.array(span))).otherwise(held["spans"]).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(each, start, add, lambda held: held["spans"])).otherwise(
        F.array().cast(kind))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text", key: str = "doc_id",
                 into: str = "secrets") -> DataFrame:
    """``docs`` with a column ``into``, which replaces one of that name: every rule's matches as ``(start, order, kind, end)``.

    Matches are sorted by start, then by the rules' order; ``end`` is exclusive and both count
    code points. Spans of different rules may overlap. A null or empty text has none. Every row
    is kept with all its columns, repeated rows too.
    """
    rows = docs.select(F.col(key).alias("_key"), F.coalesce(text, F.lit("")).alias("_text"))
    indexed = [r for r in rules if trigram_query(r.pattern)]
    found = _candidates(rows, indexed) if indexed else None
    own, held = unused("_key", docs), unused("_rules", docs)
    if found is not None:
        found = found.withColumnsRenamed({"_key": own, "rules": held})
        docs = docs.join(found, F.col(key).eqNullSafe(F.col(own)), "left")
    whole = F.coalesce(F.col(text), F.lit(""))
    parts = []
    for order, rule in enumerate(rules):
        spans = _spans(whole, rule, order)
        if rule in indexed:
            spans = F.when(F.array_contains(held, rule.kind), spans)
        parts.append(F.coalesce(spans, F.array().cast("array<struct<start:int,order:int,kind:string,end:int>>")))
    return docs.withColumn(into, F.array_sort(F.concat(*parts))).drop(own, held)


def printed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one."""
    def add(held: Column, s: Column) -> Column:
        more = F.concat(held["out"], F.substr(text, held["at"] + 1, s["start"] - held["at"]), F.lit(mark))
        return F.struct(F.greatest(held["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= held["at"], more).otherwise(held["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(
        spans, start, add, lambda h: F.concat(h["out"], F.substr(text, h["at"] + 1, F.length(text))))).otherwise(text)
