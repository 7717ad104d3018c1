"""Secrets in texts, found through a trigram index.

Each rule's regular expression is turned into a Boolean query over the trigrams that any match must hold.
An inverted index lists the documents of each trigram that some rule asks for; intersecting the lists gives
a rule's candidates, and only they are searched with the expression itself. A rule whose expression demands
no trigram searches every document.
"""

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.spans import replace_spans

SPANS = "array<struct<start:int,kind:int,end:int>>"
#: Alternatives of one literal run that are followed before the run is cut.
MOST_STRINGS = 32


@dataclass(frozen=True)
class Rule:
    """A kind of secret. ``group`` of a match must have ``least`` characters; other matches are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35,}"),
    Rule("pem", r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY-----"),
)


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """The trigrams that a match must hold, in lower case: every clause needs one of its trigram sets whole.

    An empty query means that the pattern demands no trigram.
    """
    clauses: list[set[frozenset[str]]] = []

    def close(strings: set[str]) -> set[str]:
        if strings and all(len(s) >= 3 for s in strings):
            clauses.append({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings})
        return {""}

    def exact(items) -> set[str] | None:
        """All strings that items match, if they are few; else None."""
        found = {""}
        for op, value in items:
            name = str(op)
            if name == "LITERAL":
                step = {chr(value).lower()}
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
                step = {chr(v).lower() for _, v in value}
            elif name == "SUBPATTERN":
                step = exact(value[3])
            elif name == "BRANCH":
                parts = [exact(x) for x in value[1]]
                step = None if None in parts else set().union(*parts)
            elif name == "MAX_REPEAT" and value[1] == 1:
                step = exact(value[2])
                step = step and step | {""} if value[0] == 0 else step
            else:
                step = None
            if step is None or len(found) * len(step) > MOST_STRINGS:
                return None
            found = {a + b for a, b in product(found, step)}
        return found

    def walk(items) -> None:
        run = {""}
        for item in items:
            step = exact([item])
            if step is None:
                run = close(run)
                if str(item[0]) == "SUBPATTERN":
                    walk(item[1][3])
                elif str(item[0]) == "MAX_REPEAT" and item[1][0] > 0:
                    walk(item[1][2])
            elif len(run) * len(step) > MOST_STRINGS:
                close(run)
                run = step
            else:
                run = {a + b for a, b in product(run, step)}
        close(run)

    walk(re._parser.parse(pattern))
    return clauses


def trigram_postings(texts: DataFrame, rules=RULES, key: str = "doc_id") -> DataFrame:
    """The inverted index: (trigram, key) for every trigram that some rule asks for and a text holds."""
    asked = sorted({t for rule in rules for clause in trigram_query(rule.pattern) for grams in clause for t in grams})
    lowered = texts.select(F.col(key).alias("key"), F.lower("text").alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in asked]))
    return lowered.select(F.explode(held).alias("trigram"), "key")


def candidates(postings: DataFrame, rules=RULES) -> DataFrame:
    """Documents whose trigrams meet a rule's query: (key, kinds)."""
    def meets(rule: Rule) -> Column:
        every = F.lit(True)
        for clause in trigram_query(rule.pattern):
            some = F.lit(False)
            for grams in sorted(clause, key=sorted):
                some = some | (F.size(F.array_intersect("grams", F.array(*map(F.lit, sorted(grams))))) == len(grams))
            every = every & some
        return every

    kinds = F.array_compact(F.array(*[F.when(meets(r), F.lit(r.kind)) for r in rules if trigram_query(r.pattern)]))
    return (postings.groupBy("key").agg(F.collect_set("trigram").alias("grams"))
            .select("key", kinds.alias("kinds")).where(F.size("kinds") > 0))


def matches(text: Column, rule: Rule, number: int) -> Column:
    """Spans of the rule's matches, in code points: what lies between them gives their places."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    valued = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    pairs = F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), 1, F.size(found)).alias("gap"), found.alias("hit"), valued.alias("value"))

    def extend(state: Column, m: Column) -> Column:
        start = state["at"] + F.length(m["gap"])
        end = start + F.length(m["hit"])
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(m["value"]) >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), extend, lambda s: s["spans"])).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, rules=RULES, key: str = "doc_id") -> DataFrame:
    """Add ``secrets``: the spans (start, kind as its number in rules, end exclusive) of every text, by start, then kind.

    A column of that name is replaced. Null and empty texts have no spans. Repeated keys are fine: a row is
    searched if any text under its key holds the trigrams, and only its own matches count.
    """
    likely = candidates(trigram_postings(docs, rules, key), rules).select(F.col("key").alias("_key"), F.col("kinds").alias("_kinds"))
    joined = docs.join(likely, F.col(key).eqNullSafe(F.col("_key")), "left")
    spans = []
    for number, rule in enumerate(rules):
        found = matches(F.col("text"), rule, number)
        spans.append(F.when(F.array_contains("_kinds", rule.kind), found).otherwise(F.array().cast(SPANS)) if trigram_query(rule.pattern) else found)
    return (joined.withColumn("secrets", F.coalesce(F.array_sort(F.concat(*spans)), F.array().cast(SPANS)))
            .drop("_key", "_kinds"))


def redact_secrets(docs: DataFrame, rules=RULES) -> DataFrame:
    """Replace every secret in text by ``[kind]``; overlapping spans become one, named for the first."""
    names = F.array(*[F.lit(f"[{r.kind}]") for r in rules])
    masked = replace_spans(F.col("text"), F.col("secrets"), lambda span: F.get(names, span["kind"]))
    return find_secrets(docs, rules).withColumn("text", masked).drop("secrets")


def span_list(spans: Column, rules=RULES) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
