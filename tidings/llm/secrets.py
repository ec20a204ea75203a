"""Secrets in texts, found through a trigram index, with built-in Spark functions alone.

Each rule is a regular expression. From it follows a Boolean query of trigrams that every
match must hold, letters in lower case. The index lists, for the trigrams that some rule asks
for, the documents that have them; a rule is tried only on documents in which its postings
meet. Rules without a mandatory trigram are tried on all documents.

Defined cases: a null text is empty; rows without an id and repeated rows are scanned like
all others; further columns are kept by ``redact_secrets`` and ignored by ``secret_spans``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.tables import stored


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how many characters the given group must have at least."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: Published token forms: code hosting, chat and payment services, and key files.
TOKEN_RULES = (
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("pay_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = BASE_RULES + TOKEN_RULES

#: A query holds if every clause holds; a clause, if all trigrams of one of its sets occur.
Query = list[list[frozenset[str]]]
_LOT = 100  # secrets measured or replaced at a time
_MOST_STRINGS = 64


def _strings(parts) -> set[str] | None:
    """All strings that a piece of a pattern can match, or None if they are too many."""
    found = {""}
    for op, arg in parts:
        name = str(op)
        if name == "LITERAL":
            own = {chr(arg).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            own = {chr(c).lower() for _, c in arg}
        elif name == "SUBPATTERN":
            own = _strings(arg[3])
        elif name == "BRANCH":
            each = [_strings(x) for x in arg[1]]
            own = None if None in each else set().union(*each)
        elif name == "MAX_REPEAT" and arg[1] <= 8 and (own := _strings(arg[2])) is not None:
            own = {"".join(x) for n in range(arg[0], arg[1] + 1) for x in product(own, repeat=n)} \
                if len(own) ** arg[1] <= _MOST_STRINGS else None
        else:
            own = None
        if own is None or len(own) * len(found) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in own}
    return found


def _trigrams(text: str) -> frozenset[str]:
    """Trigrams side by side that cover the text."""
    return frozenset(text[min(i, len(text) - 3):][:3] for i in range(0, len(text), 3))


def trigram_query(pattern: str) -> Query:
    """The trigrams that every match of the pattern must hold; an empty query if none are mandatory."""
    clauses, run = [], {""}

    def end_run():
        if min(map(len, run)) >= 3:
            clauses.append([_trigrams(x) for x in sorted(run)])

    parts = list(re._parser.parse(pattern))
    while parts:
        op, arg = parts.pop(0)
        own = _strings([(op, arg)])
        if own is None and str(op) == "SUBPATTERN":
            parts = list(arg[3]) + parts
            continue
        if own is None or "" in own or len(own) * len(run) > _MOST_STRINGS:
            end_run()
            run = {""} if own is None or "" in own else own
        else:
            run = {a + b for a in run for b in own}
    end_run()
    return clauses


def postings(documents: DataFrame, doc_id: str, text: str, trigrams: list[str]) -> DataFrame:
    """The inverted index (trigram, doc) of the asked trigrams, without regard to case."""
    lowered = documents.select(F.col(doc_id).alias("doc"), F.lower(text).alias("low"))
    present = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc", F.explode(present).alias("trigram"))


def candidates(documents: DataFrame, doc_id: str, text: str, queries: dict[str, Query]) -> DataFrame:
    """(doc, kinds): for each document in which the postings of some query meet, the names of those queries."""
    asked = sorted({t for q in queries.values() for clause in q for option in clause for t in option})
    index = postings(documents, doc_id, text, asked)
    has = {t: F.bool_or(F.col("trigram") == t) for t in asked}
    both, either = lambda a, b: a & b, lambda a, b: a | b
    holds = [F.when(reduce(both, [reduce(either, [reduce(both, [has[t] for t in sorted(option)]) for option in clause])
                                  for clause in query]), F.lit(kind)) for kind, query in queries.items()]
    return index.groupBy("doc").agg(F.array_compact(F.array(*holds)).alias("kinds")).where("size(kinds) > 0")


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Where the pattern matches: the text between matches and the matches themselves, measured in turn."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    sizes = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda x: F.char_length(x).cast("long")).alias("gap"),
        F.transform(found, lambda x: F.char_length(x).cast("long")).alias("length"),
        F.transform(tested, lambda x: F.char_length(x)).alias("tested"))
    span = lambda start, end: F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"),
                                       F.lit(rule.kind).alias("kind"))
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.slice(F.array(span(F.lit(0).cast("long"), F.lit(0).cast("long"))), 1, 0).alias("spans"))

    def add(done, x):
        start = done["at"] + x["gap"]
        end = start + F.coalesce(x["length"], F.lit(0))
        return F.struct(end.alias("at"), F.when(x["tested"] >= rule.least, F.concat(done["spans"], F.array(span(start, end))))
                        .otherwise(done["spans"]).alias("spans"))

    moved = lambda by: lambda s: span(s["start"] + by, s["end"] + by)
    measured = _once(sizes, lambda known: F.transform(_in_lots(known), lambda lot: F.aggregate(lot, nothing, add)))
    # Each lot is measured from its own start, and then moved by what the lots before it take.
    whole = lambda done, lot: F.struct(
        (done["at"] + lot["at"]).alias("at"), F.concat(done["lots"], F.array(F.transform(lot["spans"], moved(done["at"])))).alias("lots"))
    none = F.struct(F.lit(0).cast("long").alias("at"), F.slice(F.array(nothing["spans"]), 1, 0).alias("lots"))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.aggregate(measured, none, whole, lambda x: F.flatten(x["lots"])))


def _once(value: Column, use) -> Column:
    """Apply ``use`` to a value that is worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _in_lots(values: Column) -> Column:
    """An array cut into arrays of a hundred. Growing a long array, or text, one by one would copy it each time."""
    lots = F.sequence(F.lit(0), F.greatest(F.floor((F.size(values) - 1) / _LOT), F.lit(0)).cast("int"))
    return F.transform(lots, lambda i: F.slice(values, i * _LOT + 1, _LOT))


def _scanned(documents: DataFrame, doc_id: str, text: str, rules: tuple[Rule, ...]) -> DataFrame:
    """(row, spans): each row of the documents whole, beside its secrets by start and order of the rules."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    rows = documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc"), F.coalesce(text, F.lit("")).alias("text"))
    if queries:
        tried = stored(candidates(documents, doc_id, text, queries), "candidates").toDF("candidate", "kinds")
        rows = rows.join(tried, F.col("doc").eqNullSafe(F.col("candidate")), "left")
    each = [F.when(F.array_contains("kinds", r.kind), _spans(F.col("text"), r, i)) if r.kind in queries
            else _spans(F.col("text"), r, i) for i, r in enumerate(rules)]
    return rows.select("row", F.array_sort(F.flatten(F.array_compact(F.array(*each)))).alias("spans"))


def secret_spans(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Return (doc_id, spans) per row; a span has start, end (code points, end exclusive), kind and the rule's order."""
    return _scanned(documents, doc_id, text, rules).select(F.col("row")[doc_id].alias(doc_id), "spans")


def redact_secrets(documents: DataFrame, *, doc_id: str = "doc_id", text: str = "text",
                   rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Return the rows with every secret in the text replaced by its kind in square brackets."""
    zero = F.lit(0).cast("long")
    cut = lambda value, start, end: F.substring(value, (start + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))
    last_end = lambda spans: F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), zero)

    def redacted(known):
        """A hundred spans at a time, with the text from the end of those before them to their own."""
        spans, whole = known["spans"], known["text"]
        starts = lambda i: last_end(F.slice(spans, 1, i * _LOT))
        lots = F.transform(F.transform(_in_lots(spans), lambda own, i: F.struct(own.alias("spans"), starts(i).alias("start"), starts(i + 1).alias("end"))),
                           lambda lot: F.struct(lot["spans"].alias("spans"), lot["start"].alias("start"), cut(whole, lot["start"], lot["end"]).alias("text")))
        rest = F.substring(whole, (last_end(spans) + 1).cast("int"), F.lit(2**31 - 1))
        return F.concat(F.array_join(F.transform(lots, replaced), ""), rest)

    def replaced(lot):
        def replace(done, s):
            gap = cut(lot["text"], done["at"] - lot["start"], s["start"] - lot["start"])
            mark = F.when(s["start"] >= done["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
            return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], gap, mark).alias("text"))

        return F.aggregate(lot["spans"], F.struct(lot["start"].alias("at"), F.lit("").alias("text")), replace, lambda x: x["text"])

    known = F.struct("spans", F.col("row")[text].alias("text"))
    clean = F.when(F.size("spans") > 0, _once(known, redacted)).otherwise(F.col("row")[text])
    return _scanned(documents, doc_id, text, rules).select(
        *[(clean if c == text else F.col("row")[c]).alias(c) for c in documents.columns])
