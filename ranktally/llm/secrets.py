"""Finding secrets in texts with rules, most of which never have to read most texts.

From each rule's regular expression follow the three-letter sequences that any
match must hold.  An inverted index lists, for each such trigram, the texts
that have it.  Intersecting these lists gives each rule's candidates, and only
those are searched.  A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as C
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Query = frozenset[frozenset[str]]  # any of these sets, and of a set every trigram
ANYTHING: Query = frozenset([frozenset()])
MOST_VARIANTS = 24
TRIGRAMS_EACH = 2
BY_FREQUENCY = "etaoinshrdlcumwfgypbvkjxqz"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the least length of its ``group`` for a match to count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Assigned values, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# A key reaches to its END line.  Where that is missing, it reaches over the encryption headers and the long runs of
# base64 that follow, and over a shorter last line.  Possessive repeats need no stack, however long the key.
_TO_END = r"(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
_HEADERS = r"(?:[\s\\nr]*+(?:Proc-Type|DEK-Info): [^\s\\]++)*+"
_LONG_RUNS = r"""(?:[\s\\"'>]*+[A-Za-z0-9+/=]{20,}+)*+"""
_LAST_LINE = r"""(?:["']?[ \t\r]*+\n[ \t"'>]*+[A-Za-z0-9+/=]++(?=["']?[ \t\r]*+(?![^\n])))?"""
#: Further published token formats.
MORE_RULES = (
    Rule("private_key", f"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_TO_END}|{_HEADERS}{_LONG_RUNS}{_LAST_LINE})"),
    Rule("github", r"gh[ps]_[A-Za-z0-9]{36,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES


def _both(a: Query, b: Query) -> Query:
    return _fewest(x | y for x in a for y in b)


def _fewest(sets) -> Query:
    sets = set(sets)
    return frozenset(s for s in sets if not any(other < s for other in sets))


def _strings(node) -> list[str] | None:
    """All strings that a part of a pattern can match, if they are few."""
    kind, value = node
    if kind is C.LITERAL:
        return [chr(value).lower()]
    if kind is C.IN and all(k is C.LITERAL for k, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    if kind is C.SUBPATTERN:
        return _sequence_strings(value[3])
    if kind is C.BRANCH:
        options = [_sequence_strings(option) for option in value[1]]
        return None if None in options else sorted({s for option in options for s in option})
    if kind is C.MAX_REPEAT and value[1] is not C.MAXREPEAT and value[1] <= 1:
        once = _sequence_strings(value[2])
        return once if once is None or value[0] else ["", *once]
    return None


def _sequence_strings(nodes) -> list[str] | None:
    found = [""]
    for node in nodes:
        more = _strings(node)
        if more is None or len(found) * len(more) > MOST_VARIANTS:
            return None
        found = [a + b for a in found for b in more]
    return found


def _trigrams(strings: list[str]) -> Query:
    return _fewest(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings)


def trigram_query(pattern: str) -> Query:
    """Which lower-case trigrams a text must have for ``pattern`` to match in it."""
    query, run = ANYTHING, [""]
    for node in _parser.parse(pattern):
        more = _strings(node)
        if more is not None and len(run) * len(more) <= MOST_VARIANTS:
            run = [a + b for a in run for b in more]
        else:
            query, run = _both(query, _trigrams(run)), more or [""]
    return _both(query, _trigrams(run))


def selective(query: Query) -> Query:
    """The query with only the rarest trigrams of each option, which suffice to tell most texts apart."""
    rarity = lambda trigram: sum(BY_FREQUENCY.find(c) % 32 for c in trigram)  # what isn't a letter is rarest
    return _fewest(frozenset(sorted(option, key=lambda t: (-rarity(t), t))[:TRIGRAMS_EACH]) for option in query)


def _candidates(df: DataFrame, queries: dict[str, Query], key: str, text: str) -> DataFrame:
    """(key, kinds): per text the rules whose trigrams it has."""
    terms = sorted({t for query in queries.values() for option in query for t in option})
    has = F.array(*[F.contains(F.lower(df[text]), F.lit(term)) for term in terms])
    postings = df.select(df[key].alias("key"), has.alias("has")).select("key", F.posexplode("has").alias("place", "there")) \
        .where("there").select("key", F.array(*map(F.lit, terms))[F.col("place")].alias("term"))
    options = [(kind, n, t, len(option)) for kind, query in queries.items() for n, option in enumerate(query) for t in option]
    wanted = F.create_map(*[x for term in terms for x in (F.lit(term), F.array(*[
        F.struct(F.lit(k).alias("kind"), F.lit(n).alias("option"), F.lit(size).alias("size")) for k, n, t, size in options if t == term]))])
    return postings.select("key", "term", F.explode(wanted[F.col("term")]).alias("o")) \
        .groupBy("key", "o").agg(F.count_distinct("term").alias("found")).where("found = o.size") \
        .groupBy("key").agg(F.collect_set("o.kind").alias("kinds"))


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """The rule's matches in a text as an array of (start, place, end, kind), counted in code points."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                          F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    kind = "array<struct<start:int,place:int,end:int,kind:string>>"

    def step(so_far, piece):
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        return F.struct(end.alias("at"), F.when(F.length(piece["value"]) >= rule.least, F.concat(so_far["spans"], span))
                        .otherwise(so_far["spans"]).alias("spans"))

    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans")), step, lambda x: x["spans"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(F.array().cast(kind))


def find_secrets(df: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "doc_id", text: str = "text", into: str = "secrets") -> DataFrame:
    """Add ``into`` to ``df``: an array of (start, place, end, kind) for the whole text of every row.

    Each rule finds its leftmost matches that don't overlap, and then drops
    those whose value is too short.  Offsets count code points, the end is
    exclusive, and spans are sorted by start, then by the rule's ``place`` in
    ``rules``.  Spans of different rules may overlap.  A null text has none.
    Rows may share a key or lack one; a column called ``into`` is replaced.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: selective(query) for kind, query in queries.items() if query != ANYTHING}
    found = _candidates(df, indexed, key, text).select(F.col("key").alias("candidate_key"), F.col("kinds").alias("candidate_kinds"))
    rows = df.join(found, df[key].eqNullSafe(found["candidate_key"]), "left")
    spans = [F.when(F.array_contains("candidate_kinds", rule.kind), _spans(df[text], rule, i)) if rule.kind in indexed
             else _spans(df[text], rule, i) for i, rule in enumerate(rules)]
    spans = F.array_sort(F.flatten(F.array_compact(F.array(*spans))))
    return rows.select(*[df[c] for c in df.columns if c != into], F.when(df[text].isNull(), F.array().cast(
        "array<struct<start:int,place:int,end:int,kind:string>>")).otherwise(spans).alias(into))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span, or group of overlapping spans, replaced by ``[kind]`` of its first."""
    def step(so_far, span):
        label = F.concat(F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"]), F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.greatest(so_far["at"], span["end"]).alias("at"),
                        F.when(span["start"] < so_far["at"], so_far["parts"]).otherwise(F.concat(so_far["parts"], F.array(label))).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda x: F.concat(F.array_join(x["parts"], ""), F.substring(text, x["at"] + 1, F.length(text)))))
