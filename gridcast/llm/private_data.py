"""Personal data in texts: base patterns, and further identifiers found by bootstrapping.

Base spans are e-mail addresses, IP addresses, payment card numbers and phone
numbers, each found by its own expression and check.  They are the seeds of a
search for identifiers that the base patterns miss: the word before a seed is
a lexical pattern, and the pattern's instances are all identifier-like words
(with ``DIGITS`` digits or more) after the same word anywhere.  Patterns and
instances form a graph that is scored in turns: a pattern by the share of its
occurrences in the corpus that precede trusted instances, an instance by its
best pattern.  Instances after patterns that end above ``TRUST`` are added
under the kind of the pattern's seeds.

Everything is a DataFrame expression.  Positions come from the lengths of the
text between matches, in code points.  A null or empty text has no spans; rows
with repeated or null doc_ids are handled each on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.tables import written

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
# Possessive forms that match what the plain ones do, without their backtracking:
# an address starts at the beginning of its run of characters or after the last match.
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_IDENTIFIER = r"(?<![^\s])[^\s]*[0-9][^\s]*"
DIGITS = 5
# least distinct seeds of a pattern, turns of scoring, least score, and patterns kept (the best)
SUPPORT = 3
TURNS = 3
TRUST = 0.6
BEST = 500

_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def spans(text: Column, pattern: str) -> Column:
    """All matches with their positions and the text between the last match and them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))

    def add(state: Column, pair: Column) -> Column:
        first = state["at"] + F.length(pair["gap"])
        last = first + F.length(pair["value"])
        return F.struct(last.alias("at"), F.array_append(state["out"], F.struct(
            first.alias("start"), last.alias("end"), pair["value"].alias("value"),
            F.right(pair["gap"], F.lit(60)).alias("before"))).cast(_SPANS).alias("out"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found,
                       lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    return F.aggregate(pairs, start, add, lambda s: s["out"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def share(c: Column, i: Column) -> Column:
        twice = c.cast("int") * 2
        return F.when(i % 2 == 0, c.cast("int")).otherwise(F.when(twice > 9, twice - 9).otherwise(twice))

    each = F.transform(F.split(F.reverse(digits), ""), share)
    return F.aggregate(each, F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0))) % 10 == 0


def _valid(kind: str):
    """The check that a match of the kind's pattern must pass."""
    def check(span: Column) -> Column:
        digits = _digits(span["value"])
        if kind == "ip":
            return F.forall(F.split(span["value"], r"\."),
                            lambda p: F.coalesce(p.try_cast("int"), F.lit(256)) <= 255)
        if kind == "card":
            return F.length(digits).between(16, 19) & _luhn(digits)
        return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)
    return check


def with_base_spans(documents: DataFrame) -> DataFrame:
    """``documents`` with one array column of valid spans per kind."""
    text = F.coalesce("text", F.lit(""))
    # a text without the characters that every match needs is not searched
    may = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")),
           "ip": F.col("has_digit"), "card": F.col("has_digit")}
    marked = documents.withColumn("has_digit", text.rlike("[0-9]"))
    empty = F.array().cast(_SPANS)
    return marked.withColumns({k: F.when(may[k], F.filter(
        spans(text, PATTERNS[k]), _valid(k))).otherwise(empty) for k in KINDS})


def _context(before: Column) -> Column:
    """The lower-cased last word before a span, or an empty text where none precedes it directly."""
    return F.lower(F.regexp_extract(before, r"([^\s]+)\s+$", 1))


def _others() -> Column:
    """Identifier-like words outside all base spans."""
    base = F.concat(*KINDS)
    words = spans(F.coalesce("text", F.lit("")), _IDENTIFIER)
    free = F.filter(words, lambda w: (F.length(_digits(w["value"])) >= DIGITS) & ~F.exists(
        base, lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))
    return F.when(F.col("has_digit"), free).otherwise(F.array().cast(_SPANS))


def _instances(column: str, kind: Column) -> Column:
    return F.transform(column, lambda s: F.struct(
        kind.alias("kind"), s["value"].alias("value"), _context(s["before"]).alias("word")))


def trusted_patterns(found: DataFrame, documents: DataFrame) -> dict[str, str]:
    """The best lexical patterns: the word before an identifier, and the kind it announces.

    ``found`` has the columns of :func:`with_base_spans` and ``others``.
    """
    seen = F.concat(*[_instances(k, F.lit(k)) for k in KINDS],
                    _instances("others", F.lit(None).cast("string")))
    edges = written(found.select(F.explode(seen).alias("e")).select("e.*").where("word <> ''")
                    .groupBy("word", "value").agg(F.max("kind").alias("kind"), F.count("*").alias("n")),
                    "pattern-instances")
    words = edges.where("kind IS NOT NULL").groupBy("word").agg(
        F.count("*").alias("seeds"), F.mode("kind").alias("announces")).where(F.col("seeds") >= SUPPORT)
    text = F.lower(F.coalesce("text", F.lit("")))
    # counted before the join, so that a common word is one row of each task and not all its copies
    told = (documents.select(F.explode(F.split(text, r"\s+")).alias("word"))
            .groupBy("word").agg(F.count("*").alias("all")))
    patterns = written(words.join(told, "word"), "patterns")
    graph = edges.join(patterns, "word")
    trust = graph.select("value", F.col("kind").isNotNull().cast("double").alias("trust")).groupBy(
        "value").agg(F.max("trust").alias("trust"))
    scores = None
    for _ in range(TURNS):
        scores = written(graph.join(trust, "value").groupBy("word", "announces").agg(
            (F.sum(F.col("n") * F.col("trust")) / F.max("all")).alias("score")), "pattern-scores")
        best = graph.join(scores.select("word", "score"), "word").groupBy("value").agg(
            F.greatest(F.max("score"), F.max(F.col("kind").isNotNull().cast("double"))).alias("trust"))
        trust = best
    rows = scores.where(F.col("score") >= TRUST).orderBy(F.desc("score"), "word").limit(BEST).collect()
    return {r["word"]: r["announces"] for r in rows}


def private_spans(documents: DataFrame) -> DataFrame:
    """``documents`` with an array column per kind for base spans, and ``added`` for the others.

    Added spans also carry their ``kind``.
    """
    found = with_base_spans(documents).withColumn("others", _others())
    patterns = trusted_patterns(found.where("has_digit OR size(email) > 0"), documents)
    words = F.array(*[F.lit(w) for w in patterns]).cast("array<string>")
    kinds = F.array(*[F.lit(k) for k in patterns.values()]).cast("array<string>")
    added = F.transform("others", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
        F.get(kinds, F.array_position(words, _context(s["before"])).cast("int") - 1).alias("kind")))
    return found.withColumn("added", F.filter(added, lambda s: s["kind"].isNotNull())).drop(
        "others", "has_digit")
