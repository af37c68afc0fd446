"""Mixing documents to target domain weights with soft domain membership.

A classifier learned from labelled documents gives every document a
probability for each domain.  Document rates are then fitted so that the
expected tokens of each domain match their targets: least squares on the
change of each token's rate, subject to a lowest rate.  The fitted rate is

    rate = max(lowest, 1 + membership . multipliers)

so the whole state is one multiplier per domain.  Each projected-gradient step
is one aggregation over the documents, scaled by the curvature of the rows
that are not at the lowest rate.

The classifier is naive Bayes over letter frequencies: for each text, how
often each letter of the labelled texts' alphabet occurs.  Letters count per
``SOFTNESS`` letters of text, which keeps long texts from certainty.

A null or empty text has no tokens and gets the prior membership and rate 1; a
null label takes no part in learning.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.tables import new_name, written

# bound of the labelled documents that the classifier learns from
EXAMPLES = 2_000
LETTERS = 40
WORD = r"[^\x20\x09-\x0D]+"
SOFTNESS = 60.0


def language_examples(documents: DataFrame, labels: DataFrame, limit: int = EXAMPLES) -> DataFrame:
    """text and domain (the language) of at most ``limit`` documents that the label table covers."""
    covered = (labels.select("doc_id").where("doc_id IS NOT NULL").distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return documents.join(F.broadcast(covered), "doc_id").select("text", F.col("lang").alias("domain"))


def _count(letter: str) -> Column:
    text = F.col("lowered")
    without = F.replace(text, F.lit(letter), F.lit(""))
    return (F.octet_length(text) - F.octet_length(without)) / F.lit(len(letter.encode()))


def _lowered(documents: DataFrame) -> DataFrame:
    return documents.withColumn("lowered", F.lower(F.coalesce("text", F.lit(""))))


def alphabet(labelled: DataFrame, letters: int = LETTERS) -> list[str]:
    """The ``letters`` most frequent letters of every domain, so that a scarce script has its own."""
    characters = _lowered(labelled).select("domain", F.explode(F.split("lowered", "")).alias("c"))
    counts = characters.where(F.col("c").rlike(r"^\p{L}$")).groupBy("domain", "c").count()
    place = F.row_number().over(Window.partitionBy("domain").orderBy(F.desc("count"), "c"))
    rows = counts.withColumn("place", place).where(F.col("place") <= letters).select("c").distinct().orderBy("c")
    return [r["c"] for r in rows.collect()]


def domain_model(labelled: DataFrame, letters: list[str]) -> dict[str, tuple[float, list[float]]]:
    """For each value of ``domain``: its log prior and the log share of every letter."""
    sums = (_lowered(labelled.where("domain IS NOT NULL"))
            .groupBy("domain").agg(F.count("*").alias("n"),
                                   *[F.sum(_count(c)).alias(f"f{i}") for i, c in enumerate(letters)])
            .orderBy("domain").collect())
    rows = sum(r["n"] for r in sums)
    model = {}
    for r in sums:
        counts = [r[f"f{i}"] + 1.0 for i in range(len(letters))]
        whole = sum(counts)
        model[r["domain"]] = (log(r["n"] / rows), [log(c / whole) for c in counts])
    return model


def membership(documents: DataFrame, letters: list[str],
               model: Mapping[str, tuple[float, list[float]]]) -> DataFrame:
    """``documents`` with ``posterior``: an array of domain probabilities in the model's order."""
    counted = _lowered(documents).withColumn("letters", F.array(*[_count(c) for c in letters]))
    seen = F.aggregate("letters", F.lit(0.0), lambda a, x: a + x)
    scale = F.lit(SOFTNESS) / F.greatest(F.lit(SOFTNESS), seen)
    counted = counted.withColumn("scale", scale)
    scores = [F.lit(prior) + F.col("scale") * sum(
        (F.col("letters")[i] * w for i, w in enumerate(weights)), F.lit(0.0))
        for prior, weights in model.values()]
    scored = counted.withColumn("scores", F.array(*scores))
    raised = scored.withColumn("raised", F.transform(
        "scores", lambda s: F.exp(s - F.array_max("scores"))))
    total = F.aggregate("raised", F.lit(0.0), lambda a, x: a + x)
    return (raised.withColumn("posterior", F.transform("raised", lambda p: p / total))
            .drop("lowered", "letters", "scale", "scores", "raised"))


def _solve(matrix: list[list[float]], right: list[float]) -> list[float]:
    """Solve a small symmetric system by elimination; a tiny ridge keeps it regular."""
    n = len(right)
    ridge = 1e-9 * max([matrix[i][i] for i in range(n)] + [1e-12])
    rows = [[*matrix[i], right[i]] for i in range(n)]
    for i in range(n):
        rows[i][i] += ridge
    for i in range(n):
        for j in range(n):
            if j != i:
                f = rows[j][i] / rows[i][i]
                rows[j] = [a - f * b for a, b in zip(rows[j], rows[i], strict=True)]
    return [rows[i][n] / rows[i][i] for i in range(n)]


def fit_rates(members: DataFrame, weights: list[float], lowest: float,
              steps: int = 30, tolerance: float = 1e-6) -> Column:
    """The rate column of ``members`` (tokens, posterior) that meets the target weights.

    The targets keep the weights' proportions and are as large as the domain
    with the most tokens for its weight needs, so no domain has to lose tokens.
    """
    domains = range(len(weights))
    held = [F.col("tokens") * F.col("posterior")[k] for k in domains]
    now = members.agg(*[F.sum(h).alias(f"t{k}") for k, h in enumerate(held)]).first()
    totals = [now[f"t{k}"] or 0.0 for k in domains]
    size = max([t / w for t, w in zip(totals, weights, strict=True) if w] + [0.0])
    targets = [w * size for w in weights]

    def rate(multipliers: list[float]) -> Column:
        change = sum((F.col("posterior")[k] * float(m) for k, m in enumerate(multipliers)), F.lit(0.0))
        return F.greatest(F.lit(float(lowest)), 1 + change)

    best = multipliers = [0.0] * len(weights)
    error = float("inf")
    damping = 1.0
    for _ in range(steps):
        # rows at the lowest rate do not respond, but at the start all of them are there
        free = F.lit(1.0) if not any(multipliers) else (rate(multipliers) > lowest).cast("double")
        row = members.agg(
            *[F.sum(h * rate(multipliers)).alias(f"t{k}") for k, h in enumerate(held)],
            *[F.sum(free * held[k] * F.col("posterior")[j]).alias(f"c{k}_{j}")
              for k in domains for j in domains if j <= k]).first()
        gaps = [t - (row[f"t{k}"] or 0.0) for k, t in enumerate(targets)]
        now_error = sum(g * g for g in gaps) ** 0.5
        if now_error < error:
            best, error = multipliers, now_error
            damping = min(1.0, damping * 2)
        else:
            damping /= 2
        if error <= tolerance * max(sum(targets), 1.0):
            break
        curve = [[row[f"c{max(k, j)}_{min(k, j)}"] or 0.0 for j in domains] for k in domains]
        step = _solve(curve, gaps)
        multipliers = [m + damping * s for m, s in zip(multipliers, step, strict=True)]
    return rate(best)


def mixed_rates(documents: DataFrame, labelled: DataFrame, weights: Mapping[str, float] | None = None,
                lowest: float = 1.0) -> DataFrame:
    """``documents`` with tokens (words), posterior per domain and the fitted rate.

    ``labelled`` has text and domain.  ``weights`` gives each domain's share
    of tokens, equal shares by default.  With the lowest rate at 1 no document
    is thinned out: scarce domains are repeated instead.  Where the documents
    have a column of a new column's name, the new one ends in an underscore.
    """
    labelled = written(labelled, "domain-sample")
    letters = alphabet(labelled)
    model = domain_model(labelled, letters)
    wanted = [float((weights or {}).get(d, 0.0)) if weights else 1.0 / len(model) for d in model]
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD))
    rows = documents.select(F.struct("*").alias("row"), "text", words.cast("double").alias("tokens"))
    members = written(membership(rows, letters, model).drop("text"), "membership") if model else rows.withColumn(
        "posterior", F.array().cast("array<double>"))
    fitted = fit_rates(members.select("tokens", "posterior"), wanted, lowest) if model else F.lit(1.0)
    names = F.array(*[F.lit(d) for d in model]).cast("array<string>")
    added = {"tokens": F.col("tokens"), "rate": fitted, "domain_share": F.map_from_arrays(names, "posterior")}
    return members.select("row.*", *[c.alias(new_name(name, documents.columns)) for name, c in added.items()])


def repeated(rated: DataFrame, columns: list[str]) -> DataFrame:
    """Every document as often as its rate says; a fraction is settled by a hash of the doc_id.

    ``columns`` are those of the documents that were rated.
    """
    chance = F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(0)), F.lit("mix")), F.lit(1 << 20)) / (1 << 20)
    times = F.floor(F.col(new_name("rate", columns)) + chance).cast("int")
    copy = new_name("copy", columns)
    return rated.select(*columns, F.explode(F.array_repeat(F.lit(1), times)).alias(copy)).drop(copy)
