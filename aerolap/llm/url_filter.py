"""URL filters: fixed host rules, and a character language model for all other URLs.

Rules name a host with its subdomains and the start of a path.  URLs that a rule decides
train two character models, one of accepted and one of rejected URLs: variable-order
Markov models that use the longest context seen, smoothed by the next shorter one.  The
difference of their log-likelihoods per character, against a threshold calibrated on
rule-decided URLs that the counts did not see, decides the rest.

Everything is a DataFrame operation.  Characters outside a fixed alphabet count as one,
so the model has at most 46^3 + 46^2 + 46 rows and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolap.llm.common import ascii_lower, read_table
from aerolap.session import stored

#: (host, path, verdict): the host with all its subdomains, and the start of the path.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
ORDER = 3
#: Pseudo-counts that the next shorter context gives to each context.
PRIOR = 2.0
#: Outside of these, every character counts as ``*``; ``^`` marks the start.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789./-_%?=&"


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return ascii_lower(host), path


def rule_of(host: Column, path: Column, rules: tuple = RULES) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, else nulls."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        rule = F.when(fits, F.lit(name + start)).otherwise(rule)
        verdict = F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def _grams(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per character and context length: ``gram`` is the context and the character."""
    spelled = F.concat(F.lit("^" * (ORDER - 1)), F.regexp_replace(
        F.concat("host", ascii_lower(F.col("path"))),
        "[^" + ALPHABET.replace("-", r"\-") + "]", "*"))
    places = F.sequence(F.lit(ORDER), F.length("_s"))
    return (rows.withColumn("_s", spelled).where(F.length("_s") >= ORDER)
            .select(*keep, "_s", F.explode(places).alias("_i"))
            .select(*keep, F.explode(F.array(*[
                F.substring("_s", F.col("_i") - n + 1, F.lit(n)) for n in range(1, ORDER + 1)
            ])).alias("gram")))


def train_model(decided: DataFrame) -> DataFrame:
    """gram and gain: what each gram adds to the log-likelihood ratio (accepted / rejected).

    ``decided`` has host, path and accepted.  A gram's gain is its smoothed log ratio less
    that of the gram without its first character.  Grams of one place are nested, so the
    gains of those that the model knows add up to the ratio with the longest known context.
    """
    n = {True: F.col("accepted"), False: ~F.col("accepted")}
    counts = _grams(decided, ["accepted"]).groupBy("gram").agg(
        *[F.count(F.when(n[c], 1)).cast("double").alias(f"n{int(c)}") for c in n])
    counts = stored(counts, "url-grams")
    model = None
    for order in range(1, ORDER + 1):
        level = counts.where(F.length("gram") == order)
        context = F.substring("gram", 1, order - 1)
        totals = level.groupBy(context.alias("_context")).agg(
            F.sum("n0").alias("t0"), F.sum("n1").alias("t1"))
        level = level.withColumn("_context", context).join(F.broadcast(totals), "_context")
        if model is None:
            level = level.withColumn("l0", F.lit(1.0 / len(ALPHABET))).withColumn("l1", F.col("l0"))
        else:
            shorter = model.select(F.col("gram").alias("_short"), F.col("p0").alias("l0"),
                                   F.col("p1").alias("l1"))
            level = level.join(F.broadcast(shorter), F.substring("gram", 2, order) == F.col("_short"))
        p = {c: (F.col(f"n{c}") + PRIOR * F.col(f"l{c}")) / (F.col(f"t{c}") + PRIOR) for c in (0, 1)}
        level = level.select("gram", p[0].alias("p0"), p[1].alias("p1"),
                             (F.log(p[1] / p[0]) - F.log(F.col("l1") / F.col("l0"))).alias("gain"))
        level = stored(level, f"url-model-{order}")
        model = level if model is None else model.unionByName(level)
    return model.select("gram", "gain")


def score_urls(rows: DataFrame, model: DataFrame) -> DataFrame:
    """``rows`` (with host and path) and ``score``, the log ratio per character.

    A URL without a host and path scores 0.
    """
    keyed = rows.withColumn("_row", F.monotonically_increasing_id())
    known = F.broadcast(model.select(F.col("gram").alias("_gram"), "gain"))
    grams = _grams(keyed, [*rows.columns, "_row"])
    scored = (grams.join(known, F.col("gram") == F.col("_gram"), "left")
              .groupBy("_row", *rows.columns).agg(F.sum("gain").alias("_sum")))
    empty = keyed.where(F.length("host") + F.length("path") == 0)
    return scored.select(*rows.columns, (F.coalesce("_sum", F.lit(0.0)) / (
        F.length("host") + F.length("path"))).alias("score")).unionByName(
        empty.select(*rows.columns, F.lit(0.0).alias("score")))


def judge_urls(pages: DataFrame, rules: tuple = RULES) -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict, score.

    The rule's verdict holds where one fits.  Otherwise a score at or above the threshold,
    halfway between the mean scores of held-out accepted and rejected URLs, allows the
    page.  Without decided URLs of both kinds every other page is allowed.  A missing URL
    has an empty host and path.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = rule_of(F.col("host"), F.col("path"), rules)
    judged = parts.withColumn("rule", rule).withColumn("_says", verdict)
    decided = judged.where(F.col("_says").isNotNull()).withColumn(
        "accepted", F.col("_says") == "allow")
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    model = train_model(decided.where(~held_out))
    scores = score_urls(judged, model)
    scored = stored(scores, "url-scores")
    seen = held_out & F.col("_says").isNotNull()
    threshold = scored.agg(((F.avg(F.when(seen & (F.col("_says") == "allow"), F.col("score")))
                             + F.avg(F.when(seen & (F.col("_says") == "block"), F.col("score"))))
                            / 2).alias("_threshold"))
    allowed = F.col("_threshold").isNull() | (F.col("score") >= F.col("_threshold"))
    return scored.join(F.broadcast(threshold)).select(
        "page_id", "host", "path", "rule",
        F.coalesce("_says", F.when(allowed, "allow").otherwise("block")).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on the URL of every stored page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
