"""Mixing documents so that domains get the wanted shares of all words.

Documents belong to domains softly. A naive Bayes classifier, learned from a
table of labelled documents, gives each document a probability for every domain
from the presence of a few telling cues (words, and coarse marks of a text's
shape). Each document then gets a nonnegative rate, its expected number of
copies, such that the expected words per domain meet the targets. Without targets of
the caller's, unwanted domains are kept to their limits: the target of a domain is then
what there is of it, or what its limit allows if that is less. A document of a domain
without limit is never used less than once then, and another never more than once.

The rates start at one and follow a projected gradient of the squared distance; every
step needs the domains' totals alone, one small aggregate. The steps are added up
before the rates are brought within their bounds, so a rate is one short formula over
a document's domain probabilities. Everything is a built-in column function.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stemtally.llm.text import drawn, free_name, let
from stemtally.operators.materialize import materialized

log = logging.getLogger(__name__)

# The largest shares of all words that the domains may have.
LIMITS = {"clean": 1.0, "poor": 0.03, "toxic": 0.11}
# About so many labelled documents are learned from, and so many cues are kept.
SAMPLE_DOCS = 5_000
CUES = 40
STEPS = 40
TOLERANCE = 1e-6


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from quality and toxicity labels."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain")).where("domain is not null")


def marks(text: Column, w: Column) -> Column:
    """Coarse marks of a text's shape. Their blanks keep them apart from words."""

    def tenths(name: str, part: Column) -> Column:
        level = F.least(F.floor(10 * part / F.greatest(F.size(w), F.lit(1))), F.lit(10))
        return F.concat(F.lit(name + " "), level.cast("string"))

    same = F.size(F.filter(w, lambda x, i: (i > 0) & (x == F.get(w, i - 1))))
    return F.array(
        tenths("symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]"))),
        tenths("shouted", F.regexp_count(text, F.lit("[A-Z]{2,}"))),
        tenths("repeated", same),
    )


def word_list(text: Column) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


@dataclass
class Membership:
    """Domain log-weights: of a document without cues, and added by each cue."""

    domains: list[str]
    prior: list[float]
    cues: dict[str, list[float]]

    def of(self, text: Column) -> Column:
        """Struct of a text's word count and domain probabilities."""
        cues, weights = list(self.cues), [self.prior, *self.cues.values()]
        # Built once per text: the cues, and after the prior each cue's weights.
        table = F.struct(
            F.array(*[F.lit(cue) for cue in cues]).cast("array<string>").alias("cues"),
            F.array(*[F.array(*[F.lit(float(x)) for x in w]) for w in weights]).alias("weights"),
        )

        def probabilities(logs: Column) -> Column:
            powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
            return let(powers, lambda p: F.transform(p, lambda x: x / F.aggregate(p, F.lit(0.0), lambda s, y: s + y)))

        def of_words(w: Column, known: Column) -> Column:
            present = F.array_intersect(F.concat(w, marks(text, w)), known["cues"])

            def add(total: Column, cue: Column) -> Column:
                own = F.get(known["weights"], F.array_position(known["cues"], cue).cast("int"))
                return F.zip_with(total, own, lambda a, b: a + b)

            logs = F.aggregate(present, F.get(known["weights"], F.lit(0)), add)
            return F.struct(F.size(w).cast("double").alias("n_words"), let(logs, probabilities).alias("domains"))

        return let(table, lambda known: let(word_list(text), lambda w: of_words(w, known)))


def learn_membership(docs: DataFrame, domains: DataFrame, names: list[str]) -> Membership:
    """The classifier, from the rows of ``docs`` that ``domains`` (doc_id,
    domain) labels. Without labels every domain is equally likely."""
    known = domains.where(F.col("domain").isin(names))
    share = min(1.0, SAMPLE_DOCS / max(1, known.count()))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    cues = let(word_list(text), lambda w: F.array_distinct(F.concat(w, marks(text, w))))
    labelled = materialized(
        docs.select("doc_id", "text").join(known.where(drawn(share, "mix")), "doc_id").select("domain", cues.alias("cues"))
    )
    count = [F.count_if(F.col("domain") == name).alias(f"n_{i}") for i, name in enumerate(names)]
    docs_in = [int(x) for x in labelled.agg(*count).first()]
    total = sum(docs_in)
    prior = [math.log((n + 1) / (total + len(names))) for n in docs_in]
    # How much a cue says about the domain: its log-likelihood ratio.
    found = F.lit(0.0)
    rate = sum(F.col(f"n_{i}") for i in range(len(names))) / max(total, 1)
    for i, n in enumerate(docs_in):
        found += F.col(f"n_{i}") * (F.log((F.col(f"n_{i}") + 0.5) / (n + 1.0)) - F.log(rate))
    best = (
        labelled.select("domain", F.explode("cues").alias("cue")).groupBy("cue").agg(*count)
        .withColumn("says", found).orderBy(F.col("says").desc(), "cue").limit(CUES).collect()
    )

    def weights(row) -> list[float]:
        seen = [row[f"n_{i}"] for i in range(len(names))]
        return [math.log((c + 0.5) / (n + 1)) - math.log(sum(seen) / total) for c, n in zip(seen, docs_in)]

    return Membership(names, prior, {row["cue"]: weights(row) for row in best})


def allowed_shares(shares: list[float], limits: list[float]) -> list[float]:
    """What may be left of each domain, in shares of all words that there are now.
    A domain may have its limit of what is left in total."""
    free = [limit >= 1 for limit in limits]
    left = 1.0
    for _ in range(1000):  # falls to the largest total that satisfies all limits
        allowed = [x if f else min(x, limit * left) for x, limit, f in zip(shares, limits, free)]
        left, before = sum(allowed), left
        if before - left < 1e-12:
            break
    return allowed


def rate_of(found: Column, steps: list[list[float]], limits: list[float] | None = None) -> Column:
    """A document's rate after the given gradient steps. With limits it is at least
    one if the document's likeliest domain has none (1), otherwise at most one."""
    likeliest = F.array_position(found["domains"], F.array_max(found["domains"]))
    free = likeliest.isin([i + 1 for i, limit in enumerate(limits or []) if limit >= 1])
    least = F.when(free, 1.0).otherwise(0.0) if limits else F.lit(0.0)
    most = F.when(free, float("inf")).otherwise(1.0) if limits else F.lit(float("inf"))
    rate = F.lit(1.0)
    for i, x in enumerate(map(sum, zip(*steps))):
        rate -= F.lit(float(x)) * F.get(found["domains"], F.lit(i))
    return F.greatest(least, F.least(most, rate))


def fit_rates(
    members: DataFrame, column: str, targets: list[float] | None = None, limits: list[float] | None = None
) -> list[list[float]]:
    """Gradient steps that bring the expected words per domain to ``targets`` (shares
    of all words), or to what ``limits`` allow. Distances are measured relative to how far the domains can move (their
    weighted second moments), where a step of length one never overshoots. The
    steps end when no share changes by TOLERANCE any more; a gap that the rates'
    bounds leave open is logged.
    """
    found, k = F.col(column), len(limits or targets)
    n_words = found["n_words"]
    domain = [F.get(found["domains"], F.lit(i)) for i in range(k)]
    moments = [F.sum(n_words * domain[i] * domain[j]) for i in range(k) for j in range(k)]
    row = [float(x or 0) for x in members.agg(*moments, F.sum(n_words)).first()]
    total = row[-1]
    if not total:
        return []
    square = np.array(row[:-1]).reshape(k, k) / total
    inverse = np.linalg.pinv(square, rcond=1e-9)
    # The domains' probabilities sum to one, so these are their shares.
    wanted = np.array(allowed_shares(square.sum(axis=1).tolist(), limits) if limits else targets)
    steps: list[list[float]] = []
    before = np.full(k, np.inf)
    while len(steps) < STEPS:
        rate = rate_of(found, steps, limits)
        now = members.agg(*[F.sum(rate * n_words * p) for p in domain]).first()
        over = np.array([float(x) for x in now]) / total - wanted
        if min(np.abs(over).max(), np.abs(over - before).max()) < TOLERANCE:
            break
        before = over
        steps.append((inverse @ over).tolist())
    if np.abs(over).max() >= TOLERANCE:
        log.warning("the domains' shares of all words miss their targets by %s", np.round(over, 6).tolist())
    return steps


def _copies(rate: Column) -> Column:
    """Whole copies whose expected number is the rate; the draw hangs on the id."""
    draw = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    return F.floor(rate + draw).cast("int")


def mixing_rates(docs: DataFrame, domains: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """(doc_id, n_words, a share per domain, rate, copies) of every row of
    ``docs``. ``domains`` has (doc_id, domain) of labelled documents. ``targets`` are
    shares of all words; without them LIMITS hold. A null text has no words and no
    weight, and the rate that its shares imply."""
    names = sorted(targets or LIMITS)
    model = learn_membership(docs, domains, names)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    members = materialized(docs.select("doc_id", model.of(text).alias("found")))
    aims = _aims(names, targets)
    rate = rate_of(F.col("found"), fit_rates(members, "found", *aims), aims[1])
    shares = [F.get("found.domains", F.lit(i)).alias(f"share_{name}") for i, name in enumerate(names)]
    return members.select(
        "doc_id", F.col("found.n_words").cast("long").alias("n_words"), *shares, rate.alias("rate")
    ).withColumn("copies", _copies(F.col("rate")))


def _aims(names: list[str], targets: dict[str, float] | None) -> tuple[list[float] | None, list[float] | None]:
    """Targets and limits in the order of the names; one of the two is None."""
    return ([targets[n] for n in names], None) if targets else (None, [LIMITS[n] for n in names])


def mix(docs: DataFrame, domains: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """``docs`` with each row as often as its rate says, all columns kept."""
    names = sorted(targets or LIMITS)
    model = learn_membership(docs, domains, names)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    column, aims = free_name(docs, "found"), _aims(names, targets)
    steps = fit_rates(materialized(docs.select(model.of(text).alias("found"))), "found", *aims)
    copies = let(model.of(text), lambda found: _copies(rate_of(found, steps, aims[1])))
    return docs.withColumn(column, F.explode(F.array_repeat(F.lit(1), copies))).drop(column)
