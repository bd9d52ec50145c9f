"""Mix documents to target domain weights by soft domain membership."""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.tables import carried, materialize, restored, set_aside

#: Terms are hashed into this many buckets; the classifier has one weight for each and domain.
BUCKETS = 4096


def numbers(values: list[float]) -> Column:
    """A constant array, written as one literal."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")


def with_terms(documents: DataFrame) -> DataFrame:
    """``documents`` with ``tokens``, the number of words, and ``terms``, the distinct word buckets."""
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return (documents.withColumn("_words", words)
            .withColumn("tokens", F.size("_words").cast("long"))
            .withColumn("terms", F.array_distinct(F.transform(
                "_words", lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int"))))
            .drop("_words"))


def domain_weights(labelled: DataFrame, domain: str, domains: list[str]) -> dict[str, list[float]]:
    """Log share of a domain's labelled documents that hold a term, by bucket, and the domain's own log share.

    Counted over all labelled documents; what reaches the driver is one number
    a bucket and domain.  Every domain counts one more document that holds each
    term as often as all documents do, so a domain with few documents differs
    from the others only by terms it is known for.  A domain without labelled
    documents gets an empty list.
    """
    known = labelled.where(F.col(f"`{domain}`").isin(domains))
    terms = (with_terms(known.select("text", F.col(f"`{domain}`").alias("domain")))
             .select("domain", F.explode(F.concat("terms", F.array(F.lit(BUCKETS)))).alias("term")))  # the last counts documents
    counts = {(r["domain"], r["term"]): r["n"] for r in terms.groupBy("domain", "term").agg(F.count("*").alias("n")).collect()}
    *held, rows = [sum(counts.get((d, t), 0) for d in domains) for t in range(BUCKETS + 1)]

    def weights(d: str) -> list[float]:
        own = counts[d, BUCKETS]
        # A term that no labelled document holds tells nothing.
        return [math.log((counts.get((d, t), 0) + n / rows) / (own + 1)) if n else 0.0 for t, n in enumerate(held)] + [
            math.log(own / rows)]

    return {d: weights(d) if (d, BUCKETS) in counts else [] for d in domains}


def with_memberships(documents: DataFrame, weights: Mapping[str, list[float]]) -> DataFrame:
    """``documents`` with ``tokens`` and ``membership``, a probability for each domain in order.

    The log likelihoods are divided by the root of the number of terms, which
    keeps mixed texts between their domains.  Texts without known words belong
    to the domains as the labelled documents do.  No text belongs to a domain
    without weights.
    """
    scored = with_terms(documents)
    tables = {f"_s{i}": numbers(w) for i, w in enumerate(weights.values()) if w}

    def likelihood(table: Column) -> Column:
        return (F.get(table, F.lit(BUCKETS)) + F.aggregate("terms", F.lit(0.0), lambda s, t: s + F.get(table, t))
                / F.sqrt(F.greatest(F.size("terms"), F.lit(1))))

    scored = scored.withColumns({name: likelihood(table) for name, table in tables.items()})
    top = F.greatest(*tables) if len(tables) > 1 else F.col(next(iter(tables), "tokens"))
    scored = scored.withColumn("_e", F.array(*[F.exp(F.col(f"_s{i}") - top) if w else F.lit(0.0)
                                               for i, w in enumerate(weights.values())]))
    total = F.aggregate("_e", F.lit(0.0), lambda s, x: s + x)  # at least 1 if any domain has weights
    return (scored.withColumn("_t", F.greatest(total, F.lit(1.0)))
            .withColumn("membership", F.transform("_e", lambda x: x / F.col("_t")))
            .drop("_e", "_t", "terms", *tables))


def fit_rates(members: DataFrame, targets: list[float], keep_all: bool, rounds: int, tolerance: float) -> Column:
    """The rate of a document as an expression of its ``membership``.

    A rate is 1 plus a weighted sum of the memberships, projected to at least 0,
    or to at least 1 with ``keep_all``; of all rates that meet the targets these
    are the closest to 1.  The weights, one a domain, come from damped gradient
    steps on the shares' errors.  Every round sums the totals over all documents,
    and only sums reach the driver.  With ``keep_all`` the total number of tokens
    grows as far as the shares need; otherwise it is the one at which no domain
    has to shrink, so that no document is thinned out without need.

    Where the targets are not met within ``tolerance`` of each, a warning gives
    the shares reached.
    """
    n, least = len(targets), 1.0 if keep_all else 0.0
    part = [F.get("membership", F.lit(i)) for i in range(n)]
    pairs = [(i, j) for i in range(n) for j in range(i, n)]

    def unbounded(weights: np.ndarray) -> Column:
        return sum((p * F.lit(float(w)) for p, w in zip(part, weights)), F.lit(1.0))

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Value to minimize, tokens of each domain, and how they change with the weights."""
        rated = (members.select("tokens", "membership", unbounded(weights).alias("_u"))
                 .withColumn("_r", F.greatest("_u", F.lit(least))))
        free = F.when(F.col("_u") >= least, F.col("tokens")).otherwise(F.lit(0))
        found = rated.agg(*[F.coalesce(F.sum(x), F.lit(0.0)) for x in (
            F.col("tokens") * F.col("_r") * (F.col("_u") - F.col("_r") / 2),
            *[F.col("tokens") * F.col("_r") * p for p in part],
            *[free * part[i] * part[j] for i, j in pairs])]).first()
        change = np.zeros((n, n))
        for (i, j), x in zip(pairs, found[n + 1:]):
            change[i, j] = change[j, i] = x
        return found[0], np.array(found[1:n + 1]), change

    weights = np.zeros(n)
    value, now, change = sums(weights)
    want = np.where(now > 0, targets, 0.0)  # a domain without texts cannot have a share
    if not want.any():
        if members.where("tokens > 0").limit(1).count():
            warnings.warn("no text belongs to a wanted domain; all rates are 1")
        return F.lit(1.0)
    want /= want.sum()
    total = 0.0 if keep_all else (now[want > 0] / want[want > 0]).max()
    scale = 1 / np.sqrt(np.where(now > 0, change.diagonal(), 1.0))
    # The directions in which the weights may move; a total that is free takes one away.
    ways = np.diag(scale) @ (np.linalg.svd((want * scale)[None])[2][1:].T if keep_all else np.eye(n))
    most, damping = change, 1e-6

    def error(now: np.ndarray) -> float:
        return float((np.abs(now / max(now.sum(), 1e-9) - want) / np.where(want > 0, want, 1.0)).max())

    best, least_error, reached = weights, error(now), now
    for _ in range(rounds):
        if least_error <= tolerance or not ways.size:
            break
        slope = ways.T @ (now - total * want)
        step = ways @ np.linalg.lstsq(ways.T @ (change + damping * most) @ ways, -slope, rcond=1e-14)[0]
        trial = sums(weights + step)
        if trial[0] - value - total * (want @ step) > 1e-12 * abs(value):  # too far; at a damping of 1 it never is
            if damping >= 1:
                break
            damping = min(damping * 100, 1.0)
            continue
        weights, (value, now, change), damping = weights + step, trial, max(damping / 10, 1e-6)
        # Rates that grow without bringing the shares closer are not used.
        if error(now) <= max(tolerance, least_error - tolerance):
            best, least_error, reached = weights, error(now), now
    if least_error > tolerance or (want == 0).tolist() != [t == 0 for t in targets]:
        warnings.warn("shares reached: " + ", ".join(f"{x:.4g} of {t:.4g}" for x, t in zip(reached / reached.sum(), targets)))
    return F.greatest(unbounded(best), F.lit(least))


def classified(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float], domain: str) -> DataFrame:
    """``documents`` with ``tokens`` and ``membership`` by a classifier fitted on ``labelled``."""
    return with_memberships(documents, domain_weights(labelled, domain, list(targets)))


def shares(targets: Mapping[str, float]) -> list[float]:
    """Targets as shares that add up to 1."""
    if not targets or min(targets.values()) < 0 or sum(targets.values()) <= 0:
        raise ValueError("targets must be non-negative and not all zero")
    return [v / sum(targets.values()) for v in targets.values()]


def mixing_rates(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float], domain: str,
                 rounds: int = 100, tolerance: float = 0.002) -> DataFrame:
    """(doc_id, tokens, membership, rate): how often to use each document.

    ``targets`` maps domains to their wanted share of all tokens.  A classifier
    fitted on all labelled rows of ``labelled`` (text, ``domain``) gives each
    text its membership in every domain, so rows without a label or with a
    wrong one are mixed by what they say.  A domain without labelled rows has
    no texts and leaves the others as they are.  Rates are
    non-negative, and the expected tokens of each domain meet the targets as
    closely as rates can.  Null, empty and repeated rows get a rate like any
    other; an empty table stays empty.
    """
    members = materialize(classified(documents.select("doc_id", "text"), labelled, targets, domain)
                          .select("doc_id", "tokens", "membership"))
    return members.withColumn("rate", fit_rates(members, shares(targets), False, rounds, tolerance))


def mix_documents(documents: DataFrame, labelled: DataFrame, targets: Mapping[str, float], domain: str,
                  keep_all: bool = False, rounds: int = 100, tolerance: float = 0.002) -> DataFrame:
    """``documents``, each repeated as its rate from ``mixing_rates`` says.

    A rate of 1.3 gives one row, and a second one for three in ten documents,
    chosen by a hash of the row.  With ``keep_all`` every rate is at least 1, so
    that no document is dropped.  All columns are kept, whatever their names.
    """
    names = set_aside(documents)
    scored = classified(documents.select(*carried(names), "doc_id", "text"), labelled, targets, domain)
    rate = fit_rates(materialize(scored.select("tokens", "membership")), shares(targets), keep_all, rounds, tolerance)
    chance = F.pmod(F.xxhash64(F.lit("mix"), "doc_id", "text"), F.lit(1 << 20)) / float(1 << 20)
    copies = F.explode(F.array_repeat(F.lit(0), F.floor(rate + chance).cast("int"))).alias("copy")
    return scored.select(*[F.col(held) for held in names.values()], copies).select(*restored(names))
