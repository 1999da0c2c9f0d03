"""Mixing a corpus to target weights when documents belong to domains only by degrees, with SQL functions alone.

A classifier, fitted on a labelled table, gives every document a posterior over the domains. A document of ``t``
tokens that is drawn at rate ``r`` then adds ``r * t * p`` expected tokens to a domain of posterior ``p``. The rates
are fitted by projected gradient descent on the squared distance between these totals and the targets. Each step is
one aggregate over the documents, from which only one number per domain is collected.
"""

import math
import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    broadcast,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    split,
    sqrt,
    transform,
    when,
    zeroifnull,
)

from trendlens.llm.rows import (
    IDENTITY_COLUMNS,
    identity_columns,
    pack_rows,
    text_or_empty,
    deterministic_uniform,
    unpack_rows,
)
from trendlens.operators.skew import lookup_join
from trendlens.scratch import materialize

MAX_DOMAINS = 64
MAX_RATE = 4.0

_NUM_HASH_SLOTS = 1 << 16
_SMOOTHING = 0.5
_TOLERANCE, _STEPS_PER_TABLE = 1e-3, 10


class DomainClassifier(NamedTuple):
    """Naive Bayes over hashed tokens. ``weights`` has at most 65,536 rows: a ``slot``, and a weight per domain."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame


def fit_domains(examples: DataFrame) -> DomainClassifier:
    """Count the tokens of every ``text`` that has a ``domain``. More than :data:`MAX_DOMAINS` raise an error."""
    examples = examples.select("domain", "text").filter(col("domain").isNotNull())
    documents = dict(
        sorted(examples.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect())
    )
    if len(documents) > MAX_DOMAINS:
        raise ValueError(f"The column domain has more than {MAX_DOMAINS} values.")

    tokens = examples.select("domain", explode(_tokenize()).alias("token")).filter(
        col("token") != ""
    )
    counts = materialize(tokens.groupBy(_hash_to_slot("token"), "domain").count())
    totals = dict(counts.groupBy("domain").sum("count").collect())
    weights = [
        log(
            (
                F.sum(when(col("domain") == domain, col("count")).otherwise(0))
                + _SMOOTHING
            )
            / (totals.get(domain, 0) + _SMOOTHING * _NUM_HASH_SLOTS)
        )
        for domain in documents
    ]
    table = counts.groupBy("slot").agg(
        array(*weights).cast("array<double>").alias("weights")
    )
    return DomainClassifier(
        list(documents), [math.log(n) for n in documents.values()], table
    )


def compute_domain_posteriors(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_rows``, ``n_tokens`` and ``posteriors``, one for each domain.

    Tokens are separated by white space. Naive Bayes takes them for independent and so is far too certain; the
    evidence is therefore divided by the square root of their number. A null or blank text gets the priors. Rows
    with the same id and text give one row, and are counted in ``n_rows``.
    """
    tokens = docs.select(*identity_columns(), "text").select(
        *IDENTITY_COLUMNS, posexplode(_tokenize()).alias("place", "token")
    )
    slots = tokens.select(
        *IDENTITY_COLUMNS,
        "place",
        when(col("token") != "", _hash_to_slot("token")).alias("slot"),
    )
    domains = range(len(classifier.domains))
    sums = (
        slots.join(broadcast(classifier.weights), "slot", "left")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            count_if(col("place") == 0).alias("n_rows"),
            F.count("slot").alias("all_tokens"),
            *(
                F.sum(col("weights")[domain]).alias(f"evidence_{domain}")
                for domain in domains
            ),
        )
        .withColumn("n_tokens", (col("all_tokens") / col("n_rows")).cast("long"))
    )
    temperature = col("n_rows") * sqrt(greatest("n_tokens", lit(1)))
    logits = [
        (zeroifnull(f"evidence_{domain}") + col("n_rows") * log_prior) / temperature
        for domain, log_prior in enumerate(classifier.log_priors)
    ]
    return (
        sums.withColumn("logits", array(*logits).cast("array<double>"))
        .withColumn(
            "odds", transform("logits", lambda logit: exp(logit - array_max("logits")))
        )
        .withColumn(
            "total", aggregate("odds", lit(0.0), lambda total, odds: total + odds)
        )
        .withColumn("posteriors", transform("odds", lambda odds: odds / col("total")))
        .select(*IDENTITY_COLUMNS, "n_rows", "n_tokens", "posteriors")
    )


def compute_target_shares(
    tokens: Mapping[str, float], targets: Mapping[str, float]
) -> dict[str, float]:
    """Return each domain's share of the mix, given the ``tokens`` that it has.

    Domains in ``targets`` get the share named there. The others divide the rest by the square root of their
    tokens, which lifts small ones. Domains without tokens get nothing, and the shares are scaled to add up to 1.
    """
    if any(share < 0 for share in targets.values()):
        raise ValueError("A target share cannot be negative.")
    present = [domain for domain, amount in tokens.items() if amount > 0]
    roots = {
        domain: math.sqrt(tokens[domain]) for domain in present if domain not in targets
    }
    shares = {domain: targets[domain] for domain in present if domain in targets}
    rest = max(0.0, 1 - sum(shares.values()))
    shares |= {
        domain: rest * root / sum(roots.values()) for domain, root in roots.items()
    }
    return {
        domain: shares.get(domain, 0.0) / (sum(shares.values()) or 1)
        for domain in tokens
    }


def fit_rates(
    memberships: DataFrame,
    domains: Sequence[str],
    targets: Mapping[str, float],
    size: float = 1.0,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """Add to the rows of :func:`domain_posteriors` a ``rate`` from 0 to ``max_rate``, and the ``copies`` drawn at it.

    The mix is to hold ``size`` times the corpus's tokens, divided as :func:`target_shares` says. If that cannot be
    reached, the rates are those that come closest. Without domains or tokens every rate is ``size``. Copies are the
    rate rounded up or down by the document's hash, so that they equal it in expectation.
    """
    rated = materialize(memberships.withColumn("rate", lit(float(min(size, max_rate)))))
    natural = _expected_tokens_by_domain(rated, len(domains), lit(1.0))
    shares = compute_target_shares(dict(zip(domains, natural)), targets)
    goals = [shares[domain] * size * sum(natural) for domain in domains]

    previous = [math.inf] * len(domains)
    for step in count(1):
        totals = _expected_tokens_by_domain(rated, len(domains), col("rate"))
        # Weighing each domain's error by its natural size, and each rate by its tokens, makes 1 a safe step length.
        errors = [
            (total - goal) / (mass or 1)
            for total, goal, mass in zip(totals, goals, natural)
        ]
        moved = max(
            (abs(error - before) for error, before in zip(errors, previous)), default=0
        )
        if moved < _TOLERANCE / 10 or max(map(abs, errors)) < _TOLERANCE:
            break
        gradient = reduce(
            operator.add,
            (col("posteriors")[domain] * error for domain, error in enumerate(errors)),
        )
        rated = rated.withColumn(
            "rate", least(greatest(col("rate") - gradient, lit(0.0)), lit(max_rate))
        )
        rated, previous = (
            materialize(rated) if step % _STEPS_PER_TABLE == 0 else rated
        ), errors
    return rated.withColumn(
        "copies",
        floor(col("rate") + deterministic_uniform(lit("mix"), *IDENTITY_COLUMNS)).cast(
            "int"
        ),
    )


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each row of ``docs``, with all its columns, as often as :func:`fit_rates` gave it ``copies``."""
    draws = materialize(rates.select(*IDENTITY_COLUMNS, "n_rows", "copies"))
    drawn = lookup_join(
        pack_rows(docs, *identity_columns()), draws, IDENTITY_COLUMNS, size="n_rows"
    )
    return unpack_rows(
        drawn.withColumn("copy", explode(array_repeat(lit(True), col("copies"))))
    )


def _tokenize() -> Column:
    """Return the lower-case text split at each white space, so with empty strings, and at least one entry."""
    return split(lower(text_or_empty()), r"\s")


def _hash_to_slot(token: str) -> Column:
    return pmod(F.hash(token), _NUM_HASH_SLOTS).alias("slot")


def _expected_tokens_by_domain(
    rated: DataFrame, n_domains: int, rate: Column
) -> list[float]:
    tokens = rate * col("n_rows") * col("n_tokens")
    totals = [
        zeroifnull(F.sum(tokens * col("posteriors")[domain]))
        for domain in range(n_domains)
    ]
    return list(rated.agg(*totals).first()) if totals else []
