"""Empirical-Bayes rates: site averages pulled toward what is usual elsewhere.

A site with few outcomes says little, so its rate is shrunk toward its parent's
rate through a beta prior.  The prior's strength comes from the sites
themselves, by the method of moments: the less they differ, the stronger it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_STRENGTH, MAX_STRENGTH = 1.0, 1000.0


def prior_strength(sites: DataFrame) -> tuple[float, float]:
    """Overall rate and prior strength, in outcomes, of sites given as (n, bad).

    Without any outcome the rate is 0.5 and the prior as weak as allowed.
    """
    total = sites.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"), F.sum(F.col("n") * F.col("n")).alias("n2")).first()
    if not total.n:
        return 0.5, MIN_STRENGTH
    rate = total.bad / total.n
    spread = sites.where("n > 0").agg(
        F.sum(F.col("n") * F.pow(F.col("bad") / F.col("n") - rate, 2)).alias("s"), F.count("*").alias("k")
    ).first()
    noise = (spread.k - 1) * rate * (1 - rate)
    room = total.n - total.n2 / total.n
    between = (spread.s - noise) / room if room > 0 else 0.0
    if between <= 0:
        return rate, MAX_STRENGTH
    return rate, min(MAX_STRENGTH, max(MIN_STRENGTH, rate * (1 - rate) / between - 1))


def shrunk(bad: Column, n: Column, parent: Column, strength: float) -> Column:
    """Posterior mean of a site's rate under a beta prior around its parent's rate."""
    return (bad + parent * strength) / (n + F.lit(strength))


def lower_bound(rate: Column, n: Column, strength: float, deviations: float = 2.0) -> Column:
    """A posterior mean less some posterior standard deviations."""
    return rate - deviations * F.sqrt(rate * (1 - rate) / (n + F.lit(strength + 1)))
