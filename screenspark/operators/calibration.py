"""Probabilities for the margins of many models at once, by a sigmoid for each.

p = 1 / (1 + exp(a f + b)) is fitted to the smoothed targets t of labelled records by Newton's method.
A step of all models is one aggregate with one row per model; a model that a step made worse goes half
the way back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenspark.functions.ordering import ranked

GROUPS = 10
STEPS = 200
#: Steps end when the sums that the optimum makes equal differ by less than this share.
TOLERANCE = 1e-12


def _by_model(values: dict[int, float], model: str) -> Column:
    """A number for each model, null for others."""
    pairs = [F.lit(v).cast(kind) for m, x in values.items() for v, kind in ((m, "long"), (x, "double"))]
    return F.try_element_at(F.create_map(*pairs), F.col(model)) if pairs else F.lit(None).cast("double")


def fit_sigmoids(margins: DataFrame, model: str = "model_id", label: str = "relevant",
                 margin: str = "margin") -> dict[int, tuple[float, float]]:
    """a and b of each model, from its labelled rows (model, label, margin)."""
    y, f = F.col(label), F.col(margin)
    sizes = {r[model]: r for r in margins.where(y.isNotNull()).groupBy(model).agg(
        F.count_if(y).alias("p"), F.count_if(~y).alias("q"), F.avg(f).alias("mean"),
        F.coalesce(F.nullif(F.stddev_pop(f), F.lit(0.0)), F.lit(1.0)).alias("spread")).collect()}
    # margins are centred and scaled, so that one step suits all models
    rows = margins.where(y.isNotNull()).select(
        model, F.when(y, _by_model({m: (r.p + 1) / (r.p + 2) for m, r in sizes.items()}, model)).otherwise(
            _by_model({m: 1 / (r.q + 2) for m, r in sizes.items()}, model)).alias("t"),
        ((f - _by_model({m: r["mean"] for m, r in sizes.items()}, model))
         / _by_model({m: r.spread for m, r in sizes.items()}, model)).alias("f"))
    at = {m: np.array([0.0, np.log((r.q + 1) / (r.p + 1))]) for m, r in sizes.items()}
    step = {m: np.zeros(2) for m in sizes}
    least = {m: np.inf for m in sizes}
    live = set(sizes)
    for _ in range(STEPS):
        if not live:
            break
        z = _by_model({m: at[m][0] for m in live}, model) * F.col("f") + _by_model({m: at[m][1] for m in live}, model)
        p = 1 / (1 + F.exp(z))
        # -log p and -log(1 - p) without overflow
        high = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
        off, curve = F.col("t") - p, p * (1 - p)
        for r in rows.where(F.col(model).isin(list(live))).groupBy(model).agg(
                F.sum(high - (1 - F.col("t")) * z).alias("loss"), F.sum(off * F.col("f")).alias("ga"), F.sum(off).alias("gb"),
                F.sum(curve * F.col("f") * F.col("f")).alias("aa"), F.sum(curve * F.col("f")).alias("ab"),
                F.sum(curve).alias("bb")).collect():
            m, n = r[model], sizes[r[model]].p + sizes[r[model]].q
            if r.loss > least[m] + 1e-9 * n:
                step[m] = step[m] / 2
                at[m] = at[m] - step[m]
                continue
            least[m] = r.loss
            slope = np.array([r.ga, r.gb])
            if np.abs(slope).max() <= TOLERANCE * n:
                live.discard(m)
                continue
            step[m] = -np.linalg.lstsq(np.array([[r.aa, r.ab], [r.ab, r.bb]]), slope, rcond=None)[0]
            at[m] = at[m] + step[m]
    return {m: (float(a / sizes[m].spread), float(b - a * sizes[m]["mean"] / sizes[m].spread)) for m, (a, b) in at.items()}


def calibrated(margins: DataFrame, model: str = "model_id", label: str = "relevant", margin: str = "margin",
               decimals: int = 9) -> DataFrame:
    """margins (model, record_id, label, margin) with each row's probability and its model's calibration_error.

    The error compares GROUPS groups of equal size by margin. Both are null for a model without labelled rows.
    """
    fits = fit_sigmoids(margins, model, label, margin)
    a, b = (_by_model({m: ab[i] for m, ab in fits.items()}, model) for i in (0, 1))
    scored = margins.withColumn("probability", 1 / (1 + F.exp(a * F.col(margin) + b)))
    known = scored.where(F.col(label).isNotNull()).select(
        model, "record_id", label, "probability", F.round(margin, decimals).alias("by"))
    sizes = known.groupBy(model).agg(F.count("*").alias("n"))
    places = ranked(known, [model], "by", "record_id", descending=False).join(F.broadcast(sizes), model)
    groups = places.groupBy(model, "n", F.floor(GROUPS * (F.col("rank") - 1) / F.col("n")).alias("group")).agg(
        F.count("*").alias("size"), F.avg("probability").alias("p"), F.avg(F.col(label).cast("double")).alias("share"))
    errors = groups.groupBy(model).agg(
        F.sum(F.col("size") / F.col("n") * F.abs(F.col("p") - F.col("share"))).alias("calibration_error"))
    # one row per model
    return scored.join(F.broadcast(errors), model, "left")
