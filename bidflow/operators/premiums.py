"""How much dearer markets and weekdays are for the same motel, whichever motels happen to bid."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.operators.market import WEEKDAYS, weekday
from bidflow.schemas import TARGET_MARKETS

PREMIUM_SCHEMA = "factor string, level string, premium double, bid_count bigint"


def price_premiums(converted: DataFrame) -> DataFrame:
    """Premiums of markets over US and of weekdays over Monday: factor, level, premium, bid_count.

    Least squares over all bids above zero: the logarithm of a price is a term
    for the motel, one for the market and one for the weekday.  Each motel is
    reduced to its mean and its number of bids per level, which takes its term
    out of the equations.  What is left has one unknown per market and weekday,
    however many motels there are.  A premium is null where the bids don't
    determine it, as for a market whose motels have no bids in another one.
    """
    levels = [*TARGET_MARKETS, *range(7)]
    bids = converted.where("motelId is not null and price_eur > 0").select(
        "motelId", "losa", weekday(F.floor(F.col("bid_hour") / 24)).alias("weekday"), F.log(F.col("price_eur").cast("double")).alias("y")
    )
    cells = bids.groupBy("motelId", "losa", "weekday").agg(F.count("*").alias("n"), F.sum("y").alias("y"))
    has = [F.col("losa" if isinstance(level, str) else "weekday") == level for level in levels]
    counts = [F.sum(F.when(h, F.col("n")).otherwise(0)).alias(f"n{i}") for i, h in enumerate(has)]
    sums = [F.sum(F.when(h, F.col("y")).otherwise(0.0)).alias(f"y{i}") for i, h in enumerate(has)]
    motels = cells.groupBy("motelId").agg(F.sum("n").alias("n"), F.sum("y").alias("y"), *counts, *sums)
    size, n, y = range(len(levels)), F.col("n"), F.col("y")
    within = [F.sum(F.col(f"n{i}") * F.col(f"n{j}") / n) for i in size for j in size]
    found = motels.agg(*[F.sum(f"n{i}") for i in size], *[F.sum(F.col(f"y{i}") - F.col(f"n{i}") * y / n) for i in size], *within).first()
    if found[0] is None:
        return converted.sparkSession.createDataFrame([], PREMIUM_SCHEMA)
    total, right = np.array(found[: len(levels)]), np.array(found[len(levels) : 2 * len(levels)], float)
    together = np.diag(total.astype(float))
    for row in cells.groupBy("losa", "weekday").agg(F.sum("n").alias("n")).collect():  # one row per market and weekday
        i, j = levels.index(row.losa), levels.index(row.weekday)
        together[i, j] = together[j, i] = row.n
    equations = together - np.array(found[2 * len(levels) :], float).reshape(len(levels), -1)
    inverse = np.linalg.pinv(equations, rcond=1e-10, hermitian=True)
    terms, rows = inverse @ right, []
    for i in np.flatnonzero(total).tolist():
        market = i < len(TARGET_MARKETS)
        base = 0 if market else len(TARGET_MARKETS)
        contrast = np.zeros(len(levels))
        contrast[i] += 1
        contrast[base] -= 1
        known = total[base] > 0 and np.allclose(equations @ (inverse @ contrast), contrast, atol=1e-6)
        name = levels[i] if market else WEEKDAYS[levels[i]]
        rows.append(("losa" if market else "weekday", name, float(np.exp(terms[i] - terms[base])) if known else None, int(total[i])))
    return converted.sparkSession.createDataFrame(rows, PREMIUM_SCHEMA)
