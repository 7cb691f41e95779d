"""The motel dimension and the joins of bids with it.

The motel list grows with the data, so no join here assumes it fits in
memory: Catalyst broadcasts it only while its estimated size is under the
broadcast threshold and otherwise plans a sort-merge join, where adaptive
execution splits the partitions of hot motels (one motel may hold a large
share of all bids).  Joins that only need a yes/no or a count aggregate the
bids per motel first, so a hot motel reaches the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidflow.schemas import TARGET_MARKETS


def motel_table(motels: DataFrame) -> DataFrame:
    """One row per distinct motelId: motelId, motelName, country, copied as given.

    The motel list promises that lines sharing an id are identical copies, so
    a plain ``distinct`` gives one row per id; unlike keeping the first line
    per id, it is a hash aggregate on the key columns (combined map-side, no
    sort), however many copies one motel has.
    """
    return motels.select("motelId", "motelName", "country").distinct()


def enrich(bids: DataFrame, motels: DataFrame, how: str = "inner", columns: tuple[str, ...] = ("motelName",)) -> DataFrame:
    """Add motel columns by exact motelId.  ``inner`` drops unknown motels; ``left`` keeps them.

    The motel side is de-duplicated first, so the join never adds rows.
    """
    dim = motel_table(motels).select("motelId", *columns)
    return bids.join(dim, "motelId", how)


def enriched_bids(eur: DataFrame, motels: DataFrame, how: str = "inner") -> DataFrame:
    """Converted bids with motel names: motelId, motelName, bid_time, losa, price_eur."""
    return enrich(eur, motels, how).select("motelId", "motelName", "bid_time", "losa", "price_eur")


def unknown_motel_bids(eur: DataFrame, motels: DataFrame) -> DataFrame:
    """Converted bids whose motelId is NULL or not in the motel list."""
    known = motel_table(motels).select("motelId")
    return eur.join(known, "motelId", "left_anti").select("motelId", "bid_time", "losa", "price_eur")


def motels_without_bids(converted: DataFrame, motels: DataFrame) -> DataFrame:
    """Listed motels with no converted bid; the bids are reduced to distinct ids first."""
    with_bids = converted.where(F.col("motelId").isNotNull()).select("motelId").distinct()
    return motel_table(motels).join(with_bids, "motelId", "left_anti")


def motel_market_coverage(converted: DataFrame, motels: DataFrame) -> DataFrame:
    """For every listed motel, its converted bids per target market (zero when none)."""
    counts = converted.groupBy("motelId").agg(
        *[F.count(F.when(F.col("losa") == m, 1)).alias(f"{m.lower()}_bids") for m in TARGET_MARKETS]
    )
    listed = motel_table(motels).select("motelId")
    joined = listed.join(counts, "motelId", "left")
    return joined.select("motelId", *[F.coalesce(F.col(f"{m.lower()}_bids"), F.lit(0)).alias(f"{m.lower()}_bids") for m in TARGET_MARKETS])
