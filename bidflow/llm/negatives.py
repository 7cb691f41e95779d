"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Anchors and candidates are dealt into blocks of bounded size, and every block of
anchors meets every block of candidates in a tile.  A tile multiplies the two
integer matrices and keeps only the best rows of each anchor; those of all
tiles merge into the final ones.  This happens twice: first within labels, for
the positives, whose scores then give the windows in which negatives lie.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidflow.llm.products import matrix, product
from bidflow.storage import fresh_dir

# Rows of a tile on average; its scores take 32 MB.
ANCHOR_ROWS, CANDIDATE_ROWS = 1024, 4096
SCALE = 256


def integer_vectors(df: DataFrame, vector_col: str, scale: int = SCALE) -> DataFrame:
    """Rows whose vector has only finite entries, with ``_vector``: each entry times ``scale``, rounded down to a long."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return df.filter(F.col(vector_col).isNotNull() & finite).withColumn(
        "_vector", F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    )


def hard_negatives(
    df: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[int, int] = (30, 90),
) -> DataFrame:
    """Up to ``n_negatives`` hard negatives of every anchor and each of its positives.

    Scores are inner products of the vectors, times 256 and rounded down.  Higher
    scores come first, ties by the smaller id.  The positives of an anchor are the
    first other rows of its label; its negatives are the first rows of other labels
    whose score is between ``window`` percent of the positive's, bounds included.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.  Rows without an id, a label or a
    finite vector take no part.  Rows that repeat an id must repeat its label and
    vector, and count once.  Missing entries of shorter vectors count as zero.
    An anchor without positives or without negatives in a window gives no rows.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "negatives")
    rows = integer_vectors(df.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()), vector_col)
    rows = rows.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col("_vector").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows.dropDuplicates(["id"]).write.parquet(f"{path}/vectors")
    rows = spark.read.parquet(f"{path}/vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    # Read anew, so that both sides of a tile have columns of their own.
    anchors, rows = spark.read.parquet(f"{path}/vectors").filter("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    blocks = (-(-n_anchors // ANCHOR_ROWS) or 1, -(-n_rows // CANDIDATE_ROWS) or 1)

    found = _tiles(anchors, rows, blocks, _positives(n_positives), "anchor_id long, positive_id long, positive_score long")
    _first(found, ["anchor_id"], "positive", n_positives).drop("rank").write.parquet(f"{path}/positives")
    positives = spark.read.parquet(f"{path}/positives")
    positives = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = anchors.join(positives, "id").select("id", "label", "vector", "positives.positive_id", "positives.positive_score")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _tiles(anchors, rows, blocks, _negatives(n_negatives, window), schema)
    best = _first(found, ["anchor_id", "positive_id"], "negative", n_negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _first(found: DataFrame, keys: list[str], kind: str, k: int) -> DataFrame:
    """The first ``k`` rows of each key by score; tasks drop the others before rows move."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _tiles(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], search: Callable, schema: str) -> DataFrame:
    """``search`` applied to every block of anchors with every block of candidates."""

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int")
        return df.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))

    left = dealt(anchors, "anchor_block", blocks[0], "block", blocks[1]).groupBy("anchor_block", "block")
    right = dealt(rows, "block", blocks[1], "anchor_block", blocks[0]).groupBy("anchor_block", "block")
    return left.cogroup(right).applyInArrow(search, schema)


def _parts(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Ids, labels and vectors of the anchors and of the candidates, the latter by ascending id."""
    rows = rows.sort_by("id")
    width = max((v.value_lengths().to_numpy(zero_copy_only=False).max(initial=0) for t in (anchors, rows) for v in t["vector"].chunks), default=0)
    return tuple(part for t in (anchors, rows) for part in (t["id"].to_numpy(), t["label"].to_numpy(), matrix(t["vector"], width)))


def _positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels, vectors, other_ids, other_labels, others = _parts(anchors, rows)
        found = [np.empty((3, 0), np.int64)]
        for label in np.intersect1d(labels, other_labels):
            own, other = np.flatnonzero(labels == label), np.flatnonzero(other_labels == label)
            scores = product(vectors[own], others[other].T)
            # Flipping all bits reverses the order, and a stable sort leaves ties by id.  One more for the anchor itself.
            best = np.argsort(~scores, axis=1, kind="stable")[:, : k + 1]
            found.append(np.stack([np.repeat(ids[own], best.shape[1]), other_ids[other[best]].ravel(), np.take_along_axis(scores, best, 1).ravel()]))
        found = np.concatenate(found, axis=1)
        found = found[:, found[0] != found[1]]
        return pa.table(list(found), names=["anchor_id", "positive_id", "positive_score"])

    return search


def _negatives(k: int, window: tuple[int, int]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        ids, labels, vectors, other_ids, other_labels, others = _parts(anchors, rows)
        scores, found = product(vectors, others.T), [np.empty((5, 0), np.int64)]
        pairs = zip(ids, labels, scores, anchors["positive_id"].to_pylist(), anchors["positive_score"].to_pylist())
        for anchor, label, row, positives, positive_scores in pairs:
            other = np.flatnonzero(other_labels != label)
            falling = ~row[other]
            order = np.argsort(falling, kind="stable")
            falling = falling[order]
            for positive, score in zip(positives, positive_scores):
                least, most = -(-window[0] * score // 100), window[1] * score // 100
                start, end = np.searchsorted(falling, ~most), np.searchsorted(falling, ~least, side="right")
                best = slice(start, max(start, min(end, start + k)))
                chosen = other_ids[other[order[best]]]
                found.append(np.stack([*(np.full(len(chosen), v) for v in (anchor, positive, score)), chosen, ~falling[best]]))
        return pa.table(list(np.concatenate(found, axis=1)), names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return search
