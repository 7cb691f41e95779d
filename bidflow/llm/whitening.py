"""Whitening of embeddings: uncorrelated components of unit variance, by distributed block matrices.

Centred vectors are the rows of a block matrix.  Its transpose times itself is
the scatter matrix, small enough to decompose in one place, and the matrix
times the whitening matrix projects every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidflow.llm.negatives import integer_vectors
from bidflow.llm.numbering import number_rows
from bidflow.storage import fresh_dir

COMPONENTS = 4
# Rows of a block, which takes 2 MB at 64 dimensions.  Spark lists the numbers of all blocks on the driver.
BLOCK_ROWS = 4096
# Blocks multiplied in one task on average, before the products are added up.
BLOCKS_PER_TASK = 8
# A component with a smaller share of the variance than this has none but rounding errors.
LEAST_SHARE = 1e-12


@dataclass
class Whitened:
    """Whitened rows and what they were fitted to.

    ``rows`` are the rows that took part, with the arrays ``integers`` and
    ``whitened``; ``n`` is the number of different vectors, ``sums`` their sum,
    ``explained`` each component's share of the variance, and ``identity_error``
    the largest difference of the whitened covariance from the identity.
    """

    rows: DataFrame
    n: int
    sums: list[int]
    explained: list[float]
    identity_error: float | None


def _blocks(centred: DataFrame, width: int) -> BlockMatrix:
    """The block matrix of ``number`` and ``centred``; missing numbers are rows of zeros.

    A product goes through its blocks several times, so they are kept where they
    were built.  Blocks of a lost executor are built again.
    """
    vectors = MLUtils.convertVectorColumnsFromML(centred.select("number", array_to_vector("centred").alias("vector")), "vector")
    return IndexedRowMatrix(vectors).toBlockMatrix(BLOCK_ROWS, width).persist(StorageLevel.MEMORY_AND_DISK)


def _release(blocks: BlockMatrix) -> None:
    blocks._java_matrix_wrapper._java_model.blocks().unpersist(False)


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transposed matrix times the matrix.

    The product is a single block, so Spark's default would send all blocks to
    one task.  The other form of ``multiply`` deals them out and adds up.
    """
    java, width = blocks._java_matrix_wrapper._java_model, blocks.colsPerBlock
    product = java.transpose().multiply(java, -(-blocks.numRowBlocks // BLOCKS_PER_TASK))
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def _project(blocks: BlockMatrix, whitening: np.ndarray) -> DataFrame:
    """``number`` and ``whitened`` of every row of the matrix."""
    local = Matrices.dense(*whitening.shape, whitening.flatten(order="F"))
    context = SparkSession.active().sparkContext
    projected = blocks.multiply(BlockMatrix(context.parallelize([((0, 0), local)], 1), *whitening.shape)).toIndexedRowMatrix()
    rows = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    return rows.toDF("number", "vector").select("number", vector_to_array("vector").alias("whitened"))


def whiten(df: DataFrame, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitened:
    """The first principal components of the vectors, each scaled to unit variance.

    Entries are taken times 256 and rounded down.  Mean and covariance are those
    of the different vectors, so copies have no weight, but every row is
    projected.  Components come by falling variance, each with either sign; one
    without variance is null.  Rows whose vector is null or has null or
    non-finite entries are left out.  Missing entries of shorter vectors count
    as zero.  Other columns stay; repeated rows are projected each.  Without any
    vector there are no rows.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "whitening")
    rows = number_rows(integer_vectors(df, vector_col).withColumnRenamed("_vector", "integers"), "_number")
    width = rows.agg(F.max(F.size("integers"))).first()[0]
    if not width:
        return Whitened(rows.withColumn("whitened", F.lit(None).cast("array<double>")).drop("_number").limit(0), 0, [], [], None)
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("integers"))
    rows = rows.withColumn("integers", F.concat("integers", padding))
    rows.groupBy("integers").agg(F.min("_number").alias("number")).write.parquet(f"{path}/fit")
    fit = spark.read.parquet(f"{path}/fit")
    n = fit.count()
    totals = fit.select(F.posexplode("integers").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("total"))
    sums = [row.total for row in totals.orderBy("at").collect()]  # one row per dimension

    means = F.lit([total / n for total in sums])
    centred = F.zip_with("integers", means, lambda x, mean: x.cast("double") - mean).alias("centred")
    blocks = _blocks(fit.select("number", centred), width)
    variances, directions = np.linalg.eigh(_scatter(blocks) / n)
    _release(blocks)
    variances, directions = variances[::-1], directions[:, ::-1]
    share = variances / (variances.sum() or 1)
    used = int((share[:components] > LEAST_SHARE).sum())
    unused = min(components, width) - used
    centred_rows = rows.select(F.col("_number").alias("number"), centred)
    if used:
        blocks = _blocks(centred_rows, width)
        _project(blocks, directions[:, :used] / np.sqrt(variances[:used])).write.parquet(f"{path}/projected")
        _release(blocks)
    else:
        centred_rows.select("number", F.array().cast("array<double>").alias("whitened")).write.parquet(f"{path}/projected")
    projected = spark.read.parquet(f"{path}/projected")

    whitened = F.concat("whitened", F.array_repeat(F.lit(None).cast("double"), unused))
    joined = rows.join(projected.select(F.col("number").alias("_number"), whitened.alias("whitened")), "_number").drop("_number")
    error = _identity_error(projected.join(fit, "number", "left_semi"), used)
    return Whitened(joined, n, sums, [float(s) for s in share[: used + unused]], error)


def _identity_error(whitened: DataFrame, used: int) -> float | None:
    """The largest entry of the covariance minus the identity, over the components that are in use."""
    if not used:
        return None
    part = [F.get("whitened", i) for i in range(used)]
    pairs = [(i, j) for i in range(used) for j in range(i, used)]
    found = whitened.agg(*[F.avg(p) for p in part], *[F.avg(part[i] * part[j]) for i, j in pairs]).first()
    return max(abs(product - found[i] * found[j] - (i == j)) for (i, j), product in zip(pairs, found[used:]))
