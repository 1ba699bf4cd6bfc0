"""Whiten embedding vectors: decorrelate them and scale every direction to unit variance.

Centred rows lie in the distributed blocks of a matrix. Its transpose times itself gives the
scatter, whose eigenvectors are found locally (its size is that of one vector squared), and a
second product of block matrices projects every row.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.similar_sets import stored
from linewise.llm.vectors import numbered, usable_vectors

STEPS = 256  # steps that a unit of a component is cut into
BLOCK_ROWS = 1024
SPLIT_BLOCKS = 64  # blocks of rows that one task multiplies


def _blocks(rows: DataFrame, means: list[float], n_rows: int) -> BlockMatrix:
    """The rows (``index``, ``x``) less the means; rows that are missing count as zeros."""
    centred = F.zip_with("x", F.lit(means), lambda x, mean: x - mean)
    vectors = rows.select("index", array_to_vector(centred).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector"), n_rows, len(means))
    return matrix.toBlockMatrix(BLOCK_ROWS, len(means))


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """Transpose times matrix, summed over groups of row blocks in parallel."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK)  # both factors read them, more than once
    splits = max(1, blocks.numRowBlocks // SPLIT_BLOCKS)
    # Only the JVM's method takes the number of splits; without them one task would sum all blocks.
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    scatter = BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()
    blocks._java_matrix_wrapper._java_model.blocks().unpersist(False)
    return scatter


def _projected(spark, blocks: BlockMatrix, directions: np.ndarray) -> DataFrame:
    """``index`` and ``whitened`` (one number per direction) of every row."""
    block = Matrices.dense(*directions.shape, directions.ravel(order="F"))
    factor = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), *directions.shape)
    rows = callMLlibFunc("getIndexedRows", blocks.multiply(factor).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.select("index", vector_to_array("vector").alias("whitened"))


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """``key``, ``component`` (from 1, by falling variance), ``whitened``, ``explained`` (the
    component's share of the variance), ``n``, ``deviation`` and ``identity_error`` for every
    usable row and each of its first ``components``.

    Components are cut into steps of 1 / STEPS first. Means and covariances rest on the ``n``
    different vectors, each counted once, so copies have no weight. ``deviation`` is the exact
    squared distance from the mean times n squared (null where it outgrows 64 bits), and
    ``identity_error`` the largest entry by which the covariance of the whitened vectors differs
    from the identity. Directions without variance give 0. Null, incomplete and infinite vectors
    and those of an unusual length take no part; repeated rows appear each."""
    spark = rows.sparkSession
    steps = F.transform("vector", lambda c: F.floor(c * STEPS).cast("long"))
    points = numbered(usable_vectors(rows, key, vector).select("key", steps.alias("x")))
    fit = stored(points.groupBy("x").agg(F.min("index").alias("index")), "different-vectors")
    sums = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count(F.lit(1)).alias("n"))
    totals = sums.orderBy("pos").collect()  # one row per dimension
    key_type = rows.schema[key].dataType.simpleString()
    if not totals:
        return spark.createDataFrame(
            [],
            f"`{key}` {key_type}, component int, n long, deviation long, whitened double, explained double, identity_error double",
        )
    n, n_rows = totals[0]["n"], points.count()
    means = [row["total"] / n for row in totals]

    values, directions = np.linalg.eigh(_scatter(_blocks(fit, means, n_rows)) / n)
    values, directions = values[::-1], directions[:, ::-1]
    explained = values[:components] / max(values.sum(), np.finfo(float).tiny)
    has_variance = values[:components] > max(values[0], 0) * 1e-12
    scale = np.where(has_variance, 1 / np.sqrt(np.where(has_variance, values[:components], 1)), 0)
    projected = _projected(spark, _blocks(points, means, n_rows), directions[:, :components] * scale)

    from_mean = F.zip_with("x", F.lit([row["total"] for row in totals]), lambda x, total: (x * n - total).cast("decimal(19,0)"))
    deviation = F.aggregate(
        from_mean, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)")
    ).try_cast("long")
    of_rows = points.select("key", "index", deviation.alias("deviation")).join(
        fit.select(F.col("index").alias("fit_index")), F.col("index") == F.col("fit_index"), "left"
    )
    whitened = stored(of_rows.join(projected, "index"), "whitened-vectors")
    products = [
        F.sum(F.col("whitened")[i] * F.col("whitened")[j]).alias(f"{i}_{j}") for i in range(len(scale)) for j in range(i + 1)
    ]
    found = whitened.where("fit_index is not null").agg(*products).first().asDict()
    error = max(abs(total / n - (name.split("_")[0] == name.split("_")[1])) for name, total in found.items())
    return whitened.select(
        "key", "deviation", F.posexplode(F.arrays_zip("whitened", F.lit(explained.tolist()).alias("explained"))).alias("at", "c")
    ).select(
        F.col("key").alias(key),
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "c.whitened",
        "c.explained",
        F.lit(float(error)).alias("identity_error"),
    )
