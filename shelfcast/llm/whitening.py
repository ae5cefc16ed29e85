"""Whitened embeddings: uncorrelated components of unit variance, by distributed matrix products.

Centred vectors are the rows of a BlockMatrix. Its transpose times itself is the scatter matrix,
whose eigenvectors, scaled, make the small whitening matrix; a second product projects all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.mllib.linalg import DenseMatrix, Matrices, Matrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.frames import checkpointed
from shelfcast.llm.ordering import numbered

COMPONENTS = 16
#: Entries become whole steps of 1 / SCALE, counted from -ZERO, so that sums are exact.
SCALE, ZERO = 64, 1_000_000
#: Entries beyond this many steps would not be exact in a double and count as not finite.
MOST_STEPS = 2**52
#: A component whose variance is a smaller share of the largest one is rounding noise.
LEAST_VARIANCE = 1e-12
#: Rows of a block: enough of them to spread the work, and at most 8 MB at 64 dimensions.
LEAST_ROWS, MOST_ROWS, BLOCKS = 128, 16_384, 200
#: Blocks that one task multiplies and adds up.
BLOCKS_PER_TASK = 16


def stepped_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and x, the vector in whole steps, without those that are null or have a gap."""
    entry = lambda c: c.cast("double")
    usable = F.forall("embedding", lambda c: F.coalesce(F.abs(entry(c)) * SCALE < MOST_STEPS, F.lit(False)))
    steps = F.transform("embedding", lambda c: F.floor(entry(c) * SCALE) + ZERO)
    return vectors.where(usable).select("vec_id", steps.alias("x"))


def _centred(rows: DataFrame, n: int, sums: list[int]) -> BlockMatrix:
    """Rows of place and x as a matrix, less the mean; subtracted in whole numbers first."""
    size = max(LEAST_ROWS, min(MOST_ROWS, n // BLOCKS))
    centred = F.zip_with("x", F.array(*[F.lit(s) for s in sums]), lambda x, s: (x * n - s) / n)
    block = F.floor(F.col("place") / size).cast("int").alias("block")
    blocks = rows.select(block, F.struct("place", centred.alias("row")).alias("row")).groupBy("block").agg(F.array_sort(F.collect_list("row"))["row"].alias("rows"))

    def dense(block: Row) -> tuple[tuple[int, int], DenseMatrix]:
        values = np.array(block["rows"])
        return (block["block"], 0), DenseMatrix(*values.shape, values.ravel(), True)

    return BlockMatrix(checkpointed(blocks).rdd.map(dense), size, len(sums))


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself. Many tasks each add up some blocks of rows."""
    splits = -(-rows.numRowBlocks // BLOCKS_PER_TASK)
    # The Python method lacks the argument that splits the sum over blocks between tasks.
    product = rows.transpose()._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, rows.colsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def _rows(matrix: BlockMatrix) -> DataFrame:
    """place and values of each row of a matrix that is one block wide."""
    size = matrix.rowsPerBlock

    def rows(block: tuple[tuple[int, int], Matrix]) -> Iterator[tuple[int, list[float]]]:
        return enumerate(block[1].toArray().tolist(), block[0][0] * size)

    return matrix.blocks.flatMap(rows).toDF("place long, values array<double>")


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Project vectors on the directions of greatest variance, each scaled to variance 1.

    ``vectors`` has vec_id and embedding. Each different vector counts once in means and variances.
    Returns a row for each vector and component, from 1 in falling order of variance: vec_id,
    component, n (different vectors), deviation (n² times the squared distance from the mean; null
    beyond a long), whitened, explained (share of all variance) and identity_error (how far the
    result's covariance is from the identity matrix, at most).

    Vectors that are null, empty or hold a null or non-finite entry are left out, and so are those
    of another length than most. Repeated rows and null ids keep their rows. Directions without
    variance are no components, so a table of equal vectors gives no rows.
    """
    spark = vectors.sparkSession
    rows = checkpointed(stepped_vectors(vectors).withColumn("group", F.size("x")))
    length = rows.where("group > 0").groupBy("group").count().orderBy(F.desc("count"), "group").first()
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if length is None:
        return spark.createDataFrame([], schema)
    rows = checkpointed(rows.where(F.col("group") == length["group"]))
    fit = checkpointed(rows.select("x", "group").distinct())
    totals = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("*").alias("n")).orderBy("pos").collect()
    n, sums = totals[0]["n"], [t["sum"] for t in totals]

    matrix = _centred(numbered(fit, "group"), n, sums)
    values, directions = np.linalg.eigh(_scatter(matrix) / n)
    order = [i for i in np.argsort(-values)[:components] if values[i] > LEAST_VARIANCE * values.max()]
    if not order:
        return spark.createDataFrame([], schema)
    scaled = directions[:, order] / np.sqrt(values[order])
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(*scaled.shape, scaled.ravel("F")))], 1), len(sums), len(order))
    error = float(np.abs(_scatter(matrix.multiply(whitening)) / n - np.eye(len(order))).max())

    rows = checkpointed(numbered(rows, "group"))
    offsets = F.array(*[F.lit(s) for s in sums])
    apart = F.zip_with("x", offsets, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(values[i] / values.sum())) for i in order])
    projected = _rows(_centred(rows, n, sums).multiply(whitening)).join(rows.select("place", "vec_id", deviation.alias("deviation")), "place")
    return projected.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The embeddings table on its 16 strongest components, whitened."""
    return whitened_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
