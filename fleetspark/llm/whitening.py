"""Whiten embeddings: turn them so that their components are uncorrelated and have variance 1.

The distinct vectors, centred, are cut into the blocks of a distributed matrix. Its product with its own transpose gives
the covariance, which is as small as a vector is long and is decomposed on the driver. The matrix times the whitening
matrix gives the components of every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.llm.tables import materialize, read_table

COMPONENTS = 16
BLOCK_ROWS = 4096
BLOCKS_PER_TASK = 16  # of a product that a task adds up
FLAT = 1e-12  # a component with a smaller share of the variance has none
LARGEST = (1 << 63) - 1


def as_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def sum_over(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``measure`` over all batches of a column of vectors; tasks add up their own part first."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(measure(as_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if np.ndim(sums):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], ["at", "sum"])

    rows = vectors.mapInArrow(add, f"at long, sum {kind}").groupBy("at").agg(F.sum("sum").alias("sum")).orderBy("at").collect()
    return np.array([r["sum"] for r in rows])


def deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The exact squared length of n * x - sums for each row; None if a long can't hold it."""
    furthest = np.abs(x.astype(float) * n - sums).max()
    apart = (x if furthest**2 * x.shape[1] < LARGEST / 2 else x.astype(object)) * n - sums
    return [int(v) if v <= LARGEST else None for v in (apart * apart).sum(1)]


def centred_blocks(distinct: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """block, keys, deviations and centred (its rows in column order) for blocks of 4096 rows of a table (key, x)."""
    rows = materialize(distinct.withColumn("part", F.spark_partition_id()).withColumn("row", F.monotonically_increasing_id()), "vectors")
    parts = rows.groupBy("part").agg(F.min("row").alias("first"), F.count("*").alias("n"))  # one small row per task that wrote
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    index = F.col("row") - F.col("first") + F.col("before")
    indexed = rows.join(F.broadcast(parts.select("part", "first", before.alias("before"))), "part").select(
        F.floor(index / BLOCK_ROWS).alias("block"), index.alias("index"), "key", "x")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by index, with all rows of a block in one task."""
        rest = None
        for batch in batches:
            rest = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            done = rest.filter(pa.compute.less(rest["block"], rest["block"][-1]))
            yield from blocks(done)
            rest = rest.slice(len(done))
        if rest is not None:
            yield from blocks(rest)

    def blocks(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for block in table["block"].unique().to_pylist():
            part = table.filter(pa.compute.equal(table["block"], block)).combine_chunks()
            x = as_matrix(part["x"].combine_chunks())
            yield pa.RecordBatch.from_pylist([{
                "block": block, "keys": part["key"].to_pylist(), "deviations": deviations(x, n, sums),
                "centred": ((x * float(n) - sums) / n).ravel("F")}], schema)

    schema = pa.schema([("block", pa.int64()), ("keys", pa.list_(pa.binary())), ("deviations", pa.list_(pa.int64())),
                        ("centred", pa.list_(pa.float64()))])
    return materialize(indexed.repartition("block").sortWithinPartitions("index").select("block", "key", "x").mapInArrow(
        build, "block long, keys array<binary>, deviations array<long>, centred array<double>"), "blocks")


def whitening_matrix(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """One column per component that has any variance, greatest first, and each one's share of the variance."""
    values, vectors = np.linalg.eigh(covariance)
    share = values[::-1] / (values.sum() or 1)
    kept = [i for i in range(min(components, len(values))) if share[i] > FLAT]
    return vectors[:, ::-1][:, kept] / np.sqrt(values[::-1][kept]), share[kept]


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of vectors of whole numbers (vec_id, x).

    The covariance is that of the distinct vectors. One row per given row, repeated ones included, and component:
    vec_id, component (from 1, by falling variance), n (distinct vectors), deviation (the exact squared length of
    n * x - sum of x; NULL if a long can't hold it), whitened, explained (share of the variance) and identity_error
    (how far the covariance of the result is from the identity at most). Only vectors of the commonest length count;
    NULL and empty ones don't. Components without variance are left out, so equal vectors alone give no rows.
    """
    spark = vectors.sparkSession
    rows = materialize(vectors.where("size(x) > 0").select("vec_id", "x", F.unhex(F.sha2(
        F.array_join(F.col("x").cast("array<string>"), ","), 256)).alias("key")), "rows")
    length = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    names = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if length is None:
        return spark.createDataFrame([], names)
    rows = rows.where(F.size("x") == length["length"])
    distinct = materialize(rows.select("key", "x").dropDuplicates(["key"]), "distinct-vectors")
    n, width = distinct.count(), length["length"]
    blocks = centred_blocks(distinct, n, sum_over(distinct.select("x"), lambda x: x.sum(0), "long"))

    matrix = BlockMatrix(blocks.select("block", "centred").rdd.map(
        lambda r: ((r[0], 0), DenseMatrix(len(r[1]) // width, width, r[1]))), BLOCK_ROWS, width, n, width).persist(StorageLevel.DISK_ONLY)
    # Without splits one task would add up all blocks; Python's multiply doesn't take them, the method beneath does.
    scatter = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, -(-n // (BLOCK_ROWS * BLOCKS_PER_TASK)))
    turn, explained = whitening_matrix(BlockMatrix(scatter, width, width).toLocalMatrix().toArray() / n, components)
    found = turn.shape[1]
    if not found:
        return spark.createDataFrame([], names)
    turned = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize(
        [((0, 0), DenseMatrix(width, found, turn.ravel("F").tolist()))], 1), width, found)).blocks
    parts = turned.map(lambda b: (b[0][0], b[1].toArray().ravel().tolist())).toDF("block long, parts array<double>")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, apart, values in zip(*batch.columns):
                yield pa.RecordBatch.from_arrays([keys.values, apart.values, pa.FixedSizeListArray.from_arrays(
                    values.values, found).cast(pa.list_(pa.float64()))], ["key", "deviation", "parts"])

    projected = materialize(blocks.select("block", "keys", "deviations").join(parts, "block").select(
        "keys", "deviations", "parts").mapInArrow(split, "key binary, deviation long, parts array<double>"), "projected")
    matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)
    sums = sum_over(projected.select("parts"), lambda w: np.vstack([w.T @ w, w.sum(0)]).ravel(), "double").reshape(-1, found) / n
    error = float(np.abs(sums[:-1] - np.outer(sums[-1], sums[-1]) - np.eye(found)).max())
    shares = F.array(*(F.lit(float(share)) for share in explained))
    return rows.select("vec_id", "key").join(projected, "key").select("vec_id", "deviation", F.posexplode("parts")).select(
        "vec_id", (F.col("pos") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.col("col").alias("whitened"), shares[F.col("pos")].alias("explained"), F.lit(error).alias("identity_error"))


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """vec_id and x, the entries of an embedding in steps of 1/64, shifted so that they are positive.

    Rows go whose embedding is NULL or has a NULL or non-finite entry.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    return embeddings.where(finite).select("vec_id", F.transform(
        "embedding", lambda c: F.floor(c.cast("double") * 64).cast("long") + 1_000_000).alias("x"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every row of the embeddings table; columns as in ``whiten``."""
    return whiten(whole_numbers(read_table(spark, folder, "embeddings")))
