"""Whitening of vectors: their leading principal components, scaled to unit variance.

Spark adds up the covariance over all vectors.  It has a row and a column per dimension,
so its components are found on the driver, and every task gets them for the projection.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.eigen import leading_components

#: Entries become whole numbers of this part, counted from the offset, so that sums are exact.
PARTS, OFFSET = 64, 1_000_000
#: Entries from here on are treated like infinite ones.
TOO_LARGE = 1e9
#: Directions with less than this part of the variance have none but rounding errors.
NO_VARIANCE = 1e-11


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def covariance(vectors: DataFrame, mean: np.ndarray, count: int) -> np.ndarray:
    """Covariance of the column ``vector`` around ``mean``, with the divisor ``count``."""
    width = len(mean)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            centred = _matrix(batch.column("vector"), width) - mean
            total += centred.T @ centred
        yield pa.record_batch([pa.array(np.arange(width)), pa.array(list(total), pa.list_(pa.float64()))], ["row", "sums"])

    rows = (vectors.select("vector").mapInArrow(products, "row bigint, sums array<double>").groupBy("row")
            .agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(width)]).alias("sums")).collect())  # one per dimension
    out = np.zeros((width, width))
    for row in rows:
        out[row["row"]] = row["sums"]
    return (out + out.T) / (2 * count)


def whiten(vectors: DataFrame, components: int = 32, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Project every vector on the leading components, centred and scaled to unit variance.

    Returns ``vec_id``, ``n`` (vectors used), ``deviation`` (sum over dimensions of
    (n * x - sum) squared, where x is the entry as a whole number; null if it exceeds a long),
    ``whitened`` and ``explained`` (arrays by component, falling variance) and
    ``identity_error`` (largest difference between the covariance of all whitened vectors
    and the identity).  Null vectors and those with null, non-finite or huge entries are left
    out, as are vectors of another length than most.  Null ids and repeated rows count.
    Directions without variance give no component.  An empty table gives no rows.
    """
    entries = F.col(vector_column).cast("array<double>")
    sound = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < TOO_LARGE))
    whole = F.transform(entries, lambda c: F.floor(PARTS * c) + OFFSET)
    numbers = vectors.where(F.col(vector_column).isNotNull() & sound).select(
        F.col(id_column).cast("bigint").alias("vec_id"), whole.alias("vector"))
    common = numbers.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width, n = common or (0, 0)
    numbers = numbers.where(F.size("vector") == width)
    sums = np.array(numbers.agg(*[F.sum(F.col("vector")[k]) for k in range(width)]).first() if width else [], np.int64)
    mean = sums / max(n, 1)
    spread = covariance(numbers, mean, n) if width else np.zeros((0, 0))
    values, axes = leading_components(spread, components)
    values = values[values > NO_VARIANCE * np.trace(spread)]
    scaled = axes[:, :len(values)] / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"), width) if width else np.zeros((len(batch), 0), np.int64)
            far = n * x - sums
            fits = (far.astype(float) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            yield pa.record_batch([batch.column("vec_id"), pa.array((far * far).sum(axis=1), pa.int64(), mask=~fits),
                                   pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))], ["vec_id", "deviation", "vector"])

    projected = numbers.mapInArrow(project, "vec_id bigint, deviation bigint, vector array<double>")
    error = np.abs(covariance(projected, np.zeros(len(values)), n) - np.eye(len(values))).max() if len(values) else 0.0
    explained = F.array(*[F.lit(float(v / np.trace(spread))) for v in values]).cast("array<double>")
    return projected.select("vec_id", F.lit(n).cast("bigint").alias("n"), "deviation", F.col("vector").alias("whitened"),
                            explained.alias("explained"), F.lit(float(error)).alias("identity_error"))
