"""Mixing of sources to target weights by repeating or leaving out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.textblocks import WORD_PATTERN, whole_row
from stockflow.session import materialize

#: So many hash functions are tried for each source.
DRAWS = 32


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target size of each source.

    Sources in code-point order, null last, get ``weights`` in turn and divide
    ``share`` times the total size by them.  A target stops at ``most`` times its
    source's size; what is left over is divided among the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Positions in the global order: sorted ranges, counted one by one.
    ranges = materialize(totals.repartitionByRange(F.col("source").isNull(), F.col("source"))
                         .sortWithinPartitions(F.col("source").isNull(), F.col("source"))
                         .withColumn("_range", F.spark_partition_id())
                         .withColumn("_place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))))
    starts = (ranges.groupBy("_range").agg(F.count("*").alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(
                  Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n"))
    turn = F.pmod(F.col("_start") + F.col("_place"), F.lit(len(weights))).cast("int")
    weighted = materialize(ranges.join(starts, "_range")
                           .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
                           .withColumn("_most", F.col("source_size") * F.lit(float(most)))
                           .drop("_range", "_place", "_start"))
    # Raise the common level until no further source reaches its maximum.
    level, last = 0.0, None
    total = (weighted.agg(F.sum("source_size")).first()[0] or 0) * share
    while level != last:
        full = F.col("_most") <= F.col("weight") * F.lit(level)
        row = weighted.agg(F.sum(F.when(full, F.col("_most"))).alias("held"),
                           F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        last = level
        if row["open"]:
            level = max(level, (total - (row["held"] or 0)) / row["open"])
    return weighted.select("source", "source_size",
                           F.least(F.col("_most"), F.col("weight") * F.lit(level)).alias("target"))


def mix_sources(docs: DataFrame, source_column: str = "source", text_column: str = "text",
                id_column: str = "doc_id", seed: int = 17,
                keep: list[str] | None = None) -> DataFrame:
    """Add to every row how often the mix takes it.

    Returns ``row`` (the columns ``keep`` of the input, all by default), ``size`` in words, ``source_size``, ``target``
    and ``copies``.  The repetition rate is target / source size.  A document is taken floor(rate)
    times, and once more if a hash of its id and text falls below the fraction.  Each source uses
    the one of ``DRAWS`` hash functions that brings it closest to its target.  Null texts have
    size 0, null is a source of its own, and equal rows are drawn alike.  Reruns agree.
    """
    text = F.col(text_column)
    rows = docs.select(whole_row(docs, keep), F.col(source_column).alias("source"),
                       F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint").alias("size"),
                       F.xxhash64(F.lit(seed), F.col(id_column), text).alias("_hash"))
    sizes = materialize(rows.select("source", "size", "_hash"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = materialize(source_targets(sizes).select(F.col("source").alias("_source"), "source_size", "target",
                                                       rate.alias("_rate")))
    fraction = F.col("_rate") - F.floor("_rate")

    def drawn(draw: Column) -> Column:
        return F.pmod(F.xxhash64(draw, "_hash"), F.lit(1 << 40)) / float(1 << 40) < fraction

    same_source = F.col("source").eqNullSafe(F.col("_source"))
    missing = F.first(fraction * F.col("source_size"))
    tried = (sizes.join(targets, same_source).groupBy("_source")
             .agg(F.array(*[F.struct(F.abs(F.coalesce(F.sum(F.when(drawn(F.lit(k)), F.col("size"))), F.lit(0)) - missing)
                                     .alias("off"), F.lit(k).alias("draw")) for k in range(DRAWS)]).alias("_tried")))
    best = materialize(tried.select(F.col("_source").alias("_of"), F.array_min("_tried")["draw"].alias("_draw"))
                       .join(targets, F.col("_of").eqNullSafe(F.col("_source"))))
    return (rows.join(best, same_source)
            .select("row", "size", "source_size", "target",
                    (F.floor("_rate") + drawn(F.col("_draw")).cast("int")).cast("int").alias("copies")))
