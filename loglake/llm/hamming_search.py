"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A code is cut into ``SEGMENTS`` segments, and each segment has its own index.
If two codes differ in at most ``SEGMENTS * (r + 1) - 1`` bits, one of their
segments differs in at most ``r`` bits.  The search looks up all segment values
within radius 0, then 1, 2, ..., compares the whole codes found, and ends for a
query as soon as its k-th distance is within what the radius covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglake.llm.scratch import stored

SEGMENTS = 4
SEGMENT_BITS = 16


def sign_code(vector: str) -> Column:
    """A 64-bit code of a vector: bit ``i`` is set where element ``i`` is positive.

    Null for null vectors and those of another length than 64.
    """
    bits = F.transform(F.col(vector), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))
    return F.when(F.size(vector) == SEGMENTS * SEGMENT_BITS, code)


def _segment(code: str, i: int) -> Column:
    return F.shiftrightunsigned(code, i * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1)).cast("int")


def _flips(radius: int) -> Column:
    """All segment values with ``radius`` bits set, as one constant array."""
    values = [str(x) for x in range(1 << SEGMENT_BITS) if x.bit_count() == radius]
    return F.split(F.lit(" ".join(values)), " ").cast("array<int>")


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest rows of every query, exactly.

    Both tables have ``id`` and ``code`` (long).  A row isn't its own
    neighbour; at equal distance smaller ids come first.  Rows with a null id
    or code are left out and repeated ones count once.  A query gets fewer
    than ``k`` neighbours only if there are fewer rows.  Returns ``query_id``,
    ``rank``, ``id`` and ``distance``.
    """
    rows = rows.select("id", "code").dropna().dropDuplicates(["id"])
    # Of equal codes only the k + 1 smallest ids can be among anyone's k nearest.
    first = Window.partitionBy("code").orderBy("id")
    few = stored(rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).drop("n"), "codes")
    codes = few.select("code").distinct()
    segments = F.explode(F.array(*[F.struct(F.lit(i).alias("segment"), _segment("code", i).alias("value")) for i in range(SEGMENTS)]))
    index = stored(codes.select("code", segments.alias("at")).select("code", "at.*"), "code-index")
    queries = queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).dropna().dropDuplicates(["query_id"])
    # A query that is a row has one neighbour less.
    own = few.select(F.col("id").alias("query_id"), F.lit(1).alias("own"))
    reachable = F.least(F.lit(k), F.lit(few.count()) - F.coalesce("own", F.lit(0))).alias("reachable")
    open_queries = stored(queries.join(own, "query_id", "left").select("query_id", "query", reachable).where("reachable > 0"), "queries")
    best, done = None, []
    by_query = Window.partitionBy("query_id").orderBy("distance", "id")
    for radius in range(SEGMENT_BITS + 1):
        flips = _flips(radius)
        probes = open_queries.select(
            "query_id",
            "query",
            F.explode(F.array(*[F.struct(F.lit(i).alias("segment"), _segment("query", i).alias("own")) for i in range(SEGMENTS)])).alias("at"),
        ).select("query_id", "query", "at.segment", F.explode(F.transform(flips, lambda x: x.bitwiseXOR(F.col("at.own")))).alias("value"))
        found = (
            # Probes multiply with the radius, far beyond the size that Spark estimates for a broadcast.
            probes.hint("merge").join(index, ["segment", "value"])
            .select("query_id", "code", F.bit_count(F.col("query").bitwiseXOR(F.col("code"))).alias("distance"))
            .distinct()
            .join(few, "code")
            .where("id != query_id")
            .select("query_id", "id", "distance")
        )
        if best is not None:
            found = found.unionByName(best.join(open_queries, "query_id", "left_semi")).distinct()
        best = stored(found.withColumn("rank", F.row_number().over(by_query)).where(F.col("rank") <= k).drop("rank"), "nearest")
        covered = SEGMENTS * (radius + 1) - 1
        ends = best.groupBy("query_id").agg(F.count("*").alias("n"), F.max("distance").alias("last"))
        ends = ends.join(open_queries.select("query_id", "reachable"), "query_id")
        closed = ends.where((F.col("n") >= F.col("reachable")) & (F.col("last") <= covered)).select("query_id")
        done.append(best.join(closed, "query_id", "left_semi"))
        open_queries = stored(open_queries.join(closed, "query_id", "left_anti"), "queries")
        if open_queries.isEmpty():
            break
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select("query_id", F.row_number().over(by_query).alias("rank"), "id", "distance")
