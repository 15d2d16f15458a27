"""Exact top-k search by inner product, with candidates eliminated through a pivot table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from highwater.llm.shared import read_input, stored

PIVOTS = 64
#: Vectors and queries that meet in one task.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 1024


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for i, v in enumerate(column):
        out[i, : len(v)] = v
    return out


def _top_of_block(vectors: pd.DataFrame, queries: pd.DataFrame, width: int, reach: float, k: int) -> pd.DataFrame:
    """The best ``k`` vectors of this block for each query.

    An inner product is a distance once every vector gets one more component
    that brings its norm to ``reach``. For each pivot, the difference between
    its distances to query and vector bounds their distance from below; the
    largest bound over all pivots gives the highest score that a vector can
    have. Vectors are scored in the order of that bound, until the k-th best
    score is above the bound of all that are left.
    """
    vectors = vectors.sort_values("vec_id")
    ids, data, table = vectors["vec_id"].to_numpy(), _matrix(vectors["v"], width), np.stack(vectors["to_pivots"].to_numpy())
    out = []
    for query_id, v, to_pivots in zip(queries["vec_id"], _matrix(queries["v"], width), queries["from_pivots"], strict=True):
        least = np.abs(table - to_pivots).max(axis=1)
        most = (float(v @ v) + reach**2 - np.maximum(least * (1 - 1e-9) - 1e-6 * reach, 0) ** 2) / 2 + 1
        most[ids == query_id] = -np.inf
        order = np.argsort(-most, kind="stable")
        order = order[: len(order) - int((ids == query_id).sum())]
        best_ids, best, at, step = ids[:0], data[:0, 0], 0, 16 * k
        while at < len(order) and (len(best) < k or most[order[at]] >= best[-1]):
            chunk = order[at : at + step]
            best_ids, best = np.append(best_ids, ids[chunk]), np.append(best, data[chunk] @ v)
            first = np.lexsort((best_ids, -best))[:k]
            best_ids, best, at, step = best_ids[first], best[first], at + step, step * 2
        out.append(pd.DataFrame({"query_id": query_id, "vec_id": best_ids, "score": best}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``v`` (integers); rows for which the SQL
    condition ``is_query`` holds are also queries, and rows with the query's own
    id are no candidates for it. Shorter vectors count as padded with zeros; a
    row whose ``v`` is NULL or holds a NULL takes no part. The distances to
    ``PIVOTS`` vectors are stored once with each row. Blocks of vectors then
    meet blocks of queries, and the best of each block are ranked per query.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.
    """
    usable = vectors.where("v is not null and forall(v, x -> x is not null)").select("vec_id", "v")
    usable = stored(usable.withColumn("norm", F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)), "search-vectors")
    span = usable.agg(F.max("norm").alias("norm"), F.max(F.size("v")).alias("width"), F.count("*").alias("n"), F.count_if(F.expr(is_query)).alias("q")).first()
    reach, width = float(span["norm"] or 0) ** 0.5 + 1.0, max(span["width"] or 0, 1)
    pivot_rows = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()
    pivots = _matrix(pivot_rows["v"], width).astype(float) if len(pivot_rows) else np.zeros((1, width))
    lift = np.sqrt(reach**2 - (pivots**2).sum(axis=1))

    def to_pivots(batches):
        for rows in batches:
            data = _matrix(rows["v"], width).astype(float)
            norms = (data**2).sum(axis=1)
            products = data @ pivots.T
            own = np.sqrt(np.maximum(reach**2 - norms, 0))
            # A vector lies on the sphere of radius reach; as a query it does not.
            on_sphere = np.sqrt(np.maximum(2 * reach**2 - 2 * (products + own[:, None] * lift), 0))
            as_query = np.sqrt(np.maximum(norms[:, None] + reach**2 - 2 * products, 0))
            yield pd.DataFrame({"vec_id": rows["vec_id"], "v": rows["v"], "to_pivots": list(on_sphere), "from_pivots": list(as_query)})

    schema = "vec_id long, v array<long>, to_pivots array<double>, from_pivots array<double>"
    table = stored(usable.select("vec_id", F.col("v").cast("array<long>")).mapInPandas(to_pivots, schema), "search-pivot-table")
    v_blocks, q_blocks = -(-max(span["n"], 1) // VECTOR_BLOCK), -(-max(span["q"], 1) // QUERY_BLOCK)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = table.select("vec_id", "v", "to_pivots", block(v_blocks).alias("vb"), every(q_blocks).alias("qb"))
    right = table.where(is_query).select("vec_id", "v", "from_pivots", block(q_blocks).alias("qb"), every(v_blocks).alias("vb"))

    def search(found: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if found.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return _top_of_block(found, queries, width, reach, k)

    best = left.groupBy("vb", "qb").cogroup(right.groupBy("vb", "qb")).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, on components scaled by 256 and rounded down."""
    rows = read_input(spark, tables_dir, "embeddings")
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return nearest_vectors(rows.where(finite).select("vec_id", scaled.alias("v")), "vec_id % 50 = 0")
