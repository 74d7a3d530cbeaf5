"""Exact search for the vectors with the largest inner products.

Vectors of similar length share a bucket.  A first pass over the bucket of the
longest vectors gives every query a score to beat.  Divided by the lengths of
the query and of a bucket's longest vector, that score is the least cosine with
which a vector of the bucket can still count.  A cosine above 1 rules out the
bucket.  A high one prunes by coordinates: a vector at a small angle to the
query can't be far from it in any coordinate, so only a stretch of the
bucket's sorted coordinate lists is left.  A low one prunes by length.  What
is left is multiplied out, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import stored

BLOCK = 32_768          # most candidates of a bucket that are looked at together
QUERY_BLOCK = 8_192
LENGTH_STEP = 1.1       # a bucket's longest vector against its shortest
COORDINATE_COSINE = 0.6  # local cosine from which coordinates prune better than lengths
COORDINATES = 3
SLACK = 1e-9            # rounding in lengths and angles never prunes

FOUND = "query_id bigint, vec_id bigint, score double"


def _within(unit: np.ndarray, order: np.ndarray, query: np.ndarray, cosine: float) -> np.ndarray:
    """Rows whose strongest query coordinates allow at least ``cosine`` with the unit query."""
    angle = np.arccos(min(1.0, cosine))
    left = None
    for c in np.argsort(-np.abs(query))[:COORDINATES]:
        own = np.arccos(np.clip(query[c], -1, 1))
        low = np.cos(min(np.pi, own + angle)) - SLACK
        high = np.cos(max(0.0, own - angle)) + SLACK
        if left is None:
            column = unit[order[:, c], c]
            left = order[np.searchsorted(column, low):np.searchsorted(column, high, side="right"), c]
        else:
            left = left[(unit[left, c] >= low) & (unit[left, c] <= high)]
    return left


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        above, level = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        need = k - len(above)
        if len(level) > need:
            level = level[np.argpartition(ids[level], need - 1)[:need]]
        return np.concatenate((above, level))
    return np.arange(len(scores))


def _search(k: int):
    """Compare the queries and the candidates of one pair of blocks."""
    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if candidates.num_rows and queries.num_rows:
            ids = candidates.column("id").to_numpy()
            vectors = np.array(candidates.column("vector").to_pylist(), float).reshape(len(ids), -1)
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            by_length = np.argsort(-lengths, kind="stable")
            ids, vectors, lengths = ids[by_length], vectors[by_length], lengths[by_length]
            asked = np.array(queries.column("vector").to_pylist(), float).reshape(queries.num_rows, -1)
            sizes = np.sqrt((asked * asked).sum(axis=1))
            beat = queries.column("beat").to_numpy()
            with np.errstate(divide="ignore", invalid="ignore"):
                cosines = np.where(np.isfinite(beat) & (sizes > 0), beat / (sizes * lengths[0]), -1.0) - SLACK
            use_coordinates = lengths[-1] > 0 and np.median(cosines) >= COORDINATE_COSINE
            if use_coordinates:
                unit = vectors / lengths[:, None]
                order = np.argsort(unit, axis=0)
            for q, query in enumerate(queries.column("id").to_numpy()):
                if cosines[q] > 1:
                    continue
                if use_coordinates and cosines[q] > 0:
                    rows = _within(unit, order, asked[q] / sizes[q], cosines[q])
                elif cosines[q] > 0:
                    rows = slice(0, int(np.searchsorted(-lengths, -(beat[q] / sizes[q]) * (1 - SLACK), side="right")))
                else:
                    rows = slice(None)
                near, scores = ids[rows], vectors[rows] @ asked[q]
                other = near != query
                near, scores = near[other], scores[other]
                top = _best(scores, near, k)
                found.append((np.full(len(top), query), near[top], scores[top]))
        columns = [np.concatenate(c) if found else np.zeros(0) for c in (zip(*found, strict=True) if found else ((), (), ()))]
        return pa.table([pa.array(columns[0].astype(np.int64)), pa.array(columns[1].astype(np.int64)), pa.array(columns[2].astype(float))],
                        names=["query_id", "vec_id", "score"])
    return run


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest inner products.

    Both tables have ``id`` and ``vector`` (an array of numbers; whole numbers
    give exact scores up to 2**53).  A query is not compared with vectors of
    its own id, and only with those of as many components.  Ties go to smaller
    ids; a query with fewer partners gets them all.  Rows with a null id or
    vector, or with null, NaN or infinite components, take no part.
    """
    def usable(df: DataFrame) -> DataFrame:
        odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        df = df.select(F.col("id").cast("bigint").alias("id"), F.col("vector").cast("array<double>").alias("vector"))
        return df.where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(~odd)

    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    step = F.floor(F.log(F.sqrt(squares)) / float(np.log(LENGTH_STEP)))
    kind = F.struct(F.size("vector").alias("width"), F.coalesce(F.when(squares > 0, step), F.lit(-(1 << 40))).alias("step"))
    rows = stored(usable(vectors).withColumn("kind", kind), "search_vectors")
    # at most one row per length step and width, whatever the number of vectors
    counts = rows.groupBy("kind").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    rows = rows.join(F.broadcast(counts), "kind").withColumn("block", F.struct("kind", F.pmod(F.xxhash64("id"), "parts").alias("part")))
    rows = stored(rows.select("id", "vector", "block"), "search_blocks")
    asked = usable(queries)
    asked = stored(asked.withColumn("query_block", F.pmod(F.xxhash64("id"), F.lit(-(-asked.count() // QUERY_BLOCK) or 1))), "search_queries")

    blocks = stored(rows.groupBy("block").agg(F.max(F.sqrt(squares)).alias("longest")), "search_lengths")
    first = blocks.groupBy(F.col("block.kind.width").alias("width")).agg(F.max_by("block", F.struct("longest", "block")).alias("block"))

    def search(pairs: DataFrame, asked: DataFrame) -> DataFrame:
        left = rows.join(pairs.select("block", "query_block").distinct(), "block")
        right = pairs.join(asked.withColumn("width", F.size("vector")), ["width", "query_block"])
        keys = ["block", "query_block"]
        return (left.select(*[F.col(c).alias(c) for c in keys], "id", "vector").groupBy(*keys)
                .cogroup(right.select(*keys, "id", "vector", "beat").groupBy(*keys)).applyInArrow(_search(k), FOUND))

    query_blocks = asked.select(F.size("vector").alias("width"), "query_block").distinct()
    start = stored(search(first.join(query_blocks, "width"), asked.withColumn("beat", F.lit(float("-inf")))), "search_first")
    beat = start.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") >= k, F.min("score")).alias("beat"))
    asked = asked.join(beat, "id", "left").withColumn("beat", F.coalesce("beat", F.lit(float("-inf"))))
    # a bucket is left out for a block of queries if its longest vector can't help any of them
    least = asked.groupBy(F.size("vector").alias("width"), "query_block").agg(
        F.min(F.when(squares > 0, F.col("beat") / F.sqrt(squares)).otherwise(float("-inf"))).alias("needed"))
    others = blocks.join(first.select("block"), "block", "left_anti").withColumn("width", F.col("block.kind.width"))
    pairs = others.join(least, "width").where(F.col("longest") * (1 + SLACK) >= F.col("needed"))
    found = start.unionByName(search(pairs.select("width", "block", "query_block"), asked))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five largest products, in steps of 1/256, for every fiftieth embedding against all others."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    sound = F.col("embedding").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    rows = rows.where(sound).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = largest_products(rows, rows.where(F.col("id") % 50 == 0))
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("bigint").alias("score"))
