"""Near-duplicate embeddings by counting collisions in one-dimensional projections.

Every vector is projected on many fixed random directions and listed, by the
projected value, under those on which it lies farthest out.  Two vectors
collide in a list if one lies in a window around the other.  Near vectors
share many lists and distant ones few, so a pair is compared only from a count
of collisions that ``calibrate`` sets: it simulates pairs at exactly the least
similarity and takes the window and the largest count that still find the
wanted share of them.  Closer pairs are found more surely.  The number of
directions follows the number of vectors, so lists keep their length, and each
vector is put on more lists where one collision alone would have to do.

Equal vectors are one row from the start, and a tight cluster is one ball: if
two vectors lie within half the permitted angle of a third, they are linked
without being compared.  So copies never become pairs within their group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.llm.storage import stored
from stationlake.operators.graph import connected_components

LISTS = 24          # lists that each vector is on, at least
COLLISIONS = 2      # that a pair must have, at least, before it is compared
CELLS = 4_000_000   # projections held at a time
RECALL = 0.97       # share of pairs at the least similarity that must be compared
SIMULATED = 4000
TOLERANCE = 1e-9    # angles this close to a limit are compared exactly


def directions(width: int, bits: int) -> np.ndarray:
    """Two sets of 2**bits fixed directions; one of each, added, is a list's direction."""
    return np.random.default_rng([width, bits]).standard_normal((2, 1 << bits, width)).astype(np.float32)


def farthest_lists(unit: np.ndarray, sets: np.ndarray, count: int = LISTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` lists on which each unit vector projects highest, and its values there."""
    keep = min(count, sets.shape[1])
    step = max(1, CELLS // max(keep * keep, sets.shape[1]))
    if len(unit) > step:
        lists, values = zip(*(farthest_lists(unit[i:i + step], sets, count) for i in range(0, len(unit), step)), strict=True)
        return np.concatenate(lists), np.concatenate(values)
    rows = np.arange(len(unit))[:, None]
    sides = []
    for side in sets:
        values = unit.astype(np.float32) @ side.T
        top = np.argpartition(-values, keep - 1, axis=1)[:, :keep]
        sides.append((top, values[rows, top]))
    (a, at_a), (b, at_b) = sides
    sums = (at_a[:, :, None] + at_b[:, None, :]).reshape(len(unit), -1)
    names = (a[:, :, None].astype(np.int64) * sets.shape[1] + b[:, None, :]).reshape(len(unit), -1)
    best = np.argpartition(-sums, keep - 1, axis=1)[:, :keep]
    return names[rows, best], sums[rows, best].astype(float)


def calibrate(width: int, bits: int, cosine: float) -> tuple[int, float, int]:
    """Collisions to ask for, half the window, and lists for each vector, from simulated pairs at ``cosine``."""
    draw = np.random.default_rng(width)
    x, y = draw.standard_normal((2, SIMULATED, width))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.maximum(np.linalg.norm(y, axis=1, keepdims=True), 1e-30)
    y = cosine * x + np.sqrt(1 - cosine * cosine) * y
    sets = directions(width, bits)
    lists = LISTS
    while True:
        (lists_x, at_x), (lists_y, at_y) = farthest_lists(x, sets, lists), farthest_lists(y, sets, lists)
        same = lists_x[:, :, None] == lists_y[:, None, :]
        pair, i, j = np.nonzero(same)
        apart = np.abs(at_x[pair, i] - at_y[pair, j])
        window = float(np.quantile(apart, 0.99)) if len(apart) else 0.0
        counts = np.sort(np.bincount(pair[apart <= window], minlength=SIMULATED))
        count = int(counts[int((1 - RECALL) * SIMULATED)])
        if count >= COLLISIONS or lists >= sets.shape[1]:
            return max(1, count), window, lists
        lists += LISTS // 3


def _to_unit(batches):
    """Scale each vector to length 1; the largest component first, so that squares neither overflow nor vanish."""
    for batch in batches:
        units = []
        for vector in batch.column("unit"):
            x = vector.values.to_numpy()
            x = x / np.abs(x).max()
            units.append(x / np.sqrt(x @ x))
        yield batch.set_column(batch.schema.get_field_index("unit"), "unit", pa.array(units, pa.list_(pa.float64())))


def _project(bits: int, counts: dict[int, int]):
    def run(batches):
        for batch in batches:
            vectors = batch.column("unit").to_pylist()
            sizes = np.array([len(v) for v in vectors])
            for width in np.unique(sizes):
                rows = np.flatnonzero(sizes == width)
                lists, values = farthest_lists(np.array([vectors[i] for i in rows]), directions(int(width), bits), counts[int(width)])
                ids = np.repeat(batch.column("vec").to_numpy()[rows], lists.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.full(len(ids), width)), pa.array(lists.ravel()), pa.array(values.ravel())],
                                                 ["vec", "width", "list", "value"])
    return run


def _cosine(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def near_vector_groups(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """(id, links, component) of every vector.

    Vectors are linked if their cosine is at least ``cosine``, in double
    precision; ``links`` counts the other rows linked directly and
    ``component`` is the smallest id that links reach.  Only vectors with as
    many components are compared.  Vectors that are null, empty or zero, or
    hold null, NaN or infinite components, are linked with nothing.  Rows with
    a null id have no links and a null component.  An empty table gives no
    rows.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = F.col("id").isNotNull() & F.col("vector").isNotNull() & ~odd & F.exists("vector", lambda x: x != 0)
    key = F.when(F.coalesce(sound, F.lit(False)), F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))
    rows = stored(rows.select("id", key.alias("key"), F.when(key.isNotNull(), F.col("vector")).alias("vector")), "near_rows")
    sets = rows.where("key is not null").groupBy("key").agg(F.min("id").alias("vec"), F.count("*").alias("copies"), F.min_by("vector", "id").alias("unit"))
    sets = stored(sets.mapInArrow(_to_unit, sets.schema), "near_sets")

    bits = max(5, int(np.ceil(np.log2(max(1, sets.count())) / 2)))
    widths = [r[0] for r in sets.select(F.size("unit")).distinct().collect()]  # lengths of vectors, not vectors
    limits = {w: calibrate(w, bits, cosine) for w in widths}
    lists = stored(sets.select("vec", "unit").mapInArrow(_project(bits, {w: v[2] for w, v in limits.items()}), "vec bigint, width bigint, list bigint, value double"), "near_lists")

    # balls: each vector joins the smallest vector of most of its lists if that is near enough
    half = float(np.cos(np.arccos(cosine) / 2))
    heads = lists.groupBy("width", "list").agg(F.min("vec").alias("head"), F.max("vec").alias("last")).where("head < last").drop("last")
    led = lists.join(heads, ["width", "list"]).where("head < vec").groupBy("vec", "head").agg(F.count("*").alias("n"))
    led = led.groupBy("vec").agg(F.max(F.struct("n", (-F.col("head")).alias("m"))).alias("top")).select("vec", (-F.col("top.m")).alias("head"))
    unit_of = sets.select(F.col("vec").alias("head"), F.col("unit").alias("head_unit"))
    led = led.join(sets.select("vec", "unit"), "vec").join(unit_of, "head").withColumn("near", _cosine("unit", "head_unit"))
    led = stored(led.where(F.col("near") >= half + TOLERANCE).select("vec", "head", "near"), "near_led")
    free = led.join(led.select(F.col("vec").alias("head")), "head", "left_anti")
    balls = sets.join(free, "vec", "left").select("vec", "copies", "unit", F.coalesce("head", "vec").alias("ball"),
                                                  F.acos(F.least(F.coalesce("near", F.lit(1.0)), F.lit(1.0))).alias("off"))
    balls = stored(balls, "near_balls")

    # collisions between balls
    spans = lists.join(balls.select("vec", "ball"), "vec").groupBy("width", "list", "ball").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    spans = stored(spans, "near_spans")
    window = F.coalesce(*[F.when(F.col("x.width") == w, F.lit(v[1])) for w, v in limits.items()], F.lit(0.0))
    asked = F.coalesce(*[F.when(F.col("width") == w, F.lit(v[0])) for w, v in limits.items()], F.lit(1))
    x, y = spans.alias("x"), spans.alias("y")
    touch = (F.col("x.ball") < F.col("y.ball")) & (F.col("x.low") - window <= F.col("y.high")) & (F.col("y.low") - window <= F.col("x.high"))
    pairs = x.join(y, (F.col("x.width") == F.col("y.width")) & (F.col("x.list") == F.col("y.list")) & touch)
    pairs = pairs.groupBy("x.width", F.col("x.ball").alias("p"), F.col("y.ball").alias("q")).agg(F.count("*").alias("n")).where(F.col("n") >= asked)

    # the angle between two centres settles most pairs of balls; the others are compared vector by vector
    centres = balls.groupBy("ball").agg(F.max("off").alias("radius"), F.sum("copies").alias("copies"), F.max(F.when(F.col("vec") == F.col("ball"), F.col("unit"))).alias("centre"))
    p, q = (centres.select(*[F.col(c).alias(f"{c}_{n}") for c in centres.columns]).withColumnRenamed(f"ball_{n}", n) for n in ("p", "q"))
    angle = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), _cosine("centre_p", "centre_q"))))
    reach, most = F.col("radius_p") + F.col("radius_q"), float(np.arccos(cosine))
    pairs = pairs.select("p", "q").join(p, "p").join(q, "q").withColumn("angle", angle).where(F.col("angle") - reach <= most + TOLERANCE)
    # a pair of single vectors has no radius, so its own cosine decides
    alone = reach == 0
    all_near = F.when(alone, _cosine("centre_p", "centre_q") >= cosine).otherwise(F.col("angle") + reach <= most - TOLERANCE)
    pairs = stored(pairs.select("p", "q", "copies_p", "copies_q", alone.alias("alone"), all_near.alias("all_near")), "near_pairs")

    whole = pairs.where("all_near")
    member = balls.select("vec", "ball", "copies", "unit")
    a, b = (member.select(*[F.col(c).alias(f"{c}_{n}") for c in member.columns]) for n in ("p", "q"))
    near = pairs.where("not alone and not all_near").select("p", "q").join(a, F.col("p") == F.col("ball_p")).join(b, F.col("q") == F.col("ball_q"))
    near = stored(near.where(_cosine("unit_p", "unit_q") >= cosine).select("vec_p", "vec_q", "copies_p", "copies_q"), "near_links")

    by_ball = whole.select(F.col("p").alias("ball"), F.col("copies_q").alias("n")).unionByName(whole.select(F.col("q").alias("ball"), F.col("copies_p").alias("n")))
    by_ball = by_ball.unionByName(centres.select("ball", F.col("copies").alias("n"))).groupBy("ball").agg(F.sum("n").alias("ball_links"))
    by_vec = near.select(F.col("vec_p").alias("vec"), F.col("copies_q").alias("n")).unionByName(near.select(F.col("vec_q").alias("vec"), F.col("copies_p").alias("n")))
    by_vec = by_vec.groupBy("vec").agg(F.sum("n").alias("vec_links"))
    edges = (whole.select(F.col("p").alias("SRC"), F.col("q").alias("DST"))
             .unionByName(near.select(F.col("vec_p").alias("SRC"), F.col("vec_q").alias("DST")))
             .unionByName(balls.where("vec <> ball").select(F.col("vec").alias("SRC"), F.col("ball").alias("DST"))))
    parts = connected_components(sets.select(F.col("vec").alias("ID")), edges)
    named = balls.select("vec", "ball").join(by_ball, "ball").join(by_vec, "vec", "left").join(parts, F.col("vec") == F.col("ID"))
    named = named.select("vec", (F.col("ball_links") - 1 + F.coalesce("vec_links", F.lit(0))).alias("links"), F.col("COMPONENT").alias("component"))
    named = named.join(sets.select("vec", "key"), "vec").drop("vec")
    found = rows.where("key is not null").select("id", "key").join(named, "key").select("id", "links", "component")
    return found.unionByName(rows.where("key is null").select("id", F.lit(0).cast("bigint").alias("links"), F.col("id").alias("component")))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, component and whether it is kept, for every embedding."""
    found = near_vector_groups(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    return found.select(F.col("id").alias("vec_id"), F.col("links").alias("n_links"), F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))
