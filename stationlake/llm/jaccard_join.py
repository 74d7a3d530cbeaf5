"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join is exact.  Every document keeps only a prefix of its shingles, rare
ones first, and two documents are compared only if their prefixes meet.  A
document whose plain prefix would meet many others takes a longer prefix and
in return asks for more shared shingles (up to ``MOST_SHARED``), whichever is
estimated to cost less.  If both documents of a linked pair keep
``size - needed overlap + k`` shingles, the first k shingles that they share
lie in both prefixes; with different k, the smaller one holds.

Copies never become pairs within their group.  Documents with equal shingle
sets are one row from the start.  Of the others, each is first compared with
one leader of the shingle lists that it is on; what that links is one group,
and only documents of different groups are compared after that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import only_ids, stored
from stationlake.llm.textbytes import mix, shingles, slices
from stationlake.operators.graph import connected_components

CELL_BITS = 18      # shingle frequencies are kept in 2**18 counters, whatever the corpus
CELL_BLOCK = 1 << 12
MOST_SHARED = 4
SKETCH = ["bits_0", "bits_1", "bits_2", "bits_3"]  # 64 bits each
MOST_OFTEN = (1 << 18) - 1  # shingles seen more often than this are as rare as each other
LAST_BITS = 36      # left out of the rarity of a prefix's last shingle, which moves with every list entry
VERIFY_COST = 8.0   # of comparing two documents, in shared shingles looked at


def shingle_frequencies(docs: DataFrame, text_col: str, width: int) -> np.ndarray:
    """How many shingles of the corpus fall into each of the fixed counters."""
    def count(batches):
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for batch in slices(batches, text_col):
            _, found = shingles(batch.column(text_col), width)
            cells += np.bincount((found >> np.uint64(64 - CELL_BITS)).astype(np.int64), minlength=len(cells))
        parts = cells.reshape(-1, CELL_BLOCK)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(list(parts), pa.list_(pa.int64()))], ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        rows = table.column("counts").to_pylist()
        total = np.sum(np.array(rows, np.int64), axis=0)
        return pa.table({"block": table.column("block").slice(0, 1), "counts": pa.array([total], pa.list_(pa.int64()))})

    kind = "block int, counts array<bigint>"
    sums = docs.select(text_col).mapInArrow(count, kind).groupBy("block").applyInArrow(add, kind)
    cells = np.zeros(1 << CELL_BITS, np.int64).reshape(-1, CELL_BLOCK)
    for row in sums.collect():  # 2**18 numbers at most
        cells[row["block"]] = row["counts"]
    return cells.ravel()


def _features(docs: DataFrame, id_col: str, text_col: str, width: int, percent: int, cells) -> DataFrame:
    """Set size, a 128-bit key of the set, the number of shared shingles asked for, and the prefix with the rarity of its last shingle."""
    def describe(batches):
        cost = np.maximum(cells.value - cells.value.mean(), 1.0)
        for batch in slices(batches, text_col):
            row, found = shingles(batch.column(text_col), width)
            order = np.lexsort((found, row))
            row, found = row[order], found[order]
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
            row, found = row[new], found[new]
            size = np.bincount(row, minlength=batch.num_rows)
            first = np.cumsum(size) - size
            keys = []
            for salt in (1, 2):
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(salt)))))
                keys.append((sums[first + size] - sums[first]).astype(np.int64))
            often = cost[(found >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
            rarity = (np.minimum(often, MOST_OFTEN).astype(np.int64) << 44) + (found >> np.uint64(20)).astype(np.int64)
            order = np.lexsort((found, rarity, row))
            found, often, rarity = found[order], often[order], rarity[order]
            needed = -(-percent * size // 100)
            sums = np.concatenate(([0.0], np.cumsum(often)))
            shared, least = np.ones(len(size), np.int64), np.full(len(size), np.inf)
            for k in range(1, MOST_SHARED + 1):
                ahead = sums[first + np.minimum(size, size - needed + k)] - sums[first]
                price = np.where(k <= np.maximum(needed, 1), ahead * (1 + VERIFY_COST / k), np.inf)
                shared, least = np.where(price < least, k, shared), np.minimum(price, least)
            kept = np.where(size > 0, np.minimum(size, size - needed + shared), 0)
            ends = np.cumsum(kept)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - kept), kept)
            prefix = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(found[at].astype(np.int64)))
            # each bit tells whether the set has an odd number of shingles with that hash
            bits = 64 * len(SKETCH)
            odd = np.bincount(row * bits + (mix(found ^ np.uint64(3)) % np.uint64(bits)).astype(np.int64), minlength=bits * batch.num_rows) & 1
            sketch = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, len(SKETCH)).T
            last = np.append(rarity, 0)[np.maximum(first + kept - 1, 0)] >> LAST_BITS
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(size), *map(pa.array, keys), pa.array(shared.astype(np.int32)), pa.array(last.astype(np.int32)), prefix, *map(pa.array, sketch)],
                ["doc", "size", "key1", "key2", "shared", "last", "prefix", *SKETCH])

    kind = "doc bigint, size bigint, key1 bigint, key2 bigint, shared int, last int, prefix array<bigint>, " + ", ".join(f"{c} bigint" for c in SKETCH)
    return docs.select(F.col(id_col).cast("bigint").alias(id_col), text_col).mapInArrow(describe, kind)


def _similar(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose texts reach the similarity, compared shingle by shingle."""
    def compare(batches):
        for batch in slices(batches, "text_b"):
            row_a, found_a = shingles(batch.column("text_a"), width)
            row_b, found_b = shingles(batch.column("text_b"), width)

            def distinct(row, found):
                order = np.lexsort((found, row))
                row, found = row[order], found[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
                return row[new], found[new]

            (row_a, found_a), (row_b, found_b) = distinct(row_a, found_a), distinct(row_b, found_b)
            row, found = np.concatenate((row_a, row_b)), np.concatenate((found_a, found_b))
            order = np.lexsort((found, row))
            row, found = row[order], found[order]
            both = row[1:][(row[1:] == row[:-1]) & (found[1:] == found[:-1])]
            common = np.bincount(both, minlength=batch.num_rows)
            union = np.bincount(row, minlength=batch.num_rows) - common
            yield batch.select(["a", "b"]).filter(pa.array((union > 0) & (100 * common >= percent * union)))

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = only_ids(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")), "id", ids)
    joined = (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
              .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b"))
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a bigint, b bigint")


def _shared_lists(lists: DataFrame) -> DataFrame:
    """The shingle lists that have more than one document.

    Most shingles are in one prefix only, so these rows are by far the most
    that the join moves; the window moves them once.
    """
    same = Window.partitionBy("shingle")
    return lists.withColumns({"low": F.min("doc").over(same), "high": F.max("doc").over(same)}).where("low < high").drop("low", "high")


def _reaches(lists: DataFrame) -> DataFrame:
    """Lists whose documents are in different groups, with what each document can have in common with another group.

    ``listed`` is the number of the document's lists.  ``reach`` is how many shingles a document can have in common with one of
    another group if the one on this list is among them: all that follow it in
    the document's order, and those before it that are on such a list too.
    ``most`` is the same for all shingles: those of the prefix that are on no
    such list are in no prefix of another group, so they aren't common with a
    document whose prefix goes on to shingles as frequent as the last one here.
    """
    own = Window.partitionBy("doc")
    reach = F.col("size") - F.col("place") + F.row_number().over(own.orderBy("place")) - 1
    lists = lists.withColumns({"reach": reach, "listed": F.count("*").over(own)})
    return lists.withColumn("most", F.col("size") - F.col("kept") + F.col("listed")).drop("kept")


def _mixed(lists: DataFrame, parts: DataFrame, sketches: DataFrame) -> DataFrame:
    """The shingle lists whose documents are in different groups, with each document's group, reach and sketch."""
    lists = lists.join(parts.withColumnsRenamed({"ID": "doc", "COMPONENT": "part"}), "doc")
    mixed = lists.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("shingle")
    # sketches last, so that the wider rows are moved only once more
    return _reaches(lists.join(mixed, "shingle")).drop("listed").join(sketches, "doc")


def _common(a: Column, b: Column, percent: int) -> Column:
    """How many shingles two sets of these sizes share if they are similar."""
    return F.ceil(percent * (a + b) / (100 + percent))


def _may_count(x: str, y: str, percent: int) -> Column:
    """Whether a common list can be among the first shingles that a similar pair shares.

    Sizes must fit, and what can still be common from this list on must do.
    Of the lists of a pair that this keeps none comes after one that it drops.
    """
    def col(side: str, name: str) -> Column:
        return F.col(f"{side}.{name}")

    sizes = col(x, "size"), col(y, "size")
    common = _common(*sizes, percent)
    left = F.least(*[col(s, "size") - col(s, "place") for s in (x, y)])
    most = F.when(col(x, "last") < col(y, "last"), col(x, "most")).when(col(x, "last") > col(y, "last"), col(y, "most")).otherwise(F.greatest(col(x, "most"), col(y, "most")))
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (col(x, "part") != col(y, "part")) & (most >= common) \
        & (F.least(col(x, "reach"), col(y, "reach")) >= common) & (left + F.least(col(x, "shared"), col(y, "shared")) > common)


def _candidates(met: DataFrame, x: str, y: str, percent: int) -> DataFrame:
    """The pairs (a, b) among rows of lists x and y that share enough of them to be compared, with that number."""
    pairs = met.groupBy(F.col(f"{x}.doc").alias("a"), F.col(f"{y}.doc").alias("b")).agg(
        F.count("*").alias("n"), F.min(F.least(f"{x}.shared", f"{y}.shared")).alias("asked"), F.max(f"{x}.size").alias("size_a"), F.max(f"{y}.size").alias("size_b"),
        F.max(f"{x}.place").alias("last_a"), F.max(f"{y}.place").alias("last_b"))
    # shingles before the last common one that aren't common never are
    reached = F.col("n") - 1 + F.least(F.col("size_a") - F.col("last_a"), F.col("size_b") - F.col("last_b"))
    return pairs.where((F.col("n") >= F.col("asked")) & (reached >= _common(F.col("size_a"), F.col("size_b"), percent))).select("a", "b", "n")


def _led(lists: DataFrame, percent: int) -> DataFrame:
    """A pair (a, b) for each document b: with the leader, of another group, of most of its lists.

    A list's leader is the document with the largest share of its shingles on
    any list: an original has them all in its copies, while a changed copy has
    some of its own.
    """
    leader = F.struct((F.col("listed") / F.col("size")).alias("known"), (-F.col("doc")).alias("least"), "doc", "part", "size", "shared", "last", "place", "reach", "most")
    lead = lists.groupBy("shingle").agg(F.max(leader).alias("lead"))
    met = lists.drop("listed").alias("y").join(lead, "shingle").where(_may_count("lead", "y", percent))
    return _candidates(met, "lead", "y", percent).groupBy("b").agg(F.max_by("a", F.struct("n", -F.col("a"))).alias("a")).select("a", "b")


def _meeting(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups that may be similar; a is the smaller set.

    Each bit in which two sketches differ stands for a shingle that only one of
    the sets has, so sets whose sketches differ in too many aren't compared.
    """
    x, y = lists.alias("x"), lists.alias("y")
    smaller = (F.col("x.size") < F.col("y.size")) | ((F.col("x.size") == F.col("y.size")) & (F.col("x.doc") < F.col("y.doc")))
    differ = sum((F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in SKETCH), F.lit(0))
    near = differ <= F.col("x.size") + F.col("y.size") - 2 * _common(F.col("x.size"), F.col("y.size"), percent)
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & smaller & _may_count("x", "y", percent) & near)
    return _candidates(met, "x", "y", percent).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 4, percent: int = 85) -> DataFrame:
    """One row (doc, size, component) per document.

    ``size`` counts the distinct shingles of ``width`` words; documents are
    linked when 100 * shared >= percent * union, and ``component`` is the
    smallest id that links reach.  Words are runs of anything but ASCII white
    space, with A-Z lower-cased; a document of fewer words is one shingle, and
    one without words (or a null text) has size 0 and is linked with nothing.
    Rows that repeat an id are one document to the links; a null id has a
    null component.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    cells = spark.sparkContext.broadcast(shingle_frequencies(docs, text_col, width))
    features = stored(_features(docs, id_col, text_col, width, percent, cells), "shingle_prefixes")

    known = features.where("size > 0 and doc is not null")
    sets = stored(known.groupBy("key1", "key2").agg(F.min("doc").alias("doc"), F.min("size").alias("size"), *[F.min(c).alias(c) for c in SKETCH]), "shingle_sets")
    heads = known.join(sets.select("doc", "key1", "key2"), ["doc", "key1", "key2"], "left_semi")
    lists = heads.select("doc", "size", "shared", "last", F.size("prefix").alias("kept"), F.posexplode("prefix").alias("place", "shingle"))
    prefixes = stored(_shared_lists(lists), "shared_shingles")

    ids = sets.select(F.col("doc").alias("ID"))
    lists = stored(_reaches(prefixes.withColumn("part", F.col("doc"))), "led_shingles")  # each a group of its own
    links = stored(_similar(_led(lists, percent), docs, id_col, text_col, width, percent), "led_links")
    parts = stored(connected_components(ids, links.select(F.col("a").alias("SRC"), F.col("b").alias("DST"))), "led_groups")

    # then all that lies in different groups
    lists = stored(_mixed(prefixes, parts, sets.select("doc", *SKETCH)), "mixed_shingles")
    more_pairs = stored(_meeting(lists, percent), "shingle_pairs")
    more = _similar(more_pairs, docs, id_col, text_col, width, percent)
    links = stored(links.unionByName(more), "shingle_links").select(F.col("a").alias("SRC"), F.col("b").alias("DST"))
    parts = connected_components(ids, links)
    named = sets.join(parts, sets["doc"] == parts["ID"]).select("key1", "key2", F.col("COMPONENT").alias("component"))
    return _labelled(features, named)


def _labelled(features: DataFrame, named: DataFrame) -> DataFrame:
    """Every document with the component of its shingle set, or its own id without one."""
    rows = features.select("doc", "size", "key1", "key2")
    full = rows.where("size > 0").join(named, ["key1", "key2"], "left")
    full = full.select("doc", "size", F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component"))
    return full.unionByName(rows.where("size = 0").select("doc", "size", F.col("doc").alias("component")))


def shingle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Set size and near-duplicate component of every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicate_groups(docs).select(F.col("doc").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The documents that have the smallest id of their near-duplicate group, all columns kept.

    Documents without words stay; so do rows with a null id.
    """
    groups = near_duplicate_groups(docs, id_col, text_col, width, percent)
    gone = groups.where("doc <> component").select(F.col("doc").alias("_gone")).distinct()
    return docs.join(gone, F.col(id_col).cast("bigint") == F.col("_gone"), "left_anti")
