"""Mix documents from several sources so that each source's words meet its target weight.

Every document of a source gets the same expected number of copies, target
divided by source size.  The whole part is certain.  The rest is a copy that
is made with some probability, and pivotal rounding settles it: two documents
pass words of expectation between them, in a random direction with fair odds,
until one of them is at no copy or a full one.  That leaves every expectation
as it was and the source's total words unchanged.  The last document of a
source gives the words that its open part stands for, so the source meets its
target; where whole documents are asked for, a draw decides on it.

The rounding is a tree.  A source is dealt into small groups, each group
leaves one open document, and those meet in groups again until one is left.
No group holds more than a small part of a source, however large it is.  All
of it is built-in SQL expressions; draws come from hashes of the ids, so a
rerun takes the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import stored

GROUP = 32          # documents that are settled together; also the fan-in of the tree
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, docs, target): what each source gives to the mix.

    ``sizes`` has source and size.  Sources in code point order, null last,
    weigh 1, 2, 3 and so on in turn, and share all words by weight.  A source
    gives at most three times what it has; what it can't give is shared again
    by weight.  So every target is the smaller of its limit and ``level *
    weight`` for one level, found from running sums over the sources.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    totals = totals.withColumn("weight", (place - 1) % 3 + 1).withColumn("most", MOST_COPIES * F.col("source_size"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    totals = totals.withColumn("level", left / F.sum("weight").over(onward))
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    target = F.least(F.col("most").cast("double"), F.coalesce(level, F.lit(0.0)) * F.col("weight"))
    return totals.select("source", "source_size", "docs", target.alias("target"))


def _settle(units: Column) -> Column:
    """Pair the units of a group one after the other; (settled units, the one left open)."""
    def pair(state: Column, b: Column) -> Column:
        a = state["open"]
        up = F.least(a["size"] * (1 - a["part"]), b["size"] * b["part"])
        down = F.least(a["size"] * a["part"], b["size"] * (1 - b["part"]))
        raised = b["draw"] * (up + down) < down
        a_ends = F.when(raised, up >= a["size"] * (1 - a["part"])).otherwise(down >= a["size"] * a["part"])
        moved = F.when(raised, up).otherwise(-down)
        done = F.when(a_ends, settled(a, raised)).otherwise(settled(b, ~raised))
        left = F.when(a_ends, unit(b, b["part"] - moved / b["size"])).otherwise(unit(a, a["part"] + moved / a["size"]))
        return F.struct(F.concat(state["done"], F.array(done)).alias("done"), left.alias("open"))

    def settled(x: Column, copied: Column) -> Column:
        return F.struct(x["id"].alias("id"), x["size"].alias("size"), copied.cast("int").alias("more"))

    def unit(x: Column, part: Column) -> Column:
        part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), part))
        return F.struct(x["order"].alias("order"), x["id"].alias("id"), x["size"].alias("size"), part.alias("part"), x["draw"].alias("draw"))

    none = F.transform(F.slice(units, 1, 0), lambda x: settled(x, F.lit(True)))
    start = F.struct(none.alias("done"), unit(units[0], units[0]["part"]).alias("open"))
    return F.aggregate(F.slice(units, 2, F.greatest(F.size(units) - 1, F.lit(0))), start, pair)


def mix_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id, size, source_size, target, copies, taken) of every row, in no order.

    ``size`` is the row's words (0 for a null text, which is never copied);
    ``copies`` is 0 to 3.  ``taken`` is the words of the copies, but for the last
    document of each source, which gives just what the target still needs.  Rows that repeat an id are settled each by itself.
    An empty table gives no rows.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size")), "mix_sizes")
    targets = stored(source_targets(sizes), "mix_targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    known = targets.withColumn("whole", F.floor(rate).cast("int")).withColumn("part", rate - F.floor(rate))
    rows = sizes.join(known, sizes["source"].eqNullSafe(known["source"])).drop(known["source"])
    open_ = (F.col("part") > 0) & (F.col("size") > 0)
    leaves = F.ceil(F.col("docs") / GROUP)
    units = rows.where(open_).select("source", "id", "size", "part", F.pmod(F.xxhash64("id", "size"), leaves).alias("place"))
    found = rows.where(~open_).select("source", "id", "size", F.lit(0).alias("more"), F.lit(0).cast("bigint").alias("words"))

    most = (targets.agg(F.max("docs")).first()[0] or 0) / GROUP
    step = 0
    while True:
        draw = F.pmod(F.xxhash64(F.lit(2 * step + 1), "id", "size"), F.lit(1 << 52)) / float(1 << 52)
        unit = F.struct(F.xxhash64(F.lit(2 * step), "id", "size").alias("order"), "id", "size", "part", draw.alias("draw"))
        groups = units.groupBy("source", "place").agg(F.array_sort(F.collect_list(unit)).alias("units"))
        groups = stored(groups.select("source", "place", _settle(F.col("units")).alias("settled")), "mix_groups")
        done = groups.select("source", F.explode("settled.done").alias("d")).select("source", "d.id", "d.size", "d.more", (F.col("d.size") * F.col("d.more")).alias("words"))
        found = found.unionByName(done)
        last = groups.select("source", F.floor(F.col("place") / GROUP).alias("place"), "settled.open.*")
        if most <= 1:
            break
        units, most, step = last.select("source", "id", "size", "part", "place"), most / GROUP, step + 1
    found = found.unionByName(last.select("source", "id", "size", (F.col("draw") < F.col("part")).cast("int").alias("more"), F.round(F.col("size") * F.col("part")).cast("bigint").alias("words")))
    out = found.join(known, found["source"].eqNullSafe(known["source"]))
    return out.select("id", "size", "source_size", "target", (F.col("whole") + F.col("more")).alias("copies"), (F.col("size") * F.col("whole") + F.col("words")).alias("taken"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes from every document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mix_copies(docs).select(F.col("id").alias("doc_id"), "size", "source_size", "target", F.col("taken").cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix, each as often as it is copied, all columns kept.

    If several rows share an id, all of them get the most copies that one of them got.
    """
    copies = mix_copies(docs, id_col, text_col, source_col).where("size > 0 and copies > 0")
    copies = copies.groupBy(F.col("id").alias("_id")).agg(F.max("copies").alias("_copies"))
    joined = docs.join(copies, docs[id_col].eqNullSafe(copies["_id"]))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*[docs[c] for c in docs.columns])
