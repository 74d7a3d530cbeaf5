"""The trie of conversations that begin with the same turns, with totals for every subtree.

Such a tree shows how much of a corpus is shared openings, and what training
on each opening once would save.

A node is a sequence of first turns, known by two hashes of it.  Subtree totals
come from parallel tree contraction.  Each round rakes the leaves into their
parents, then compresses chains of nodes with a single child by taking out
every other one.  So the number of rounds follows the logarithm of the deepest
conversation.  A node taken out keeps what its total exceeds that of its child
by; following these links at the end gives every total.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.storage import stored

STRETCH = 1024       # turns numbered by one task, so that one long conversation takes many
MEMBER_STEP = 4096   # conversation ids joined to one text

SUMS = ["n_leaves", "saved_chars"]


def turn_places(turns: DataFrame) -> DataFrame:
    """Add ``place``, from 1, to turns (conv, turn, first, second, ...): by turn, null first, then by first and second."""
    turns = turns.withColumn("stretch", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62))))
    sizes = turns.groupBy("conv", "stretch").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("conv", "stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("conv", "stretch").orderBy(F.asc_nulls_first("turn"), "first", "second"))
    return turns.withColumn("inside", inside).join(before, ["conv", "stretch"]).withColumn("place", F.col("inside") + F.col("before")).drop("inside", "before", "stretch")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with the hashes (a, b) of the turns up to it, and (up_a, up_b) of those before it."""
    placed = turn_places(turns).withColumns({"x": F.xxhash64("place", "first", "second"), "y": F.xxhash64("second", "place", "first"), "stretch": F.floor(F.col("place") / STRETCH)})
    whole = placed.groupBy("conv", "stretch").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    earlier = Window.partitionBy("conv").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = whole.select("conv", "stretch", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"before_{c}") for c in "xy"])
    so_far = Window.partitionBy("conv", "stretch").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    run = placed.withColumns({"run_x": F.bit_xor("x").over(so_far), "run_y": F.bit_xor("y").over(so_far)}).join(before, ["conv", "stretch"])
    a, b = F.col("run_x").bitwiseXOR(F.col("before_x")), F.col("run_y").bitwiseXOR(F.col("before_y"))
    return run.select("conv", F.col("place").alias("depth"), a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("x")).alias("up_a"), b.bitwiseXOR(F.col("y")).alias("up_b"), "chars")


def _low_bit(depth: str) -> Column:
    """The largest power of two that divides a depth: along a chain, every other node has a smaller one than both neighbours."""
    return F.when(F.col(depth) == 0, F.lit((1 << 63) - 1)).otherwise(F.col(depth).bitwiseAND(-F.col(depth)))


def subtree_totals(tree: DataFrame, sums: list[str]) -> DataFrame:
    """(id, *sums): the sums of every node's subtree, itself included.

    ``tree`` has id, parent (null at the root), depth, up_depth (the parent's),
    n (children) and each node's own share of the sums.
    """
    tree = stored(tree.select("id", "parent", "depth", "up_depth", "n", *sums, *[F.lit(0).cast("bigint").alias(f"up_{s}") for s in sums]), "trie_nodes")
    ended, links = [], []
    while not tree.isEmpty():
        leaf = F.col("n") == 0
        ended.append(tree.where(leaf).select("id", *sums))
        below = tree.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(
            F.count_if(~leaf).alias("n"), F.max(F.when(~leaf, F.col("id"))).alias("child"), F.max(F.when(~leaf, F.col("depth"))).alias("child_depth"),
            *[F.sum(F.when(leaf, F.col(s) + F.col(f"up_{s}")).otherwise(0)).alias(f"raked_{s}") for s in sums])
        raked = tree.where(~leaf).drop("n").join(below, "id").withColumns({s: F.col(s) + F.col(f"raked_{s}") for s in sums})
        out = (F.col("n") == 1) & F.col("parent").isNotNull() & (_low_bit("depth") < _low_bit("up_depth")) & (_low_bit("depth") < _low_bit("child_depth"))
        raked = stored(raked.withColumn("out", out).select(*tree.columns, "child", "out"), "trie_raked")
        taken = raked.where("out").select(F.col("child").alias("id"), F.col("id").alias("gone"), F.col("parent").alias("new_parent"), F.col("up_depth").alias("new_depth"),
                                          *[F.col(s).alias(f"gone_{s}") for s in sums], *[F.col(f"up_{s}").alias(f"gone_up_{s}") for s in sums])
        joined = stored(raked.where("not out").drop("child", "out").join(taken, "id", "left"), "trie_compressed")
        links.append(joined.where("gone is not null").select(F.col("gone").alias("id"), F.col("id").alias("next"), *[(F.col(f"gone_{s}") + F.col(f"up_{s}")).alias(s) for s in sums]))
        moved = F.col("gone").isNotNull()
        tree = joined.select("id", F.when(moved, F.col("new_parent")).otherwise(F.col("parent")).alias("parent"), "depth",
                             F.when(moved, F.col("new_depth")).otherwise(F.col("up_depth")).alias("up_depth"), "n", *sums,
                             *[(F.col(f"up_{s}") + F.coalesce(F.col(f"gone_{s}") + F.col(f"gone_up_{s}"), F.lit(0))).alias(f"up_{s}") for s in sums])
    if not ended:
        return tree.select("id", *sums)
    totals, link = ended[0], links[0]
    for more, further in zip(ended[1:], links[1:], strict=True):
        totals, link = totals.unionByName(more), link.unionByName(further)
    totals, link = stored(totals, "trie_leaves"), stored(link, "trie_links")
    # a link leads to a node that went in a later round, so there are fewer steps than rounds, and each pass halves them
    for _ in range(max(0, len(links) - 1).bit_length()):
        onward = link.select(F.col("id").alias("next"), F.col("next").alias("then"), *[F.col(s).alias(f"then_{s}") for s in sums])
        link = stored(link.join(onward, "next", "left").select("id", F.coalesce("then", "next").alias("next"), *[(F.col(s) + F.coalesce(f"then_{s}", F.lit(0))).alias(s) for s in sums]), "trie_links")
    end = totals.select(F.col("id").alias("next"), *[F.col(s).alias(f"end_{s}") for s in sums])
    return totals.unionByName(link.join(end, "next").select("id", *[(F.col(s) + F.col(f"end_{s}")).alias(s) for s in sums]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    A node is named by ``conv_id``, the smallest conversation that begins with
    its turns, and ``depth``, their number.  Nodes: conv_id, depth,
    parent_conv_id (null at the root), n_convs (conversations beginning so),
    n_children, n_leaves (childless nodes in the subtree) and saved_chars (text
    that the subtree holds beyond one copy of each node's last turn).  Ends:
    conv_id, depth and ``member``, the conversation.

    Turns are ordered by number, null first; those of equal number in a fixed
    order.  A null role or text counts as empty.  Turns without a conversation
    id take no part.  ``conversations`` names further ones, which have no turns.
    Without any conversation both tables are empty.
    """
    role, text = F.coalesce(F.col(role_col).cast("string"), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    turns = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("bigint").alias("conv"), F.col(turn_col).cast("bigint").alias("turn"), F.xxhash64(role, text).alias("first"),
        F.xxhash64(text, F.lit(1), role).alias("second"), F.length(text).cast("bigint").alias("chars"))
    prefixes = stored(_prefixes(turns), "turn_prefixes")
    last = prefixes.groupBy("conv").agg(F.max_by("a", "depth").alias("a"), F.max_by("b", "depth").alias("b"))
    if conversations is not None:
        named = conversations.select(F.col(conv_col).cast("bigint").alias("conv"), F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b")).where("conv is not null").distinct()
        last = last.unionByName(named.join(last.select("conv"), "conv", "left_anti"))
    last = stored(last, "last_turns")

    nodes = prefixes.groupBy("a", "b").agg(F.min("conv").alias("conv_id"), F.max("depth").alias("depth"), F.count("*").alias("n_convs"), F.max("up_a").alias("up_a"), F.max("up_b").alias("up_b"),
                                           F.max("chars").alias("chars"))
    zero, none = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
    root = last.agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        zero.alias("a"), zero.alias("b"), "conv_id", zero.alias("depth"), "n_convs", none.alias("up_a"), none.alias("up_b"), zero.alias("chars"))
    nodes = stored(nodes.withColumn("depth", F.col("depth").cast("bigint")).unionByName(root).withColumn("id", F.monotonically_increasing_id()), "trie_prefixes")
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("depth").alias("up_depth"))
    nodes = stored(nodes.join(parents, ["up_a", "up_b"], "left"), "trie_parents")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("id")).agg(F.count("*").alias("n"))
    nodes = stored(nodes.join(children, "id", "left").withColumn("n", F.coalesce("n", F.lit(0))), "trie_children")

    own = nodes.withColumns({"n_leaves": (F.col("n") == 0).cast("bigint"), "saved_chars": (F.col("n_convs") - 1) * F.col("chars")})
    totals = subtree_totals(own, SUMS)
    ends = last.join(nodes.select("a", "b", "conv_id", "depth"), ["a", "b"]).select("conv_id", "depth", F.col("conv").alias("member"))
    return nodes.join(totals, "id").select("conv_id", "depth", "parent_conv_id", "n_convs", F.col("n").alias("n_children"), *SUMS), ends


def member_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, sha256): a digest of the ascending ids of the conversations that end at a node.

    The ids are first joined to texts of a few thousand, then hashed one after
    the other, so a node where most conversations end needs no more memory.
    """
    def digest(batches):
        node, running = None, None
        for batch in batches:
            rows = []
            for conv, depth, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids")), strict=True):
                if node == (conv, depth):
                    running.update(b",")
                else:
                    if node:
                        rows.append((*node, running.hexdigest()))
                    node, running = (conv, depth), sha256()
                running.update(text.encode())
            yield table(rows)
        if node:
            yield table([(*node, running.hexdigest())])

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["conv_id", "depth", "sha256"])

    step = F.floor(F.col("member") / MEMBER_STEP)
    joined = ends.groupBy("conv_id", "depth", step.alias("step")).agg(F.array_join(F.transform(F.array_sort(F.collect_list("member")), lambda m: m.cast("string")), ",").alias("ids"))
    return joined.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "step").mapInArrow(digest, "conv_id bigint, depth bigint, sha256 string")
