"""A Merkle manifest of a table: one digest per row, folded into one per group of rows and one for the whole table.

A group's leaves lie in the order of their ids, but nothing is sorted to find their places. Each group keeps its ids
as a bitmap of 64-bit words, without the empty ones, that tasks build from their own rows and Spark merges. A directory
of popcounts says how many ids lie before each word, so a leaf's place is a rank query. Places are the keys of the slot
arrays that reduce one level of the tree to the next."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.operators.ranking import cumulative_sum, ordinal_positions
from tabular_insights.sources.scratch import reliable_checkpoint, stored

FAN_OUT = 16
#: Words of a bitmap that share an entry in the directory, as a power of two.
DIRECTORY = 10
#: The word of rows without an id, before all others.
NO_ID = -(1 << 60)


def row_digest(*values: Column) -> Column:
    """Hex SHA-256 of the values in order, each as its length in bytes, a colon and its text; null is ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def leaf_places(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``key``, ``id``, ``leaf`` and others) with ``at``, a row's place in its key's order of ids, and ``size``, the key's rows.

    Rows without an id come first. Rows that share an id, or have none, lie in the order of their digests."""
    placed = leaves.withColumn("word", F.coalesce(F.shiftright("id", 6), F.lit(NO_ID)))
    words = placed.groupBy("key", "word").agg(F.coalesce(F.expr("bit_or(shiftleft(1L, int(id & 63)))"), F.lit(0)).alias("bits"), F.count(F.lit(1)).alias("n"))
    words = stored(words.withColumn("entry", F.shiftright("word", DIRECTORY)), "bitmaps")
    entries = cumulative_sum(words.groupBy("key", "entry").agg(F.sum("n").alias("rows")), [F.col("key"), F.col("entry")], F.col("rows"), "upto")
    entries = entries.select("key", "entry", (F.col("upto") - F.col("rows")).alias("before"), "rows")
    keys = entries.groupBy("key").agg(F.min("before").alias("first"), F.sum("rows").alias("size"))
    earlier = Window.partitionBy("key", "entry").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)  # one directory entry
    start = F.col("before") - F.col("first") + F.coalesce(F.sum("n").over(earlier), F.lit(0))
    directory = words.join(entries, ["key", "entry"]).join(keys, "key").select("key", "word", "bits", "n", "size", start.alias("start"))
    plain = F.expr("n = bit_count(bits)")
    rank = F.expr("start + bit_count(bits & ~shiftleft(-1L, int(id & 63)))")
    found = placed.join(directory.where(plain), ["key", "word"]).select(*leaves.columns, rank.alias("at"), "size")
    crowded = directory.where(~plain).select("key", "word", "size", "start")
    if words.where(~plain).isEmpty():
        return found
    # Ids that several rows share can't be told apart in a bitmap, so the rows of such words are ordered themselves.
    rows = placed.join(crowded.select("key", "word"), ["key", "word"], "left_semi")
    ordered = ordinal_positions(rows, [F.col(c) for c in ("key", "word", "id", "leaf")] + [F.xxhash64(*rows.columns)], "place")
    firsts = ordered.groupBy("key", "word").agg(F.min("place").alias("first"))
    ordered = ordered.join(firsts.join(crowded, ["key", "word"]), ["key", "word"])
    return found.unionByName(ordered.select(*leaves.columns, (F.col("start") + F.col("place") - F.col("first")).alias("at"), "size"))


def _fold(nodes: DataFrame, largest: int) -> tuple[list[DataFrame], DataFrame]:
    """Reduce ``nodes`` (``key``, ``at``, ``size`` and a struct ``node`` with its ``digest``) level by level.

    Returns the levels, each with the nodes of every run as an array, and the ``digest`` and ``depth`` of each key's top."""
    levels: list[DataFrame] = []
    tops = None
    while not levels or largest > 1:
        slots = F.map_from_entries(F.collect_list(F.struct((F.col("at") % FAN_OUT).alias("slot"), "node")))
        runs = nodes.groupBy("key", "size", F.floor(F.col("at") / FAN_OUT).alias("run")).agg(slots.alias("slots"))
        array = F.expr("transform(sequence(0L, size(slots) - 1L), slot -> slots[slot])")
        level = stored(runs.select("key", "size", F.col("run").alias("at"), array.alias("nodes")), "merkle-level")
        levels.append(level)
        digest = F.when(F.col("size") == 1, F.col("nodes")[0]["digest"]).otherwise(F.sha2(F.concat_ws("", "nodes.digest"), 256))
        nodes = level.select("key", "at", F.ceil(F.col("size") / FAN_OUT).alias("size"), F.struct(digest.alias("digest")).alias("node"))
        done = nodes.where("size = 1").select("key", "node.digest", F.lit(len(levels)).alias("depth"))
        tops = done if tops is None else tops.unionByName(done)
        nodes, largest = nodes.where("size > 1"), ceil(largest / FAN_OUT)
    return levels, tops


def _paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest nodes with ``path``, their siblings up to the root, and ``above``.

    ``tops`` has each key's ``depth`` and what its nodes inherit: ``path`` and ``above``."""
    below = None
    for depth, level in reversed([*enumerate(levels, 1)]):
        here = tops.where(F.col("depth") == depth).select("key", F.lit(0).cast("long").alias("at"), "path", "above")
        here = here if below is None else here.unionByName(below.select("key", "at", "path", "above"))
        each = level.join(here, ["key", "at"]).select("*", F.posexplode("nodes").alias("slot", "node"))
        side = lambda text: F.expr(f"concat_ws('', {text})")
        siblings = F.struct(side("slice(nodes.digest, 1, slot)").alias("left"), side("slice(nodes.digest, slot + 2, size(nodes))").alias("right"))
        path = F.when(F.col("size") == 1, F.col("path")).otherwise(F.concat(F.array(siblings), "path"))
        below = each.select("key", (F.col("at") * FAN_OUT + F.col("slot")).alias("at"), "node", path.alias("path"), "above")
    return below


def manifest(docs: DataFrame, columns: list[str], id_col: str = "doc_id", group_col: str = "source", keep: list[str] | None = None) -> DataFrame:
    """``doc_id``, ``leaf``, ``subroot``, ``root`` and ``path`` of every row, and the columns ``keep``.

    ``leaf`` is the :func:`row_digest` of ``columns``. In each group (null is one), leaves ascend by id, and every 16
    consecutive nodes, the last ones fewer, become the digest of their joined digests until one is left: the group's
    ``subroot``. Subroots, by group name with null first, are folded likewise into ``root``. ``path`` holds a row's
    siblings, level by level, as what is to the ``left`` and to the ``right``. Rows without an id are a group's first
    leaves; repeated rows are leaves of their own. An empty table gives no rows. A row's path exists only in the task
    that uses it; stored are the runs of 16, once."""
    name = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))  # sorts null first
    kept = F.struct(F.lit(0).alias("_"), *(keep or []))
    leaves = stored(docs.select(name.alias("key"), F.col(id_col).cast("long").alias("id"), row_digest(*(F.col(c) for c in columns)).alias("leaf"), kept.alias("kept")), "leaves")
    nodes = reliable_checkpoint(leaf_places(leaves).select("key", "at", "size", F.struct(F.col("leaf").alias("digest"), "id", "kept").alias("node")))
    levels, groups = _fold(nodes, nodes.agg(F.max("size")).first()[0] or 0)

    ordered = reliable_checkpoint(ordinal_positions(groups, [F.col("key")], "at"))
    count = ordered.count()
    group = F.struct("digest", "key", "depth")
    upper, root = _fold(ordered.select(F.lit("").alias("key"), "at", F.lit(count).cast("long").alias("size"), group.alias("node")), count)
    nothing = F.expr("cast(array() as array<struct<left: string, right: string>>)")
    tops = _paths(upper, root.select("key", "depth", nothing.alias("path"), F.col("digest").alias("above")))
    found = _paths(levels, tops.select("node.key", "node.depth", "path", F.struct(F.col("node.digest").alias("subroot"), F.col("above").alias("root")).alias("above")))
    return found.select(F.col("node.id").alias("doc_id"), *(F.col(f"node.kept.{c}") for c in keep or []), F.col("node.digest").alias("leaf"), "above.subroot", "above.root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(path, leaf, lambda node, siblings: F.sha2(F.concat(siblings["left"], node, siblings["right"]), 256))


def proof_digest(path: Column) -> Column:
    """Hex SHA-256 of all siblings, from the leaf's up to the root's."""
    return F.sha2(F.concat_ws("", F.flatten(F.transform(path, lambda siblings: F.array(siblings["left"], siblings["right"])))), 256)
