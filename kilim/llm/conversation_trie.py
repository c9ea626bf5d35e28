"""The prefix tree of logged conversations, and what storing shared beginnings once would save.

Sequences of turns are cut at half their depth again and again. The beginnings above a cut are named
by a hash of all their turns, and equal ones become one sequence; what follows a cut hangs from its
name. Both halves of all sequences are cut on together, until every sequence is one node. Totals of
subtrees are then grafted upwards from cut to cut. The steps grow with the logarithm of the longest
conversation, not with its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilim.session import materialize

#: Turns in one row. Longer conversations are cut at every multiple first, and the tree of these
#: cuts is treated like the conversations themselves.
PIECE = 64
#: Turn numbers, and conversation ids, that are gathered together at most.
STRETCH, IDS = 64, 65536
NAME = ("a", "b")


def _running(rows: DataFrame, values: list[str], order: list[str], total, join) -> DataFrame:
    """Running totals of ``values`` within each conversation, which may be too long for one task:
    each stretch is summed alone, then raised by the stretches before it."""
    inside = Window.partitionBy("conv_id", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "stretch").agg(*(total(v).alias(v) for v in values))
    before = sums.select("conv_id", "stretch", *(F.coalesce(total(v).over(earlier), F.lit(0)).alias(f"{v}_before") for v in values))
    rows = rows.withColumns({f"{v}_inside": total(v).over(inside) for v in values}).join(before, ["conv_id", "stretch"])
    return rows.withColumns({v: join(F.col(f"{v}_inside"), F.col(f"{v}_before")) for v in values})


def _prefixes(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """(conv_id, position, name, size) of every beginning of a conversation, from the empty one:
    ``name`` stands for all its turns, ``size`` is the UTF-8 length of the last text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    number = F.col("turn").cast("long")
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), number.alias("turn"), role.alias("role"), F.floor(number / STRETCH).alias("stretch"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"), F.octet_length(text).cast("long").alias("size"), F.lit(1).alias("position"),
    )
    rows = rows.withColumn("stretch", F.coalesce("stretch", F.lit(-(2**62))))
    rows = materialize(_running(rows, ["position"], ["turn", "role", *NAME], F.sum, lambda x, y: x + y).select(*rows.columns), "turns")
    placed = rows.withColumns({v: F.xxhash64("position", v) for v in NAME})
    placed = _running(placed, list(NAME), ["position"], F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    begun = rows.select("conv_id")
    begun = begun if ids is None else begun.unionByName(ids.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    nothing = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    roots = begun.distinct().select("conv_id", F.lit(0).cast("long").alias("position"), nothing.alias("name"), F.lit(0).cast("long").alias("size"))
    return roots.unionByName(placed.select("conv_id", F.col("position").cast("long"), F.struct(*NAME).alias("name"), "size"))


def _pieces(prefixes: DataFrame) -> DataFrame:
    """Distinct sequences of at most ``PIECE`` nodes: (root, nodes, conv_id, n, open, cut).

    ``root`` names the node above the first, ``conv_id`` and ``n`` are the smallest and the number
    of the conversations that run through all ``nodes``, ``open`` tells whether any goes on.
    """
    piece, place = F.floor(F.col("position") / PIECE), F.col("position") % PIECE
    # the last node of a piece is the root of the next, whose first node shows that it goes on
    other = F.when(place == PIECE - 1, piece + 1).when((place == 0) & (piece > 0), piece - 1)
    rows = prefixes.withColumn("piece", F.explode(F.array(piece, other))).where("piece is not null")
    own, above = F.floor(F.col("position") / PIECE) == F.col("piece"), F.floor(F.col("position") / PIECE) < F.col("piece")
    strings = rows.groupBy("conv_id", "piece").agg(
        F.max(F.when(above, F.col("name"))).alias("root"),
        F.array_sort(F.collect_list(F.when(own, F.struct("position", "name", "size")))).alias("nodes"),
        F.bool_or(~own & ~above).alias("open"),
    )
    strings = strings.where(F.size("nodes") > 0).withColumns({"n": F.lit(1).cast("long"), "cut": F.lit(False)})
    return materialize(_merged(strings), "pieces")


def _merged(strings: DataFrame) -> DataFrame:
    return strings.groupBy("root", "nodes").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"), F.bool_or("open").alias("open"), F.bool_or("cut").alias("cut")
    )


def _grow(pieces: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """All nodes, as sequences of one, and for each height of cuts the sequences that end at one."""
    strings, cuts = pieces, []
    longest = pieces.agg(F.max(F.size("nodes"))).first()[0] or 1
    height = 1 << (longest - 1).bit_length()
    while height > 1:
        height //= 2
        longer = F.size("nodes") > height
        upper = strings.select("root", F.slice("nodes", 1, height).alias("nodes"), "conv_id", "n", (F.col("open") | longer).alias("open"), longer.alias("cut"))
        lower = strings.where(longer).select(
            F.col("nodes")[height - 1]["name"].alias("root"), F.slice("nodes", height + 1, PIECE).alias("nodes"), "conv_id", "n", "open", F.lit(False).alias("cut")
        )
        strings = materialize(_merged(upper).unionByName(lower), "halves")
        cuts.append(strings.where("cut"))
    return strings.select("root", F.col("nodes")[0].alias("node"), "conv_id", "n", "open").select("root", "node.*", "conv_id", "n", "open"), cuts


def _path(strings: DataFrame) -> DataFrame:
    return strings.select(F.col("root").alias("top"), F.col("nodes.name").alias("path"), F.element_at("nodes", -1)["name"].alias("name"))


def _graft(prefixes: DataFrame, pieces: DataFrame, cuts: list[DataFrame], nodes: DataFrame, values: list[str]) -> DataFrame:
    """(name, values): sums of ``values`` over the subtree of every node, from (root, name, values)."""
    sums = [F.sum(v).alias(v) for v in values]
    found = nodes.select("name", *values)
    below = nodes.groupBy("root").agg(*sums)  # the part of a subtree down to the next cut
    for cut in reversed(cuts):
        met = materialize(below.join(_path(cut), below["root"].eqNullSafe(F.col("name")), "left"), "grafts")
        found = found.unionByName(met.where("name is not null").select(F.explode("path").alias("name"), *values))
        below = met.groupBy(F.when(F.col("name").isNull(), F.col("root")).otherwise(F.col("top")).alias("root")).agg(*sums)
    full = pieces.where((F.size("nodes") == PIECE) & F.col("open"))
    if not full.isEmpty():
        ends = prefixes.where(F.col("position") % PIECE == PIECE - 1).withColumn("position", F.floor(F.col("position") / PIECE))
        inner = _pieces(ends)
        tree, inner_cuts = _grow(inner)
        weighed = tree.select("root", "name").join(below.withColumnRenamed("root", "name"), "name")
        rest = _graft(ends, inner, inner_cuts, materialize(weighed, "cut-totals"), values)
        found = found.unionByName(_path(full).join(rest, "name").select(F.explode("path").alias("name"), *values))
    return found.groupBy("name").agg(*sums)


def _id_digests(ends: DataFrame) -> DataFrame:
    """(name, ends_sha256): SHA-256 of the ascending ids (name, conv_id) of each name, with commas between.

    Ids are joined in ranges, which then pass through the hash one by one.
    """
    ranges = ends.groupBy("name", F.floor(F.col("conv_id") / IDS).alias("range")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for *name, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if name == key:
                    digest.update(f",{ids}".encode())
                    continue
                if key:
                    done.append((*key, digest.hexdigest()))
                key, digest = name, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip("abh", d)) for d in done], schema=kind)
        if key:
            yield pa.RecordBatch.from_pylist([dict(zip("abh", (*key, digest.hexdigest())))], schema=kind)

    kind = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("h", pa.string())])
    rows = ranges.repartition(parts, "name").sortWithinPartitions("name", "range").select("name.a", "name.b", "ids")
    return rows.mapInArrow(run, "a long, b long, h string").select(F.struct(*NAME).alias("name"), F.col("h").alias("ends_sha256"))


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of a conversation, from the empty one.

    ``turns`` has conv_id, turn, role and text; ``ids`` may name conversations (conv_id) without
    turns. Columns: ``conv_id``, the smallest conversation that begins so; ``depth``, its number of
    turns; ``parent_conv_id``, the conv_id of the beginning that is one turn shorter; ``n_convs``
    that begin so; ``n_children``, beginnings one turn longer; ``n_leaves``, beginnings that none
    continues, itself included; ``saved_tokens``, the bytes of text that are stored again in further
    conversations from here on; ``ends_sha256``, a digest of the ids that end here.

    Turns without a number come first; rows with equal numbers are further turns, in the order of
    role and a hash of the text. A missing role or text is an empty one. Conversation ids are whole
    numbers; rows without one are left out, as they belong to no conversation. Without any
    conversation there are no rows. Rows of one conversation with nearby turn numbers, but not
    whole conversations, have to fit into one task.
    """
    prefixes = materialize(_prefixes(turns, ids), "prefixes")
    pieces = _pieces(prefixes)
    nodes, cuts = _grow(pieces)
    own = nodes.select("root", "name", F.when(F.col("open"), 0).otherwise(1).cast("long").alias("n_leaves"), ((F.col("n") - 1) * F.col("size")).alias("saved_tokens"))
    totals = _graft(prefixes, pieces, cuts, own, ["n_leaves", "saved_tokens"])
    children = nodes.where("root is not null").groupBy(F.col("root").alias("name")).agg(F.count("*").alias("n_children"))
    ends = _id_digests(prefixes.groupBy("conv_id").agg(F.max_by("name", "position").alias("name")))
    parents = nodes.select(F.col("name").alias("root"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, "root", "left")
        .join(totals, "name")
        .join(children, "name", "left")
        .join(ends, "name", "left")
        .select(
            "conv_id", F.col("position").alias("depth"), "parent_conv_id", F.col("n").alias("n_convs"), F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )
