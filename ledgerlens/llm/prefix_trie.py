"""The trie of turns that conversations share from their start.

Serving or training on many conversations repeats the turns they begin with. The trie has a node for
each distinct sequence of first turns, and tells how much each of them could save. One ``ROLLUP`` over
columns of turn ids counts the prefixes of all lengths together; ``grouping_id`` tells the length.
A conversation longer than the ``WIDTH`` columns goes on in further rows, each keyed by the node at
which the row before it ends, so that all rows are rolled up at once whatever the longest conversation.

A turn's id is a 128-bit digest of its role and text, followed by the number of words of the text. A
node's key is made of 64-bit hashes of its turn ids and places, combined by exclusive or, twice over.

Sums over a subtree need no walk through the tree. Every node belongs to its smallest member; a
conversation then owns its own path from some depth to its end. So a subtree's sum is that of the
paths its members own, except for what the smallest member owns above the subtree's top: a second
``ROLLUP`` adds up one number for each conversation.

Defined cases: turns are in order of ``turn`` (nulls first), equal ones by role and then text; repeated
rows are turns of their own; a null role or text counts as empty; rows without a conversation id are
left out; without conversations there is no node, not even the root. Other columns are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.store import stored

#: Turns in a row of columns.
WIDTH = 8
TURNS = [f"t{i}" for i in range(1, WIDTH + 1)]
KEY = ["key_a", "key_b"]
#: Characters of a list of ids that are passed on together.
PIECE = 1_000_000

WORD = r"[^\x20\x09-\x0D]+"


def _hashes(place: Column, turn: Column) -> list[Column]:
    return [F.xxhash64(place, turn), F.xxhash64(turn, place)]


def turn_rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, row, key_a, key_b, t1, t2, ..., ends): each conversation's turn ids, ``WIDTH`` to a
    row, with the key of the node before the row and whether the conversation ends in it."""
    content = F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")
    words = F.lpad(F.hex(F.regexp_count("text", F.lit(WORD))), 8, "0")
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.select("*", F.unhex(F.concat(F.md5(content), words)).alias("t")).select(
        "conv_id", "turn", "role", "text", "t", F.row_number().over(in_order).alias("place"))
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    keyed = placed.select("*", *[h.alias(k) for h, k in zip(_hashes(F.col("place"), F.col("t")), KEY)])
    rows = keyed.select(
        "conv_id", "place", *[F.coalesce(F.bit_xor(k).over(before), F.lit(0).cast("long")).alias(k) for k in KEY],
        *[(F.lead("t", i).over(in_order) if i else F.col("t")).alias(c) for i, c in enumerate(TURNS)],
        F.lead("t", WIDTH).over(in_order).isNull().alias("ends"))
    rows = rows.where((F.col("place") - 1) % WIDTH == 0).withColumn("row", F.floor((F.col("place") - 1) / WIDTH).cast("int"))
    none = conversations.join(turns.select("conv_id"), "conv_id", "left_anti").distinct().select(
        "conv_id", F.lit(0).alias("row"), *[F.lit(0).cast("long").alias(k) for k in KEY],
        *[F.lit(None).cast("binary").alias(c) for c in TURNS], F.lit(True).alias("ends"))
    return rows.select(none.columns).unionByName(none)


def _present() -> Column:
    return F.array_compact(F.array(*TURNS))


def _with_node_key(rows: DataFrame) -> DataFrame:
    """``rows`` with the key of the node that their turns lead to, and the last turn and its depth."""
    first = F.col("row") * WIDTH
    keys = [F.col(k) for k in KEY]
    for i, t in enumerate(TURNS, 1):
        hashes = _hashes((first + i).cast("int"), F.col(t))
        keys = [k.bitwiseXOR(F.when(F.col(t).isNull(), 0).otherwise(h)) for k, h in zip(keys, hashes)]
    return rows.select(*[c for c in rows.columns if c not in [*KEY, *TURNS]], *[k.alias(n) for k, n in zip(keys, KEY)],
                       (first + F.size(_present())).cast("int").alias("depth"), F.try_element_at(_present(), F.lit(-1)).alias("last"))


def prefixes(rows: DataFrame, measures: str) -> DataFrame:
    """``measures`` over the conversations of every node, with its key, depth and last turn."""
    rolled = rows.sparkSession.sql(f"""
        SELECT row, key_a, key_b, {', '.join(TURNS)}, grouping_id() AS rolled, {measures}
        FROM {{rows}} GROUP BY row, key_a, key_b, ROLLUP ({', '.join(TURNS)})""", rows=rows)
    # A short row also has groups whose last column is empty; a later row's start is the end of the row before.
    length = WIDTH - F.bit_count("rolled")
    nodes = rolled.where((F.size(_present()) == length) & ((length > 0) | (F.col("row") == 0)))
    return _with_node_key(nodes.drop("rolled")).drop("row")


def id_digests(ends: DataFrame) -> DataFrame:
    """(key_a, key_b, ends_sha256): the digest of each node's conversation ids, ascending and joined by
    commas. A range of ids becomes one piece of text where it lies, so that a node at which very many
    conversations end sends a few long pieces; only their digest is made in one task."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, held, size, first, out = None, [], 0, None, []
        for batch in batches:
            ids = batch.column("conv_id")
            for a, b, i, text in zip(batch.column("key_a").to_pylist(), batch.column("key_b").to_pylist(), ids.to_pylist(), pc.cast(ids, pa.string()).to_pylist()):
                if (a, b) != node or size > PIECE:
                    if held:
                        out.append((*node, first, ",".join(held)))
                    node, held, size, first = (a, b), [], 0, i
                held.append(text)
                size += len(text) + 1
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=[*KEY, "first", "ids"])
                out = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, first, ",".join(held))], names=[*KEY, "first", "ids"])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, out = None, None, []
        for batch in batches:
            for row in range(batch.num_rows):
                key, ids = (batch.column(0)[row].as_py(), batch.column(1)[row].as_py()), batch.column(3)[row].as_py().encode()
                if key == node:
                    digest.update(b"," + ids)
                    continue
                if digest:
                    out.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=[*KEY, "ends_sha256"])
                out = []
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], names=[*KEY, "ends_sha256"])

    kind = ends.schema["conv_id"].dataType.simpleString()
    pieces = (ends.select(*KEY, "conv_id").repartitionByRange(*KEY, "conv_id").sortWithinPartitions(*KEY, "conv_id")
              .mapInArrow(joined, f"key_a long, key_b long, first {kind}, ids string"))
    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(digested, "key_a long, key_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie over ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name further conversations, which have no turns. Columns: conv_id,
    the node's smallest member; depth, its number of turns; parent_conv_id; n_convs, its members;
    n_children; n_leaves, childless nodes in its subtree, itself included; saved_tokens, the words
    that the subtree's shared turns need not repeat; ends_sha256, the digest of the conversations
    that end there."""
    turns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).where("conv_id is not null")
    conversations = (turns if conversations is None else conversations).select("conv_id").where("conv_id is not null")
    rows = stored(turn_rows(turns, conversations), "trie-rows")
    words = F.coalesce(F.conv(F.hex(F.substring("last", 17, 4)), 16, 10).cast("long"), F.lit(0))
    parent = [F.when(F.col("depth") > 0, F.col(k).bitwiseXOR(h)).alias(f"parent_{k}")
              for k, h in zip(KEY, _hashes(F.col("depth"), F.col("last")))]
    nodes = stored(prefixes(rows, "count(*) AS n_convs, min(conv_id) AS conv_id").select(
        *KEY, *parent, "depth", "conv_id", "n_convs", ((F.col("n_convs") - 1) * words).alias("saved")), "trie-nodes")

    parents = [F.col(f"parent_{k}").alias(k) for k in KEY]
    children = nodes.where("depth > 0").groupBy(parents).agg(F.count(F.lit(1)).alias("n_children"))
    counted = nodes.join(children, KEY, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    down = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    leaf = (F.col("n_children") == 0).cast("long")
    owned = stored(counted.select("*", F.sum("saved").over(down).alias("saved_below"), F.sum(leaf).over(down).alias("leaves_below")), "trie-paths")
    totals = owned.groupBy("conv_id").agg(F.max("saved_below").alias("saved_all"), F.max("leaves_below").alias("leaves_all"))
    members = prefixes(rows.join(totals, "conv_id", "left").na.fill(0, ["saved_all", "leaves_all"]),
                       "sum(saved_all) AS saved_members, sum(leaves_all) AS leaves_members").drop("depth", "last")

    ends = id_digests(_with_node_key(rows.where("ends")))
    above = nodes.select(*[F.col(k).alias(f"parent_{k}") for k in KEY], F.col("conv_id").alias("parent_conv_id"))
    return (owned.join(members, KEY).join(totals, "conv_id").join(ends, KEY, "left")
            .join(above, [f"parent_{k}" for k in KEY], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
                    (F.col("leaves_below") + F.col("leaves_members") - F.col("leaves_all")).alias("n_leaves"),
                    (F.col("saved_below") + F.col("saved_members") - F.col("saved_all")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
