"""A trie of conversations: every beginning that conversations share, and what sharing it saves.

A turn's role and text become an id of fixed width with its high bytes first, and
a conversation the string of its turns' ids.  These keys are dealt to tasks by
ranges of their order, and each task puts its range into an adaptive radix tree.
Only depths at which whole turns end are nodes of the trie.

A beginning shared by keys of several ranges is a prefix of the keys at their
borders.  So each range also gets the keys just before and after it, without any
members: nodes on their paths are those that other ranges have too, and are added
up afterwards; all others are complete.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagledger.llm.arrow import portions
from tagledger.llm.radix_tree import Node, insert
from tagledger.operators.joins import sized_join
from tagledger.session import kept

#: A turn's id: 16 bytes of a digest of role and text, then the text's number of characters.
TURN_BYTES = 20
#: Bytes of keys in a range, which a task holds as a tree.
RANGE_BYTES = 8_000_000
#: Conversations whose ids are listed in one row: 2 to this power.
LISTED_BITS = 12

_KEYS = "range int, key binary, n long, least long, ends string"
_NODES = (
    "depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string, shared binary, below binary"
)


def turn_id(role: Column, text: Column) -> Column:
    """A turn's id as hex digits."""
    named = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)  # no two turns give the same string
    return F.concat(F.substring(F.sha2(named, 256), 1, 32), F.lpad(F.lower(F.hex(F.length(text))), 8, "0"))


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``key``, the ids of its turns in order, of every conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    ids = turns.where(F.col("conv_id").isNotNull()).select("conv_id", F.struct("turn", role.alias("role"), turn_id(role, text).alias("id")).alias("turn"))
    if conversations is not None:
        others = conversations.where(F.col("conv_id").isNotNull()).select("conv_id", F.lit(None).cast(ids.schema["turn"].dataType).alias("turn"))
        ids = ids.unionByName(others)
    listed = ids.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return listed.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"))


def distinct_keys(keys: DataFrame) -> DataFrame:
    """The distinct keys in ranges of their order: ``range``, ``key``, ``n`` conversations, the ``least`` id and a digest of all ids.

    A key's ids are joined in lists of bounded length before they meet in one
    task, which digests one list after the other.
    """
    block = F.shiftright("conv_id", LISTED_BITS).alias("block")
    lists = kept(
        keys.groupBy("key", block).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select("key", "block", F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("least"), F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")),
        "conversation-keys",
    )
    size = lists.agg(F.sum(F.octet_length("key"))).first()[0] or 0
    ranges = max(int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES + 1)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # the key being added up: range, key, n, least, digest
        for batch in (part for whole in batches for part in portions(whole)):
            rows = []
            for at, key, n, least, ids in zip(*(batch[c].to_pylist() for c in ("range", "key", "n", "least", "ids")), strict=True):
                if last and last[1] == key:
                    last[2] += n
                    last[4].update(b"," + ids.encode())
                else:
                    if last:
                        rows.append((*last[:4], last[4].hexdigest()))
                    last = [at, key, n, least, hashlib.sha256(ids.encode())]
            yield _batch(_KEYS, rows)
        if last:
            yield _batch(_KEYS, [(*last[:4], last[4].hexdigest())])

    dealt = lists.repartitionByRange(ranges, "key").withColumn("range", F.spark_partition_id()).sortWithinPartitions("key", "block")
    return kept(dealt.mapInArrow(merge, _KEYS), "distinct-keys")


def _batch(columns: str, rows: list[tuple]) -> pa.RecordBatch:
    """Rows as an Arrow batch; ``columns`` are names and types as in SQL."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in columns.split(", "))])
    values = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, schema.types, strict=True)], schema=schema)


def _with_borders(rows: DataFrame) -> DataFrame:
    """The rows, and in each range the last key before it and the first one after it as ``border`` -1 and 1."""
    order = Window.orderBy("range")  # one row per range
    edges = rows.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last"))
    edges = edges.select("range", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    around = edges.select("range", F.explode(F.array(
        F.struct(F.lit(-1).alias("border"), F.col("before").alias("key")), F.struct(F.lit(1).alias("border"), F.col("after").alias("key")),
    )).alias("edge")).select("range", "edge.*").where(F.col("key").isNotNull())
    return rows.withColumn("border", F.lit(0)).unionByName(around, allowMissingColumns=True)


class Beginning:
    """A node of the trie: the ``turn`` it ends with, the beginning ``above`` it, and what is known of its members."""

    __slots__ = ("above", "depth", "turn", "n", "least", "ends", "before", "after", "parted", "children", "leaves", "saved", "digest")

    def __init__(self, above: "Beginning | None", turn: bytes):
        self.above, self.turn, self.depth = above, turn, above.depth + 1 if above else 0
        self.n, self.least, self.ends, self.digest = 0, None, None, b""
        self.before = self.after = self.parted = False  # whether the border keys pass, and whether any key goes on
        self.children = self.leaves = self.saved = 0

    def add_to_above(self) -> None:
        """Count this node, all of whose children have been counted, in the one above.

        A node that an earlier range has too was counted there as a child and as
        the one copy of its text that is never saved.
        """
        up = self.above
        if self.n:
            chars = int.from_bytes(self.turn[-4:], "big")
            self.leaves += not self.parted
            self.saved += self.n * chars - (0 if self.before else chars)
            if up:
                up.n, up.leaves, up.saved = up.n + self.n, up.leaves + self.leaves, up.saved + self.saved
                up.children += not self.before
                up.least = self.least if up.least is None else min(up.least, self.least)
        if up:
            up.before, up.after, up.parted = up.before or self.before, up.after or self.after, True


def beginnings(keys: list[tuple]) -> list[Beginning]:
    """The trie of one range's ``keys`` (border, key, n, least, ends), each node after the one above it."""
    root = Node(b"")
    for border, key, *about in keys:
        insert(root, key, (border, *about))
    found = [Beginning(None, b"")]
    walk = [(root, b"", found[0])]
    while walk:
        node, rest, top = walk.pop()
        rest += node.path  # the bytes after the last whole turn
        for at in range(0, len(rest) - TURN_BYTES + 1, TURN_BYTES):
            top = Beginning(top, rest[at : at + TURN_BYTES])
            found.append(top)
        if node.value:
            border, n, least, ends = node.value
            top.before, top.after = border < 0, border > 0
            if not border:
                top.n, top.least, top.ends = n, least, ends
        rest = rest[len(rest) - len(rest) % TURN_BYTES :]
        walk.extend((child, rest, top) for child in node.children)
    for one in reversed(found):
        one.add_to_above()
    return found


def _range_nodes(table: pa.Table) -> pa.Table:
    """The trie nodes of one range, as rows of ``_NODES``."""
    found = beginnings(list(zip(*(table[c].to_pylist() for c in ("border", "key", "n", "least", "ends")), strict=True)))
    rows = []
    for one in found:
        up, shared, below, parent = one.above, None, None, None
        if up is None:
            shared = one.digest
        else:
            if one.before or one.after:
                shared = one.digest = hashlib.sha256(up.digest + one.turn).digest()
            if up.before or up.after or up.above is None:
                below = up.digest
            else:
                parent = up.least
        if one.n:
            rows.append((one.depth, one.least, parent, one.n, one.children, one.leaves, one.saved, one.ends, shared, below))
    return pa.Table.from_batches([_batch(_NODES, rows)])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Columns: ``conv_id``, the smallest id among its members; ``depth`` in turns;
    ``parent_conv_id``, that of the beginning one turn shorter, null for the empty
    one; ``n_convs``, ``n_children``, and ``n_leaves``, the beginnings in its subtree
    that nothing follows; ``saved_tokens``, the characters saved in its subtree if
    each shared turn is kept once; ``ends_sha256``, a digest of the ids of
    the conversations that end there.

    Turns are ordered by ``turn``, null first, then by role and by the turns' ids.
    Null roles and texts are empty.  Rows without a ``conv_id`` belong to no
    conversation.  ``conversations`` (``conv_id``) may name some that have no turns.
    Other columns are ignored; without any conversation there is no row.  The ids
    of one conversation's turns, not their texts, must fit in a row.
    """
    ranges = _with_borders(distinct_keys(conversation_keys(turns, conversations)))
    found = kept(ranges.groupBy("range").applyInArrow(_range_nodes, _NODES), "trie-nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = found.where(F.col("shared").isNotNull()).groupBy("shared", "below", "depth").agg(
        F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    everything = found.where(F.col("shared").isNull()).drop("shared").unionByName(shared.drop("shared"), allowMissingColumns=True)
    parents = shared.select(F.col("shared").alias("below"), F.col("conv_id").alias("parent"))
    named = sized_join(everything, parents, ["below"], "left", salt_by=F.col("conv_id"))
    return named.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
