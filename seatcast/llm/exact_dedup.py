"""Exact de-duplication: owners of equal texts, found in Patricia tries.

Texts meet in partitions by length and content hash.  Each partition inserts
the full byte strings into a compressed radix trie; equal texts end at the same
node, which holds the identifier that owns them.  Hashes only deal texts out,
so a hash collision never merges two texts.

Copies are merged before the shuffle: each task first builds tries over its own
rows and sends one entry per distinct text, so a text that fills a third of the
table sends one entry per task and not one per row.  A trie that outgrows its
memory spills its largest subtree to the task's disk and resolves it afterwards,
below the prefix that the subtree's texts share.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import tempfile
from collections.abc import Callable, Iterator
from itertools import count
from typing import Any

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seatcast.llm.staging import staged, with_columns
from seatcast.llm.texts import pieces

TRIE_BYTES = 64 << 20
NODE_BYTES = 400


class Owner:
    """What a terminal node holds: the owning identifier, the copies, and what they carry."""

    __slots__ = ("carried", "copies", "ident")

    def __init__(self, ident: Any, copies: int, carried: list) -> None:
        self.ident, self.copies, self.carried = ident, copies, carried


class _Node:
    __slots__ = ("children", "edge", "owner")

    def __init__(self, edge: bytes, owner: Owner | None = None) -> None:
        self.edge, self.owner, self.children = edge, owner, {}


def shared_prefix(a: bytes, b: bytes) -> int:
    """Length of the longest common prefix, by bisection on slices."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        mid = (low + high + 1) // 2
        if a[low:mid] == b[low:mid]:
            low = mid
        else:
            high = mid - 1
    return low


class _Spilled:
    """A subtree on disk: its entries, and the prefix that all its texts share."""

    def __init__(self) -> None:
        self.file = tempfile.TemporaryFile(dir=os.environ.get("TMPDIR"))
        self.prefix: bytes | None = None

    def add(self, text: bytes, owner: Owner) -> None:
        self.prefix = text if self.prefix is None else (
            self.prefix[:shared_prefix(self.prefix, text)])
        pickle.dump((text, owner.ident, owner.copies, owner.carried), self.file, -1)

    def entries(self) -> Iterator[tuple[bytes, Owner]]:
        self.file.seek(0)
        while True:
            try:
                text, *owner = pickle.load(self.file)
            except EOFError:
                break
            yield text, Owner(*owner)
        self.file.close()


class PatriciaTrie:
    """Texts with their owners.  ``merge(held, new)`` folds a copy into a node's owner.

    ``depth`` bytes at the start of every text are known to be equal; the first
    byte after them picks the subtree, the unit of spilling.
    """

    def __init__(self, merge: Callable[[Owner, Owner], None], budget: int = TRIE_BYTES,
                 depth: int = 0) -> None:
        self.merge, self.budget, self.depth = merge, budget, depth
        self.subtrees: dict[bytes, _Node] = {}
        self.sizes: dict[bytes, int] = {}
        self.spilled: dict[bytes, _Spilled] = {}
        self.size = 0

    def insert(self, text: bytes, owner: Owner) -> None:
        branch = text[self.depth:self.depth + 1]
        if branch in self.spilled:
            self.spilled[branch].add(text, owner)
            return
        if branch not in self.subtrees:
            self.subtrees[branch], self.sizes[branch] = _Node(b""), 0
        grown = self._insert(self.subtrees[branch], text, owner)
        self.sizes[branch] += grown
        self.size += grown
        if self.size > self.budget:
            largest = max(self.sizes, key=self.sizes.__getitem__)
            # A trie of a single text can't be divided.
            if len(self.subtrees) + len(self.spilled) > 1 or self._forks(self.subtrees[largest]):
                self._spill(largest)

    @staticmethod
    def _forks(top: _Node) -> bool:
        """Whether a subtree holds more than one text."""
        return any(child.children for child in top.children.values())

    def _insert(self, node: _Node, text: bytes, owner: Owner) -> int:
        at = 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = _Node(text[at:], owner)
                return len(text) - at + NODE_BYTES
            if not text.startswith(child.edge, at):
                cut = shared_prefix(child.edge, text[at:at + len(child.edge)])
                fork = _Node(child.edge[:cut])
                child.edge = child.edge[cut:]
                fork.children[child.edge[0]] = child
                node.children[text[at]] = child = fork
            node, at = child, at + len(child.edge)
        if node.owner is None:
            node.owner = owner
            return NODE_BYTES
        self.merge(node.owner, owner)
        return 0

    def _spill(self, branch: bytes) -> None:
        self.size -= self.sizes.pop(branch)
        self.spilled[branch] = _Spilled()
        for text, owner in self._walk(self.subtrees.pop(branch)):
            self.spilled[branch].add(text, owner)

    @staticmethod
    def _walk(top: _Node) -> Iterator[tuple[bytes, Owner]]:
        waiting = [(b"", top)]
        while waiting:
            before, node = waiting.pop()
            text = before + node.edge
            if node.owner is not None:
                yield text, node.owner
            waiting += [(text, child) for child in node.children.values()]

    def owners(self) -> Iterator[tuple[bytes, Owner]]:
        """Every distinct text once, subtree by subtree."""
        for node in self.subtrees.values():
            yield from self._walk(node)
        self.subtrees.clear()
        for part in self.spilled.values():
            inner = PatriciaTrie(self.merge, self.budget, len(part.prefix or b""))
            for text, owner in part.entries():
                inner.insert(text, owner)
            yield from inner.owners()


def _merging(largest: bool, gather: bool) -> Callable[[Owner, Owner], None]:
    """Keeps the better identifier; what copies carry is gathered, or kept for the owner only.

    What the owner carries comes first.  A missing identifier owns a text only
    if no copy has one; of equal identifiers the first one met stays.
    """
    def merge(held: Owner, new: Owner) -> None:
        better = new.ident is not None and (
            held.ident is None or (new.ident > held.ident if largest else new.ident < held.ident))
        if better:
            held.ident = new.ident
        if gather:
            at = len(held.carried)
            held.carried += new.carried
            if better:
                held.carried[0], held.carried[at] = held.carried[at], held.carried[0]
        elif better:
            held.carried = new.carried
        held.copies += new.copies
    return merge


def _local(largest: bool, members: bool, kind: pa.DataType | None = None) -> Callable:
    """One entry per distinct text among a task's rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = count(TaskContext.get().partitionId() << 33)
        trie, held = PatriciaTrie(_merging(largest, members), 1 << 62), 0

        def entries() -> Iterator[pa.RecordBatch]:
            rows = list(trie.owners())
            for i in range(0, len(rows), 1000):
                part = rows[i:i + 1000]
                out = {"text": [t for t, _ in part], "n_bytes": [len(t) for t, _ in part],
                       "hash": pa.array([xxhash.xxh64_intdigest(t) for t, _ in part],
                                        pa.uint64()).view(pa.int64()),
                       "copies": [o.copies for _, o in part],
                       "ident": pa.array([o.ident for _, o in part], ident)}
                if members:
                    out |= {"mark": [next(marks) for _ in part],
                            "members": pa.array([o.carried for _, o in part], pa.list_(ident)),
                            "sha256": [hashlib.sha256(t).hexdigest() for t, _ in part]}
                else:
                    out["row"] = pa.array([o.carried[0] for _, o in part], carried)
                yield pa.RecordBatch.from_pydict(out)

        for piece in pieces(batches):
            ident = piece.schema.field("ident").type
            carried = ident if members else piece.schema.field("row").type
            rows = piece.column("ident" if members else "row").to_pylist()
            for text, i, row in zip(piece.column("text").to_pylist(),
                                    piece.column("ident").to_pylist(), rows, strict=True):
                trie.insert((text or "").encode(), Owner(i, 1, [row]))
            held += piece.nbytes
            if held > TRIE_BYTES // 2:
                yield from entries()
                trie, held = PatriciaTrie(_merging(largest, members), 1 << 62), 0
        yield from entries()
    return run


def _owners(largest: bool, members: bool, budget: int) -> Callable:
    """Resolves one partition; each entry learns its owner, or each owner's row comes out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(_merging(largest, members), budget)
        carry = "mark" if members else "row"
        ident = carried = None
        for piece in pieces(batches):
            ident, carried = piece.schema.field("ident").type, piece.schema.field(carry).type
            for text, i, n, row in zip(*(piece.column(c).to_pylist() for c in (
                    "text", "ident", "copies", carry)), strict=True):
                trie.insert(text, Owner(i, n, [row]))
        part: list[tuple] = []

        def out() -> pa.RecordBatch:
            if not members:
                return pa.RecordBatch.from_pydict({
                    "row": pa.array([r[0] for r in part], carried), "text": [r[-1] for r in part]})
            marks, idents, copies, owns, _ = zip(*part, strict=True)
            return pa.RecordBatch.from_pydict({
                "mark": pa.array(marks, pa.int64()), "keep_id": pa.array(idents, ident),
                "group_size": pa.array(copies, pa.int64()), "owns": pa.array(owns, pa.bool_())})

        for text, o in trie.owners():
            part += [(row, o.ident, o.copies, k == 0, text) for k, row in enumerate(o.carried)]
            if len(part) >= 1000:
                yield out()
                part = []
        if part:
            yield out()
    return run


def duplicate_groups(docs: DataFrame, keep_largest: bool = False,
                     trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """For each document, who owns its text.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id``, ``keep_id`` (smallest identifier with that text, or the
    largest), ``group_size``, ``kept``, ``text_sha256``.  A NULL text equals an
    empty one.  A NULL identifier owns a text only if no copy has another.  Of
    rows that repeat an identifier and its text exactly one is kept.
    """
    rows = docs.select(F.col("doc_id").alias("ident"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    entries = staged(rows.mapInArrow(
        _local(keep_largest, True),
        f"text binary, n_bytes long, hash long, copies long, ident {kind}, mark long, "
        f"members array<{kind}>, sha256 string"), "exact-texts")
    owners = (entries.select("text", "ident", "copies", "mark", "n_bytes", "hash")
              .repartition("n_bytes", "hash")
              .mapInArrow(_owners(keep_largest, True, trie_bytes),
                          f"mark long, keep_id {kind}, group_size long, owns boolean"))
    # A task lists its owner first, so the row that stays is the first of the owning entry.
    return (entries.select("mark", "members", "sha256").join(owners, "mark")
            .select("*", F.posexplode("members").alias("at", "doc_id"))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("owns") & (F.col("at") == 0)).alias("kept"),
                    F.col("sha256").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, keep_largest: bool = False,
                          trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One whole row per distinct text, with all columns of ``docs``."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    row = F.struct(F.struct(*others).alias("others"), F.col("text").isNull().alias("missing"))
    rows = docs.select(F.col("doc_id").alias("ident"), "text", row.alias("row"))
    kinds = [*StructType.fromDDL("text binary, n_bytes long, hash long, copies long").fields,
             rows.schema["ident"], rows.schema["row"]]
    entries = rows.mapInArrow(_local(keep_largest, False), StructType(kinds))
    kept = (entries.repartition("n_bytes", "hash")
            .mapInArrow(_owners(keep_largest, False, trie_bytes),
                        with_columns(rows.select("row"), "text binary")))
    text = F.when(~F.col("row.missing"), F.col("text").cast("string"))
    return kept.select(*[text.alias(c) if c == "text" else F.col(f"row.others.`{c}`").alias(c)
                         for c in docs.columns])
