"""Trie of conversations: one node for each distinct beginning that conversations share.

The trie is peeled from its deepest turns.  At each depth, conversations that end there
join the nodes left from below, equal beginnings become one node, and the last turn is
cut off; so counts are summed up while the nodes are being found.  Beginnings that few
distinct conversations share are peeled whole within a task; above them every depth is
one aggregation, which Spark combines before its shuffle, however many share a beginning.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickscope.storage import cut_lineage

# A turn of a path: the digest of the beginning that it completes, and the words of its own text.
_PATH = "path array<struct<node:binary,words:int>>"
_ROOT = b""
_NODE = "node binary, parent binary, depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_WORD = r"[^\x20\x09-\x0D]+"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path): for each conversation the digests of its beginnings, shortest first."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    own = F.struct(F.col("turn"), digest.alias("digest"), F.regexp_count(text, F.lit(_WORD)).alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), own.alias("own"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["own"].dataType).alias("own")))
    ordered = F.sort_array(F.collect_list("own"))  # leaves out null rows; a null turn comes first
    lists = rows.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("turns"))

    def chain(batches):
        for batch in batches:
            paths = []
            for turns in batch.column(1).to_pylist():
                node, path = _ROOT, []
                for turn in turns:
                    node = hashlib.blake2b(node + turn["digest"], digest_size=16).digest()
                    path.append({"node": node, "words": turn["words"]})
                paths.append(path)
            kind = pa.list_(pa.struct([("node", pa.binary()), ("words", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, kind)], ["conv_id", "path"])

    return lists.select("conv_id", F.expr("transform(turns, t -> struct(t.digest, t.words))").alias("turns")).mapInArrow(chain, f"conv_id long, {_PATH}")


def _ids_digests(ended: DataFrame, chunk: int = 50_000) -> DataFrame:
    """(node, ends_sha256) from (node, conv_id): SHA-256 of each node's ids, ascending, with commas between.

    A digest must see its ids in order.  They are sorted and joined in ranges by many
    tasks, so that the task that finishes a node only streams through ready pieces of text.
    """

    def pieces(batches):
        rows = ((n, i) for b in batches for n, i in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        done = []
        for node, own in groupby(rows, itemgetter(0)):
            ids = []
            for _, i in own:
                ids.append(i)
                if len(ids) == chunk:
                    done.append((node, ids[0], ",".join(map(str, ids))))
                    ids = []
            if ids:
                done.append((node, ids[0], ",".join(map(str, ids))))
            if len(done) >= 2000 or len(done[-1][2]) > chunk:
                yield _batch(done, ["node", "first", "ids"], [pa.binary(), pa.int64(), pa.string()])
                done = []
        yield _batch(done, ["node", "first", "ids"], [pa.binary(), pa.int64(), pa.string()])

    def digests(batches):
        rows = ((n, t) for b in batches for n, t in zip(b.column(0).to_pylist(), b.column(2)))
        done = []
        for node, own in groupby(rows, itemgetter(0)):
            state, comma = hashlib.sha256(), b""
            for _, ids in own:
                state.update(comma + ids.as_buffer().to_pybytes())
                comma = b","
            done.append((node, state.hexdigest()))
            if len(done) >= 2000:
                yield _batch(done, ["node", "ends_sha256"], [pa.binary(), pa.string()])
                done = []
        yield _batch(done, ["node", "ends_sha256"], [pa.binary(), pa.string()])

    ordered = ended.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    parts = ordered.mapInArrow(pieces, "node binary, first long, ids string")
    return parts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digests, "node binary, ends_sha256 string")


def _batch(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def peel(sequences: list[dict], top: int) -> list[dict]:
    """All nodes deeper than ``top`` of distinct conversations that share their first ``top`` + 1 turns."""
    ending, nodes, above = defaultdict(list), [], {}
    for s in sequences:
        ending[len(s["path"])].append(s)
    for depth in range(max(ending), top, -1):
        found, above = above, {}
        for s in ending[depth]:
            node = found.setdefault(s["path"][-1]["node"], {"children": [], "path": s["path"], "convs": []})
            node["convs"].append((s["conv_id"], s["n_convs"]))
            node["ends_sha256"] = s["ends_sha256"]
        for key, node in found.items():
            children, last = node["children"], node["path"][-1]
            node |= {
                "node": key, "depth": depth, "parent": node["path"][-2]["node"] if depth > 1 else _ROOT,
                "conv_id": min([c for c, _ in node["convs"]] + [c["conv_id"] for c in children]),
                "n_convs": sum(n for _, n in node["convs"]) + sum(c["n_convs"] for c in children),
                "n_children": len(children), "n_leaves": sum(c["n_leaves"] for c in children) or 1,
            }
            node["saved_tokens"] = (node["n_convs"] - 1) * last["words"] + sum(c["saved_tokens"] for c in children)
            for child in children:
                child["parent_conv_id"] = node["conv_id"]
            if depth > top + 1:
                shorter = node["path"][:-1]
                above.setdefault(shorter[-1]["node"], {"children": [], "path": shorter, "convs": []})["children"].append(node)
            nodes.append(node)
    return nodes


def _peeled_subtrees(sequences: DataFrame, top: int) -> DataFrame:
    """Nodes deeper than ``top``; those just below it also carry the path above them."""
    schema = f"{_NODE}, {_PATH}"
    names = [x.split()[0] for x in schema.split(", ")]
    kinds = [pa.binary(), pa.binary(), pa.int32(), *[pa.int64()] * 6, pa.string(), pa.list_(pa.struct([("node", pa.binary()), ("words", pa.int32())]))]

    def run(batches):
        rows, done = (r for b in batches for r in b.to_pylist()), []
        for _, own in groupby(rows, itemgetter("subtree")):
            for node in peel(list(own), top):
                path = node["path"][:-1] if node["depth"] == top + 1 else None
                done.append((*[node.get(n, _NO_ENDS if n == "ends_sha256" else None) for n in names[:-1]], path))
            if len(done) >= 2000:
                yield _batch(done, names, kinds)
                done = []
        yield _batch(done, names, kinds)

    deep = sequences.where(F.size("path") > top).withColumn("subtree", F.get("path", F.lit(top))["node"])
    return deep.repartition("subtree").sortWithinPartitions("subtree").mapInArrow(run, schema)


def _last_crowded_depth(sequences: DataFrame, most: int) -> int | None:
    """The smallest of the depths 0, 1, 2, 4, ... from which no beginning one turn longer has over ``most`` distinct conversations."""
    longest = sequences.agg(F.max(F.size("path"))).first()[0]
    if not longest:
        return None
    depths = [0, *[2**n for n in range(longest.bit_length()) if 2**n < longest]]
    within = sequences.select("path", F.explode(F.lit(depths)).alias("depth")).where("size(path) > depth")
    sizes = within.groupBy("depth", F.get("path", F.col("depth"))["node"]).count().groupBy("depth").agg(F.max("count").alias("n"))
    crowded = [r.depth for r in sizes.collect() if r.n > most]  # a row for each depth asked for
    return next((d for d in depths if d > max(crowded, default=-1)), longest - 1)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, subtree_limit: int = 256) -> DataFrame:
    """One row for each node of the trie of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; equal ones by digest.  A null role or text counts as empty;
    repeated rows are turns of their own; rows without a conv_id belong to no conversation;
    other columns are ignored.  ``conversations`` may name further ids that have no turns.
    Without any conversation there is no node.

    Columns: conv_id, the smallest member; depth; parent_conv_id; n_convs, members;
    n_children; n_leaves and saved_tokens of the subtree, the latter being the words that
    members need not repeat; ends_sha256, digest of the members that end here.
    Subtrees of up to ``subtree_limit`` distinct conversations are peeled within a task.
    """
    paths = cut_lineage(conversation_paths(turns, conversations))
    end = F.coalesce(F.element_at("path", -1)["node"], F.lit(bytearray(_ROOT)))
    ended = paths.select(F.when(F.size("path") == 0, F.lit(bytearray(_ROOT))).otherwise(end).alias("node"), "conv_id", "path")
    distinct = ended.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("path").alias("path"))
    sequences = cut_lineage(distinct.join(_ids_digests(ended.select("node", "conv_id")), "node"))

    top = _last_crowded_depth(sequences, subtree_limit)
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    if top is None:
        below, top, results = None, 0, []
    else:
        below = cut_lineage(_peeled_subtrees(sequences, top))
        results = [below.where(F.col("depth") > top + 1).select(columns)]
    for depth in range(top, -1, -1):
        ending = sequences.where(F.size("path") == depth).select(
            "path", "conv_id", "n_convs", F.lit(0).alias("child"), F.lit(0).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"), "ends_sha256"
        )
        if below is not None:
            left = below.where(F.col("depth") == depth + 1).select(
                "path", "conv_id", "n_convs", F.lit(1).alias("child"), "n_leaves", "saved_tokens", F.lit(None).cast("string").alias("ends_sha256")
            )
            ending = ending.unionByName(left)
        node = lambda n: F.get("path", F.lit(n))["node"] if n >= 0 else F.lit(bytearray(_ROOT))
        grouped = ending.groupBy(node(depth - 1).alias("node")).agg(
            F.first("path").alias("path"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
            F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("saved"),
            F.coalesce(F.max("ends_sha256"), F.lit(_NO_ENDS)).alias("ends_sha256"),
        )
        words = F.get("path", F.lit(depth - 1))["words"] if depth else F.lit(0)
        found = cut_lineage(grouped.select(
            "node", node(depth - 2).alias("parent") if depth else F.lit(None).cast("binary").alias("parent"), F.lit(depth).alias("depth"),
            "conv_id", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
            (F.col("saved") + (F.col("n_convs") - 1) * words).alias("saved_tokens"), "ends_sha256",
            F.slice("path", 1, max(depth - 1, 0)).alias("path"),
        ))
        if below is not None:
            parents = found.select(F.col("node").alias("parent"), F.col("conv_id").alias("of"))
            children = below.where(F.col("depth") == depth + 1).join(parents, "parent").withColumn("parent_conv_id", F.col("of"))
            results.append(children.select(columns))
        below = found
    results.append(below.select(columns))
    nodes = results[0]
    for more in results[1:]:
        nodes = nodes.unionByName(more)
    return nodes.select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", F.col("n_children").cast("long").alias("n_children"), "n_leaves", "saved_tokens", "ends_sha256"
    )
