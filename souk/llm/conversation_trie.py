"""How much conversations share their first turns: a prefix trie over all of them, with totals.

The trie is built as a van Emde Boas layout is: cut at half depth, recursively. Each
prefix that ends at a cut is named by a digest of the cut before it and the turns
between, so every task names the prefixes of its own conversations and equal prefixes get
equal names everywhere. Each cut parts an upper trie from the lower tries that hang on
it. Totals of subtrees go the other way: the lower tries of the smallest cuts are
summed first, and each sum is grafted onto all nodes of the upper path that it hangs on. That
takes as many rounds as the greatest depth has binary digits, not one per turn.

Turns are short digests from the first step on, and nodes are summed on each task before they
are exchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from souk.llm.lookups import look_up
from souk.session import job_dir

ROOT = bytes(16)
#: Ids joined in one row before they are hashed.
IDS_IN_A_ROW = 50_000


def _digest(*parts: bytes) -> bytes:
    return hashlib.blake2b(b"".join(parts), digest_size=16).digest()


def half_depth_names(turns: list[bytes]) -> list[bytes]:
    """Names of the prefixes of 1, 2, ... turns.

    A prefix of d turns, with 2**k the largest power that divides d, ends the upper half of
    a trie of depth 2**(k+1). It is named by the prefix that this trie hangs on and
    the 2**k turns since.
    """
    names = [ROOT]
    for depth in range(1, len(turns) + 1):
        half = depth & -depth
        names.append(_digest(names[depth - half], *turns[depth - half:depth]))
    return names[1:]


def _graft_path(names: list[bytes], depth: int) -> list[bytes]:
    """The upper path that the lower trie with top nodes at ``depth`` hangs on."""
    above = depth - 1
    return names[above - (above & -above):above] if above else []


@F.arrow_udf(ArrayType(StructType([
    StructField("name", BinaryType()), StructField("parent", BinaryType()), StructField("depth", IntegerType()),
    StructField("chars", LongType()), StructField("graft", ArrayType(BinaryType()))])))
def _path(turns: pa.Array) -> pa.Array:
    """The nodes on the path of each conversation, from digests and lengths of its turns."""
    rows = []
    for said in turns.to_pylist():
        names = half_depth_names([t["digest"] for t in said])
        rows.append([{"name": names[k], "parent": names[k - 1] if k else ROOT, "depth": k + 1,
                      "chars": said[k]["chars"], "graft": _graft_path(names, k + 1)} for k in range(len(said))])
    return pa.array(rows, pa.list_(pa.struct([
        ("name", pa.binary()), ("parent", pa.binary()), ("depth", pa.int32()), ("chars", pa.int64()),
        ("graft", pa.list_(pa.binary()))])))


def gather_turns(rows: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) as one row a conversation: (conv_id, turns of role and text).

    Turns are in order of turn, null first, then role and text. A null role or text is empty. Rows
    without a conv_id are left out.
    """
    turn = F.struct(F.col("turn").isNotNull().alias("given"), "turn",
                    F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (name, id) as runs of ids that end in the same node."""
    for batch in batches:
        names, ids = (c.to_pylist() for c in batch.columns)
        first = 0
        rows = []
        for k in range(1, len(ids) + 1):
            if k == len(ids) or names[k] != names[first] or k - first == IDS_IN_A_ROW:
                rows.append((names[first], ids[first], ",".join(map(str, ids[first:k]))))
                first = k
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.binary(), pa.int64(), pa.string()), strict=True)], ["name", "first", "ids"])


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of ids as one digest a node; only one run is held at a time."""
    node, digest = None, None

    def result(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                           pa.array([r[1] for r in rows], pa.string())], ["name", "ends_sha256"])

    for batch in batches:
        done = []
        for name, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if name == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(ids.encode())
        yield result(done)
    if node is not None:
        yield result([(node, digest.hexdigest())])


def _ends(paths: DataFrame) -> DataFrame:
    """(name, ends_sha256) of the nodes where conversations end."""
    runs = (paths.select("end", "conv_id").repartitionByRange("end", "conv_id")
            .sortWithinPartitions("end", "conv_id").mapInArrow(_join_ids, "name binary, first long, ids string"))
    return (runs.repartition("name").sortWithinPartitions("name", "first")
            .mapInArrow(_hash_ids, "name binary, ends_sha256 string"))


def _step(depth: str) -> Column:
    """Largest power of two that divides the depth of the cut above a node; 0 for the top of all."""
    above = F.col(depth) - 1
    return above.bitwiseAND(-above)


def _subtree_totals(own: DataFrame, deepest: int, folder: str) -> DataFrame:
    """(name, leaves, saved) that lower tries add to the nodes above them."""
    spark = own.sparkSession
    grafts = spark.createDataFrame([], "name binary, depth int, leaves long, saved long")
    half = 1
    while half < deepest:
        gained = grafts.where(_step("depth") == half).groupBy("name").agg(
            F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
        tops = own.where(_step("depth") == half).join(gained, "name", "left")
        tries = tops.groupBy("graft", "depth").agg(
            F.sum(F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("leaves"),
            F.sum(F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved"))
        tries.select(F.posexplode("graft").alias("k", "name"), "depth", "leaves", "saved").select(
            "name", (F.col("depth") - half + F.col("k")).alias("depth"), "leaves", "saved").write.mode(
            "overwrite").parquet(f"{folder}/half={half}")
        grafts = grafts.unionAll(spark.read.schema(grafts.schema).parquet(f"{folder}/half={half}"))
        half *= 2
    return grafts.groupBy("name").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))


def _short(turn: Column) -> Column:
    """Digest and length of a turn; the length of the role parts it from the text."""
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    whole = F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text)
    return F.struct(F.unhex(F.substring(F.sha2(whole.cast("binary"), 256), 1, 32)).alias("digest"),
                    F.char_length(text).cast("long").alias("chars"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns, from (conv_id, turns of role and text).

    Columns: conv_id (smallest conversation that starts so), depth, parent_conv_id (null at the
    root), n_convs, n_children, n_leaves (nodes without children in the subtree), saved_tokens (characters
    that reuse of the subtree's prefixes saves: those of each node's last text, times its conversations but one)
    and ends_sha256 (digest of the ids that end here, ascending, joined by commas).
    The root has no turns and stands for all conversations, those without turns too; a
    null list of turns is an empty one. ``conv_id`` must be unique. No conversations, no rows.
    """
    spark = conversations.sparkSession
    folder = job_dir(spark, "conversation-trie", fresh=True)
    said = F.transform(F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType)), _short)
    paths = conversations.select("conv_id", _path(said).alias("path"))
    paths.withColumn("end", F.coalesce(F.try_element_at("path", F.lit(-1))["name"], F.lit(ROOT))).write.parquet(
        f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")
    first = paths.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).first()

    nodes = paths.select("conv_id", F.explode("path").alias("node")).select("conv_id", "node.*").groupBy(
        "name", "parent", "depth", "chars", "graft").agg(F.min("conv_id").alias("conv_id"),
                                                         F.count(F.lit(1)).alias("n_convs"))
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    children = nodes.groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    own = nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own.withColumn("leaves", (F.col("n_children") == 0).cast("long")).withColumn(
        "saved", (F.col("n_convs") - 1) * F.col("chars")).write.parquet(f"{folder}/own")
    own = spark.read.parquet(f"{folder}/own")

    total, deepest, leaves, saved, tops = own.agg(
        F.count(F.lit(1)), F.max("depth"), F.sum("leaves"), F.sum("saved"),
        F.count_if(F.col("depth") == 1)).first()
    more = _subtree_totals(own, deepest or 0, f"{folder}/grafts")
    parents = own.where("n_children > 0").select(
        F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("rows"))
    below = look_up(own.join(more, "name", "left"), parents, ["parent"], "rows", total, "name").select(
        "name", "conv_id", "depth", F.when(F.col("depth") == 1, first["conv_id"]).otherwise(
            F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
        (F.col("leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"))
    top = [] if first["conv_id"] is None else [
        (bytearray(ROOT), first["conv_id"], 0, None, first["n_convs"], tops, leaves or 1, saved or 0)]
    trie = below.unionAll(spark.createDataFrame(top, below.schema)).join(_ends(paths), "name", "left")
    return trie.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
        F.col("parent_conv_id").cast("long").alias("parent_conv_id"), "n_convs",
        F.col("n_children").cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"))
