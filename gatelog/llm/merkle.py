"""Merkle manifest of a dataset: one root digest, and for every row a proof that leads to it.

Rows are leaves. Each group of them (a language, say) forms a tree whose top
is the group's subroot, and the subroots form a last tree whose top is the
root. While a level has several nodes, every two neighbours become the digest
of their own; a last one without a neighbour is digested alone.

A tree is built by rolling up the binary digits of the rows' ranks: rows are
grouped by all digits but the last, then by all but the last two, and so on,
each time nesting the child structs in their parent. A block of ``2**DIGITS``
rows becomes one nested struct this way, without a further shuffle, since all
groupings keep the block together. The tops of the blocks are ranked rows
again. On the way back every block meets the steps from its own top to the
root and unfolds into one proof per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatelog.llm.linking import ranked

#: Binary digits of the rank that one nested struct covers: blocks of 256 nodes.
DIGITS = 8


def digest(*parts: Column | str) -> Column:
    """Lower-case hex SHA-256 of the parts, joined; other digests enter as their hex text."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column | str) -> Column:
    """Digest of a row: each value as its UTF-8 length, ``:`` and its text, or ``-`` if null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def fold(leaf: Column | str, steps: Column | str) -> Column:
    """The root that a leaf's digest leads to by the steps of a proof."""
    return F.aggregate(steps, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda below, step: digest(step["left"], below, step["right"]))


def siblings(steps: Column | str) -> Column:
    """Digests of the siblings in a proof, joined from the leaf's level to the root's."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["left"], step["right"])), "")


def _joined(level: int) -> Column:
    """Whether the nodes of this level of a tree of ``n`` still have to be joined."""
    return F.col("n") > (1 << level)


def _roll_up(nodes: DataFrame) -> DataFrame:
    """One row per ``tree`` and ``block`` of ranks, with the nested ``node`` at its top.

    ``nodes`` has ``tree``, ``n``, ``rank``, ``digest`` and what the proof of
    a node must carry, ``item``.
    """
    digits = [f"_d{i}" for i in range(DIGITS)]
    rolled = nodes.select(
        "tree", "n", F.shiftright("rank", DIGITS).alias("block"), F.struct("digest", "item").alias("node"),
        *[F.shiftright("rank", i).bitwiseAND(1).cast("int").alias(d) for i, d in enumerate(digits)])
    rolled = rolled.repartition("tree", "block")
    for level, digit in enumerate(digits):
        pair = F.array_sort(F.collect_list(F.struct(F.col(digit).alias("digit"), "node")))
        rolled = rolled.groupBy("tree", "block", "n", *digits[level + 1:]).agg(pair.alias("below"))
        top = F.when(_joined(level), digest(F.array_join("below.node.digest", ""))).otherwise(
            F.col("below")[0]["node"]["digest"])
        rolled = rolled.withColumn("node", F.struct(top.alias("digest"), "below")).drop("below")
    return rolled


def _proofs(node: Column, level: int, steps: list[Column]) -> Column:
    """Array of every node under ``node``, each with its steps up to the block's top."""
    if not level:
        return F.array(F.struct(node["item"].alias("item"), node["digest"].alias("digest"), F.filter(
            F.array(*steps), lambda step: step.isNotNull()).alias("steps")))

    def unfold(child: Column, at: Column) -> Column:
        left = F.when(at == 1, node["below"][0]["node"]["digest"]).otherwise("")
        right = F.when(at == 0, F.get(node["below"], F.lit(1))["node"]["digest"])
        step = F.when(_joined(level - 1), F.struct(left.alias("left"), F.coalesce(right, F.lit("")).alias("right")))
        return _proofs(child["node"], level - 1, [step, *steps])

    return F.flatten(F.transform(node["below"], unfold))


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Nested blocks of every round until each tree has one node, and those nodes."""
    rounds = []
    while True:
        blocks = _roll_up(nodes).checkpoint()
        rounds.append(blocks)
        nodes = blocks.select("tree", F.ceil(F.col("n") / (1 << DIGITS)).alias("n"), F.col("block").alias("rank"),
                              F.col("node.digest").alias("digest"),
                              F.struct("tree", "block").alias("item"))
        if nodes.where("n > 1").isEmpty():
            return rounds, nodes


def _unfold(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """``item``, ``digest`` and ``above`` of the lowest nodes, from those of the trees' tops.

    ``above`` (the column) holds the steps to the root, the subroot and the root.
    """
    for blocks in reversed(rounds):
        # A block and the steps above it become one row by grouping.
        met = blocks.unionByName(above, allowMissingColumns=True).groupBy("tree", "block").agg(
            *[F.first(c, ignorenulls=True).alias(c) for c in ("n", "node", "above")])
        up = F.col("above")
        above = met.select(up.alias("_up"), F.explode(_proofs(F.col("node"), DIGITS, [])).alias("_p")).select(
            F.col("_p.item").alias("item"), F.col("_p.digest").alias("digest"),
            F.struct(F.concat("_p.steps", "_up.steps").alias("steps"), "_up.subroot", "_up.root").alias("above"))
        if blocks is not rounds[0]:
            above = above.select("item.*", "above")
    return above


def manifest(rows: DataFrame, columns: Sequence[str], id_col: str, group_col: str,
             carry: Sequence[str] = ()) -> DataFrame:
    """Digest of every row, of its group and of all rows, with a proof for each row.

    Returns one row per row of ``rows``: ``id_col``, the columns in ``carry``,
    ``leaf`` (digest of ``columns``), ``subroot`` (of the rows with the same
    ``group_col``), ``root`` and ``steps``, the proof: from the leaf's level to
    the root's, the digest to its left and to its right, one or both empty.
    :func:`fold` gets from a leaf to the root by them.

    Leaves ascend by id in their group, nulls first, and equal ids by their
    digests, so repeated rows are leaves of their own and the root depends on
    the rows alone, not on how they are stored. Groups ascend by the bytes of
    their text, null first. An empty table gives no rows. Columns that are not
    named are not read.
    """
    # Null sorts before any text, also before an empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(
        tree.alias("tree"), F.col(id_col).alias("_id"), leaf_digest(*columns).alias("digest"),
        F.struct(F.col(id_col).alias("id"), F.struct(F.lit(0).alias("_none"), *carry).alias("carried"))
        .alias("item")).checkpoint()
    rounds, tops = _grow(ranked(leaves, ["tree"], ["_id", "digest"]).drop("_id"))
    groups = tops.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("_group"),
                         "item")
    last, root = _grow(ranked(groups, ["tree"], ["_group"]).drop("_group"))
    no_steps = F.array().cast("array<struct<left string, right string>>")
    above = root.select("item.*", F.struct(no_steps.alias("steps"), F.lit(None).cast("string").alias("subroot"),
                                           F.col("digest").alias("root")).alias("above"))
    subroots = _unfold(last, above).select(
        "item.tree", "item.block",
        F.struct("above.steps", F.col("digest").alias("subroot"), "above.root").alias("above"))
    proofs = _unfold(rounds, subroots)
    return proofs.select(F.col("item.id").alias(id_col), *[F.col(f"item.carried.{c}").alias(c) for c in carry],
                         F.col("digest").alias("leaf"), "above.subroot", "above.root", "above.steps")
