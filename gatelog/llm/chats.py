"""Chat logs with cumulative snapshots, collapsed and rendered for training.

A chat is often logged again after each turn, so that most logged
conversations are the beginning of a longer one. Every turn gets a rolling
hash of all turns up to it. A conversation whose last hash is that of an
earlier turn of another one is a snapshot of it and is left out; of equal
conversations the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turns(chats: DataFrame) -> DataFrame:
    """Turns with a hash of role and text; exact repeats of a turn count once.

    A turn that names no conversation is one of its own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    out = chats.select("conv_id", "turn", role.alias("role"), text.alias("text"),
                       F.xxhash64(F.lit(11), role, text).alias("_h1"),
                       F.xxhash64(F.lit(2063), text, role).alias("_h2"))
    alone = F.when(F.col("conv_id").isNull(), F.struct("turn", "_h1", "_h2"))
    return out.withColumn("_alone", alone)


def maximal_conversations(chats: DataFrame) -> DataFrame:
    """Conversations that no other one continues.

    Returns the key columns ``conv_id`` and ``_alone`` with ``n_turns`` and
    ``n_copies`` (equal conversations that it stands for).
    """
    key = ["conv_id", "_alone"]
    turns = _turns(chats).select(*key, "turn", "_h1", "_h2").distinct()
    order = Window.partitionBy(*key).orderBy(F.col("turn").asc_nulls_last(), "_h1", "_h2")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("n_turns", F.row_number().over(order))
    rolling = placed.select(
        *key, "n_turns", F.lead(F.lit(1)).over(order).isNull().alias("_last"),
        *[F.bit_xor(F.xxhash64(F.lit(i), "n_turns", "_h1", "_h2")).over(upto).alias(f"_p{i}")
          for i in (1, 2)]).checkpoint()
    prefix = ["n_turns", "_p1", "_p2"]
    # Copies first: then no hash is frequent on either side of the anti-join.
    whole = rolling.where("_last").groupBy(*prefix).agg(
        F.min(F.struct(F.col("conv_id").isNull().alias("z"), *key)).alias("k"),
        F.count("*").alias("n_copies"))
    continued = rolling.where(~F.col("_last")).select(*prefix).distinct()
    return whole.join(continued, prefix, "left_anti").select("k.conv_id", "k._alone", "n_turns", "n_copies")


def format_chats(chats: DataFrame) -> DataFrame:
    """Render every conversation that no other one continues as one training text.

    ``chats`` has ``conv_id``, ``turn``, ``role`` and ``text``. Returns
    ``conv_id``, ``n_turns``, ``n_copies`` and ``text``, turns in order, each
    as ``<|im_start|>role``, its text and ``<|im_end|>``. Markers that stand
    inside a text are broken up, so a text can't open a turn.

    Null roles and texts count as empty. Exact repeats of a turn count once;
    different turns of one number both stay, ordered by hash, and turns
    without a number come last. A turn without ``conv_id`` is a conversation
    of its own. Other columns are not read; an empty table gives no rows.
    """
    keep = maximal_conversations(chats)
    safe = F.replace(F.col("text"), F.lit("<|"), F.lit("< |"))
    turn = F.concat(F.lit(TURN_START), "role", F.lit("\n"), safe, F.lit(TURN_END + "\n"))
    turns = _turns(chats).select(
        "conv_id", "_alone", F.struct(F.col("turn").isNull().alias("z"), "turn", "_h1", "_h2",
                                      turn.alias("t")).alias("turn"))
    on = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in ("conv_id", "_alone")]
    kept = turns.alias("a").join(keep.alias("b"), on).select("b.*", "turn")
    return (kept.groupBy("conv_id", "_alone", "n_turns", "n_copies")
            .agg(F.array_sort(F.collect_set("turn")).alias("turns"))
            .select("conv_id", "n_turns", "n_copies",
                    F.array_join(F.transform("turns", lambda t: t["t"]), "").alias("text")))
