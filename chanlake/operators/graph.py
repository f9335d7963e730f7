"""Graph jobs over the export: reply threads and the channel forwarding graph.

Iterative algorithms run one distributed step per round and materialize each
round's state with ``checkpoint()`` (to the cluster's checkpoint folder), so
plans and lineage stay short.  Only one scalar per round (a change count or
a rank total) goes to the driver to decide whether to stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.operators.components import connected_components


def _fresh(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


# ------------------------------------------------------------ reply threads
def reply_parents(export: DataFrame) -> DataFrame:
    """Nodes (entity_id, id) with parent id ``r`` when that message exists."""
    nodes = (export.select("entity_id", "id", F.col("reply_to.reply_to_msg_id").alias("r"))
             .groupBy("entity_id", "id").agg(F.min("r").alias("r")))
    ids = nodes.select(F.col("entity_id").alias("_e"), F.col("id").alias("_pid"))
    cond = (F.col("entity_id") == F.col("_e")) & (F.col("r") == F.col("_pid"))
    # Only replies are joined: the others, most rows of a channel, would share one NULL key.
    replies = nodes.where(F.col("r").isNotNull()).join(ids, cond, "left").select(
        "entity_id", "id", F.when(F.col("_pid").isNotNull(), F.col("r")).alias("parent"))
    return replies.unionByName(nodes.where(F.col("r").isNull())
                               .select("entity_id", "id", F.col("r").alias("parent")))


def thread_roots(export: DataFrame) -> DataFrame:
    """Root and depth of every message by pointer jumping.

    Each round every unresolved node jumps to its ancestor's ancestor, so a
    thread of depth d resolves in about log2(d) rounds; every round resolves
    at least one node until only nodes on or leading into a cycle are left,
    which get NULL root and depth.
    """
    p = reply_parents(export)
    state = _fresh(p.select(
        "entity_id", "id",
        F.coalesce("parent", "id").alias("anc"),
        F.when(F.col("parent").isNotNull(), 1).otherwise(0).alias("dist"),
        F.col("parent").isNull().alias("done")))
    pending = state.where(~F.col("done")).count()
    while pending:
        t = state.select(F.col("entity_id").alias("t_e"), F.col("id").alias("t_id"),
                         F.col("anc").alias("t_anc"), F.col("dist").alias("t_dist"),
                         F.col("done").alias("t_done"))
        todo = state.where(~F.col("done"))
        cond = (F.col("entity_id") == F.col("t_e")) & (F.col("anc") == F.col("t_id"))
        stepped = todo.join(t, cond).select(
            "entity_id", "id", F.col("t_anc").alias("anc"),
            (F.col("dist") + F.col("t_dist")).alias("dist"), F.col("t_done").alias("done"))
        state = _fresh(state.where(F.col("done")).unionByName(stepped))
        now = state.where(~F.col("done")).count()
        if now == pending:
            break
        pending = now
    return state.select("entity_id", "id",
                        F.when(F.col("done"), F.col("anc")).alias("root_id"),
                        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"))


def thread_sizes(roots: DataFrame) -> DataFrame:
    return (roots.where(F.col("root_id").isNotNull())
            .groupBy("entity_id", "root_id")
            .agg(F.count(F.lit(1)).alias("thread_size"), F.max("depth").alias("max_depth"))
            .where(F.col("thread_size") >= 2))


def dangling_replies(export: DataFrame) -> DataFrame:
    replies = (export.where(F.col("reply_to.reply_to_msg_id").isNotNull())
               .select("entity_id", "id", F.col("reply_to.reply_to_msg_id").alias("reply_to_msg_id"))
               .distinct())
    ids = export.select(F.col("entity_id").alias("_e"), F.col("id").alias("_i")).distinct()
    cond = (replies["entity_id"] == ids["_e"]) & (replies["reply_to_msg_id"] == ids["_i"])
    return replies.join(ids, cond, "left_anti")


def channel_engagement(export: DataFrame) -> DataFrame:
    per_msg = (export.groupBy("entity_id", "id")
               .agg(F.max(F.col("replies").isNotNull()).alias("has_info"),
                    F.max("replies.replies").alias("n")))
    return (per_msg.groupBy("entity_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if("has_info").alias("with_replies_info"),
                 F.coalesce(F.sum(F.when(F.col("has_info"), F.col("n"))), F.lit(0))
                 .cast("bigint").alias("total_replies"),
                 F.max(F.when(F.col("has_info"), F.col("n"))).alias("max_replies")))


# --------------------------------------------------------- forwarding graph
def forwarded_sources(export: DataFrame) -> DataFrame:
    src = F.col("fwd_from.from_id.channel_id")
    return (export.where(src.isNotNull())
            .groupBy("entity_id", src.alias("source_channel_id"))
            .agg(F.count_distinct("id").alias("forwards")))


def forward_nodes(export: DataFrame) -> DataFrame:
    src = F.col("fwd_from.from_id.channel_id")
    return (export.select(F.col("entity_id").alias("channel_id"))
            .unionByName(export.where(src.isNotNull()).select(src.alias("channel_id")))
            .distinct())


def forward_components(export: DataFrame) -> DataFrame:
    """Connected components of the undirected forwarding graph, with their sizes."""
    edges = (forwarded_sources(export).where(F.col("entity_id") != F.col("source_channel_id"))
             .select(F.col("entity_id").alias("a"), F.col("source_channel_id").alias("b")))
    found = connected_components(edges).withColumnRenamed("node", "channel_id")
    labels = _fresh(forward_nodes(export).join(found, "channel_id", "left").select(
        "channel_id", F.coalesce("component", "channel_id").alias("component_id")))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select("channel_id", "component_id", "component_size")


def forward_pagerank(export: DataFrame, damping: float = 0.85, tol: float = 1e-9,
                     max_rounds: int = 500) -> DataFrame:
    """PageRank with weighted edges and dangling mass spread evenly.

    rank(v) = (1-d)/N + d * (sum_u rank(u) w(u,v) / W(u) + D/N)

    Runs until no rank changes by more than ``tol`` of itself; raises if
    ``max_rounds`` do not suffice.
    """
    nodes = _fresh(forward_nodes(export))
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    w = (forwarded_sources(export).where(F.col("entity_id") != F.col("source_channel_id"))
         .select(F.col("entity_id").alias("u"), F.col("source_channel_id").alias("v"),
                 F.col("forwards").cast("double").alias("w")))
    out_w = w.groupBy("u").agg(F.sum("w").alias("total_w"))
    edges = _fresh(w.join(out_w, "u").select("u", "v",
                                             (F.col("w") / F.col("total_w")).alias("p")))
    has_out = out_w.select(F.col("u").alias("channel_id"), F.lit(False).alias("dangling"))
    rank = _fresh(nodes.join(has_out, "channel_id", "left").select(
        "channel_id", F.coalesce("dangling", F.lit(True)).alias("dangling"),
        F.lit(1.0 / n).alias("rank")))
    dangling = rank.agg(F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0))).first()[0]
    for _ in range(max_rounds):
        base = (1.0 - damping) / n + damping * dangling / n
        contrib = (edges.join(rank.select(F.col("channel_id").alias("u"), "rank"), "u")
                   .groupBy(F.col("v").alias("channel_id"))
                   .agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        value = F.lit(base) + damping * F.coalesce("c", F.lit(0.0))
        new = rank.join(contrib, "channel_id", "left").select(
            "channel_id", "dangling", value.alias("rank"),
            (F.abs(value - F.col("rank")) / value).alias("delta"))
        # Each round reads the previous ranks twice, so every round is
        # checkpointed; one aggregate gives both the change and the dangling mass.
        new = _fresh(new)
        stats = new.agg(F.max("delta"), F.sum(F.when(F.col("dangling"), F.col("rank"))
                                              .otherwise(0.0))).first()
        rank, dangling = new.select("channel_id", "dangling", "rank"), stats[1]
        if stats[0] < tol:
            return rank.select("channel_id", "rank")
    raise RuntimeError(f"ranks still change by {stats[0]:.1e} after {max_rounds} rounds")
