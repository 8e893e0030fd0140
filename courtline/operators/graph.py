"""Graph jobs over players: connected groups, PageRank of wins, Elo ratings.

Connected groups and PageRank are iterative DataFrame jobs: each round is a
join of the edge list with the current per-player values and an aggregation,
checkpointed to the session's checkpoint folder so lineage stays one round
deep and a lost executor repeats at most one round. The loop on the Spark
driver only decides when to stop, from one number per round.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import checkpoint_dir, ship_code

ELO_START = 1500.0
ELO_K = 32.0
ELO_SCALE = 400.0
DAMPING = 0.85


def _checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def player_links(cleaned: DataFrame) -> DataFrame:
    """Undirected links (src, dst) between players who shared a point, both directions."""
    pairs = (
        cleaned.where(F.col("player1_name").isNotNull() & F.col("player2_name").isNotNull())
        .select(F.col("player1_name").alias("src"), F.col("player2_name").alias("dst"))
        .distinct()
    )
    return pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(links: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """(node, component): the smallest node reachable from each node over ``links``,
    which hold both directions.

    In each round a node learns the smallest label among its neighbours, passes
    it on to the node its own label names, and then takes over its label's
    label. Long paths shrink by a constant factor per round, whatever the order
    of names along them. Stops when no label changes; raises if that takes
    more than ``max_rounds``.
    """
    links = _checkpointed(links.select("src", "dst"))
    labels = _checkpointed(links.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")))
    for _ in range(max_rounds):
        nearest = (
            links.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        offers = labels.join(nearest, "node").select(
            F.explode(
                F.array(
                    F.struct("node", F.least("label", "near").alias("label"), F.col("label").alias("old")),
                    F.struct(F.col("label").alias("node"), F.least("label", "near").alias("label"), F.lit(None).alias("old")),
                )
            ).alias("offer")
        )
        lowered = offers.groupBy("offer.node").agg(F.min("offer.label").alias("label"), F.max("offer.old").alias("old"))
        parent = lowered.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        labels = _checkpointed(lowered.join(parent, "label").select("node", F.col("grand").alias("label"), "old"))
        if labels.where("label != old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.drop("old")
    raise RuntimeError(f"connected groups did not settle in {max_rounds} rounds")


def player_graph_components(cleaned: DataFrame) -> DataFrame:
    """Every linked player, its group (smallest name in it) and the group's size."""
    comp = connected_components(player_links(cleaned))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("player"), "component", "component_size")


def win_edges(outcomes: DataFrame) -> DataFrame:
    """(src loser, dst winner, w matches) from outcomes with a winner."""
    return (
        outcomes.where(F.col("winner").isNotNull())
        .groupBy(F.col("loser").alias("src"), F.col("winner").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tol: float = 1e-10,
    max_rounds: int = 300,
    checkpoint_every: int = 5,
) -> DataFrame:
    """PageRank with uniform teleport; nodes without out-edges spread their
    rank evenly over all nodes. Stops when the L1 change of a round is under
    ``tol``.

    Each round's ranks are cached and read by the round's one statistics job;
    every ``checkpoint_every`` rounds they are checkpointed to the shared
    folder, so a lost executor recomputes at most that many rounds."""
    edges = _checkpointed(edges)
    nodes = _checkpointed(
        edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    )
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(0.0))
    out = _checkpointed(edges.groupBy("src").agg(F.sum("w").alias("out")))
    share = edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    share = _checkpointed(share)
    dangling_nodes = _checkpointed(nodes.join(out.withColumnRenamed("src", "node"), "node", "left_anti"))
    ranks = _checkpointed(nodes.withColumn("rank", F.lit(1.0 / n)))
    dangling = ranks.join(dangling_nodes, "node").agg(F.sum("rank")).first()[0] or 0.0
    rounds = 0
    for _ in range(max_rounds):
        incoming = share.join(ranks.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node")).agg(
            F.sum(F.col("rank") * F.col("p")).alias("incoming")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = nodes.join(incoming, "node", "left").select(
            "node", (F.lit(base) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))).alias("rank")
        )
        rounds += 1
        new = _checkpointed(new) if rounds % checkpoint_every == 0 else new.persist()
        stats = (
            new.join(ranks.withColumnRenamed("rank", "old"), "node")
            .join(dangling_nodes.withColumn("is_dangling", F.lit(True)), "node", "left")
            .agg(
                F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                F.sum(F.when(F.col("is_dangling"), F.col("rank")).otherwise(0.0)).alias("dangling"),
            )
            .first()
        )
        if ranks.is_cached:
            ranks.unpersist()
        ranks, dangling = new, stats["dangling"] or 0.0
        if stats["delta"] < tol:
            return ranks
    raise RuntimeError(f"PageRank did not settle in {max_rounds} rounds")


def player_pagerank(outcomes: DataFrame) -> DataFrame:
    return pagerank(win_edges(outcomes)).select(F.col("node").alias("player"), "rank")


ORDER = ["date", "tournament", "round", "player1_name", "player2_name"]


def _replay_elo(batches):
    """Fold matches arriving in replay order (one partition, sorted) into
    ratings; memory holds one rating per player, not the matches."""
    rating: dict[str, float] = {}
    played: dict[str, int] = {}
    for pdf in batches:
        for w, l in zip(pdf["winner"].to_numpy(), pdf["loser"].to_numpy()):
            rw = rating.get(w, ELO_START)
            rl = rating.get(l, ELO_START)
            expected = 1.0 / (1.0 + 10.0 ** ((rl - rw) / ELO_SCALE))
            gain = ELO_K * (1.0 - expected)
            rating[w] = rw + gain
            rating[l] = rl - gain
            played[w] = played.get(w, 0) + 1
            played[l] = played.get(l, 0) + 1
    yield pd.DataFrame(
        {"player": list(rating), "rating": list(rating.values()), "matches": [played[p] for p in rating]}
    )


def player_elo_ratings(outcomes: DataFrame) -> DataFrame:
    """Final Elo rating of every player after replaying matches in order.

    Elo is a sequential fold: each match needs both players' ratings after all
    their earlier matches. Players who never meet, directly or through others,
    never influence each other, so matches are partitioned by connected group
    of the win graph, sorted inside each partition by group and replay order
    (an external sort that spills), and folded as a stream of Arrow batches.
    Groups replay in parallel; one group is one ordered pass whose memory is
    its players' ratings.
    """
    ship_code(outcomes.sparkSession)
    decided = outcomes.where(F.col("winner").isNotNull()).select(*ORDER, "winner", "loser")
    links = decided.select(F.col("winner").alias("src"), F.col("loser").alias("dst"))
    links = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    comp = connected_components(links)
    grouped = decided.join(comp.select(F.col("node").alias("winner"), "component"), "winner")
    ordered = grouped.repartition("component").sortWithinPartitions("component", *ORDER)
    return ordered.select("winner", "loser").mapInPandas(_replay_elo, "player string, rating double, matches long")
