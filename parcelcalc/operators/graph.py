"""Connected components of customer numbers linked through shared shipments.

A shipment scanned under one customer number and announced by another links
the two.  Instead of linking every pair of texts of a shipment, each text is
linked to the shipment's smallest text: a star has the same connectivity and
at most one edge per text.  Components are found by contracting linked nodes
until no link is left.  Each round is checkpointed to the shared folder, so the
lineage stays short and a lost executor does not recompute earlier rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcalc.functions import strip_text


def shipment_texts(scan_events: DataFrame, announcements: DataFrame) -> DataFrame:
    """Distinct (shipment, trimmed customer text) pairs; NULL and empty texts are dropped."""
    texts = scan_events.select(F.col("sendungs_code").alias("code"), strip_text("auftraggeber_ekp").alias("node")).unionAll(
        announcements.select(F.col("shipment_code").alias("code"), strip_text("ekp_no").alias("node"))
    )
    return texts.filter(F.col("node").isNotNull() & (F.col("node") != "")).distinct()


def star_edges(texts: DataFrame) -> DataFrame:
    """Edges (``src``, ``dst``) linking each text to its shipment's smallest text.

    The smallest text per shipment is a partial aggregation joined back on
    the shipment code, so a shipment with very many texts is split across
    tasks instead of being sorted in one window partition.  Shipments with a
    single text link nothing and are left out before the join.
    """
    hubs = texts.groupBy("code").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last").drop("last")
    hub = texts.join(hubs, "code")
    return hub.filter(F.col("node") != F.col("hub")).select(F.col("node").alias("src"), F.col("hub").alias("dst")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Component label (the smallest node) of every node of ``edges`` (``src``, ``dst``).

    In every round each node moves to that of itself and its neighbours which comes first,
    and links within a node vanish.  First is the smallest one in the first round, which
    settles stars around their smallest node at once, and then one in a random order.  So
    each round leaves only a part of the nodes and links, also of a long chain or a large
    clique, and all rounds together cost little more than the first.  Afterwards the moves are followed from the last round
    back to the first.  Each round's links are checkpointed; moves are an aggregation of
    them, with one row per node.
    """
    links = edges.filter("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct().checkpoint()
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        order = F.xxhash64("node", F.lit(len(rounds))) if rounds else F.lit(0)
        ends = links.select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e"))
        near = ends.select(F.col("e.src").alias("from"), F.explode(F.array("e.src", "e.dst")).alias("node"))
        moves = near.groupBy("from").agg(F.min(F.struct(order.alias("order"), "node")).alias("first")).select("from", F.col("first.node").alias("to"))
        rounds.append(moves)
        links = (
            links.join(moves.toDF("src", "a"), "src")
            .join(moves.toDF("dst", "b"), "dst")
            .filter("a != b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct()
            .checkpoint()
        )
    if not rounds:
        return links.select(F.col("src").alias("node"), F.col("dst").alias("label"))
    found = rounds.pop()
    while rounds:
        # A node that no link is left of stays where it is.
        found = rounds.pop().join(found.toDF("to", "last"), "to", "left").select("from", F.coalesce("last", "to").alias("to"))
    found = found.checkpoint()
    return found.join(found.groupBy("to").agg(F.min("from").alias("label")), "to").select(F.col("from").alias("node"), "label")


def component_sizes(labels: DataFrame) -> DataFrame:
    """(``kunde``, ``komponente``, ``groesse``) for every labelled node.

    Sizes are counted per label with partial aggregation and joined back to the
    labels; the counts have one row per label, so the labels' side of a giant
    component can be split across tasks.
    """
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("groesse"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("kunde"), F.col("label").alias("komponente"), "groesse"
    )
