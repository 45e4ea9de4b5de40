"""Graph analytics: linked client groups, distance to the blacklist, and card-terminal risk propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.text import card_number
from nightledger.operators import graph
from nightledger.operators.blacklist import with_blacklisted
from nightledger.operators.skew import Lookup, Profile, join_evenly
from nightledger.runtime import materialize

RISK_DAMPING = 0.85
RISK_ITERATIONS = 20


def find_linked_client_groups(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Assign each client to a connected component in the graph of shared passports and phones."""
    star_edges = graph.find_shared_hubs(_build_contact_edges(clients)).select(
        "node", "first_member"
    )
    components = graph.connected_components(star_edges).toDF("client_id", "component")
    members = materialize(
        with_blacklisted(clients.select("client_id", "passport_num"), blacklist)
        .groupBy("client_id")
        .agg(F.bool_or("blacklisted").alias("blacklisted"))
        .join(components, "client_id", "left")
        .withColumn("component", F.coalesce("component", "client_id"))
    )
    groups = members.groupBy("component").agg(
        F.min("client_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_if("blacklisted").alias("blacklisted_members"),
    )
    return join_evenly(members, groups, "component").drop("component", "blacklisted")


def compute_blacklist_distance(
    clients: DataFrame, accounts: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Count the hops from a client to the nearest blacklisted client via shared passports, phones or accounts."""
    account_edges = accounts.selectExpr(
        "client AS node", "'account:' || account_num AS hub"
    )
    matched_edges = join_evenly(
        account_edges,
        clients.selectExpr("client_id AS node").distinct(),
        "node",
        "left_semi",
    )
    memberships = _build_contact_edges(clients).union(matched_edges)
    sources = (
        with_blacklisted(clients, blacklist).filter("blacklisted").select("client_id")
    )
    return graph.find_nearest_sources(memberships, sources).toDF(
        "client_id", "hops", "nearest_source"
    )


def _build_contact_edges(clients: DataFrame) -> DataFrame:
    hubs_expr = "explode(array('passport:' || passport_num, 'phone:' || phone)) AS hub"
    return clients.selectExpr("client_id AS node", hubs_expr).filter("hub IS NOT NULL")


def propagate_risk(facts: DataFrame) -> DataFrame:
    """Score cards and terminals with personalized PageRank, seeded from the cards with confirmed fraud."""
    edge_profile = Profile.stored(
        facts.select(card_number().alias("card"), "terminal", "fraud_label")
        .dropna(subset=["card", "terminal"])
        .groupBy("card", "terminal")
        .agg(F.expr("bool_or(fraud_label <=> 1) AS confirmed")),
        spread_by=["card", "terminal"],
    )
    nodes = materialize(
        edge_profile.table.unpivot("confirmed", ["card", "terminal"], "kind", "node_id")
        .groupBy("kind", "node_id")
        .agg(
            F.expr("count(*) AS degree"),
            F.expr("kind = 'card' AND bool_or(confirmed) AS is_source"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    counts = nodes.selectExpr(
        "count(*)", "count_if(is_source)", "count_if(kind = 'terminal')"
    )
    node_count, source_count, terminal_count = counts.first()
    seeds = nodes.filter("is_source").select(
        "node", F.lit(1 / max(source_count, 1)).alias("base")
    )
    edges = _build_indexed_edges(edge_profile, nodes, node_count)
    scores = graph.compute_bipartite_pagerank(
        edges, seeds, node_count, RISK_DAMPING, RISK_ITERATIONS, terminal_count
    )
    return nodes.join(scores, "node", "left").selectExpr(
        "kind", "node_id", "coalesce(score, 0D) AS score"
    )


def _build_indexed_edges(
    edge_profile: Profile, nodes: DataFrame, node_count: int
) -> DataFrame:
    """Replace each endpoint's string key with its numeric id and degree, as strings would slow every iteration."""
    edges = edge_profile.table
    for kind, side in (("card", "near"), ("terminal", "far")):
        endpoints = nodes.filter(F.col("kind") == kind).selectExpr(
            "node_id", f"node AS {side}", f"degree AS {side}_degree"
        )
        edges = edge_profile.join(
            edges, kind, Lookup(endpoints, "node_id", node_count)
        ).drop("node_id")
    return edges.drop(*edge_profile.table.columns)


def find_compromised_terminals(facts: DataFrame, window_days: int) -> DataFrame:
    """Count, per terminal, the cards whose first confirmed fraud occurred within ``window_days`` after using it.

    A skimming terminal has many more such cards than expected. ``z_score`` measures the excess in standard
    deviations, relative to a random sample of cards. Use on the day of the fraud is excluded. A fraudulent
    transaction counts even if its own terminal is unknown.
    """
    usage = Profile.stored(
        facts.select(
            card_number().alias("card"),
            "terminal",
            F.to_date("trans_date").alias("day"),
            "fraud_label",
        )
        .dropna(subset=["card", "day"])
        .groupBy("card", "terminal", "day")
        .agg(F.expr("bool_or(fraud_label = 1) AS confirmed")),
        spread_by=["terminal", "day"],
    )
    first_frauds = (
        usage.table.filter("confirmed")
        .groupBy(F.expr("card AS victim"))
        .agg(F.expr("min(day) AS defrauded"))
    )
    terminal_counts = materialize(
        usage.join(
            usage.table.dropna(subset="terminal"),
            "card",
            Lookup.stored(first_frauds, "victim"),
        )
        .groupBy("terminal", "card")
        .agg(
            F.bool_or(F.datediff("defrauded", "day").between(1, window_days)).alias(
                "followed"
            )
        )
        .groupBy("terminal")
        .agg(
            F.count("*").alias("cards"), F.count_if("followed").alias("defrauded_cards")
        )
    )
    overall_rate = terminal_counts.selectExpr(
        "sum(defrauded_cards) / sum(cards)"
    ).scalar()
    return terminal_counts.withColumn("rate", overall_rate).selectExpr(
        "* EXCEPT (rate)",
        "cards * rate AS expected_cards",
        "try_divide(defrauded_cards - cards * rate, sqrt(cards * rate * (1 - rate))) AS z_score",
    )
