"""Traverse the data dictionary's links to roll up hierarchies and resolve renamed series to their current name.

The link graph may be of any depth and may contain cycles. Every traversal uses pointer jumping, so a chain of a
million links takes twenty iterations, and keeps at most one row per node, or per node and date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridseries.operators.ordered import keep_first
from gridseries.operators.tidy.rows import deduplicate_figures, filter_valid_rows
from gridseries.storage.workspace import materialize, materialize_measured


def find_cycle_members(links: DataFrame) -> DataFrame:
    """Return each ``name`` on a cycle in ``links`` (name, target), with the cycle's smallest name as ``cycle``."""
    pointers = links.selectExpr("name", "target", "name AS cycle")
    prev_node_count = None
    while True:
        # Prune a node once its pointer passes the end of the chain, or once no pointer targets it.
        referenced = pointers.join(
            pointers.selectExpr("target AS name"), "name", "left_semi"
        )
        next_hops = pointers.selectExpr(
            "name AS target", "target AS beyond", "cycle AS cycle_beyond"
        )
        advanced = referenced.join(next_hops, "target").selectExpr(
            "name",
            "beyond AS target",
            "least(cycle, cycle_beyond) AS cycle",
            "cycle_beyond < cycle AS lowered",
        )
        pointers, counts = materialize_measured(
            advanced, names=F.count("*"), lowered=F.count_if("lowered")
        )
        if counts["names"] in (0, prev_node_count) and not counts["lowered"]:
            return pointers.select("name", "cycle")
        prev_node_count = counts["names"]


def compute_subtree_sums(amounts: DataFrame, links: DataFrame) -> DataFrame:
    """Sum ``amounts`` over each node and its descendants, per ``name`` and ``date``. ``links`` must be acyclic.

    After k iterations, a node holds the amounts fewer than 2**k levels below it. Adding the sums of the nodes exactly
    2**k levels below doubles that depth without ever enumerating a node's ancestors.
    """
    measures = [name for name in amounts.columns if name not in ("name", "date")]

    def sum_measures(df: DataFrame) -> DataFrame:
        return df.groupBy("name", "date").agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    sums = sum_measures(amounts)
    while True:
        links, counts = materialize_measured(links, links=F.count("*"))
        if not counts["links"]:
            return sums
        node_and_ancestor = F.explode(F.array_compact(F.array("name", "target")))
        sums = materialize(
            sum_measures(
                sums.join(links, "name", "left").withColumn("name", node_and_ancestor)
            )
        )
        next_hops = links.selectExpr("name AS target", "target AS beyond")
        links = links.join(next_hops, "target").selectExpr("name", "beyond AS target")


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``name`` to its final ``target`` and the ``hops`` to it. Chains that reach a cycle are dropped."""
    chains = links.selectExpr("name", "target", "1L AS hops", "false AS ended")
    prev_unresolved_count = None
    while True:
        next_hops = chains.selectExpr(
            "name AS target",
            "target AS beyond",
            "hops AS more_hops",
            "ended AS ends_beyond",
        )
        advanced = chains.filter("NOT ended").join(next_hops, "target", "left")
        advanced = advanced.selectExpr(
            "name",
            "coalesce(beyond, target) AS target",
            "hops + coalesce(more_hops, 0) AS hops",
            "coalesce(ends_beyond, true) AS ended",
        )
        chains, counts = materialize_measured(
            chains.filter("ended").unionByName(advanced),
            open=F.expr("count_if(NOT ended)"),
        )
        # Each iteration resolves at least one remaining finite chain. If none resolves, the rest all reach a cycle.
        if counts["open"] in (0, prev_unresolved_count):
            return chains.filter("ended").drop("ended")
        prev_unresolved_count = counts["open"]


def roll_up_hierarchy(tidy: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Recompute every total, per date, from the leaf series of its hierarchy."""
    parent_links = dictionary.filter("parent_indicator IS NOT NULL").selectExpr(
        "indicator", "parent_indicator AS name"
    )
    parents = parent_links.selectExpr("name AS indicator").distinct()
    leaves = parent_links.join(parents, "indicator", "left_anti")
    internal_links = parent_links.join(parents, "indicator", "left_semi").selectExpr(
        "indicator AS name", "name AS target"
    )
    cycles = find_cycle_members(internal_links)

    def collapse_cycles(df: DataFrame, column: str) -> DataFrame:
        """Replace cycle members in ``column`` with the cycle's smallest name, since they all share the same leaves."""
        labelled = df.join(cycles.withColumnRenamed("name", column), column, "left")
        return labelled.withColumn(column, F.coalesce("cycle", column)).drop("cycle")

    leaves = collapse_cycles(leaves, "name")
    leaf_figures = (
        deduplicate_figures(tidy)
        .join(leaves, "indicator")
        .selectExpr("name", "date", "value AS leaf_sum", "1 AS n")
    )
    # Add one null-date row per leaf so that the same rollup also counts the leaves.
    amounts = leaf_figures.unionByName(
        leaves.selectExpr("name", "1 AS n"), allowMissingColumns=True
    )
    sums = compute_subtree_sums(
        amounts,
        collapse_cycles(internal_links.join(cycles, "name", "left_anti"), "target"),
    )
    leaf_counts = sums.filter("date IS NULL").selectExpr("name", "n AS n_leaves")
    member_leaf_counts = leaf_counts.join(
        cycles.selectExpr("cycle AS name", "name AS member"), "name", "left"
    )
    return (
        sums.filter("date IS NOT NULL")
        .join(member_leaf_counts, "name")
        .selectExpr(
            "coalesce(member, name) AS indicator",
            "date",
            "leaf_sum",
            "n AS n_reporting",
            "n_leaves",
        )
    )


def splice_renamed_series(tidy: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Merge renamed series under their current name. On overlapping dates, prefer the name fewest hops from it."""
    rename_links = dictionary.filter("replaced_by IS NOT NULL").selectExpr(
        "indicator AS name", "replaced_by AS target"
    )
    resolved = (
        filter_valid_rows(tidy)
        .withColumnRenamed("indicator", "name")
        .join(resolve_link_chains(rename_links), "name", "left")
    )
    renamed = resolved.selectExpr(
        "coalesce(target, name) AS indicator",
        "date",
        "value",
        "name AS reported_as",
        "CAST(coalesce(hops, 0) AS int) AS hops",
        "row_id",
    )
    return keep_first(renamed, ["indicator", "date"], ["hops", "row_id"]).drop("row_id")
