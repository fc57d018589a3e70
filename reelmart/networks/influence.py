"""Compute production company influence as weighted PageRank over the co-production network.

The graph is undirected, so PageRank reduces to a symmetric linear system. With ``x`` as a company's rank per unit
of edge weight, it is ``strength * x - DAMPING * (weighted sum of the partners' x) = 1``. The conjugate gradient method
solves it in a fraction of the passes over the edges that power iteration needs for the same accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.networks.companies import coproductions, partner_counts, partner_graph
from reelmart.operators.linear_system import solve
from reelmart.operators.skew import summarise_keys

DAMPING = 0.85
# A value's relative error is at most this tolerance times the mean length of the walks that reach it: about 7 steps,
# or 14 via movie nodes.
TOLERANCE = 2e-5


def influence(links: DataFrame, companies: DataFrame) -> DataFrame:
    """Return each company's partner count and influence score, normalised to a mean of 1."""
    coproduced = coproductions(links, companies)
    ranks = _unscaled_ranks(partner_graph(coproduced))
    # Dangling nodes (companies without partners) redistribute their rank uniformly, which only scales the solution.
    n_ranked, n_companies = (df.agg(F.count("*")).scalar() for df in (ranks, companies))
    scale = (1 - DAMPING) / (1 - DAMPING * (1 - F.try_divide(n_ranked, n_companies)))
    return (
        companies.join(partner_counts(coproduced), "company_id", "left")
        .join(ranks, "company_id", "left")
        .fillna({"n_partners": 0, "rank": 1.0})
        .select("company_id", "n_partners", (F.col("rank") * scale).alias("influence"))
    )


def _unscaled_ranks(graph: DataFrame) -> DataFrame:
    """Solve the PageRank system for the companies that have partners.

    A movie node's x is the mean x of its companies. Each company receives their sum, ``(edge weight + 1) * mean``,
    from the movie node, and the diagonal term cancels the company's own contribution.
    """
    edges = graph.selectExpr(
        "*",
        "int(node.is_movie OR neighbour.is_movie) AS indirect",
        f"{DAMPING}d * (weight + indirect) AS coupling",
    )
    diagonal = F.expr(
        f"sum(IF(node.is_movie, coupling, weight + {DAMPING}d * indirect))"
    )
    node_summary = summarise_keys(
        edges, ["node"], strength=F.sum("weight"), diagonal=diagonal
    )
    solution = solve(
        node_summary.table.selectExpr(
            "node", "diagonal", "double(NOT node.is_movie) AS constant"
        ),
        edges.selectExpr("node", "neighbour", "-coupling AS coefficient"),
        node_summary.spread,
        TOLERANCE,
    )
    company_nodes = solution.join(node_summary.table, "node").where("NOT node.is_movie")
    return company_nodes.selectExpr("node.id AS company_id", "strength * x AS rank")
