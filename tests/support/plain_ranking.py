"""Reference implementations of connected components, PageRank and Bradley-Terry using sets and dense matrices."""

from itertools import permutations

import numpy as np


def reference_components(groups) -> dict:
    """Map each node to the smallest node in its component. Nodes in the same group are connected."""
    components = {}
    for group in groups:
        merged = set(group).union(*(components.get(node, ()) for node in group))
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def reference_page_rank(nodes: list, edges: list[tuple]) -> dict:
    node_index = {node: i for i, node in enumerate(nodes)}
    adjacency = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        adjacency[node_index[source], node_index[target]] += weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transitions = adjacency / adjacency.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def reference_strengths(results: list[tuple], prior_games: int) -> list[dict]:
    """Fit Bradley-Terry strengths with Newton's method on all pairwise contests in (field, node, place) results."""
    contests = [
        (a[1], b[1])
        for a, b in permutations(results, 2)
        if a[0] == b[0] and a[2] < b[2]
    ]
    nodes = sorted({node for contest in contests for node in contest})
    wins = np.zeros((len(nodes) + 1, len(nodes) + 1))
    wins[-1, :-1] = wins[:-1, -1] = prior_games
    for winner, loser in contests:
        wins[nodes.index(winner), nodes.index(loser)] += 1

    games = wins + wins.T
    log_strengths = np.zeros(len(wins))
    for _ in range(40):
        win_probs = 1 / (1 + np.exp(log_strengths[None, :] - log_strengths[:, None]))
        curvature = games * win_probs * (1 - win_probs)
        hessian = np.diag(curvature.sum(axis=1)) - curvature
        log_strengths[:-1] += np.linalg.solve(
            hessian[:-1, :-1], (wins - games * win_probs).sum(axis=1)[:-1]
        )
    return [
        {
            "node": node,
            "contests": int(games[i, :-1].sum()),
            "wins": int(wins[i, :-1].sum()),
            "strength": float(np.exp(log_strengths[i])),
        }
        for i, node in enumerate(nodes)
    ]
