"""Brute-force reference implementations of the iterative analyses, based on their definitions."""

import statistics
from collections import defaultdict
from fractions import Fraction


def sum_by_key(pairs):
    """Sum (key, amount) pairs by key using exact arithmetic, treating None as 0."""
    sums = defaultdict(Fraction)
    for key, amount in pairs:
        sums[key] += Fraction(amount or 0)
    return sums


def positive_sums_by_key(pairs):
    return {key: amount for key, amount in sum_by_key(pairs).items() if amount > 0}


def page_rank(edges, iterations):
    """Return the PageRank score of each node, given edge weights keyed by (source, target)."""
    nodes = {node for edge in edges for node in edge}
    out_weights = sum_by_key((source, weight) for (source, _), weight in edges.items())
    transitions = {
        (a, b): float(weight / out_weights[a]) for (a, b), weight in edges.items()
    }
    transitions |= {
        (a, b): 1 / len(nodes) for a in nodes - set(out_weights) for b in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(nodes, 0.0)
        for (source, target), probability in transitions.items():
            contributions[target] += scores[source] * probability
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def complexity(exports, iterations):
    """Return (diversity, complexity) for each state, given exports keyed by (state, product)."""
    state_totals = sum_by_key((state, amount) for (state, _), amount in exports.items())
    product_totals = sum_by_key(
        (product, amount) for (_, product), amount in exports.items()
    )
    grand_total = sum(state_totals.values())
    state_products = defaultdict(list)
    product_states = defaultdict(list)
    for (state, product), amount in exports.items():
        if amount / state_totals[state] >= product_totals[product] / grand_total:
            state_products[state].append(product)
            product_states[product].append(state)
    scores = {state: len(state_products[state]) for state in state_totals}
    for _ in range(iterations):
        product_scores = {
            p: statistics.fmean(map(scores.get, ss)) for p, ss in product_states.items()
        }
        scores = {
            s: statistics.fmean(map(product_scores.get, ps))
            for s, ps in state_products.items()
        }
        mean, stddev = statistics.fmean(scores.values()), statistics.pstdev(
            scores.values()
        )
        scores = {
            s: (raw - mean) / stddev if stddev >= 1e-9 else 0.0
            for s, raw in scores.items()
        }
    return {
        s: (len(state_products[s]), z * (abs(z) >= 1e-6)) for s, z in scores.items()
    }


def rake(initial_values, targets, iterations):
    """Scale initial cell values to the target marginals using iterative proportional fitting."""
    estimates = {cell: float(amount) for cell, amount in initial_values.items()}
    for _ in range(iterations):
        for axis in range(3):
            target_totals = sum_by_key(
                (cell[axis], amount) for cell, amount in targets.items()
            )
            current_totals = sum_by_key(
                (cell[axis], amount) for cell, amount in estimates.items()
            )
            for cell in estimates:
                if current_totals[cell[axis]]:
                    estimates[cell] *= (
                        target_totals[cell[axis]] / current_totals[cell[axis]]
                    )
    return estimates


def best_split(series):
    """Return the split index that minimizes squared error, and the mean of each segment.

    Each segment has at least six values. Ties resolve to the earliest split.
    """

    def squared_error(split):
        segments = (series[:split], series[split:])
        return sum(len(segment) * statistics.pvariance(segment) for segment in segments)

    split = min(range(6, len(series) - 5), key=squared_error)
    return (
        split,
        float(statistics.mean(series[:split])),
        float(statistics.mean(series[split:])),
    )
