"""Brute-force checks of matching laws on small graphs held in Python."""

from __future__ import annotations

from itertools import combinations


def simple_pairs(edges) -> set[tuple[int, int]]:
    return {(min(a, b), max(a, b)) for a, b in edges if a != b}


def assert_valid_matching(pairs, edges) -> None:
    graph = simple_pairs(edges)
    rows = [tuple(p) for p in pairs]
    assert len(rows) == len(set(rows)), "a pair repeats"
    seen = set()
    for a, b in rows:
        assert a < b, f"pair {(a, b)} not canonical"
        assert (a, b) in graph, f"pair {(a, b)} is not an edge"
        assert a not in seen and b not in seen, f"vertex reused in {(a, b)}"
        seen.update((a, b))


def assert_maximal(pairs, edges) -> None:
    covered = {v for p in pairs for v in p}
    for a, b in simple_pairs(edges):
        assert a in covered or b in covered, f"edge {(a, b)} has two free ends"


def maximum_matching_size(edges) -> int:
    """Exact maximum matching size by search; for graphs of a few dozen edges."""
    graph = sorted(simple_pairs(edges))
    best = 0

    def search(i, used, size):
        nonlocal best
        if size + (len(graph) - i) <= best:
            return
        if i == len(graph):
            best = max(best, size)
            return
        a, b = graph[i]
        if a not in used and b not in used:
            search(i + 1, used | {a, b}, size + 1)
        search(i + 1, used, size)

    search(0, frozenset(), 0)
    return best


def three_edge_paths(pairs, edges) -> int:
    """Number of augmenting paths a-u=v-b with a, b free and distinct."""
    graph = simple_pairs(edges)
    covered = {v for p in pairs for v in p}
    nbrs: dict[int, set[int]] = {}
    for a, b in graph:
        nbrs.setdefault(a, set()).add(b)
        nbrs.setdefault(b, set()).add(a)
    count = 0
    for u, v in pairs:
        fu = {x for x in nbrs.get(u, ()) if x not in covered}
        fv = {x for x in nbrs.get(v, ()) if x not in covered}
        count += sum(1 for a in fu for b in fv if a != b)
    return count


__all__ = ["assert_valid_matching", "assert_maximal", "maximum_matching_size", "simple_pairs",
           "three_edge_paths", "combinations"]
