"""Brute-force reference implementations of the operators."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Sequence


def connected_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Return the smallest node in the component of each node from 0 to ``num_nodes - 1``."""
    neighbours, roots = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in range(num_nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return [roots[node] for node in range(num_nodes)]


def component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each row's connected component."""
    roots = connected_components(len(ids), edges)
    ids_by_root = defaultdict(list)
    for root, row_id in zip(roots, ids):
        ids_by_root[root] += [] if row_id is None else [row_id]
    return [min(ids_by_root[root], default=None) for root in roots]


def span_summary(spans: Iterable[tuple[str, int, int]], kinds: Sequence[str]) -> tuple:
    """Return the span count for each kind, followed by the SHA-256 digest of the sorted spans."""
    spans = sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        *(sum(span[0] == kind for span in spans) for kind in kinds),
        hashlib.sha256(serialized.encode()).hexdigest(),
    )
