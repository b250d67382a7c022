"""In-memory connected components, used as a reference for the distributed implementation."""

import numpy as np


def find_connected_components(adjacency: np.ndarray) -> list[frozenset]:
    """Return each node's connected component, including itself, for a symmetric adjacency matrix."""
    components = {}
    for start in range(len(adjacency)):
        if start not in components:
            visited, frontier = {start}, [start]
            while frontier:
                frontier = list(
                    set(np.nonzero(adjacency[frontier])[1].tolist()) - visited
                )
                visited.update(frontier)
            components |= dict.fromkeys(visited, frozenset(visited))
    return [components[node] for node in range(len(adjacency))]
