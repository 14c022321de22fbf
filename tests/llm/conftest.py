"""Brute-force helpers shared by the corpus tests."""

import pytest


@pytest.fixture(scope="session")
def smallest_ids():
    """Smallest id reachable from each id over the given links."""
    def run(ids, links):
        root = {i: i for i in ids}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in links:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        return {i: find(i) for i in ids}

    return run
