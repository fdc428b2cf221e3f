"""Min-cost flow solver that allocates token pools to their eligible quotas."""

from collections import deque
from collections.abc import Hashable, Mapping, Sequence

# A pool is keyed by the quotas it can supply.
Pool = tuple[Hashable, ...]

_EPSILON = 1e-6


def solve_min_cost_flow(
    pools: Mapping[Pool, float],
    quotas: Mapping[Hashable, float],
    tiers: Sequence[float],
) -> dict[Hashable, dict[Pool, float]]:
    """Return each quota's allocation from each pool in a minimum-cost maximum flow.

    Each pool has one parallel incoming arc per entry in ``tiers``, with capacity equal to that
    fraction of the pool's size. Each tier costs more than the previous one, so the cost of reusing
    a pool is convex. All other arcs have zero cost. The shortest augmenting paths therefore start
    in the lowest tier that still has a path, so the tiers are processed in order.
    """
    network = _FlowNetwork(pools, quotas)
    for fraction in tiers:
        network.spare = {pool: fraction * size for pool, size in pools.items()}
        for quota in quotas:
            while network.missing[quota] > _EPSILON and network.augment(quota):
                pass
    return network.flow


class _FlowNetwork:
    def __init__(self, pools: Mapping[Pool, float], quotas: Mapping[Hashable, float]):
        self.spare: dict[Pool, float] = {}
        self.missing = dict(quotas)
        self.flow: dict[Hashable, dict[Pool, float]] = {quota: {} for quota in quotas}
        for pool in pools:
            for quota in pool:
                self.flow[quota][pool] = 0.0

    def augment(self, target_quota: Hashable) -> bool:
        """Increase flow to a quota, rerouting others if needed. Returns whether a path was found."""
        path = self._path_to_spare(target_quota)
        if not path:
            return False
        last_pool = path[-1][1]
        reverse_arcs = [(quota, pool) for (_, pool), (quota, _) in zip(path, path[1:])]
        capacities = [self.flow[quota][pool] for quota, pool in reverse_arcs]
        bottleneck = min(self.missing[target_quota], self.spare[last_pool], *capacities)
        self.missing[target_quota] -= bottleneck
        self.spare[last_pool] -= bottleneck
        for quota, pool in path:
            self.flow[quota][pool] += bottleneck
        for quota, pool in reverse_arcs:
            self.flow[quota][pool] -= bottleneck
        return True

    def _path_to_spare(self, target_quota: Hashable) -> list[tuple[Hashable, Pool]]:
        """Find an augmenting path of (quota, pool) arcs by breadth-first search.

        Each arc takes over flow from the next arc's quota, and the last pool has residual capacity.
        """
        visited = {target_quota}
        queue = deque([(target_quota, [])])
        while queue:
            quota, prefix = queue.popleft()
            for pool in self.flow[quota]:
                path = [*prefix, (quota, pool)]
                if self.spare[pool] > _EPSILON:
                    return path
                for next_quota in pool:
                    if (
                        next_quota not in visited
                        and self.flow[next_quota][pool] > _EPSILON
                    ):
                        visited.add(next_quota)
                        queue.append((next_quota, path))
        return []
