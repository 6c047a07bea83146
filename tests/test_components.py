"""Connected components against a walk over the links."""

import random

from blotter.operators.components import components


def reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for node in sorted(near):
        ahead = [node] if node not in found else []
        while ahead:
            at = ahead.pop()
            if at not in found:
                found[at] = node
                ahead += near[at]
    return found


def test_matches_walk(spark):
    rng = random.Random(4)
    star = [(5000, n) for n in range(3000, 4500)]  # one node with most links, larger than its neighbours
    chain = [(n, n + 1) for n in range(6000, 6060)]
    pairs = [(rng.randrange(1000), rng.randrange(1000)) for _ in range(400)]
    links = [(a, b) for a, b in star + chain + pairs + pairs[:20] if a != b]
    found = components(spark.createDataFrame([*links, (9999, 9999)], "a long, b long").repartition(5)).collect()
    assert len(found) == len({r.id for r in found})
    assert {r.id: r.component_id for r in found} == reachable(links)


def test_no_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
