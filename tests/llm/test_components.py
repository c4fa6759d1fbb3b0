"""Connected components against a plain search."""

import random

from reelmerge.llm.components import connected_components


def test_equals_a_plain_search(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(i, i + 1) for i in range(500, 560)]
    edges += [(700, i) for i in range(701, 760)] + edges[:9] + [(5, 5), (None, 7), (7, None), (900, 900)]
    component = {n: n for a, b in edges if None not in (a, b) and a != b for n in (a, b)}
    for _ in component:
        for a, b in edges:
            if None not in (a, b) and a != b:
                component[a] = component[b] = min(component[a], component[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(map(tuple, got.collect())) == sorted(component.items())
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
