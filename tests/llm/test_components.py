import random

import pytest

from civicflow.llm import components


def smallest_reachable(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    roots = {}
    for start in sorted(near):
        todo = [start] if start not in roots else []
        while todo:
            node = todo.pop()
            if node not in roots:
                roots[node] = start
                todo += near[node]
    return roots


CHAIN = [(i, i + 1) for i in range(64)]


@pytest.mark.parametrize("links", [CHAIN, [(b, a) for a, b in CHAIN], [(100, i) for i in range(9)],
                                   [tuple(random.Random(i).sample(range(90), 2)) for i in range(70)]])
def test_roots_are_the_smallest_reachable_nodes(spark, links):
    df = spark.createDataFrame([*links, links[0], (None, 3)], "a long, b long")
    found = components.component_roots(df).collect()
    assert {r["node"]: r["root"] for r in found} == smallest_reachable(links) and len(found) == len({*sum(links, ())})


def test_ordered_chain_takes_few_tables(spark, monkeypatch):
    written = []
    store = components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or store(df, name))
    components.component_roots(spark.createDataFrame(CHAIN, "a long, b long"))
    assert len(written) <= 10  # 64 links, joined over doubling distances


def test_no_links(spark):
    assert components.component_roots(spark.createDataFrame([], "a long, b long")).count() == 0
