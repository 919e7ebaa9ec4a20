"""Near copies in families where most members are unlike each other, compared with all pairs of made-up texts."""

import random

import numpy as np
import pytest

from nimbus.llm import graph, near_dedup


def components(texts):
    """The smallest index reachable over links of 0.75 or more, trying all pairs."""
    sets = [frozenset(zip(*[t[i:] for i in range(5)], strict=False)) for t in texts]
    names = {s: i for i, s in enumerate(dict.fromkeys(x for each in sets for x in each))}
    held = np.zeros((len(sets), len(names)), np.float32)
    for i, each in enumerate(sets):
        held[i, [names[s] for s in each]] = 1
    common, size = held @ held.T, held.sum(axis=1)
    linked = 100 * common >= 75 * (size[:, None] + size - common)
    found = list(range(len(texts)))
    for i in range(len(texts)):
        if found[i] == i:
            todo = [i]
            while todo:
                for k in np.flatnonzero(linked[todo.pop()]):
                    if found[k] > i:
                        found[k] = i
                        todo.append(k)
    return found


def varied(draw, words, changes, span):
    out = list(words)
    for at in draw.sample(range(*span), changes):
        out[at] = f"n{draw.randrange(10**6)}"
    return out


def test_versions_join_a_large_family_through_its_original(spark):
    draw = random.Random(5)
    base = [f"w{draw.randrange(5000)}" for _ in range(200)]
    texts = [base, *(varied(draw, base, 2, (5, 195)) for _ in range(1200)), *(varied(draw, base, 5, (10, 190)) for _ in range(40))]
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string").repartition(6)
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(frame).collect()}
    assert [found[i] for i in range(len(texts))] == components(texts)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_families_equal_all_pairs(spark, monkeypatch, seed):
    # Tiny parts make the search of every family take several tasks.
    monkeypatch.setattr(near_dedup, "ASKING", 8)
    monkeypatch.setattr(near_dedup, "MEMBERS", 16)
    draw = random.Random(seed)
    texts = []
    for _ in range(12):
        family = [[f"w{draw.randrange(3000)}" for _ in range(draw.randrange(30, 120))]]
        for _ in range(draw.randrange(5, 60)):
            parent = draw.choice(family)
            family.append(varied(draw, parent, draw.randrange(1, 4), (0, len(parent))))
        texts += family
    draw.shuffle(texts)
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(frame).collect()}
    assert [found[i] for i in range(len(texts))] == components(texts)


def test_a_long_path_takes_few_passes(spark, monkeypatch):
    written = []
    keep = graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, name: written.append(name) or keep(df, name))
    links = spark.createDataFrame([(i, i + 1) for i in range(999)], "a bigint, b bigint").repartition(50, "a")
    assert {r.component for r in graph.connected_components(links).collect()} == {0}
    assert len(written) <= 20
