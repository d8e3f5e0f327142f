"""The filter audit and integer k-means against plain versions of both."""

from __future__ import annotations

import hashlib
import math
import random
import re
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sortwright.llm import audit, clusters

SCHEMA = "doc_id long, text string, source string, good boolean, toxic boolean, `before` int, failed string, row int, words int, key int, E int"


def plain_audit(rows):
    """Run every order over every row."""
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    fails = []
    for i, text, *_ in rows:
        t = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails.append({
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
            "D": bool(re.search(r"[#$%&*|]", t)),
            "E": i is not None and i > first[t],
        })
    out = {}
    for part in {r[2] for r in rows}:
        own = [(r, f) for r, f in zip(rows, fails) if r[2] == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, x in enumerate(order, 1):
                gone = [(r, f) for r, f in left if f[x]]
                left = [(r, f) for r, f in left if not f[x]]
                shapley[x] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f[x] for _, f in own) - len(gone), sum(f[x] and sum(f.values()) == 1 for _, f in own),
                    sum(bool(r[3]) for r, _ in gone), sum(bool(r[4]) for r, _ in gone), x,
                ]
        for (p, order, step), v in out.items():
            if p == part:
                v[-1] = shapley[v[-1]]
    return {k: tuple(v) for k, v in out.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    out = []
    for i in range(150):
        text = " ".join(rng.choice(["ta", "re", "MI", "on%", "el", f"w{rng.random()}"][: rng.choice([4, 6, 6])] + [f"v{rng.random()}"] * rng.choice([0, 40])) for _ in range(rng.choice([0, 20, 60, 90])))
        out.append((i, text, rng.choice(["web", "web", "book", ""]), rng.choice([True, False, None]), rng.random() < 0.2, 7, "clash"))
    out += [(1000 + i, out[5][1], "web", True, False, 7, None) for i in range(40)]  # a large group of copies
    return out + [out[7], out[7], (None, out[7][1], "book", None, None, None, None), (None, None, "web", True, None, None, None), (3000, None, "null", None, True, None, None)]


def test_audit_equals_running_every_order(spark, rows):
    docs = spark.createDataFrame([(*r, 1, 2, 3, 4) for r in rows], SCHEMA).repartition(5)
    flagged = audit.later_copies(audit.text_failures(docs), "doc_id", "text_sha256", "E")
    assert flagged.count() == len(rows)
    got = audit.interactions(flagged, "source", "ABCDE", ["good", "toxic"]).collect()
    found = {tuple(r[:3]): (r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley) for r in got}
    assert len(found) == len(got) == 600 * 4
    assert found == plain_audit(rows)


def test_audit_of_no_rows_and_of_too_many_filters(spark, rows):
    none = spark.createDataFrame([], SCHEMA)
    flagged = audit.later_copies(audit.text_failures(none), "doc_id", "text_sha256", "E")
    assert audit.interactions(flagged, "source", "ABCDE").count() == 0
    with pytest.raises(ValueError, match="1 to 7 filters"):
        audit.interactions(flagged, "source", "ABCDEABC")


@pytest.mark.parametrize("n", [1, 2, 5])
def test_lattice_counts_the_orders_through_each_edge(n):
    counts = {}
    for order in permutations(range(n)):
        for i, f in enumerate(order):
            at = (sum(1 << x for x in order[:i]), f)
            counts[at] = counts.get(at, 0) + 1
    assert {(e.before, e.filter): e.orders for e in audit.lattice_edges(n)} == counts


@pytest.mark.parametrize("components", [3, 64, 70])
def test_dot_products_by_planes_are_exact(components):
    rng = np.random.default_rng(components)
    a, b = rng.integers(-5000, 5000, (50, components)), rng.integers(-5000, 5000, (7, components))
    assert (clusters.dot_products(clusters.to_planes(a, 14), clusters.to_planes(b, 14)) == a @ b.T).all()
    assert (clusters.component_sums(clusters.to_planes(a, 14))[:components] == a.sum(axis=0)).all()


def plain_clusters(vectors, k, rounds, seed):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v in vectors if v and len(v) == 4 and all(x is not None and math.isfinite(x) for x in v)]
    digest = lambda i: (i is None, hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [v for _, v in sorted(usable, key=lambda r: digest(r[0]))[:k]]
    square = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    near = lambda v: min(range(len(centroids)), key=lambda c: (square(v, centroids[c]), c))
    for _ in range(rounds):
        at = [near(v) for _, v in usable]
        for c in set(at):
            own = [v for (_, v), x in zip(usable, at) if x == c]
            centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    placed = [(i, near(v), square(v, centroids[near(v)])) for i, v in usable]
    inside = lambda c: sum(d for _, x, d in placed if x == c)
    return sorted(
        ((i, c, d, inside(c), sum(x[2] for x in placed), hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, c, d in placed),
        key=str,
    )


@pytest.mark.parametrize("k", [1, 5, 500])
def test_clusters_equal_plain_k_means(spark, k):
    rng = random.Random(k)
    vectors = [(i, [rng.gauss(i % 3, 0.4) for _ in range(4)]) for i in range(200)]
    vectors += [(900 + i, vectors[3][1]) for i in range(60)] + [vectors[4], vectors[4]]
    vectors += [(300, None), (301, []), (302, [1.0] * 5), (303, [1.0, None, 1.0, 1.0]), (304, [math.nan] * 4), (305, [math.inf, 0.0, 0.0, 0.0]), (None, [0.5, -0.5, 0.0, -0.0])]
    table = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<double>, cluster int").repartition(4)
    got = clusters.clustered(table, k=k, rounds=4, seed=3, components=4)
    assert sorted(map(tuple, got.collect()), key=str) == plain_clusters(vectors, k, 4, 3)


def test_clusters_of_nothing_and_of_huge_components(spark):
    kind = "vec_id long, embedding array<float>"
    assert clusters.clustered(spark.createDataFrame([(1, None)], kind)).count() == 0
    with pytest.raises(ValueError, match="must stay below"):
        clusters.clustered(spark.createDataFrame([(1, [1e30] * 64)], kind))
