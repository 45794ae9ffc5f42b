"""Ranked search against scores counted term by term."""

import math
import random
import re
from collections import Counter

import numpy as np

from tenantflow.llm import lexical_search as ls
from tests.llm.conftest import ODD

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    often = Counter(t for _, c in counts for t in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * often[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                                for t in terms(text) if c[t]), i))
        out |= {(item, r, i, -s) for r, (s, i) in enumerate(sorted(x for x in scores if x[1] is not None and x[0])[:k], 1)}
    return out


def made_up(seed=1, n=400):
    rng = random.Random(seed)
    vocabulary = [f"{a}{b}" for a in ("re", "Ton", "éx", "9z", "ĀB") for b in range(60)]
    text = lambda size: rng.choice([" ", "-", "_", "\n"]).join(vocabulary[int(rng.random() ** 2 * 300)] for _ in range(size))
    docs = [(i, text(int(rng.paretovariate(0.9) * 5) % 3000)) for i in range(n)]
    docs += [(n + i, docs[7][1]) for i in range(150)]  # copies of one text tie
    return docs, [(i, text(rng.randint(1, 40))) for i in range(25)] + [(98, docs[7][1]), (99, "nowhere"), (100, None), (101, "")]


def test_results_equal_those_of_scoring_every_document(make_docs, spark, monkeypatch):
    monkeypatch.setattr(ls, "QUERIES", 12)
    monkeypatch.setattr(ls, "BLOCK", 64)
    docs, items = made_up()
    docs += [(i, t) for i, t in ODD if i is None] + [(9000, None), (9001, " \n"), (9002, "é😀 ü" * 50)]
    table = make_docs(docs)
    found = ls.search(ls.build_index(table), table, spark.createDataFrame(items + items[:3], "item_id long, text string"))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == brute(docs, items, 20)


def test_bounds_are_never_below_the_score_and_exclude_most(make_docs):
    docs, items = made_up(2, 600)
    index = ls.build_index(make_docs(docs))
    queries = ls.Queries.read([t or "" for _, t in items], index)
    exact = {(item, i): s for item, _, i, s in brute(docs, items, 10 ** 6)}
    bounds = {}
    for batch in index.blocks.select("doc_ids", "lengths", "slices", "bits").toArrow().to_batches():
        for i in range(batch.num_rows):
            ids, lengths, bits = ls._read_block(batch, i)
            for q, row in enumerate(queries.bounds(bits, lengths)):
                bounds |= {(items[q][0], int(d)): x for d, x in zip(ids, row)}
    assert all(bounds[key] >= score for key, score in exact.items())
    assert np.median([bounds[key] / score for key, score in exact.items()]) < 1.2


def test_empty_tables(make_docs, spark):
    items = spark.createDataFrame([(1, "one")], "item_id long, text string")
    none = make_docs([(1, None)]).limit(0)
    assert ls.search(ls.build_index(none), none, items).count() == 0
    docs = make_docs([(1, "one")])
    assert ls.search(ls.build_index(docs), docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in ls.search(ls.build_index(docs), docs, items).collect()] == [(1, 1, 1)]
