"""Rankings against scores computed document by document."""

import random
import re
from collections import Counter
from math import floor, log

from callscope.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {c: c + 32 for c in range(65, 91)}


def plain_ranking(docs, items):
    counts = [(i, Counter(TERM.findall((text or "").translate(A_TO_Z)))) for i, text in docs]
    counts = [(i, c) for i, c in counts if c and i is not None]
    n_docs, n_terms = len(counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(term for _, c in counts for term in c)
    ranked = []
    for item_id, text in items:
        found = []
        for i, c in counts:
            m, score = 100 - 25 + 25 * sum(c.values()) * n_docs // n_terms, 0
            for term in TERM.findall((text or "").translate(A_TO_Z)):
                w = floor(1000 * log((2 * n_docs + 2) / (2 * holding[term] + 1)))
                score += w * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * m))
            if score > 0:
                found.append((-score, i))
        ranked += [(item_id, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:20], 1)]
    return sorted(ranked)


def test_ranking_equals_plain_scores(spark, monkeypatch):
    rng = random.Random(4)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)] + ["Été", "été", "漢字", "A", "a"]
    docs = [(i, rng.choice(" ,\n").join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(400)]
    # Ties, texts without terms, a very long text and a document without an id.
    docs += [(i + 1000, "same WORDS w1 w2") for i in range(30)] + [(2000, None), (2001, ""), (2002, "?!"), (None, "w1")]
    docs += [(2003, "w1 w2 été " * 20_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(25)]
    items += [(90, "same words"), (91, "w2 w2 w2 Été"), (92, "nowhere"), (93, None), (94, "")]
    want = plain_ranking(docs, items)
    table = spark.createDataFrame([(*d, 0.5) for d in docs], "doc_id long, text string, score double").repartition(5)
    monkeypatch.setattr(lexical_search, "ITEMS_PER_BLOCK", 20)
    monkeypatch.setattr(lexical_search, "BUCKET", 16)
    got = lexical_search.rank_documents(table, spark.createDataFrame(items + items[:3], "item_id long, text string"))
    assert sorted(map(tuple, got.collect())) == want


def test_empty_tables_give_no_ranks(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.rank_documents(docs, items).collect()] == [(1, 1, 1)]
