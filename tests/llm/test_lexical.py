"""Ranked lexical search against a plain version that scores every document for every item."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from curbside.llm import lexical
from curbside.llm.lexical import ItemScores, ranked_documents
from tests.llm.samples import ODD_TEXTS, odd_documents, prose, table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain_ranks(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, all_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * n_docs // all_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("at_once", [1024, 3])
def test_ranks_equal_the_plain_version(spark, small, monkeypatch, at_once):
    monkeypatch.setattr(lexical, "TILE_DOCUMENTS", 16)
    stored = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()][:80]
    texts = ODD_TEXTS + stored + [prose(1, 60)] * 12
    items = [(7, prose(1, 8)), (8, None), (9, ""), (10, "naïve NAÏVE café X9 " + prose(2, 9)), (11, stored[3][:200]), (12, "9" * 30_000 + " you"),
             (13, prose(4, 5) + " " + prose(4, 5)), (14, "zz qq unseen")]
    got = ranked_documents(table(spark, texts).repartition(3), spark.createDataFrame(items, "item_id long, text string"), items_at_once=at_once).collect()
    assert sorted(map(tuple, got)) == plain_ranks(list(enumerate(texts)), items, 10)


def test_sums_stay_exact_over_many_tiles():
    counts = np.array([[3, 400_000, 1], [0, 1, 70_000]], np.int32)
    weights = np.array([30_000, 29_999, 28_001], np.int64)
    doc, term, times = np.array([0, 0, 0, 1]), np.array([0, 1, 2, 1]), np.array([5, 7, 10**6, 1])
    factors = np.array([101, 37])
    impact = [int(w) * (10**9 * int(t) // (1000 * int(t) + 8 * int(m))) for w, t, m in zip(weights[term], times, factors[doc])]
    expected = [[sum(int(c[t]) * i for d, t, i in zip(doc, term, impact) if d == k) for k in (0, 1)] for c in counts]
    assert ItemScores(counts, weights).of(2, doc, term, times, factors).tolist() == expected


def test_odd_rows(spark):
    docs = odd_documents(spark)
    items = spark.createDataFrame([(1, prose(1, 60)), (1, prose(1, 60)), (None, prose(5, 4)), (None, None)], "item_id long, text string").selectExpr("*", "1 AS rank", "2 AS item")
    rows = ranked_documents(docs, items).collect()
    assert [r.rank for r in rows if r.item_id == 1].count(1) == 2
    assert any(r.doc_id is None for r in rows) and any(r.item_id is None for r in rows)
    assert ranked_documents(docs.limit(0), items).isEmpty() and ranked_documents(docs, items.limit(0)).isEmpty()
