"""Prefix hashes and fingerprints against direct comparison of the texts."""

import hashlib
import random
from collections import Counter

import pytest

from curbside.llm.fingerprints import PrefixHashes, compared_with_edits, edited, fingerprint, fingerprinted, likeness
from tests.llm.samples import ODD_TEXTS, odd_documents, prose, table


def test_spans_and_extensions_equal_direct_comparison():
    pick = random.Random(3)
    a = "".join(pick.choices("ab\U0001f600", k=300))
    b = a[40:200] + "".join(pick.choices("ab", k=150))
    one, two = PrefixHashes(a), PrefixHashes(b)
    for _ in range(400):
        i, j, n = pick.randrange(len(a)), pick.randrange(len(b)), pick.randrange(9)
        n = min(n, len(a) - i, len(b) - j)
        assert one.same(i, two, j, n) == (a[i:i + n] == b[j:j + n])
        reach = next((k for k in range(min(len(a) - i, len(b) - j)) if a[i + k] != b[j + k]), min(len(a) - i, len(b) - j))
        assert one.common_extension(i, two, j) == reach
    assert one.common_extension(40, two, 0) >= 160


@pytest.mark.parametrize("words", [3, 12, 60, 400, 6000])
def test_likeness_follows_the_shared_share(words):
    text, other = prose(1, words), prose(2, words)
    mark = fingerprint(text)
    assert likeness(mark, fingerprint(text)) == 1.0 and likeness(mark, fingerprint(other)) < 0.2
    third = len(text) // 3
    assert abs(likeness(mark, fingerprint(text[:-third] + other[:third])) - 2 / 3) < 0.12
    moved = fingerprint("Added in front. " + text)
    if words >= 60:
        assert likeness(mark, moved) > 0.85
    assert likeness(mark, moved) == likeness(moved, mark)
    assert likeness(mark, fingerprint("")) == 0.0 and likeness(fingerprint(None), fingerprint("")) == 1.0


def test_fingerprints_are_equal_only_for_equal_texts():
    texts = [t or "" for t in ODD_TEXTS] + [prose(k, 30) for k in range(200)]
    marks = {t: fingerprint(t) for t in texts}
    assert len(set(marks.values())) == len(marks) and max(map(len, marks.values())) <= 728


@pytest.mark.parametrize("ids", [range(400), [5], [5, 9], [k * k * 10**12 for k in range(90)]])
def test_each_document_is_compared_with_the_next(spark, ids):
    texts = {i: ODD_TEXTS[k] if k < len(ODD_TEXTS) - 2 else prose(k // 2, k % 70) for k, i in enumerate(ids)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = {r.doc_id: r for r in compared_with_edits(docs).collect()}
    order = sorted(texts, reverse=True)
    assert sorted(rows, reverse=True) == order
    for at, i in enumerate(order):
        text, following = texts[i] or "", texts[order[(at + 1) % len(order)]] or ""
        changed = edited(text, following)
        r = rows[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (fingerprint(text), fingerprint(changed))
        assert r.near_edited == likeness(r.fingerprint, r.edited_fingerprint) and r.near_next == likeness(r.fingerprint, fingerprint(following))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    ids = Counter(r.doc_id for r in docs.collect())
    assert Counter(r.doc_id for r in compared_with_edits(docs).collect()) == ids == Counter(r.doc_id for r in fingerprinted(docs).collect())
    assert compared_with_edits(docs.where("doc_id IS NULL")).count() == 2
    assert compared_with_edits(docs.limit(0)).isEmpty() and fingerprinted(docs.limit(0)).isEmpty()
