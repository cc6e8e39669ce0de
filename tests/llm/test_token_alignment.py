"""Token alignment against the tokenizers' own libraries and a plain count of overlapping tokens."""

import hashlib
import os
from collections import Counter

import numpy as np

from curbside.llm import token_alignment
from curbside.llm.token_alignment import aligned_tokens, galloping_search
from tests.llm.samples import ODD_TEXTS, odd_documents, table

BYTE_PAIRS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SPACES = ["a\n\nb", "a \n b", "tab\there  two", "a b  c　 d\u0085\ne", "line\r\nnext\n", "▁ block", "x <|endoftext|> y <s>", " lead", "it's we'll\n'tis", "\x1c \x1f\n\x00 a"]


def plain_rows(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    first = Tokenizer.from_file(BYTE_PAIRS)
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=PIECES)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in printable)}
    rows, links = [], []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(of[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = np.cumsum([len(x) for x in a_bytes]).tolist(), np.cumsum([len(x) for x in b_bytes]).tolist()
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            k, m = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
            groups.append((a[i:k], b[j:m]))
            i, j = k, m
        found, j = [], 0
        for i, end in enumerate(a_ends):
            start = end - len(a_bytes[i])
            while j < len(b) and b_ends[j] <= start:
                j += 1
            m = j
            while m < len(b) and b_ends[m] - len(b_bytes[m]) < end:
                found.append((a[i], b[m]))
                m += 1
        listed = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        rows.append((len(a), len(b), len(groups), len(found), hashlib.sha256(listed.encode()).hexdigest() if a else ""))
        links.append(found)
    total = Counter(x for found in links for x in found)
    most = {}
    for (_, b), n in total.items():
        most[b] = max(n, most.get(b, 0))
    return [(k, *r[:4], sum(total[x] == most[x[1]] for x in found), sum(total[x] for x in found), r[4]) for k, (r, found) in enumerate(zip(rows, links))]


def test_rows_equal_the_plain_version(spark, small, monkeypatch):
    monkeypatch.setattr(token_alignment, "LINKS_IN_BLOCK", 5000)
    stored = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    texts = [t for t in ODD_TEXTS if len(t or "") < 100_000] + SPACES + stored[:120]
    got = sorted(map(tuple, aligned_tokens(table(spark, texts).repartition(3), BYTE_PAIRS, PIECES).collect()))
    for row, expected in zip(got, plain_rows(texts), strict=True):
        assert row == expected, texts[row[0]]


def test_galloping_search_equals_bisection():
    pick = np.random.default_rng(4)
    within = np.unique(pick.integers(0, 5000, 900))
    values = np.append(pick.integers(0, within[-1], 3000), within[-1])
    for guess in (np.zeros(len(values), int), pick.integers(0, 2000, len(values)), np.full(len(values), len(within))):
        assert (galloping_search(values, within, guess) == np.searchsorted(within, values)).all()


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = aligned_tokens(docs, BYTE_PAIRS, PIECES)
    assert rows.count() == docs.count() and rows.where("n_a = 0 AND groups_sha256 <> ''").isEmpty()
    assert aligned_tokens(docs.limit(0), BYTE_PAIRS, PIECES).isEmpty()
