"""Packing and piece encoding against the tokenizers' own libraries."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa

from curbside.llm.packing import WordTokens, best_fit, pack_documents
from curbside.llm.pieces import decode_pieces, encode_pieces
from tests.llm.samples import ODD_TEXTS, odd_documents, table

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_every_token_lies_in_one_piece(spark, small):
    from tokenizers import Tokenizer

    stored = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    texts = ODD_TEXTS + stored
    rows = pack_documents(table(spark, texts).coalesce(2), WORDS).collect()
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        of_doc[r.doc_id].append(r)
        of_sequence[r.sequence_id].append(r)
    tokenizer = Tokenizer.from_file(WORDS)
    for doc, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for r in sorted(of_doc[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes()), doc
            at += r.length
        assert at == len(ids)
    padding = 0
    for pieces in of_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 4096
        padding += 0 if at & (at - 1) == 0 else 4096 - at
    assert padding <= 0.02 * sum(r.length for r in rows)


def test_best_fit_takes_the_tightest_window():
    assert best_fit([6, 5, 4, 4, 1], 10) == [[0, 2], [1, 3, 4]]
    assert best_fit([], 10) == []


def test_pieces_equal_the_library_and_decode_to_the_text(spark, small):
    from sentencepiece import SentencePieceProcessor

    stored = [r.text for r in spark.read.parquet(f"{small}/documents.parquet").select("text").collect()]
    texts = ODD_TEXTS + stored
    library = SentencePieceProcessor(model_file=PIECES)
    for r in decode_pieces(encode_pieces(table(spark, texts), PIECES), PIECES).collect():
        text = texts[r.doc_id] or ""
        assert r.pieces == library.encode(text) and r.n_pieces == len(r.pieces)
        assert r.text == text


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert encode_pieces(docs, PIECES).count() == docs.count()
    assert pack_documents(docs, WORDS).selectExpr("sum(if(start = 0, 1, 0))").first()[0] == docs.count()
    assert encode_pieces(docs.limit(0), PIECES).isEmpty() and pack_documents(docs.limit(0), WORDS).isEmpty()


def test_token_ids_take_two_bytes_if_the_vocabulary_allows_it():
    with open(WORDS, encoding="utf-8") as f:
        ids = WordTokens(f.read()).encode(pa.array(["a short text", None]))
    assert [x.itemsize for x in ids] == [2, 2] and ids[1].tolist() == [2]
