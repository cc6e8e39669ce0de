"""Each operator applied to the whole table it is meant for.

Functions take a session and the folder that holds ``<table>.parquet``.
Tokenizer files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from curbside.llm.fingerprints import compared_with_edits
from curbside.llm.fuzzy_lines import repeated_lines
from curbside.llm.grades import document_grades, graded, rated_texts
from curbside.llm.lexical import ranked_documents
from curbside.llm.nearest import nearest_neighbours
from curbside.llm.packing import pack_documents
from curbside.llm.pieces import decode_pieces, encode_pieces
from curbside.llm.privacy import personal_data_report
from curbside.llm.quality import quality_verdicts
from curbside.llm.repeated_passages import repeated_passages
from curbside.llm.secrets import secret_report
from curbside.llm.token_alignment import aligned_tokens


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, perplexity bands and the verdict for every document."""
    return quality_verdicts(_table(spark, folder, "documents"))


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat an earlier document, with their places and the document that keeps them."""
    return repeated_passages(_table(spark, folder, "documents"))


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    return decode_pieces(encode_pieces(_table(spark, folder, "documents"), model), model)


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document, learned from the rated ones."""
    docs = _table(spark, folder, "documents")
    return graded(docs, rated_texts(docs, document_grades(_table(spark, folder, "labels"))))


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(_table(spark, folder, "documents"))


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector."""
    return nearest_neighbours(_table(spark, folder, "embeddings"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secret_report(_table(spark, folder, "documents"))


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens in sequences of 4096."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.drop("sequence_length")


def fuzzy_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that repeat or nearly repeat an earlier line, with the line that stays."""
    return repeated_lines(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, compared with an edited copy and with the next document."""
    return compared_with_edits(_table(spark, folder, "documents"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut every document."""
    return aligned_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def lexical_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return ranked_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
