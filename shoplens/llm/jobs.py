"""The corpus operations applied to the stored tables, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import alignment, exact, licences, mixing, packing, passages, quality, scoring, simhash, suffixes
from shoplens.llm.tables import read_corpus

#: The rank file of the tokenizer that documents are packed with, in the tokenizers' folder.
RANKS = "byte_bpe_50k.tiktoken"
#: The two tokenizers that are aligned, in the same folder.
BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def ranks_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash.near_duplicates(read_corpus(spark, data_dir, "documents"))


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal texts and the one of each that stays."""
    return exact.exact_groups(read_corpus(spark, data_dir, "documents"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and the verdict on every document."""
    return quality.quality_report(read_corpus(spark, data_dir, "documents"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, with a digest of what is left."""
    cut = passages.remove_repeats(read_corpus(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document's tokens in training sequences."""
    return packing.pack(read_corpus(spark, data_dir, "documents"), ranks_path())


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mixing.mix_report(read_corpus(spark, data_dir, "documents"))


def scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a model that a fifth of them, chosen by id, is kept out of."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return scoring.score(read_corpus(spark, data_dir, "documents"), held_out)


def licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return licences.scan(read_corpus(spark, data_dir, "documents"))


def alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers go together in all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align(read_corpus(spark, data_dir, "documents"), os.path.join(folder, BYTE_LEVEL), os.path.join(folder, PIECES))


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document repeat elsewhere, with a digest of what is left."""
    cut = suffixes.remove_repeated_bytes(read_corpus(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
