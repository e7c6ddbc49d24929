"""Quality rules on repetition: how much of a text lies inside repeated word sequences and lines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest share of a text's word characters inside n-grams that occurred earlier in it, by n.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's word characters on lines that repeat an earlier line.
MAX_LINE_SHARE = 0.20
MIN_WORDS = 50

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_share double, dup_ngram_shares array<double>, base_failed boolean, kept boolean"
)

_BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that no word's hash is lost modulo 2^64


def _repeated(codes: np.ndarray, first_too: bool = False) -> np.ndarray:
    """Flag each value that occurred before; with ``first_too`` its first occurrence as well."""
    order = np.argsort(codes, kind="stable")
    same = codes[order[1:]] == codes[order[:-1]]
    flags = np.zeros(len(codes), bool)
    flags[order[1:][same]] = True
    if first_too:
        flags[order[:-1][same]] = True
    return flags


def _covered(starts: np.ndarray, width: int, n_words: int) -> np.ndarray:
    """Flag the words inside the flagged windows of ``width`` words."""
    edges = np.zeros(n_words + 1, np.int64)
    edges[: len(starts)] += starts
    edges[width : width + len(starts)] -= starts
    return np.cumsum(edges[:-1]) > 0


def _triples(ids: np.ndarray, n_ids: int) -> np.ndarray:
    """An exact number for each window of three words."""
    pairs = ids[:-2] * n_ids + ids[1:-1]
    if n_ids >= 1 << 20:  # the product of three would not fit 63 bits
        values, pairs = np.unique(pairs, return_inverse=True)
    return pairs * n_ids + ids[2:]


def measure(text: str | None) -> dict:
    """All measures of one text; a null text is an empty one.

    Repeated n-grams are found by polynomial rolling hashes: the hash of n + 1
    words comes from that of n words by one multiplication and one addition over
    the whole text, so every length costs one pass.  Only later occurrences
    count, so one sentence said twice weighs once.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
    word_chars = len(text) - sum(map(text.count, SPACES))

    lines: set[str] = set()
    n_dup_lines = dup_line_chars = 0
    for line in text.split("\n"):
        if chars := len(line) - sum(map(line.count, SPACES)):
            if line in lines:
                n_dup_lines += 1
                dup_line_chars += chars
            lines.add(line)

    n_repeat_words, shares = 0, [0.0] * len(MAX_NGRAM_SHARE)
    if n >= 3 and (triples := _repeated(_triples(ids, len(numbers)), first_too=True)).any():
        n_repeat_words = int(_covered(triples, 3, n).sum())
        sizes = np.fromiter((len(w.decode("utf-8", "surrogatepass")) for w in numbers), np.int64)[ids]
        rng = np.random.default_rng(len(numbers))
        hashes = rng.integers(0, 1 << 64, len(numbers), np.uint64)[ids]
        rolling = hashes
        for width in range(2, min(n, max(MAX_NGRAM_SHARE)) + 1):
            rolling = rolling[:-1] * _BASE + hashes[width - 1 :]
            if width in MAX_NGRAM_SHARE:
                repeated = _repeated(rolling)
                if not repeated.any():
                    break  # a longer sequence can't repeat either
                chars = int(sizes[_covered(repeated, width, n)].sum())
                shares[list(MAX_NGRAM_SHARE).index(width)] = chars / word_chars

    base_failed = n < MIN_WORDS or 100 * n_repeat_words > 50 * n
    line_share = dup_line_chars / word_chars if word_chars else 0.0
    repetitive = line_share > MAX_LINE_SHARE or any(
        share > most for share, most in zip(shares, MAX_NGRAM_SHARE.values(), strict=True)
    )
    return {
        "n_words": n,
        "word_chars": word_chars,
        "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "dup_line_share": line_share,
        "dup_ngram_shares": shares,
        "base_failed": base_failed,
        "kept": not (base_failed or repetitive),
    }


def quality_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The measures and the verdict for every document, without a shuffle.

    One row per input row: the id as ``doc_id``, then the measures.  A null or
    empty text has no words and fails; repeated rows are judged one by one, and
    other columns are not read.
    """
    ids_and_texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = ids_and_texts.schema["doc_id"].dataType.simpleString()
    measures = pa.schema([
        ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()), ("n_repeat_words", pa.int64()), ("dup_line_share", pa.float64()),
        ("dup_ngram_shares", pa.list_(pa.float64())), ("base_failed", pa.bool_()), ("kept", pa.bool_()),
    ])

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.RecordBatch.from_pylist([measure(t.as_py()) for t in batch.column(1)], measures)
            yield pa.RecordBatch.from_arrays([batch.column(0), *rows.columns], ["doc_id", *measures.names])

    return ids_and_texts.mapInArrow(measured, f"doc_id {id_type}, {MEASURES}")


def keep_good(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that pass every rule, with all their columns, without a shuffle."""
    at = docs.columns.index(text_column)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([measure(t.as_py())["kept"] for t in batch.column(at)], pa.bool_()))

    return docs.mapInArrow(passing, docs.schema)
