"""Scoring texts with a log-bilinear language model trained by noise-contrastive estimation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import saved

#: Words that are classes of their own; all others share a class by their ending.
HEADS = 768
ENDINGS = 256
CLASSES = HEADS + ENDINGS
#: Occurrences from which on a word has a vector of its own within its class.
LEARNABLE = 32
#: Pull of such a word's vector towards zero, where only its frequency counts.
RIDGE = 4.0
#: Words whose counts every task holds; only rarer ones are looked up by a join.
FREQUENT = 1 << 17
DIMENSIONS = 32
STEPS = 300
NOISE = 20
SEED = 11

_COUNTED = 1 << 19  # distinct words that a task counts before passing them on
_PAIRED = 1 << 21  # words whose contexts a task counts before passing them on
_PART = 1 << 16  # words whose vectors are looked up at once
_END = b""  # stands for the end of a text, before which any text begins


class _Codes(dict):
    """A number for each word: a hash, with the class of its ending in the last byte."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _COUNTED:
            self.clear()
        code = (xxhash.xxh64_intdigest(word) & ~(ENDINGS - 1)) | xxhash.xxh64_intdigest(word[-2:]) % ENDINGS
        self[word] = code = code - (1 << 64) if code >> 63 else code
        return code


_codes = _Codes()


def tokens(text: str | None) -> list[bytes]:
    """A text's words with A-Z in lower case, then its end; a null text is empty."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    words.append(_END)
    return words


@dataclass
class Lexicon:
    """What every task knows of the vocabulary; its size doesn't depend on the corpus."""

    codes: np.ndarray  # of frequent words, sorted
    counts: np.ndarray
    classes: np.ndarray  # a head's own class, else that of its ending
    masses: np.ndarray  # smoothed number of occurrences of each ending's words
    least: int  # magnitude of the rarest word that is held

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each token, and its place among the frequent words or -1."""
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        known = self.codes[at] == codes
        return np.where(known, self.classes[at], HEADS + (codes & (ENDINGS - 1))), np.where(known, at, -1)

    def learnable(self, classes: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Whether each token may be a word with a vector of its own."""
        unknown = self.least > 64 * np.log2(LEARNABLE)
        return (classes >= HEADS) & np.where(at >= 0, self.counts[at] >= LEARNABLE, unknown)


@dataclass
class Model:
    """A context's vector times a word's vector, plus the word's bias, is its unnormalised log-probability."""

    contexts: np.ndarray
    words: np.ndarray
    bias: np.ndarray

    def log10_table(self) -> np.ndarray:
        """Normalised log10 probabilities of each class (column) after each class (row)."""
        scores = self.contexts @ self.words.T + self.bias
        scores -= scores.max(1, keepdims=True)
        return (scores - np.log(np.exp(scores).sum(1, keepdims=True))) / np.log(10)


def train(pairs: np.ndarray, dimensions: int = DIMENSIONS, steps: int = STEPS, noise: int = NOISE) -> Model:
    """Fit the model to counts of (previous class, class).

    Each observed pair is told from ``noise`` words drawn by frequency.  The
    counts hold all pairs at once, so the noise enters by its expectation and no
    sampling is needed.
    """
    n = len(pairs)
    rng = np.random.default_rng(SEED)
    share = (pairs.sum(0) + 0.5) / (pairs.sum() + 0.5 * n)
    total = max(float(pairs.sum()), 1.0)
    data = (pairs / total).astype(np.float32)
    drawn = (noise * data.sum(1, keepdims=True) * share).astype(np.float32)
    offset = np.log(noise * share).astype(np.float32)
    values = [rng.normal(0, 0.1, (n, dimensions)).astype(np.float32) for _ in range(2)] + [np.log(share).astype(np.float32)]
    first, second = ([np.zeros_like(v) for v in values] for _ in range(2))
    # A rare context has a small gradient; dividing by its share lets all learn at one pace.
    pace = 1 / np.sqrt(data.sum(1, keepdims=True) + 1e-6)
    for step in range(1, steps + 1):
        contexts, words, bias = values
        is_data = 1 / (1 + np.exp(np.clip(offset - (contexts @ words.T + bias), -30, 30)))
        pull = data - (data + drawn) * is_data
        gradients = (pace * (pull @ words), pull.T @ contexts, pull.sum(0))
        rate = 0.05 * min(1.0, 2 * (1 - step / (steps + 1)))
        for value, gradient, m, v in zip(values, gradients, first, second, strict=True):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            value += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return Model(*values)


def context_features(model: Model) -> np.ndarray:
    """What the words within a class are predicted from: the vectors of the classes before them, and a constant."""
    spread = np.maximum(model.contexts.std(0), 1e-6)
    return np.column_stack([(model.contexts - model.contexts.mean(0)) / spread, np.ones(len(model.contexts))]).astype(np.float32)


def fit_words(seen: np.ndarray, expected: np.ndarray, features: np.ndarray, noise: int = NOISE, steps: int = 12) -> np.ndarray:
    """One vector for each word, from how often it was seen and expected in each context.

    A word is told from ``noise`` times as many words drawn by frequency in its
    class.  With the contexts' vectors given, no word's loss depends on another
    word's vector, so each word is a small convex problem of its own, solved by
    Newton steps of bounded length.
    """
    width = features.shape[1]
    left, right = np.triu_indices(width)
    squares = features[:, left] * features[:, right]
    total, vectors, fits = seen + noise * expected, np.zeros((len(seen), width), np.float32), np.zeros_like(seen)
    bend = np.empty((len(seen), width, width), np.float32)
    for _ in range(steps):
        is_data = 1 / (1 + noise * np.exp(-np.clip(fits, -30, 30)))
        taken = total * is_data
        bend[:, left, right] = bend[:, right, left] = (taken * (1 - is_data)) @ squares
        bend[:, np.arange(width), np.arange(width)] += RIDGE
        step = np.linalg.solve(bend, ((seen - taken) @ features - RIDGE * vectors)[:, :, None])[:, :, 0]
        change = step @ features.T
        reach = np.abs(change).max(1, keepdims=True)
        scale = np.minimum(1, 2 / np.maximum(reach, 1e-9))
        vectors += step * scale
        fits += change * scale
        if reach.max(initial=0) < 0.05:
            break
    return vectors


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def out() -> pa.RecordBatch:
        codes = np.fromiter(map(_codes.__getitem__, counts), np.int64, len(counts))
        return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(list(counts.values()), pa.int64())], ["code", "n"])

    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column(0):
            counts.update(tokens(text.as_py()))
            if len(counts) >= _COUNTED:
                yield out()
                counts.clear()
    yield out()


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in pieces of about a megabyte of text, so that arrays are long but long texts don't add up."""
    megabytes = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(), dtype=np.int64) >> 20
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(megabytes)) + 1).tolist(), len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)


def _class_ids(texts: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's number of tokens; the code, class and place of every token, and the class before it."""
    words = [tokens(t) for t in texts.to_pylist()]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.fromiter(map(_codes.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum())
    classes, at = lexicon.find(codes)
    # The end of each text is the context of the next one's first word.
    return sizes, codes, classes, at, np.append(classes[-1], classes[:-1])


def _count_pairs(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    """Counts of (context, class) without a code, and of (context, word) for words that may have a vector."""
    def of_words() -> Iterator[pa.RecordBatch]:
        """Frequent words by their places, which one sort takes together with the contexts; others by their codes."""
        keys, n = np.unique(np.concatenate(frequent), return_counts=True)
        codes = lexicon.codes[keys // CLASSES]
        yield out(codes, keys % CLASSES, codes & (ENDINGS - 1), n)
        codes, contexts = (np.concatenate(part) for part in zip(*others, strict=True))
        order = np.lexsort((contexts, codes))
        codes, contexts = codes[order], contexts[order]
        first = np.flatnonzero(np.append(True, (codes[1:] != codes[:-1]) | (contexts[1:] != contexts[:-1]))[: len(codes)])
        yield out(codes[first], contexts[first], codes[first] & (ENDINGS - 1), np.diff(np.append(first, len(codes))))

    def out(codes, contexts: np.ndarray, classes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        codes = pa.nulls(len(n), pa.int64()) if codes is None else pa.array(codes)
        return pa.RecordBatch.from_arrays([codes, *(pa.array(a.astype(np.int64)) for a in (contexts, classes, n))], ["code", "context", "class", "n"])

    counts = np.zeros(CLASSES * CLASSES, np.int64)
    frequent, others, held = [], [], 0
    for batch in batches:
        for some in _pieces(batch):
            _, codes, classes, at, contexts = _class_ids(some.column("text"), lexicon)
            counts += np.bincount(contexts * CLASSES + classes, minlength=CLASSES * CLASSES)
            own = lexicon.learnable(classes, at)
            known, other = own & (at >= 0), own & (at < 0)
            frequent.append(at[known] * CLASSES + contexts[known])
            others.append((codes[other], contexts[other]))
            held += int(own.sum())
            if held >= _PAIRED:
                yield from of_words()
                frequent, others, held = [], [], 0
    if held:
        yield from of_words()
    pairs = np.flatnonzero(counts)
    yield out(None, pairs // CLASSES, pairs % CLASSES, counts[pairs])


def _word_vectors(pairs: DataFrame, counts: DataFrame, table: np.ndarray, features: np.ndarray) -> DataFrame:
    """``code, n, vector`` of every word outside the heads that occurs often enough, fitted where its counts meet."""
    # Dealt out by word once, for both groupings and the join.
    seen = pairs.where("code is not null").repartition("code").groupBy("code", "context").agg(F.sum("n").alias("times"))
    # At most one entry for each class.
    seen = seen.groupBy("code").agg(F.collect_list("context").alias("contexts"), F.collect_list("times").alias("times"))
    # Expected in each context: the class's occurrences there, by the word's share in the class.
    given = pairs.sparkSession.sparkContext.broadcast((features, (table[:, HEADS:] / np.maximum(table[:, HEADS:].sum(0), 1)).T.astype(np.float32)))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, shares = given.value
        for batch in batches:
            for some in (batch.slice(i, 256) for i in range(0, len(batch), 256)):
                codes, n = some.column("code").to_numpy(), some.column("n").to_numpy()
                times = np.zeros((len(some), CLASSES), np.float32)
                rows = np.repeat(np.arange(len(some)), some.column("contexts").value_lengths().to_numpy())
                times[rows, some.column("contexts").flatten().to_numpy()] = some.column("times").flatten().to_numpy()
                vectors = fit_words(times, shares[codes & (ENDINGS - 1)] * n[:, None].astype(np.float32), features)
                yield pa.RecordBatch.from_arrays([some.column("code"), some.column("n"), pa.array(list(vectors), pa.list_(pa.float32()))], ["code", "n", "vector"])

    often = counts.where(F.col("n") >= LEARNABLE)
    return saved(often.join(seen, "code").select("code", "n", "contexts", "times").mapInArrow(fit, "code long, n long, vector array<float>"), "word-vectors")


def _class_logs(vectors: DataFrame, lexicon: Lexicon, features: np.ndarray) -> np.ndarray:
    """Log10 of what the words of each ending (column) add up to after each class (row)."""
    shared = vectors.sparkSession.sparkContext.broadcast(features)

    def gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gained = np.zeros((ENDINGS, CLASSES))
        for batch in batches:
            for some in (batch.slice(i, 1024) for i in range(0, len(batch), 1024)):
                factors = np.expm1(_matrix(some.column("vector"), shared.value.shape[1]) @ shared.value.T)
                np.add.at(gained, some.column("code").to_numpy() & (ENDINGS - 1), factors * (some.column("n").to_numpy()[:, None] + 0.5))
        cells = np.flatnonzero(gained)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(gained.ravel()[cells])], ["cell", "gain"])

    gained = vectors.mapInArrow(gains, "cell long, gain double").groupBy("cell").agg(F.sum("gain").alias("gain")).toPandas()
    gained = np.bincount(gained["cell"].to_numpy(np.int64), gained["gain"].to_numpy(np.float64), ENDINGS * CLASSES).reshape(ENDINGS, CLASSES)
    return np.log10(lexicon.masses + gained.T)


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.float64)


def _magnitude(n: str) -> Column:
    return F.floor(F.log2(n) * 64)


def _lexicon(counts: DataFrame) -> tuple[Lexicon, int, int]:
    """The lexicon, the number of tokens and the number of distinct ones."""
    end = _codes[_END]
    # The least count of a frequent word, from how many words have each magnitude.
    size = _magnitude("n")
    magnitudes = sorted(counts.where("n > 0").groupBy(size.alias("size")).count().collect(), reverse=True)
    held = np.cumsum([m["count"] for m in magnitudes]) <= FREQUENT
    least = int(magnitudes[int(held.sum()) - 1]["size"]) if held.any() else np.iinfo(np.int64).max
    top = counts.where((F.col("code") == end) | ((F.col("n") > 0) & (size >= F.lit(least)))).toPandas()
    # The end of a text is always a head.
    top = top.assign(first=top["code"] != end).sort_values(["first", "n", "code"], ascending=[True, False, True])
    codes, n = top["code"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    if not len(codes):
        codes, n = np.array([end]), np.array([0])
    classes = np.where(np.arange(len(codes)) < HEADS, np.arange(len(codes)), HEADS + (codes & (ENDINGS - 1)))
    mass, kinds = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for ending, total, distinct in counts.groupBy(F.col("code").bitwiseAND(F.lit(ENDINGS - 1))).agg(F.sum("n"), F.count("*")).collect():
        mass[ending], kinds[ending] = total, distinct
    n_tokens, n_kinds = int(mass.sum()), int(kinds.sum())
    heads = codes[:HEADS][n[:HEADS] > 0]
    mass -= np.bincount(heads & (ENDINGS - 1), n[:HEADS][n[:HEADS] > 0], ENDINGS)
    kinds -= np.bincount(heads & (ENDINGS - 1), minlength=ENDINGS)
    order = np.argsort(codes)
    return Lexicon(codes[order], n[order], classes[order], mass + 0.5 * (kinds + 1), least), n_tokens, n_kinds


def score(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probabilities of every text under the model and under word frequencies.

    Both learn from all documents for which ``held_out`` isn't true.  Returns one
    row per input row: ``doc_id, held_out, n_tokens, n_known, train_tokens,
    base_score, score``.  A null or empty text is its end alone.  Without any
    document to learn from, all words are unknown and equally likely.

    The model predicts a word's class from the class before it; the most frequent
    words are classes of their own.  Within a class, every word that occurs
    ``LEARNABLE`` times has a vector that tells how well it fits the context; their
    number grows with the corpus, and they are fitted in Spark tasks.  Rarer words
    go by their frequency.  All probabilities are normalised.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_column).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    context = docs.sparkSession.sparkContext
    learned = texts.where("not held_out").select("text")

    counts = saved(learned.mapInArrow(_count_words, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")), "word-counts")
    lexicon, n_tokens, n_kinds = _lexicon(counts)
    shared = context.broadcast(lexicon)
    pairs = saved(learned.mapInArrow(lambda b: _count_pairs(b, shared.value), "code long, context long, class long, n long"), "word-pairs")
    of_classes = pairs.where("code is null").groupBy("context", "class").agg(F.sum("n").alias("n")).toPandas()
    cells = of_classes["context"].to_numpy(np.int64) * CLASSES + of_classes["class"].to_numpy(np.int64)
    table = np.bincount(cells, of_classes["n"].to_numpy(np.float64), CLASSES**2).reshape(CLASSES, CLASSES)
    trained = train(table)
    features = context_features(trained)
    vectors = _word_vectors(pairs, counts, table, features)
    listed = vectors.where(_magnitude("n") >= F.lit(lexicon.least)).select("code", "vector").toArrow().combine_chunks()
    held = np.zeros((len(lexicon.codes), features.shape[1]), np.float32)
    if len(listed):
        held[np.searchsorted(lexicon.codes, listed["code"].to_numpy())] = _matrix(listed["vector"].combine_chunks(), features.shape[1])
    model = context.broadcast((trained.log10_table(), features, held, _class_logs(vectors, lexicon, features)))
    smoothed = float(np.log10(n_tokens + 0.5 * (n_kinds + 1)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, (logs, features, vectors, class_logs) = shared.value, model.value
        count_logs = np.log10(lexicon.counts + 0.5)
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for some in _pieces(batch):
                sizes, codes, classes, at, before = _class_ids(some.column("text"), lexicon)
                ends = np.cumsum(sizes)
                held, tail = at >= 0, classes >= HEADS
                counted = np.where(held, count_logs[at], 0.0)
                value = logs[before, classes]
                value[tail] += counted[tail] - class_logs[before[tail], classes[tail] - HEADS]
                own = np.flatnonzero(lexicon.learnable(classes, at) & held)
                for part in np.array_split(own, len(own) // _PART + 1):
                    value[part] += np.einsum("ij,ij->i", features[before[part]], vectors[at[part]], dtype=np.float64) / np.log(10)
                base, value, known = (np.add.reduceat(v, ends - sizes) for v in (counted, value, (held & (lexicon.counts[at] > 0)).astype(np.int64)))
                rare = pa.StructArray.from_arrays([pa.array(codes[~held]), pa.array(before[~held])], ["code", "context"])
                rare = pa.ListArray.from_arrays(np.append(0, np.cumsum(~held)[ends - 1]).astype(np.int32), rare)
                yield pa.RecordBatch.from_arrays(
                    [some.column("id"), some.column("held_out"), pa.array(np.arange(row, row + len(some))), *map(pa.array, (sizes, known, base - sizes * smoothed, value)), rare],
                    ["doc_id", "held_out", "row", "n_tokens", "known", "base", "value", "rare"],
                )
                row += len(some)

    partly = saved(texts.mapInArrow(scored, f"doc_id {id_type}, held_out boolean, row long, n_tokens long, known long, base double, value double, rare array<struct<code: long, context: long>>"), "partly-scored")
    # Words that tasks don't hold: their counts, and how well those with a vector fit their context.
    known = counts.join(vectors.where(_magnitude("n") < F.lit(lexicon.least)).select("code", "vector"), "code", "left")
    rows = pa.table({"context": np.arange(CLASSES), "features": pa.array(list(features), pa.list_(pa.float32()))})
    rows = F.broadcast(docs.sparkSession.createDataFrame(rows))
    rare = partly.select("row", F.inline("rare")).join(known, "code", "left").join(rows, "context")
    fit = F.aggregate(F.zip_with("vector", "features", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda a, b: a + b)
    rare = rare.groupBy("row").agg(
        F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs"), F.sum(fit / F.lit(float(np.log(10)))).alias("fit"),
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return partly.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"), (F.col("base") + logs).alias("base_score"), (F.col("value") + logs + F.coalesce("fit", F.lit(0.0))).alias("score"),
    )
