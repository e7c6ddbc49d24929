"""Scan for leaked credentials: pattern candidates, with false positives removed by a random forest."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import GAPS, saved

#: Words that name a credential, and words that name other long strings.
SECRET_NAMES = "token|secret|passw|pwd|api.?key|access.?key|private.?key|auth(?!or)|bearer|credential"
OTHER_NAMES = "sha|md5|commit|checksum|digest|hash|uuid|etag|isbn|card|order|phone|version"
#: A word is a candidate if it has so long a run of characters that keys are made of, and a digit,
CANDIDATE = r"(?=.*[0-9])[^\n]*[A-Za-z0-9+/_=\-]{16,}.*"
#: or if it begins as the keys of well-known services do,
KEY_START = r"(?:^|[^A-Za-z0-9])(?:A[KS]IA[A-Z0-9]{16}|AIza|gh[oprsu]_|github_pat_|glpat-|xox[a-z]-|[sr]k[-_](?:live|test|proj|ant)[-_])"
#: or if it is an address with a password,
URL_PASSWORD = r"://[^/:@]*:([^/@]+)@"
#: or if it follows a credential's name: in the same word, in the next one, or after a link.
NAMED_INSIDE = f"""^.*?(?i:{SECRET_NAMES})[\\w.\\-]*["'`\\])]*[=:]+>?["'`]*(?=[^=:"'`])"""
NAME = f"""(?i:{SECRET_NAMES})[\\w\\-]*["'`\\])]*[=:]*>?$"""
LINK = r"^(?i:[=:]+>?|->|is|was|basic|bearer)$"

#: Most frequent words of the corpus that count as its dictionary, and their least length.
DICTIONARY_WORDS = 4096
DICTIONARY_LENGTH = 3
THRESHOLD = 0.5
TREES, DEPTH, SEED = 40, 8, 3

FEATURES = ["length", "digits", "transitions", "vowels", "dictionary", "path", "assigned", "secret_name", "other_name", "symbols", "key_start", "in_url"]


def candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Words that may be credentials: ``doc_id, position, value`` and the three words before as ``before``.

    Of ``name=value`` and of an address, the value or the password alone is
    ``value``, and what leads to it ends ``before``.
    """
    text = F.col(text_column)
    words = docs.select(
        F.col(id_column).alias("doc_id"), F.split(text, f"[{GAPS}]+").alias("words"), text.rlike(f"(?i:{SECRET_NAMES})").alias("has_name"),
    )

    def may_be_secret(i: Column) -> Column:
        word, last, second_last = (F.get("words", i - back) for back in range(3))
        follows = (last.rlike(NAME) | last.rlike(LINK) & second_last.rlike(NAME)) & word.rlike(r"\w") & ~word.rlike(LINK)
        return (
            (F.length(word) >= 16) & (word.rlike(f"^{CANDIDATE}$") | word.rlike(KEY_START))
            | word.contains("@") & word.rlike(URL_PASSWORD)
            | F.col("has_name") & (word.rlike(NAMED_INSIDE) | follows)
        )

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), may_be_secret)
    found = words.where("words is not null").select("doc_id", "words", F.explode(places).alias("position"))
    start = F.greatest(F.col("position") - 2, F.lit(1))
    word = F.get("words", F.col("position"))
    in_url = word.rlike(URL_PASSWORD)
    lead = F.when(in_url, F.regexp_extract(word, "^.*?://[^/:@]*:", 0)).otherwise(F.regexp_extract(word, NAMED_INSIDE, 0))
    value = F.when(in_url, F.regexp_extract(word, URL_PASSWORD, 1)).otherwise(F.substring(word, F.length(lead) + 1, F.length(word)))
    before = F.array_join(F.slice("words", start, F.col("position") + 1 - start), " ")
    return found.select(
        "doc_id", "position",
        F.when(in_url, value).otherwise(F.regexp_replace(value, r"""^["'`(<\[{]+|["'`)>\].,;:}]+$""", "")).alias("value"),
        F.when(lead == "", before).otherwise(F.ltrim(F.concat_ws(" ", before, lead))).alias("before"),
    )


def dictionary(docs: DataFrame, text_column: str = "text", size: int = DICTIONARY_WORDS) -> list[str]:
    """The corpus's most frequent words of letters; at most ``size``, whatever the corpus."""
    words = docs.select(F.explode(F.split(F.lower(F.col(text_column)), f"[{GAPS}]+")).alias("word"))
    plain = words.where(F.col("word").rlike(f"^[a-z]{{{DICTIONARY_LENGTH},12}}$"))
    return [r.word for r in plain.groupBy("word").count().orderBy(F.col("count").desc(), "word").limit(size).collect()]


def features(found: DataFrame, known_words: list[str]) -> DataFrame:
    """``found`` (``value, before``) with the forest's inputs."""
    value, before = F.col("value"), F.lower(F.concat_ws(" ", "before", "value"))
    length = F.greatest(F.length(value), F.lit(1))
    change = "(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])|(?<=[a-z])(?=[A-Z])|(?<=[A-Z]{2})(?=[a-z])"
    runs = F.regexp_extract_all(F.lower(value), F.lit(f"[a-z]{{{DICTIONARY_LENGTH},}}"), F.lit(0))
    known = F.filter(runs, lambda run: F.array_contains(F.lit(known_words) if known_words else F.array(F.lit("")), run))

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def flag(condition: Column) -> Column:
        return condition.cast("double")

    return found.withColumns({
        "length": F.length(value).cast("double"),
        "digits": share("[0-9]"),
        "transitions": share(change),
        "vowels": share("[aeiouyAEIOUY]"),
        "dictionary": F.length(F.array_join(known, "")) / length,
        "path": flag(value.rlike(r"://|^[./~]|/.*/|\.[a-z]{2,4}$")),
        "assigned": flag(before.rlike("""[=:]\\s*["'`]?[^\\s=:]+$""")),
        "secret_name": flag(before.rlike(SECRET_NAMES)),
        "other_name": flag(before.rlike(OTHER_NAMES)),
        "symbols": share("[^A-Za-z0-9]"),
        "key_start": flag(value.rlike(KEY_START)),
        "in_url": flag(F.col("before").rlike("://[^/@ ]*:$")),
    })


def _vectors(found: DataFrame, known_words: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(features(found, known_words))


def train(labelled: DataFrame, known_words: list[str]) -> RandomForestClassificationModel:
    """Fit the forest to labelled findings: ``value, before, is_secret``; the caller bounds their number."""
    # Training reads its rows several times.
    labelled = saved(labelled.where("value is not null and is_secret is not null"), "labelled-findings")
    rows = _vectors(labelled, known_words)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED)
    return forest.fit(rows.select("features", F.col("is_secret").cast("double").alias("label")))


def scan(
    docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """Credentials in all documents: ``doc_id, position, value, before, probability``.

    Every candidate is judged; those under ``threshold`` are dropped as false
    positives.  ``position`` counts words.  Null and empty texts have no findings,
    and repeated rows repeat theirs.
    """
    known_words = dictionary(docs, text_column)
    judged = train(labelled, known_words).transform(_vectors(candidates(docs, id_column, text_column), known_words))
    judged = judged.withColumn("likely", vector_to_array("probability")[1])
    return judged.where(F.col("likely") >= threshold).select("doc_id", "position", "value", "before", F.col("likely").alias("probability"))
