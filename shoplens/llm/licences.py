"""Scan for licence notices: a trained paragraph classifier, confirmed against templates."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
#: Names of common licences, by family.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "Apache": ["Apache License, Version 2.0", "Apache-2.0"],
    "GPL": ["GNU General Public License, version 3", "GPL, version 2 or later", "GPL-3.0-only"],
    "LGPL": ["GNU Lesser General Public License, version 2.1", "LGPL-2.1-or-later"],
    "AGPL": ["GNU Affero General Public License, version 3", "AGPL-3.0-only"],
    "BSD": ["BSD 3-Clause License", "BSD-2-Clause"],
    "MPL": ["Mozilla Public License, version 2.0", "MPL-2.0"],
    "EPL": ["Eclipse Public License, Version 2.0", "EPL-2.0"],
    "BSL": ["Boost Software License, Version 1.0", "BSL-1.0"],
    "CC BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC BY-ND": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC BY-NC-SA": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC BY-NC-ND": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "Public domain": ["CC0 1.0 Universal", "Unlicense"],
}
#: How a notice names its licence.
NOTICES = [
    "Released under the {}.", "Licensed under the {}.", "Licensed under {}.", "This work is licensed under a {}.",
    "This project is licensed under the terms of the {}.", "License: {}", "SPDX-License-Identifier: {}",
]
#: Opening sentences of licences and of the notices that they ask for.
OPENINGS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "ISC": ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"],
    "Apache": ["Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "AGPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License"],
    "Public domain": ["This is free and unencumbered software released into the public domain.", "Dedicated to the public domain under CC0 1.0 Universal."],
}
TEMPLATES = {family: [*(n.format(name) for name in names for n in NOTICES), *OPENINGS.get(family, [])] for family, names in NAMES.items()}
#: Made up: what other licences are called; notices of these and of names of ordinary words belong to no family.
OTHER_NAMES = ["{} License", "{} Public License, version 1.0", "{} Software License", "{} General License", "{}-1.0", "{} agreement", "{}"]
#: Sentences with a licence's words that grant none.
OTHER = [
    "He renewed his driving license at the public office.",
    "The software was released in version 2.0 of the general plan.",
    "All rights reserved.",
    "See the license for the specific language governing permissions.",
    "A general public meeting was held under the terms of the contract.",
    "The record was released under the title of the film.",
    "This project is licensed under the terms of the agreement.",
]

#: Most paragraphs of the corpus that stand for text without a notice in training.
BACKGROUND = 2000
VARIANTS = 60
#: Worn copies of each template in training, and notices of other licences for each way to write one.
COPIES, OTHERS = 12, 300
STEPS = 400
SEED = 5
#: Least calibrated probability, and least share of a paragraph's word pairs that its family's templates hold;
#: a passage of a longer paragraph must hold more than this share of a template's.
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.5
#: The same for a line that holds no whole notice, as where a licence's sentence is broken into lines.
MIN_LINE_SIMILARITY = 0.75
#: Words on both sides of a passage that are classified with it; they tell CC BY from CC BY-NC.
MARGIN = 2

_WORD = re.compile(r"[^\W\d_]+")


def words_of(paragraph: str) -> list[str]:
    """Words in lower case, without numbers."""
    return _WORD.findall(paragraph.lower())


def pairs_of(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:], strict=False))


def grams(paragraph: str) -> list[str]:
    """Words and pairs of neighbours."""
    words = words_of(paragraph)
    return words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]


@dataclass
class Classifier:
    families: list[str]  # the last is UNKNOWN
    index: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float
    pairs: dict[str, set[tuple[str, str]]]  # word pairs of each family's templates

    def __post_init__(self) -> None:
        self.all_pairs = set().union(*self.pairs.values())
        # What tells a family from the others: word pairs that only its own templates have.
        self.own = {f: p - set().union(*(q for g, q in self.pairs.items() if g != f)) for f, p in self.pairs.items()}
        self.templates = [(family, pairs_of(words_of(t))) for family, templates in TEMPLATES.items() for t in templates]

    def classify(self, words: list[str]) -> tuple[str, float]:
        """The most likely family of some words, and its probability."""
        found = grams(" ".join(words))
        known = [self.index[g] for g in found if g in self.index]
        if not known:
            return UNKNOWN, 1.0
        scores = (self.weights[known].sum(0) / np.sqrt(len(found)) + self.bias) / self.temperature
        chances = np.exp(scores - scores.max())
        best = int(chances.argmax())
        return self.families[best], float(chances[best] / chances.sum())

    def identify(self, paragraph: str) -> list[tuple[str, float, float]]:
        """Each family that a paragraph has a notice of, its probability and the templates' similarity.

        The paragraph may be a notice, or part of one, as a whole, or hold notices
        among other words.  What the templates don't confirm needn't be classified.
        """
        words = words_of(paragraph)
        pairs = pairs_of(words)
        shared = pairs & self.all_pairs
        if not shared:
            return []
        found = []
        for wanted, template in self.templates:
            if len(template & shared) > MIN_SIMILARITY * len(template):
                own = template & self.own[wanted]
                for start, end, similarity in passages(words, template):
                    if 2 * len(own & pairs_of(words[start:end])) < len(own):
                        continue
                    family, chance = self.classify(words[max(start - MARGIN, 0) : end + MARGIN])
                    if family == wanted and chance >= MIN_PROBABILITY:
                        found.append((-similarity, start - end, start, end, family, chance))
        if not found and len(shared) >= MIN_SIMILARITY * len(pairs):
            family, chance = self.classify(words)
            if family != UNKNOWN and chance >= MIN_PROBABILITY and pairs & self.own[family] and (similarity := len(pairs & self.pairs[family]) / len(pairs)) >= MIN_LINE_SIMILARITY:
                found.append((-similarity, -len(words), 0, len(words), family, chance))
        # Where passages of several families overlap, the one most like its template is the notice.
        best, used = {}, {}
        for similarity, _, start, end, family, chance in sorted(found):
            if all(used.get(i, family) == family for i in range(start, end)):
                used.update(dict.fromkeys(range(start, end), family))
                best.setdefault(family, (family, chance, -similarity))
        return sorted(best.values())


def passages(words: list[str], template: set[tuple[str, str]]) -> list[tuple[int, int, float]]:
    """Where words hold most of a template's pairs close together: start, end and the share held.

    A passage is at most a quarter longer than the template; passages don't overlap.
    """
    places = [i for i, pair in enumerate(zip(words, words[1:], strict=False)) if pair in template]
    reach = len(template) * 5 // 4 + 1
    likely = []
    for k, start in enumerate(places):
        held, last = set(), start
        for i in places[k : k + reach]:
            if i - start >= reach:
                break
            if (pair := (words[i], words[i + 1])) not in held:
                held.add(pair)
                last = i
        if len(held) > MIN_SIMILARITY * len(template):
            likely.append((-len(held), last - start, start))
    chosen, used = [], set()
    for held, length, start in sorted(likely):
        if used.isdisjoint(range(start, start + length + 1)):
            used.update(range(start, start + length + 1))
            chosen.append((start, start + length + 2, -held / len(template)))
    return chosen


def train(background: list[str]) -> Classifier:
    """Multinomial logistic regression on sparse word n-grams of worn templates and of ordinary paragraphs.

    A fifth of the examples is kept out to calibrate the probabilities.
    """
    rng = np.random.default_rng(SEED)
    families = [*TEMPLATES, UNKNOWN]
    examples = [(p, len(TEMPLATES)) for p in [*background, *OTHER * VARIANTS]]
    for family, templates in enumerate(TEMPLATES.values()):
        for template in templates:
            words = template.split()
            named = len(words) < 12  # in a short notice every word may matter
            for _ in range(COPIES):
                examples.append((" ".join(w for w in words if named or rng.random() > 0.05), family))
                if not named:  # such sentences are often broken into lines
                    start = rng.integers(len(words) - 6)
                    examples.append((" ".join(words[start : start + rng.integers(6, 12)]), family))
    # Any word may name a licence that has no family, so the wording around a name proves nothing.
    names = sorted({w for p in background for w in words_of(p) if len(w) > 2}) or ["own", "company", "proprietary", "house"]
    for notice in NOTICES:
        for name in rng.choice(names, OTHERS):
            examples.append((notice.format(OTHER_NAMES[rng.integers(len(OTHER_NAMES))].format(name)), len(TEMPLATES)))
    known = sorted({g for t in [*sum(TEMPLATES.values(), []), *OTHER] for g in grams(t)})
    index = {g: i for i, g in enumerate(known)}
    inputs = np.zeros((len(examples), len(known)))
    for row, (paragraph, _) in enumerate(examples):
        found = grams(paragraph)
        for g in found:
            if g in index:
                inputs[row, index[g]] += 1 / np.sqrt(len(found))
    wanted = np.eye(len(families))[[label for _, label in examples]]
    kept_out = rng.random(len(examples)) < 0.2
    weights, bias = np.zeros((len(known), len(families))), np.zeros(len(families))

    def chances(x: np.ndarray, temperature: float = 1.0) -> np.ndarray:
        scores = (x @ weights + bias) / temperature
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    x, y = inputs[~kept_out], wanted[~kept_out]
    balance = (1 / np.maximum(y.sum(0), 1))[y.argmax(1)][:, None] * len(y) / len(families)
    for _ in range(STEPS):
        error = balance * (y - chances(x)) / len(y)
        weights += 8 * (x.T @ error - 1e-5 * weights)
        bias += error.sum(0)
    temperatures = np.geomspace(0.2, 5, 40)
    loss = [-np.log((chances(inputs[kept_out], t) * wanted[kept_out]).sum(1) + 1e-12).mean() for t in temperatures]
    pairs = {f: set().union(*(pairs_of(words_of(t)) for t in templates)) for f, templates in TEMPLATES.items()}
    return Classifier(families, index, weights, bias, float(temperatures[int(np.argmin(loss))]), pairs)


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", background: int = BACKGROUND) -> DataFrame:
    """Licence notices in all documents: ``doc_id, line, family, probability, similarity``.

    Every line is a paragraph, judged whole and by each passage that resembles a
    template; it has one row for each family found.  ``background`` paragraphs of the corpus, chosen by hash, are the only sample, and serve training alone.
    Null and empty texts have no notice; repeated rows repeat theirs.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    first_lines = texts.where("text <> ''").select("doc_id", F.substring_index("text", "\n", 1).alias("line"))
    plain = first_lines.where(~F.lower("line").rlike("licen[cs]e|copyright|public domain"))
    # About twice as many as needed pass by hash, so that few are left to put in order.
    order = F.xxhash64("doc_id", "line")
    share = min(1.0, 2 * background / max(docs.count(), 1))
    sample = plain.where(F.pmod(order, F.lit(1 << 30)) <= int(share * (1 << 30))).orderBy(order, "line").limit(background).collect()
    model = docs.sparkSession.sparkContext.broadcast(train([r.line for r in sample]))

    def notices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                (row, line, *notice)
                for row, text in enumerate(batch.column(1))
                for line, paragraph in enumerate((text.as_py() or "").split("\n"))
                for notice in model.value.identify(paragraph)
            ]
            row, line, family, probability, similarity = zip(*found, strict=True) if found else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(line, pa.int64()), pa.array(family, pa.string()), pa.array(probability, pa.float64()), pa.array(similarity, pa.float64())],
                ["doc_id", "line", "family", "probability", "similarity"],
            )

    return texts.mapInArrow(notices, f"doc_id {id_type}, line long, family string, probability double, similarity double")
