"""Find licence statements with a trained paragraph classifier.

A multinomial logistic regression over sparse word n-grams names the licence
family of a passage or calls it unknown. It learns from variations of the
families' usual statements, and from a bounded sample of the corpus's own
lines as the unknown class; its probabilities are calibrated on variations
it has not seen. A prediction counts once the family's template confirms it.

Lines are joined up to a blank one, so wrapped notices are read as a whole.
Comment marks are no words and change nothing. Each sentence is classified line by
line and joined, in overlapping windows where it is long.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm.texts import map_texts
from wattlake.session import read_table

# The GNU licences differ in one word and the version.
GNU = {"GPL-3.0": ("", "3"), "GPL-2.0": ("", "2"), "AGPL-3.0": ("Affero ", "3"), "LGPL-3.0": ("Lesser ", "3"),
       "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-2.0": ("Library ", "2")}

# Usual statements of each family.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.", "Permission is hereby granted, free "
            "of charge, to any person obtaining a copy of this software and associated documentation files"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0", "Apache License Version 2.0, January 2004"],
    **{family: [f"This work is licensed under the GNU {kind}General Public License, version {version}.",
                f"you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as "
                f"published by the Free Software Foundation, either version {version} of the License, or any later "
                "version"] for family, (kind, version) in GNU.items()},
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Licensed under the Mozilla Public License 2.0."],
    "BSD": ["Released under the BSD 3-Clause License.", "Redistribution and use in source and binary forms, with or "
            "without modification, are permitted provided that the following conditions are met"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                     "Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons "
                     "Attribution-ShareAlike 4.0 International License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 "
                  "International License."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal."],
    "All rights reserved": ["All rights reserved."],
}

# Short names of the families, as package files and SPDX lines write them.
NAMES = {
    "MIT": ["MIT"],
    "Apache-2.0": ["Apache", "Apache-2.0"],
    **{f: [f, f"{f}-only", f"{f}-or-later", f"{f}+"] for f in GNU},
    "MPL-2.0": ["MPL-2.0"],
    "BSD": ["BSD", "BSD-2-Clause", "BSD 2-Clause", "BSD-3-Clause"],
    "CC-BY-NC-4.0": ["CC-BY-NC-4.0"],
    "CC-BY-SA-4.0": ["CC-BY-SA-4.0"],
    "CC-BY-4.0": ["CC-BY-4.0"],
    "CC0-1.0": ["CC0-1.0"],
}
# Short forms are part of many plain sentences, so they count only as a whole line or sentence.
SHORT_FORMS = ("{} License", "The {} License", "The {0} License ({0})", "License: {}", "SPDX-License-Identifier: {}")
# Families whose statements differ in a word or the version are one class of the
# classifier; the closest template names the family.
CLASSES = {"GNU": [*GNU], "CC": ["CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC-BY-4.0"]}
CLASSES |= {family: [family] for family in TEMPLATES if not any(family in c for c in CLASSES.values())}
LEAST_LIKENESS = 0.6
FOUND = "array<struct<line: int, last_line: int, family: string, probability: double, likeness: double>>"


WORD = re.compile(r"[^\W_]+")
SENTENCE_END = re.compile(r"(?<=[.!?;])\s+(?=[^\Wa-z\d_])")
SPDX = re.compile(r"(SPDX-License-Identifier:)(.*)", re.IGNORECASE)
RESERVED = re.compile(r"all\s+rights\s+reserved(?=\W*$|\s*[^\w\s])", re.IGNORECASE)
COPYRIGHT = re.compile(r"copyright|\u00a9|\(c\)", re.IGNORECASE)


def words_of(text: str) -> list[str]:
    """Lower-case words and numbers."""
    return WORD.findall(text.lower())


def word_ngrams(words: list[str], most: int = 3) -> set[str]:
    """Runs of one to ``most`` words."""
    return {" ".join(words[i:i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)}


def ngrams(text: str, most: int = 3) -> set[str]:
    """Runs of one to ``most`` lower-case words or numbers."""
    return word_ngrams(words_of(text), most)


STATEMENTS = {family: [ngrams(t) for t in statements] for family, statements in TEMPLATES.items()}
NOTICES = {family: {tuple(words_of(form.format(name))) for name in names for form in SHORT_FORMS}
           for family, names in NAMES.items()}
LONGEST = max(len(words_of(t)) for statements in TEMPLATES.values() for t in statements)


def likeness(grams: set[str], family: str) -> float:
    """Share of the n-grams of the family's closest statement that the passage holds.
    A statement whose version or other numbers the passage lacks does not count."""
    return max(len(grams & t) / len(t) if {g for g in t if g.isdigit()} <= grams else 0.0 for t in STATEMENTS[family])


def reserves_rights(text: str) -> bool:
    """Whether "all rights reserved" is a statement of its own, not part of a plain sentence:
    it ends at a punctuation mark or the end, and starts after one, with a capital letter,
    or in a copyright line."""
    return any(m[0][0] == "A" or not (before := text[:m.start()].rstrip()) or not before[-1].isalnum()
               or COPYRIGHT.search(before) for m in RESERVED.finditer(text))


def sentences(text: str):
    """Every sentence as a list of its parts: line number and text.

    A sentence goes on over line breaks up to its end or a line without words. Each
    licence of an SPDX expression is a sentence of its own."""
    parts = []
    for number, line in enumerate(text.split("\n")):
        if named := SPDX.search(line):
            for name in re.split(r"\b(?:OR|AND|WITH)\b", named[2]):
                yield [(number, named[1] + name)]
            line = line[:named.start()]
        for part in SENTENCE_END.split(line):
            worded = WORD.search(part)
            if worded:
                parts.append((number, part))
            if parts and (not worded or part.rstrip().endswith((".", "!", "?", ";"))):
                yield parts
                parts = []
    if parts:
        yield parts


@dataclass
class LicenceModel:
    columns: dict[str, int]
    weights: np.ndarray  # n-gram, class; the last row is for every passage

    common: Counter  # how often the sampled lines hold each word

    def __post_init__(self):
        # A passage that lacks all of a statement's rarest words lacks too many of its n-grams.
        self.telling = set()
        for grams in [g for group in STATEMENTS.values() for g in group] + [
                word_ngrams(list(n)) for group in NOTICES.values() for n in group]:
            words = sorted((g for g in grams if " " not in g), key=lambda w: (self.common[w], w))
            self.telling.update(words[:int((1 - LEAST_LIKENESS) * len(grams) / 3) + 1])

    def probabilities(self, grams: set[str]) -> np.ndarray:
        score = self.weights[[self.columns[g] for g in grams if g in self.columns] + [-1]].sum(0)
        score = np.exp(score - score.max())
        return score / score.sum()

    def find(self, text: str | None) -> list[dict]:
        """First and last line number, family, probability and likeness of each licence
        statement. Statements of one family that follow each other within one sentence
        count once."""
        found = []
        for parts in sentences(text or ""):
            lines = [(number, words_of(part), part) for number, part in parts]
            if all(self.telling.isdisjoint(words) for _, words, _ in lines):
                continue
            held = self._read([w for _, words, _ in lines for w in words],
                              [number for number, words, _ in lines for _ in words],
                              " ".join(part for _, _, part in lines))
            if len(lines) > 1:
                joined = [(f["family"], f["line"], f["last_line"]) for f in held]
                held += [f for number, words, part in lines for f in self._read(words, [number] * len(words), part)
                         if not any(f["family"] == family and first <= number <= last for family, first, last in joined)]
            found += sorted(held, key=lambda f: f["line"])
        return found

    def _read(self, words: list[str], numbers: list[int], text: str) -> list[dict]:
        """Statements in ``words``, which stand on the lines ``numbers``. Windows overlap by
        the longest statement, so each statement is whole in one of them."""
        found, before = [], None
        for at in range(0, max(len(words) - LONGEST, 1), LONGEST):
            window = words[at:at + 2 * LONGEST]
            last, before = before, None
            if self.telling.isdisjoint(window):
                continue
            grams = word_ngrams(window)
            p = self.probabilities(grams)
            if not p.argmax():
                continue
            name = [*CLASSES][int(p.argmax()) - 1]
            like, family = max(((1.0 if tuple(words) in NOTICES.get(f, ()) else likeness(grams, f), f)
                                for f in CLASSES[name]), key=lambda found: found[0])
            if like < LEAST_LIKENESS or family == "All rights reserved" and not reserves_rights(text):
                continue
            before = name
            if name != last:
                own = set().union(*STATEMENTS[family])
                held = [i for i in range(len(window) - 2) if " ".join(window[i:i + 3]) in own] or [0]
                found.append({"line": numbers[at + held[0]], "last_line": numbers[min(at + held[-1] + 2, len(words) - 1)],
                              "family": family, "probability": round(float(p.max()), 6), "likeness": like})
        return found


def _variation(text: str, filler: list[str], rng: np.random.Generator) -> str:
    """The statement with a few words lost and others around it."""
    words = [w for w in text.split() if rng.random() > 0.08]
    around = [filler[i] for i in rng.integers(0, len(filler), rng.integers(0, 12))] if filler else []
    cut = int(rng.integers(0, len(around) + 1))
    return " ".join([*around[:cut], *words, *around[cut:]])


def fit_licences(paragraphs: list[str], each: int = 60, seed: int = 0) -> LicenceModel:
    """Train on variations of the templates and on ``paragraphs`` as the unknown class.
    Paragraphs that hold most of a template's n-grams are left out of it."""
    rng = np.random.default_rng(seed)
    grams = [ngrams(p) for p in paragraphs]
    rows = [(g, 0) for g in grams if not any(likeness(g, f) >= 0.5 for f in TEMPLATES)] or [(set(), 0)]
    filler = [w for p in paragraphs[:500] for w in p.split()]
    labels = {family: label for label, families in enumerate(CLASSES.values(), 1) for family in families}
    for family, label in labels.items():
        for i in range(each):
            statements = TEMPLATES[family]
            rows.append((ngrams(_variation(statements[i % len(statements)], filler, rng)), label))
        rows += [(word_ngrams(list(notice)), label) for notice in sorted(NOTICES.get(family, ()))]
    known = sorted({g for group in STATEMENTS.values() for s in group for g in s}
                   | {g for group in NOTICES.values() for n in group for g in word_ngrams(list(n))})
    columns = {g: i for i, g in enumerate(known)}
    x = np.zeros((len(rows), len(columns) + 1))
    for i, (held, _) in enumerate(rows):
        x[i, [columns[g] for g in held if g in columns] + [-1]] = 1
    y = np.eye(len(CLASSES) + 1)[[label for _, label in rows]]
    order = rng.permutation(len(rows))
    learn, check = order[len(order) // 5:], order[:len(order) // 5]
    balance = (1 / np.maximum(y[learn].sum(0), 1))[y[learn].argmax(1)][:, None]
    weights = np.zeros((x.shape[1], len(CLASSES) + 1))
    speed = np.zeros_like(weights)
    for _ in range(400):
        speed = 0.9 * speed - 0.5 * (x[learn].T @ ((_softmax(x[learn] @ weights) - y[learn]) * balance) + 1e-4 * weights)
        weights += speed
    # One factor on all scores makes held-out probabilities true.
    loss = lambda f: -np.log((_softmax(f * (x[check] @ weights)) * y[check]).sum(1) + 1e-12).mean()
    common = Counter(w for p in paragraphs for w in set(words_of(p)))
    return LicenceModel(columns, weights * min(np.geomspace(0.1, 10, 41), key=loss), common)


def _softmax(score: np.ndarray) -> np.ndarray:
    score = np.exp(score - score.max(1, keepdims=True))
    return score / score.sum(1, keepdims=True)


def scan_licences(docs: DataFrame, sample: int = 1000, longest: int = 2000) -> DataFrame:
    """``docs`` with ``licences``: lines, family, probability and likeness of every
    licence statement in the whole text, however long.

    Null and empty texts have none; repeated rows each get their own; an empty table
    gives an empty one. The unknown class is learnt from at most ``4 * sample`` different
    lines of up to ``longest`` characters, from the texts of ``sample`` ids, both taken in
    the order of a hash. A column named ``licences`` is replaced."""
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(ids), "doc_id")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where(
        (F.length(F.trim("line")) > 0) & (F.length("line") <= longest)).distinct()
    chosen = lines.orderBy(F.xxhash64("line"), "line").limit(4 * sample).collect()
    model = fit_licences([r["line"] for r in chosen])
    fields = pa.list_(pa.struct([("line", pa.int32()), ("last_line", pa.int32()), ("family", pa.string()),
                                 ("probability", pa.float64()), ("likeness", pa.float64())]))
    return map_texts(docs, "text", f"licences {FOUND}", lambda: lambda texts: [
        pa.array([model.find(t) for t in texts], fields)])


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families of every document, comma-joined, and the statements found."""
    found = scan_licences(read_table(spark, folder, "documents").select("doc_id", "text"))
    families = F.array_join(F.array_sort(F.array_distinct("licences.family")), ",")
    return found.select("doc_id", families.alias("families"), F.size("licences").alias("n_statements"), "licences")
