"""Licence scan by a positional index of rare licence words.

The templates below are notices and phrases of common licences. The index holds the
postings (template, position) of their words and each word's inverse document frequency
over the templates. Every template has an anchor, the rarest word of its key phrase. Of a
text, only the anchors that it holds are looked up, the rarest first. Each place of an
anchor implies one place where the key phrase would start; the phrase must stand there word
for word. The template's other rare words are then looked for at the same distances as in
the notice, and enough of their weight must be there.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

#: Label, notice text, and the key phrase that must stand in it word for word. Where a name alone tells the licence,
#: the notice is that name; a longer notice must also agree beyond its phrase, as other licences begin alike.
TEMPLATES = [
    ("mit", "under the MIT License", "under the mit license"),
    ("apache-2", "Apache License, Version 2", "apache license version 2"),
    ("cc-by-nc", "CC BY-NC", "cc by nc"),
    ("mit", "MIT License", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software", "shall be included in all copies or substantial portions of the software"),
    ("apache-2", "you may not use this file except in compliance with the License", "except in compliance with the license"),
    ("apache-2", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND", "unless required by applicable law or agreed to in writing"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution and use in source and binary forms"),
    ("bsd", "Redistribution and use in source and binary forms are permitted", "redistribution and use in source and binary forms"),
    ("bsd", "may be used to endorse or promote products derived from this software without specific prior written permission", "endorse or promote products derived from this software"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted", "for any purpose with or without fee is hereby granted"),
    ("boost", "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license to use, reproduce, display, distribute, execute, and transmit the Software", "to any person or organization obtaining a copy"),
    ("zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software", "in no event will the authors be held liable"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software released into the public domain"),
    ("gpl", "GNU General Public License", "gnu general public license"),
    ("gpl", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation", "gnu general public license"),
    ("lgpl", "GNU Lesser General Public License", "gnu lesser general public license"),
    ("agpl", "GNU Affero General Public License", "gnu affero general public license"),
    ("mpl-2", "Mozilla Public License", "mozilla public license"),
    ("epl", "Eclipse Public License", "eclipse public license"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial", "creative commons attribution noncommercial"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike", "creative commons attribution sharealike"),
    ("cc-by-sa", "CC BY-SA", "cc by sa"),
    ("cc0", "CC0 1.0 Universal", "cc0 1 0 universal"),
]

#: Share of a template's rare-word weight that must agree on one start. The Boost licence shares 0.6 of MIT's notice.
AGREEMENT = 0.75


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in order, A-Z in lower case."""
    return WORD.findall((text or "").encode().lower())


@dataclass
class Match:
    """A key phrase found at word ``start``; ``score`` is the agreeing share of its template's weight."""

    label: str
    template: int
    start: int
    score: float


class LicenceIndex:
    """Postings of the rare words of licence templates."""

    def __init__(self, templates: list[tuple[str, str, str]] = TEMPLATES, rare_words: int = 16):
        texts = [words_of(text) for _, text, _ in templates]
        seen = Counter(w for words in texts for w in set(words))
        self.idf = {w: math.log((1 + len(texts)) / n) for w, n in seen.items()}
        self.templates = []
        self.anchors: defaultdict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for k, (words, (label, _, phrase)) in enumerate(zip(texts, templates)):
            key = words_of(phrase)
            at = next((i for i in range(len(words)) if words[i : i + len(key)] == key), None)
            if at is None:
                raise ValueError(f"the template of {label} doesn't hold its key phrase {phrase!r}")
            # The rarest words of the whole notice stand for the template; the earlier one wins a tie.
            rare = sorted(range(len(words)), key=lambda i: (-self.idf[words[i]], i))[:rare_words]
            anchor = max(range(len(key)), key=lambda i: (self.idf[key[i]], -i))
            self.anchors[key[anchor]].append((k, anchor))
            self.templates.append((label, key, [(words[i], i - at) for i in rare], sum(self.idf[words[i]] for i in rare)))
        self.anchors = dict(self.anchors)

    def scan(self, words: list[bytes]) -> list[Match]:
        """Every place where a template's key phrase stands amid enough of its rare words, in order of the phrase."""
        places: defaultdict[bytes, list[int]] = defaultdict(list)
        for at, word in enumerate(words):
            if word in self.anchors:
                places[word].append(at)
        found = []
        for word in sorted(places, key=self.idf.__getitem__, reverse=True):
            for template, offset in self.anchors[word]:
                label, key, rare, whole = self.templates[template]
                for start in (at - offset for at in places[word]):
                    if start >= 0 and words[start : start + len(key)] == key:
                        agreed = sum(self.idf[w] for w, i in rare if 0 <= start + i < len(words) and words[start + i] == w)
                        if agreed >= AGREEMENT * whole:
                            found.append(Match(label, template, start, min(1.0, agreed / whole)))  # the sums may round apart
        return sorted(found, key=lambda m: (m.start, m.template))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: list[tuple[str, str, str]] = TEMPLATES) -> DataFrame:
    """(id, n_words, matches), one row per document.

    ``matches`` is an array of (label, template, start, score) in order of the start, a word
    number from 0; ``template`` is the number of the template in ``templates``. Null and
    empty texts have no words and no matches.
    """
    index = LicenceIndex(templates)

    @F.pandas_udf("n_words long, matches array<struct<label string, template int, start long, score double>>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        counts, matches = [], []
        for text in texts:
            words = words_of(text)
            counts.append(len(words))
            matches.append([vars(m) for m in index.scan(words)])
        return pd.DataFrame({"n_words": counts, "matches": matches})

    found = docs.select(F.col(id_col), scanned(F.col(text_col)).alias("found"))
    return found.select(id_col, "found.n_words", "found.matches")


def joined_labels(matches: Column) -> Column:
    """The distinct labels of matches, sorted and comma-joined."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
