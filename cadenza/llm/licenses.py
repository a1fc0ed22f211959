"""Licence scan with a positional index of rare licence words.

Names of licences are phrases that must stand word for word.  Licence texts are templates that may
be reworded in places: a document's rare licence words are looked up with their positions in each
template, enough of them must agree on where the text starts, and its key phrases must stand there.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.words import plain_words

# Short licence phrases and the label each one proves.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}
# Further names and openings of licence texts, with their labels.
NOTICES = {
    "licensed under cc by nc": "cc-by-nc",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "subject to the terms of the mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "cc0": "cc0",
    "creative commons zero": "cc0",
    "unlicense": "unlicense",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "gnu gpl": "gpl",
    "gnu lgpl": "lgpl",
    "gnu agpl": "agpl",
    "apache 2 0": "apache",
    "boost software license": "boost",
    "eclipse public license": "epl",
    "mozilla public license": "mpl",
}
# Identifiers that may follow "SPDX-License-Identifier:", as words; versions after them don't matter.
SPDX = {"mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "mpl": "mpl", "epl": "epl",
        "bsd": "bsd", "0bsd": "bsd", "isc": "isc", "bsl": "boost", "zlib": "zlib"}
NOTICES |= {f"spdx license identifier {name}": label for name, label in SPDX.items()}

# Licence texts: name, label, wording and the phrases that no version of the text may lack.
TEMPLATES = [
    ("mit text", "mit", """
permission is hereby granted free of charge to any person obtaining a copy of this software and associated
documentation files the software to deal in the software without restriction including without limitation the
rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
persons to whom the software is furnished to do so subject to the following conditions""",
     ("free of charge", "without restriction")),
    ("bsd text", "bsd", """
redistribution and use in source and binary forms with or without modification are permitted provided that the
following conditions are met redistributions of source code must retain the above copyright notice this list of
conditions and the following disclaimer redistributions in binary form must reproduce the above copyright notice
this list of conditions and the following disclaimer in the documentation and or other materials provided with
the distribution""",
     ("source and binary forms", "copyright notice")),
    ("isc text", "isc", """
permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
granted provided that the above copyright notice and this permission notice appear in all copies""",
     ("with or without fee", "permission notice")),
    ("gpl notice", "gpl", """
this program is free software you can redistribute it and or modify it under the terms of the gnu general public
license as published by the free software foundation either version 3 of the license or at your option any later
version this program is distributed in the hope that it will be useful but without any warranty""",
     ("free software", "general public license")),
    ("boost text", "boost", """
permission is hereby granted free of charge to any person or organization obtaining a copy of the software and
accompanying documentation covered by this license the software to use reproduce display distribute execute and
transmit the software and to prepare derivative works of the software""",
     ("person or organization", "accompanying documentation")),
    ("zlib text", "zlib", """
permission is granted to anyone to use this software for any purpose including commercial applications and to
alter it and redistribute it freely subject to the following restrictions the origin of this software must not be
misrepresented altered source versions must be plainly marked as such""",
     ("commercial applications", "altered source versions")),
]
# Rare words by which a template is looked up, the share of them that must agree on its start, and how
# far, as a share of its length, the places they point to may lie apart.
RARE_WORDS, AGREEING, DRIFT = 16, 0.5, 0.25
PLACES = "array<struct<phrase:string,label:string,start:long,rarity:double>>"


def rare_word_counts(documents: DataFrame, phrases: Iterable[str], text: str = "text") -> dict[bytes, int]:
    """Number of documents that hold each licence word, over all documents."""
    wanted = frozenset(w for p in phrases for w in p.encode().split())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for batch in batches:
            for raw in batch["raw"]:
                seen.update(wanted.intersection(plain_words(raw)))
        yield pd.DataFrame({"word": pd.Series([w.decode() for w in seen], dtype=object),
                            "n": pd.Series(list(seen.values()), dtype="int64")})

    rows = (documents.select(F.col(text).cast("binary").alias("raw")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())  # one row for each licence word at most
    return {r["word"].encode(): r["n"] for r in rows}


class Template:
    """A licence text, found by the positions of its rare words."""

    def __init__(self, words: list[bytes], keys: Iterable[str], counts: dict[bytes, int]):
        self.keys = [key.encode().split() for key in keys]
        self.key_words = {w for key in self.keys for w in key}
        distinct = sorted(set(words), key=lambda w: (counts.get(w, 0), w))
        rare = [w for w in distinct if w in counts][:RARE_WORDS]  # A word that no document holds finds nothing.
        self.postings = {w: [at for at, other in enumerate(words) if other == w] for w in rare}
        self.rarest, self.length = (rare or distinct)[0], len(words)
        self.least, self.drift = math.ceil(min(RARE_WORDS, len(distinct)) * AGREEING), int(len(words) * DRIFT)

    def starts(self, words: list[bytes], hits: list[tuple[int, bytes]]) -> Iterator[int]:
        """Where the text starts in a document; each hit is a start that a rare word points to."""
        hits.sort()
        places = [[i for i, w in enumerate(words) if w == key[0] and words[i:i + len(key)] == key] for key in self.keys]
        agreeing, low, free = Counter(), 0, -self.length
        for start, word in hits:
            agreeing[word] += 1
            while start - hits[low][0] > self.drift:
                agreeing[hits[low][1]] -= 1
                if not agreeing[hits[low][1]]:
                    del agreeing[hits[low][1]]
                low += 1
            first = hits[low][0]
            if len(agreeing) >= self.least and first >= free and all(
                    self._any_between(p, first - self.drift, start + self.length + self.drift) for p in places):
                yield max(0, first)
                free = first + self.length

    @staticmethod
    def _any_between(places: list[int], low: int, high: int) -> bool:
        at = bisect_left(places, low)
        return at < len(places) and places[at] < high


def scan_licenses(documents: DataFrame, phrases: dict[str, str] | None = None, text: str = "text",
                  keep: tuple[str, ...] = ("doc_id",), templates: list[tuple] | None = None) -> DataFrame:
    """Every place where a licence phrase or a licence text stands, per document.

    Each phrase is looked up by its rarest word in the corpus; its second rarest must stand at
    the right distance, and then all its words are verified.  Returns the ``keep`` columns,
    ``n_words`` and ``matches`` (phrase, label, first word's number, rarity of the looked-up word
    from 0 to 1).  A licence text found by its template has the template's name as phrase and starts
    about where its first word would stand.  A missing or empty text has no words and no matches;
    repeated rows are scanned each on their own.
    """
    templates = TEMPLATES if phrases is None and templates is None else templates or []
    phrases = {**PHRASES, **NOTICES} if phrases is None else phrases
    counts = rare_word_counts(documents, [*phrases, *[wording for _, _, wording, _ in templates]], text)
    total = max(2, sum(counts.values()) + 1)

    def entry(phrase: str, label: str, word: bytes) -> dict:
        return {"phrase": phrase, "label": label, "rarity": 1 - math.log(counts.get(word, 0) + 1) / math.log(total + 1)}

    index: dict[bytes, list] = {}
    known = []
    for number, (phrase, label) in enumerate(phrases.items()):
        words = phrase.encode().split()
        rare = sorted(range(len(words)), key=lambda i: (counts.get(words[i], 0), words[i], i))
        first, second = rare[0], rare[min(1, len(rare) - 1)]
        index.setdefault(words[first], []).append((first, second - first, words[second], words, number))
        known.append(entry(phrase, label, words[first]))
    texts = []
    for name, label, wording, keys in templates:
        template = Template(wording.encode().split(), keys, counts)
        texts.append((template, entry(name, label, template.rarest)))
    looked_up = frozenset(w for template, _ in texts for w in template.postings.keys() | template.key_words)

    def scan(raw: bytes | None) -> list[dict]:
        words = plain_words(raw)
        found = []
        for at in [i for i, w in enumerate(words) if w in index]:
            for offset, step, second, phrase_words, number in index[words[at]]:
                start = at - offset
                if (start >= 0 and at + step < len(words) and words[at + step] == second
                        and words[start:start + len(phrase_words)] == phrase_words):
                    found.append({**known[number], "start": start})
        held = looked_up.intersection(words)
        for template, names in texts:
            rare = held & template.postings.keys()
            if len(rare) >= template.least and held >= template.key_words:
                hits = [(at - position, w) for at, w in enumerate(words) if w in rare for position in template.postings[w]]
                found += [{**names, "start": start} for start in template.starts(words, hits)]
        return found

    places = F.pandas_udf(lambda s: pd.Series([scan(raw) for raw in s], dtype=object), PLACES)
    n_words = F.pandas_udf(lambda s: pd.Series([len(plain_words(raw)) for raw in s], dtype="int64"), "long")
    raw = F.col(text).cast("binary")
    return documents.select(*keep, n_words(raw).alias("n_words"), places(raw).alias("matches"))
