"""Licence texts are found when reworded, and not without their key phrases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cadenza.llm import licenses

# Texts made up for the tests from well-known licence wordings.
REWORDED_MIT = ("Permission is granted herewith, free of charge, to anyone obtaining a copy of this software and its "
                "documentation files, to deal in the Software without restriction, including the rights to use, copy, "
                "modify, merge, publish, distribute, sublicense and sell copies, and to permit persons to whom it is "
                "furnished to do so.")
REWORDED_BSD = ("Redistribution and use in both source and binary forms, modified or not, is permitted provided these "
                "conditions are met: 1. Redistributions of source code must retain the copyright notice, this list of "
                "conditions and the disclaimer. 2. Redistributions in binary form must reproduce the copyright notice "
                "in the documentation or other materials provided with the distribution.")
CASES = {
    "reworded mit": (REWORDED_MIT, {"mit"}),
    "reworded bsd": ("Intro words here. " * 40 + REWORDED_BSD, {"bsd"}),
    "two licences": (REWORDED_MIT + "\n\n" + REWORDED_BSD, {"mit", "bsd"}),
    "no key phrase": (REWORDED_MIT.replace("without restriction", "with care"), set()),
    "words far apart": (REWORDED_MIT.replace(" ", " filler words that move all the rest apart "), set()),
    "words in another order": (" ".join(sorted(REWORDED_MIT.split())), set()),
    "tag": ("// SPDX-License-Identifier: MIT", {"mit"}),
    "tag with version": ("SPDX-License-Identifier: GPL-3.0-or-later", {"gpl"}),
    "names": ("GNU GPL v3, Apache-2.0, Boost Software License, Eclipse Public License 2.0",
              {"gpl", "apache", "boost", "epl"}),
    "prose": ("You may copy the key of the house free of charge.", set()),
    "empty": ("", set()),
    "missing": (None, set()),
}


@pytest.fixture(scope="module")
def labels(spark):
    rows = spark.createDataFrame([(name, text) for name, (text, _) in CASES.items()], "doc_id string, text string")
    found = licenses.scan_licenses(rows).select("doc_id", F.col("matches.label").alias("labels"))
    return {r["doc_id"]: set(r["labels"]) for r in found.collect()}


@pytest.mark.parametrize("name", CASES)
def test_labels(labels, name):
    assert labels[name] == CASES[name][1]


def test_phrases_equal_brute_force(spark, sf001):
    import re

    documents = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    found = licenses.scan_licenses(documents).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for row in found:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row["doc_id"]].translate(lower))
        expected = {(p, i) for p in licenses.PHRASES for i in range(len(words))
                    if words[i:i + len(p.split())] == p.split()}
        got = {(m["phrase"], m["start"]) for m in row["matches"] if m["phrase"] in licenses.PHRASES}
        assert got == expected and row["n_words"] == len(words)
