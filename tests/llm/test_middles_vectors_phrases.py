"""Middle filling, exact vector search and phrase mining against brute force on small rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import collocations, fill_in_middle, vector_search

SCHEMA = "doc_id long, text string, lang string, n string, score string"
# Invented texts: empty, missing and long ones, markers, and letters beyond the first plane.
TEXTS = [None, "", "a", "abc def", "Ünï 日本🎵 x", "has <P> in it", "a<b S> <", "word, " * 4000, "é" * 500 + "abc" * 9, "\n\t ?"]


def rewritten(doc_id: int | None, text: str | None) -> tuple:
    """The rules of middle filling, step by step."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digits = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in (0, 8, 16, 24)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    p, m, s = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(units), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(units), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_middles_are_cut_by_the_rules_and_restored(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "en", "x", "y") for i in range(120)] + [(None, "no id", None, None, None)]
    docs = spark.createDataFrame(rows + rows[:10], SCHEMA)
    made = fill_in_middle.fill_in_middle(docs, keep=("doc_id", "text"))
    got = made.withColumn("back", fill_in_middle.restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) + 10 and {r["form"] for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == rewritten(r["doc_id"], r["text"])
        assert r["back"] == (r["text"] or "")
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_skip_list_reaches_every_rank():
    widths = np.random.default_rng(2).integers(1, 9, 3000)
    units = fill_in_middle.SkipList(widths)
    assert len(units.lanes) > 2
    assert [units.place(i) for i in range(3001)] == [0, *np.cumsum(widths).tolist()]


@pytest.mark.parametrize("blocks", [(1 << 16, 1 << 20), (3, 40)])
def test_vector_search_misses_nothing(spark, monkeypatch, blocks):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", blocks[0])
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", blocks[1])
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 3, (300, 6))
    vectors[100:200] = vectors[100]  # A third of all rows is one vector.
    vectors[200:220] = vectors[200] + rng.normal(0, 0.01, (20, 6))
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(300, None, "x"), (301, [1.0, None], "x"), (302, [float("nan")] * 6, "x"), (303, [float("inf")] * 6, "x"), (None, [1.0], "x")]
    table = spark.createDataFrame(rows + odd + [(304, [2.5, -1.0], "x"), (305, [], "x")], "vec_id long, v array<double>, score string")
    usable = table.where(F.col("vec_id").isNotNull() & vector_search.usable("v"))
    file, grid = vector_search.vector_file(usable.select("vec_id", vector_search.scaled("v").alias("vector")))
    assert grid["width"] > 1
    got = defaultdict(list)
    for r in vector_search.search(file.where("vec_id % 19 = 0"), file, grid, 7).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    whole = {i: np.floor(64 * v).astype(int).tolist() for i, v in enumerate(vectors)} | {304: [160, -64, 0, 0, 0, 0], 305: [0] * 6}
    expected = {q: sorted(((i, int(np.dot(whole[q], v))) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:7]
                for q in whole if q % 19 == 0}
    assert got == expected


def test_vector_search_takes_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [1]), (2, [5]), (2, [7])], "vec_id long, vector array<long>")
    file, grid = vector_search.vector_file(table)
    got = vector_search.search(file, file, grid, 20).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 7), (1, 2, 2, 5), (2, 1, 1, 5)]
    file, grid = vector_search.vector_file(table.limit(0))
    assert vector_search.search(file, file, grid, 20).count() == 0


def strongest(rows: list[tuple], least: int, top: int) -> list[tuple]:
    """All phrases counted and scored one by one."""
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        plain = (text or "").translate(str.maketrans(collocations.UPPER, collocations.LOWER))
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", plain):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        gone = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                if j - i < len(p) and 100 * a >= 80 * frequent[p[i:j]]}
        scored = []
        for p in frequent.keys() - gone:
            score, k = min((2_000_000 * c[p] // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_phrases_are_those_of_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "COUNTERS", 40)  # Many hash partitions, whose summaries must drop phrases.
    monkeypatch.setattr(collocations, "CHUNK_WORDS", 300)
    monkeypatch.setattr(collocations, "TEXT_WORDS", 200)
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(30)] + ["Éa", "日本", "\x1c"]
    texts = [" ".join(rng.choice(words, 60)).replace(" w7", ". W7") + "\tNew York city, hot dog" for _ in range(60)]
    rows = [(t, (None, "en", "de")[i % 3]) for i, t in enumerate(texts)] + [("same row of words " * 20, "en")] * 9
    rows += [(None, "en"), ("", None), (" .,; ", "fr"), ("once only", "fr")]
    docs = spark.createDataFrame([(i, t, lang, "x", "y") for i, (t, lang) in enumerate(rows)], SCHEMA)
    got = sorted(tuple(r) for r in collocations.collocations(docs, least=6, top=50).collect())
    assert got == strongest(rows, 6, 50) and len(got) > 10
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_summaries_lose_no_frequent_key():
    rng = np.random.default_rng(6)
    keys = np.concatenate([np.repeat(np.arange(20), 30), np.arange(100, 5000)]).astype(np.uint32)
    rng.shuffle(keys)
    summary = collocations.Summary(len(keys) // 30 + 1)
    for part in np.array_split(keys, 50):
        summary.add(*np.unique(part, return_counts=True))
        summary.merge()
    kept = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
    assert len(kept) <= summary.capacity and summary.error < 30
    assert all(30 - summary.error <= kept[k] <= 30 for k in range(20))
