"""Training-text operators against small hand-built rows and brute force."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.llm import (decontamination, html_text, licenses, line_dedup, mixing, quality_ratio, rule_ensemble,
                         simhash, toxicity, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, fp string"
LONG = " ".join(f"word{i}" for i in range(30_000))
# Invented rows: null columns, empty and very long texts, repeated rows and ids, clashing names.
ODD = [(1, None, None, None, "x", "y"), (None, "a b c", "en", "s", "x", "y"), (2, "", "en", "s", "x", "y"),
       (3, LONG, "de", "t", "x", "y"), (3, LONG, "de", "t", "x", "y"), (3, "other words here", None, "t", None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", "x", "y") for i, t in enumerate(texts)], SCHEMA)


def test_every_operator_takes_odd_rows_and_empty_tables(spark, odd, empty):
    items = spark.createDataFrame([(1, "a b"), (2, None), (3, "")], "item_id long, text string")
    net = toxicity.train([], np.zeros(0))
    for docs, n in ((odd, 6), (empty, 0)):
        assert licenses.scan_licenses(docs).count() == n
        assert line_dedup.dedup_lines(docs).count() == n
        assert simhash.near_duplicates(docs).count() == n
        assert quality_ratio.judge_quality(docs, docs).count() == n
        assert decontamination.find_contamination(docs, items).count() == n
        assert decontamination.find_contamination(docs, items.limit(0)).count() == n
        assert mixing.plan_mixture(docs, mixing.source_weights(docs)).count() == n
        assert toxicity.score_toxicity(docs, net, {None: 0.5}).count() == n
        assert rule_ensemble.score_quality(docs, *rule_ensemble.fit_rules(np.zeros((0, 12)), np.zeros(0))).count() == n
        assert mixing.mix_sources(docs, mixing.source_weights(docs)).columns == docs.columns


def test_globs_match_like_a_plain_matcher():
    globs = ["*.com/en/**", "a?c*", "**x**y", "*", "long" * 20 + "**"]
    texts = [".a.com/en/x", ".a.com/fr/", "abc", "ab/c", "1x2y", "", "long" * 20 + "/z", "a/b/c"]
    plain = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
    patterns = [re.sub(r"\*\*|\*|\?|.", lambda m: plain.get(m[0], re.escape(m[0])), g) for g in globs]
    expected = [next((i for i, p in enumerate(patterns) if re.fullmatch(p, t, re.S)), -1) for t in texts]
    assert url_filter.GlobAutomaton(globs).first_match([t.encode() for t in texts]).tolist() == expected


def test_sources_reach_their_targets(spark):
    docs = spark.range(3000).select("id", F.lit("one two three").alias("text"), F.when(F.col("id") % 10 < 7, "a").when(
        F.col("id") % 10 < 9, "b").alias("source")).withColumnRenamed("id", "doc_id")
    plan = mixing.plan_mixture(docs, mixing.source_weights(docs))
    rows = plan.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("t"),
                                      F.max("copies").alias("most")).collect()
    assert sum(r["t"] for r in rows) == pytest.approx(1.5 * 9000)
    assert all(abs(r["taken"] / r["t"] - 1) < 0.1 and r["most"] <= 2 for r in rows)


def test_licence_phrases_are_found_where_they_stand(spark):
    docs = documents(spark, ["Mit der MIT License, the mit-license!", "apache licenses"])
    first, second = licenses.scan_licenses(docs).orderBy("doc_id").collect()
    assert [m["start"] for m in first["matches"]] == [2, 5] and not second["matches"]


def test_common_licences_have_labels(spark):
    names = {"GNU Lesser General Public License": "lgpl", "GNU Affero General Public License": "agpl",
             "CC0 1.0 Universal": "cc0", "released under the Unlicense": "unlicense"}
    rows = licenses.scan_licenses(documents(spark, list(names))).orderBy("doc_id").collect()
    assert [[m["label"] for m in r["matches"]] for r in rows] == [[label] for label in names.values()]


LINE = "the quick brown fox jumps over the lazy dog near the old river bank"


def test_lines_within_one_character_of_an_earlier_line_go(spark):
    others = [LINE, LINE.upper(), LINE.replace("lazy", "lizy"), LINE.replace("lazy", "laz"), f"{LINE}s", LINE.replace("lazy", "slow"),
              LINE.replace("lazy", "laz9")]
    kept = line_dedup.dedup_lines(documents(spark, [f"{t}\nshort {i}" for i, t in enumerate(others)])).orderBy("doc_id").collect()
    assert [r["dropped_lines"] for r in kept] == [0, 1, 1, 1, 1, 0, 0]
    assert kept[1]["text"] == "short 1"


def test_a_line_goes_only_if_it_is_close_to_one_that_stays(spark):
    chain = [LINE]
    for i in range(8):  # Each line differs from the one before in one more place.
        chain.append(chain[-1][:6 * i + 2] + "#" + chain[-1][6 * i + 3:])
    kept = line_dedup.dedup_lines(documents(spark, chain)).orderBy("doc_id").collect()
    assert [r["text"] for r in kept] == [t if i % 2 == 0 else "" for i, t in enumerate(chain)]


def test_repeated_passages_go_whatever_else_their_line_holds(spark):
    passage = "It was a b c d e f g h. So it was. Then i j k l m n o p q came."
    clause = "and r s t u v w x y z followed it, "
    long = " ".join(f"v{i}" for i in range(50))
    texts = [f"{passage} {long}, {clause}the end.", f"New words here. {passage} More new words.",
             f"{long.replace('v', 'u')}, {clause}no end.", "ha. " * 20 + "\nnew", "In 1931. So it was. Fine.", "Subscribe!\na", "b\nSubscribe!"]
    kept = line_dedup.dedup_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in kept] == [texts[0], "New words here. More new words.", texts[2].replace(clause, ""),
                                         "ha.\nnew", texts[4], texts[5], "b"]
    assert [r["dropped_lines"] for r in kept] == [0, 0, 0, 0, 0, 0, 1]


def one_edit(a: str, b: str) -> bool:
    """Whether two long texts differ in one character that is not a digit."""
    if min(len(a), len(b)) < line_dedup.LETTERS_PER_EDIT or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:] and not any(t[i:i + 1].isdigit() for t in ((a, b) if len(a) == len(b) else (b,)))


def test_repeated_pieces_are_those_of_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "CHUNK", 700)
    monkeypatch.setattr(line_dedup, "PART_CHARS", 5000)
    rng = np.random.default_rng(8)
    words = "alpha beta gamma delta epsilon Zeta eta theta 17 iota".split()
    lines = [" ".join(rng.choice(words, n)) for n in (3, 11, 12, 12, 13, 14)]
    texts = []
    for _ in range(90):
        own = list(rng.choice(lines, 3))
        for i in range(3):
            for at in rng.integers(0, len(own[i]), rng.integers(0, 3)):
                own[i] = own[i][:at] + rng.choice(["", "x", "é", "5", own[i][at] * 2]) + own[i][at + 1:]
        texts.append(rng.choice([". ", "\n", ",\n\n"]).join(own))
    pieces = [(i, n, "".join(p.split()).lower()) for i, t in enumerate(texts)
              for n, p in enumerate(p for p in re.split(r"(?<=[.!?,;:])\s+|\n", t) if p.strip())]
    stay, seen, gone = [], set(), set()
    for i, n, p in pieces:
        if p in seen or any(one_edit(p, q) for q in stay):
            gone.add((i, n))
        else:
            stay.append(p)
            seen.add(p)
    found = line_dedup.repeated_pieces(documents(spark, texts)).collect()
    assert {(r["id"], n) for r in found for n in r["dropped"]} == gone and len(stay) > 20


def test_copies_leave_line_dedup_as_one_document(spark):
    body = "\n".join(" ".join(f"w{i}x{j}" for j in range(12)) for i in range(5))
    short = "\n".join(f"short line {i}" for i in range(20))
    verse = "\n".join(f"other line {i}" for i in range(20))
    texts = [f"Title.\n{body}\n{short}", f"Title.\n{body}\n{short}", f"{verse}\n{body}", None, "", "Hm."]
    left = corpus_pipeline.line_deduplication(spark, documents(spark, texts), "").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["text"]) for r in left] == [(0, texts[0]), (2, verse), (3, None), (4, ""), (5, "Hm.")]


def test_main_text_leaves_clutter_out(spark):
    page = ("<body><nav><a>menu</a></nav><div class='post-7'><p>Main &amp; <b>bo</b>ld text, long enough.<p>More of it."
            "<div class=comments>first!</div></div><footer>&copy; me</footer>")
    rows = spark.createDataFrame([(1, "http://h/", page), (2, None, None), (3, "http://h/", "")],
                                 "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(rows).collect()}
    assert got == {1: "Main & bold text, long enough. More of it.", 2: "", 3: ""}


@pytest.mark.parametrize("page", [
    "<body class='single no-sidebar'><article>{}</article>", "<body><div class='content has-sidebar'>{}</div>",
    "<body class=widget><article class='post comments-open'>{}</article><div class='site-footer'>x</div>",
    "<body><article data-role='share' data-id=\"ad\">{}</article><div id=comment-list>first!</div>",
    "<main class=share><p>{}</p><div class='main ad-slot'>Buy!</div></main>",
    "<article>{}<ul class='share-buttons'><li>Share</ul></article>"])
def test_ordinary_class_names_hide_no_article(page):
    body = "The <ins>long</ins>est text, in<del>s</del>ert<label>ed</label>."
    page = page.format(body)
    assert html_text.text_at(page, html_text.best_path(page)) == "The longest text, inserted."


def test_title_in_an_articles_header_is_kept():
    page = "<header><h1>Site</h1></header><article><header><h1>Title</h1><p>by me</p></header><p>Text of it.</p></article>"
    assert html_text.text_at(page, html_text.best_path(page)) == "Title Text of it."


def test_main_text_keeps_what_stands_beside_its_largest_part():
    body = "The long text of the article goes on and on. " * 5
    pages = {f"<body><article><h1>Title</h1><p>Lead.</p><div class=body>{body}</div></article><div>Legal.</div>": f"Title Lead. {body}",
             f"<body><article><section class=a>First part.</section><section class=b>{body}</section></article>": f"First part. {body}",
             f"<body><article class=a>One.</article><article class=b>{body}</article>": f"One. {body}",
             f"<body><div><div><h1>Title</h1><div class=body>{body}</div></div></div><nav>menu</nav>": f"Title {body}"}
    for page, text in pages.items():
        assert html_text.text_at(page, html_text.best_path(page)) == text.strip()


@pytest.mark.parametrize("block", [5, 2048])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    rng = np.random.default_rng(3)
    base = rng.integers(-2 ** 62, 2 ** 62, 40)
    prints = sorted({int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (6, 2))})
    from cadenza.llm.components import connected_components
    got = connected_components(simhash.close_links(spark.createDataFrame([(p,) for p in prints], "fp long")))
    parent = {p: p for p in prints}

    def find(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for a, b in itertools.combinations(prints, 2):
        if bin((a ^ b) & (2 ** 64 - 1)).count("1") <= 3:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    found = {r["node"]: r["component"] for r in got.collect()}
    assert {p: found.get(p, p) for p in prints} == {p: find(p) for p in prints}


def test_benchmark_windows_are_found_word_for_word(spark):
    item = "one two three four five six seven eight nine ten eleven"
    items = spark.createDataFrame([(7, item), (8, "rare pair")], "item_id long, text string")
    docs = documents(spark, [f"x {item.upper()} y", item.replace("five", "5"), "a Rare, pair", "rare a pair"])
    got = decontamination.find_contamination(docs, items).orderBy("doc_id").collect()
    assert [(r["n_hit"], r["item_ids"]) for r in got] == [(11, ["7"]), (0, []), (2, ["8"]), (0, [])]


def test_greek_initials_do_not_hide_a_benchmark_passage(spark):
    item = "Ο Γ.Σ. Παππας εγραψε ενα βιβλιο για την Αθηνα το 1950"
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    got = decontamination.find_contamination(documents(spark, [f"x {item} y"]), items).collect()
    assert [(r["n_hit"], r["item_ids"]) for r in got] == [(12, ["7"])]


def test_all_good_documents_are_trusted(spark):
    docs = spark.range(20_100).select(F.col("id").alias("doc_id"), F.lit("a b").alias("text"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") < 20_050, 1).otherwise(0).alias("quality"))
    assert quality_ratio.trusted_documents(docs, labels.unionByName(labels)).count() == 20_050


def test_classifiers_learn_a_simple_signal():
    rng = np.random.default_rng(0)
    # Invented texts: one made-up word marks the toxic ones.
    texts = [" ".join(f"w{rng.integers(50)}" for _ in range(40)) + (" nastyword" if i % 4 == 0 else "") for i in range(400)]
    truth = np.array([i % 4 == 0 for i in range(400)], float)
    net = toxicity.train([toxicity.word_ids(t.encode()).astype(np.int64) for t in texts[:300]], truth[:300])
    assert np.mean([(net.score(t.encode()) >= 0.3) == y for t, y in zip(texts[300:], truth[300:])]) > 0.97
    x = rng.random((500, 12))
    offset, rules = rule_ensemble.fit_rules(x, (x[:, 2] > 0.4).astype(float))
    score = offset + sum(w * rule_ensemble.holds(r, x) for r, w in rules)
    assert np.mean((score > 0) == (x[:, 2] > 0.4)) > 0.97


def test_pipeline_stages_keep_columns_with_odd_names(spark, tmp_path):
    rows = [(i, f"{LINE} {i} " + " ".join(f"t{i}x{j}" for j in range(60)), i % 3, "s", "b") for i in range(12)]
    rows += [(99, rows[0][1], 0, "s", "b"), (None, None, None, None, None), (100, "", 1, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int, source string, _before string")
    spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(rows[5][1].split()[20:40]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    expected = {"line dedup": set(range(12)) | {None, 100}, "benchmark decontamination": {*range(12), 99, 100, None} - {5}}
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, str(tmp_path))
        assert left.columns == docs.columns
        ids = {r["doc_id"] for r in left.select("doc_id", "`a.b`", "_before").collect()}
        assert ids == expected.get(name, ids)


def test_executors_need_no_package_to_score_toxicity(spark, tmp_path):
    import os
    import subprocess
    import sys
    import textwrap
    script = textwrap.dedent("""
        import sys
        sys.path.append(sys.argv[1])  # For this process only; Python workers start without it.
        import numpy as np
        from pyspark.sql import SparkSession
        from cadenza.llm import toxicity
        spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
        docs = spark.createDataFrame([(1, "a b", "en"), (2, None, None)], "doc_id long, text string, lang string")
        net = toxicity.train([], np.zeros(0))
        print("rows", toxicity.score_toxicity(docs, net, {None: 0.5}).toPandas().shape[0])
    """)
    root = os.path.dirname(os.path.dirname(corpus_pipeline.line_dedup.__file__))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script, os.path.dirname(root)], cwd=tmp_path, env=env, capture_output=True,
                          text=True, timeout=300)
    assert "rows 2" in done.stdout, done.stderr[-2000:]


def test_held_out_toxic_texts_are_found(spark):
    rng = np.random.default_rng(1)
    # Invented texts: made-up words mark the toxic ones.
    rows = [(i, " ".join(f"w{rng.integers(60)}" for _ in range(30)) + (" grubble snark" if i % 3 == 0 else ""), "en") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("toxic"))
    net, thresholds = toxicity.fit_toxicity(docs, labels, F.col("doc_id") < 700)
    got = toxicity.score_toxicity(docs.where("doc_id >= 700"), net, thresholds).collect()
    assert np.mean([r["toxic"] == (r["doc_id"] % 3 == 0) for r in got]) > 0.97
