"""Filters, groups, scores and page text against brute force or held-out labels, with odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from archivescan.llm import jaccard_join, mixing, page_text, quality_model, quality_rules, text_profiles, toxicity, vector_search

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, n_words string, size int"
BASE = [f"word{i}" for i in range(60)]


def varied(*places):
    return " ".join(f"other{at}" if at in places else word for at, word in enumerate(BASE))


# Invented texts: near and exact copies, repeats, symbols, no words, nulls and repeated ids.
TEXTS = [(1, varied()), (2, varied(3)), (3, varied(3, 40)), (4, varied(10, 20, 30, 50)), (5, varied().upper()), (6, None), (7, ""),
         (8, " \n\t"), (9, "one two"), (10, "One  two"), (11, "a b c a b c a b c\nx\nx\n\nx"), (12, "so### much$$$ junk%%% " * 20),
         (2, varied(3)), (2, "same id and another text"), (None, "a text without an id"), (13, "ab " * 5000)]


def documents(spark):
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 2 else None, f"s{(i or 0) % 3}", "x", 1) for i, t in TEXTS], SCHEMA)


def statistics(text):
    words = re.findall(WORD, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {at + k for at in range(len(words) - 2) if windows[tuple(words[at:at + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_text_statistics_equal_brute_force(spark):
    found = quality_rules.with_text_statistics(documents(spark))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert sorted(map(tuple, found.select(*columns).collect())) == sorted(statistics(text) for _, text in TEXTS)
    kept = quality_rules.with_verdict(found, quality_rules.document_rules()).filter("kept").collect()
    assert {r.doc_id for r in kept} == {1, 2, 3, 4, 9, 10, 11, None}


def grouped(words, percent):
    sets = []
    for _, text in TEXTS:
        own = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(own[at:at + words]) for at in range(max(1, len(own) - words + 1))} if own else set())
    label = list(range(len(sets)))
    for _ in sets:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= percent * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    ids = [i for i, _ in TEXTS]
    return sorted(((i, len(s), min((ids[b] for b in range(len(sets)) if label[b] == label[a] and ids[b] is not None), default=None))
                   for a, (i, s) in enumerate(zip(ids, sets))), key=repr)


@pytest.mark.parametrize("lookup_rows", [0, 1000])
def test_near_duplicates_equal_brute_force(spark, lookup_rows):
    found = jaccard_join.near_duplicate_groups(documents(spark), 4, 75, lookup_rows=lookup_rows)
    assert sorted((tuple(r)[:3] for r in found.collect()), key=repr) == grouped(4, 75)


def test_one_document_of_each_group_stays(spark):
    left = jaccard_join.drop_near_duplicates(documents(spark), 4, 75)
    assert left.columns == documents(spark).columns
    assert sorted((r.doc_id or 0, r.text) for r in left.filter("length(text) > 3").collect()) == sorted(
        [(0, TEXTS[14][1]), (1, varied()), (2, TEXTS[13][1]), (4, varied(10, 20, 30, 50)), (9, "one two"), (11, TEXTS[10][1]),
         (12, TEXTS[11][1]), (13, TEXTS[15][1])])


def test_toxicity_on_held_out_labels(spark, sf001):
    found = toxicity.document_toxicity(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").filter("held_out")
    assert found.filter("predicted = toxic").count() >= 0.9 * found.count()


def test_lexicon_is_learned_without_collecting_texts(spark, monkeypatch):
    # Made-up texts: "rascal" marks the toxic ones, except in a phrase that only a few harmless ones hold.
    texts = [(i, f"{'good day' if i % 40 else 'dear rascal'} number{i}" if i % 2 == 0 else f"rascal number{i}", i % 2) for i in range(400)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    fetched = []
    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(type(rows), name, lambda self, run=getattr(type(rows), name): fetched.append(self.columns) or run(self))
    labelled = text_profiles.labelled_rows(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"), "toxic")
    lexicon = toxicity.learn_lexicon(labelled)
    assert fetched and not any("text" in columns for columns in fetched)
    assert set(lexicon.weights) == {"ras"} and lexicon.exceptions == ["dear rascal"]
    scored = toxicity.with_toxicity(rows, lexicon).filter("(toxicity >= 0.5) = (toxic = 1)")
    assert scored.count() == len(texts)
    assert toxicity.learn_lexicon(labelled.filter("label = 0")) == toxicity.Lexicon({}, [], None)


def test_disguised_words_match_and_harmless_phrases_do_not():
    matcher = toxicity.automaton(toxicity.Lexicon({"rascal": 2.0}, ["dear rascal"], None))
    score = lambda text: toxicity.match_features(matcher, toxicity.folded(text))[0]
    assert score("what a R4scаl!") > 0 and score("you rascals") > 0
    assert score("my dear rascal, hello") == 0 == score("") == score(None)


def test_quality_model_shrinks_small_sites(spark):
    found = quality_model.with_quality(documents(spark), np.array([1.0])).collect()
    assert len(found) == len(TEXTS) and all(0 < r.probability < 1 for r in found)


def test_raking_meets_the_targets(spark):
    cells = spark.createDataFrame([("a", "x", 80), ("a", "y", 10), ("b", "x", 5), ("b", "y", 5)], "p string, q string, tokens long")
    even = {name: spark.createDataFrame([(v, 0.5) for v in values], f"{name} string, target double") for name, values in (("p", "ab"), ("q", "xy"))}
    weights = {(r.p, r.q): r.weight for r in mixing.rake(cells, even).collect()}
    for part in ("a", "b", "x", "y"):
        assert abs(sum(w for key, w in weights.items() if part in key) - 50) < 0.1
    assert mixing.mix_documents(documents(spark)).count() == len(TEXTS)


def test_topics_know_the_usual_profile_of_rare_languages(spark):
    # Made-up texts: two topics in a common language, and a language with two rows among 6,000.
    rows = [(f"{'abab' if i % 2 else 'cdcd'} {i % 50}", "en") for i in range(6000)] + [("xyxy", "rare"), ("zwzw", "rare"), (None, "none")]
    table = spark.createDataFrame(rows, "text string, lang string")
    topics = mixing.fit_topics(table, topics=2)
    texts, languages = (list(column) for column in zip(*rows[:-1]))
    profiles, names = mixing.text_profiles(pa.array(texts))[:, :mixing.PAIR_BINS], np.array(languages)
    for language in ("en", "rare"):
        assert np.abs(topics.usual[language] - profiles[names == language].mean(0)).max() < 1e-3
    # Each centroid is the mean of all rows nearest to it.
    nearest = topics.assign(pa.array(texts), languages)
    centred = profiles - np.array([topics.usual[name] for name in languages])
    for k in (0, 1):
        assert np.abs(topics.centroids[k] - centred[nearest == k].mean(0)).max() < 1e-3


def test_neighbours_reach_the_recall(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 16)).round(3)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(601, None), (602, [0.0] * 16), (603, [float("nan")] * 16), (604, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(table, table.filter("vec_id % 20 = 0"), 5).collect()
    hits = 0
    for query in range(0, 600, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.lexsort((np.arange(600), -scores))[:5].tolist()))
    assert len(found) == 150 and hits >= 0.9 * 150


def test_few_vectors_are_all_neighbours(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(2).normal(size=(10, 8)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert vector_search.nearest_vectors(table, table, 20).count() == 10 * 9


def test_page_text_drops_template_and_named_parts(spark):
    # Made-up pages of one host without a marked article.
    page = ("<html><head><title>T</title><script>var t='</p>'</script></head><body><div class=top>Site</div><div><p>Text %d &amp; "
            "more<br>here<p>Follow us</div><div class='user-comments'>nice</div><form>f</form>")
    rows = [(i, f"http://a.example/{i}", page % i) for i in range(6)] + [(7, None, None), (8, "no address", "")]
    rows.append((9, "http://b.example/", "<nav>m</nav><article><header><h1>A  title</h1></header><p>One\n two<aside>x</aside></article><p>z"))
    found = page_text.extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        **{i: f"Text {i} & more here" for i in range(6)}, 7: "", 8: "", 9: "A title\nOne two"}


def page_lines(html):
    return [block["text"] for block in page_text.page_blocks(html, None)]


@pytest.mark.parametrize("page", ["<article>%s</article>", "<body><div>%s</div>"])
def test_page_text_leaves_out_scripts_and_styles(page):
    inside = "<style>p{margin:0}</style><title>Tab</title><p>One <script>track('<p>')</script>line</p><script>track(1)</script><p>Two"
    assert page_lines(page % inside) == ["One line", "Two"]


@pytest.mark.parametrize("start", ["article class='post comments-open'", "main class='with-sidebar has-header'", "article class='post tag-search'",
                                   "article class=social", "div class='layout-with-sidebar'", "div class='post social'"])
def test_page_text_keeps_containers_that_only_mention_boilerplate(start):
    tag = start.split()[0]
    inside = "<p>Text<div class=comment-list>c</div><div id=comments class=thread>c</div><section class='share-buttons'>s</section>"
    assert page_lines(f"<body><{start}>{inside}</{tag}><div class=site-header>h</div>") == ["Text"]


def extracted(spark, pages):
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    found = page_text.extract_page_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_copies_of_a_page_are_not_its_template(spark):
    # Made-up pages: one article eight times with different scripts, and five others.
    pages = [f"<body><script>{i}</script><div><p>Copied text<p>Its end</div>" for i in range(8)] + [f"<body><div><p>Text {i}</div>" for i in range(5)]
    assert extracted(spark, pages) == ["Copied text\nIts end"] * 8 + [f"Text {i}" for i in range(5)]


def test_notices_repeated_in_marked_articles_are_template(spark):
    # Made-up pages: every article ends with the notice of its host, and one article is copied.
    page = "<body><article id='post-%d' class='post-%d'><div><p>Text %d<p>Read our terms</div></article><p>Outside %d"
    pages = [page % (i, i, max(i, 4), i) for i in range(12)]
    assert extracted(spark, pages) == [f"Text {max(i, 4)}" for i in range(12)]
