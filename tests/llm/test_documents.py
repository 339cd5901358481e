"""Duplicates, repeats, quality and page text against brute force and planted cases."""

import random

import numpy as np

from keyline.llm import main_text, page_tree, quality, repeats, simhash
from keyline.llm.components import components
from keyline.llm.suffix_automaton import SuffixAutomaton


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("abcdefgh") * rng.randint(1, 6) for _ in range(n)]


def corpus(spark):
    """Invented documents with copies, near copies, shared passages, periodic text and odd rows."""
    passage = words("passage", 60)
    texts = [" ".join(words(i, 80)) for i in range(20)]
    texts += [texts[3], texts[3] + " end", " ".join(words(50, 15) + passage + words(51, 5)), " ".join(passage[5:50] + words(52, 9))]
    texts += ["tick " * 300, "tick tock " * 40, None, "", " \n", "One two", "one TWO", " ".join(passage[:20]), " ".join(passage[:19])]
    return spark.createDataFrame([(i * 3, t, 1) for i, t in enumerate(texts)] + [(None, texts[3], 2)], "doc_id bigint, text string, place int")


def brute_repeats(rows, size=20):
    seen, out = set(), {}
    for doc, text in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        w = (text or "").encode().split()
        gone = [False] * len(w)
        for i in range(len(w) - size + 1):
            window = tuple(w[i : i + size])
            if window in seen:
                gone[i : i + size] = [True] * size
            seen.add(window)
        out[doc] = (len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode())
    return out


def test_repeats_equal_brute_force(spark, monkeypatch):
    docs = corpus(spark)
    expected = brute_repeats([(r.doc_id, r.text) for r in docs.collect()])
    for _ in range(2):
        found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(docs).collect()}
        assert found == expected
        monkeypatch.setattr(repeats, "FREQUENT", 2)  # every shared anchor's windows become shards of their own


def test_repeats_carry_other_columns_and_spare_clean_texts(spark):
    docs = spark.createDataFrame([(1, "a  b", "x"), (2, "c", None)], "doc_id bigint, text string, start string")
    rows = repeats.remove_repeats(docs, others=("start",), spared=True).orderBy("doc_id").collect()
    assert [(r.kept, r.start) for r in rows] == [("a  b", "x"), ("c", None)]
    assert repeats.remove_repeats(docs.limit(0)).collect() == []


def test_matching_statistics_equal_brute_force():
    rng = random.Random(5)
    for _ in range(200):
        known = [[rng.choice("ab") for _ in range(rng.randint(0, 12))] for _ in range(3)]
        automaton = SuffixAutomaton()
        for text in known:
            automaton.add(text)
        query = [rng.choice("abc") for _ in range(12)]
        runs = {tuple(t[i:j]) for t in known for i in range(len(t)) for j in range(i, len(t) + 1)}
        expected = [max(n for n in range(end + 1) if n == 0 or tuple(query[end - n : end]) in runs) for end in range(1, 13)]
        assert automaton.matching_statistics(query) == expected


def brute_components(prints, most):
    keys = list(prints)
    label = {k: min(prints[k], key=lambda i: (i is None, i)) for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if (a ^ b).bit_count() <= most and label[b] < label[a]:
                    label[a], changed = label[b], True
    return {doc: label[k] for k in keys for doc in prints[k]}


def test_near_duplicates_equal_brute_force(spark):
    docs = corpus(spark)
    rows = simhash.near_duplicates(docs).collect()
    prints = {}
    for r in rows:
        prints.setdefault(int(r.fingerprint, 16), []).append(r.doc_id)
    assert {r.doc_id: r.component_id for r in rows} == brute_components(prints, 2)
    found = {r.doc_id: r for r in rows}
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(rows) == docs.count()
    empty = [d for d, t in texts.items() if not (t or "").split()]
    assert {found[d].fingerprint for d in empty} == {"0" * 16} and {found[d].component_id for d in empty} == {min(empty)}
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_links_between_ranges_are_found(spark):
    """Invented fingerprints: chains of two-bit steps that cross the borders of small ranges."""
    rng = random.Random(9)
    bits = {rng.getrandbits(64) for _ in range(60)}
    for start in list(bits)[:20]:
        for _ in range(4):
            start ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            bits.add(start)
    prints = {b: [i] for i, b in enumerate(sorted(bits))}
    rows = spark.createDataFrame([(b - 2**64 if b >> 63 else b, i) for b, (i,) in prints.items()], "bits bigint, head bigint")
    found = dict(components(simhash.near_fingerprints(rows, 2, ranges=7)).collect())
    assert {i: found.get(i, i) for (i,) in prints.values()} == brute_components(prints, 2)


def test_gray_index_finds_all_near_patterns():
    rng = np.random.default_rng(4)
    bits = rng.integers(0, 2**63, 300, dtype=np.uint64)
    bits = np.unique(np.concatenate([bits, bits ^ np.uint64(1 << 40), bits ^ np.uint64(5 << 20), bits[:50] ^ np.uint64(7)]))
    index = simhash.GrayIndex(bits, np.full(len(bits), 2**64 - 1, np.uint64))
    found = set(zip(*(x.tolist() for x in index.search(bits, 2))))
    assert found == {(i, j) for i in range(len(bits)) for j in range(len(bits)) if int(bits[i] ^ bits[j]).bit_count() <= 2}


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (7, 7), (1, 0)]
    found = dict(components(spark.createDataFrame(edges, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}


def test_quality_separates_held_out_texts(spark):
    """Invented prose against invented junk; the labels of bad texts are never shown."""
    rng = random.Random(1)
    rows = []
    for i in range(900):
        text = " ".join(words(i, rng.randint(30, 90))).capitalize() + "."
        good = i % 5 > 0
        rows.append((i, text if good else " ".join(w.upper() + "$$$" for w in text.split()), int(good)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id bigint, quality int")
    weights = quality.learn_quality(docs.where(~quality.held_out()), labels.where(~quality.held_out()))
    scores = {r.doc_id: r.score for r in docs.where(quality.held_out()).select("doc_id", quality.quality_score(weights).alias("score")).collect()}
    right = [(scores[i] >= 0.5) == bool(q) for i, _, q in rows if i in scores]
    assert len(right) > 200 and np.mean(right) > 0.95
    assert quality.learn_quality(docs.limit(0), labels) is None and quality.learn_quality(docs, labels.limit(0)) is None
    assert docs.select(quality.quality_score(None)).distinct().collect() == [(0.5,)]


PAGE = """<!DOCTYPE html><html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href=/>Menu</a></nav>
<div class="cookie-notice">We use cookies</div><div id=content><h2>Title {n}</h2><p>First &amp; <b>bold</b>
 text {n}<p>Second&nbsp;part {n}</p><p>Printed on recycled screens</p></div><div class="comments"><p>Nice {n}!</p></div>
<form>Search {n}</form><!-- gone --><footer>&copy; site</footer></body></html>"""


def test_template_text_and_furniture_are_left_out(spark):
    """Invented pages of one site; a line that all of them share counts as template."""
    shared = [(n, f"http://site.example/{n}", PAGE.replace("<p>Printed", "<p class=x>Printed").replace("{n}", str(n))) for n in range(6)]
    lone = [(10, "http://other.example/", PAGE.replace("{n}", "x")), (11, None, "<p>no host"), (12, "http://site.example/", None), (13, "u", "")]
    pages = spark.createDataFrame([(*r, "old") for r in shared + lone], "page_id bigint, url string, html string, text string")
    text = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    for n in range(6):
        assert text[n] == f"Title {n}\nFirst & bold text {n}\nSecond part {n}"
    assert text[10] == "Title x\nFirst & bold text x\nSecond part x\nPrinted on recycled screens"
    assert (text[11], text[12], text[13]) == ("no host", "", "")
    assert main_text.extract_main_text(pages.limit(0)).collect() == []


def test_articles_and_broken_markup(spark):
    """Invented markup: an article element, unclosed elements, scripts that never end."""
    pages = ["<div>aside</div><article><h1>A</h1>one<br>two<ul><li>x<li>y</ul><aside>ad</aside></article>tail", "<p>a <p>b < c <i>d", "<p>a</p><script>never ends <p>b"]
    rows = spark.createDataFrame([(i, "http://h.example/", p) for i, p in enumerate(pages)], "page_id bigint, url string, html string")
    text = [r.text for r in main_text.extract_main_text(rows).orderBy("page_id").collect()]
    assert text == ["A\none two\nx\ny", "a\nb < c d", "a"]


def test_every_page_of_a_host_teaches_its_template(spark):
    """Invented site: the notice stands only in a section that comes after 400 other pages."""
    pages = [(n, "http://big.example/", f"<h1>Story {n}</h1>" + "<div class=x>Reader service</div>" * (n >= 400)) for n in range(420)]
    rows = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
    text = {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert text == {n: f"Story {n}" for n in range(420)}


def test_template_text_inside_articles_is_left_out(spark):
    """Invented site whose articles all end in the same plain line."""
    pages = [(n, "http://a.example/", f"<main><article><h1>Story {n}</h1><p>Text {n}</p><p>Get our letter</p></article></main>") for n in range(6)]
    rows = spark.createDataFrame([*pages, (6, "http://b.example/", pages[0][2])], "page_id bigint, url string, html string")
    text = {r.page_id: r.text for r in main_text.extract_main_text(rows).collect()}
    assert text == {n: f"Story {n}\nText {n}" for n in range(6)} | {6: "Story 0\nText 0\nGet our letter"}


def test_names_do_not_hide_a_pages_text():
    """Invented markup: furniture words in the names of elements around an article, and captions in it."""
    def text(html):
        root, blocks = page_tree.parse(html)
        return [blocks[i] for i in page_tree.article_blocks(root, blocks, set())]

    article = "<article class='post share'><p>Text</p><figure><figcaption>Caption</figcaption></figure></article>"
    for around in ("<body class='has-sidebar'>", "<body class=sidebar>", "<main class='no-share'>", "<main class=share>", "<div class='widget-container'>", "<div id=widget>"):
        assert text(around + article) == ["Text", "Caption"], around
    assert text(f"{article}<div class='related'><article>Teaser</article></div>") == ["Text", "Caption"]
    assert text("<article>Text<article class='comment'>Nice!</article></article>") == ["Text"]
    assert text("<div class='research-notice-board'>Text</div><div class='x notice'>Notice</div>") == ["Text"]
