"""Source divergence, the conversation trie and main texts, against brute force and hand-made pages."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickscope.llm import labelled_pages, main_text
from clickscope.llm.conversation_trie import conversation_trie
from clickscope.llm.source_divergence import divergences, source_divergence

TURNS = "conv_id long, turn long, role string, text string, node string, path int"


def _divergence(rows):
    """The same report term by term, in whole numbers of any size."""
    word = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    counts, found_in, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in word.findall(text)]
        sources[lang].add(source)
        counts[lang, source].update(words)
        found_in[lang].update(set(words))
    result = []
    for lang, own in sources.items():
        kept = [t for t, n in found_in[lang].items() if n >= 3]
        shares = {}
        for source in [*own, None]:
            n = {t: sum(counts[lang, s][t] for s in (own if source is None else [source])) for t in kept}
            shares[source] = {t: 1 + 10**9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}
        price = lambda p, q: (p - q) ** 2 // q
        for s in own:
            pairs = [(sum(price(shares[s][t], shares[o][t]) for t in kept), o) for o in own - {s}]
            terms = [(price(shares[s][t], shares[None][t]), t) for t in kept if counts[lang, s][t] and shares[s][t] > shares[None][t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))
                result += [(lang, s, part, item, value, n) for n, (value, item) in enumerate(ranked[: None if part == "pair" else 200], 1)]
    return sorted(result)


def test_divergence_of_sources_term_by_term(spark):
    pick = random.Random(8)
    words = ["The", "the", "É", "é", "x1y", "don't", "中文", "\x00z", *[f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]]
    rows = [(pick.choice(["en", "en", None, "de"]), pick.choice(["a", "a", "b", "c", None]), " ".join(words[int(len(words) * pick.random() ** 3)] for _ in range(pick.randint(0, 80)))) for _ in range(150)]
    rows += [("xx", "a", None), ("xx", "b", "seldom"), *[rows[0]] * 3]
    docs = spark.createDataFrame([(n, *r, 0.5, "p") for n, r in enumerate(rows)], "doc_id long, lang string, source string, text string, value double, term string")
    for block_terms in (40, 4096):
        found = source_divergence(docs, block_terms=block_terms)
        assert sorted(map(tuple, found.collect())) == _divergence(rows)
    assert source_divergence(docs.limit(0)).count() == 0


def test_matrix_products_of_any_width_agree():
    counts = np.random.default_rng(3).geometric(0.02, (500, 4)) - 1
    totals = [int(t) for t in counts.sum(axis=0) + 500]
    assert (divergences(counts, totals, most_columns=8) == divergences(counts, totals, most_columns=10_000)).all()


def _trie(conversations):
    """The nodes of {conv_id: [(role, text), ...]} one by one."""
    members, children = defaultdict(set), defaultdict(set)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(c)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if tuple(conversations[c]) == node)
    return sorted(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], hashlib.sha256(ends(n).encode()).hexdigest())
        for n, m in members.items()
    )


@pytest.mark.parametrize("subtree_limit", [2, 256])
def test_trie_has_every_beginning(spark, subtree_limit):
    pick = random.Random(subtree_limit)  # all turns are made up for the test
    turns = [("user", "hello there"), ("user", "hello"), ("assistant", "hello"), ("", ""), ("assistant", "a b\tc")]
    conversations = {c: [pick.choice(turns[: 2 + c % 4]) for _ in range(pick.choice([1, 2, 3, 5, 40]))] for c in range(0, 900, 7)}
    conversations |= {c: [("system", "be kind"), ("user", "hello")] for c in range(10_000, 10_300)}
    rows = [(c, t, role or None, text or None, "x", 1) for c, own in conversations.items() for t, (role, text) in enumerate(own)]
    pick.shuffle(rows)
    conversations |= {5: [], 20_000: []}
    ids = spark.createDataFrame([(5,), (20_000,), (7,), (7,)], "conv_id long")
    found = conversation_trie(spark.createDataFrame(rows, TURNS), ids, subtree_limit)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2] + (r[2] or -1,) + r[3:]) == sorted(_trie(conversations), key=lambda r: r[:2] + (r[2] or -1,) + r[3:])


def test_trie_of_odd_turns(spark):
    rows = [(1, None, None, None, "", 0), (1, 2, "user", "again", "", 0), (1, 2, "user", "again", "", 0), (None, 1, "user", "nobody's", "", 0)]
    found = conversation_trie(spark.createDataFrame(rows, TURNS)).collect()
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in found) == [(d, 1, 1) for d in range(4)]
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_messages_give_the_exact_chances():
    forest = main_text.plant([main_text.parse("<div>One<p>Two</p><ul><li>Three</li></ul></div>"), main_text.parse("Four")])
    draw = np.random.default_rng(1)
    model = main_text.TreeModel(draw.normal(size=main_text.MARKS), draw.normal(size=(4, 2, 2)))
    n = len(forest.parent)
    own = np.bincount(forest.nodes, model.weights[forest.marks], n)
    children = np.concatenate(forest.levels[1:])
    chances, total = np.zeros(n), 0.0
    for states in map(np.array, itertools.product((0, 1), repeat=n)):
        weight = np.exp((own * states).sum() + model.potentials[forest.kind[children], states[forest.parent[children]], states[children]].sum())
        chances += weight * states
        total += weight
    assert np.allclose(model.marginals(forest)[0][:, 1], chances / total)


@pytest.fixture(scope="module")
def page_model():
    return main_text.learn(labelled_pages.labelled_pages(300))


def test_unseen_pages_are_told_apart(page_model):
    trees = [main_text.parse(p) for p in labelled_pages.labelled_pages(200, seed=99)]
    forest = main_text.plant(trees)
    truth = np.array([x for t in trees for x in t.main])
    hits = (page_model.marginals(forest)[0][:, 1] > 0.5) == truth
    assert hits[forest.is_text].mean() > 0.98


def test_main_text_of_a_page_written_by_hand(spark, page_model):
    page = """<!doctype html><html><head><title>Tea</title><script>if (a < b) document.write("<p>No</p>")</script></head><body>
    <div class="cookie-bar notice">We use cookies. <button>Fine</button></div>
    <header id=top><a href="/">Tea Times</a></header><nav><ul><li><a href="/">Home<li><a href="/about">About</a></ul></nav>
    <article class="post"><h1>How to   brew &amp; pour</h1><p>Boil the water.&nbsp;Wait a
    minute.<p>Pour it<br>slowly. <a href="/cups" title="a > b">Cups</a> matter.<!-- <p>hidden</p> -->
    <div class="share social"><a href="/f">Share</a></div><ul><li>Green tea: two minutes.</li><li>Black tea: four.</li></ul></article>
    <section id="comments" class="comments"><div class="comment"><p>Lovely text, I will try that at home tomorrow.</p></div></section>
    <form class="newsletter"><p>Get our letters every week.</p><input></form><aside class="sidebar"><p>More about coffee.</p></aside>
    <footer>&copy; 2020 Tea Times</footer></body></html>"""
    want = ["How to brew & pour", "Boil the water. Wait a minute.", "Pour it slowly. Cups matter.", "Green tea: two minutes.", "Black tea: four."]
    odd = [None, "", "   ", "<", "<p", "<!-- open", "<div>" * 3000 + "x", "</p></div>", "<a href='open>" + "y" * 100_000]
    rows = [(n, None, html, "t") for n, html in enumerate([page, *odd, page])] + [(None, "u", page, "t")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"), page_model).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and texts[0] == texts[len(odd) + 1] == texts[None] == "\n\n".join(want)
    assert all(texts[n] == "" for n in (1, 2, 3))
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string"), page_model).count() == 0
