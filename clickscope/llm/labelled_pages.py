"""Labelled web pages to learn from, put together from typical parts of pages.

All parts and their text are made up.  ``<x-main>`` marks the main text of a page and
``<x-other>`` what does not belong to it inside.
"""

from __future__ import annotations

import random
import re

# Placeholders: W a word or two, S a sentence, P a paragraph, L a list of linked words.
BESIDE_THE_TEXT = """
<nav><ul>L</ul></nav>
<nav class="navbar" role="navigation"><a href="/">W</a><ul class="menu">L</ul></nav>
<div id="menu"><ul>L</ul></div>
<div class="top-menu main-nav"><a href="/">W</a> | <a href="/x">W</a> | <a href="/y">W</a></div>
<header><a href="/" class="logo">W</a><p>S</p></header>
<header class="site-header"><h1><a href="/">W</a></h1><div class="tagline">S</div></header>
<div id="header"><h2>W</h2><p>S</p></div>
<div class="masthead banner">S<a href="/">W</a></div>
<div class="breadcrumb breadcrumbs"><a href="/">W</a> &gt; <a href="/x">W</a> &gt; W</div>
<footer>&copy; W. S</footer>
<footer class="site-footer"><p>S</p><ul>L</ul><p>&copy; 2020 W</p></footer>
<div id="footer"><p>Copyright W. S</p><a href="/p">W</a></div>
<div class="footer-links copyright"><ul>L</ul>S</div>
<aside><h3>W</h3><p>P</p></aside>
<aside class="sidebar"><h3>W</h3><ul>L</ul><p>S</p></aside>
<div id="sidebar" class="sidebar"><div class="widget"><h4>W</h4><p>S</p></div><div class="widget"><ul>L</ul></div></div>
<div class="right-column rail"><p>P</p><ul>L</ul></div>
<div class="ad">S</div>
<div class="ad">P</div>
<div class="ads ad-slot">S<a href="/ad">W</a></div>
<div class="advert advertisement"><p>P</p></div>
<section class="sponsored promo"><h3>W</h3><p>P</p></section>
<div class="promotion banner-ad"><b>W</b> S</div>
<div class="cookie-notice cookie-banner" role="dialog"><p>P</p><button>W</button></div>
<div id="cookies" class="consent gdpr notice"><p>S</p><p>S</p></div>
<div class="notice">S</div>
<div class="notification alert" role="alert"><p>P</p></div>
<div class="popup modal overlay"><h2>W</h2><p>P</p><a href="/no">W</a></div>
<form action="/search"><input name="q"><button>W</button></form>
<form class="newsletter subscribe signup"><h3>W</h3><p>P</p><label>W</label><input><button>W</button></form>
<div class="newsletter"><p>S</p><p>S</p></div>
<div class="login contact-form"><form><p>S</p><label>W</label><select><option>W</option><option>W</option></select></form></div>
<section class="comments"><h2>W</h2><div class="comment"><b>W</b><p>P</p></div><div class="comment"><p>P</p></div><div class="comment"><p>S</p></div></section>
<div id="comments" class="comment-list"><ol><li class="comment"><p>P</p></li><li class="comment"><p>P</p><p>S</p></li></ol></div>
<ul class="comments reader-comments"><li>P</li><li>P</li><li>S</li></ul>
<section id="responses" class="discussion replies"><article class="reply"><h4>W</h4><p>P</p></article><article class="reply"><p>P</p></article></section>
<div class="user-comments reviews"><p>P</p><p>P</p></div>
<div class="share social sharing"><a href="/f">W</a> <a href="/t">W</a> <a href="/m">W</a></div>
<div class="related related-posts recommended"><h3>W</h3><ul>L</ul><p>S</p></div>
<section class="more-stories read-next"><h3><a href="/1">S</a></h3><h3><a href="/2">S</a></h3><p>S</p></section>
<div class="tags categories"><a href="/t">W</a>, <a href="/u">W</a>, <a href="/v">W</a></div>
<div class="pagination pager"><a href="?p=1">1</a> <a href="?p=2">2</a> <a href="?p=3">W</a></div>
<div style="display:none">P</div>
<p><a href="/a">W</a> | <a href="/b">W</a> | <a href="/c">W</a></p>
<table class="nav"><tr><td><a href="/a">W</a></td><td><a href="/b">W</a></td></tr></table>
""".strip().splitlines()

MAIN_TEXT = """
<p>P</p>
<p>P</p><p>P</p>
<p>S</p>
<p>W.</p>
<h2>W</h2><p>P</p>
<h1>S</h1>
<h1>W</h1><p>S</p><p>P</p>
<h3>S</h3><p>P</p><p>S</p>
<p><b>S<br><p>P</p>
<p>P<br>S<br>S
<p>P <a href="/x">W</a> P</p>
<blockquote><p>P</p></blockquote>
<ul><li>S</li><li>S</li><li>S</li></ul>
<ol><li>P</li><li>W</li></ol>
<ul><li><a href="/s">W</a> S</li><li>S</li></ul>
<table><tr><th>W</th><th>W</th></tr><tr><td>W</td><td>S</td></tr></table>
<figure><img src="/i"><figcaption>S</figcaption></figure>
<pre>S S</pre>
<div>P</div><div>S</div>
<section><h2>S</h2><p>P</p><p>P</p></section>
<dl><dt>W</dt><dd>S</dd></dl>
P<br><br>P
""".strip().splitlines()

# Where the main text lies; "#" stands for it and "@" for parts beside it.
LAYOUTS = """
@@<article>#</article>@@
@@<article>#</article>@@
@<main>#</main>@
@<main><article>#</article>@</main>@
@<div class="content">#</div>@@
@<div id="content"><div class="post">#</div>@</div>@
<div class="wrapper">@<div class="article-body">#</div>@@</div>
<div class="container"><div class="row"><div class="col">#</div><div class="col">@@</div></div></div>
@<div class="entry-content post-body story">#</div>@@
@<section class="main text">#</section>@
@<div itemprop="articleBody">#</div>@
<div>@@</div><div>#</div><div>@</div>
<table><tr><td>@</td><td>#</td><td>@</td></tr></table>@
@#@
#
<article class="post">#</article>@
""".strip().splitlines()

_SYLLABLES = "ba che di fo gru ha in jo ka lu men no or pe qui ra sto ta un ver wi xa yo ze".split()


def _words(pick: random.Random, n: int) -> str:
    return " ".join("".join(pick.choices(_SYLLABLES, k=pick.randint(1, 4))) for _ in range(n))


def _filled(part: str, pick: random.Random) -> str:
    def text(match: re.Match) -> str:
        sentence = lambda: _words(pick, pick.randint(3, 20)).capitalize() + "."
        kind = match[0]
        if kind == "W":
            return _words(pick, pick.randint(1, 2)).capitalize()
        if kind == "L":
            return "".join(f'<li><a href="/{n}">{_words(pick, pick.randint(1, 3))}</a></li>' for n in range(pick.randint(2, 8)))
        return " ".join(sentence() for _ in range(1 if kind == "S" else pick.randint(2, 8)))

    return re.sub(r"\b[WSPL]\b", text, part)


def labelled_pages(count: int, seed: int = 5) -> list[str]:
    """``count`` different pages whose main text is marked."""
    pick, pages = random.Random(seed), []
    for _ in range(count):
        main = []
        for part in pick.choices(MAIN_TEXT, k=pick.randint(1, 8)):
            main.append(_filled(part, pick))
            if pick.random() < 0.12:
                main.append(f"<x-other>{_filled(pick.choice(BESIDE_THE_TEXT), pick)}</x-other>")
        layout = pick.choice(LAYOUTS).replace("#", f"<x-main>{''.join(main)}</x-main>")
        beside = lambda _: "".join(_filled(p, pick) for p in pick.sample(BESIDE_THE_TEXT, pick.randint(0, 3)))
        pages.append(f"<html><head><title>{_words(pick, 3)}</title></head><body>{re.sub('@', beside, layout)}</body></html>")
    return pages
