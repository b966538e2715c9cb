"""Which parts of a page count as its article, and what the entropy of a site's nodes is."""

from __future__ import annotations

import pytest

from seismart.llm import html_text


@pytest.mark.parametrize(("page", "text"), [
    ('<body class="home has-sidebar"><p>Story</p></body>', "Story"),
    ('<body class="sidebar"><p>Story</p></body>', "Story"),
    ('<body><form id="aspnetForm"><div class="menu"><a>Home</a></div><div><p>A long enough story</p></div></form></body>', "A long enough story"),
    ('<body><p>A long enough story</p><form><p>Your mail</p></form></body>', "A long enough story"),
    ('<article><div class="related-work">Others did this</div><p id="search">We search</p></article>', "Others did this\nWe search"),
    ('<article><p>Story</p><div class="related-links"><a href="/a">More of this</a> <a>and this</a></div></article>', "Story"),
    ('<div class="widget"><article><p>Story</p><div class="comments">Nice!</div></article></div>', "Story"),
    ('<div class="related"><article>Teaser</article></div><article class="post share">Story</article>', "Story"),
    ('<article>Story<article class="comment">not by the author</article><section class="comment">Nice!</section></article>', "Story"),
    ('<article><p title="5" tall">Odd <b class="x">quotes</b></p><p title="a > b">here</p></article>', "Odd quotes\nhere"),
    ('<p title="never closed>a</p><p>b</p>', "a\nb"),
    ("", ""),
])
def test_article_is_kept(page, text):
    assert html_text.main_text(page) == text
