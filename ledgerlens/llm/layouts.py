"""Labelled pages for learning: text of real pages in page layouts of many makes.

Raw pages don't say which of their elements are the article. So lines of their text are laid
out anew, with the element names and class names that sites use, and every element is known
to belong to the article or to its surroundings.
"""

from __future__ import annotations

import html
import random

ARTICLES = ("article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body"', 'div class="entry"', 'section class="story"', "div", 'td class="text"')
AROUND = {
    "menu": ("nav", 'div class="menu"', 'ul id="navigation"', "ul", "header"),
    "side": ("aside", 'div class="sidebar"', 'div class="widget"', 'div id="related-posts"', 'section class="newsletter"'),
    "notice": ('div class="cookie-notice"', 'div class="banner"', 'div role="banner"', 'div class="ad"', 'div class="promo"', 'p class="advert"', "form", 'div class="legal"'),
    "comments": ('section id="comments"', 'div class="comments"', 'ol class="comment-list"', 'div class="replies"'),
    "foot": ("footer", 'div class="footer"', 'div id="site-footer"'),
}


def _links(lines: list[str], pick: random.Random) -> str:
    words = " ".join(pick.sample(lines, 1)).split()[:12] or ["home"]
    return "".join(f'<li><a href="/{k}">{html.escape(w)}</a></li>' for k, w in enumerate(words))


def _wrapped(tag: str, content: str, label: int) -> str:
    name = tag.split()[0]
    return f'<{tag} data-label="{label}">{content}</{name}>'


def _around(kind: str, lines: list[str], pick: random.Random) -> str:
    some = [html.escape(x) for x in pick.sample(lines, min(len(lines), pick.randint(1, 4)))]
    if kind == "menu":
        content = _links(lines, pick)
    elif kind == "comments":
        content = "".join(f'<div class="comment"><p>{x}</p></div>' if pick.random() < 0.5 else f"<li><p>{x}</p></li>" for x in some)
    elif kind == "notice":
        content = some[0][: pick.randint(10, 300)]
    else:
        content = "".join(f"<p>{x[:200]}</p>" for x in some) if pick.random() < 0.5 else "&copy; " + some[0][:150]
    return _wrapped(pick.choice(AROUND[kind]), content, 0)


def page(lines: list[str], pick: random.Random) -> str:
    """A page whose article and surroundings carry ``data-label`` 1 and 0; what lies inside an element shares its label unless it has its own."""
    body = [html.escape(x) for x in pick.sample(lines, min(len(lines), pick.choice((1, 2, 3, 5, 8, 13, 20))))]
    paragraphs = [f"<p><b>{x}<br>" if pick.random() < 0.15 else f"<p>{x}</p>" if pick.random() < 0.9 else f"<ul><li>{x}</li></ul>" for x in body]
    if pick.random() < 0.3:
        paragraphs.insert(pick.randrange(len(paragraphs) + 1), _around(pick.choice(("notice", "side")), lines, pick))
    title = f"<h1>{body[0][:80]}</h1>" if pick.random() < 0.8 else ""
    article = _wrapped(pick.choice(ARTICLES), title + "".join(paragraphs), 1)
    before = [_around(k, lines, pick) for k in ("menu", "notice", "side") if pick.random() < 0.6]
    after = [_around(k, lines, pick) for k in ("side", "comments", "notice", "foot") if pick.random() < 0.6]
    inner = "".join([*before, article, *after])
    return f"<html><head><title>{body[0][:60]}</title></head><body>{inner if pick.random() < 0.6 else f'<div>{inner}</div>'}</body></html>"
