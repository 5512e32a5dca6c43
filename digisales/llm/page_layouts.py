"""Example web pages whose main text is known, to train the extractor on.

The pages are made up: a page's frame, its article and the matter around it are
put together at random from the tags and class names that web pages commonly
use, with random words as text.  ``labelled_page`` marks each text block.
"""

from __future__ import annotations

import random

SYLLABLES = "ta re mi so la ne du ko vi ra pel ter mon sen gal der ist que ou ing".split()
ARTICLES = (
    "<article>{}</article>", "<main>{}</main>", "<main><article>{}</article></main>", '<div class="content">{}</div>',
    '<div class="post-body">{}</div>', '<div id="main-content">{}</div>', '<div class="entry-content">{}</div>',
    '<section class="story">{}</section>', '<div class="article-text">{}</div>', '<div role="main">{}</div>', "<div>{}</div>",
)
FRAMES = (
    "<nav><ul>{li}</ul></nav>", '<div class="menu"><ul>{li}</ul></div>', "<header><div>{short}</div><ul>{li}</ul></header>",
    '<header class="site-header"><p>{short}</p></header>', "<footer>&copy; {short}</footer>", "<footer><p>{long}</p></footer>",
    '<div class="footer">{short}</div>', "<aside><h3>{short}</h3><p>{long}</p></aside>", '<div class="sidebar"><p>{long}</p></div>',
    '<div class="cookie-notice"><p>{long}</p><button>{short}</button></div>', '<div class="notice">{short}</div>',
    '<div id="consent-banner">{long}</div>', '<form action="/s"><label>{short}</label><p>{long}</p></form>',
    '<div class="newsletter"><form><p>{long}</p></form></div>', '<div class="breadcrumbs"><a href="/">{short}</a></div>',
)
BESIDES = (
    '<div class="ad">{long}</div>', '<div class="advert"><p>{long}</p></div>', '<div class="sponsored">{short}</div>',
    '<div class="promo"><p>{long}</p></div>', '<div class="share"><a href="/s">{short}</a></div>',
    '<div class="related"><ul>{li}</ul></div>', "<aside><p>{long}</p></aside>", "<nav><a href='/n'>{short}</a></nav>",
)
COMMENTS = (
    '<section class="comments"><h2>{short}</h2><p>{long}</p><p>{long}</p></section>', '<div id="comments"><div class="comment"><p>{long}</p></div></div>',
    '<ol class="comment-list"><li><p>{long}</p></li><li>{short}</li></ol>', '<div class="replies"><p>{long}</p></div>',
)


def words(r: random.Random, low: int, high: int) -> str:
    made = ["".join(r.choices(SYLLABLES, k=r.randint(1, 3))) for _ in range(r.randint(low, high))]
    return " ".join(made).capitalize() + r.choice([".", ".", ".", "", "!"])


def filled(r: random.Random, layout: str) -> str:
    while "{" in layout:
        for name, text in (
            ("{li}", lambda: "".join(f'<li><a href="/{i}">{words(r, 1, 3)}</a></li>' for i in range(r.randint(2, 7)))),
            ("{short}", lambda: words(r, 1, 8)),
            ("{long}", lambda: words(r, 6, 60)),
        ):
            layout = layout.replace(name, text(), 1)
    return layout


def labelled_page(r: random.Random) -> str:
    """A page in which the blocks of the main text begin with the mark ``MAIN``."""
    body = [f"<h1>MAIN{words(r, 2, 12)}</h1>"] if r.random() < 0.8 else []
    for _ in range(r.randint(1, 12)):
        kind, low, high = r.choice([("p", 1, 90), ("p", 10, 90), ("p", 1, 8), ("h2", 1, 8), ("li", 2, 20), ("blockquote", 5, 40), ("td", 1, 9)])
        text = "MAIN" + words(r, low, high)
        text = text.replace(" ", f" <a href='/x'>{words(r, 1, 2)}</a> ", 1) if r.random() < 0.2 else text
        body.append(f"<ul><li>{text}</li></ul>" if kind == "li" else f"<table><tr><td>{text}</td></tr></table>" if kind == "td" else f"<{kind}>{text}</{kind}>")
    for _ in range(r.choice([0, 0, 1, 2])):
        body.insert(r.randint(0, len(body)), filled(r, r.choice(BESIDES)))
    inside = filled(r, r.choice(COMMENTS)) if r.random() < 0.2 else ""
    article = r.choice(ARTICLES).format("".join(body) + inside)
    before = [filled(r, r.choice(FRAMES + BESIDES)) for _ in range(r.randint(0, 4))]
    after = [filled(r, r.choice(FRAMES + BESIDES + COMMENTS + COMMENTS)) for _ in range(r.randint(0, 4))]
    whole = "".join([*before, article, *after])
    return f"<html><body>{r.choice(['{}', '<div class=\"wrapper\">{}</div>', '<div id=\"page\">{}</div>']).format(whole)}</body></html>"
