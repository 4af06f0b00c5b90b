"""Labelled pages in many layouts, to fit and test the main-text model.

The pages are made up from a seed: an article in one of the usual containers
amid menus, notices, adverts, forms, comments and other frame parts.  Words
are random letters, so the model learns from structure, not from vocabulary.
"""

from __future__ import annotations

import random

ARTICLES = (
    '<article>{}</article>',
    '<article class="post">{}</article>',
    '<main>{}</main>',
    '<main><article>{}</article></main>',
    '<div class="content">{}</div>',
    '<div id="main-content">{}</div>',
    '<div class="entry-content">{}</div>',
    '<div class="post-body">{}</div>',
    '<section class="story">{}</section>',
    '<div id="content"><div class="text">{}</div></div>',
    '<div role="main">{}</div>',
    '<div>{}</div>',
)
LISTS = (
    '<nav>{}</nav>',
    '<nav class="menu">{}</nav>',
    '<div class="nav">{}</div>',
    '<div id="menu">{}</div>',
    '<header>{}</header>',
    '<aside>{}</aside>',
    '<aside class="sidebar">{}</aside>',
    '<div class="sidebar">{}</div>',
    '<div class="breadcrumbs">{}</div>',
    '<div class="related">{}</div>',
    '<div class="widget tags">{}</div>',
    '<div class="social share">{}</div>',
    '<div class="pagination">{}</div>',
)
PROSE = (
    '<footer>{}</footer>',
    '<div class="footer">{}</div>',
    '<header>{}</header>',
    '<div id="header">{}</div>',
    '<div class="ad">{}</div>',
    '<div class="ads banner">{}</div>',
    '<div class="advertisement">{}</div>',
    '<div class="sponsored promo">{}</div>',
    '<div class="cookie-notice">{}</div>',
    '<div id="cookie-consent">{}</div>',
    '<div class="notice">{}</div>',
    '<div class="alert" role="alert">{}</div>',
    '<dialog>{}</dialog>',
    '<div class="modal popup">{}</div>',
    '<div class="newsletter subscribe">{}</div>',
    '<aside>{}</aside>',
    '<aside class="sidebar">{}</aside>',
    '<div class="sidebar">{}</div>',
    '<section class="comments">{}</section>',
    '<div id="comments">{}</div>',
    '<div class="comment-list">{}</div>',
    '<ol class="comments">{}</ol>',
    '<div class="discussion">{}</div>',
    '<form>{}</form>',
    '<form class="search">{}</form>',
    '<div class="copyright legal">{}</div>',
)


def _words(rng: random.Random, least: int, most: int) -> str:
    words = ["".join(rng.choices("abcdefghijklmnoprstuvwy", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most))]
    return " ".join(w + rng.choice(["", "", "", "", "", ",", "."]) for w in words) + "."


def _prose(rng: random.Random, mark: str) -> str:
    """Blocks of an article; ``mark`` starts every text run."""
    parts = [f"<h{rng.choice('112')}>{mark}{_words(rng, 1, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice((1, 2, 3, 5, 8, 14))):
        text = mark + _words(rng, 1, rng.choice((6, 30, 90)))
        kind = rng.random()
        if kind < 0.7:
            link = f' <a href="/x">{_words(rng, 1, 4)}</a>' if rng.random() < 0.2 else ""
            parts.append(f"<p>{rng.choice(('', '', '<b>'))}{text}{link}{rng.choice(('</p>', '</p>', '', '<br>'))}")
        elif kind < 0.78:
            parts.append(f"<h2>{mark}{_words(rng, 1, 6)}</h2>")
        elif kind < 0.86:
            parts.append("<ul>" + "".join(f"<li>{mark}{_words(rng, 2, 15)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>")
        elif kind < 0.92:
            parts.append(f"<blockquote>{text}</blockquote>")
        elif kind < 0.95:
            cells = "".join(f"<td>{mark}{_words(rng, 1, 4)}</td>" for _ in range(3))
            parts.append(f"<table><tr>{cells}</tr></table>")
        else:
            parts.append(f"<div>{text}</div>")
    return "".join(parts)


def _frame_part(rng: random.Random) -> str:
    if rng.random() < 0.45:
        items = "".join(f'<li><a href="/x">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 9)))
        return rng.choice(LISTS).format(f"<ul>{items}</ul>")
    part = rng.choice(PROSE)
    blocks = rng.choice((1, 1, 2, 5)) if "comment" in part or "aside" in part or "side" in part else rng.choice((1, 1, 2))
    inner = []
    for _ in range(blocks):
        text = _words(rng, 2, rng.choice((8, 25, 60)))
        inner.append(rng.choice(("{}", "<p>{}</p>", "<p>{}</p>", "<div>{}</div>", "<li>{}</li>" if "<ol" in part else "<p>{}</p>")).format(text))
    if "form" in part:
        inner.append('<label>Name</label><input name="n"><button>Send</button>')
    return part.format("".join(inner))


def labelled_page(seed: int, mark: str) -> str:
    """A page whose article text runs all start with ``mark``."""
    rng = random.Random(seed)
    article = rng.choice(ARTICLES).format(_prose(rng, mark))
    inner = [_frame_part(rng) for _ in range(rng.choice((0, 0, 0, 1)))]
    before = [_frame_part(rng) for _ in range(rng.randint(0, 4))]
    after = [_frame_part(rng) for _ in range(rng.randint(1, 5))]
    body = "".join([*before, article, *inner, *after])
    wrapper = rng.choice(("{}", "{}", '<div class="wrapper">{}</div>', '<div id="page"><div>{}</div></div>'))
    return f"<!DOCTYPE html><html><head><title>{_words(rng, 2, 6)}</title></head><body>{wrapper.format(body)}</body></html>"
