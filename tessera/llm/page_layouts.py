"""Labelled pages to learn from: many layouts, drawn from the ways sites mark their parts.

The words are made up; what matters is structure, names, lengths and links. An attribute
says of an element whether it holds content, and what lies inside it inherits that.
"""

from __future__ import annotations

from random import Random

LABEL = "data-content="
# Elements that hold the article, and the parts around or inside it, as (tag, names).
_ARTICLES = ["article", "main", "main article", "div content", "div post-content", "div entry-content", "div article-body", "section article",
             "div main-content", "div story", "div post", "div", "td content", "section", "div page-text"]
_AROUND = {
    "menu": ["nav", "ul menu", "div navigation", "div nav-bar", "div breadcrumbs", "div main-menu", "ol breadcrumb", "div toc", "div pagination"],
    "header": ["header", "div header", "div site-header", "div top-bar", "div banner", "div masthead", "div logo"],
    "footer": ["footer", "div footer", "div site-footer", "div copyright", "div bottom", "div legal"],
    "side": ["aside", "div sidebar", "div widget", "aside related", "div related-posts", "div side-column", "section recommended", "div tags", "div author-bio"],
    "notice": ["div cookie-notice", "div cookie-banner", "div notice", "div gdpr-consent", "div alert", "div popup", "div newsletter-modal", "dialog", "div disclaimer"],
    "advert": ["div ad", "div ads", "div advert", "div advertisement", "aside ad-slot", "div sponsored", "div promo", "ins adsbygoogle"],
    "form": ["form", "form search", "form newsletter", "div subscribe", "form login", "div signup-form", "fieldset"],
    "comments": ["div comments", "section comments", "ol comment-list", "div comment", "div disqus-thread", "div replies", "section reader-comments", "div responses"],
    "share": ["div share", "div social", "ul share-buttons", "div social-links"],
}


def labelled_pages(count: int = 600, seed: int = 5) -> list[str]:
    random = Random(seed)
    return [_page(random) for _ in range(count)]


def _page(random: Random) -> str:
    parts = random.sample(list(_AROUND), random.randint(2, len(_AROUND)))
    before = [p for p in parts if p in ("menu", "header", "notice", "advert", "form") and random.random() < 0.8]
    after = [p for p in parts if p not in before]
    inside = [p for p in ("advert", "share", "side", "comments", "form", "notice", "menu") if random.random() < 0.12]
    blocks = [_block(random, "h1", 2, 14)] * (random.random() < 0.8) + [_prose(random) for _ in range(random.randint(1, 12))]
    for part in inside:
        blocks.insert(random.randint(0, len(blocks)), _around(random, part))
    body = _element(random.choice(_ARTICLES), "".join(blocks), 1)
    page = "".join(_around(random, p) for p in before) + body + "".join(_around(random, p) for p in after)
    if random.random() < 0.4:
        page = f"<div class=\"{random.choice(['wrapper', 'container', 'page', 'site', 'row'])}\" {LABEL}1>{page}</div>"
    return f"<html><body {LABEL}1>{page}</body></html>"


def _element(kind: str, inner: str, label: int) -> str:
    tag, _, names = kind.partition(" ")
    return f"<{tag} class=\"{names}\" {LABEL}{label}>{inner}</{tag}>"


def _words(random: Random, low: int, high: int) -> str:
    return " ".join("w" * random.randint(2, 9) for _ in range(random.randint(low, high)))


def _block(random: Random, tag: str, low: int, high: int) -> str:
    return f"<{tag}>{_words(random, low, high)}{random.choice(['.', '.', '']) if tag != 'h1' else ''}</{tag}>"


def _prose(random: Random) -> str:
    kind = random.random()
    if kind < 0.8:
        link = f" <a>{_words(random, 1, 3)}</a> " * (random.random() < 0.2)
        return f"<p>{_words(random, 1, random.choice([8, 40, 150]))}{link}{_words(random, 0, 20)}.</p>"
    if kind < 0.88:
        return _block(random, random.choice(["h2", "h3"]), 1, 8)
    if kind < 0.95:
        return "<ul>" + "".join(_block(random, "li", 1, 20) for _ in range(random.randint(2, 6))) + "</ul>"
    return _block(random, random.choice(["blockquote", "pre", "figcaption", "div"]), 2, 40)


def _around(random: Random, part: str) -> str:
    links = lambda: "<ul>" + "".join(f"<li><a>{_words(random, 1, 4)}</a></li>" for _ in range(random.randint(2, 9))) + "</ul>"
    texts = lambda: "".join(_block(random, random.choice(["p", "div", "li", "h3", "h1" if part == "header" else "h2"]), 1, 60 if part == "comments" else 25) for _ in range(random.randint(1, 5)))
    inner = {"menu": links, "share": links, "form": lambda: f"<label>{_words(random, 1, 5)}</label><button>{_words(random, 1, 2)}</button>" + texts()}
    plain = lambda: _words(random, 2, 25) + "."
    return _element(random.choice(_AROUND[part]), inner.get(part, lambda: random.choice([links, texts, texts, plain])())(), 0)
