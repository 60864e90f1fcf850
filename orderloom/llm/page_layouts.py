"""Labelled training pages: sampled texts laid out the way web pages commonly are.

Raw pages carry no labels.  So the block labeller learns from pages that are put
together here, where the role of every block is known: the texts come from real
pages, the elements and their names from common practice.
"""

from __future__ import annotations

import random

from orderloom.llm.html_blocks import Block, element_names

ARTICLE = """article|main|div class=content|div id=content|div class=post|div class=entry-content|div class=article-body
section class=story|div id=main-content|div class=post-body|article class=post|div class=text|div class=page-content
main id=main|section class=article|div role=main|div|td|center|div class=wrap""".replace("\n", "|").split("|")
MENUS = """nav|nav class=menu|ul class=menu|div class=navigation|div id=nav|div class=navbar|div class=breadcrumbs|ul class=pagination
div role=navigation|div class=tags|div class=share|ul class=social|div class=toolbar|menu""".replace("\n", "|").split("|")
HEADERS = """header|div class=header|div id=header|header class=site-header|div class=masthead|div class=banner|div class=logo
div role=banner|div class=topbar""".replace("\n", "|").split("|")
FOOTERS = """footer|div class=footer|div id=footer|footer class=site-footer|div class=copyright|div class=legal
div role=contentinfo|div class=bottom|div class=disclaimer""".replace("\n", "|").split("|")
ASIDES = """aside|div class=sidebar|div id=sidebar|aside class=widget|div class=related|div class=recommended|div class=widget
div role=complementary|section class=related-posts|div class=popular|div class=more""".replace("\n", "|").split("|")
ADVERTS = """div class=ad|div class=ads|div class=advert|div class=advertisement|div class=sponsored|div class=promo|aside class=ad
div id=ad|div class=banner-ad|section class=sponsor|ins class=ads""".replace("\n", "|").split("|")
NOTICES = """div class=cookie|div class=cookie-notice|div class=notice|div class=alert|div class=consent|div id=gdpr|div class=popup
div class=modal|div role=alert|dialog|div class=warning|div class=message|div class=paywall""".replace("\n", "|").split("|")
FORMS = """form|form class=search|form class=newsletter|div class=subscribe|form id=login|div class=signup|form class=contact
form class=comment-form|fieldset|div role=search""".replace("\n", "|").split("|")
COMMENTS = """div class=comments|div id=comments|section class=comments|ul class=comment-list|ol class=commentlist|div class=comment
section id=comments|div class=discussion|div class=replies|div id=disqus|div class=reader-comments|article class=comment
section class=responses""".replace("\n", "|").split("|")
# Articles of pages without telling elements: layout tables, and text that stands in the page itself.
BARE = ([], ["table", "tr", "td"], ["table", "tbody", "tr", "td"], ["center", "table", "tr", "td"])
LINES = ("li", "p", "div", "span", "a", "button", "label", "h2", "h3")


def path_of(*elements: str) -> tuple[str, ...]:
    return tuple(name for e in elements for name in element_names(*e.partition(" ")[::2]))


def lay_out(texts: list[str], rng: random.Random) -> tuple[list[Block], list[int]]:
    """One page as blocks and their roles: 1 for the article, 0 for everything around it."""
    blocks: list[Block] = []
    roles: list[int] = []
    # Some pages are fragments without a head or a body.
    whole = rng.random() < 0.95
    outer = [*(["html", "body"] if whole else []), *rng.choice([[], ["div"], ["div class=wrapper"], ["div id=page", "div class=container"]])]

    def say(words: int) -> str:
        found = rng.choice(texts).split()
        start = rng.randrange(max(1, len(found) - words + 1))
        return " ".join(found[start:start + words])

    def add(role: int, links: float, text: str, *path: str) -> None:
        blocks.append(Block(path_of(*outer, *path), text, links))
        roles.append(role)

    def around(kinds: list[str], count: int, words: tuple[int, int], linked: float, inside: tuple[str, ...] = ()) -> None:
        box = (*inside, rng.choice(kinds))
        for _ in range(count):
            inner = [e for e in (rng.choice(("", "ul", "div", "")), rng.choice(LINES)) if e and e not in ("span", "a")]
            add(0, float(rng.random() < linked), say(rng.randint(*words)), *box, *(inner if rng.random() < 0.8 else ()))

    if whole and rng.random() < 0.95:
        blocks.append(Block(path_of("html", "head", "title"), say(8), 0.0))
        roles.append(0)
    before = [(NOTICES, (3, 40), 0.2), (HEADERS, (1, 10), 0.3), (MENUS, (1, 3), 0.95), (ADVERTS, (2, 30), 0.3), (FORMS, (1, 8), 0.0),
              (ASIDES, (2, 25), 0.5)]
    for kinds, words, linked in rng.sample(before, rng.randint(0, len(before))):
        around(kinds, rng.randint(1, 6), words, linked)
    if rng.random() < 0.15:
        body = rng.choice(BARE)
    else:
        body = rng.choices(ARTICLE, k=1 + (rng.random() < 0.2))
    if rng.random() < 0.9:
        add(1, 0.0, say(rng.randint(1, 20)), *body, *rng.choice([["h1"], ["header", "h1"], ["h1 class=title"], ["h2"]]))
    for _ in range(rng.choice((0, 1, 2, 4, 8, 16, 30)) if roles.count(1) else rng.choice((1, 4, 16))):
        inner = rng.choices([["p"], ["h2"], ["ul", "li"], ["blockquote", "p"], ["div"], ["table", "tr", "td"], ["pre"],
                             ["figure", "figcaption"], ["section", "p"], []], [30, 4, 3, 2, 3, 1, 1, 1, 2, 2])[0]
        add(1, float(rng.random() < 0.05), say(rng.choice((1, 2, 5, 15, 40, 120))), *body, *inner)
        if rng.random() < 0.1:
            kinds, words, linked = rng.choice([*before, (COMMENTS, (2, 50), 0.0)])
            around(kinds, rng.randint(1, 3), words, linked, tuple(body))
    after = [(COMMENTS, (2, 80), 0.1), (ASIDES, (2, 40), 0.5), (ADVERTS, (2, 30), 0.3), (FORMS, (1, 8), 0.0), (MENUS, (1, 3), 0.95),
             (NOTICES, (3, 40), 0.2)]
    for kinds, words, linked in rng.sample(after, rng.randint(0, len(after))):
        around(kinds, rng.randint(1, 6), words, linked, tuple(body) if rng.random() < 0.3 else ())
    if rng.random() < 0.9:
        around(FOOTERS, rng.randint(1, 4), (2, 40), 0.3)
    return blocks, roles
