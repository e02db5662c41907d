"""Heuristics for classifying page elements by their attributes and headings."""

import re
from typing import NamedTuple

from feedloom.llm.markup import parse_attributes

# Keywords in a class, id or role that indicate ads, sidebars, other boilerplate and article content.
_ADVERT_WORDS = frozenset(
    "ad ads advert adsense adslot adbox adunit sponsor promo promotion werbung publici".split()
)
_SIDEBAR_WORDS = frozenset("sidebar side aside widget".split())
_OTHER_BOILERPLATE_WORDS = frozenset("""
    nav navbar navigation topnav mainnav subnav menu breadcrumb pagination pager toolbar topbar skip
    banner header masthead footer contentinfo copyright complementary related recommended trending
    cookie consent gdpr notice alert alertdialog dialog modal popup overlay newsletter subscribe signup
    login search share sharing social comment comentario kommentar disqus reply replies respond discussion
    """.split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | _SIDEBAR_WORDS | _OTHER_BOILERPLATE_WORDS
_ARTICLE_WORDS = frozenset(
    "article main content entry post story body text prose".split()
)

# Keywords distinctive enough to match as substrings, as in commentlist or rightsidebar.
_BOILERPLATE_STEM = re.compile(
    "advert|sponsor|publici(?=t|dad)|sidebar|navbar|menu|breadcrumb|footer|cookie|newsletter"
    "|comment(?!ary|ator|ed)|comentario|kommentar"
)
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

# A name such as has-sidebar, tag-social or comments-open describes the page or its subject, not the element.
_PAGE_MODIFIER_CLASS = re.compile(
    "(?:has|with|no|layout|category|tag)[-_].+|(?:comments|ads?)[-_](?:open|closed|free)"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Patterns for headings of sections that follow an article, ad headings, and comment reply links.
APPENDIX_HEADING = re.compile(
    r"(?:\d+ |readers?'? |user )?(?:comments?|responses|replies|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|related (?:articles|posts|stories)|you (?:may|might) also like|(?:leave|add|post) a (?:comment|reply)",
    re.I,
)
ADVERT_HEADING = re.compile(
    "advertisement|sponsored(?: content| links)?|anzeige|publicité|publicidad", re.I
)
REPLY_LINK = re.compile("reply|antworten|répondre|responder", re.I)


class Hints(NamedTuple):
    """Attribute-based hints. ``may_wrap`` flags boilerplate whose name could also mean an article and sidebar wrapper."""

    classes: str
    is_link: bool
    is_hidden: bool
    is_advert: bool
    is_furniture: bool
    is_article: bool
    is_main: bool
    may_wrap: bool


def hints_of(attribute_source: str) -> Hints:
    """Derive classification hints from a start tag's attributes."""
    attributes = parse_attributes(attribute_source)
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    element_names = " ".join(
        name for name in names if not _PAGE_MODIFIER_CLASS.fullmatch(name)
    )
    words = {
        *map(str.lower, _WORD.findall(element_names)),
        *_BOILERPLATE_STEM.findall(element_names.lower()),
    }
    boilerplate_words = words & _BOILERPLATE_WORDS
    # Ignore "main" on boilerplate: a main header or menu belongs to the site, unlike an entry header.
    is_article = not _ARTICLE_WORDS.isdisjoint(
        words - {"main"} if boilerplate_words else words
    )
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    return Hints(
        classes=attributes.get("class", ""),
        is_link="href" in attributes,
        is_hidden=is_hidden or bool(_HIDDEN_STYLE.search(attributes.get("style", ""))),
        is_advert=not boilerplate_words.isdisjoint(_ADVERT_WORDS),
        is_furniture=bool(boilerplate_words),
        is_article=is_article,
        is_main=attributes.get("role") == "main",
        may_wrap=is_article and boilerplate_words <= _SIDEBAR_WORDS,
    )
