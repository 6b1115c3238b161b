"""Tokenize real-world HTML into a flat sequence of tags and text runs."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

PLAIN_WORD = "word"
LINK_WORD = "link word"
FURNITURE_WORD = "furniture word"
BOILERPLATE_TAG = "furniture"

# Inline elements, and the block-level elements that make up body text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
PROSE_TAGS = frozenset(
    "blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre table tbody "
    "td tfoot th thead tr ul".split()
)
LAYOUT_TAGS = frozenset("article body div html main section".split())

# Boilerplate ("furniture") surrounds a site's articles and is detected by tag, role, class or id.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sharing sidebar social sponsor sponsored subscribe widget".split()
)
# These may wrap a whole page or be left unclosed, so an article inside them is not boilerplate.
_WRAPPER_NAMES = frozenset("banner form header menu nav navigation".split())
# An article inside these is not the page's main content, even if it has a headline.
_SECONDARY_CONTENT_NAMES = frozenset(
    "ad ads advert advertisement adverts aside comment comments complementary dialog footer popup "
    "promo related replies reply sponsor sponsored widget".split()
)
_NON_ROLE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-", "without-")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<hidden>iframe|noscript|script|style|svg|template|textarea|title)(?=[\s/>])
            (?:[^>]*+(?<=/)>|.*?(?:</(?P=hidden)\s*>|\Z))
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
      | <[!?][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.IGNORECASE
)
_OUTLINE_TAG_PATTERN = re.compile(r"<(/?article|h1)(?=[\s>])", re.IGNORECASE)
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese do not separate words with spaces.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]+"
)
_UNSPACED_WORD_LENGTH = 2


class Token(NamedTuple):
    """A tag or text run. A tag's text is a space at a block boundary and empty otherwise."""

    kind: str
    text: str
    words: int
    article: int
    main: int


class _OpenElement(NamedTuple):
    """An open element and the state its children inherit. Article and main IDs are 0 if absent."""

    name: str = ""
    furniture: frozenset[str] = frozenset()
    link: bool = False
    article: int = 0
    main: int = 0


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, skipping comments, scripts, styles and other non-rendered content.

    A token's ``kind`` is a word kind, a known tag name, ``furniture`` for the outermost tags of
    boilerplate, or ``other``. Unclosed and unmatched tags are handled in linear time. In writing
    systems without spaces, every two characters count as a word.
    """
    tokens = []
    stack = [_OpenElement()]
    open_tag_counts = Counter()

    def add_text(raw_text: str) -> None:
        parent = stack[-1]
        text = _decode_entities(raw_text)
        kind = (
            FURNITURE_WORD
            if parent.furniture
            else LINK_WORD if parent.link else PLAIN_WORD
        )
        tokens.append(
            Token(kind, text, _count_words(text), parent.article, parent.main)
        )

    def close_element(name: str) -> _OpenElement:
        while True:
            element = stack.pop()
            open_tag_counts[element.name] -= 1
            if element.name == name:
                return element

    end = 0
    h1_article_offsets = _find_articles_with_h1(html)
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > end:
            add_text(html[end : match.start()])
        end = match.end()
        if not match["name"]:
            continue
        name = match["name"].lower()
        if match["closing"]:
            element = (
                close_element(name) if open_tag_counts[name] else _OpenElement(name)
            )
        else:
            if (
                open_tag_counts["p"]
                and name != "br"
                and (name in PROSE_TAGS or name in LAYOUT_TAGS)
            ):
                close_element("p")
            if name == stack[-1].name and name in _CLOSED_BY_SIBLING:
                close_element(name)
            element = _open_element(
                name,
                match["attributes"],
                stack[-1],
                end,
                match.start() in h1_article_offsets,
            )
        parent = stack[-1]
        if not (parent.furniture and element.furniture):
            is_known_tag = (
                name in INLINE_TAGS or name in PROSE_TAGS or name in LAYOUT_TAGS
            )
            kind = (
                BOILERPLATE_TAG
                if element.furniture
                else name if is_known_tag else "other"
            )
            separator = "" if name in INLINE_TAGS else " "
            tokens.append(Token(kind, separator, 0, parent.article, parent.main))
        is_self_closing = name in _VOID_TAGS or match["attributes"].endswith(
            ('"/', " /")
        )
        if not (match["closing"] or is_self_closing):
            stack.append(element)
            open_tag_counts[name] += 1
    if end < len(html):
        add_text(html[end:])
    return tokens


def _decode_entities(raw_text: str) -> str:
    return (
        unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
        if "&" in raw_text
        else raw_text
    )


def _count_words(text: str) -> int:
    num_unspaced_chars = (
        0 if text.isascii() else sum(map(len, _UNSPACED_SCRIPT_PATTERN.findall(text)))
    )
    return len(text.split()) + num_unspaced_chars // _UNSPACED_WORD_LENGTH


def _find_articles_with_h1(html: str) -> set[int]:
    """Return the start offsets of articles that have their own ``<h1>``."""
    h1_article_offsets, open_articles = set(), []
    for match in _OUTLINE_TAG_PATTERN.finditer(html):
        tag = match[1].lower()
        if tag == "article":
            open_articles.append(match.start())
        elif tag == "h1":
            h1_article_offsets.update(open_articles[-1:])
        else:
            del open_articles[-1:]
    return h1_article_offsets


def _open_element(
    name: str, attributes: str, parent: _OpenElement, element_id: int, has_h1: bool
) -> _OpenElement:
    boilerplate = parent.furniture
    # Ignore page-level classes like "sidebar-right" or "comments-open" on or around the main content.
    is_main_content = (
        name == "main" or has_h1 and boilerplate.isdisjoint(_SECONDARY_CONTENT_NAMES)
    )
    if is_main_content or name == "article" and boilerplate <= _WRAPPER_NAMES:
        boilerplate = frozenset()
    if name in _BOILERPLATE_TAGS:
        boilerplate |= {name}
    if not is_main_content and name not in ("html", "body"):
        for value in _NAMING_ATTRIBUTE_PATTERN.findall(attributes):
            roles = " ".join(
                n
                for n in value.strip("\"'").split()
                if not n.startswith(_NON_ROLE_PREFIXES)
            )
            boilerplate |= _BOILERPLATE_NAMES.intersection(
                map(str.lower, _NAME_PART_PATTERN.findall(roles))
            )
    return _OpenElement(
        name,
        boilerplate,
        parent.link or name == "a",
        parent.article or (element_id if name == "article" else 0),
        parent.main or (element_id if name == "main" else 0),
    )
