"""Page trees, and the slots in which pages of one site hold their text."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape
from zlib import crc32

#: Elements that never hold an article's text.
FURNITURE_TAGS = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "iframe", "object"}
#: Names in class, id or role that mark menus, notices, adverts, reader comments and the like.
FURNITURE_NAMES = {
    "ad", "ads", "adsbygoogle", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "disqus", "footer", "login", "masthead",
    "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "notification", "pager", "pagination",
    "popup", "promo", "promotion", "recommended", "related", "replies", "respond", "search", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
    "ad-banner", "ad-container", "ad-slot", "ad-unit", "ad-wrapper", "comment-form", "comment-list", "comment-respond", "comments-area",
    "comments-section", "cookie-banner", "cookie-bar", "cookie-consent", "cookie-notice", "disqus-thread", "login-form", "main-menu",
    "main-nav", "main-navigation", "nav-bar", "nav-links", "nav-menu", "newsletter-form", "newsletter-signup", "page-footer",
    "post-navigation", "promo-box", "related-articles", "related-links", "related-posts", "related-stories", "search-form",
    "share-bar", "share-buttons", "share-links", "side-bar", "sidebar-widget", "sign-up", "site-footer", "site-nav", "site-navigation",
    "social-links", "social-media", "social-share", "sponsored-content", "widget-area",
}
#: Elements that hold a page's text: the only names that count on them. Reader comments can be articles too.
_HOLDERS = {"html": set(), "body": set(), "main": set(), "article": {"comment", "comments"}}
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An element that starts ends an open one of these kinds.
_ENDS = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"},
         "th": {"td", "th", "p"}, "option": {"option"}}
_ENDS_AT = {"ul", "ol", "dl", "table", "select", "div", "section", "article", "main", "body", "blockquote"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|title)\b(?:.*?</\1\s*>|.*\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>?"""
    r"|<[!?][^>]*>?|[^<]+|<",
    re.S | re.I,
)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[a-z]+")


@dataclass(slots=True)
class Node:
    """An element of a page; furniture by its tag, or named like furniture."""

    name: str
    furniture: bool = False
    named: bool = False
    main: bool = False
    blocks: list[int] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)


def parse(html: str) -> tuple[Node, list[str]]:
    """The tree of a page's elements and its text blocks in page order.

    A node lists the places of its own blocks. A block is the text between two
    starts or ends of block elements, character references decoded, white space
    made single spaces; scripts, styles and comments hold no text.
    """
    root = Node("page")
    stack, blocks, text = [root], [], []
    holders: list[tuple[str, list[Node]]] = []

    def end_block() -> None:
        if text:
            if block := " ".join(unescape("".join(text)).split()):
                stack[-1].blocks.append(len(blocks))
                blocks.append(block)
            text.clear()

    for token in _TOKEN.finditer(html):
        tag = token[3]
        if not tag:
            if token[0][0] != "<" or token[0] == "<":
                text.append(token[0])
            continue
        tag = tag.lower()
        if tag in _EMPTY:
            text.append(" ")
            if tag == "hr":
                end_block()
            continue
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].name.partition(".")[0] == tag), 0)
            if depth:
                end_block()
                del stack[depth:]
            elif tag not in _INLINE:
                end_block()
            continue
        names = [n.strip("\"'").lower() for n in _NAMES.findall(token[4])] if "=" in token[4] else []
        telling = _HOLDERS.get(tag, FURNITURE_NAMES)
        marked = any(not telling.isdisjoint(n.replace("_", "-").split()) for n in names)
        inline = tag in _INLINE
        if inline and not marked:
            continue
        end_block()
        if not inline:
            ends = _ENDS.get(tag, {"p"})
            for depth in range(len(stack) - 1, 0, -1):
                kind = stack[depth].name.partition(".")[0]
                if kind in ends:
                    del stack[depth:]
                    if tag not in _ENDS:
                        break
                elif kind in _ENDS_AT:
                    break
        furniture = tag in FURNITURE_TAGS or (tag == "header" and not any(n.main for n in stack))
        node = Node(tag + "." + "-".join(_WORD.findall(names[0])) if names else tag, furniture, marked, tag in ("article", "main"))
        stack[-1].children.append(node)
        stack.append(node)
        if node.main and not any(n.furniture for n in stack):
            holders.append((tag, [n for n in stack if n.named]))
    end_block()
    _clear_names(holders)
    return root, blocks


def _clear_names(holders: list[tuple[str, list[Node]]]) -> None:
    """Let no name hide the page's text: main elements, and articles if names would hide all of them.

    Each holder comes with the elements named like furniture around it. Articles in
    such an element are teasers or reader comments where the page has another article.
    """
    hidden = all(named for tag, named in holders if tag == "article")
    for tag, named in holders:
        if hidden or tag == "main":
            for node in named:
                node.named = False


def slots(root: Node) -> list[tuple[int, bool, int]]:
    """Where each block outside page furniture stands: (slot, in an article element, place of the block).

    Trees are matched from the root down: elements whose names agree all the way
    share a slot, on one page and on all pages of a site.
    """
    found, todo = [], [(root, 0, False)]
    while todo:
        node, above, main = todo.pop()
        if node.furniture or node.named:
            continue
        slot, main = crc32(f"/{node.name}".encode(), above), main or node.main
        found += [(slot, main, i) for i in node.blocks]
        todo += [(child, slot, main) for child in node.children]
    return found


def text_key(slot: int, block: str) -> int:
    """Key of a text in a slot."""
    return slot << 31 ^ crc32(block.encode())


def article_blocks(root: Node, blocks: list[str], fixed: set[int]) -> list[int]:
    """Places of the article's blocks, given the keys of the site's template texts.

    Template texts count nowhere. If an article element has other text, only its
    blocks count.
    """
    found = [(i, main) for slot, main, i in slots(root) if not fixed or text_key(slot, blocks[i]) not in fixed]
    any_main = any(main for _, main in found)
    return sorted(i for i, main in found if main or not any_main)
