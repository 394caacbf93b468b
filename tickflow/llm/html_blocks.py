"""Text blocks of an HTML page, and which part of the page each belongs to."""

from __future__ import annotations

import html
import re

#: Comments, elements whose content is no text, tags, and other markup, whether closed or not.  A tag
#: that never ends takes the rest of the page, as in browsers, so no part of a page is searched twice for its end.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|select|math|canvas)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(/?)([a-z][^\s/>]*+)([^>]*+)(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.S | re.I,
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody tfoot thead title tr ul".split()
)
SPACES = frozenset("br td th img wbr input".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that end where the next one of their kind begins.
OPEN_ENDED = frozenset("p li dt dd option tr td th".split())
SHELL = frozenset("head nav aside footer form menu dialog button".split())
SHELL_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog form menu menubar".split())
#: Words in an element's class or id that name parts around an article.
SHELL_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisements?|adsense|sponsor(?:ed)?|promo(?:tion)?s?|cookies?|consent|gdpr|notices?|banners?|popup|modal|overlay"
    r"|newsletter|subscribe|subscription|signup|login|share|sharing|social|comments?|disqus|respond|replies|sidebar|widgets?|related|recommended"
    r"|breadcrumbs?|nav|navbar|navigation|menus?|footer|copyright|pagination|pager|toolbar|masthead|skip)(?:$|[\s_-])",
    re.I,
)
#: Name and value, read from left to right, so a value's words are never taken for names.
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]++))?+""")


def _part(tag: str, attributes: str, in_article: bool) -> str:
    """What an element begins: ``shell``, ``named`` (a shell by its class or id only), ``main``, ``article`` or none of them."""
    if tag == "form":
        return "named"  # some sites put the whole page into a form
    if tag in SHELL or tag == "header" and not in_article:
        return "shell"
    part = tag if tag in ("article", "main") else ""
    named = False
    if attributes:
        for name, value in ATTRIBUTE.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name == "hidden" or name == "role" and value.lower() in SHELL_ROLES:
                return "shell"
            if name == "role" and value.lower() in ("main", "article"):
                part = part or value.lower()
            elif name in ("class", "id") and tag not in ("html", "body"):
                named = named or bool(SHELL_NAMES.search(value))
    return "named" if named and part != "main" else part


def blocks(page: str) -> tuple[list[str], list[str], list[bool]]:
    """Blocks inside the page's articles, blocks outside, and whether each of the latter is marked as no main text.

    An element around the page's ``main`` element is never left out, and one that only its class
    or id marks isn't if it holds the page's only articles.
    Character references are decoded.  White space inside a block becomes one space.
    """
    wrappers: set[int] = set()
    while True:
        article, outside, marked, around_main, around_article = _blocks(page, wrappers)
        found = around_main or (set() if article else around_article)
        if not found:
            return article, outside, marked
        wrappers |= found


def _blocks(page: str, wrappers: set[int]) -> tuple[list[str], list[str], list[bool], set[int], set[int]]:
    """As ``blocks``, and where left-out elements begin that hold a ``main`` element or, marked by name only, an article.

    Elements that begin at ``wrappers`` aren't left out.
    """
    around_main: set[int] = set()
    around_article: set[int] = set()
    article: list[str] = []
    outside: list[str] = []
    marked: list[bool] = []
    parts: list[str] = []
    shell, shell_depth = "", 0  # the element that text is being left out for
    shell_at, by_name = 0, False
    main, main_depth = "", 0

    def end_block() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            parts.clear()
            if text:
                if main and not shell:
                    article.append(text)
                else:
                    outside.append(text)
                    marked.append(bool(shell))

    at = 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            parts.append(page[at : found.start()])
        at = found.end()
        tag = found[3] or found[6]
        if not tag:
            continue
        tag = tag.lower()
        closing = bool(found[2] or found[5])
        if tag in SPACES:
            parts.append(" ")
        elif tag in BLOCKS:
            end_block()
        if tag in EMPTY:
            continue
        if shell:
            if tag == shell:
                if closing or tag in OPEN_ENDED:
                    shell_depth -= 1
                if not closing and tag not in OPEN_ENDED:
                    shell_depth += 1
            elif shell in OPEN_ENDED and closing and tag in BLOCKS or shell == "head" and tag == "body":
                shell_depth = 0
            if shell_depth:
                attributes = found[4] or found[7] or ""
                if not closing and not main and (tag in ("article", "main") or "role" in attributes.lower()):
                    part = _part(tag, attributes, False)
                    if part == "main":
                        around_main.add(shell_at)
                    elif part == "article" and by_name:
                        around_article.add(shell_at)
                continue
            end_block()
            shell = ""
            if closing and tag != main:
                continue
        if closing:
            if tag == main:
                main_depth -= 1
                if not main_depth:
                    end_block()
                    main = ""
            continue
        part = _part(tag, found[4] or found[7] or "", bool(main))
        if found.start() in wrappers:
            part = "article" if tag == "article" else ""
        if part in ("shell", "named"):
            end_block()
            shell, shell_depth = tag, 1
            shell_at, by_name = found.start(), part == "named"
            if by_name and tag == "article" and not main:
                around_article.add(shell_at)
        elif tag == main:
            main_depth += 1
        elif part and not main:
            end_block()
            main, main_depth = tag, 1
    parts.append(page[at:])
    end_block()
    return article, outside, marked, around_main, around_article
