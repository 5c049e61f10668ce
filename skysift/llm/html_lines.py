"""Extract the visible lines of text from an HTML page and classify them by their markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Page zones, from least to most likely to be main content. FURNITURE is boilerplate.
FURNITURE, BODY, MAIN, ARTICLE = range(4)

# Standard HTML elements, grouped by the kind of text they contain.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd td th caption figcaption blockquote pre".split()
)
BOILERPLATE_TAGS = frozenset("nav aside footer form menu dialog".split())
CONTAINER_TAGS = frozenset(
    """html body main article section header div center address details summary figure fieldset
    hgroup ul ol dl table thead tbody tfoot tr br hr""".split()
)
NON_TEXT_TAGS = frozenset(
    "button select template svg canvas object video audio".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Words that commonly mark boilerplate in classes, ids and roles.
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe""".split()
)
# In a compound name, such as "sidebar-right", these may also describe the layout of a whole page.
LAYOUT_NAMES = frozenset("menu nav navbar navigation sidebar".split())
# ARIA roles of UI controls; too ambiguous to match in class names.
CONTROL_ROLES = frozenset("alertdialog dialog menubar search toolbar".split())

_BLOCK_TAGS = PROSE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS
_ALWAYS_BOILERPLATE_TAGS = (BOILERPLATE_TAGS - {"form"}) | NON_TEXT_TAGS
_NON_ARTICLE_NAMES = BOILERPLATE_NAMES | {"header"}
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
        | [!?/][^>]*>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Modifier classes such as "has-sidebar" or "comments-open" describe an article, not boilerplate.
_MODIFIER_LABEL = re.compile(
    r"(?:^|-)(?:has|with|no|category|tag)-|-(?:open|closed|enabled|disabled)$"
)
# Excludes generated names, such as "sc-bAdXk", which should not be split into words.
_CAMEL_CASE = re.compile(r"[A-Za-z][a-z]++(?:[A-Z][a-z]++)++")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Line(NamedTuple):
    """A block of text. ``is_link`` is true if most of it is link text."""

    text: str
    zone: int
    is_prose: bool
    is_link: bool


def extract_visible_lines(page: str) -> list[Line]:
    """Return the page's lines in order, with HTML entities decoded and whitespace collapsed.

    Accepts any string and runs in linear time. Unclosed elements end with their parent.

    Some sites wrap the whole page in a form, or in a container named after its sidebar. If that
    leaves only links, the page is reparsed ignoring such wrappers around the first article or h1.
    """
    lines, wrapper_ids = _parse_lines(page, frozenset())
    if wrapper_ids and all(line.zone == FURNITURE or line.is_link for line in lines):
        lines, _ = _parse_lines(page, wrapper_ids)
    return lines


def _parse_lines(
    page: str, ignored_ids: frozenset[int]
) -> tuple[list[Line], frozenset[int]]:
    """Return the lines and wrapper tag ids, treating ``ignored_ids`` tags as plain containers."""
    lines, parts, n_link_chars, wrapper_ids = [], [], 0, frozenset()
    # Per open element: tag name, zone, enclosing block tag, whether it or an ancestor is definitely
    # boilerplate, and its tag id (ordinal in the page) if it may be a wrapper.
    stack, n_open = [("", BODY, "", False, None)], Counter()
    line_zone, line_block = BODY, ""

    def flush_line() -> None:
        nonlocal n_link_chars
        if text := " ".join("".join(parts).split()):
            lines.append(
                Line(
                    text,
                    line_zone,
                    line_block in PROSE_TAGS,
                    2 * n_link_chars > len(text),
                )
            )
        parts.clear()
        n_link_chars = 0

    def close_element(tag: str) -> None:
        n_remaining = n_open[tag] - 1
        while n_open[tag] > n_remaining >= 0:
            n_open[stack.pop()[0]] -= 1

    tokens = iter([None] * 4 + _MARKUP.split(page))
    for tag_id, (_, is_closing, tag, attributes, text) in enumerate(zip(*[tokens] * 5)):
        if tag:
            tag = tag.lower()
            if tag in _BLOCK_TAGS and parts:
                flush_line()
            if is_closing:
                close_element(tag)
            elif tag not in VOID_TAGS and (
                tag in _BLOCK_TAGS or not attributes.endswith("/")
            ):
                if (
                    tag in _BLOCK_TAGS
                    and stack[-1][2] in PROSE_TAGS
                    and stack[-1][2] in ("p", tag)
                ):
                    close_element(stack[-1][2])
                _, parent_zone, block, is_boilerplate, _ = stack[-1]
                in_code = n_open["pre"] + n_open["code"] > 0
                kind = (
                    "box"
                    if tag_id in ignored_ids
                    else _classify_element(tag, attributes, parent_zone, in_code)
                )
                is_boilerplate |= kind == "furniture"
                block = tag if tag in _BLOCK_TAGS else block
                wrapper_id = tag_id if kind == "wrapper" else None
                stack.append(
                    (
                        tag,
                        zone := _resolve_zone(kind, parent_zone),
                        block,
                        is_boilerplate,
                        wrapper_id,
                    )
                )
                n_open[tag] += 1
                if (
                    tag in ("article", "h1")
                    and zone == FURNITURE
                    and not (is_boilerplate or wrapper_ids)
                ):
                    wrapper_ids = frozenset(open_id for *_, open_id in stack if open_id)
        if text:
            zone, block = stack[-1][1:3]
            if zone != line_zone and parts:
                # Inline boilerplate, such as a hidden word, does not split the line.
                if zone == FURNITURE:
                    continue
                flush_line()
            parts.append(html.unescape(text))
            line_zone, line_block = zone, block
            n_link_chars += len(parts[-1].strip()) if n_open["a"] else 0
    flush_line()
    return lines, wrapper_ids


def _resolve_zone(kind: str, parent_zone: int) -> int:
    if kind == "main":
        return max(MAIN, parent_zone)
    if kind in ("furniture", "wrapper"):
        return FURNITURE
    return ARTICLE if kind == "article" and parent_zone != FURNITURE else parent_zone


def _classify_element(
    tag: str, attributes: str, parent_zone: int, in_code: bool
) -> str:
    """Classify an element as "main", "article", "box", "furniture" or "wrapper".

    "box" is a plain container, "furniture" is boilerplate, and "wrapper" is boilerplate unless it
    encloses the whole page.
    """
    labels = []
    if attributes and tag not in ("html", "body"):
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        roles = attrs.get("role", "").lower().split()
        is_hidden = "hidden" in attrs or _INVISIBLE.search(
            attrs.get("style", "").lower()
        )
        if is_hidden or CONTROL_ROLES.intersection(roles):
            return "furniture"
        tag = "main" if "main" in roles else tag
        # Classes in code are for syntax highlighting, and a heading's id only repeats its text.
        if not in_code:
            element_id = "" if tag in HEADING_TAGS else attrs.get("id", "")
            labels = [*attrs.get("class", "").split(), *element_id.split(), *roles]
    if tag == "main":
        return tag
    # A header inside an article holds its title, so it is not boilerplate.
    boilerplate_names = (
        BOILERPLATE_NAMES if parent_zone == ARTICLE else _NON_ARTICLE_NAMES
    )
    is_wrapper = tag == "form"
    for words in map(_tokenize_label, labels):
        if matches := boilerplate_names.intersection(words):
            if len(words) == 1 or not matches <= LAYOUT_NAMES:
                return "furniture"
            is_wrapper = True
    if tag in _ALWAYS_BOILERPLATE_TAGS or (tag == "header" and parent_zone != ARTICLE):
        return "furniture"
    return "wrapper" if is_wrapper else tag if tag == "article" else "box"


def _tokenize_label(label: str) -> list[str]:
    """Split a class, id or role into words without trailing digits. Modifier labels yield none."""
    if _CAMEL_CASE.fullmatch(label):
        label = re.sub("(?=[A-Z])", "-", label)
    words = [
        word.rstrip("0123456789") for word in re.findall("[a-z0-9]+", label.lower())
    ]
    return [] if _MODIFIER_LABEL.search("-".join(words)) else words
