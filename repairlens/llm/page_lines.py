"""Extract text lines from an HTML page and classify them using the surrounding markup."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Page regions, in increasing order of confidence that they contain the main content.
PAGE, MAIN, ARTICLE = range(3)

# HTML elements grouped by their role in text extraction.
_INVISIBLE_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | set(
    "article blockquote caption dd dt figcaption li p pre td th".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "address aside body br center details dialog div dl fieldset figure footer form header hgroup "
    "hr html main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
_CLOSED_BY_SIBLING = {"dd", "dt", "li", "td", "th", "tr"}
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form menu nav select svg template".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)

# Class name and id patterns. Prefixes such as "has" describe a wrapper rather than its content.
_BOILERPLATE_NAME = re.compile(
    r"(?!(?:has|with|no|tag|category)[-_])(?:.*[-_])?(?:ads?|advert|advertisement|banner|"
    r"breadcrumbs?|comments?|consent|cookies?|copyright|footer|masthead|menu|nav|navbar|navigation|"
    r"newsletter|notice|pagination|popup|promo|related|replies|share|sidebar|social|sponsor|"
    r"sponsored|subscribe|widget)\d*(?:[-_].*)?"
)
_HEADER_NAME = re.compile(r"(?:.*[-_])?header")
_MAIN_NAME = re.compile(
    r"(?:article|content|entry|main|post|story)(?:[-_]?(?:body|content|text))?"
)

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_END_TAGS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _INVISIBLE_TAGS
}


class Context(NamedTuple):
    """Markup context that text inherits from its enclosing elements."""

    block: str = "body"
    region: int = PAGE
    is_furniture: bool = False
    in_header: bool = False
    in_link: bool = False


class Line(NamedTuple):
    """The text between two block boundaries, with flags derived from the markup.

    ``eligible`` is true unless the line is boilerplate or lies outside the main content region.
    ``vouched`` is true for prose blocks, such as paragraphs and headings, inside an article.
    """

    text: str
    eligible: bool
    vouched: bool


@lru_cache(maxsize=1_024)
def _build_child_context(outer: Context, tag: str, attribute_text: str) -> Context:
    attribute_matches = _ATTRIBUTE.findall(attribute_text.lower())
    attributes = {name: "".join(value) for name, *value in attribute_matches}
    role = attributes.get("role")
    style = attributes.get("style", "").replace(" ", "")
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    if tag in ("html", "body"):
        return outer
    if tag == "main" or role == "main":
        return Context(tag, max(outer.region, MAIN))
    is_article = "article" in (tag, role) or attributes.get("itemprop") == "articlebody"
    is_main = tag in _BLOCK_TAGS and any(map(_MAIN_NAME.fullmatch, names))
    is_hidden = "hidden" in attributes or "display:none" in style
    has_boilerplate_hint = role in _BOILERPLATE_ROLES or any(
        map(_BOILERPLATE_NAME.fullmatch, names)
    )
    return Context(
        tag if tag in _BLOCK_TAGS else outer.block,
        max(outer.region, ARTICLE if is_article else MAIN if is_main else PAGE),
        outer.is_furniture
        or tag in _BOILERPLATE_TAGS
        or has_boilerplate_hint
        or is_hidden,
        outer.in_header or tag == "header" or any(map(_HEADER_NAME.fullmatch, names)),
        outer.in_link or tag == "a",
    )


def _iter_fragments(html: str) -> Iterator[tuple[str, Context] | None]:
    """Yield visible text fragments with their contexts, and None at each block boundary."""
    stack = [("", Context())]
    open_tags = Counter()
    position = 0

    def close_tag(tag: str) -> None:
        closed_tag = None
        while open_tags[tag] and closed_tag != tag:
            closed_tag, _ = stack.pop()
            open_tags[closed_tag] -= 1

    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            yield html[position : markup.start()], stack[-1][1]
        position, (slash, tag, attribute_text) = markup.end(), markup.groups("")
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            yield None
        if slash:
            close_tag(tag)
        elif tag in _INVISIBLE_TAGS:
            position = _END_TAGS[tag].search(html, position).start()
        elif (
            tag
            and tag not in _VOID_TAGS
            and not attribute_text.endswith(('"/', "'/", " /"))
        ):
            if tag in _BLOCK_TAGS:
                close_tag("p")
            if tag in _CLOSED_BY_SIBLING and stack[-1][1].block == tag:
                close_tag(tag)
            stack.append((tag, _build_child_context(stack[-1][1], tag, attribute_text)))
            open_tags[tag] += 1
    yield html[position:], stack[-1][1]
    yield None


def _decode_entities(text: str) -> str:
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)


def _is_boilerplate(context: Context, only_links: bool) -> bool:
    is_title = context.block in _HEADING_TAGS and context.region > PAGE
    is_menu = only_links and context.region < ARTICLE and not is_title
    return context.is_furniture or is_menu or (context.in_header and not is_title)


def extract_visible_lines(html: str | None) -> list[Line]:
    """Return all visible lines in page order, with entities decoded and whitespace collapsed."""
    lines, buffer = [], []
    for fragment in _iter_fragments(html or ""):
        if fragment:
            buffer.append(fragment)
        elif buffer:
            # Drop inline boilerplate, such as a button, but keep the surrounding sentence.
            parts = [(_decode_entities(text), context) for text, context in buffer]
            if any(
                text.strip() and not context.is_furniture for text, context in parts
            ):
                parts = [
                    (text, context)
                    for text, context in parts
                    if not context.is_furniture
                ]
            if contexts := [context for text, context in parts if text.strip()]:
                excluded = _is_boilerplate(
                    contexts[0], all(context.in_link for context in contexts)
                )
                text = " ".join("".join(text for text, _ in parts).split())
                lines.append((text, contexts[0], excluded))
            buffer = []
    top_region = max(
        (context.region for _, context, excluded in lines if not excluded), default=PAGE
    )
    return [
        Line(
            text,
            not excluded and region == top_region,
            region == ARTICLE and block in _PROSE_TAGS,
        )
        for text, (block, region, *_), excluded in lines
    ]
