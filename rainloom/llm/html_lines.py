"""Extract the visible lines of an HTML page, excluding boilerplate identified from its markup."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Block elements start and end a line; void elements have no content.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}

# Elements implicitly closed by the next start tag of the same type, mapped to the containers that limit that scope.
IMPLICIT_CLOSE_SCOPES = {
    "li": {"ul", "ol", "menu"},
    "dd": {"dl"},
    "dt": {"dl"},
    "td": {"table"},
    "th": {"table"},
    "tr": {"table"},
    "a": set(),
}

# Tags, ARIA roles and class or id keywords that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Classes with these prefixes, such as "has-sidebar", describe the layout rather than the element itself.
LAYOUT_PREFIXES = ("has", "with", "without", "no", "tag", "category")
# These elements contain the main content regardless of their classes.
PAGE_CONTAINER_TAGS = frozenset({"html", "body", "main"})

NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
OVERLONG_CHAR_REFERENCE = re.compile("&#[0-9]{100,};?")
MAX_LINK_DENSITY = 0.8


class Line(NamedTuple):
    text: str
    in_article: bool
    is_prose: bool


class _Element(NamedTuple):
    """An open element, with flags that classify its text based on the element and its ancestors."""

    tag: str = ""
    furniture: bool = False
    header: bool = False
    article: bool = False
    heading: bool = False
    prose: bool = False
    link: bool = False


def extract_page_lines(html: str | None) -> list[Line]:
    """Return the text blocks in document order, with character references decoded and whitespace collapsed.

    Excludes boilerplate, headers (except article headings) and link-dense lines outside articles.
    """
    parser = _LineParser()
    # HTMLParser rejects unknown marked sections, which browsers treat as comments, and overlong numeric references.
    html = (html or "").removeprefix("\ufeff").replace("<![", "<!-[")
    parser.feed(OVERLONG_CHAR_REFERENCE.sub("\ufffd", html))
    parser.close()
    parser.end_line()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.open = [_Element()]
        self.open_tags = Counter()
        self.pieces: list[tuple[str, bool]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self.close_element("p", {"button", "noscript", "object", "template"})
        if tag in IMPLICIT_CLOSE_SCOPES:
            self.close_element(tag, IMPLICIT_CLOSE_SCOPES[tag])
        if tag not in VOID_TAGS:
            self.open.append(_classify_element(tag, dict(attrs), self.open[-1]))
            self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        self.close_element(tag, set())

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.furniture and (
            not element.header or element.article and element.heading
        ):
            self.pieces.append((data, element.link))

    def close_element(self, tag: str, scope_tags: set[str]) -> None:
        """Close the innermost open `tag` and its unclosed descendants, unless one of `scope_tags` is reached first."""
        if not self.open_tags[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in scope_tags:
                return
            if self.open[depth].tag == tag:
                while len(self.open) > depth:
                    self.open_tags[self.open.pop().tag] -= 1
                return

    def end_line(self) -> None:
        if not self.pieces:
            return
        fragments, self.pieces, element = self.pieces, [], self.open[-1]
        text = " ".join("".join(fragment for fragment, _ in fragments).split())
        if text and (element.article or not _is_link_dense(fragments)):
            self.lines.append(Line(text, element.article, element.prose))


def _classify_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    role, words, is_hidden = "", set(), False
    if attributes:
        role = (attributes.get("role") or "").lower()
        is_hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE.search(attributes.get("style") or "")
        )
        for (
            name
        ) in f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split():
            parts = [part.lower() for part in NAME_WORD.findall(name)]
            if (
                parts
                and parts[0] not in LAYOUT_PREFIXES
                and tag not in PAGE_CONTAINER_TAGS
            ):
                words.update(parts)
    is_boilerplate = (
        is_hidden
        or tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or not words.isdisjoint(BOILERPLATE_WORDS)
    )
    # Some sites wrap the whole page in a form, or in a container named after its sidebar.
    is_main = "main" in (tag, role)
    return _Element(
        tag,
        furniture=parent.furniture and not is_main or is_boilerplate,
        header=parent.header or tag == "header" or "header" in words,
        article=parent.article or is_main or "article" in (tag, role),
        heading=parent.heading or tag in HEADING_TAGS,
        prose=parent.prose or tag in PROSE_TAGS,
        link=parent.link or tag == "a" and "href" in attributes,
    )


def _is_link_dense(fragments: list[tuple[str, bool]]) -> bool:
    if not any(is_link for _, is_link in fragments):
        return False
    alnum_counts = [
        (sum(map(str.isalnum, fragment)), is_link) for fragment, is_link in fragments
    ]
    return sum(
        count for count, is_link in alnum_counts if is_link
    ) >= MAX_LINK_DENSITY * sum(count for count, _ in alnum_counts)
