"""Fault-tolerant, linear-time tokenization of an HTML page into tags and text.

Scripts, styles, the head and widgets such as buttons are skipped. Everything else becomes a typed token with a region
label (*place*) relative to the page's main content (*core*). An element's tag name, role, class or id may hint that it
is boilerplate (*furniture*), such as a menu, ad, notice, form or comment. A hint only changes the region label of the
element's tokens, and hints on the main content element and its ancestors are ignored.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*+>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"<]*+"|'[^'<]*+'|"[^"]{0,4000}+"(?=[\s/>]))?+)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Truncate numeric references: Python rejects integers with thousands of digits, and eight already exceed Unicode.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*+")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset(
    "address blockquote br caption figcaption hr p pre summary".split()
)
_LIST_AND_TABLE_TAGS = frozenset(
    "dd dl dt li ol table tbody td tfoot th thead tr ul".split()
)
_LAYOUT_TAGS = frozenset(
    "article body center details div fieldset figure hgroup html main section".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_WIDGET_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _PARAGRAPH_TAGS
    | _LIST_AND_TABLE_TAGS
    | _LAYOUT_TAGS
    | _BOILERPLATE_TAGS
)
_CONTAINER_TAGS = frozenset("article body div main td".split())
# Block elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS - {"br"},
    "li": {"li"},
    "tr": {"tr"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr"}),
}

# Keywords in a class, id or role: markers of user comments and other boilerplate, neutral words that carry no signal
# alone, and modifiers showing that a class only describes the layout or topic.
_COMMENT_WORDS = frozenset("comment comments disqus replies reply responses".split())
_BOILERPLATE_WORDS = _COMMENT_WORDS.union(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo recommended related search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_NEUTRAL_WORDS = frozenset(
    """area article articles bar block bottom box container content entry form inner item left links list main
    page post posts right section site slot top wrap wrapper""".split()
)
_MODIFIER_WORDS = frozenset("category has no tag topic with without".split())

# Boilerplate hint levels, weakest first, and each level's multiplier on the odds of containing the main content.
_NO_HINT, _SUSPECT, _FURNISHING, _COMMENT = range(4)
_MAIN_CONTENT_ODDS = (1, 0.8, 0.3, 0.001)
# Odds multipliers for containing a title and for being a landmark (article or main) element.
_TITLE_ODDS, _LANDMARK_ODDS = 2, 4


@dataclass(eq=False, slots=True)
class _Element:
    name: str
    attributes: str
    parent: "_Element | None"
    own_words: float = 0
    has_title: bool = False
    has_prose: bool = False
    hidden: bool = False
    hint: int = _NO_HINT
    odds: float = 1
    furniture: "_Element | None" = None
    in_link: bool = False
    in_article: bool = False
    in_core: bool = False
    block: str = "body"
    container: "_Element | None" = None


class Token(NamedTuple):
    """A tag or a text node. ``text`` is a newline for block-level tags, and ``words`` is the word count."""

    kind: str
    text: str
    words: int
    element: _Element


class ContentView(NamedTuple):
    """Each token's region label and enclosing boilerplate element, if any, for one choice of main content."""

    places: list[str]
    furniture: list[_Element | None]


class Page:
    """A parsed page with its ``tokens`` and two strategies for locating the main content."""

    def __init__(self, html: str):
        self._elements, events = _parse_html(html)
        self._classify()
        self.tokens = [
            token for element, text in events if (token := _make_token(element, text))
        ]
        for token in self.tokens:
            if token.words and not token.element.in_link:
                token.element.container.own_words += token.words
                token.element.has_prose |= token.element.block not in _HEADING_TAGS
        for element in reversed(self._elements[1:]):
            element.parent.has_title |= element.has_title
            element.parent.has_prose |= element.has_prose

    def around_landmark(self) -> ContentView | None:
        """Use an ``article`` element as the main content, falling back to ``main``.

        Candidates with both a title and body text rank first, then those with the highest score. Return None if there
        is no candidate, or if the best has no title and another container outscores it despite the landmark bonus.
        """
        scores = {
            element: element.own_words * element.odds for element in self._elements
        }
        max_container_score = max(scores.values())
        for element in reversed(self._elements[1:]):
            scores[element.parent] += scores[element]

        def rank(element: _Element) -> tuple[bool, float]:
            return element.has_title and element.has_prose, scores[element]

        for is_landmark in (_is_article, _is_main):
            best = max(filter(is_landmark, self._elements), key=rank, default=None)
            if (
                best
                and scores[best]
                and (
                    best.has_title
                    or _LANDMARK_ODDS * scores[best] >= max_container_score
                )
            ):
                return self._view("landmark", {best})
        return None

    def around_densest(self) -> ContentView:
        """Use the container with the best text score as main content, plus siblings of the same tag and attributes."""
        scores = Counter()
        for element in self._elements:
            if element.own_words and (
                element.hint < _FURNISHING or (element.has_title and element.has_prose)
            ):
                scores[element] += element.own_words * element.odds
                if element.parent:
                    scores[element.parent.container] += (
                        element.own_words * element.odds / 2
                    )
        best = max(
            scores,
            key=lambda node: scores[node] * _TITLE_ODDS**node.has_title,
            default=self._elements[0],
        )
        signature = (best.parent, best.name, best.attributes)
        return self._view(
            "dense",
            {
                node
                for node in self._elements
                if (node.parent, node.name, node.attributes) == signature
            },
        )

    def _view(self, content_label: str, content_roots: set[_Element]) -> ContentView:
        roots_and_ancestors = set(content_roots)
        element = next(iter(content_roots))
        while element := element.parent:
            roots_and_ancestors.add(element)
        regions = {}
        for element in self._elements:
            parent_boilerplate = element.parent and element.parent.furniture
            has_stronger_hint = element not in roots_and_ancestors and element.hint > (
                parent_boilerplate.hint if parent_boilerplate else _NO_HINT
            )
            element.furniture = element if has_stronger_hint else parent_boilerplate
            element.in_core = element in content_roots or (
                element.parent is not None and element.parent.in_core
            )
            region = (
                ("suspect" if element.furniture.hint == _SUSPECT else "furniture")
                if element.furniture
                else content_label
            )
            regions[element] = region if element.in_core else f"off {region}"
        token_elements = [token.element for token in self.tokens]
        return ContentView(
            [regions[node] for node in token_elements],
            [node.furniture for node in token_elements],
        )

    def _classify(self) -> None:
        """Compute boilerplate hints and propagate inherited properties from the root to its descendants."""
        root, *descendants = self._elements
        root.container = root
        for element in descendants:
            name, parent = element.name, element.parent
            element.hidden = parent.hidden or name in _WIDGET_TAGS
            element.hint = _boilerplate_hint(element)
            element.odds = min(parent.odds, _MAIN_CONTENT_ODDS[element.hint])
            element.in_link = parent.in_link or (
                name == "a" and "href" in element.attributes.lower()
            )
            element.in_article = parent.in_article or name in ("article", "main")
            element.container = (
                element
                if name in _CONTAINER_TAGS or element.hint >= _FURNISHING
                else parent.container
            )


def _parse_html(html: str) -> tuple[list[_Element], list[tuple[_Element, str | None]]]:
    """Return the elements in document order and the (element, text) events, repairing invalid nesting.

    The text is None for tag events.
    """
    root = _Element("html", "", None)
    elements = [root]
    events = []
    stack = [root]
    open_tag_counts = Counter()
    position = 0

    def add_text(raw: str) -> None:
        events.append((stack[-1], unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))))

    def close_tag(name: str) -> None:
        while True:
            element = stack.pop()
            open_tag_counts[element.name] -= 1
            events.append((element, None))
            if element.name == name:
                return

    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            add_text(html[position : match.start()])
        position = match.end()
        _, closing, name, attributes = match.groups()
        if name is None:
            continue
        name = name.lower()
        if closing and open_tag_counts[name]:
            close_tag(name)
        elif not closing or name in ("br", "p"):
            while name in _IMPLICITLY_CLOSED_BY.get(stack[-1].block, ()):
                close_tag(stack[-1].block)
            element = _Element(
                name, attributes, stack[-1], has_title=name in ("h1", "main")
            )
            element.block = name if name in _BLOCK_TAGS else stack[-1].block
            elements.append(element)
            events.append((element, None))
            if not (
                closing
                or name in _VOID_TAGS
                or (name not in _BLOCK_TAGS and attributes.endswith(('"/', " /")))
            ):
                stack.append(element)
                open_tag_counts[name] += 1
    add_text(html[position:])
    return elements, events


def _make_token(element: _Element, text: str | None) -> Token | None:
    """Convert a parser event to a token, or return None for empty text and content inside a widget."""
    if text is None:
        if element.parent.hidden:
            return None
        return Token(
            f"<{_tag_category(element.name)}>",
            "\n" if element.name in _BLOCK_TAGS else "",
            0,
            element,
        )
    if element.hidden or not text:
        return None
    words = text.split()
    normalized = " " * text[0].isspace() + " ".join(words) + " " * text[-1].isspace()
    # Some writing systems have no spaces between words, so estimate the word count of long runs from their length.
    word_count = max(len(words), len(normalized) // 12)
    return Token(
        "link" if element.in_link else _tag_category(element.block),
        normalized,
        word_count,
        element,
    )


def _tag_category(name: str) -> str:
    if name in _PARAGRAPH_TAGS:
        return "paragraph"
    if name in _HEADING_TAGS:
        return "title" if name == "h1" else "heading"
    if name in _BLOCK_TAGS:
        return "item" if name in _LIST_AND_TABLE_TAGS else "box"
    return "link" if name == "a" else "inline"


def _boilerplate_hint(element: _Element) -> int:
    """Return the element's boilerplate hint level.

    The class, id and role of headings and inline elements are ignored because those elements occur within body text.
    """
    name = element.name
    hint = (
        _FURNISHING
        if name in _BOILERPLATE_TAGS
        and not (name == "header" and element.parent.in_article)
        else _NO_HINT
    )
    if name in ("html", "body", "main"):
        return hint
    for key, value in _ATTRIBUTE_PATTERN.findall(element.attributes):
        key, value = key.lower(), value.strip("\"'")
        is_display_none = (
            key == "style" and "display:none" in value.replace(" ", "").lower()
        )
        if (
            is_display_none
            or key == "hidden"
            or (key, value) == ("aria-hidden", "true")
        ):
            hint = max(hint, _FURNISHING)
        elif (
            key in ("class", "id", "role")
            and name in _BLOCK_TAGS
            and name not in _HEADING_TAGS
        ):
            hint = max(
                [hint, *(_label_hint(name, key, label) for label in value.split())]
            )
    return hint


def _label_hint(tag: str, attribute: str, label: str) -> int:
    """Return the boilerplate hint level for a single class, id or role value.

    Labels that could also name a topic, as ids and section labels often do, are only rated ``_SUSPECT``.
    """
    parts = [part.lower() for part in _NAME_PART_PATTERN.findall(label)]
    keywords = _BOILERPLATE_WORDS.intersection(parts)
    if (
        not keywords
        or parts[0] in _MODIFIER_WORDS
        or (parts[0] in ("article", "entry", "post") and keywords == {"header"})
    ):
        return _NO_HINT
    is_section = tag in ("article", "section")
    is_comment = bool(keywords & _COMMENT_WORDS)
    if not _NEUTRAL_WORDS.issuperset(set(parts) - keywords) and (
        is_section or attribute == "id"
    ):
        return _SUSPECT
    if is_section and attribute == "id" and not is_comment:
        return _SUSPECT
    return _COMMENT if is_comment else _FURNISHING


def _is_article(element: _Element) -> bool:
    return element.name == "article"


def _is_main(element: _Element) -> bool:
    return element.name == "main" or 'role="main"' in element.attributes
