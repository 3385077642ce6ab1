"""Parse an HTML page into visible text blocks, each linked to its position in the DOM tree."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile

# HTML tags grouped by how they are rendered.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template "
    "textarea title video".split()
)
# Markup hints for content and boilerplate: tags, ARIA roles, and tokens in class names and ids.
CONTENT_MARKERS = frozenset("article articlebody content entry main post story".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_MARKERS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert alertdialog banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion disqus foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply respond search share sharing side sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Headings that signal the end of an article, and ad labels. Both are matched against lowercased text.
END_OF_CONTENT_HEADINGS = re.compile(
    r"[\d ]*(?:reader )?(?:comments?|replies|responses)[ \d():]*|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|you (?:may|might) also like|share this:?"
)
ADVERT_LABELS = frozenset(
    ["advertisement", "advertisements", "sponsored", "sponsored content"]
)

_TEXT_STRUCTURE_TAGS = frozenset("blockquote dd dl dt figure li ol p pre ul".split())
# A start tag implicitly closes any open elements that cannot contain it.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's role.
_DESCRIPTIVE_NAMES = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Score multiplier for text flagged as content, applied again if its container holds the title.
_DOMINANCE_RATIO = 3
_OVERLONG_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM node. ``box`` is the nearest block-level element; ``prose`` counts non-link characters in the subtree.

    ``content`` and ``boilerplate`` are derived from markup hints, and ``furniture`` flags non-header
    boilerplate. ``central`` flags elements in the page's main text container, regardless of those hints.
    """

    tag: str
    parent: "Element | None" = None
    box: "Element | None" = None
    depth: int = 0
    hidden: bool = False
    linked: bool = False
    content: bool = False
    boilerplate: bool = False
    furniture: bool = False
    holds_main: bool = False
    holds_title: bool = False
    prose: int = 0
    blocks: int = 0
    central: bool = False
    classes: str = ""


@dataclass(slots=True)
class Block:
    """A block of text with whitespace collapsed.

    The block takes its flags from ``element``. ``group`` is the nearest container with more than one block.
    """

    text: str
    link_chars: int
    element: Element
    group: Element

    @property
    def prose(self) -> int:
        return len(self.text) - self.link_chars

    @property
    def is_heading(self) -> bool:
        return self.element.box.tag in HEADINGS


def parse_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order. Unclosed and unmatched tags are tolerated; ``<br>`` ends a block."""
    parser = _BlockParser()
    parser.feed(
        _OVERLONG_REFERENCE.sub(r"&#\1", html)
        .replace("<![", "<!-[")
        .removeprefix("\ufeff")
    )
    parser.close()
    parser.end_block()
    _mark_boilerplate_by_text(parser.elements, parser.blocks)
    _propagate_marks(parser.elements)
    _group_blocks(parser.elements, parser.blocks)
    _mark_main_container(parser.elements, parser.blocks)
    return parser.blocks


def tree_distance(first: Element, second: Element, max_distance: int) -> int:
    """Return the number of tree edges between two elements, capped at ``max_distance``."""
    distance = 0
    while first is not second and distance < max_distance:
        first, second = (
            (first.parent, second)
            if first.depth >= second.depth
            else (first, second.parent)
        )
        distance += 1
    return distance


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._current = Element("")
        self._current.box = self._current
        self.elements, self.blocks = [self._current], []
        self._open: Counter[str] = Counter()
        self._pieces: list[tuple[str, Element]] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if (tag in BLOCK_TAGS or tag == "br") and not self._current.hidden:
            self.end_block()
        while tag in BLOCK_TAGS and self._current.box.tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            if self._current.hidden and not self._current.box.hidden:
                break
            self.handle_endtag(self._current.box.tag)
        if tag not in VOID_TAGS:
            self._current = _build_element(
                tag, {name: value or "" for name, value in attrs}, self._current
            )
            self._open[tag] += 1
            self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        while self._open[tag]:
            closed, self._current = self._current, self._current.parent
            self._open[closed.tag] -= 1
            if closed.box is closed and not closed.hidden:
                self.end_block()
            if closed.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._current.hidden:
            self._pieces.append((data, self._current))

    def end_block(self) -> None:
        fragments, self._pieces = self._pieces, []
        if not fragments or not (
            text := " ".join("".join(data for data, _ in fragments).split())
        ):
            return
        text_elements = [element for data, element in fragments if data.strip()]
        link_chars = min(
            len(text),
            sum(
                len(" ".join(data.split()))
                for data, element in fragments
                if element.linked
            ),
        )
        box = text_elements[0].box
        self.blocks.append(
            block := Block(
                text,
                link_chars,
                text_elements[0] if len(set(text_elements)) == 1 else box,
                box,
            )
        )
        box.prose += block.prose
        box.blocks += 1


def _build_element(tag: str, attributes: dict[str, str], parent: Element) -> Element:
    element = Element(
        tag,
        parent,
        parent.box,
        parent.depth + 1,
        parent.hidden or tag in SKIPPED_TAGS,
        parent.linked,
    )
    element.content, element.boilerplate = (
        tag in ("article", "main"),
        tag in BOILERPLATE_TAGS,
    )
    element.furniture = element.boilerplate and tag != "header"
    element.holds_main, element.holds_title = tag == "main", tag in ("h1", "main")
    if tag in BLOCK_TAGS:
        element.box = element
    if attributes and tag not in ("html", "body"):
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        tokens = {
            token.lower()
            for token in _NAME_WORDS.findall(_DESCRIPTIVE_NAMES.sub("", attribute_text))
        }
        element.content |= not tokens.isdisjoint(CONTENT_MARKERS)
        if tag not in HEADINGS and (matched_markers := tokens & BOILERPLATE_MARKERS):
            element.boilerplate, element.furniture = (
                True,
                element.furniture or matched_markers != {"header"},
            )
        element.classes = attributes.get("class", "")
        element.linked |= tag == "a" and "href" in attributes
        element.hidden |= (
            "hidden" in attributes or attributes.get("aria-hidden") == "true"
        )
        element.hidden |= bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    return element


def _mark_boilerplate_by_text(elements: list[Element], blocks: list[Block]) -> None:
    """Flag ad labels as boilerplate, along with headings such as "Comments" and their following siblings.

    If a regular heading of equal or higher rank follows, the section is treated as part of the article.
    """
    end_headings: dict[Element, Element] = {}
    for block in blocks:
        box = block.element.box
        lower_text = block.text.lower()
        if lower_text in ADVERT_LABELS and box.blocks == 1 and box.tag != "h1":
            box.boilerplate = box.furniture = True
        elif (
            block.is_heading
            and box.tag != "h1"
            and END_OF_CONTENT_HEADINGS.fullmatch(lower_text)
        ):
            end_headings.setdefault(box.parent, box)
        elif (
            block.is_heading
            and box.parent in end_headings
            and box.tag <= end_headings[box.parent].tag
        ):
            del end_headings[box.parent]
    ended_containers = set()
    for element in elements if end_headings else ():
        if (
            element.parent in ended_containers
            or end_headings.get(element.parent) is element
        ):
            ended_containers.add(element.parent)
            element.boilerplate = element.furniture = True


def _propagate_marks(elements: list[Element]) -> None:
    """Aggregate counts bottom-up, then propagate flags top-down. Parents must precede their children.

    The boilerplate flag is cleared on an article containing the title, a wrapper around ``<main>``, or a
    wrapper around the title and most of the text, such as a page-wide form. If the page has no title,
    the first element flagged as content is used as a fallback.
    """
    root, *descendants = elements
    if not any(element.holds_title for element in descendants):
        next(
            (
                element
                for element in descendants
                if element.content and not element.boilerplate
            ),
            root,
        ).holds_title = True
    for element in reversed(descendants):
        element.parent.prose += element.prose
        element.parent.blocks += element.blocks
        element.parent.holds_main |= element.holds_main
        element.parent.holds_title |= element.holds_title
    for element in descendants:
        parent = element.parent
        can_be_wrapper = element.tag == "form" or element.tag not in BOILERPLATE_TAGS
        has_main_content = (
            element.holds_main
            or element.tag == "article"
            or 2 * element.prose > root.prose
        )
        if can_be_wrapper and element.holds_title and has_main_content:
            element.boilerplate = element.furniture = False
        element.boilerplate |= parent.boilerplate
        element.furniture |= parent.furniture
        element.content |= parent.content


def _group_blocks(elements: list[Element], blocks: list[Block]) -> None:
    groups = {}
    for element in elements:
        is_group = (
            element.box is element
            and element.blocks > 1
            and element.tag not in _TEXT_STRUCTURE_TAGS
        )
        groups[element] = (
            element if is_group or not element.parent else groups[element.parent]
        )
    for block in blocks:
        block.group = groups[block.group]


def _mark_main_container(elements: list[Element], blocks: list[Block]) -> None:
    """Flag the article containing the title as ``central``, falling back to the group with the top text score.

    If the main container is inside an article, clear the content flag outside that article, except on its title.
    """
    group_scores = Counter()
    for block in blocks:
        if not block.element.boilerplate:
            group_scores[block.group] += block.prose * _DOMINANCE_RATIO ** (
                block.element.content + block.group.holds_title
            )
    if not group_scores:
        return
    titled_articles = (
        node
        for node in elements
        if node.tag == "article" and node.holds_title and not node.boilerplate
    )
    container = max(
        titled_articles,
        key=lambda article: article.prose,
        default=max(group_scores, key=group_scores.get),
    )
    n_similar = sum(
        group.parent is container.parent and group.classes == container.classes != ""
        for group in group_scores
    )
    if not container.holds_title and (container.tag == "section" or n_similar > 1):
        container = container.parent
    article = container
    while article and article.tag != "article":
        article = article.parent
    container.central = True
    for element in elements[1:]:
        element.central |= (
            element.parent.central
            or element.tag == "h1"
            and tree_distance(element, container, 4) < 4
        )
    title = _find_title(blocks)
    for element in elements[1:] if article else ():
        element.content = element is article or element.parent.content
    if title:
        title.element.boilerplate, title.element.central, title.link_chars = (
            False,
            True,
            0,
        )
        title.element.content |= container.content


def _find_title(blocks: list[Block]) -> Block | None:
    """Return the last heading before the body text, falling back to the top-ranked one in the article's header."""

    def is_body_text(block: Block) -> bool:
        return block.element.central and not (
            block.is_heading or block.element.boilerplate
        )

    def belongs_to_article(element: Element) -> bool:
        while element.boilerplate:
            element = element.parent
        return (
            element.content
            or element.central
            and element.tag not in ("", "html", "body")
        )

    leading_blocks = takewhile(lambda block: not is_body_text(block), blocks)
    headings = [
        block
        for block in leading_blocks
        if block.is_heading and not block.element.furniture
    ]
    candidates = [block for block in headings if belongs_to_article(block.element)]
    preferred = [block for block in candidates if not block.element.boilerplate]
    return (
        preferred[-1]
        if preferred
        else min(candidates, key=lambda block: block.element.box.tag, default=None)
    )
