"""Parse HTML, including malformed markup, into a tree of block elements and text runs."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

TEXT = "#text"
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# HTML element categories: block-level, void (no content), raw text (content is not markup)
# and non-text (renders no prose).
_BLOCK_TAGS = HEADINGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section "
    "summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = set(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = set("audio button canvas object select svg template video".split())

# Matches a comment, tag or declaration. Unterminated markup extends to the end of the page,
# which avoids backtracking and keeps parsing time linear.
_MARKUP = re.compile(
    r"""<!-- (?: -?> | .*? (?: --!?> | \Z ) )
    | < (?P<end> /? ) (?P<tag> [a-zA-Z][^\s/>]*+ )
      (?P<attributes> (?: [^>=]++ | =\s*+ (?: "[^"]*+"? | '[^']*+'? )? )*+ ) >?
    | <[!?/] [^>]*+ >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")

# Python rejects very long integer strings, so numeric character references are truncated to
# eight digits, which is already outside the Unicode range.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*;?")

# Elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["p", *HEADINGS], HEADINGS),
}

# Tags, and keywords in a class, id or role attribute, that indicate boilerplate.
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE_WORDS = {"article", "entry", "post", "story"}
# Modifiers such as has-sidebar, tag-social or comments-open describe layout, topic or state.
_MODIFIER_CLASS = re.compile(
    r"(?:category|has|no|tag|with|without)[-_].*|.*[-_](?:closed|disabled|enabled|open)"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, repr=False)
class Node:
    """A block element, or a text run with its inline elements. Counts cover the whole subtree.

    ``children`` holds only the children that contain text, in reverse document order.
    """

    tag: str
    parent: "Node | None"
    classes: str = ""
    surrounding: bool = False
    children: list["Node"] = field(default_factory=list)
    pieces: list[str] = field(default_factory=list)
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 1
    links: int = 0
    has_headline: bool = False


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the context inherited by the text inside it."""

    tag: str
    block: Node
    in_link: bool = False
    in_article: bool = False
    unseen: bool = False


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", None)]
        self._stack = [_OpenElement("body", self.nodes[0])]
        self._open = Counter()
        self._run = None

    def read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            if markup["end"]:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not _is_self_closing(markup["attributes"]):
                end_tag_pattern = re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
                position = end_tag_pattern.search(html, position).start()
            elif tag and not (
                tag in _NON_TEXT_TAGS and _is_self_closing(markup["attributes"])
            ):
                self._start(tag, markup["attributes"])
        self._add_text(html[position:])

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._end_implied(tag)
        elif tag == "br":
            self._add_text(" ")
        if tag in _VOID_TAGS:
            return
        pairs = reversed(_ATTRIBUTE.findall(attribute_text))
        attributes = {name.lower(): value.strip("\"'") for name, value in pairs}
        parent = self._stack[-1]
        keywords = {tag, *_role_words(attributes)}
        in_article = (
            parent.in_article
            or tag == "main"
            or not keywords.isdisjoint(_ARTICLE_WORDS)
        )
        is_boilerplate = _is_boilerplate(tag, keywords, in_article)
        skip_text = parent.unseen or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        block = parent.block
        if tag in _BLOCK_TAGS:
            block = Node(tag, block, attributes.get("class") or "", is_boilerplate)
            self.nodes.append(block)
        elif is_boilerplate or skip_text:
            skip_text = True
        else:
            run = self._current_run()
            run.tags += 1
            if tag != "a" or "href" not in attributes:
                return
            run.links += 1
        self._stack.append(
            _OpenElement(
                tag, block, parent.in_link or tag == "a", in_article, skip_text
            )
        )
        self._open[tag] += 1

    def _end(self, tag: str) -> None:
        while self._open[tag]:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._run = None
            if closed_tag == tag:
                break

    def _add_text(self, text: str) -> None:
        element = self._stack[-1]
        if text and not element.unseen and (self._run or not text.isspace()):
            if "&" in text:
                text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1;", text))
            run = self._current_run()
            run.pieces.append(text)
            if element.in_link:
                run.link_chars += len(text.strip())

    def _end_implied(self, tag: str) -> None:
        self._run = None
        while (
            open_tag := self._stack[-1].block.tag
        ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(open_tag)

    def _current_run(self) -> Node:
        if not self._run:
            self._run = Node(TEXT, self._stack[-1].block, tags=0)
            self.nodes.append(self._run)
        return self._run


def _is_self_closing(attribute_text: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    values = [value for _, value in _ATTRIBUTE.findall(attribute_text)] or [""]
    return attribute_text.endswith("/") and not values[-1].endswith("/")


def _role_words(attributes: dict) -> list[str]:
    """Extract lowercase keywords from an element's class, id and role, ignoring modifiers."""
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    roles = " ".join(name for name in names if not _MODIFIER_CLASS.fullmatch(name))
    return [word.lower() for word in _NAME_WORD.findall(roles)]


def _is_hidden(attributes: dict) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )


def _is_boilerplate(tag: str, keywords: set[str], in_article: bool) -> bool:
    """Return whether an element's tag or keywords mark it as boilerplate.

    A header inside an article is not treated as a page header, because it holds the headline.
    Headings are never boilerplate, because their ids repeat their text.
    """
    is_page_header = "header" in keywords and not in_article
    has_marker = tag in _BOILERPLATE_TAGS or not keywords.isdisjoint(_BOILERPLATE_WORDS)
    return tag not in HEADINGS and (is_page_header or has_marker)


def parse(html: str) -> list[Node]:
    """Parse a page into nodes in document order, body first, with subtree counts populated."""
    builder = _TreeBuilder()
    builder.read(html)
    for node in reversed(builder.nodes[1:]):
        if node.tag == TEXT:
            node.text = " ".join("".join(node.pieces).split())
            node.chars = len(node.text)
            node.link_chars = min(node.link_chars, node.chars)
        parent = node.parent
        if node.chars:
            parent.children.append(node)
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.tags += node.tags
        parent.links += node.links
        parent.has_headline |= node.has_headline or node.tag in ("h1", "main")
    return builder.nodes
