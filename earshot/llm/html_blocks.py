"""Parse HTML into a well-nested tree of block-level elements and text nodes."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

from earshot.llm.marks import AD_WORDS, is_called

TEXT_TAG = "#text"
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Prose elements contain body text; layout elements only structure the page.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure hgroup li ol p pre summary ul".split()
)
LAYOUT_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main menu nav section "
    "table td th tr".split()
)
BREAK_TAGS = frozenset({"body", "br", "head", "hr", "html", "tbody", "tfoot", "thead"})
# Inline elements whose text is not part of the surrounding sentence.
CONTROL_TAGS = frozenset(
    {"audio", "button", "canvas", "object", "select", "svg", "video"}
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Inline elements that are skipped if their attributes mark them as ads or as hidden.
WRAPPING_TAGS = frozenset({"a", "em", "ins", "small", "span", "strong"})

BlockKey = tuple[str, str, str | int]

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)"""
    r"|[!?][^>]*(?:>|\Z))",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])\d+\b|\d{4,}")
_NAME_HINT_PATTERN = re.compile(r"class|id\s*=|hidden|style", re.IGNORECASE)
# Truncate long numeric references: eight digits already exceed Unicode, and thousands break int().
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Block:
    """An element node with ``children``, or a ``text`` node.

    Attributes:
        name: the element's classes, id and role, which identify it across the pages of a site.
        n_chars, link_chars: the total text length and the link text length, including descendants.
        key: the alignment key; two blocks can align only if their keys are equal.
    """

    tag: str
    name: str = ""
    children: list[Block] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    n_chars: int = 0
    key: BlockKey = (TEXT_TAG, "", "")

    def leaves_first(self) -> list[Block]:
        """Return the subtree's blocks, children first. Iterative, to support any nesting depth."""
        blocks = [self]
        for block in blocks:
            blocks += block.children
        return blocks[::-1]


def parse_blocks(page: str) -> Block:
    """Parse any string as HTML, inferring missing end tags and ignoring unmatched ones.

    Scripts, styles and comments are dropped, inline tags are flattened into the surrounding text,
    character references are decoded, and consecutive whitespace is collapsed to a single space.
    """
    root = Block("html")
    open_blocks, open_counts, text_buffer = [root], Counter(), []
    # The stack depth at which the current link or skipped element started; 0 when outside one.
    link_depth = skip_depth = link_chars = 0
    # The tag of the inline element being skipped, and the nesting count for that tag.
    skipped_tag, n_skipped_open = None, 0

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            block = Block(TEXT_TAG, "", [], text, min(link_chars, len(text)), len(text))
            open_blocks[-1].children.append(block)
        text_buffer.clear()
        link_chars = 0

    tokens = iter([None, None, None, None, *_MARKUP_PATTERN.split(page)])
    for _, is_end_tag, tag, attributes, text in zip(*[tokens] * 5):
        tag = tag and tag.lower()
        if tag in PROSE_TAGS or tag in LAYOUT_TAGS:
            if text_buffer:
                flush_text()
            if not is_end_tag:
                _open_block(
                    open_blocks,
                    open_counts,
                    Block(tag, _build_element_name(attributes) if attributes else ""),
                )
            elif open_counts[tag]:
                _close_block(open_blocks, open_counts, tag)
            link_depth *= len(open_blocks) >= link_depth
            skip_depth *= len(open_blocks) >= skip_depth + (not is_end_tag)
        elif skip_depth and tag and tag == skipped_tag:
            n_skipped_open += -1 if is_end_tag else 1
            skip_depth *= n_skipped_open > 0
        elif tag in BREAK_TAGS:
            flush_text()
        elif (
            tag and not (is_end_tag or skip_depth) and _is_out_of_flow(tag, attributes)
        ):
            skipped_tag, n_skipped_open, skip_depth = tag, 1, len(open_blocks)
        elif tag == "a":
            link_depth = (
                len(open_blocks)
                if not is_end_tag and "href" in attributes.lower()
                else 0
            )
        if text and not skip_depth:
            text_buffer.append(html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)))
            link_chars += len(text_buffer[-1]) if link_depth else 0
    flush_text()
    for block in root.leaves_first():
        if block.tag != TEXT_TAG:
            _finalize_block(block)
    return root


def _open_block(open_blocks: list[Block], open_counts: Counter, block: Block) -> None:
    tags_to_close = IMPLIED_END_TAGS.get(block.tag, ())
    while (
        (tag := open_blocks[-1].tag) == "p"
        or tag in tags_to_close
        or tag in HEADING_TAGS
    ):
        open_counts[open_blocks.pop().tag] -= 1
    open_blocks[-1].children.append(block)
    open_blocks.append(block)
    open_counts[block.tag] += 1


def _close_block(open_blocks: list[Block], open_counts: Counter, tag: str) -> None:
    remaining = open_counts[tag] - 1
    while open_counts[tag] > remaining:
        open_counts[open_blocks.pop().tag] -= 1


def _is_out_of_flow(tag: str, attributes: str) -> bool:
    """Return whether an inline start tag opens text that is outside the surrounding sentence."""
    if tag in WRAPPING_TAGS and _NAME_HINT_PATTERN.search(attributes):
        return is_called(_build_element_name(attributes), AD_WORDS)
    return tag in CONTROL_TAGS and not attributes.endswith("/")


def _finalize_block(block: Block) -> None:
    """Set an element's text lengths and key. Unnamed containers are keyed by their first child."""
    for child in block.children:
        block.n_chars += child.n_chars
        block.link_chars += child.link_chars
    child_signature: str | int = ""
    if not block.name and block.tag in ("div", "td") and block.children:
        first_child = block.children[0]
        is_link = (
            first_child.tag == TEXT_TAG
            and 2 * first_child.link_chars > first_child.n_chars
        )
        child_signature = (
            hash(first_child.key)
            if first_child.tag in LAYOUT_TAGS
            else "a" if is_link else first_child.tag
        )
    block.key = block.tag, block.name, child_signature


def _build_element_name(attributes: str) -> str:
    """Join an element's classes, id and role without serial numbers, adding "hidden" if hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    words = set(_SERIAL_NUMBER_PATTERN.sub("", names).split())
    if "hidden" in values or _HIDDEN_STYLE_PATTERN.search(values.get("style", "")):
        words.add("hidden")
    return " ".join(sorted(words))
