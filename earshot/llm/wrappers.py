"""Infer a site's template as a union-free regular expression (Crescenzi et al., 2001).

The wrapper is initialized from the first page. Each subsequent page is aligned with it, and every
mismatch generalizes it: differing texts become a *slot*, an element missing from one side becomes
*optional*, and recurring or reordered elements become a *repeated* group. Sibling keys are unique
within a wrapper, so alignment and matching never need to backtrack.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from earshot.llm.html_blocks import TEXT_TAG, Block, BlockKey

# Minimum number of pages with identical texts at a node for them to count as template content.
MIN_PAGES_FOR_CONSTANT = 3


@dataclass(slots=True, eq=False)
class WrapperNode:
    """An element or text node of the wrapper, with statistics from the aligned pages.

    Attributes:
        body: the child nodes as a sequence of groups. Multiple nodes in one group repeat
            together, and each is optional.
        fewest, most: the minimum and maximum number of occurrences per occurrence of the parent.
        fixed: the texts at this node that are common to all pages containing it.
    """

    tag: str
    name: str
    body: list[dict[BlockKey, WrapperNode]] = field(default_factory=list)
    fewest: int = 1
    most: int = 1
    n_pages: int = 1
    n_blocks: int = 1
    n_chars: int = 0
    link_chars: int = 0
    fixed: set[str] = field(default_factory=set)

    def children(self) -> Iterator[tuple[BlockKey, WrapperNode]]:
        """Yield a ``(key, node)`` pair for each child, in order."""
        for group in self.body:
            yield from group.items()

    @property
    def is_constant(self) -> bool:
        """Whether all text at this node is template content rather than page-specific."""
        fixed_chars = self.n_pages * sum(map(len, self.fixed))
        return fixed_chars == self.n_chars and self.n_pages >= MIN_PAGES_FOR_CONSTANT

    def absorb(self, other: WrapperNode, same_page: bool) -> None:
        """Merge ``other`` into this node in place, generalizing it to match both patterns.

        ``other`` is mutated and must not be reused.
        """
        stack = [(self, other)]
        while stack:
            target, source = stack.pop()
            target.fewest, target.most = min(target.fewest, source.fewest), max(
                target.most, source.most
            )
            target.n_blocks += source.n_blocks
            target.n_pages += 0 if same_page else source.n_pages
            target.n_chars += source.n_chars
            target.link_chars += source.link_chars
            if target.tag != TEXT_TAG:
                target.body = [
                    _merge_groups(*pair, stack)
                    for pair in _align_groups(target.body, source.body)
                ]
            elif same_page:
                target.fixed |= source.fixed
            else:
                target.fixed &= source.fixed

    def expression(self) -> str:
        """The wrapper in writing, such as ``<ul>(<li>#text</li>)+</ul>(<p>"Imprint"</p>)?``."""
        rendered, stack = [], [self]
        while stack:
            if isinstance(part := stack.pop(), WrapperNode):
                stack += reversed(part._parts())
            else:
                rendered.append(part)
        return "".join(rendered)

    def _parts(self) -> list[str | WrapperNode]:
        if self.tag == TEXT_TAG:
            is_literal = self.is_constant and self.n_blocks == self.n_pages
            return [f'"{min(self.fixed)}"' if is_literal else TEXT_TAG]
        parts = [f"<{f'{self.tag} {self.name}'.strip()}>"]
        for group in self.body:
            first, *others = group.values()
            if others:
                optional_parts = (
                    part for node in group.values() for part in ("(", node, ")?")
                )
                parts += ["(", *optional_parts, ")+"]
            else:
                quantifier = [["?", "*"], ["", "+"]][first.fewest > 0][first.most > 1]
                parts += ["(", first, f"){quantifier}"] if quantifier else [first]
        return [*parts, f"</{self.tag}>"]


def infer_wrapper(pages: Iterable[Block]) -> WrapperNode:
    """Infer a wrapper that matches all parsed pages. Requires at least one page."""
    first, *others = pages
    wrapper = block_to_wrapper(first)
    for page in others:
        wrapper.absorb(block_to_wrapper(page), same_page=False)
    return wrapper


def block_to_wrapper(root: Block) -> WrapperNode:
    """Build the wrapper for a single block tree.

    Siblings from the first to the last occurrence of a repeated key form one group.
    """
    nodes: dict[Block, WrapperNode] = {}
    for block in root.leaves_first():
        nodes[block] = node = WrapperNode(block.tag, block.name)
        if block.tag == TEXT_TAG:
            node.n_chars, node.link_chars, node.fixed = (
                block.n_chars,
                block.link_chars,
                {block.text},
            )
            continue
        last_index_by_key = {
            child.key: index for index, child in enumerate(block.children)
        }
        group_end = -1
        for index, child in enumerate(block.children):
            if index > group_end:
                node.body.append({})
            group_end = max(group_end, last_index_by_key[child.key])
            if existing := node.body[-1].get(child.key):
                existing.absorb(nodes.pop(child), same_page=True)
                existing.fewest = existing.most = existing.n_blocks
            else:
                node.body[-1][child.key] = nodes.pop(child)
    return nodes[root]


def _align_groups(
    left_groups: list[dict], right_groups: list[dict]
) -> Iterable[tuple[dict, dict]]:
    """Pair up corresponding groups. An unmatched group is paired with an empty one."""
    if (
        len(left_groups) == len(right_groups) == 1
        and left_groups[0].keys() == right_groups[0].keys()
    ):
        return [(left_groups[0], right_groups[0])]
    shared_keys = set().union(*left_groups) & set().union(*right_groups)
    left_groups = deque(left_groups)
    right_groups = deque(right_groups)
    pairs = []
    while left_groups or right_groups:
        if left_groups and shared_keys.isdisjoint(left_groups[0]):
            pairs.append((left_groups.popleft(), {}))
        elif right_groups and shared_keys.isdisjoint(right_groups[0]):
            pairs.append(({}, right_groups.popleft()))
        else:
            # If the order differs, extend both groups until they contain the same shared keys.
            left = left_groups.popleft()
            right = right_groups.popleft()
            while unmatched := shared_keys & (left.keys() ^ right.keys()):
                if unmatched & left.keys():
                    right |= right_groups.popleft()
                else:
                    left |= left_groups.popleft()
            pairs.append((left, right))
    return pairs


def _merge_groups(
    target: dict[BlockKey, WrapperNode],
    source: dict[BlockKey, WrapperNode],
    matched: list,
) -> dict[BlockKey, WrapperNode]:
    """Merge ``source`` into ``target``, appending shared nodes to ``matched`` to merge later."""
    for key, node in target.items():
        if key in source:
            matched.append((node, source.pop(key)))
        else:
            node.fewest = 0
    for key, node in source.items():
        node.fewest = 0
        target[key] = node
    return target
