"""Article extraction: locate the main content in a site's wrapper and extract it from a page.

Structure repeated across pages, together with element names, determines where the article is and
which containers inside it are boilerplate. All other blocks in that region are kept, regardless of
how many pages share their text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

from earshot.llm.html_blocks import HEADING_TAGS, PROSE_TAGS, TEXT_TAG, Block, BlockKey
from earshot.llm.marks import BOILERPLATE_TAGS, BOILERPLATE_WORDS, is_called, mentions
from earshot.llm.wrappers import MIN_PAGES_FOR_CONSTANT, WrapperNode

LANDMARK_TAGS = frozenset({"article", "main"})
# A container that holds or is nested in one of these tags is never treated as a menu or notice.
CONTENT_TAGS = HEADING_TAGS | {"blockquote", "figure", "pre"}
# These tags are treated as menus when their link density exceeds MENU_LINK_DENSITY.
MENU_TAGS = frozenset({TEXT_TAG, "div", "ol", "section", "ul"})
MENU_LINK_DENSITY = 0.6
# Score multiplier for a container inside a landmark, applied again if it follows the headline.
POSITION_BONUS = 4


@dataclass(slots=True, eq=False)
class NodeRole:
    """Classification of a wrapper node, based on all pages of the site.

    Attributes:
        is_marked: the node's own tag or name marks it as boilerplate.
        is_fenced: the node or one of its ancestors is marked as boilerplate.
        n_chars: number of characters in the subtree, excluding menus.
        content: how many of those vary between pages or are inside an ``article`` element.
        prose: how many ``content`` characters are the node's own running text, excluding
            boilerplate and nested containers.
        is_running_text: the node is part of its parent's text flow, like a paragraph or list.
    """

    term: WrapperNode
    children: dict[BlockKey, NodeRole] = field(default_factory=dict)
    in_article: bool = False
    in_content: bool = False
    is_marked: bool = False
    is_fenced: bool = False
    n_chars: int = 0
    content: int = 0
    has_content_tag: bool = False
    has_landmark: bool = False
    is_furniture: bool = False
    is_running_text: bool = True
    prose: int = 0

    @property
    def is_list_item(self) -> bool:
        """Whether the node repeats and is not known to have the same count on every page."""
        node = self.term
        return node.most > 1 and (
            node.fewest < node.most or node.n_pages < MIN_PAGES_FOR_CONSTANT
        )

    @property
    def is_thread(self) -> bool:
        """Whether the node is a list of multi-part records, such as comments or teasers."""
        records = (
            role
            for role in self.children.values()
            if role.term.tag in ("article", "div")
        )
        has_records = any(
            record.term.most > 1 and not record.is_running_text for record in records
        )
        is_mostly_prose = 2 * self.prose >= self.content
        return (
            self.term.tag in ("div", "section") and has_records and not is_mostly_prose
        )


@dataclass(slots=True, eq=False)
class BlockContext:
    """A page block with its role and its traversal state during the search for the body."""

    block: Block
    role: NodeRole
    parent: BlockContext | None = None
    weight: int = 1
    n_seen: int = 0
    opens_article: bool = False

    def path(self) -> list[BlockContext]:
        """Return the path from the root to this block, inclusive."""
        contexts = [self]
        while contexts[-1].parent:
            contexts.append(contexts[-1].parent)
        return contexts[::-1]


def assign_roles(wrapper: WrapperNode) -> NodeRole:
    """Classify every node of a wrapper and return the root of the resulting role tree."""
    roles = [NodeRole(wrapper)]
    for role in roles:
        role.children = {
            key: _derive_role(role, node) for key, node in role.term.children()
        }
        roles += role.children.values()
    # Comments often use <article> too, so boilerplate is searched for that tag only as a fallback.
    has_landmark = any(
        r.term.tag in (*LANDMARK_TAGS, "h1") and not r.is_fenced for r in roles
    )
    for role in reversed(roles):
        _aggregate_role_stats(
            role, ("h1", "main") if has_landmark else ("article", "h1", "main")
        )
    for role in reversed(roles):
        if role.term.tag != TEXT_TAG:
            _classify_role(role, roles[0].content / wrapper.n_pages)
    return roles[0]


def extract_article_blocks(page: Block, roles: NodeRole) -> list[str]:
    """Return the headline and article text blocks in document order. ``roles`` must match ``page``.

    The body is the container with the most running text across the site. The article extends from
    there to the enclosing ``article`` element or, if there is none, far enough to include the
    headline. Boilerplate, menus, notices and threads are excluded.
    """
    body_path, headline_path = _find_body(page, roles)
    top_depth = len(body_path) - 1 - body_path[-1].role.is_list_item
    n_shared = sum(a is b for a, b in zip(body_path, headline_path))
    article_depths = [
        depth for depth, ctx in enumerate(body_path) if ctx.block.tag == "article"
    ]
    if article_depths:
        top_depth = article_depths[-1]
    elif n_shared > 1:
        top_depth = min(top_depth, n_shared - 1)
    title = (
        list(_iter_block_texts(headline_path[-1].block, headline_path[-1].role))
        if headline_path
        else []
    )
    headline_blocks = {ctx.block for ctx in headline_path}

    def iter_texts(
        blocks: list[Block], parent: BlockContext, body_role: NodeRole | None
    ) -> Iterator[str]:
        for block in blocks:
            role = parent.role.children[block.key]
            if _is_body_continuation(role, body_role, bool(article_depths)):
                yield from _iter_block_texts(block, role)
            elif block in headline_blocks:
                yield from title

    before = [title if n_shared <= top_depth else []]
    after = []
    for parent, child in zip(body_path[top_depth:], body_path[top_depth + 1 :]):
        index = parent.block.children.index(child.block)
        before.append(iter_texts(parent.block.children[:index], parent, child.role))
        after.append(iter_texts(parent.block.children[index + 1 :], parent, child.role))
    is_flat_page = len(body_path) == 1 and any(
        role.term.tag == "p" for role in roles.children.values()
    )
    body_texts = (
        iter_texts(page.children, body_path[0], None)
        if is_flat_page
        else _iter_body_texts(body_path[-1])
    )
    return [text for texts in (*before, body_texts, *reversed(after)) for text in texts]


def _is_body_continuation(
    role: NodeRole, body_role: NodeRole | None, in_landmark: bool
) -> bool:
    """Return whether a sibling of the body, or of one of its ancestors, is part of the article."""
    if role.is_furniture:
        return False
    if role.term.tag in PROSE_TAGS or role.term.tag in (TEXT_TAG, "section", "table"):
        return True
    if role is body_role:
        return in_landmark or role.is_list_item
    containers = [
        role,
        *(child for child in role.children.values() if child.term.tag == "div"),
    ]
    return (
        in_landmark
        and not role.is_thread
        and not any(c.is_list_item for c in containers)
    )


def _find_body(
    page: Block, roles: NodeRole
) -> tuple[list[BlockContext], list[BlockContext]]:
    """Return the paths to the top-scoring container and the last headline before its end, if any."""
    ctx = BlockContext(page, roles)
    headline = None
    expects_body = False
    best_score = -1.0
    best_body = ctx
    best_headline = None
    while ctx:
        if ctx.n_seen < len(ctx.block.children):
            block = ctx.block.children[ctx.n_seen]
            role = ctx.role.children[block.key]
            ctx.n_seen += 1
            if role.is_running_text and not role.has_landmark:
                ctx.opens_article |= expects_body and role.prose > 0
            elif block.tag == "h1":
                headline = BlockContext(block, role, ctx)
                expects_body = True
            elif role.has_landmark or not role.is_furniture:
                weight = POSITION_BONUS if block.tag in LANDMARK_TAGS else ctx.weight
                in_boilerplate = role.is_furniture or not ctx.weight
                ctx = BlockContext(block, role, ctx, 0 if in_boilerplate else weight)
            continue
        if ctx.opens_article and ctx.weight and not ctx.role.is_running_text:
            expects_body = False
        bonus = POSITION_BONUS if ctx.opens_article else 1
        score = ctx.weight * bonus * ctx.role.prose / ctx.role.term.n_blocks
        if ctx.weight and score > best_score:
            best_score = score
            best_body = ctx
            best_headline = headline
        ctx = ctx.parent
    return best_body.path(), best_headline.path() if best_headline else []


def _iter_body_texts(body: BlockContext) -> Iterator[str]:
    """Yield the texts of the body, skipping threads that follow its last running text."""
    children = [(block, body.role.children[block.key]) for block in body.block.children]
    prose_indices = (
        i for i, (_, role) in enumerate(children) if role.is_running_text and role.prose
    )
    last_prose_index = max(prose_indices, default=len(children))
    for i, (block, role) in enumerate(children):
        if i <= last_prose_index or not role.is_thread:
            yield from _iter_block_texts(block, role)


def _iter_block_texts(block: Block, role: NodeRole) -> Iterator[str]:
    """Yield the texts in a block, skipping boilerplate, menus and site-wide notices."""
    stack = [(block, role, False)]
    while stack:
        block, role, in_prose = stack.pop()
        is_menu = (
            block.tag in MENU_TAGS
            and block.link_chars > MENU_LINK_DENSITY * block.n_chars
        )
        is_notice = block.tag == "div" and role.n_chars > 0 == role.content
        is_exempt = (
            role.in_content
            or role.has_content_tag
            or in_prose
            and block.tag == TEXT_TAG
        )
        if role.is_furniture or (is_menu or is_notice) and not is_exempt:
            continue
        if block.text:
            yield block.text
        is_prose = block.tag in PROSE_TAGS or block.tag in ("td", "th")
        stack += (
            (child, role.children[child.key], is_prose)
            for child in block.children[::-1]
        )


def _derive_role(parent: NodeRole, node: WrapperNode) -> NodeRole:
    """Initialize a node's role from its tag, its name and its ancestors."""
    # A header inside an article holds its title and lead, so it is not boilerplate. Names on prose
    # elements are often topic anchors, so they are matched more strictly.
    allowed = {"header"} if parent.in_article else set()
    matches_name = (
        is_called if node.tag in PROSE_TAGS or node.tag == "section" else mentions
    )
    is_marked = node.tag in BOILERPLATE_TAGS and node.tag not in allowed
    if node.name and node.tag not in (*HEADING_TAGS, "th"):
        is_marked |= matches_name(node.name, BOILERPLATE_WORDS - allowed)
    return NodeRole(
        node,
        in_article=parent.in_article or node.tag == "article",
        in_content=parent.in_content or node.tag in CONTENT_TAGS,
        is_marked=is_marked,
        is_fenced=parent.is_fenced or is_marked,
    )


def _aggregate_role_stats(role: NodeRole, landmark_tags: tuple[str, ...]) -> None:
    """Aggregate subtree statistics into ``role``. Its children must already be aggregated."""
    node, children = role.term, role.children.values()
    if node.tag == TEXT_TAG:
        is_menu = (
            node.link_chars > MENU_LINK_DENSITY * node.n_chars and not role.in_content
        )
        role.n_chars = 0 if is_menu else node.n_chars
        role.prose = role.content = (
            role.n_chars if role.in_article or not node.is_constant else 0
        )
        return
    role.n_chars = sum(child.n_chars for child in children)
    role.content = sum(child.content for child in children)
    role.has_content_tag = node.tag in CONTENT_TAGS or any(
        c.has_content_tag for c in children
    )
    is_landmark = node.tag in landmark_tags and role.content > 0
    role.has_landmark = is_landmark or any(child.has_landmark for child in children)


def _classify_role(role: NodeRole, content_per_page: float) -> None:
    """Classify a node as boilerplate, running text or a container. Classify its children first."""
    node = role.term
    # Sites also put boilerplate names on page-level containers, as in "page with-sidebar".
    has_most_content = 2 * role.content / node.n_pages > content_per_page
    role.is_furniture = role.is_marked and not (role.has_landmark and has_most_content)
    children = [child for child in role.children.values() if not child.is_furniture]
    role.prose = sum(child.prose for child in children if child.is_running_text)
    wraps_one_child = (
        len(children) == 1
        and children[0].is_running_text
        and children[0].term.most == 1
    )
    role.is_running_text = not role.is_furniture and (
        node.tag in PROSE_TAGS or (wraps_one_child and node.tag not in LANDMARK_TAGS)
    )
