"""HTML tags and attribute keywords that commonly identify page boilerplate."""

from __future__ import annotations

import re

BOILERPLATE_TAGS = frozenset(
    {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
)
# Keywords in classes, ids and roles. AD_WORDS mark content that is unwanted even mid-sentence,
# BOILERPLATE_WORDS add other non-article sections, and LAYOUT_WORDS only give shape or position.
AD_WORDS = frozenset(
    "ad ads advert advertisement adverts anuncio anzeige hidden promo publicidad publicite sponsor "
    "sponsored werbung".split()
)
BOILERPLATE_WORDS = AD_WORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comentario comentarios comment commentaire commentaires "
    "comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion footer header kommentar kommentare masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup related replies reply share sharing sidebar social "
    "subscribe toolbar widget".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container inline item items label links list main "
    "posts section site slot text top wrapper".split()
)

_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")


def mentions(name: str, words: frozenset[str]) -> bool:
    """Return whether any token of an element's name is in ``words``, such as "nav" in "topNav"."""
    return not words.isdisjoint(_tokenize_name(name))


def is_called(name: str, words: frozenset[str]) -> bool:
    """Return whether a class or id consists only of ``words``, ignoring layout words.

    For example, "related" matches "related-links" but not "related-work".
    """
    token_sets = (_tokenize_name(part) - LAYOUT_WORDS for part in name.split())
    return any(tokens and tokens <= words for tokens in token_sets)


def _tokenize_name(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
