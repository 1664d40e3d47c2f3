"""Boilerplate heuristics based on an element's classes and ids. These are hints, never conclusive."""

import re
from enum import IntEnum
from itertools import takewhile


class BoilerplateLevel(IntEnum):
    """How strongly an element's classes and ids indicate that it is not part of the article."""

    NONE = 0
    HINTED = 1
    """A boilerplate keyword mixed with other words, as in ``related-work``."""
    FURNITURE = 2
    """Only boilerplate and structural keywords, as in ``related-posts``."""
    REMARK = 3
    """A user comment or an ad, which varies between pages just as the article does."""


# Class and id keywords for comments and ads, boilerplate, and generic page structure.
_COMMENT_AND_AD_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts comment commentlist comments promo replies
    sponsor sponsored""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies
    copyright dialog footer masthead menu modal nav navbar navigation newsletter notice pagination
    popup related share sidebar social subscribe""".split()
)
_STRUCTURAL_WORDS = frozenset(
    """area article articles bar block bottom box button buttons container content entry form
    global icons inner item items left link links list main media page post posts primary right
    secondary section signup site stories tools top widget wrap wrapper""".split()
)
# Prefixes and suffixes of names that describe the page, not the element: has-sidebar, menu-open.
_QUALIFIER_WORDS = frozenset(
    "category has is layout no tag template theme with without".split()
)
_STATE_WORDS = frozenset("closed disabled enabled free layout open".split())

_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def words_of(text: str) -> list[str]:
    """Split a camel-case or delimited name into lowercase words."""
    return [word.lower() for word in _WORD.findall(text)]


def doubt_of(words: list[str]) -> BoilerplateLevel:
    """Return the boilerplate level for the words of a single class or id."""
    keywords = set(takewhile(lambda word: word not in _QUALIFIER_WORDS, words))
    if not keywords or words[-1] in _STATE_WORDS:
        return BoilerplateLevel.NONE
    if keywords & _COMMENT_AND_AD_WORDS:
        return BoilerplateLevel.REMARK
    if keywords & _BOILERPLATE_WORDS:
        return (
            BoilerplateLevel.HINTED
            if keywords - _BOILERPLATE_WORDS - _STRUCTURAL_WORDS
            else BoilerplateLevel.FURNITURE
        )
    return BoilerplateLevel.NONE
