"""Markup heuristics that weight the content score of a tag path. All weights are nonzero."""

import re

from airtally.llm.html_blocks import HEADING_TAGS, TagPath

# Weights for elements whose tag, class or id indicates boilerplate or possible boilerplate, respectively.
FURNITURE, DOUBTFUL = 0.01, 0.5

_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_WORDS = set(
    """ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary
    contentinfo cookie copyright dialog foot footer login masthead menu modal nav navbar navigation newsletter
    pager pagination popup promo respond sidebar signup sponsored subscribe toolbar topbar widget""".split()
)
# Matched in class names only: these can also be section topics, and a section's id often repeats its heading.
_WEAK_BOILERPLATE_WORDS = set(
    """advertising alert consent cookies disclaimer discussion notice recommended related replies reply share
    sharing side social sponsor""".split()
)
# Classes with these prefixes (e.g. "has-comments") are modifiers and do not identify the element's role.
_MODIFIERS = {"category", "has", "no", "tag", "with"}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def name_weight(path: TagPath) -> float:
    """Return the weight of the path's last element, based on its tag, classes and id."""
    if is_whole_page(path) or path.tag == "main":
        return 1
    classes = [
        words
        for words in map(_words, path.classes.split())
        if _MODIFIERS.isdisjoint(words[:1])
    ]
    class_words = set().union(*classes)
    words = class_words.union(_words(path.anchor))
    is_page_header = (path.tag == "header" or "header" in words) and not path.in_article
    if is_page_header or path.tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return FURNITURE
    return DOUBTFUL if class_words & _WEAK_BOILERPLATE_WORDS else 1


def shape_weight(path: TagPath) -> float:
    """Return a weight that penalizes single leaf divs and record lists outside an article."""
    is_standalone_div = (
        path.tag == "div"
        and path.elements == 1
        and not path.children
        and not path.in_article
    )
    return DOUBTFUL if is_standalone_div or is_record_list(path) else 1


def is_record_list(path: TagPath) -> bool:
    """Return whether the path matches repeated containers (e.g. comments, teasers), not sections with headings."""
    is_repeated = (
        path.tag in ("div", "article")
        and path.elements > 1
        and not path.parent.in_article
    )
    child_tags = {child.tag for child in path.children.values()}
    return is_repeated and bool(child_tags) and child_tags.isdisjoint(("h2", "h3"))


def is_paragraph_group(path: TagPath) -> bool:
    """Return whether the path matches paragraph-level elements rather than a page region."""
    return (
        path.tag == "p"
        or path.tag in HEADING_TAGS
        or (path.elements > 1 and not path.children)
    )


def is_whole_page(path: TagPath) -> bool:
    """Return whether the path is the root or ends in `html` or `body`."""
    return path.tag in ("", "html", "body")


def _words(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]
