"""Node features for the content model: markup, subtree text statistics and position within the page.

No feature depends on the words in the text, so the model is language-independent.
"""

from __future__ import annotations

import numpy as np

from tilltrace.llm.main_text.dom import Forest, Hint

# Tags with the same role share a feature, so rare tags reuse the weights learned from common ones.
TAG_GROUPS = (
    "#page",
    "#text",
    "article",
    "main",
    "div section center details hgroup",
    "p pre blockquote figure figcaption caption summary address",
    "h1",
    "h2 h3 h4 h5 h6",
    "ul ol dl table tbody thead tfoot tr",
    "li dd dt td th",
    "nav menu aside footer dialog",
    "header",
    "form fieldset legend",
)

_SHARE_THRESHOLDS = (0.02, 0.2, 0.5, 0.8, 0.98)


def marked_as_boilerplate(forest: Forest) -> np.ndarray:
    """Return a mask of the nodes whose own tag, class, id or role marks them as boilerplate."""
    has_boilerplate_hint = forest.hints & ~int(Hint.CONTENT | Hint.HEADER) > 0
    return has_boilerplate_hint | forest.is_a(
        "nav", "menu", "aside", "footer", "dialog", "form"
    )


def extract_node_features(forest: Forest) -> np.ndarray:
    """Build a boolean feature matrix with one row per node. Numeric features are binarized at several thresholds."""
    is_boilerplate, is_text = marked_as_boilerplate(forest), forest.is_a("#text")
    prose = forest.chars - forest.linked
    node_stats = [
        forest.chars,
        prose,
        is_text,
        forest.is_a("h1"),
        forest.is_a("article", "main"),
        is_boilerplate,
    ]
    chars, subtree_prose, n_blocks, n_titles, n_articles, n_boilerplate = (
        forest.sum_below(np.column_stack(node_stats)).T
    )

    # Count prose outside boilerplate. A node containing a title and other blocks is exempt, regardless of its markup.
    in_boilerplate = forest.within(is_boilerplate & ~((n_titles > 0) & (n_blocks > 1)))
    clean_prose = prose * ~in_boilerplate
    subtree_clean_prose = forest.sum_below(clean_prose)
    local_prose = _sum_local_prose(forest, clean_prose)
    node_index = np.arange(len(chars))
    title_index = forest.page_max(node_index * (forest.is_a("h1") & ~in_boilerplate))
    is_title_container = (
        forest.sum_below((node_index == title_index) & (title_index > 0)) > 0
    ) & (n_blocks > 1)
    landmarks = (
        _is_page_max(forest, local_prose),
        _is_page_max(forest, node_index * is_title_container),
        *(
            _is_page_max(forest, subtree_clean_prose * forest.is_a(tag))
            for tag in ("article", "main")
        ),
        _is_page_max(forest, local_prose * (forest.hints == Hint.CONTENT)),
    )
    return np.column_stack(
        [
            np.ones(len(chars), dtype=bool),
            *(forest.is_a(*group.split()) for group in TAG_GROUPS),
            *(forest.hints & int(hint) > 0 for hint in Hint),
            is_boilerplate,
            is_boilerplate & in_boilerplate,
            in_boilerplate & (forest.page_max(clean_prose) > 0),
            *(chars > threshold for threshold in (0, 20, 80, 320)),
            *(n_blocks > threshold for threshold in (1, 4)),
            *(chars - subtree_prose > share * chars for share in _SHARE_THRESHOLDS),
            *(
                (chars - subtree_prose > share * chars) & (n_blocks > 1)
                for share in _SHARE_THRESHOLDS
            ),
            *_flag_page_shares(forest, subtree_prose),
            *_flag_page_shares(forest, subtree_clean_prose),
            *_flag_page_shares(forest, local_prose),
            subtree_clean_prose > 0,
            n_titles > 0,
            n_articles > 0,
            n_boilerplate > is_boilerplate,
            *(
                flags
                for landmark in landmarks
                for flags in _flag_landmark_positions(forest, landmark)
            ),
            node_index < title_index,
        ]
    )


def _is_page_max(forest: Forest, scores: np.ndarray) -> np.ndarray:
    return (scores == forest.page_max(scores)) & (scores > 0)


def _flag_landmark_positions(forest: Forest, landmark: np.ndarray) -> list[np.ndarray]:
    """Flag whether each node contains, is inside or is outside its page's `landmark`. All false if there is none."""
    contains = forest.sum_below(landmark) > 0
    inside = forest.within(landmark)
    return [contains, inside, forest.page_max(landmark) & ~contains & ~inside]


def _sum_local_prose(forest: Forest, prose: np.ndarray) -> np.ndarray:
    """Sum the prose characters directly inside each node or its children."""
    has_parent = forest.parent >= 0
    direct_prose = np.bincount(
        forest.parent[has_parent], prose[has_parent], minlength=len(prose)
    )
    child_prose = np.bincount(
        forest.parent[has_parent], direct_prose[has_parent], minlength=len(prose)
    )
    return child_prose + direct_prose * ~forest.is_a("p")


def _flag_page_shares(forest: Forest, values: np.ndarray) -> list[np.ndarray]:
    page_max = forest.page_max(values)
    return [values > share * page_max for share in _SHARE_THRESHOLDS]
