"""Prune boilerplate nodes from a page layout using the site style tree.

The main node is the one with the most distinctive text, and its enclosing article or container is
the main branch. Boilerplate markup lowers a node's score as a main node candidate, but does not
exclude it if the element might just be a wrapper around the article. Within the main branch, only
whole containers are pruned, never an individual heading, paragraph or cell.
"""

from __future__ import annotations

from reelcare.llm.page_outline import (
    FURNITURE,
    HAS_ARTICLE,
    HAS_HEADING,
    HAS_HEADLINE,
    HAS_MAIN,
    HAS_TABLE,
    IN_ARTICLE,
    IS_HIDDEN,
    IS_LANDMARK,
    IS_PROSE,
)

# Maximum importance a branch can get from presentation diversity alone.
_PRESENTATION_WEIGHT = 0.5
# Weights for text inside boilerplate elements that likely, or only possibly, wrap the article.
_LIKELY_WRAPPER, _POSSIBLE_WRAPPER = 0.5, 0.02


def kept_nodes(nodes: list[dict], threshold: float) -> list[bool]:
    """Return whether to keep each node's own text, given one layout's nodes with parents first.

    A branch is pruned if it is boilerplate or its importance is below ``threshold`` times that of
    the main text. If the main node is inside article markup, nodes outside it get half weight.
    """
    main_idx = _find_main_node(nodes)
    path_to_root = [main_idx]
    while path_to_root[-1]:
        path_to_root.append(nodes[path_to_root[-1]]["parent"])
    main_in_article = nodes[main_idx]["marks"] & IN_ARTICLE
    main_branch = _find_main_branch(nodes, path_to_root)
    path_indices = set(path_to_root)
    # When pages share a body but have different headlines, the body sets the branch threshold.
    body_idx = (
        max(sorted(main_branch), key=lambda idx: nodes[idx]["chars"])
        if main_in_article
        else main_idx
    )
    outer_threshold = threshold * nodes[main_idx]["content"]
    inner_threshold = min(outer_threshold, threshold * nodes[body_idx]["content"])

    reachable, keep_mask = [], []
    for idx, (node, importance) in enumerate(zip(nodes, _branch_importance(nodes))):
        is_boilerplate = node["weight"] == FURNITURE
        if idx in main_branch:
            is_protected = node["marks"] & (IS_PROSE | HAS_HEADLINE | HAS_TABLE)
            keep_branch = is_protected or importance >= inner_threshold
            keep_text = True
        else:
            weight = 2 if node["marks"] & IN_ARTICLE else 0.5 if main_in_article else 1
            keep_branch = not is_boilerplate and weight * importance >= outer_threshold
            keep_text = (
                not is_boilerplate and weight * node["content"] >= outer_threshold
            )
        reachable.append(
            idx in path_indices or bool(keep_branch and reachable[node["parent"]])
        )
        keep_mask.append(idx == main_idx or reachable[idx] and keep_text)
    return keep_mask


def _find_main_node(nodes: list[dict]) -> int:
    weights = []
    for idx, node in enumerate(nodes):
        weights.append(
            _main_content_weight(node) * (weights[node["parent"]] if idx else 1)
        )

    def score_node(idx: int) -> tuple[float, float]:
        weighted_chars = (
            weights[idx]
            * nodes[idx]["chars"]
            * (2 if nodes[idx]["marks"] & IN_ARTICLE else 1)
        )
        return weighted_chars * nodes[idx]["content"], weighted_chars

    return max(range(len(nodes)), key=score_node)


def _main_content_weight(node: dict) -> float:
    """Return the multiplier applied to all text in a node's subtree when choosing the main node."""
    flags = node["marks"]
    if node["weight"] != FURNITURE:
        return 1
    if flags & IS_HIDDEN:
        return 0
    has_article_headline = flags & HAS_HEADLINE and (
        flags & HAS_ARTICLE or not flags & IS_LANDMARK
    )
    if flags & HAS_MAIN or has_article_headline:
        return _LIKELY_WRAPPER
    is_possible_wrapper = flags & (HAS_ARTICLE | HAS_HEADING) and not flags & (
        IS_LANDMARK | IS_PROSE
    )
    return _POSSIBLE_WRAPPER if is_possible_wrapper else 0


def _find_main_branch(nodes: list[dict], path_to_root: list[int]) -> set[int]:
    """Return the node indices in the main node's enclosing article, or else its nearest container.

    Boilerplate subtrees are excluded. The page root does not count as a container.
    """
    article_indices = [idx for idx in path_to_root if nodes[idx]["marks"] & IN_ARTICLE]
    branch_root = (
        article_indices[-1]
        if article_indices
        else next(idx for idx in path_to_root if not nodes[idx]["marks"] & IS_PROSE)
    )
    main_branch = (
        set(path_to_root[: path_to_root.index(branch_root) + 1])
        if branch_root
        else set()
    )
    for idx, node in enumerate(nodes):
        if node["parent"] in main_branch and node["weight"] != FURNITURE:
            main_branch.add(idx)
    return main_branch


def _branch_importance(nodes: list[dict]) -> list[float]:
    """Return the mean text importance of each node's subtree, boosted by presentation diversity."""
    char_counts = [node["chars"] for node in nodes]
    weighted_sums = [node["chars"] * node["content"] for node in nodes]
    importance = [0.0] * len(nodes)
    for idx, node in reversed(list(enumerate(nodes))):
        subtree_mean = weighted_sums[idx] / char_counts[idx] if char_counts[idx] else 0
        importance[idx] = 1 - (1 - subtree_mean) * (
            1 - _PRESENTATION_WEIGHT * node["presentation"]
        )
        if idx and node["weight"] != FURNITURE:
            char_counts[node["parent"]] += char_counts[idx]
            weighted_sums[node["parent"]] += char_counts[idx] * importance[idx]
    return importance
