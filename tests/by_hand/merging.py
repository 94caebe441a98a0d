"""Brute-force reference implementations of pairwise fuzzy matching and deduplication."""

from difflib import SequenceMatcher
from functools import cache


@cache
def similarity(first, second):
    return SequenceMatcher(None, first, second).ratio()


@cache
def _meets_threshold(first, second, threshold):
    matcher = SequenceMatcher(None, first, second)
    return matcher.quick_ratio() >= threshold and similarity(first, second) >= threshold


def matches(first, second, threshold=0.85):
    """Return whether two (track, artist) pairs are a fuzzy match. Argument order matters."""
    return _meets_threshold(first[1], second[1], threshold) and _meets_threshold(
        first[0], second[0], threshold
    )


def find_removed_duplicates(spellings, scores, is_match=matches):
    """Map each duplicate's index to the index of the record that replaced it, in removal order."""
    removed_by = {}
    for i in range(len(spellings)):
        for j in range(i + 1, len(spellings)):
            if i in removed_by:
                break
            if j not in removed_by and is_match(spellings[i], spellings[j]):
                duplicate, survivor = (i, j) if scores[i] < scores[j] else (j, i)
                removed_by[duplicate] = survivor
    return removed_by


def find_root(parents, node):
    while node in parents:
        node = parents[node]
    return node


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components
