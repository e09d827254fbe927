"""Brute-force reference implementations of the operators, intended for small inputs."""

import re
from collections import defaultdict
from itertools import combinations, groupby

from tokenizers import Tokenizer


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def covered_by_repeats(sequences, width, keep_first=False):
    """Return a mask per sequence of the units in a repeated window. `keep_first` exempts first occurrences."""
    occurrences_by_window = defaultdict(list)
    for seq_index, units in enumerate(sequences):
        for start in range(len(units) - width + 1):
            occurrences_by_window[units[start : start + width]].append(
                (seq_index, start)
            )
    covered = [[False] * len(units) for units in sequences]
    for occurrences in occurrences_by_window.values():
        for seq_index, start in (
            occurrences[keep_first:] if len(occurrences) > 1 else ()
        ):
            covered[seq_index][start : start + width] = [True] * width
    return covered


def flags_to_spans(flags):
    runs = [
        (flag, [index for index, _ in run])
        for flag, run in groupby(enumerate(flags), lambda item: item[1])
    ]
    return [(indices[0], indices[-1] + 1) for flag, indices in runs if flag]


def shingles(text, size):
    words = tuple(word.encode().lower() for word in split_words(text))
    return (
        {words[start : start + size] for start in range(max(1, len(words) - size + 1))}
        if words
        else set()
    )


def connected_components(doc_ids, sets, min_percent):
    """Return the smallest id in each row's component, linking pairs with Jaccard similarity >= `min_percent`."""
    components = [{index} for index in range(len(sets))]
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if (
            left
            and right
            and 100 * len(left & right)
            >= min_percent * (len(left) + len(right) - len(left & right))
        ):
            for index in (merged := components[i] | components[j]):
                components[index] = merged
    return [
        min((doc_ids[n] for n in component if doc_ids[n] is not None), default=None)
        for component in components
    ]


def token_ids(tokenizer_path, texts, end_id):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def top_k_dot_products(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vec)), vec_id)
            for vec_id, vec in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_dot)
            for rank, (neg_dot, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results
