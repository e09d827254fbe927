"""Remove duplicate phrases using sharded Aho-Corasick automata.

The repeated phrases of a corpus do not fit in a single automaton, and scanning every document against every shard
would take quadratic time. Instead, `repeats` routes each document segment to the one shard whose phrases it could
contain. Each shard verifies its repeated phrases, compiles them into a word-level automaton, and scans all its
segments with it.
"""

from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nutriq.llm.arrays import WordSequences, changes, ngram_hashes
from nutriq.llm.documents import to_keyed_bytes
from nutriq.llm.repeats import remove_repeats

# Each distinct word in a shard is encoded as one code point, starting here to avoid the surrogate range.
_FIRST_LETTER = 0x10000


def _recurring_passages(
    segments: WordSequences, encoded: str, windows: np.ndarray, width: int
) -> Iterator[str]:
    """Yield phrases that occur at least twice and together cover every repeated window.

    Each window is matched to the first window with the same hash. Consecutive windows with consecutive matches are
    merged into a phrase, which is verified by comparing the two occurrences word for word.
    """
    _, first_idx, inverse = np.unique(
        ngram_hashes(segments.codes, width)[windows],
        return_index=True,
        return_inverse=True,
    )
    first_matches = windows[first_idx[inverse]]
    duplicates = windows[first_matches != windows]
    originals = first_matches[first_matches != windows]
    indices = np.arange(len(duplicates))
    segment_ids = (
        np.searchsorted(segments.bounds, positions, "right")
        for positions in (duplicates, originals)
    )
    run_starts = np.flatnonzero(
        changes(duplicates - indices, originals - indices, *segment_ids)
    )
    lengths = np.diff(run_starts, append=len(duplicates)) + width - 1
    for start, match_start, length in np.column_stack(
        [duplicates[run_starts], originals[run_starts], lengths]
    ).tolist():
        if (phrase := encoded[start : start + length]) == encoded[
            match_start : match_start + length
        ]:
            yield phrase


def _find_repeated_windows(
    segments: WordSequences, windows: np.ndarray, width: int
) -> np.ndarray:
    encoded = (
        (segments.codes + _FIRST_LETTER).astype("<u4").tobytes().decode("utf-32-le")
    )
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in _recurring_passages(segments, encoded, windows, width):
        automaton.add_word(phrase)
    is_repeat_start = np.zeros(len(encoded), bool)
    if len(automaton):
        automaton.make_automaton()
        for start, stop in pairwise(segments.bounds.tolist()):
            for last_idx, length in automaton.iter(encoded[start:stop]):
                end = start + last_idx + 1
                is_repeat_start[end - length : end - width + 1] = True
    return is_repeat_start[windows]


def remove_repeated_phrases(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that also occurs at another position in the corpus.

    Words are split on ASCII whitespace and compared without normalization. All occurrences are removed, including
    repeats within a document. Sequences never span documents, and are matched against the original input only.

    Returns each row's `doc_id`, remaining `text`, original `n_words`, and maximal `removed` spans as (start, stop)
    word offsets. The whitespace following a removed word is also removed; all other whitespace is preserved.

    Null text is treated as empty, and text with fewer than `min_words` words is unchanged. Texts of any length are
    searched in full. Null and duplicate ids are passed through, and duplicate rows count as repeats of each other.
    Other columns are ignored, and empty input produces an empty result.
    """
    result = remove_repeats(
        to_keyed_bytes(docs),
        WordSequences,
        min_words,
        _find_repeated_windows,
        keep_first=False,
    )
    text = col("kept").cast("string")
    return result.select(
        "doc_id", text.alias("text"), col("n_units").alias("n_words"), "removed"
    )
