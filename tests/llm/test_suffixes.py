from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from wreckon.llm.fm_index import NO_SYMBOL, FMIndex
from wreckon.llm.suffixes import build_lcp_array, build_suffix_array

SYMBOL = st.integers(1, 3)
TEXTS = st.builds(
    lambda part, n: part * n, st.lists(SYMBOL, max_size=60), st.integers(1, 8)
)
FAST_SETTINGS = settings(max_examples=60, deadline=None, database=None)


@FAST_SETTINGS
@given(TEXTS, st.sampled_from([0, 9]), st.integers(1, 200))
def test_suffix_and_lcp_arrays_match_brute_force(text, sentinel, max_lcp):
    text = [*text, sentinel]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_array = build_suffix_array(np.array(text))
    assert suffix_array.tolist() == expected
    prefix_lengths = [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(expected, expected[1:])
    ]
    lcp_array = build_lcp_array(np.array(text), suffix_array, max_lcp)
    assert lcp_array.tolist() == [0, *(min(n, max_lcp) for n in prefix_lengths)]


@FAST_SETTINGS
@given(TEXTS, st.lists(st.lists(st.integers(1, 4), min_size=1, max_size=4), min_size=1))
def test_fm_index_finds_all_occurrences(text, patterns):
    padded_patterns = np.array(
        [pattern + [NO_SYMBOL] * (4 - len(pattern)) for pattern in patterns]
    )
    pattern_ids, starts = FMIndex(np.array(text, dtype=np.int32), alphabet=5).find(
        padded_patterns
    )
    assert sorted(zip(pattern_ids, starts)) == [
        (pattern_id, start)
        for pattern_id, pattern in enumerate(patterns)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
