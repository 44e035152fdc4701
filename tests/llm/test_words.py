"""Tests for word splitting and hashing, checked against Python's `bytes.split`."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterline.llm.words import hash_words, split_words

TEXT_FRAGMENTS = [*"aAÉé \t\r\x00\x08\x0e\x1c\xa0", "12345678", "87654321"]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=8
    )
)
def test_words_map_one_to_one_to_codes_and_hashes(texts):
    words = [text.encode().lower().split() for text in texts]
    column = pa.array(texts, pa.string())
    for encoded in hash_words(column), split_words(column).codes:
        assert encoded.lengths.tolist() == list(map(len, words))
        pairs = set(zip(sum(words, []), encoded.values.tolist()))
        assert len(pairs) == len(dict(pairs)) == len(set(encoded.values))
