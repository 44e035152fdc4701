"""Split batches of texts into words on ASCII whitespace, lowercasing ASCII letters only."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quarterline.llm.arrays import Ragged, sliding_byte_view, mix64

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Each text's words in order, dictionary-encoded as indices into a per-batch vocabulary."""

    codes: Ragged
    vocabulary: pa.Array

    def counted(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, word code and frequency of each distinct (text, word) pair."""
        pairs, counts = np.unique(
            self.codes.owners() << 32 | self.codes.values, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def split_words(texts: pa.Array) -> Words:
    """Split texts into dictionary-encoded words. The texts must not be null."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = parts.flatten().dictionary_encode()
    codes = Ragged.of_lengths(
        encoded.indices.to_numpy(), parts.value_lengths().to_numpy()
    )
    # Drop the empty strings produced by leading or trailing whitespace.
    is_word = codes.values != encoded.dictionary.index("").as_py()
    return Words(
        Ragged.of_lengths(codes.values[is_word], codes.sums(is_word)),
        encoded.dictionary,
    )


def hash_words(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Return a 64-bit hash of each word. Hashes are stable across batches and need no vocabulary."""
    content, offsets = Ragged.of_binary(pc.ascii_lower(texts))
    in_word = np.pad(
        (content != ord(" ")) & ((content < ord("\t")) | (content > ord("\r"))), 1
    )
    is_start = in_word[1:] & ~in_word[:-1]
    is_end = in_word[:-1] & ~in_word[1:]
    is_start[offsets], is_end[offsets] = in_word[offsets + 1], in_word[offsets]
    starts = np.flatnonzero(is_start)
    lengths = np.flatnonzero(is_end) - starts
    byte_windows = sliding_byte_view(np.pad(content, (0, 8)), "<u8")

    def hash_chunk(start: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
        """Hash up to eight bytes, salted with their distance from the end of the word."""
        salt = n_remaining.view(np.uint64) * 0x9E3779B97F4A7C15
        return mix64(
            (byte_windows[start] & _LOW_BYTE_MASKS.take(n_remaining, mode="clip"))
            + salt
        )

    hashes = hash_chunk(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_chunks)
    first_chunks = np.cumsum(n_extra_chunks) - n_extra_chunks
    chunk_offsets = 8 * (
        1 + np.arange(len(word_indices)) - np.repeat(first_chunks, n_extra_chunks)
    )
    hashes[long_words] += np.add.reduceat(
        hash_chunk(
            starts[word_indices] + chunk_offsets, lengths[word_indices] - chunk_offsets
        ),
        first_chunks,
    )
    return Ragged(hashes, np.searchsorted(starts, offsets))
