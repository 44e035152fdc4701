"""Encode batches of texts to token ids using a tokenizer file from the `tokenizers` library.

Most words in a corpus are repeats. Texts are split into segments at existing pre-token boundaries,
the library encodes only the segments missing from the worker's cache, and Arrow copies the cached
ids for the rest. This is several times faster than encoding each text in full.
"""

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quarterline.llm.arrays import Ragged

# Token ids are serialized as binary columns of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_MAX_CACHE_ENTRIES = 900_000
_MAX_CACHE_KEY_LENGTH = 40
_JOINED, _ENCODED_AT_ONCE = 32, 2048
# Cannot occur inside a segment, because the text would be split at the separator's space.
_SEPARATOR = "\x01 ~"
_PROBE_TEXT = "It's one, two.  Three\nfour \n\n five,six... 7.5 é (x) a-b!!c 中文 end. "


def _build_byte_mask(*spans: range | bytes) -> np.ndarray:
    return np.isin(np.arange(256), [byte for span in spans for byte in span])


# Leading bytes of UTF-8 characters that are guaranteed not to be whitespace.
_VISIBLE_MASK = _build_byte_mask(
    range(0x21, 0x7F), range(0xC3, 0xE1), range(0xE4, 0xF5)
)
_LETTER_MASK = _build_byte_mask(range(0x41, 0x5B), range(0x61, 0x7B))
_DELIMITER_MASK = _build_byte_mask(b'\t\n\r!"#$%&()*+,-./:;<=>?@')


def _mark_word_starts(content: np.ndarray) -> np.ndarray:
    """Mark each space before a visible character."""
    is_start = np.zeros(len(content) + 1, bool)
    space_indices = np.flatnonzero(content[:-1] == ord(" "))
    is_start[space_indices] = _VISIBLE_MASK[content[1:][space_indices]]
    return is_start


def _mark_segment_starts(content: np.ndarray) -> np.ndarray:
    """Mark word starts and each delimiter (punctuation, tab or line break) after a letter."""
    is_start = _mark_word_starts(content)
    next_bytes = content[1:]
    candidates = np.flatnonzero((next_bytes < ord("A")) & (next_bytes != ord(" ")))
    is_start[candidates + 1] = (
        _LETTER_MASK[content[candidates]] & _DELIMITER_MASK[next_bytes[candidates]]
    )
    return is_start


def _bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths by id, or None if the tokenizer normalizes or is not byte-level."""
    if tokenizer.normalizer is not None or not isinstance(
        tokenizer.pre_tokenizer, ByteLevel
    ):
        return None
    vocab = tokenizer.get_vocab()
    return np.bincount(list(vocab.values()), list(map(len, vocab))).astype(np.int16)


class TextEncoder:
    """A tokenizer for use in Spark tasks. Special tokens in the input are encoded as plain text.

    The tokenizer file is read on the driver and broadcast. If splitting a probe text into segments
    changes its token ids, the encoder falls back to encoding whole texts.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        # Workers reuse broadcast values across tasks, so the segment cache persists too.
        self._shared = spark.sparkContext.broadcast(
            {"definition": tokenizer_json, "known": {}}
        )
        self._end_id = end_id
        self._token_bytes = _bytes_per_token(self._tokenizer())
        probe = pa.array([_PROBE_TEXT])
        self._cuts_texts = np.array_equal(
            self._whole(probe).values, self._stretched(probe).values
        )
        self.largest_id = max(end_id, *self._tokenizer().get_vocab().values())

    def _tokenizer(self, separator: str = "") -> Tokenizer:
        """Return the cached tokenizer, with `separator` registered as an added token if given."""
        shared = self._shared.value
        cache_key = ("tokenizer", separator)
        if cache_key not in shared:
            # Each task has one core, so the library's own threads would only contend for it.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = shared[cache_key] = Tokenizer.from_str(shared["definition"])
            tokenizer.encode_special_tokens = True
            tokenizer.add_tokens(
                [AddedToken(separator, normalized=False)] if separator else []
            )
            tokenizer.no_truncation()
            tokenizer.no_padding()
        return shared[cache_key]

    def _encode_joined(self, segments: np.ndarray, separator: str = "") -> np.ndarray:
        """Encode the segments, each followed by `separator`, into a flat array. They are joined
        first because the library encodes a few long texts much faster than many short ones.
        """
        groups = (
            segments[start : start + _JOINED].tolist()
            for start in range(0, len(segments), _JOINED)
        )
        joined = (separator.encode().join([*group, b""]) for group in groups)
        texts = [content.decode(errors="replace") for content in joined]
        encodings = self._tokenizer(separator).encode_batch_fast(
            texts, add_special_tokens=False
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), TOKEN_ID_DTYPE
        )

    def _encode_apart(self, segments: np.ndarray) -> Ragged:
        ids = self._encode_joined(segments, _SEPARATOR)
        ends = np.flatnonzero(
            ids == self._tokenizer(_SEPARATOR).token_to_id(_SEPARATOR)
        )
        return Ragged(np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))))

    def _encode_words(self, segments: np.ndarray) -> Ragged:
        """Encode space-prefixed words without a separator. Tokens must cover every input byte."""
        ids = self._encode_joined(segments)
        byte_offsets = np.cumsum([0, *map(len, segments)])
        return Ragged(
            ids,
            np.searchsorted(np.cumsum(self._token_bytes[ids]), byte_offsets, "right"),
        )

    def _ids_of(self, distinct_segments: pa.Array) -> pa.Array:
        segments = distinct_segments.to_numpy(zero_copy_only=False)
        cache = self._shared.value["known"]
        ids = np.fromiter(map(cache.get, segments), object, len(segments))
        cache_misses = np.flatnonzero(np.equal(ids, None))
        content, offsets = Ragged.of_binary(distinct_segments.take(cache_misses))
        is_word = _mark_word_starts(content)[offsets[:-1]] & (np.diff(offsets) > 1)
        is_word &= self._token_bytes is not None
        for encode, mask in (self._encode_words, is_word), (
            self._encode_apart,
            ~is_word,
        ):
            pending = cache_misses[mask]
            for start in range(0, len(pending), _ENCODED_AT_ONCE):
                indices = pending[start : start + _ENCODED_AT_ONCE]
                ids[indices] = (
                    encode(segments[indices]).to_binary().to_numpy(zero_copy_only=False)
                )
        to_cache = cache_misses[np.diff(offsets) <= _MAX_CACHE_KEY_LENGTH][
            : _MAX_CACHE_ENTRIES - len(cache)
        ]
        cache.update(zip(segments[to_cache], ids[to_cache]))
        return pa.array(ids, pa.binary())

    def _stretched(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        content, text_offsets = Ragged.of_binary(texts)
        is_start = _mark_segment_starts(content)
        is_start[text_offsets] = True
        segment_offsets = np.flatnonzero(is_start)
        segments = Ragged(content, segment_offsets).to_binary().dictionary_encode()
        ids = Ragged.of_binary(
            self._ids_of(segments.dictionary).take(segments.indices), TOKEN_ID_DTYPE
        )
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(segment_offsets, text_offsets)]
        )

    def _whole(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        encodings = self._tokenizer().encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        packed = (
            np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes() for encoding in encodings
        )
        return Ragged.of_binary(pa.array(packed, pa.large_binary()), TOKEN_ID_DTYPE)

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Return the token ids of each text, with the end-of-text id appended."""
        ids, offsets = (
            self._stretched(texts) if self._cuts_texts else self._whole(texts)
        )
        return Ragged(
            np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(len(offsets))
        )
