"""Vectorized word tokenization and n-gram hashing for a block of texts, backed by flat arrays."""

import re
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa

from growthframe.llm.arrays import (
    GOLDEN_RATIO_64,
    mix,
    offsets,
    run_ids_from_lengths,
    concat_ranges,
)

SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def _build_translation_table(separator_pattern: bytes) -> bytes:
    return re.sub(separator_pattern, b" ", bytes(range(256)))


# Normalization tables for bytes.translate. Each maps its word separators to a space.
PRESERVE_CASE = _build_translation_table(rb"[\x20\x09-\x0D]")
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_CASE_NO_PUNCTUATION = _build_translation_table(rb"[^0-9A-Za-z\x80-\xFF]").lower()


class TokenizedTexts:
    """UTF-8 ``texts`` split into words, which are indexed consecutively across all texts.

    ``starts`` and ``ends`` hold each word's byte offsets in ``data``, and ``origins`` holds each text's byte offset.
    Text ``i`` has ``counts[i]`` words, starting at word index ``firsts[i]``.
    """

    def __init__(
        self, texts: Sequence[bytes], translation_table: bytes = PRESERVE_CASE
    ):
        # Pad the buffer so that an 8-byte read at any word stays in bounds.
        self.data = np.frombuffer(
            b" ".join([b"", *texts, b" " * 8]).translate(translation_table), np.uint8
        )
        self.origins = 1 + offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        is_word_byte = self.data != SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        word_offsets = np.searchsorted(self.starts, self.origins)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(offsets(self.ends - self.starts)),
            pa.py_buffer(self.data[self.data != SPACE]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        prefix_sums = offsets(values)
        return prefix_sums[self.firsts + self.counts] - prefix_sums[self.firsts]

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word, computed in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = mix(
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_indices = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_indices] - 1) // 8
        indices = np.repeat(long_indices, n_tail_chunks)
        offset = 8 * concat_ranges(1, n_tail_chunks)
        tail_chunks = (
            chunks[self.starts[indices] + offset]
            & _LOW_BYTE_MASKS[np.minimum(lengths[indices] - offset, 8)]
        )
        np.add.at(hashes, indices, mix(mix(tail_chunks) + offset.view(np.uint64)))
        return mix(hashes)

    def windows(
        self, width: int, *, short_texts: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and 64-bit hash of each ``width``-word sliding window within a text.

        If ``short_texts`` is set, a non-empty text with fewer than ``width`` words produces a single window.
        """
        n_windows = np.maximum(
            self.counts - width + 1, np.minimum(self.counts, int(short_texts))
        )
        text_indices = run_ids_from_lengths(n_windows)
        starts = concat_ranges(self.firsts, n_windows)
        ends = starts + np.minimum(self.counts, width)[text_indices]
        # Polynomial rolling hash: weight word i by GOLDEN_RATIO_64 ** i, then divide each window by its first weight.
        sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.full(len(self), GOLDEN_RATIO_64).cumprod(), out=sums[1:]
        )
        return (
            text_indices,
            starts,
            mix(
                (sums[ends] - sums[starts])
                * np.full(len(self), _GOLDEN_RATIO_64_INVERSE).cumprod()[starts]
            ),
        )
