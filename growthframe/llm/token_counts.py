"""Exact token counts for arbitrarily long texts, using overlap resynchronisation.

Each text is split into overlapping chunks that are encoded in separate tasks. Tokens near a chunk edge can be wrong, so
adjacent chunks are merged at a stable boundary inside their overlap.

A tokenizer pre-tokenizes a text from left to right, then encodes each pre-token independently. The boundary between two
consecutive pre-tokens is stable if both chunks contain them, with the same offsets and tokens, far enough from either
chunk edge. The left chunk is correct up to that boundary, because it is correct from its previous merge point and
contains the entire next pre-token. The right chunk is correct from that boundary on, because pre-tokenization restarts
at every pre-token. If an overlap has no stable boundary, the text is retried with wider overlaps, eventually as a
single chunk.
"""

import re
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from growthframe.llm.arrays import mix, find_runs
from growthframe.llm.blocks import map_text_blocks
from growthframe.llm.scratch import scratch_tables
from growthframe.llm.words import TokenizedTexts
from growthframe.operators.joins import null_safe_join
from growthframe.runtime import materialize

WIDENING_FACTOR = 8
MAX_CACHED_WORDS = 1_000_000
WORDS_PER_CALL = 10_000

_CHUNK_SCHEMA = "n_tokens long, head map<long, long>, tail map<long, long>"
_NEXT_SPACE = re.compile(r"[\x20\x09-\x0D]|\Z")


class ChunkEncoder:
    """Counts tokens per chunk and finds the stable boundaries at which adjacent chunks can be merged."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        # Added tokens are extracted before pre-tokenization, so a truncated one can affect this many characters.
        self._reach = max(
            (
                len(token.content)
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
            default=0,
        )
        self._encode = lru_cache(maxsize=1)(
            lambda text: tokenizer.encode(text, add_special_tokens=False)
        )

    def count(self, texts: list[bytes]) -> np.ndarray:
        return np.array(
            [len(self._encode(text.decode(errors="replace"))) for text in texts],
            np.int64,
        )

    def head(self, chunk: str, overlap: int) -> dict[int, int]:
        """Map each stable boundary in the first ``overlap`` characters to the number of tokens before it."""
        return self._boundaries(self._encode(chunk), 0, overlap)

    def tail(self, chunk: str, overlap: int) -> dict[int, int]:
        """Map each stable boundary in the last ``overlap`` characters to the number of tokens after it."""
        encoding = self._encode(chunk)
        boundaries = self._boundaries(encoding, len(chunk) - overlap, overlap)
        return {
            boundary: len(encoding) - n_before
            for boundary, n_before in boundaries.items()
        }

    def _boundaries(
        self, encoding: Encoding, start: int, overlap: int
    ) -> dict[int, int]:
        """Return each boundary's token index, keyed by a hash of both adjacent pre-tokens' token ids and offsets."""
        if not len(encoding):
            return {}
        char_starts, char_ends = (np.array(encoding.offsets) - start).T
        run_starts, run_lengths = find_runs(np.array(encoding.word_ids))
        hashes = np.add.reduceat(
            mix(mix(char_starts << 32 ^ char_ends) + np.array(encoding.ids, np.uint64)),
            run_starts,
        )
        stable = (char_starts[run_starts] > self._reach) & (
            char_ends[run_starts + run_lengths - 1] < overlap - self._reach
        )
        stable[[0, -1]] = False
        right = np.flatnonzero(stable[:-1] & stable[1:]) + 1
        return dict(
            zip(
                (mix(hashes[right - 1]) + hashes[right]).view(np.int64).tolist(),
                run_starts[right].tolist(),
            )
        )


class WordwiseEncoder(ChunkEncoder):
    """Caches per-word token counts for tokenizers that drop whitespace, where encoding is context-independent."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        self._remembered: dict[bytes, int] = {}

    def count(self, texts: list[bytes]) -> np.ndarray:
        words = TokenizedTexts(texts)
        dict_encoded = words.strings().dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        counts = np.array(
            [self._remembered.get(word, -1) for word in unique_words], np.int64
        )
        cache_misses = np.flatnonzero(counts < 0)
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            batch_indices = cache_misses[start : start + WORDS_PER_CALL]
            decoded_words = [
                word.decode(errors="replace") for word in unique_words[batch_indices]
            ]
            encoding = self._tokenizer.encode(
                decoded_words, is_pretokenized=True, add_special_tokens=False
            )
            counts[batch_indices] = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch_indices)
            )
            if len(self._remembered) < MAX_CACHED_WORDS:
                new_entries = zip(
                    unique_words[batch_indices], counts[batch_indices].tolist()
                )
                self._remembered.update(
                    (word, count) for word, count in new_entries if len(word) <= 32
                )
        return words.sum_by_text(counts[dict_encoded.indices.to_numpy()])

    def head(self, chunk: str, overlap: int) -> dict[int, int]:
        return super().head(
            chunk[: _NEXT_SPACE.search(chunk, overlap).start()], overlap
        )

    def tail(self, chunk: str, overlap: int) -> dict[int, int]:
        return super().tail(
            chunk[chunk.rfind(" ", 0, len(chunk) - overlap) + 1 :], overlap
        )


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    words = ("of", "The", "1", "'s", "!", "é", "語")
    separators = (*" \t\n\v\f\r", "  ", "\n\n", "\r\n")
    return all(
        encode(a + sep + b) == encode(a) + encode(b)
        for a in words
        for b in words
        for sep in separators
    )


@lru_cache(maxsize=1)
def chunk_encoder(definition: str) -> ChunkEncoder:
    """Build an encoder from a tokenizer's JSON definition. Each worker caches it across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (WordwiseEncoder if _drops_white_space(tokenizer) else ChunkEncoder)(
        tokenizer
    )


def _encode_chunks(
    definition: str, chunk: Column, head: Column, tail: Column
) -> dict[str, Column]:
    """Encode chunks whose first ``head`` and last ``tail`` characters overlap the adjacent chunks."""

    def encode(
        chunks: list[bytes], head_lengths: pa.Array, tail_lengths: pa.Array
    ) -> tuple:
        encoder = chunk_encoder(definition)
        head_boundaries = []
        tail_boundaries = []
        for text, n_head, n_tail in zip(
            chunks, head_lengths.to_pylist(), tail_lengths.to_pylist()
        ):
            head_boundaries.append(
                encoder.head(text.decode(errors="replace"), n_head) if n_head else None
            )
            tail_boundaries.append(
                encoder.tail(text.decode(errors="replace"), n_tail) if n_tail else None
            )
        return encoder.count(chunks), head_boundaries, tail_boundaries

    return map_text_blocks(encode, _CHUNK_SCHEMA, chunk, head, tail)


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks of ``stride + overlap`` characters, shuffled across the cluster."""

    def split_block(block: list[bytes]) -> list:
        decoded = [text.decode(errors="replace") for text in block]
        offsets = [range(0, max(len(text) - overlap, 1), stride) for text in decoded]
        return [
            [
                [text[i : i + stride + overlap] for i in starts]
                for text, starts in zip(decoded, offsets)
            ]
        ]

    chunked_df = texts.select(
        "digest", map_text_blocks(split_block, "chunks array<string>", "text")["chunks"]
    )
    chunked_df = chunked_df.withColumn("last", F.size("chunks") - 1)
    chunks = chunked_df.select(
        "digest", "last", F.posexplode_outer("chunks").alias("number", "chunk")
    )
    return chunks.dropDuplicates(["digest", "number"])


def _merge_chunk_counts(
    texts: DataFrame, definition: str, stride: int, overlap: int
) -> DataFrame:
    """Return ``n_tokens`` for each ``digest``, or null if any of its chunk overlaps has no stable boundary."""
    index = F.col("number")
    head, tail = (
        F.when(has_overlap, overlap).otherwise(0)
        for has_overlap in (index > 0, index < F.col("last"))
    )
    columns = _encode_chunks(definition, F.col("chunk"), head, tail)
    encoded_df = materialize(
        _split_into_chunks(texts, stride, overlap).select(
            "digest", "number", *columns.values()
        )
    )
    previous_tails = encoded_df.select("digest", (index + 1).alias("number"), "tail")
    overlaps_df = encoded_df.drop("tail").join(
        previous_tails, ["digest", "number"], "left"
    )

    boundary = F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("head")))
    overcount = F.when(index == 0, 0).otherwise(
        F.try_element_at("tail", boundary) + F.try_element_at("head", boundary)
    )
    total = F.when(F.every(overcount.isNotNull()), F.sum(F.col("n_tokens") - overcount))
    return overlaps_df.groupBy("digest").agg(
        total.alias("n_tokens"), F.count("*").alias("n_chunks")
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 16_384,
    overlap: int = 256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_bytes``, ``n_tokens`` and number of merged chunks (``n_chunks``) for each input row.

    ``tokenizer_path`` is a local JSON file in the ``tokenizers`` format. Counts match encoding the full text with that
    library without adding special tokens, regardless of ``chunk_chars`` and ``overlap``. Null and empty texts have zero
    bytes and tokens. Ids are passed through, so they may be null or duplicated. Other columns are ignored, and empty
    input produces empty output.
    """
    if overlap < 1:
        raise ValueError("The overlap must be at least one character.")
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    stride = max(chunk_chars, overlap)
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    needs_chunking = F.octet_length("text") > stride + overlap

    # Single-chunk texts need no merging, so they are encoded without a shuffle.
    n_tokens = _encode_chunks(definition, F.col("text"), F.lit(0), F.lit(0))["n_tokens"]
    short_counts = texts.filter(~needs_chunking).select(
        "id", n_bytes, n_tokens, F.lit(1).cast("long").alias("n_chunks")
    )

    long_texts = texts.filter(needs_chunking).withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    )
    with scratch_tables(docs.sparkSession, "token-counts") as store:
        pending, attempts = long_texts, [
            store(_merge_chunk_counts(long_texts, definition, stride, overlap))
        ]
        while not (failed := attempts[-1].filter("n_tokens IS NULL")).isEmpty():
            overlap *= WIDENING_FACTOR
            pending = store(pending.join(failed, "digest", "left_semi"))
            attempts.append(
                store(
                    _merge_chunk_counts(
                        pending, definition, max(stride, 2 * overlap), overlap
                    )
                )
            )
        counts = materialize(
            reduce(DataFrame.union, attempts).filter("n_tokens IS NOT NULL")
        )
    long_counts = null_safe_join(
        long_texts.select("id", n_bytes, "digest"), counts, ["digest"]
    ).drop("digest")
    return short_counts.unionByName(long_counts).withColumnRenamed("id", id_col)
