"""Cross-document passage deduplication using De Bruijn graph compaction.

Each k-word window is an edge from the node for its first k - 1 words to the node for its last k - 1 words, and each
document is a walk through that graph.

1. *Edges.* All windows are shuffled by hash (see ``recurrences``). An edge is repeated if it occurs in multiple
   documents. It is keyed by its source coordinates (its position in the first such document), and its colour is a hash
   of the other occurrences' positions relative to the source.
2. *Compaction.* A path does not branch at a node if the incoming and outgoing edges have the same colour, meaning the
   same walks traverse both. Self-joining the edges on their nodes finds the junctions, and two consecutive junctions
   delimit a nonbranching path of any length.
3. *Verification.* Each path's words are read at its source coordinates. They are removed from another document only if
   the words at that document's coordinates match, so window hash collisions cannot cause false removals.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from growthframe.llm.arrays import (
    range_coverage_mask,
    is_run_start,
    run_ids_from_lengths,
    stable_argsort,
)
from growthframe.llm.blocks import as_bytes, to_list_array, blocks, map_text_blocks
from growthframe.llm.recurrences import KEYS_PER_BLOCK, Occurrences, find_recurrences
from growthframe.llm.rows import unpack_row, pack_row
from growthframe.llm.scratch import scratch_tables
from growthframe.llm.words import TokenizedTexts
from growthframe.runtime import materialize

# Typical word length including the separator. Used only for block sizing.
BYTES_PER_WORD = 6


def _hash_windows(texts: pa.RecordBatch, window: int) -> Occurrences:
    """Return the hash, document id and starting word offset of each window."""
    words = TokenizedTexts(as_bytes(texts["text"]))
    text_indices, window_starts, window_hashes = words.windows(window)
    return Occurrences(
        window_hashes,
        texts["id"].to_numpy()[text_indices],
        window_starts - words.firsts[text_indices],
    )


def _iter_edge_blocks(batch: pa.RecordBatch, window: int) -> Iterator[Occurrences]:
    """Yield edges one block at a time. Hashing needs several times a block's memory, so it runs on sub-blocks."""
    for block in blocks(batch["text"], BYTES_PER_WORD * KEYS_PER_BLOCK):
        texts = batch[block]
        yield Occurrences.joined(
            _hash_windows(texts[sub_block], window)
            for sub_block in blocks(texts["text"])
        )


def repeated_edges(texts: DataFrame, window: int) -> DataFrame:
    """Return repeated edges ``(source, node, colour)`` with each occurrence ``(copy, start)`` in a later document."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sorted_texts = texts.sortWithinPartitions("id", "text")
    recurrences = find_recurrences(
        sorted_texts,
        partial(_iter_edge_blocks, window=window),
        n_bytes // BYTES_PER_WORD,
    )
    return recurrences.withColumnsRenamed(
        {"source_place": "node", "copy_place": "start"}
    )


def nonbranching_paths(edges: DataFrame, window: int) -> DataFrame:
    """Compact distinct edges ``(source, node, colour)`` into paths, returning each one's first edge and ``n_words``."""
    outgoing = edges.select("source", "colour", "node", F.lit(True).alias("leaves"))
    incoming = edges.select(
        "source",
        "colour",
        (F.col("node") + 1).alias("node"),
        F.lit(True).alias("enters"),
    )
    junctions = outgoing.join(incoming, ["source", "colour", "node"], "full").filter(
        "leaves IS NULL OR enters IS NULL"
    )
    n_edges = F.lead("node").over(
        Window.partitionBy("source", "colour").orderBy("node")
    ) - F.col("node")
    paths = junctions.withColumn("n_words", n_edges + window - 1).filter(
        F.col("leaves") & (F.col("n_words") >= window)
    )
    return paths.drop("leaves", "enters")


def _hash_spans(texts: list[bytes], spans: pa.ListArray) -> list[bytes]:
    """Return a 128-bit digest of each span's words. The first two span fields must be its start and length."""
    bounds = zip(
        *(field.to_numpy().tolist() for field in spans.flatten().flatten()[:2])
    )
    digests = []
    for text, n_spans in zip(texts, spans.value_lengths().to_pylist()):
        words = text.split()
        for _, (start, length) in zip(range(n_spans), bounds):
            digests.append(xxh3_128_digest(b" ".join(words[start : start + length])))
    return digests


def _with_source_digests(texts: DataFrame, paths: DataFrame) -> DataFrame:
    """Add the ``digest`` of each path's source words. Each text collects at most a few paths per word."""

    def hash_block(block: list[bytes], spans: pa.ListArray) -> list:
        return [
            to_list_array(
                pa.array(_hash_spans(block, spans), pa.binary()),
                spans.value_lengths().to_numpy(),
            )
        ]

    source_paths = paths.groupBy("source").agg(
        F.collect_list(F.struct("node", "n_words", "colour")).alias("paths")
    )
    df = texts.withColumnRenamed("id", "source").join(source_paths, "source")
    df = df.select(
        "source",
        "paths",
        map_text_blocks(hash_block, "digest array<binary>", "text", "paths")["digest"],
    )
    return df.select("source", F.inline_outer(F.arrays_zip("paths", "digest"))).select(
        "source", "paths.*", "digest"
    )


def _build_removal_mask(
    texts: list[bytes], claims: pa.ListArray, words: TokenizedTexts, window: int
) -> np.ndarray:
    """Return a mask of the words in verified spans and in later repeats of their windows within the same text."""
    starts, lengths, digests = (
        field.to_numpy(zero_copy_only=False) for field in claims.flatten().flatten()
    )
    digest_matches = digests == np.array(_hash_spans(texts, claims), object)
    starts = (
        starts + words.firsts[run_ids_from_lengths(claims.value_lengths().to_numpy())]
    )[digest_matches]
    text_indices, window_starts, window_hashes = words.windows(window)
    is_verified = range_coverage_mask(
        starts, starts + lengths[digest_matches] - window + 1, len(words)
    )[window_starts]
    order = stable_argsort(window_hashes)
    group_ids = np.cumsum(
        is_run_start(window_hashes[order]) | is_run_start(text_indices[order])
    )
    window_starts = window_starts[
        order[np.bincount(group_ids, is_verified[order])[group_ids] > 0]
    ]
    return range_coverage_mask(window_starts, window_starts + window, len(words))


def _remove_spans(
    texts: list[bytes], claims: pa.ListArray, window: int, single_spaces: bool
) -> tuple:
    n_words = TokenizedTexts(texts).counts
    n_removed = np.zeros(len(texts), np.int64)
    spans = [[] for _ in texts]
    rows = np.flatnonzero(claims.is_valid())
    candidate_texts = [texts[row] for row in rows]
    words = TokenizedTexts(candidate_texts)
    removal_mask = _build_removal_mask(
        candidate_texts, claims.take(rows), words, window
    )
    n_removed[rows] = words.sum_by_text(removal_mask)
    for row, text, first_word, count, offset in zip(
        rows, candidate_texts, words.firsts, words.counts, words.origins
    ):
        bounds = np.flatnonzero(
            np.diff(
                removal_mask[first_word : first_word + count],
                prepend=False,
                append=False,
            )
        )
        spans[row] = [
            (start, end - start) for start, end in bounds.reshape(-1, 2).tolist()
        ]
        splits = [
            0,
            *np.append(
                words.starts[first_word : first_word + count] - offset, len(text)
            )[bounds],
            len(text),
        ]
        deduplicated = b"".join(
            text[start:end] for start, end in zip(splits[0::2], splits[1::2])
        )
        texts[row] = deduplicated.rstrip() if count in bounds else deduplicated
    return (
        [b" ".join(text.split()) for text in texts] if single_spaces else texts,
        n_words,
        n_removed,
        spans,
    )


def remove_repeats(
    docs: DataFrame,
    window: int = 50,
    single_spaces: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller integer id.

    Adds ``n_words``, ``n_removed`` and ``removed_spans``, all measured in words. Words are split on ASCII whitespace
    and compared exactly. Duplicates are detected on the original input. The remaining text keeps its whitespace, unless
    ``single_spaces`` is set, in which case words are joined with a single space.

    All rows are retained, even if their text becomes empty. Null texts stay null and have zero words. Rows that share
    an id are not deduplicated against each other, and each is evaluated on its own text. Rows with a null id are
    excluded from matching. Texts are never truncated, and empty input produces empty output. Other columns pass
    through, unless an added column of the same name replaces them.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
    ).dropna()
    with scratch_tables(docs.sparkSession, "repeats") as store:
        edges = store(repeated_edges(texts, window))
        paths = store(nonbranching_paths(edges.filter("is_first"), window))
        spans = edges.join(
            store(_with_source_digests(texts, paths)), ["source", "colour", "node"]
        )
        span = F.struct("start", "n_words", "digest")
        candidates = materialize(
            spans.groupBy(F.col("copy").alias("id")).agg(
                F.collect_list(span).alias("claims")
            )
        )

    packed_df = docs.select(F.col(id_col).cast("long").alias("id"), pack_row()).join(
        candidates, "id", "left"
    )
    text = F.col("row")[text_col]
    schema = "kept binary, n_words long, n_removed long, removed_spans array<struct<start: long, n_words: long>>"
    cols = map_text_blocks(
        partial(_remove_spans, window=window, single_spaces=single_spaces),
        schema,
        text,
        "claims",
    )
    cols[text_col] = F.when(text.isNotNull(), cols.pop("kept").cast("string"))
    return unpack_row(packed_df, cols)
