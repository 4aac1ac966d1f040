"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards of a few megabytes and builds a word-level suffix array per shard. Every
suffix of every benchmark item is binary-searched in every shard, extending the prefix one word at a time. A corpus
suffix that leaves the search range at a given depth matches exactly that many words, which yields all maximal exact
matches and their positions. The corpus is never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthframe.llm.arrays import (
    run_ids_from_lengths,
    concat_ranges,
    find_runs,
    stable_argsort,
)
from growthframe.llm.blocks import as_bytes, to_list_array, map_text_blocks
from growthframe.llm.rows import unpack_row, pack_row
from growthframe.llm.words import LOWER_CASE_NO_PUNCTUATION, TokenizedTexts
from growthframe.runtime import materialize

# Marks text boundaries and words outside the benchmark vocabulary. Matches never span this token.
SENTINEL_TOKEN = 0
# Every benchmark item is searched once per shard, so shards are larger than other blocks to amortize the cost.
SHARD_BYTES = 4 << 20

_MATCHES = (
    "array<struct<start: long, n_words: long, item_id: string, item_start: long>>"
)


def _tokens(
    words: TokenizedTexts, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return all texts as one sentinel-delimited array of token ids, along with each text's start offset."""
    tokens = np.full(len(words) + len(words.counts) + 1, SENTINEL_TOKEN, np.int64)
    token_ids = pc.index_in(words.strings(), vocabulary).fill_null(-1).to_numpy() + 1
    tokens[np.arange(len(words)) + run_ids_from_lengths(words.counts) + 1] = token_ids
    return tokens, words.firsts + np.arange(len(words.counts)) + 1


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the positions of all non-sentinel tokens, sorted by their suffix up to the next sentinel.

    Uses prefix doubling: each pass sorts only the suffixes that are still tied, by the ranks of their two halves.
    """
    sentinels = np.flatnonzero(tokens == SENTINEL_TOKEN)
    suffix_lengths = np.repeat(sentinels, np.diff(sentinels, prepend=-1)) - np.arange(
        len(tokens)
    )
    suffixes = np.flatnonzero(tokens != SENTINEL_TOKEN)
    rank = np.zeros_like(tokens)
    slots = np.arange(len(suffixes))
    keys = tokens[suffixes]
    depth = 1
    while len(slots):
        order = stable_argsort(keys)
        tied = suffixes[slots] = suffixes[slots[order]]
        starts, sizes = find_runs(keys[order])
        rank[tied] = np.repeat(slots[starts] + 1, sizes)
        still_tied = np.repeat(sizes > 1, sizes) & (suffix_lengths[tied] >= depth)
        slots, tied = slots[still_tied], tied[still_tied]
        keys = rank[tied] * len(tokens) + rank[tied + depth]
        depth *= 2
    return suffixes


def _lower_bound(
    tokens: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
):
    """Binary-search each range ``[low, high)`` of ``suffixes`` for the first suffix whose token is >= its target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        below = tokens[suffixes[middle]] < targets[active]
        low[active[below]], high[active[~below]] = middle[below] + 1, middle[~below]
        active = active[low[active] < high[active]]
    return low


class BenchmarkBlock:
    """A block of tokenized benchmark items to search for in corpus shards."""

    def __init__(self, ids: pa.Array, texts: list[bytes], window: int):
        words = TokenizedTexts(texts, LOWER_CASE_NO_PUNCTUATION)
        self._ids = ids
        self._vocabulary = words.strings().unique()
        self._tokens, self._origins = _tokens(words, self._vocabulary)
        min_lengths = np.clip(words.counts, 1, window)
        n_suffixes = words.counts - min_lengths + 1
        self._suffixes = concat_ranges(self._origins, n_suffixes)
        self._shortest = np.repeat(min_lengths, n_suffixes)

    def _longest_matches(self, tokens: np.ndarray) -> Iterator[np.ndarray]:
        """Yield maximal matches as rows of (shard position, length, benchmark position)."""
        suffixes = build_suffix_array(tokens)
        queries = self._suffixes
        min_len = self._shortest
        depth = 0
        low = np.zeros_like(queries)
        high = np.full_like(queries, len(suffixes))
        while len(queries):
            targets = self._tokens[queries + depth]
            first = _lower_bound(tokens[depth:], suffixes, low, high, targets)
            end = _lower_bound(
                tokens[depth:],
                suffixes,
                first,
                high,
                targets + (targets != SENTINEL_TOKEN),
            )
            ending = np.flatnonzero((depth >= min_len) & (end - first < high - low))
            for start, stop in ((low, first), (end, high)) if len(ending) else ():
                sizes = stop[ending] - start[ending]
                pos = suffixes[concat_ranges(start[ending], sizes)]
                item_pos = np.repeat(queries[ending], sizes)
                is_left_maximal = (tokens[pos - 1] != self._tokens[item_pos - 1]) | (
                    tokens[pos - 1] == SENTINEL_TOKEN
                )
                yield np.column_stack([pos, np.full_like(pos, depth), item_pos])[
                    is_left_maximal
                ]
            active = first < end
            queries = queries[active]
            min_len = min_len[active]
            low = first[active]
            high = end[active]
            depth = depth + 1

    def search(self, shard: list[bytes]) -> tuple[np.ndarray, pa.Array]:
        """Return the word count and benchmark matches for each text in the shard."""
        words = TokenizedTexts(shard, LOWER_CASE_NO_PUNCTUATION)
        tokens, offsets = _tokens(words, self._vocabulary)
        match_rows = np.concatenate(
            [np.empty((0, 3), np.int64), *self._longest_matches(tokens)]
        )
        pos, length, item_pos = match_rows[np.argsort(match_rows[:, 0])].T
        text = np.searchsorted(offsets, pos, "right") - 1
        item = np.searchsorted(self._origins, item_pos, "right") - 1
        fields = [
            pos - offsets[text],
            length,
            self._ids.take(item),
            item_pos - self._origins[item],
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["start", "n_words", "item_id", "item_start"]
        )
        return words.counts, to_list_array(
            matches, np.bincount(text, minlength=len(shard))
        )


def _iter_benchmark_blocks(
    items: DataFrame, window: int, block_bytes: int
) -> Iterator[BenchmarkBlock]:
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )
    for block_id in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        yield BenchmarkBlock(
            block["item_id"].combine_chunks(), as_bytes(block["text"]), window
        )


def _count_matched_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start position."""

    def merge(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["start"] + match["n_words"])
        return F.struct(
            end.alias("end"),
            (acc["n"] + end - F.greatest(acc["end"], match["start"])).alias("n"),
        )

    return F.aggregate(matches, F.expr("struct(0L AS end, 0L AS n)"), merge)["n"]


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int, text_col: str
) -> DataFrame:
    """Return each input row as a ``row`` struct, with ``n_words``, ``matches`` and the matched word count ``n_hit``."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    df = docs.select(pack_row(), F.array().cast(_MATCHES).alias("matches"))
    for block_id, block in enumerate(
        _iter_benchmark_blocks(items, window, block_bytes)
    ):
        # Materialize the previous pass so that only one benchmark block is in memory at a time.
        df = materialize(df) if block_id else df
        schema = f"n_words long, matches {_MATCHES}"
        match_cols = map_text_blocks(
            block.search, schema, F.col("row")[text_col], max_bytes=SHARD_BYTES
        )
        df = df.select(
            "row",
            match_cols["n_words"],
            F.concat("matches", match_cols["matches"]).alias("matches"),
        )
    return df.withColumn("matches", F.sort_array("matches")).withColumn(
        "n_hit", _count_matched_words(F.col("matches"))
    )


def _is_contaminated(min_overlap: float) -> Column:
    return (F.col("n_hit") > 0) & (F.try_divide("n_hit", "n_words") >= min_overlap)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_overlap: float = 0.05,
    block_bytes: int = 4 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Add columns describing each text's overlap with the ``(item_id, text)`` items in ``benchmark``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. ``matches`` lists every
    maximal exact match of at least ``window`` words, or of an entire shorter item, with its position in the text and
    in the item. ``longest_match`` is the maximum match length, ``n_hit`` is how many of the ``n_words`` are covered by
    a match, and ``items`` holds the distinct matched ids as sorted strings. A text is ``contaminated`` if it has a
    match and ``n_hit / n_words`` is at least ``min_overlap``.

    The benchmark is sent to tasks in blocks of about ``block_bytes``, with one corpus pass per block. Texts and items
    that are null or have no words never match. Items are deduplicated, and an item with a null id counts toward
    ``n_hit`` but is omitted from ``items``. Each row is evaluated independently on its full text. An empty benchmark
    yields no matches, and empty input yields empty output. Other columns are preserved unless an added column has the
    same name.
    """
    output_cols = {
        **{name: F.col(name) for name in ("n_words", "n_hit", "matches")},
        "items": F.sort_array(F.array_distinct(F.array_compact("matches.item_id"))),
        "longest_match": F.zeroifnull(F.array_max("matches.n_words")),
        "contaminated": _is_contaminated(min_overlap),
    }
    return unpack_row(
        _find_benchmark_matches(docs, benchmark, window, block_bytes, text_col),
        output_cols,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_overlap: float = 0.05,
    block_bytes: int = 4 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated and return the rest unchanged."""
    return (
        _find_benchmark_matches(docs, benchmark, window, block_bytes, text_col)
        .filter(~_is_contaminated(min_overlap))
        .select("row.*")
    )
