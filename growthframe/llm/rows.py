"""Row keys, struct packing and sampling for corpora with arbitrary schemas and null or duplicate ids."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthframe.operators.joins import key_hash, null_safe_join

_SAMPLING_RESOLUTION = 1 << 53


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a compact, non-null key that distinguishes rows with the same id but different ``content_cols`` values."""
    return F.struct(F.col(id_col).alias("id"), key_hash(content_cols).alias("content"))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, new_cols: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and add ``new_cols``, replacing any existing columns with the same name."""
    new_names = {name.lower(): name for name in new_cols}
    row_cols = {
        new_names.get(name.lower(), name): F.col("row")[name]
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(column.alias(name) for name, column in {**row_cols, **new_cols}.items())
    )


def sample_ids(
    ids: DataFrame, limit: int, group_cols: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Sample the ``limit`` distinct non-null ``id`` values with the smallest hashes in each ``group_cols`` group.

    Each group is prefiltered to slightly more than ``limit`` ids so that no task has to sort an entire group.
    """
    ids = ids.select(*group_cols, "id").dropna(subset="id").distinct()
    id_hash = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(_SAMPLING_RESOLUTION))

    def is_candidate(n_ids: Column | int) -> Column:
        return id_hash / _SAMPLING_RESOLUTION * n_ids < 1.2 * limit + 100

    if not group_cols:
        return ids.filter(is_candidate(ids.count())).orderBy(id_hash, "id").limit(limit)
    candidates = null_safe_join(
        ids, ids.groupBy(*group_cols).count(), group_cols
    ).filter(is_candidate(F.col("count")))
    ranked = candidates.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(id_hash, "id")),
    )
    return ranked.filter(F.col("rank") <= limit).select(*group_cols, "id")
