"""Operators for the table page and its user actions: search, autocomplete, reset and download.

``tables`` is always the union of both growth tables, keyed by ``level`` and ``entity``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthframe.defaults import DEFAULT_SCOPE, Scope
from growthframe.functions.display import (
    as_of_label,
    entity_link,
    format_metric,
    page_title,
    table_kind,
)
from growthframe.functions.names import normalize_case
from growthframe.operators.calendar import latest_snapshot
from growthframe.operators.growth import leaderboard_order
from growthframe.operators.joins import semi_join, null_safe_join
from growthframe.operators.ordering import with_preceding_max, with_row_number
from growthframe.operators.rollup import aggregate_growth_table_totals
from growthframe.schemas import ENTITY_KEYS, GROWTH_COLUMNS

# Decimal places for each metric displayed on the page.
DISPLAY_DECIMALS = {
    "current_day": 0,
    "new_cases": 0,
    "peak_new": 0,
    "since_peak_new": 0,
    "growth_rate": 2,
    "growth_factor": 2,
    "growth_rate_week": 2,
    "growth_factor_week": 2,
}

# Display headings. The ``entity`` heading depends on the table, and ``current_day`` uses the caption.
NAME_HEADINGS = {"country": "Country/Region", "locale": "Province/State"}
HEADINGS = {
    "new_cases": "New Cases Current Day",
    "peak_new": "Peak New Cases",
    "since_peak_new": "Days Since Peak",
    "growth_rate": "Daily Growth Rate",
    "growth_factor": "Daily Growth Factor",
    "growth_rate_week": "Weekly Growth Rate",
    "growth_factor_week": "Weekly Growth Factor",
    "charts_page": "Link to Charts",
}

TABLE_KINDS = tuple(NAME_HEADINGS)

# A view is keyed by its table and case-normalized search term. A null term means the table is unfiltered.
VIEW_KEYS = ("table_kind", "view_term")


def table_page(tables: DataFrame, as_of: Column) -> DataFrame:
    """Build the page's rows with per-table row numbers, formatted metrics, chart links and a caption."""
    level, entity = map(F.col, ENTITY_KEYS)
    display_rows = tables.select(
        table_kind(level).alias("table_kind"), *ENTITY_KEYS, *DISPLAY_DECIMALS
    )
    return with_row_number(
        display_rows, ["table_kind"], leaderboard_order(), "row_no"
    ).select(
        *ENTITY_KEYS,
        F.col("row_no").cast("int"),
        *(
            format_metric(name, decimals).alias(name)
            for name, decimals in DISPLAY_DECIMALS.items()
        ),
        entity_link(level, entity).alias("charts_page"),
        page_title(entity).alias("link_text"),
        as_of_label(as_of).alias("caption"),
    )


def search_entity(table: DataFrame, term: str | None, key: str = "entity") -> DataFrame:
    """Return the rows where ``key`` equals ``term``, ignoring case. A ``None`` term returns the unfiltered table."""
    return (
        table
        if term is None
        else table.filter(normalize_case(key) == normalize_case(F.lit(term)))
    )


def build_table_view(page: DataFrame, kind: str, term: str | None = None) -> DataFrame:
    """Return one table from ``table_page``, filtered by ``term``, sorted and renamed to its display headings."""
    caption = page.select("caption").first().caption
    headings = {"entity": NAME_HEADINGS[kind], "current_day": caption, **HEADINGS}
    rows = search_entity(page.filter(table_kind(F.col("level")) == kind), term)
    return rows.orderBy("row_no").select(*headings).withColumnsRenamed(headings)


def _with_search_keys(tables: DataFrame) -> DataFrame:
    """Add the view keys that match a search for each row's entity name."""
    return tables.withColumns(
        {
            "table_kind": table_kind(F.col("level")),
            "view_term": normalize_case("entity"),
        }
    )


def _explode_views(tables: DataFrame) -> DataFrame:
    """Explode each row into two: one for its search view and one for the unfiltered view."""
    return _with_search_keys(tables).withColumn(
        "view_term", F.explode(F.array("view_term", F.lit(None)))
    )


def get_search_results(tables: DataFrame, actions: DataFrame) -> DataFrame:
    """Return the display metrics of the rows matched by each logged search."""
    searches = (
        actions.filter((F.col("action_kind") == "search") & F.col("term").isNotNull())
        .select("action_id", "table_kind", normalize_case("term").alias("view_term"))
        .distinct()
    )
    return null_safe_join(
        searches, _with_search_keys(tables), VIEW_KEYS, "inner"
    ).select("action_id", *ENTITY_KEYS, *DISPLAY_DECIMALS)


def get_listed_entities(panel: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the ``level`` and ``entity`` keys of both growth tables, which depend only on the latest snapshot."""
    return aggregate_growth_table_totals(latest_snapshot(panel), scope).select(
        *ENTITY_KEYS
    )


def get_downloads_with_filters(actions: DataFrame) -> DataFrame:
    """Return each download with its table's active ``filter_term``, which is null before any search or after a reset.

    Crawler visits can be arbitrarily long, so the latest search is forward-filled in chunks.
    """
    kind = F.col("action_kind")
    table_actions = actions.filter(
        F.col("table_kind").isin(*TABLE_KINDS)
        & kind.isin("search", "reset", "download")
    )
    distinct_actions = table_actions.select(
        "action_id", "visit_id", "acted_at", "table_kind", "action_kind", "term"
    ).distinct()
    sort_keys = ["acted_at", "action_id"]
    filter_state = F.when(
        kind != "download",
        F.struct(*sort_keys, F.when(kind == "search", F.col("term")).alias("term")),
    )
    return (
        with_preceding_max(
            distinct_actions,
            ["visit_id", "table_kind"],
            sort_keys,
            filter_state,
            "in_force",
        )
        .filter(kind == "download")
        .select(
            "action_id",
            "visit_id",
            "table_kind",
            F.col("in_force.term").alias("filter_term"),
        )
    )


def _with_view_term(downloads: DataFrame) -> DataFrame:
    return downloads.withColumn("view_term", normalize_case("filter_term"))


def with_download_row_counts(downloads: DataFrame, entities: DataFrame) -> DataFrame:
    """Add ``n_rows``, the number of listed ``entities`` in each download's view."""
    row_counts = (
        _explode_views(entities).groupBy(*VIEW_KEYS).agg(F.count("*").alias("n_rows"))
    )
    return (
        null_safe_join(_with_view_term(downloads), row_counts, VIEW_KEYS)
        .drop("view_term")
        .fillna({"n_rows": 0})
    )


def get_downloaded_views(downloads: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the rows of each view downloaded at least once, with all data columns and the chart link."""
    rows = semi_join(
        _explode_views(tables),
        _with_view_term(downloads).select(*VIEW_KEYS).distinct(),
        VIEW_KEYS,
    )
    link = entity_link(F.col("level"), F.col("entity"))
    return rows.select(
        *VIEW_KEYS, *ENTITY_KEYS, *GROWTH_COLUMNS, link.alias("charts_page")
    )


def completion_terms(entities: DataFrame) -> DataFrame:
    """Build each table's autocomplete vocabulary: every distinct name, once in original case and once lowercased."""
    names = entities.select(
        table_kind(F.col("level")).alias("table_kind"), "entity"
    ).distinct()
    return names.select(
        "table_kind",
        F.explode(F.array("entity", normalize_case("entity"))).alias("term"),
    )


def suggestions(
    vocabulary: DataFrame, actions: DataFrame, limit: int = 10, min_length: int = 2
) -> DataFrame:
    """Return the match count and the first ``limit`` completions for each distinct typed prefix.

    Terms are exploded into prefixes so that prefix matching becomes an equi-join. Both the count and the top-N are
    reduced map-side, which avoids skew when most names share a prefix.
    """
    prefix_keys = ["table_kind", "term"]
    typed_prefixes = (
        actions.filter(
            (F.col("action_kind") == "type") & (F.length("term") >= min_length)
        )
        .groupBy(*prefix_keys)
        .agg(F.count_distinct("action_id").alias("n_typed"))
    )
    term_prefixes = (
        vocabulary.filter(F.length("term") >= min_length)
        .select("table_kind", F.col("term").alias("completion"))
        .distinct()
        .withColumn(
            "length", F.explode(F.sequence(F.lit(min_length), F.length("completion")))
        )
        .select(
            "table_kind", F.left("completion", "length").alias("term"), "completion"
        )
    )
    matches = semi_join(term_prefixes, typed_prefixes, prefix_keys)
    match_counts = matches.groupBy(*prefix_keys).agg(F.count("*").alias("n_matches"))
    top_matches = (
        matches.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*prefix_keys).orderBy("completion")),
        )
        .filter(F.col("place") <= limit)
        .groupBy(*prefix_keys)
        .agg(F.sort_array(F.collect_list("completion")).alias("suggestions"))
    )
    return (
        typed_prefixes.join(match_counts, prefix_keys, "left")
        .join(top_matches, prefix_keys, "left")
        .fillna({"n_matches": 0})
        .withColumn(
            "suggestions", F.coalesce("suggestions", F.array().cast("array<string>"))
        )
    )
