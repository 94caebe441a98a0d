"""Extract chart rows from iTunes, Last.fm and MusicBrainz responses.

Every `responses` argument is the output of `parse_chart_responses`. If any entry is missing
its track or artist name, the whole list is treated as incomplete and produces no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, forall, isnotnull, lit, when

from chartloom.functions.parsing import parse_integer
from chartloom.sources.responses import FETCH_DAY_EXPR, parse, parse_in_place, usable

ENHANCED_STORE_LIMIT = 100
INCOMPLETE_LIST = "incomplete_list"

_LASTFM_CHART_SCHEMA = """tracks struct<track: array<struct<
    name: string, artist: struct<name: string>, `@attr`: struct<rank: string>,
    playcount: string, listeners: string, url: string>>>"""

RESPONSE_SCHEMAS = {
    "itunes": """feed struct<results: array<struct<
        name: string, artistName: string, genres: array<struct<name: string>>,
        releaseDate: string, url: string, collectionPrice: string>>>""",
    "lastfm_global": _LASTFM_CHART_SCHEMA,
    "lastfm_country": _LASTFM_CHART_SCHEMA,
    "musicbrainz": """releases array<struct<
        id: string, title: string, date: string, status: string, country: string,
        `artist-credit`: array<struct<artist: struct<name: string>>>>>""",
}

# Path to each endpoint's entry array, and the predicate every entry `e` must satisfy.
_ENTRY_ARRAY_PATHS = {
    "itunes": "itunes.feed.results",
    "lastfm_global": "lastfm_global.tracks.track",
    "lastfm_country": "lastfm_country.tracks.track",
    "musicbrainz": "musicbrainz.releases",
}
_HAS_NAMES_PREDICATES = {
    "itunes": "e.name is not null and e.artistName is not null",
    "lastfm_global": "e.name is not null and e.artist.name is not null",
    "lastfm_country": "e.name is not null and e.artist.name is not null",
    "musicbrainz": """coalesce(array_size(e.`artist-credit`), 0) = 0
        or (e.title is not null and get(e.`artist-credit`, 0).artist.name is not null)""",
}

_LASTFM_COUNT_EXPRS = (
    "coalesce(entry.playcount, '0') as playcount",
    "coalesce(entry.listeners, '0') as listeners",
)


def parse_chart_responses(payloads: DataFrame, in_place: bool = False) -> DataFrame:
    """Validate, parse and deduplicate the responses in `chart_payloads`.

    `in_place` runs a job eagerly, but avoids a full shuffle when all parsed bodies are needed.
    """
    return (parse_in_place if in_place else parse)(payloads, RESPONSE_SCHEMAS)


def _rank(entry: Column) -> Column:
    return parse_integer(coalesce(entry["@attr"]["rank"], lit("0")))


def _is_complete(endpoint: str) -> Column:
    is_complete = expr(
        f"forall({_ENTRY_ARRAY_PATHS[endpoint]}, e -> {_HAS_NAMES_PREDICATES[endpoint]})"
    )
    if endpoint == "lastfm_global":
        is_complete &= forall(
            _ENTRY_ARRAY_PATHS[endpoint], lambda entry: isnotnull(_rank(entry))
        )
    return is_complete


def mark_incomplete(responses: DataFrame) -> DataFrame:
    """Set `verdict` to `INCOMPLETE_LIST` for usable responses with an incomplete entry list."""
    is_incomplete = expr("verdict = 'usable'") & ~coalesce(
        *map(_is_complete, _ENTRY_ARRAY_PATHS)
    )
    return responses.withColumn(
        "verdict", coalesce(when(is_incomplete, INCOMPLETE_LIST), "verdict")
    )


def _entries(responses: DataFrame, endpoint: str) -> DataFrame:
    """Explode the endpoint's complete lists into rows with `entry` and `entry_no` columns."""
    complete_responses = usable(responses, endpoint).filter(_is_complete(endpoint))
    exploded = complete_responses.selectExpr(
        "*", f"posexplode({_ENTRY_ARRAY_PATHS[endpoint]}) as (place, entry)"
    )
    return exploded.selectExpr("*", "place + 1L as entry_no", "place + 1L as position")


def _select_chart_columns(
    entries: DataFrame,
    track_expr: str,
    artist_expr: str,
    chart_expr: str,
    *extra_exprs: str,
) -> DataFrame:
    return entries.selectExpr(
        "response_id",
        "entry_no",
        "collector",
        "fetched_at",
        "position",
        f"{track_expr} as track_name",
        f"{artist_expr} as artist_name",
        f"{chart_expr} as chart_name",
        f"{FETCH_DAY_EXPR} as chart_date",
        *extra_exprs,
    )


def itunes_rows(responses: DataFrame) -> DataFrame:
    """Return iTunes chart rows, ranked by list order.

    The enhanced collector requests at most `ENHANCED_STORE_LIMIT` entries. The limit only
    affects the chart name; the list is never truncated.
    """
    capped_limit_expr = f"least(request_limit, {ENHANCED_STORE_LIMIT})"
    chart_size_expr = f"if(collector = 'enhanced', {capped_limit_expr}, request_limit)"
    return _select_chart_columns(
        _entries(responses, "itunes"),
        "entry.name",
        "entry.artistName",
        f"concat('iTunes Top ', {chart_size_expr}, ' ', upper(request_arg))",
        "coalesce(get(entry.genres, 0).name, '') as genre",
        "coalesce(entry.releaseDate, '') as release_date",
        "coalesce(entry.url, '') as itunes_url",
        "coalesce(entry.collectionPrice, '') as collection_price",
        "request_arg as country",
    )


def lastfm_global_rows(responses: DataFrame) -> DataFrame:
    """Return global Last.fm chart rows with the rank reported by the service, or 0 if missing."""
    entries = _entries(responses, "lastfm_global")
    chart_prefix_expr = "if(collector = 'basic', 'Last.fm Top ', 'Last.fm Global Top ')"
    return _select_chart_columns(
        entries.withColumn("position", _rank(col("entry"))),
        "entry.name",
        "entry.artist.name",
        f"concat({chart_prefix_expr}, request_limit, ' (', request_arg, ')')",
        *_LASTFM_COUNT_EXPRS,
        "coalesce(entry.url, '') as lastfm_url",
        "request_arg as period",
        "'global' as region",
    )


def lastfm_country_rows(responses: DataFrame) -> DataFrame:
    """Return per-country Last.fm chart rows, ranked by list order."""
    return _select_chart_columns(
        _entries(responses, "lastfm_country"),
        "entry.name",
        "entry.artist.name",
        "concat('Last.fm ', request_arg, ' Top 50')",
        *_LASTFM_COUNT_EXPRS,
        "replace(lower(request_arg), ' ', '_') as region",
    )


def release_rows(responses: DataFrame) -> DataFrame:
    """Return MusicBrainz releases. Those without an artist credit are dropped, leaving rank gaps."""
    entries = _entries(responses, "musicbrainz")
    return _select_chart_columns(
        entries.filter("array_size(entry.`artist-credit`) > 0"),
        "entry.title",
        "get(entry.`artist-credit`, 0).artist.name",
        """case when collector = 'basic' then 'MusicBrainz Popular Releases'
                when contains(request_arg, '2024') then 'MusicBrainz Recent Releases (2024)'
                else 'MusicBrainz Recent Releases (2023)' end""",
        "coalesce(entry.date, '') as release_date",
        "coalesce(entry.country, '') as country",
        "coalesce(entry.id, '') as musicbrainz_id",
        "coalesce(entry.status, '') as status",
    )
