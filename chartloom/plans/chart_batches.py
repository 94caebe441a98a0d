"""Flatten chart responses into the `chart_data` schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartloom.operators.keyed import union_all
from chartloom.sources import charts

ENTRY_KEY = ("track_name", "artist_name", "chart_name", "chart_date")
BATCH_ORDER = ("created_at", "response_id", "entry_no")

# Extra fields that each collector stores in additional_info, by endpoint.
BASIC_EXTRAS = {
    "itunes": ("genre", "release_date", "itunes_url"),
    "lastfm_global": ("playcount", "listeners", "lastfm_url"),
    "musicbrainz": ("release_date", "country", "musicbrainz_id"),
}
ENHANCED_EXTRAS = {
    "itunes": ("genre", "release_date", "itunes_url", "collection_price", "country"),
    "lastfm_global": ("playcount", "listeners", "period", "region"),
    "lastfm_country": ("playcount", "listeners", "region"),
    "musicbrainz": ("release_date", "musicbrainz_id", "status"),
}


def _additional_info_sql(endpoint: str) -> str:
    enhanced_fields = ", ".join(ENHANCED_EXTRAS[endpoint])
    basic_fields = ", ".join(BASIC_EXTRAS.get(endpoint, ENHANCED_EXTRAS[endpoint]))
    return f"if(collector = 'basic', to_json(struct({basic_fields})), to_json(struct({enhanced_fields})))"


def build_chart_batch(
    responses: DataFrame, endpoints: Sequence[str] = tuple(ENHANCED_EXTRAS)
) -> DataFrame:
    """Return the chart rows of the given endpoints, with provenance columns and without ids."""
    flatteners = {
        "itunes": charts.itunes_rows,
        "lastfm_global": charts.lastfm_global_rows,
        "lastfm_country": charts.lastfm_country_rows,
        "musicbrainz": charts.release_rows,
    }
    return union_all(
        flatteners[endpoint](responses).selectExpr(
            *ENTRY_KEY,
            "position",
            f"{_additional_info_sql(endpoint)} as additional_info",
            "fetched_at as created_at",
            "response_id",
            "entry_no",
        )
        for endpoint in endpoints
    )
