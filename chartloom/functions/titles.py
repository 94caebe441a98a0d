"""Extraction of artist and track names from video titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, regexp_extract, struct, trim, when

from chartloom.functions.text import contains_any

# Common formats of a cleaned title, in priority order.
DASH_PATTERN = r"^(.+?) *[-–—] *(.+?)(?: *\(.*\))?(?: *\[.*\])?$"
QUOTE_PATTERN = r'^(.+?) *" *(.+?) *"'
COLON_PATTERN = r"^(.+?) *: *(.+?)(?: *\(.*\))?$"
BY_PATTERN = r"(?i)^(.+?) +by +(.+?)(?: *\(.*\))?$"
TITLE_PATTERNS = (DASH_PATTERN, QUOTE_PATTERN, COLON_PATTERN, BY_PATTERN)

# Keywords indicating that a title segment describes the upload rather than an artist.
NON_ARTIST_KEYWORDS = ("official", "music", "video", "audio", "lyrics", "hd", "4k")


def split_title(title: Column | str, artist_after_by: bool = False) -> Column:
    """Return a struct (form, artist, track) from the first matching pattern, or null.

    `form` is the pattern's 1-based index. By default, the first capture group is always treated
    as the artist, for compatibility with existing datasets. Set `artist_after_by` to parse
    "Song by Artist" correctly.
    """
    candidates = []
    for pattern_id, pattern in enumerate(TITLE_PATTERNS, start=1):
        first, second = (
            trim(regexp_extract(title, pattern, group)) for group in (1, 2)
        )
        should_swap = artist_after_by and pattern == BY_PATTERN
        artist, track = (second, first) if should_swap else (first, second)
        is_match = (first != "") & ~contains_any(artist, NON_ARTIST_KEYWORDS)
        parsed = struct(
            expr(f"{pattern_id}L as form"), artist.alias("artist"), track.alias("track")
        )
        candidates.append(when(is_match, parsed))
    return coalesce(*candidates)
