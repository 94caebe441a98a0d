"""Cleaning and normalisation of titles and artist credits.

Spark has no Unicode normalisation, so NFKD uses a UDF backed by an Arrow compute kernel.
Everything else is a built-in expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    trim,
    when,
)
from pyspark.sql.types import StringType

from chartloom.session import register_module_by_value

register_module_by_value(__name__)

# Annotations (anywhere in a title) and suffixes added by video sites, in removal order.
VIDEO_ANNOTATIONS = (
    "(official music video)",
    "(official video)",
    "(official audio)",
    "[official music video]",
    "[official video]",
    "[official audio]",
    "(music video)",
    "(audio only)",
    "(lyric video)",
    "(lyrics)",
    "(hd)",
    "(4k)",
    "(remastered)",
)
VIDEO_SUFFIXES = (" - topic", " - official")

# Bracketed text ending in one of these words identifies a track variant.
VARIANT_WORDS = ("version", "edit", "mix")

# Featured-artist and collaboration separators mapped to their canonical forms, applied in order.
GUEST_CREDITS = {"ft.": "feat.", "ft ": "feat. ", "featuring": "feat."}
JOINT_CREDITS = {" & ": " and ", " vs ": " vs. ", " x ": " feat. "}

# UTF-8 curly quotes incorrectly decoded as Windows-1252, mapped to straight quotes.
MOJIBAKE_QUOTES = {"â€™": "'", "â€œ": '"', "â€": '"'}

# Explicit classes: Java's \s omits the four ASCII separators and its \w matches combining marks.
_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"
_WORD = r"\p{L}\p{N}_"

# Credits without any of these markers need no rewriting. The lookahead skips most characters.
_CREDIT_MARKERS = (*GUEST_CREDITS, *JOINT_CREDITS, "feat", "-")
_CREDIT_PATTERN = "(?i)(?=[{}])(?:{})".format(
    re.escape("".join(sorted({marker[0] for marker in _CREDIT_MARKERS}))),
    "|".join(map(re.escape, _CREDIT_MARKERS)),
)


@arrow_udf(StringType())
def nfkd(texts: pa.Array) -> pa.Array:
    """Apply Unicode compatibility decomposition (NFKD)."""
    return pc.utf8_normalize(texts, "NFKD")


def contains_any(text: Column | str, words: Iterable[str]) -> Column:
    """Check whether the lowercased text contains any of `words` as a substring."""
    return regexp_like(lower(text), lit("|".join(map(re.escape, words))))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse consecutive Unicode whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, f"[{_SPACE}]+", " "))


def repair_quotes(text: Column | str) -> Column:
    """Replace mojibake quotes with straight quotes. Must run before NFKD decomposes them."""
    for mojibake, replacement in MOJIBAKE_QUOTES.items():
        text = replace(text, lit(mojibake), lit(replacement))
    return text


def clean_text(text: Column | str) -> Column:
    """Normalise to NFKD and collapse whitespace, treating null as the empty string."""
    return collapse_whitespace(nfkd(coalesce(text, lit(""))))


def _phrase_pattern(note: str) -> str:
    return " +".join(map(re.escape, note.split(" ")))


def strip_annotations(cleaned: Column | str) -> Column:
    """Remove video annotations and bracketed variant labels from the result of `clean_text`."""
    patterns = [
        *map(_phrase_pattern, VIDEO_ANNOTATIONS),
        *(_phrase_pattern(suffix) + "$" for suffix in VIDEO_SUFFIXES),
    ]
    stripped = cleaned
    for pattern in patterns:
        stripped = regexp_replace(stripped, "(?iu)" + pattern, "")
    for opening, closing in ("[]", "()"):
        # Capture and preserve other bracketed text so that the regex does not rescan it.
        bracket_pattern = rf"\{opening}[^\{closing}]*+"
        variant_pattern = rf"{bracket_pattern}(?<={'|'.join(VARIANT_WORDS)})\{closing}"
        stripped = regexp_replace(
            stripped, f"(?iu){variant_pattern}|({bracket_pattern})", "$1"
        )
    stripped = regexp_replace(stripped, "  +", " ")
    may_have_annotation = regexp_like(cleaned, lit(r"[(\[-]"))
    return btrim(coalesce(when(may_have_annotation, stripped), cleaned), lit(" -–—"))


def clean_track_title(title: Column | str) -> Column:
    """Clean a track title and strip video annotations and variant labels, preserving case."""
    return strip_annotations(clean_text(title))


def _negative_lookbehind(char_class: str) -> str:
    # Java measures lookbehind in UTF-16 code units, and a surrogate pair takes two.
    return f"(?<![{char_class}]{{1,2}})"


def clean_artist_name(name: Column | str, whole_words: bool = False) -> Column:
    """Standardise "feat." and "and" in an artist credit, and remove any "- Topic" suffix.

    By default, featured-artist markers are replaced even inside a word ("Loft Trio" becomes
    "Lofeat. Trio") for compatibility with existing datasets. Set `whole_words` to replace
    them only at the start of a word.
    """
    name = cleaned = clean_text(name)
    word_start = _negative_lookbehind(_WORD + r"\p{M}") if whole_words else ""
    for marker, replacement in GUEST_CREDITS.items():
        name = regexp_replace(name, word_start + re.escape(marker), replacement)
    for marker, replacement in JOINT_CREDITS.items():
        name = replace(name, lit(marker), lit(replacement))
    name = regexp_replace(name, "(?iu) *- *topic$", "")
    feat_pattern = rf"(?=[fF]){_negative_lookbehind(_WORD)}(?i:feat)(?![{_WORD}])\.?"
    name = trim(regexp_replace(name, feat_pattern, "feat."))
    has_credit_marker = regexp_like(cleaned, lit(_CREDIT_PATTERN))
    return coalesce(when(has_credit_marker, name), cleaned)


def match_key(name: Column | str) -> Column:
    """Build a name's catalogue match key: lowercase, without accents or special characters."""
    decomposed = nfkd(lower(coalesce(name, lit(""))))
    return collapse_whitespace(
        regexp_replace(decomposed, rf"[^{_WORD}{_SPACE}\-.'&]", "")
    )
