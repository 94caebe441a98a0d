"""Pure-Python reference implementations of the text normalization and parsing rules."""

import json
import re
import unicodedata
from datetime import date

# These word lists deliberately duplicate the library's, so tests catch a change to either copy.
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
VARIANT_WORDS = ("version", "edit", "mix")
FEATURING_REPLACEMENTS = {"ft.": "feat.", "ft ": "feat. ", "featuring": "feat."}
COLLABORATION_REPLACEMENTS = {" & ": " and ", " vs ": " vs. ", " x ": " feat. "}
MOJIBAKE_REPLACEMENTS = {"â€™": "'", "â€œ": '"', "â€": '"'}
NON_ARTIST_WORDS = ("official", "music", "video", "audio", "lyrics", "hd", "4k")


def normalize_text(text):
    return " ".join(unicodedata.normalize("NFKD", text or "").split())


def _strip_variants(text, opening, closing):
    result = ""
    while opening in text and closing in text[text.index(opening) :]:
        prefix, _, rest = text.partition(opening)
        content, _, text = rest.partition(closing)
        result += (
            prefix
            if content.lower().endswith(VARIANT_WORDS)
            else prefix + opening + content + closing
        )
    return result + text


def title(text):
    text = normalize_text(text)
    for annotation in VIDEO_ANNOTATIONS + VIDEO_SUFFIXES:
        pattern = re.escape(annotation).replace("\\ ", " +") + (
            "$" if annotation in VIDEO_SUFFIXES else ""
        )
        text = re.sub("(?i)" + pattern, "", text)
    return normalize_text(
        _strip_variants(_strip_variants(text, "[", "]"), "(", ")")
    ).strip(" -–—")


def _follows_word_char(text, index):
    prev_char = text[index - 1 : index] if index else " "
    return (
        prev_char.isalnum()
        or prev_char == "_"
        or unicodedata.category(prev_char).startswith("M")
    )


def credit(text, whole_words=False):
    text = normalize_text(text)
    for variant, replacement in (
        FEATURING_REPLACEMENTS | COLLABORATION_REPLACEMENTS
    ).items():
        needs_word_boundary = whole_words and variant in FEATURING_REPLACEMENTS
        for match in reversed(list(re.finditer(re.escape(variant), text))):
            if not (needs_word_boundary and _follows_word_char(text, match.start())):
                text = text[: match.start()] + replacement + text[match.end() :]
    return re.sub(
        r"(?i)(?<!\w)feat(?!\w)\.?", "feat.", re.sub("(?i) *- *topic$", "", text)
    ).strip()


def match_key(text):
    decomposed = unicodedata.normalize("NFKD", (text or "").lower())
    return " ".join(
        "".join(
            c for c in decomposed if c.isalnum() or c.isspace() or c in "_-.&'"
        ).split()
    )


def ungarbled(text):
    for mojibake, replacement in MOJIBAKE_REPLACEMENTS.items():
        text = text and text.replace(mojibake, replacement)
    return text


def _split_on_separator(text, separator, suffix_pattern):
    """Split into two parts around `separator`, leaving a remainder that matches `suffix_pattern`.

    Prefer the shortest first part, then the shortest second part. Return None if no split matches.
    """
    for sep_start in range(1, len(text)):
        for sep_end in range(len(text), sep_start, -1):
            if re.fullmatch(separator, text[sep_start:sep_end]):
                for suffix_start in range(sep_end + 1, len(text) + 1):
                    if re.fullmatch(suffix_pattern, text[suffix_start:]):
                        return (
                            text[:sep_start].strip(),
                            text[sep_end:suffix_start].strip(),
                        )
    return None


def split(text, artist_after_by=False):
    annotation_pattern = r"( *\(.*\))?"
    title_patterns = [
        (" *[-–—] *", annotation_pattern + r"( *\[.*\])?"),
        (' *" *', ' *".*'),
        (" *: *", annotation_pattern),
        ("(?i) +by +", annotation_pattern),
    ]
    for form, (separator, suffix_pattern) in enumerate(title_patterns, start=1):
        parts = re.search(separator, text) and _split_on_separator(
            text, separator, suffix_pattern
        )
        if parts:
            artist, track = reversed(parts) if artist_after_by and form == 4 else parts
            if all(word not in artist.lower() for word in NON_ARTIST_WORDS):
                return form, artist, track
    return None, None, text


def parse_json(text, expected_type):
    """Parse strict JSON, returning None if it is invalid or not of `expected_type`."""
    try:
        value = json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, expected_type) else None


def parse_bigint(text):
    value = int(text) if re.fullmatch(r"\s*[+-]?[0-9]+\s*", text or "") else None
    return value if value is not None and -(2**63) <= value < 2**63 else None


def day(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text or "")
            else None
        )
    except ValueError:
        return None


def parse_duration_seconds(text, include_days_and_hours):
    if include_days_and_hours:
        match = re.fullmatch(r"P(\d+D)?(T(\d+H)?(\d+M)?(\d+S)?)?", text or "")
    else:
        match = re.match(r"PT(\d+M)?(\d+S)?", text or "")
    seconds_per_unit = {"D": 86_400, "H": 3_600, "M": 60, "S": 1}
    return (
        sum(
            int(n) * seconds_per_unit[unit]
            for n, unit in re.findall(r"(\d+)(\D)", match[0])
        )
        if match
        else 0
    )
