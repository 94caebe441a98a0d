"""Point-in-time track features. Events after the feature date are excluded."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chartloom.operators.as_of import lookup_as_of
from chartloom.operators.keyed import last_by_key, lookup_join
from chartloom.operators.staging import stage
from chartloom.plans import social
from chartloom.plans.competition import artist_genres, release_competition
from chartloom.session import run_concurrently

# Minimum tempo of each class in beats per minute, fastest class first.
TEMPO_CLASSES = {"very_fast": 150, "fast": 120, "moderate": 90, "slow": 0}

FEATURE_KEY = ["track_id", "feature_date"]


def feature_dates(tracks: DataFrame, labels: DataFrame, as_of: date) -> DataFrame:
    """Return a row per track for `as_of` and each label date, with its artist and release date."""
    tracks = tracks.selectExpr("id as track_id", "artist_id", "release_date")
    label_dates = labels.filter(f"label_date != date '{as_of}'").selectExpr(
        "track_id", "label_date as feature_date"
    )
    as_of_rows = tracks.selectExpr("*", f"date '{as_of}' as feature_date")
    return as_of_rows.unionByName(tracks.join(label_dates.distinct(), "track_id"))


def with_timing_features(track_dates: DataFrame) -> DataFrame:
    """Add the days since release, the release weekday (Monday is 0) and the release month."""
    return track_dates.selectExpr(
        "*",
        "bigint(datediff(feature_date, release_date)) as days_since_release",
        "bigint(weekday(release_date)) as release_day_of_week",
        "bigint(month(release_date)) as release_month",
    )


def with_artist_features(
    track_dates: DataFrame, tracks: DataFrame, artists: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add the artist's counts of followers, genres and other tracks already labelled as hits."""
    hits = (
        labels.filter("is_hit")
        .groupBy("track_id")
        .agg(expr("date_add(min(label_date), 1) as known_from"))
    )
    cumulative_hits = (
        tracks.selectExpr("id as track_id", "artist_id")
        .join(hits, "track_id")
        .groupBy("artist_id", expr("known_from as feature_date"))
        .count()
        .selectExpr(
            "artist_id",
            "feature_date",
            "sum(count) over (partition by artist_id order by feature_date) as hits",
        )
    )
    hits_as_of = lookup_as_of(
        track_dates, cumulative_hits, ["artist_id"], "feature_date"
    )
    profiles = artist_genres(artists).selectExpr(
        "artist_id",
        "followers as artist_follower_count",
        "double(size(genres)) as artist_genre_diversity",
    )
    artist_features = hits_as_of.join(profiles, "artist_id", "left")
    with_own_hit = track_dates.join(hits, "track_id", "left")
    return lookup_join(
        with_own_hit, artist_features, ["artist_id", "feature_date"]
    ).selectExpr(
        "* except (hits, known_from)",
        "coalesce(hits, 0) - if(known_from <= feature_date, 1, 0) as artist_past_hits",
    )


def social_features(track_dates: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each row's key with the track's latest growth rates and buzz score as of that date."""
    history = social.daily_track_buzz(social.daily_metrics(readings)).selectExpr(
        "track_id",
        "collected_date as feature_date",
        "buzz_score",
        *(f"{platform}_growth" for platform in social.GROWTH_PLATFORMS),
    )
    return lookup_as_of(track_dates, history, ["track_id"], "feature_date").selectExpr(
        *FEATURE_KEY,
        *(
            f"{platform}_growth.rate as {platform}_growth_rate"
            for platform in social.GROWTH_PLATFORMS
        ),
        "buzz_score as social_buzz_score",
    )


def audio_combinations(audio: DataFrame) -> DataFrame:
    """Derive each row's energy-valence ratio, danceability-energy product and tempo category."""
    when_clauses = " ".join(
        f"when tempo >= {min_tempo} then '{name}'"
        for name, min_tempo in TEMPO_CLASSES.items()
    )
    return audio.selectExpr(
        "track_id",
        "try_divide(energy, valence) as energy_valence_ratio",
        "danceability * energy as danceability_energy_product",
        f"if(tempo > 0, case {when_clauses} end, null) as tempo_category",
    )


def engineered_features(
    tracks: DataFrame,
    artists: DataFrame,
    audio: DataFrame,
    labels: DataFrame,
    readings: DataFrame,
    as_of: date,
) -> DataFrame:
    """Compute all feature groups for every row of `feature_dates`."""
    track_dates, competition = run_concurrently(
        tracks.sparkSession,
        lambda: stage(feature_dates(tracks, labels, as_of)),
        lambda: release_competition(tracks, artists),
    )
    audio_inputs = audio.select(
        "track_id", "id", "energy", "valence", "danceability", "tempo"
    )
    track_features = competition.join(
        audio_combinations(last_by_key(audio_inputs, ["track_id"], ["id"])),
        "track_id",
        "left",
    )
    return (
        with_artist_features(with_timing_features(track_dates), tracks, artists, labels)
        .join(track_features, "track_id")
        .join(social_features(track_dates, readings), FEATURE_KEY)
        .drop("artist_id", "release_date")
    )
