"""Configurable thresholds and time periods used by the jobs."""

from __future__ import annotations

import json
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    """Business parameters, with defaults that can be overridden individually from JSON."""

    similarity_threshold: float = 0.85

    daily_quota: int = 10_000
    chart_tracks_per_market: int = 30
    high_popularity: int = 70
    baseline_records: int = 220

    keep_predictions_days: int = 365
    keep_social_days: int = 90
    social_interval_hours: int = 6

    hit_percentile: int = 95
    min_streams_for_hit: int = 1_000_000

    min_days_since_release: int = 1
    max_days_since_release: int = 30
    test_share: float = 0.2
    validation_share: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.similarity_threshold <= 1:
            raise ValueError("similarity_threshold must be above 0 and at most 1")
        if not 0 < self.hit_percentile <= 100:
            raise ValueError("hit_percentile must be above 0 and at most 100")
        if not (0 <= self.test_share < 1 and 0 <= self.validation_share < 1):
            raise ValueError(
                "test_share and validation_share must be at least 0 and below 1"
            )
        if self.social_interval_hours <= 0 or 24 % self.social_interval_hours:
            raise ValueError("social_interval_hours must divide a day")
        if self.daily_quota <= 0 or self.baseline_records <= 0:
            raise ValueError("daily_quota and baseline_records must be positive")

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse settings from a JSON object; unknown keys raise a TypeError."""
        return cls(**json.loads(text))


DEFAULTS = Settings()
