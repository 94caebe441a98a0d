"""Seeded generator of small test tables with ties, nulls, duplicates and malformed values.

All names and responses are synthetic, and the corrupted ones are intentional. The
vocabularies are tiny so that keys collide and near-duplicates form chains.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from chartloom.schemas import AUDIO_FEATURE_COLUMNS, SOCIAL_COUNT_COLUMNS
from tests.support import Tables

SONGS = [
    "Paper Lantern Tide",
    "Paper Lanterns",
    "Q",
    "Up",
    "abab abba baab",
    "Café Ümlaut™",
    "夜の電車 🎵",
    "Suite of Moths, " * 14,
]
CREDITS = [
    "Various Artists",
    "Loft Trio",
    "Mo & the Kites",
    "Ana ft. Béla x Cy",
    "İPEK ΟΔΟΣ",
    "DJ Feat featuring Z",
    "éfeat éft. Ft. A",
]
TITLE_ANNOTATIONS = [
    " (Official Video)",
    " [official  audio]",
    " (Club Remix)",
    " [Dub Version] - Topic",
    " (Remix 2020)",
    " (lyr(HD)ics)",
    " ((hd)4K)",
    " - official - topic",
    " (credit) (live)",
    " [a (b mix] c)",
    "\u2028 –",
    "\x1c\u00a0",
    " â€œLiveâ€",
    "â€™s",
]
DEGENERATE_NAMES = [
    "",
    "\xa0\u2028",
    " \u00a0",
    "(Official Video)",
    " — ",
    " - Topic",
    "!!!",
]
TITLE_TEMPLATES = [
    "{a} - {t}",
    '{a} "{t}" clip',
    "{a}: {t} (Live)",
    "{t} BY {a}",
    "{t}",
    "Official {a} — {t}: x",
    "{a}–{t} (a) [b]",
    '{a} " " {t}',
]
DURATIONS = [
    "PT3M5S",
    "PT45S",
    "PT3M",
    "PT1H2M9S",
    "P1DT2H",
    "P0D",
    "PT2M3.5S",
    "pt3m",
    "3:05",
    "PT",
    "PT5S\n",
    "",
    None,
]
COUNTS = [
    "12",
    " +7\t",
    "-3",
    "0012",
    "12.7",
    "1,204",
    "1.2M",
    "",
    "9" * 19,
    "10000000000",
    "\u00a05",
]
DAYS = [
    "2025-06-01",
    "2025-06-02",
    "2025-06-30",
    "2025-02-30",
    "0000-01-01",
    "2025-6-1",
    "2025-06-01 ",
    "",
    None,
]
RELEASE_DATES = [
    "2025-06-13",
    "2024-02",
    "1999",
    "0000",
    "2025-13",
    "2025-02-30",
    "soon",
    "",
]
GENRE_LISTS = [
    '["pop", "rap", "pop"]',
    '["rap", null]',
    '["Pop"]',
    '["jazz", "pop"]',
    "[]",
    '["pop"',
    '["pop"] x',
    "{}",
    "a; b",
    "",
    None,
]
ADDITIONAL_INFO_VALUES = [
    '{"genre": "Pop", "playcount": "12", "listeners": "-1"}',
    '{"region": null, "Genre": "x"}',
    '{"genre": "a", "genre": "b"}',
    '{"playcount": "99999999999999999999"}',
    "{}",
    '{"genre": "Po',
    "{'genre': 'Pop'}",
    '{"a": "b"} x',
    "[]",
    "null",
    " ",
    "",
    None,
    None,
]
MALFORMED_BODIES = [
    None,
    "",
    "[]",
    "null",
    "<html>",
    '{"items": [',
    "{} x",
    "{}{}",
    "{},{}",
    "{'items': []}",
    '{"a": NaN}',
    '{"a": 1,}',
    '{"a": "two\nlines"}',
    '{"error": 29}',
    '{"error": {}}',
    '{"error": ""}',
    '{"error": false}',
]
FETCH_TIMES = [
    datetime(2025, 5, 31, 23, 59, 59),
    datetime(2025, 6, 1),
    datetime(2025, 6, 2, 6),
    datetime(2025, 6, 30, 23),
    datetime(2025, 7, 1),
]


class EdgeCaseGenerator(Random):
    """Random generator of edge-case rows for the input tables."""

    def tables(self) -> Tables:
        return Tables(
            chart_payloads=self.landed(self.chart_requests()),
            video_payloads=self.landed(self.video_requests()),
            catalog_payloads=self.landed(self.catalog_requests()),
            chart_data=self.with_ids(self.chart_row() for _ in range(400)),
            youtube_videos=self.with_ids(
                self.video_row(index) for index in range(10, 130)
            ),
            artists=[self.artist_row(artist_id) for artist_id in range(1, 13)],
            tracks=[self.track_row(track_id) for track_id in range(1, 81)],
            audio_features=self.with_ids(
                dict(self.holes(self.audio()), track_id=track_id, created_at=None)
                for track_id in range(8, 84)
            ),
            chart_entries=self.with_ids(self.chart_entry() for _ in range(400)),
            social_readings=self.with_copies(
                [self.reading(index) for index in range(500)]
            ),
            popularity_labels=self.with_ids(
                {
                    (row["track_id"], row["label_date"]): row
                    for row in (self.label() for _ in range(300))
                }.values()
            ),
            predictions=self.with_ids(self.prediction() for _ in range(200)),
        )

    def chance(self, probability):
        return self.random() < probability

    def holes(self, row):
        return {
            name: None if self.chance(0.15) else value for name, value in row.items()
        }

    def with_ids(self, rows):
        rows = list(rows)
        return [
            dict(row, id=row_id)
            for row, row_id in zip(
                rows, self.sample(range(-20, 3 * len(rows)), len(rows))
            )
        ]

    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def misspelled(self, name):
        while self.chance(0.4):
            index = self.randrange(len(name) + 1)
            name = (
                name[:index]
                + self.choice(["", "a", "b", "e "])
                + name[index + self.randrange(2) :]
            )
        return name.upper() if self.chance(0.1) else name

    def song(self):
        if self.chance(0.05):
            return self.choice(DEGENERATE_NAMES)
        return self.misspelled(self.choice(SONGS)) + (
            self.choice(TITLE_ANNOTATIONS) if self.chance(0.3) else ""
        )

    def credit(self):
        if self.chance(0.05):
            return self.choice(DEGENERATE_NAMES)
        return (
            CREDITS[0]
            if self.chance(0.35)
            else self.misspelled(self.choice(CREDITS))
            + self.choice(["", "", " -TOPIC"])
        )

    def day(self):
        return date(2025, 6, 30) - timedelta(
            self.choice([0, 1, 6, 7, 12, 13, 14, 30, 31, 40, 44, 90, 91, 365, 366, -2])
        )

    def track_id(self):
        return 7 if self.chance(0.3) else self.randint(1, 84)

    def several(self, factory, max_count=6):
        return [factory() for _ in range(self.randint(0, max_count))]

    def thinned(self, value):
        """Return a copy of a JSON value with a few members randomly dropped or set to null."""
        if isinstance(value, dict):
            return {
                key: self.thinned(child)
                for key, child in value.items()
                if not self.chance(0.012)
            }
        if isinstance(value, list):
            return [
                None if self.chance(0.015) else self.thinned(child) for child in value
            ]
        return None if self.chance(0.012) else value

    def landed(self, requests):
        attempts = [
            request for request in requests for _ in range(self.choice([1, 2, 2]))
        ]
        rows = []
        for response_id, (request, make_payload) in zip(
            self.sample(range(10_000), len(attempts)), attempts
        ):
            body = json.dumps(
                self.thinned(make_payload()) | self.choice([{}, {"error": None}]),
                indent=self.choice([None, 1]),
            )
            fetched_at = self.choice(FETCH_TIMES)
            rows.append(
                dict(
                    request,
                    response_id=response_id,
                    fetched_at=fetched_at,
                    landed_at=fetched_at
                    + timedelta(seconds=self.choice([-0.5, 0, 1.999, 90_000.5])),
                    http_status=(
                        self.choice([None, 400, 503])
                        if self.chance(0.04)
                        else self.choice([200, 399])
                    ),
                    body=self.choice(MALFORMED_BODIES) if self.chance(0.07) else body,
                )
            )
        return self.with_copies(rows)

    def chart_requests(self):
        def make_names():
            return (
                (self.song(), self.credit())
                if self.chance(0.5)
                else (self.choice(SONGS[:3]), CREDITS[0])
            )

        def make_itunes_entry():
            genres = self.several(lambda: {"name": "Pop"}, 2)
            return dict(
                zip(("name", "artistName"), make_names()),
                genres=genres,
                releaseDate="2025",
                url="u",
                collectionPrice="1.29",
            )

        def make_lastfm_track():
            track_name, artist_name = make_names()
            rank = self.choice(COUNTS) if self.chance(0.1) else "4"
            return {
                "name": track_name,
                "artist": {"name": artist_name},
                "@attr": {"rank": rank},
                "playcount": "5",
                "url": "ü",
            }

        def make_release():
            credits = self.several(lambda: {"artist": {"name": make_names()[1]}}, 2)
            return {
                "id": "r",
                "title": make_names()[0],
                "date": "2024",
                "status": "Official",
                "artist-credit": credits,
            }

        endpoints = {
            "itunes": (
                ["us", "se", "straße"],
                lambda: {"feed": {"results": self.several(make_itunes_entry)}},
            ),
            "lastfm_global": (
                ["7day", ""],
                lambda: {"tracks": {"track": self.several(make_lastfm_track)}},
            ),
            "lastfm_country": (
                ["New  Zealand"],
                lambda: {"tracks": {"track": self.several(make_lastfm_track)}},
            ),
            "musicbrainz": (
                ["date:2024", "other"],
                lambda: {"releases": self.several(make_release)},
            ),
            "unknown": (["x"], dict),
        }
        for run_id, collector in enumerate(["basic", "enhanced"] * 3):
            for endpoint, (arguments, make_payload) in endpoints.items():
                for argument in arguments:
                    limit = self.choice([50, 100, 200])
                    yield (
                        dict(
                            run_id=run_id,
                            collector=collector,
                            endpoint=endpoint,
                            request_arg=argument,
                            request_limit=limit,
                        ),
                        make_payload,
                    )

    def video_title(self):
        return self.choice(TITLE_TEMPLATES).format(a=self.credit(), t=self.song())

    def video_requests(self):
        def make_video_id():
            return (
                self.choice(["", "V11"])
                if self.chance(0.1)
                else f"v{self.randrange(5, 17)}"
            )

        def make_video_details():
            snippet = dict(
                title=self.video_title(),
                channelTitle=self.credit(),
                channelId=self.choice(["c1", "c2", "c3", ""]),
                publishedAt="2025-01-01T00:00:00Z",
                description="🎵é" * self.choice([0, 3, 251]),
                tags=self.several(self.song, 2),
                categoryId="10",
                thumbnails={"high": {"url": "t"}},
            )
            counts = {
                f"{metric}Count": self.choice(COUNTS)
                for metric in ("view", "like", "comment")
            }
            return dict(
                id=make_video_id(),
                snippet=snippet,
                statistics=counts,
                contentDetails={"duration": self.choice(DURATIONS)},
            )

        endpoints = {
            "trending": (["US", "GB", "NO"], lambda: {"id": make_video_id()}),
            "search": (["pop", ""], lambda: {"id": {"videoId": make_video_id()}}),
            "channels": (
                ["c1", "c2", ""],
                lambda: {"statistics": {"subscriberCount": self.choice(COUNTS)}},
            ),
            "videos": (["v1,v2", ",v3,,", ""], make_video_details),
            "playlists": (["p"], dict),
        }
        for run_id, collector in enumerate(["basic", "enhanced"] * 2):
            for endpoint, (arguments, make_item) in endpoints.items():
                for argument in arguments:
                    request = dict(
                        run_id=run_id,
                        collector=collector,
                        endpoint=endpoint,
                        request_arg=argument,
                    )
                    yield request, lambda make_item=make_item: {
                        "items": self.several(make_item, 5)
                    }

    def artist_identity(self):
        name = self.choice(["Band {}", "BÁND {}!"]).format(self.randint(9, 30))
        return {
            "id": (
                self.choice([None, ""])
                if self.chance(0.1)
                else f"a{self.randint(9, 30)}"
            ),
            "name": name,
        }

    def audio(self):
        features = {
            name: self.choice([0.0, 0.25, self.random()])
            for name, dtype in AUDIO_FEATURE_COLUMNS.items()
            if dtype == "double"
        }
        return dict(
            features,
            tempo=self.choice([0.0, 60.0, 90.0, 120.0, 180.0]),
            key_signature=3,
            mode=1,
            time_signature=4,
        )

    def catalog_requests(self):
        def make_track_id():
            return f"t{self.randint(60, 110)}"

        def make_track():
            return dict(
                id="" if self.chance(0.03) else make_track_id(),
                name=self.song(),
                popularity=self.choice([0, 70, 71, 99]),
                duration_ms=self.randrange(300_000),
                explicit=self.chance(0.5),
                preview_url="p",
                external_urls={"web": "w"},
                album=dict(
                    name="Album",
                    release_date=self.choice(RELEASE_DATES),
                    album_type="single",
                ),
                artists=self.several(self.artist_identity, 5),
            )

        def make_artist():
            details = dict(
                followers={"total": self.randrange(999)},
                popularity=self.randrange(100),
                external_urls={"web": "w"},
            )
            return (
                self.artist_identity()
                | details
                | dict(
                    genres=self.several(lambda: "pop", 2),
                    images=self.several(lambda: {"url": "i"}, 1),
                )
            )

        def make_playlist():
            return {
                "id": f"p{self.randrange(4)}",
                "name": self.choice(["TOP 50", "Laptop Beats", "Viral", "Sleep"]),
            }

        def make_search_payload():
            return {"tracks": {"items": self.several(make_track)}}

        markets = ["US", "JP", "GB", "BR", "AT"]
        endpoints = {
            "featured": (
                markets,
                lambda: {"playlists": {"items": self.several(make_playlist, 5)}},
            ),
            "playlist_tracks": (
                [f"p{n}" for n in range(4)],
                lambda: {"items": self.several(lambda: {"track": make_track()}, 24)},
            ),
            "popular_search": (markets, make_search_payload),
            "search": (["pop", ""], make_search_payload),
            "new_releases": (
                markets,
                lambda: {
                    "albums": {
                        "items": self.several(
                            lambda: {"id": f"b{self.randrange(4)}"}, 3
                        )
                    }
                },
            ),
            "album_tracks": (
                [f"b{n}" for n in range(4)],
                lambda: {
                    "items": self.several(lambda: {"id": f"t{self.randrange(8)}"}, 3)
                },
            ),
            "track": ([f"t{n}" for n in range(8)], make_track),
            "artist": ([f"a{n}" for n in range(9, 24)], make_artist),
            "audio_features": (
                ["x"],
                lambda: {
                    "audio_features": self.several(
                        lambda: dict(self.audio(), id=make_track_id(), key=5), 25
                    )
                },
            ),
        }
        for run_id in range(4):
            for endpoint, (arguments, make_payload) in endpoints.items():
                for argument in arguments:
                    yield dict(
                        run_id=run_id, endpoint=endpoint, request_arg=argument
                    ), make_payload

    def chart_row(self):
        row = dict(
            position=self.randrange(4),
            chart_name=self.choice(
                ["iTunes Top 100 US", "Last.fm New  Zealand Top 50", ""]
            ),
            chart_date=self.choice(DAYS[:3] + DAYS),
            additional_info=self.choice(ADDITIONAL_INFO_VALUES),
            created_at=self.choice(FETCH_TIMES),
        )
        return dict(self.holes(row), track_name=self.song(), artist_name=self.credit())

    def video_row(self, index):
        row = dict(
            channel_title=self.credit(),
            channel_id="c1",
            published_at=self.choice(["", "2024-05-01T10:00:00Z"]),
            view_count=self.choice([0, 5, 9_999_999_999, 10_000_000_000]),
            like_count=self.randrange(3),
            comment_count=1,
            subscriber_count=9,
            duration=self.choice(DURATIONS),
            description="",
            tags=self.choice(GENRE_LISTS),
            category_id="10",
            thumbnail_url="t",
            collected_at=datetime(2030, 1, 1),
        )
        return dict(self.holes(row), video_id=f"v{index}", title=self.video_title())

    def artist_row(self, artist_id):
        many_genres = json.dumps(["pop", *(f"genre {n}" for n in range(artist_id + 6))])
        row = dict(
            spotify_id=f"a{21 - artist_id}",
            followers=self.randrange(10_000),
            popularity=self.randrange(101),
            genres=(
                many_genres
                if artist_id in (3, 4)
                else self.choice(GENRE_LISTS[:4] + GENRE_LISTS)
            ),
            image_url="i",
            external_urls="{}",
            created_at=FETCH_TIMES[0],
            updated_at=FETCH_TIMES[0],
        )
        normalized_name = {1: "various artists", 2: "loft trio", 3: ""}.get(
            artist_id, f"band {artist_id}"
        )
        return dict(
            self.holes(row),
            id=artist_id,
            name=CREDITS[(artist_id - 1) % len(CREDITS)],
            normalized_name=normalized_name,
        )

    def track_row(self, track_id):
        row = dict(
            album_name="Album",
            release_date=self.day(),
            duration_ms=self.randrange(300_000),
            explicit=self.chance(0.3),
            popularity=self.choice([0, 70, 71]),
            preview_url="p",
            external_urls="{}",
            created_at=self.choice(FETCH_TIMES),
            updated_at=FETCH_TIMES[0],
        )
        names = dict(
            name=self.song(),
            normalized_name=self.choice(
                ["paper lanterns", "q", "up", "cafe umlautTM", ""]
            ),
        )
        artist_id = 1 if self.chance(0.3) else self.randint(1, 14)
        return dict(
            self.holes(row),
            id=track_id,
            spotify_id=f"t{track_id}",
            artist_id=artist_id,
            **names,
        )

    def chart_entry(self):
        row = dict(
            region_code="US",
            chart_type="x",
            streams=self.choice([0, 400_000, 1_000_000]),
            created_at=None,
        )
        required_fields = dict(
            chart_name=self.choice("AB"),
            position=self.randint(1, 9),
            chart_date=self.day(),
        )
        return dict(self.holes(row), track_id=self.track_id(), **required_fields)

    def reading(self, reading_id):
        row = {
            column: self.choice([0, 10, self.randrange(10_000)])
            for column in SOCIAL_COUNT_COLUMNS
        }
        row.update(
            platform_track_id="x",
            engagement_rate=0.5,
            additional_data=self.choice(ADDITIONAL_INFO_VALUES),
        )
        return dict(
            self.holes(row),
            reading_id=reading_id,
            track_id=self.track_id(),
            platform=self.choice(["tiktok", "youtube", "TikTok"]),
            collected_date=self.day(),
            created_at=self.choice(FETCH_TIMES)
            - timedelta(microseconds=self.randrange(2)),
        )

    def label(self):
        row = dict.fromkeys(
            (
                "streams_first_week",
                "streams_first_month",
                "peak_chart_position",
                "chart_weeks",
            ),
            self.randrange(99),
        )
        row.update(
            popularity_score=100 * self.random(), label_criteria="x", created_at=None
        )
        return dict(
            self.holes(row),
            track_id=self.track_id(),
            label_date=self.day(),
            is_hit=self.chance(0.3),
        )

    def prediction(self):
        row = dict(
            predicted_probability=self.choice([0.0, 0.5, 0.5, 1.0, self.random()]),
            predicted_value=1.0,
            confidence_score=0.5,
            feature_importances="{}",
            actual_outcome=self.choice([True, False, None]),
            created_at=None,
        )
        model = dict(
            model_name="m",
            model_version=(
                self.choice(["1.1", "1.10"])
                if self.chance(0.9)
                else str(self.randrange(9))
            ),
        )
        return dict(
            self.holes(row),
            track_id=self.track_id(),
            prediction_date=self.day(),
            **model,
        )
