"""Input tables sampled from small sets of edge-case values, so that ties and duplicates are common.

All names, text and malformed JSON lines here are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from playmart.sources.sql import EVENT_KEYS

NAN = float("nan")
NEW_YEAR_MS = 1_735_689_600_000
MINUTE_MS = 60_000
DAY_MS = 86_400_000

TITLES = [
    "Alpha",
    "alpha",
    " Alpha ",
    "Béta",
    "Béta",
    "Gamma  Ray",
    "Gamma Ray",
    "[Intro]",
    "",
]
LATE_TITLES = ["Delta", "Epsilon", "😀", "～"]
NAMES = ["Ann", "ANN ", "Bo", "Cy", "Di", "Éa", "éa", "", "n" * 301]
SONG_IDS = [f"s{number}" for number in range(14)]
ARTIST_IDS = [f"a{number}" for number in range(25)]
USER_AGENTS = [
    "A/1 (Desk; x) B",
    '"A/1 ( Phone )"',
    "A/1 (;)",
    "A/1 (open",
    "plain",
    "A ((x) y)",
]
PAGES = ["NextSong"] * 8 + ["nextsong", "Home", "Upgrade", "Submit Upgrade"]
PAGES += ["Thumbs Up", "Thumbs Down"]

# Offsets at and around the thresholds for skips, ratings, visits and hours.
OFFSETS_MS = [
    0,
    1,
    999,
    29_999,
    30_000,
    10 * MINUTE_MS,
    10 * MINUTE_MS + 1,
    30 * MINUTE_MS,
    60 * MINUTE_MS + 1,
    -1,
]
START_TIMES_MS = [
    NEW_YEAR_MS + days * DAY_MS for days in (-35, -28, -9, -7, -2, -1, 0, 5)
] + [0, -DAY_MS]


class RandomDataGenerator(random.Random):
    def one(self, *values, null=0.06):
        return None if self.random() < null else self.choice(values)

    def instant(self) -> int:
        return self.choice(START_TIMES_MS) + self.choice(OFFSETS_MS)

    def event(self, null=0.06) -> dict:
        def choose(*values):
            return self.one(*values, null=null)

        oversized_locations = ["é" * 101] if null else []
        return dict(
            artist=choose(*NAMES[:-1]),
            auth=choose("Logged In", "Guest"),
            first_name=choose("Al", "Bea", "Bea", "", "é" * 25, "é" * 26),
            gender=choose(*"FFFFMMMMé"),
            item_in_session=choose(-1, 0, 1, 2, 5, 6, 70_000, 200_000),
            last_name=choose("Xu", "Yi"),
            length=choose(
                0.0, -1.0, 0.5, 30.0, 100.0, 150.0, 3600.0, 86400.0, 86400.5, NAN
            ),
            level=choose("free", "free", "paid", "paid", "Paid"),
            location=choose(
                *["Here", "There", "", "é" * 100] * 3, *oversized_locations
            ),
            method=choose("GET", "PUT"),
            page=choose(*PAGES),
            registration=choose(1.5e12, 0.0),
            session_id=choose(*range(-1, 12), 2**53, 2**53 + 1),
            song=choose(*TITLES[0 if null else 1 :], *LATE_TITLES, "Unknown"),
            status=choose(200, 399, 400, 500),
            ts=choose(self.instant()),
            user_id=self.one(*range(-1, 40), 2**40, null=0.2),
            user_agent=choose(*USER_AGENTS),
        )

    def song(self, titles) -> dict:
        title = self.one(*titles)
        oversized_ids = ["x" * 31] * 4 if title in (TITLES[0], LATE_TITLES[0]) else []
        return dict(
            num_songs=self.one(1),
            artist_id=self.one(*ARTIST_IDS, *oversized_ids),
            artist_latitude=self.one(-90.0, -0.5, 0.0, 4.99, 90.0, 91.0, NAN, null=0.2),
            artist_longitude=self.one(-180.0, 5.0, 180.0, 181.0, null=0.2),
            artist_location=self.one("Here", "There", "", "l" * 201, null=0.2),
            artist_name=self.one(*NAMES, *ARTIST_IDS),
            song_id=self.one(*SONG_IDS, *oversized_ids),
            title=title,
            duration=self.one(50.0, 100.0, 100.25, 200.0, NAN),
            year=self.one(-5, 0, 5, 1999, 2000),
        )

    def songplay(self, index: int) -> dict:
        return self.event(null=0) | dict(
            songplay_id=3 * index - 6,
            start_time=self.instant(),
            song_id=self.one(*SONG_IDS, "gone", "😀", "～", null=0.2),
            artist_id=self.one(*ARTIST_IDS, "gone", null=0.2),
        )

    def line(self, record: dict) -> str:
        record = {key: value for key, value in record.items() if value == value}
        if self.random() < 0.4:
            fuzz_value = self.one(
                "", "7", "-7", " 7", "x", 1.5, 3e9, 2**63, True, [1], {"a": 1}, "{}"
            )
            record[self.choice([*record, "Title", "extra key"])] = fuzz_value
        text = json.dumps(record, ensure_ascii=self.random() < 0.5)
        malformed = [
            "",
            " \t",
            text[:-9],
            text + text,
            text + ",",
            f"[{text}]",
            "null",
            "7",
            "plain",
        ]
        return self.choice(malformed + [f" {text} \r"]) if self.random() < 0.2 else text

    def lines(self, directory: str, records: list[dict]) -> list[dict]:
        return [
            dict(
                file_path=f"{directory}/{n // 8}/{n // 2}.json",
                line_no=n % 2 + 1,
                line=self.line(row),
            )
            for n, row in enumerate(records)
        ]

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.sample(rows, len(rows) // 10)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = RandomDataGenerator(seed)
    arrival_time = datetime(2025, 1, 2, 3, 4, 5, 678_999)
    raw_events = [
        {EVENT_KEYS[name][0]: x for name, x in generator.event().items()}
        for _ in range(300)
    ]
    event_lines = generator.lines("log_data", raw_events)
    first_file_size = sum(len(row["line"].encode()) + 1 for row in event_lines[:2])
    sizes = {
        "log_data/0/0.json": first_file_size,
        "log_data/0/1.json": 1,
        "log_data/": 0,
        "song_data": 4,
    }
    sizes |= {
        "/rooted": 1,
        "log_data/_x": 2,
        "song_data/a b/.é": 3,
        "song_data//0": 0,
        "Other/x/": 9,
    }
    return dict(
        staging_events=generator.with_repeats([generator.event() for _ in range(900)]),
        staging_songs=generator.with_repeats(
            [generator.song(TITLES) for _ in range(40)]
        ),
        stored_songplays=[generator.songplay(index) for index in range(400)],
        # Only batches 2 and 7 contain no plays that the fact table rejects.
        event_batches=generator.with_repeats(
            [
                generator.event(null_rate)
                | dict(
                    batch_no=batch_no, delivered_at=arrival_time + timedelta(batch_no)
                )
                for batch_no, null_rate in ((0, 0.06), (2, 0), (7, 0))
                for _ in range(250)
            ]
        ),
        song_batches=generator.with_repeats(
            [
                generator.song(TITLES + LATE_TITLES) | dict(batch_no=batch_no)
                for batch_no in (-1, 2, 7)
                for _ in range(15)
            ]
        ),
        event_lines=event_lines,
        song_lines=generator.lines(
            "song_data", [generator.song(TITLES) for _ in range(60)]
        ),
        bucket_objects=[(key, size, arrival_time) for key, size in sizes.items()],
    )
