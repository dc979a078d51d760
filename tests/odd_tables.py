"""Generate small input tables that cover the edge cases of every rule.

All data is synthetic, and much of the text is deliberately malformed. Values are sampled from
short lists, so ties and duplicates are common. The data is skewed: one hot plate accounts for
a third of each table.
"""

import math
from datetime import UTC, date, datetime, timedelta, timezone
from random import Random

from tests.builders import TICK, at, camera_messages, build_feed_payload, passage

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
NO_DELAY = timedelta(0)

# Event times are clustered around the cutoff of the simulated restart.
RESTART = datetime(2024, 2, 24, 8, tzinfo=UTC)

# IDs are not in road order, two cameras share a position, and camera 8 has no readings.
CAMERAS = [
    (7, -41.0, 170.0, 10.0, 100),
    (156, -41.1, 170.1, 12.5, 110),
    (3, -41.2, 170.3, 30.0, 90),
    (40, -41.2, 170.3, 30.0, 90),
    (5, -41.5, 170.4, 31.25, 110),
    (8, -41.9, 170.9, 95.0, 0),
]
ROAD_CAMERA_IDS = [7, 156, 3, 40, 5]

HOT_PLATE = "AOA 1"
PLATES = [
    "aoa 1",
    " AOA 1",
    "AOA-1",
    "",
    " ",
    'Q"\\\n',
    "Ünï 🚗",
    "Ａ 1",
    "B 2",
    "b2",
    "C 3",
]
PLATES += [f"P {number}" for number in range(25)]

SPEEDS = [5.0, 60.5, 89.9, 90.0, 100.0, 110.0, 110.1, 123.4, 150.0, 151.3, 263.7, 999.9]
INVALID_SPEEDS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.0]
TRAVEL_TIMES = [37 * TICK, 0.7 * MINUTE, MINUTE, 7 * MINUTE, 10 * MINUTE] * 2
TRAVEL_TIMES += [
    NO_DELAY,
    10 * MINUTE + TICK,
    -MINUTE,
    -10 * MINUTE,
    30 * MINUTE,
    30 * MINUTE + TICK,
]
DELAYS = [NO_DELAY, 0.1 * MINUTE] * 8 + [
    3 * HOUR,
    24 * HOUR,
    24 * HOUR + TICK,
    -TICK,
    -30 * HOUR,
]

VALID_TIMESTAMPS = [
    "2020-02-29T00:00:00",
    "2020-02-29T00:00:00.000Z",
    "2021-06-01T23:59:59.999999",
]
VALID_TIMESTAMPS += [
    "2024-01-31T18:00:00Z",
    "2024-01-31T18:00:00.000001",
    "1969-12-31T23:59:59.5",
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "2021-02-29T00:00:00",
    "2021-06-01",
    "2021-06-01 10:00:00",
]
INVALID_TIMESTAMPS += [
    "2021-06-01T24:00:00",
    "2021-06-01T10:00:00+02:00",
    " 2022-06-01T10:00:00 ",
]


class _RandomDataGenerator(Random):
    def mostly(
        self, default: object, alternatives: list, probability: float = 0.1
    ) -> object:
        return self.choice(alternatives) if self.random() < probability else default

    def plate(self) -> str:
        return self.mostly(self.choice(PLATES), [HOT_PLATE], 1 / 3)

    def speed(self) -> float | None:
        return self.mostly(self.choice(SPEEDS), INVALID_SPEEDS, 0.15)

    def camera(self) -> int | None:
        return self.mostly(self.choice(ROAD_CAMERA_IDS), [None, 999])

    def file_time(self) -> str | None:
        return self.mostly(self.choice(VALID_TIMESTAMPS), INVALID_TIMESTAMPS, 0.2)

    def damaged(self, payload: str) -> str | None:
        return self.mostly(
            payload, [None, "", payload[:-1], payload + "}", f"[{payload}]", "7"]
        )


def _json_number(speed: float | None) -> object:
    return speed if speed is None or math.isfinite(speed) else str(speed)


def _generate_passages(rng: _RandomDataGenerator) -> list[dict]:
    rows = []
    for _ in range(300):
        plate = rng.mostly(rng.plate(), [None], 0.03)
        offset_hours = rng.choice([-56, -32, -8, -1, 0, 3, 16, 40])
        event_time = RESTART + offset_hours * HOUR + rng.randint(-4, 4) * 5 * MINUTE
        for feed, camera_id in zip("ABCAB", ROAD_CAMERA_IDS[rng.randrange(3) :]):
            reading = passage(
                plate,
                rng.mostly(feed, ["D", "a"], 0.03),
                rng.mostly(event_time, [None], 0.02),
                rng.speed(),
                camera_id=rng.mostly(camera_id, [None, 999], 0.06),
                batch_id=rng.mostly(offset_hours, range(-60, 60)),
                sent_at=rng.mostly(event_time + rng.choice(DELAYS), [None], 0.02),
            )
            resent = {**reading, "sent_at": event_time + rng.choice(DELAYS)}
            second_trigger = {
                **reading,
                "event_id": "again",
                "speed_reading": rng.speed(),
            }
            rows += [
                reading,
                *rng.mostly([], [[reading] * 3, [resent], [second_trigger]], 0.2),
            ]
            event_time += rng.choice(TRAVEL_TIMES)
    rng.shuffle(rows)
    return rows


def _generate_camera_messages(rng: _RandomDataGenerator) -> list[dict]:
    sent_rows = [row for row in _generate_passages(rng) if row["sent_at"]]
    for row in sent_rows:
        tz = timezone(rng.choice([0, 8, -3.5]) * HOUR)
        row["passed_at"] = row["passed_at"] and row["passed_at"].astimezone(tz)
    json_rows = [
        {**row, "speed_reading": _json_number(row["speed_reading"])}
        for row in sent_rows
    ]
    return [
        {**row, "payload": rng.damaged(row["payload"])}
        for row in camera_messages(json_rows)
    ]


def _generate_camera_file_lines(rng: _RandomDataGenerator) -> list[tuple]:
    values_by_column = {
        "event_id": ["e1", " e2 ", "", '""'],
        "batch_id": ["1", "007", '"12"', "9" * 18] * 3
        + ["9" * 19, "-1", " 1", "1.0", ""],
        "car_plate": [HOT_PLATE, '"A,B"', '",,"', '"say ""hi"""', " Ü 1", ""],
        "camera_id": ["156", '"7"', "", "-7", "7 ", "x"],
        "timestamp": VALID_TIMESTAMPS * 4 + INVALID_TIMESTAMPS[1:],
        "speed_reading": ["88", "-1.5", '"101.25"', "", "1e2", ".5", "5.", "NaN"],
        "lane": ["1", '"left, fast"'],
    }
    rows = []
    for file_index, n_columns in enumerate([7, 7, 7, 6, 6, 5, 1]):
        file_name = f"camera_event_{'ABC'[file_index % 3]}_{file_index}.csv"
        columns = rng.sample(list(values_by_column), n_columns)
        lines = [
            ",".join(
                rng.choice(["{}", " {} ", '"{}"']).format(column) for column in columns
            )
        ]
        for _ in range(rng.choice([20, 60])):
            line = ",".join(rng.choice(values_by_column[column]) for column in columns)
            lines += rng.mostly(
                [line], [[line, line], [line + ","], [""], [None], ["cut"]], 0.2
            )
        rows += [(i * 10 + file_index, file_name, text) for i, text in enumerate(lines)]
    rng.shuffle(rows)
    return rows


def _generate_registrations(rng: _RandomDataGenerator) -> list[tuple]:
    owner_names = [
        None,
        "",
        'Ann "Al", Jr\nEsq',
        *[f"Owner {number}" for number in range(25)],
    ]
    return [
        (
            row_no,
            rng.mostly(rng.plate(), [None, "NEVER SEEN", "c-3"]),
            rng.choice(owner_names),
            rng.mostly("1 Main St", [None, "", "2 Side St"], 0.4),
            rng.choice(["Sedan", "SUV", "Truck", "sedan", "Tank", None]),
            rng.file_time(),
        )
        for row_no in rng.sample(range(-20, 200), 80)
    ]


def _generate_historic_violations(rng: _RandomDataGenerator) -> list[tuple]:
    def sample_camera_id() -> str | None:
        return rng.mostly(
            "7", [" 007 ", "156", "", " ", None, "-7", "7.0", "\t7", "9" * 19], 0.3
        )

    def sample_speed() -> str | None:
        return rng.mostly(
            "120.5", ["120.50", " -3 ", "0", "-0.0", "", None, "NaN", "1e2"], 0.3
        )

    return [
        (
            row_no,
            "old",
            rng.mostly(rng.plate(), [None]),
            sample_camera_id(),
            sample_camera_id(),
        )
        + (rng.file_time(), rng.file_time(), sample_speed())
        for row_no in range(400)
    ]


def _generate_violation_entry(
    rng: _RandomDataGenerator, midnight: datetime
) -> dict | None:
    hour = rng.mostly(
        rng.choice([16, 17, 17, 18, 18, 18, 18, 19, 19, 19]), range(-2, 26), 0.3
    )
    start = (
        midnight
        + hour * HOUR
        + rng.choice([NO_DELAY, TICK, MINUTE, 2 * MINUTE, HOUR - TICK])
    )
    entry = {
        "violation_id": rng.mostly(
            f"v{rng.randrange(400)}", [None, "", "7c1d4e52-0b9a-4f36-8d21-6a5f3e90c4b7"]
        ),
        "violation_type": rng.mostly(
            rng.choice(["instantaneous", "average"]), [None, "Average"]
        ),
        "camera_id_start": rng.camera(),
        "camera_id_end": rng.camera(),
        "timestamp_start": rng.mostly(start, [None]),
        "timestamp_end": rng.mostly(start + MINUTE, [None], 0.3),
        "measured_speed": rng.speed(),
    }
    return rng.mostly(entry, [None, dict.fromkeys(entry)], 0.06)


def _generate_documents(rng: _RandomDataGenerator) -> list[tuple]:
    day_offsets = [0] * 8 + [
        1,
        -1,
        -7,
        -14,
        -30,
        -31,
        -61,
        -62,
        7,
        29,
        40,
        -1784,
        -1785,
    ]
    documents = []
    for _ in range(220):
        midnight = at("00:00", rng.choice(day_offsets))
        entries = [
            _generate_violation_entry(rng, midnight)
            for _ in range(rng.choice([0, 1, 2, 3, 12]))
        ]
        replayed = [
            entry and {**entry, "violation_id": "replay"} for entry in entries[:2]
        ]
        arrays = rng.mostly(
            [entries], [[None], [entries + replayed], [entries, replayed]], 0.3
        )
        plate = rng.plate()
        documents += [(plate, midnight.date(), violations) for violations in arrays]
    rng.shuffle(documents)
    return [(doc_id, *document) for doc_id, document in enumerate(documents, -5)]


def _generate_feed_messages(rng: _RandomDataGenerator) -> list[tuple]:
    entries_by_plate: dict[str | None, list] = {}
    messages = []
    for i, msg_id in enumerate(rng.sample(range(1000), 180)):
        plate = rng.mostly(rng.plate(), [None])
        entry = _generate_violation_entry(rng, at("00:00"))
        if entry:
            entry["measured_speed"] = _json_number(entry["measured_speed"])
            entry["camera_id_end"] = rng.mostly(
                entry["camera_id_end"], ["156", "cam", 7.5, [7]]
            )
            entry["timestamp_start"] = rng.mostly(
                entry["timestamp_start"], [{"$date": "soon"}]
            )
        entries = entries_by_plate.setdefault(plate, [])
        entries.insert(rng.randint(0, len(entries)), entry)
        received_at = at("20:00") + i // 4 * 2 * HOUR
        messages.append(
            (msg_id, rng.damaged(build_feed_payload(plate, entries)), received_at)
        )
    return messages


def _generate_weather(rng: _RandomDataGenerator) -> list[tuple]:
    return [
        (
            reading_id,
            rng.mostly(rng.choice([5.0, 15.0, 30.0]), [None, math.nan]),
            rng.mostly(RESTART + rng.randint(-11, 4) * HOUR, [None]),
            rng.mostly(rng.choice([0.0, 0.4, -1.0]), [None, math.nan, math.inf]),
        )
        for reading_id in rng.sample(range(100), 50)
    ]


def _generate_position(rng: _RandomDataGenerator) -> float | None:
    position_near_camera = rng.choice(CAMERAS)[3] + rng.choice([-0.5, 0.0, 0.5])
    return rng.mostly(position_near_camera, [None, math.nan, math.inf, -1.0])


def _generate_crashes(rng: _RandomDataGenerator) -> list[tuple]:
    return [
        (
            report_id,
            rng.mostly(RESTART + rng.randint(0, 2) * HOUR, [None]),
            _generate_position(rng),
            rng.choice(["damage", " FATAL ", "serious", "", None]),
        )
        for report_id in range(80)
    ]


def _generate_road_signs(rng: _RandomDataGenerator) -> list[tuple]:
    dates = [
        None,
        *(RESTART.date() + timedelta(days=offset) for offset in range(-3, 3)),
    ]
    kinds = ["limit_sign", " LIMIT_SIGN", "rumble_strips", "", None]
    return [
        (i, _generate_position(rng), rng.choice(kinds), *rng.choices(dates, k=2))
        for i in range(30)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    holidays = [date(2024, 1, 31)] * 2 + [
        date(2024, 1, 17),
        date(2019, 3, 13),
        date(2030, 1, 1),
    ]
    return {
        "cameras": CAMERAS,
        "passages": _generate_passages(rng),
        "camera_messages": _generate_camera_messages(rng),
        "camera_file_lines": _generate_camera_file_lines(rng),
        "vehicle_registrations": _generate_registrations(rng),
        "historic_violations": _generate_historic_violations(rng),
        "violation_docs": _generate_documents(rng),
        "feed_messages": _generate_feed_messages(rng),
        "holidays": [(day, None) for day in holidays],
        "weather_readings": _generate_weather(rng),
        "crashes": _generate_crashes(rng),
        "road_signs": _generate_road_signs(rng),
    }
