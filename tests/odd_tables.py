"""Generate small synthetic input tables that cover edge cases.

The ratings are skewed: one user, one item and one duplicated row each account for about a third of them.
The data also includes negative and 64-bit IDs, rows and users without timestamps, timestamps on exact
half-day boundaries and before 1970, null and empty strings, cold-start users and items, rows shared
between snapshots, and deliberately malformed lines.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starfit.sources import schemas
from tests.support import DAY

HOT_USER, HOT_ITEM, UNDATED_USER = 7, 10, 13
USERS = [*range(1, 41), -5, 2**40]
ITEMS = [*range(10, 310, 10), 0, 2**35]

_GENRES = [
    "Drama",
    "drama",
    "Drama ",
    "Drama|War",
    "War|Drama",
    "",
    None,
    "Caf\u00e9",
    "Cafe\u0301",
]
_TITLES = ["Alpha (1999)", "\U0001f3ac Reel", "\uff5e Wave", 'The "Q": II\t', "", None]

RATING_LINES = [
    "1::10::5::100",
    "1::10::5::100",
    " 2 :: 020 :: 03.50 :: 7 ",
    "3::999::0.5::",
    "3::10::4.25::  ",
    "999999999999999999::30::5.0::999999999999999999",
    "",
    "   ",
    "\t",
    "user::item::rating::time",
    "1::10::5",
    "1::10::5::100::",
    "1,10,5,100",
    "1:::10::5::100",
    "::10::5::100",
    "+1::10::5::100",
    "1::-10::5::100",
    "1234567890123456789::10::5::100",
    "\u0661::10::5::100",
    '"1"::10::5::100',
    "1::1 0::5::100",
    "1::10::NaN::100",
    "1::10::3,5::100",
    "1::10::.5::100",
    "1::10::3.::100",
    "1::10::1e0::100",
    "1::10::4d::100",
    "1::10::0.4::100",
    "1::10::5.5::100",
    "1::10::::100",
    "1::10::5::2020-01-01",
    "1::10::5::100\u2028",
    "1::10::5::100\t",
    "1::10::" + "9" * 400 + "::100",
    "junk " * 2000,
]

CATALOG_LINES = [
    "item::title::genres",
    "10::Alpha (1999)::Drama",
    "010::Alpha, again::War",
    ' 20 ::"Beta" Returns: II (2001):: Action ',
    "30::A::B (1999)::Horror",
    "40::No Genre (2000)",
    "50",
    "60:::Colon::",
    "70 ",
    "",
    "::No Id::Drama",
    "m80::Letter::Drama",
    "90\u2028",
]


def write(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    train = _generate_ratings(rng, 1500, USERS, ITEMS, range(-20, 200))
    train += [(900 + n, 400 + n % 3, 5.0, n * DAY, None, "Rare") for n in range(6)]
    test = (
        _generate_ratings(rng, 200, [*USERS, 777], [*ITEMS, 888], range(-20, 260))
        + train[:5]
    )
    validation = (
        _generate_ratings(
            rng, 200, [*USERS, 777, 778], [*ITEMS, 888, 889], range(-60, 400)
        )
        + test[:5]
    )
    tables = {
        "train_ratings": (train, schemas.RATINGS),
        "test_ratings": (test, schemas.RATINGS),
        "validation_ratings": (validation, schemas.RATINGS),
        "rating_lines": (list(enumerate(RATING_LINES))[::-1], schemas.NUMBERED_TEXT),
        "movie_lines": (list(enumerate(CATALOG_LINES))[::-1], schemas.NUMBERED_TEXT),
        "rating_feed": (_generate_feed(rng, train), schemas.FEED),
        "item_shelves": (
            _generate_groups(rng, [*ITEMS, 888, 5555]),
            schemas.ITEM_GROUPS,
        ),
        "user_segments": (
            _generate_groups(rng, [*USERS, 777, 5555]),
            schemas.USER_GROUPS,
        ),
    }
    for name, (rows, schema) in tables.items():
        write_table(output_dir / f"{name}.parquet", rows, schema)
    return str(output_dir)


def write_table(path: Path, rows: list[tuple], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
        ),
        path,
    )


def read_table(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def _generate_ratings(
    rng: random.Random, n: int, users: list[int], items: list[int], half_days: range
) -> list[tuple]:
    rows = []
    for _ in range(n):
        user, item = rng.choice(users), rng.choice(items)
        raw_rating = (
            3
            + item % 7 / 6
            - user % 3 / 2
            + (0.7 if user % 2 == item // 10 % 2 else -0.7)
            + rng.gauss(0, 0.8)
        )
        ts = (
            None
            if user == UNDATED_USER or rng.random() < 0.05
            else rng.choice(half_days) * DAY // 2
        )
        title = None if item == 20 else rng.choice(_TITLES)
        rows.append(
            (
                user,
                item,
                min(5.0, max(0.5, round(raw_rating * 2) / 2)),
                ts,
                title,
                rng.choice(_GENRES),
            )
        )
    return rows + [(HOT_USER, HOT_ITEM, 4.0, 3 * DAY, None, "Drama")] * (n // 2)


def _generate_feed(rng: random.Random, train: list[tuple]) -> list[tuple]:
    rows = [
        row[:4]
        for row in _generate_ratings(
            rng, 200, [*USERS, 501, 502, 503], [*ITEMS, 999], range(-90, 300)
        )
    ]
    rows += [row[:4] for row in train[:20]] + rows[:20]
    rows += [
        (1, 10, 2.0, 500 * DAY),
        (1, 10, 4.5, 500 * DAY),
        (504, 20, 3.25, None),
        (504, 20, 1.0, None),
    ]
    rows += [
        (None, 10, 3.0, 5),
        (1, None, 3.0, 5),
        (None, None, None, None),
        (1, 10, None, 5),
    ]
    rows += [
        (1, 10, invalid_rating, -999 * DAY)
        for invalid_rating in (0.0, -1.0, 45.0, float("nan"), float("inf"))
    ]
    rng.shuffle(rows)
    return [(3 * index, *row) for index, row in enumerate(rows)]


def _generate_groups(rng: random.Random, ids: list[int]) -> list[tuple]:
    return [
        (entity_id, rng.choice([1, 1, 2, 2, 3, None]))
        for entity_id in ids
        if entity_id % 11
    ]
