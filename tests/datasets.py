"""Small input tables for tests. All names, IDs and malformed values are synthetic."""

from __future__ import annotations

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from earshot.operators.factors import FactorModel
from earshot.sources.listen_csv import HEADER
from earshot.sources.tables import SCHEMAS, create_literal_df

ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}

# The last two sort differently by code point than by UTF-16 code unit.
EDGE_CASE_ARTISTS = [
    "",
    " ",
    " lead",
    "Band 1",
    "%_\\",
    'say "hi", ok',
    "zoë’s",
    "zoë’s",
    "x" * 2000,
]
EDGE_CASE_ARTISTS += ["～", "\U0001f3b8"]
EDGE_CASE_AGES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -1.0,
    -0.0,
    0.0,
    19.999,
    29.5,
    30.0,
    100.0,
    1987.0,
]
EDGE_CASE_DATES = [
    None,
    "",
    "MAR 07, 2006",
    "Feb 30, 2007",
    "March 7, 2006",
    "Mar 7, 2006 ",
]
EDGE_CASE_DATES += [
    "2006-03-07",
    "Feb 29, 2008",
    "Feb 29, 1900",
    "Mar 7, 0999",
    "Mar 0, 2006",
]
EDGE_CASE_DATES += ["Xyz 1, 2005"]
COUNTRIES = ["Norland"] * 4 + [
    "norland",
    "Norland ",
    "Isle, Crown of",
    "Val D'Or",
    "",
    "a=b",
    None,
]
GENDERS = ["f", "f", "m", "m", "m", "M", "", None]
START_TIME = datetime(2024, 3, 10)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema; missing fields are null."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema([(n, ARROW_TYPES[dtype]) for n, dtype in columns])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as a Parquet directory; unspecified tables are empty."""
    for name in SCHEMAS:
        append_to_table(data_dir, name, tables.get(name, []))
    return str(data_dir)


def append_to_table(data_dir: Path | str, name: str, rows: list[dict]) -> None:
    """Append ``rows`` to a table as a new Parquet file."""
    path = Path(data_dir) / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), path / f"{len(list(path.iterdir()))}.parquet"
    )


def make_listen_row(
    row_id: int, user_id: str | None, artist: str | None, plays: int | None, **overrides
):
    """Build a ``listens`` row with a default user profile (age 25), then apply ``overrides``."""
    row = {"row_id": row_id, "user_id": user_id, "artist_id": None, "artist": artist}
    profile = {
        "gender": "f",
        "age": 25.0,
        "country": "Norland",
        "signup_date": "Mar 7, 2006",
    }
    return {**row, "plays": plays, **profile, **overrides}


def csv_line(row: dict) -> bytes:
    """Serialize a ``listens`` row in the exporter's Windows-1252 CSV format."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row.values())
    return buffer.getvalue().encode("windows-1252", "replace")


def make_listen_lines(files: dict[str, list[bytes]]) -> list[dict]:
    """Build ``listen_lines`` rows from a mapping of file name to raw lines."""
    lines = [
        (name, *line)
        for name, raw_lines in files.items()
        for line in enumerate(raw_lines, 1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "raw_line": raw}
        for line_id, (name, line_no, raw) in enumerate(lines)
    ]


def make_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all ten tables with nulls, duplicates, ties and skew on one artist and one user."""
    rng = random.Random(seed)
    artists = [f"band {i}" for i in range(55)] + EDGE_CASE_ARTISTS
    users = [f"user {i:03d}" for i in range(150)] + ["", "USER 001"]

    def maybe_inject(edge_cases: list, default, probability: float = 0.12):
        return rng.choice(edge_cases) if rng.random() < probability else default

    def make_profile() -> dict:
        day = f"{rng.choice(['Jan', 'Jun', 'Nov'])} {rng.randint(1, 28)}, {rng.randint(2003, 2009)}"
        age = rng.randint(20, 29) if rng.random() < 0.7 else rng.randint(12, 64)
        return {
            "gender": rng.choice(GENDERS),
            "age": maybe_inject(EDGE_CASE_AGES, float(age)),
            "country": rng.choice(COUNTRIES),
            "signup_date": maybe_inject(EDGE_CASE_DATES, day),
        }

    profiles = {user: make_profile() for user in users}
    profiles[users[7]].update(age=24.0, signup_date="Jan 1, 2005")
    weights = {label: rng.lognormvariate(0, 0.7) for label in [*users, *artists, None]}

    def make_pair() -> tuple:
        user = maybe_inject([users[7]] * 5 + [None], rng.choice(users), 0.2)
        return user, maybe_inject([artists[3]] * 9 + [None], rng.choice(artists), 0.25)

    def make_row(row_id: int) -> dict:
        user, artist = make_pair()
        plays = maybe_inject(
            [None, 0, -3], int(60 * weights[user] * weights[artist]), 0.04
        )
        profile = (
            make_profile() if user is None or rng.random() < 0.05 else profiles[user]
        )
        return make_listen_row(row_id, user, artist, plays, **profile)

    def make_timestamp() -> datetime:
        return START_TIME + timedelta(minutes=20 * rng.randint(-80, 80))

    def duplicate_and_shuffle(rows: list[dict]) -> list[dict]:
        return rng.sample(rows + rows[:15] + rows[:3], len(rows) + 18)

    def make_factor_rows(key_col: str, labels: list[str]) -> list[dict]:
        sampled = [label for label in labels if rng.random() < 0.9] + ["unknown"]
        return [
            {key_col: label, "factors": [rng.random() for _ in range(14)]}
            for label in sampled
        ]

    listens = [make_row(3 * i - 30) for i in range(900)]
    listens += [
        make_listen_row(5000 + n, f"outlier {n}", artists[n], 4000) for n in range(2)
    ]
    lines = [csv_line(make_row(i % 380)) for i in range(400)]
    bad_lines = [
        b"",
        b" ",
        HEADER.encode(),
        lines[0][:-9],
        lines[1] + b",",
        b"\x81" + lines[2],
    ]
    unseen_categories = [{"country": "Elsewhere"}, {"gender": "x"}]
    features = [
        "gender=f",
        "gender=m",
        "gender=x",
        "country=Norland",
        "country=",
        "country=Else",
    ]
    return {
        "listens": rng.sample(listens, len(listens)),
        "listen_lines": make_listen_lines(
            {
                "a.csv": [HEADER.encode(), *lines[:300], *bad_lines],
                "b 100%+/ü.csv": [b"", *bad_lines, *lines[290:]],
                "c.csv": [lines[5]],
            }
        ),
        "listen_updates": duplicate_and_shuffle(
            [
                {"update_id": n, **make_row(rng.randint(-30, 60))}
                | {"counted_at": make_timestamp().replace(hour=0)}
                for n in range(200)
            ]
        ),
        "new_users": duplicate_and_shuffle(
            [
                {
                    "row_id": n,
                    "user_id": maybe_inject([f"new {n}"], make_pair()[0], 0.6),
                    **make_profile(),
                }
                | {
                    "requested_at": make_timestamp(),
                    **maybe_inject(unseen_categories, {}),
                }
                for n in range(300)
            ]
        ),
        "score_requests": duplicate_and_shuffle(
            [
                dict(
                    zip(["user_id", "artist"], make_pair()),
                    request_id=n,
                    requested_at=make_timestamp(),
                )
                for n in range(200)
            ]
        ),
        "cell_probes": [
            {
                "probe_id": n,
                "artist_pos": maybe_inject([None, -1, 2**40], rng.randint(0, 70)),
                "user_pos": maybe_inject([None, -1, 2**40], rng.randint(0, 12)),
            }
            for n in range(300)
        ],
        "user_factors": make_factor_rows("user_id", users),
        "artist_factors": make_factor_rows("artist", artists),
        "cluster_centers": [
            {"cluster_id": cluster_id, "feature": feature, "weight": weight}
            for cluster_id, age in [
                (-2, 30.5),
                (1, 21.5),
                (4, 26.0),
                (7, 9000.0),
                (2**40, 55.0),
            ]
            for feature, weight in [("age", age)]
            + [(feature, rng.randint(0, 8) / 8) for feature in rng.sample(features, 4)]
        ],
        "watchlist": [
            {"entry_id": n, "artist": artist, "user_id": user}
            for n, (artist, user) in enumerate(
                [
                    (artists[3], None),
                    (artists[3], users[7]),
                    ("%_\\", ""),
                    ("nobody", "nobody"),
                ]
                + [(None, users[7]), (None, None), ("", users[1]), (None, "outlier 0")]
            )
        ],
    }


def make_random_cells(
    n_artists: int, n_users: int, density: float, seed: int = 0
) -> list[tuple]:
    """Generate random rating cells, with the first artist and the first user fully populated."""
    rng = random.Random(seed)
    return [
        (f"a{artist:04d}", f"u{user:04d}", float(rng.randint(0, 6)))
        for artist in range(n_artists)
        for user in range(n_users)
        if artist == 0 or user == 0 or rng.random() < density
    ]


def make_cells_df(spark: SparkSession, cells: list[tuple]) -> DataFrame:
    """Create a DataFrame from (artist, user_id, rating) tuples."""
    return create_literal_df(
        spark, cells, "artist string, user_id string, rating double"
    )


def factor_model(spark: SparkSession, users: dict, artists: dict) -> FactorModel:
    """Build a factor model from mappings of user and artist labels to factor vectors."""

    def make_factors_df(key_col: str, vectors: dict) -> DataFrame:
        rows = [
            (label, [float(value) for value in vector])
            for label, vector in vectors.items()
        ]
        return create_literal_df(
            spark, rows, f"{key_col} string, factors array<double>"
        )

    rank = len(next(iter(users.values())))
    return FactorModel(
        make_factors_df("user_id", users), make_factors_df("artist", artists), rank
    )
