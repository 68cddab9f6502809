"""Helpers for building small input tables. All rows are synthetic test data."""

import itertools
import random
from collections.abc import Iterable, Mapping
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from readerpulse.config import DEFAULT_RUN_DATE
from readerpulse.operators.usage import ACTIONS
from readerpulse.sources.schemas import SCHEMAS

RUN_DATE = DEFAULT_RUN_DATE

PRODUCTS = {
    "site": None,
    "café site": None,
    "iphone app": None,
    "android tablet app": None,
    "kindle app": None,
    "crosswords": "Puzzles",
    "club": "Events",
    "": None,
}

_hit_ids = itertools.count(1)


def day(days_back: int) -> date:
    """Return the run date minus `days_back` days. Days 8 (Sunday) to 14 are the latest usage week."""
    return RUN_DATE - timedelta(days=days_back)


def hit(
    user: str | None, days_back: int, time_of_day: str = "12:00", **columns: object
) -> dict:
    """Build an activity row, defaulting to a site page view loaded on its activity date."""
    return {
        "hit_id": next(_hit_ids),
        "customer_id": user,
        "activity_date": day(days_back),
        "product": "Site",
        "event_type": "0",
        "hit_time": datetime.combine(day(days_back), time.fromisoformat(time_of_day)),
        "load_date": day(days_back),
        **columns,
    }


def snapshot(user: str | None, days_back: int, **columns: object) -> dict:
    """Build an account snapshot row, defaulting to an active, paid digital contract."""
    return {
        "cpn": user,
        "subscription_status_code": "Active",
        "mpc": "MP1",
        "print_or_digi_flag": "Digital",
        "contract_start_date": "2023-02-05T00:00:00",
        "dt": day(days_back),
        **columns,
    }


def article(key: str | None, section: str | None, days_back: int = 30) -> dict:
    return {"content_key": key, "section_level2": section, "dt": day(days_back)}


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all five input tables. Omitted tables are empty, except `product_rules`, which defaults to `PRODUCTS`."""
    rules = [
        {"product_name": name, "forced_section": section}
        for name, section in PRODUCTS.items()
    ]
    tables = {"product_rules": rules, **tables}
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables with nulls, blanks, ties, duplicates, late-arriving rows and malformed values."""
    rng = random.Random(seed)
    users = [
        "",
        " ",
        "Ünï",
        "\uffee",
        "\U0001f4f0",
        "A",
        "a",
        *(f"u{i}" for i in range(40)),
    ]
    articles = ["", *(f"a{i}" for i in range(60))]
    sections = [
        None,
        "",
        "News Review",
        "FRONT page",
        "Lifestyle",
        " Weekend ",
        "World",
        "The Game",
        "Ëlse",
        "Law",
    ]
    catalogue = [
        article(
            rng.choice([None, *articles]), rng.choice(sections), rng.randint(0, 160)
        )
        for _ in range(70)
    ]
    reference_rows = [
        {
            "article_id": rng.choice([None, *articles]),
            "section_name": rng.choice(sections),
        }
        for _ in range(25)
    ]
    return {
        "activity": _generate_edge_case_hits(rng, users, articles),
        "account_snapshots": _generate_edge_case_snapshots(rng, users),
        "content_catalogue": catalogue + catalogue[:5],
        "content_reference": reference_rows + reference_rows[:5],
    }


def _generate_edge_case_hits(
    rng: random.Random, users: list[str], articles: list[str]
) -> list[dict]:
    product_variants = [
        convert_case(name)
        for name in PRODUCTS
        for convert_case in (str.title, str.upper)
    ]
    durations = [
        None,
        0.0,
        -5.0,
        0.5,
        29.5,
        30.0,
        90.0,
        86400.0,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
    hits = []
    for user in [None, *users[:-4], *["u0"] * 20]:
        day_offsets = range(rng.choice([-6, -6, 34]), 105)
        for days_back in rng.choices(day_offsets, k=rng.choice([1, 3, 8, 30, 30])):
            session_id = rng.choice(
                [
                    None,
                    "",
                    f"shared{rng.randrange(900)}",
                    *[f"{user}/{days_back // 3}"] * 7,
                ]
            )
            for _ in range(rng.randint(1, 4)):
                overrides = {
                    "hit_id": rng.randrange(400),
                    "product": rng.choice(
                        [
                            None,
                            "Site ",
                            "Cafe Site",
                            "Other",
                            *product_variants,
                            *["Site"] * 9,
                        ]
                    ),
                    "session_id": session_id,
                    "event_type": rng.choice([None, "00", "0 ", "7", *["0"] * 7]),
                    "previous_hit_page_name": rng.choice(
                        [None, "search results", "Search Results", "home"]
                    ),
                    "time_spent_secs": rng.choice(durations),
                    "content_id": rng.choice([None] * 9 + articles),
                    "load_date": day(
                        days_back - rng.choice([-2, 1, 2, 8, 9, 30, *[0] * 9])
                    ),
                    **{
                        flag: rng.choice([None, None, 0, 0, 1, 2, -1])
                        for flag in ACTIONS.values()
                    },
                }
                time_of_day = rng.choice(
                    [
                        "00:00",
                        "00:10",
                        "09:00",
                        "09:30",
                        "10:00:01",
                        "23:45",
                        "23:59:59",
                    ]
                )
                hits.append(hit(user, days_back, time_of_day, **overrides))
    redelivered = [
        {**row, "load_date": row["load_date"] + timedelta(rng.choice([0, 50]))}
        for row in hits[::15]
    ]
    anonymous_hits = [
        {
            **row,
            "customer_id": None,
            "hit_time": row["hit_time"] - timedelta(hours=i % 3),
        }
        for i, row in enumerate(hits[::20])
    ]
    return rng.sample(hits + redelivered, len(hits) + len(redelivered)) + anonymous_hits


def _generate_edge_case_snapshots(rng: random.Random, users: list[str]) -> list[dict]:
    valid_dates = [
        "2024-01-02",
        "2023-06-01 23:30:00-05:00",
        "2022-02-28T00:00:00",
        "2010-01-29",
        "2024-09-01",
    ]
    invalid_dates = [
        None,
        "",
        " ",
        "2023-02-30",
        "0000-01-01",
        "2023-2-3",
        "31/10/2023",
        'a "b", \\c\nd\r\ne\r',
    ]
    rows = []
    for user in [None, *users[2:], *users[::3]]:
        contract = {
            "mpc": rng.choice(
                [None, "mp1", " MP1", "XX1", *["MP1", "MP2", "TI1", "TIé"] * 8]
            ),
            "print_or_digi_flag": rng.choice(
                [None, "Trial", *["Digital", "Digi-Print", "Print"] * 8]
            ),
            "contract_start_date": rng.choice(valid_dates * 4 + invalid_dates),
        }
        pause_start = rng.randint(0, 100)
        pause_days = rng.choice([0, 6, 7, 20])
        for days_back in range(
            rng.choice([-6, -6, -6, 1, 2, 8, 12, 20, 33, 50]),
            rng.choice([110, 110, 60, 15]),
        ):
            if (
                days_back == 40
                or (days_back == 25 and rng.random() < 0.5)
                or rng.random() < 0.05
            ):
                continue
            is_paused = pause_start <= days_back < pause_start + pause_days
            status = (
                rng.choice([None, "active", "Suspended"]) if is_paused else "Active"
            )
            rows.append(
                snapshot(user, days_back, subscription_status_code=status, **contract)
            )
    return rows + [row for row in rows if row["dt"] == day(17)] + rows[::50]
