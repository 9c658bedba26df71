"""Generate a test dataset far dirtier than any real feed. All corruption is synthetic.

Reports from the smallest dataset are corrupted with noise characters, extra segment markers and
truncation. Keys are resampled from a few values so that ties, nulls and skewed keys are common; a
third of all rows are duplicates of one report.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from bureaumill.layouts.segments import ALL_CODES
from bureaumill.sources.inputs import input_path
from tests.builders import Delivery, write_data_folder

NOISE_CHARACTERS = (
    "  0011259+-_$KMNV*/\\,Aaé\t\n\r\x85\xa0\u2003\u2028\ufeff٣我\U00020bb7"
)
IDS = [f"{number}" for number in range(60)] + [
    "",
    "a, b",
    "É",
    "\uffee",
    "\U0001d4b5",
    "x'\"y",
]
PARTNERS = [None, "", "P0", "P0", "P0", "p0", "\uffee", "\U0001d4b5"]
PARTNERS += [f"P{number}" for number in range(1, 9)]
DAYS = [
    None,
    *map(
        date.fromisoformat,
        "2020-12-31 2021-01-01 2021-12-31 2023-11-03 2024-01-02".split(),
    ),
    *map(
        date.fromisoformat,
        "2024-01-31 2024-02-01 2024-02-01 2024-02-29 2024-02-29".split(),
    ),
    *map(date.fromisoformat, "2024-03-01 2024-03-31 2024-09-30 2024-10-01".split()),
]


def write_corrupted_data(clean_dir: str, output_dir: Path) -> str:
    rng = random.Random(7)
    texts = (
        pq.read_table(input_path(clean_dir))["file_raw_content"].drop_null().to_pylist()
    )

    def make_random_delivery() -> Delivery:
        day = rng.choice(DAYS)
        has_text = rng.random() < 0.95
        text = (
            _corrupt_text(rng, rng.choice(texts))
            if has_text
            else rng.choice([None, ""])
        )
        load_ts = day and datetime(day.year, day.month, day.day) + timedelta(
            rng.choice([0, 1, 40])
        )
        file_name = rng.choice([None, "a.txt", "b.txt"])
        loaded_at = rng.choice([None, load_ts, load_ts])
        return Delivery(
            rng.choice(IDS), file_name, day, rng.choice(PARTNERS), text, loaded_at
        )

    rows = [make_random_delivery() for _ in range(300)]
    rows += [
        row._replace(file_raw_content=_corrupt_text(rng, row[4] or ""))
        for row in rows[:100]
    ]
    hot_key_row = Delivery(
        "crowd", "a.txt", date(2024, 2, 14), "P0", max(texts[:5], key=len), None
    )
    rows += [hot_key_row] * 200 + [
        hot_key_row._replace(file_raw_content=t) for t in texts[5:10]
    ]
    rng.shuffle(rows)

    corrections = [
        (
            number,
            rng.choice(["upsert", "upsert", "delete", "UPSERT", None]),
            *make_random_delivery(),
        )
        for number in range(40)
    ]
    applications = [
        (
            number,
            rng.choice(PARTNERS),
            rng.choice(DAYS),
            None,
            rng.choice([None, -5, 900]),
            label,
        )
        for number, label in enumerate(rng.choices([None, True, False], k=150))
    ]
    reviews = [
        (
            number,
            rng.choice(IDS),
            rng.choice(["TC", "ES", "ZZ"]),
            rng.randint(1, 3),
            label,
        )
        for number, label in enumerate(rng.choices([None, True, False], k=150))
    ]
    return write_data_folder(
        output_dir,
        raw_reports=rows,
        report_corrections=corrections + corrections[:10],
        loan_applications=applications,
        hit_reviews=reviews,
        load_runs=_make_run_log(),
        bureau_members=_make_cyclic_members(rng, clean_dir),
    )


def _corrupt_text(rng: random.Random, text: str) -> str:
    noise_rate = rng.choice([0.002, 0.01, 0.04])
    characters = [
        rng.choice(NOISE_CHARACTERS) if rng.random() < noise_rate else c for c in text
    ]
    for _ in range(rng.randrange(4)):
        markers = f" {rng.choice(ALL_CODES)}" * rng.randint(1, 4)
        markers += " " * rng.choice([1, 1, 90, 200])
        characters.insert(rng.randint(0, len(characters)), markers)
    corrupted = "".join(characters)
    return (
        corrupted[: rng.randint(0, len(corrupted))] if rng.random() < 0.3 else corrupted
    )


def _make_run_log() -> list[tuple]:
    started_at = datetime(2024, 3, 1)
    tables = ["header", "address", "address", "tax_lien", "Address", None]
    windows = [
        (2024, 2, None, None),
        (2024, 1, 2024, 3),
        (1, 1, 9999, 12),
        (2024, 2, 2024, 1),
        (2024, 2, 2024, None),
        (2024, 2, None, 3),
        (2024, 2, 10000, 1),
        (0, 2, None, None),
        (2024, None, None, None),
    ]
    finished_tables = ["address", "address", None]
    runs = [
        ("raw", *window, tables, finished_tables, None, started_at)
        for window in windows
    ]
    runs += [
        ("typed", *windows[0], tables, None, False, None),
        ("typed", *windows[1], tables, ["header"], False, None),
        ("typed", *windows[0], None, ["header"], False, started_at),
        ("typed", *windows[0], tables, ["name"], True, started_at),
        ("Typed", *windows[0], tables, [], False, started_at),
        (None, *windows[-1], tables, [], False, started_at),
    ]
    return [(run_id, *run) for run_id, run in enumerate(runs, start=-1)]


def _make_cyclic_members(rng: random.Random, clean_dir: str) -> list[tuple]:
    """Assign members random parents, producing a hierarchy with long chains and several cycles."""
    members = pq.read_table(input_path(clean_dir, "bureau_members"))
    member_numbers = members["member_number"].to_pylist()[:300]
    parents = [*member_numbers, None, "unlisted"]
    return [
        (number, None, None, None, rng.choice(parents)) for number in member_numbers
    ]
