"""Add edge-case rows to a copy of a sample dataset. All values, including the corrupted ones, are synthetic.

Values are drawn from very small pools, so nulls, duplicates, ties, orphans and cycles occur in every combination.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NO_BREAK_SPACE = chr(0xA0)
WIDE_SPACE = chr(0x3000)
BLANKS = [None, "", " ", f"\t{WIDE_SPACE}"]
NUMBERS = [
    *BLANKS,
    "a1",
    " A1",
    f"A2{NO_BREAK_SPACE}",
    "999",
    "\x1c9991",
    "x",
    "007-1",
    "Ａ",
    "🔧",
    *(f"A{n}" for n in range(14)),
]
GROUPS = [*BLANKS, "g1", *(f"G{n}" for n in range(7))]
TEXTS = [
    *BLANKS,
    "Ventil",
    " ventil",
    "VENTIL\r\n",
    "Stk",
    "stk..",
    ".",
    'a;"b"\\',
    "NULL",
    "Ｚ",
    "🔧",
    "Größe " * 15,
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        [
            "0",
            "-1",
            "0.0001",
            "1",
            "1",
            "2.5",
            "10",
            "25",
            "99.9999",
            "100",
            "250.0001",
        ],
    ),
]
BASE_TIMESTAMP = datetime(2026, 7, 1, 12)
TIMESTAMPS = [
    BASE_TIMESTAMP + delay
    for delay in (
        timedelta(0),
        timedelta(hours=1),
        timedelta(days=7),
        timedelta(days=7, microseconds=1),
    )
]

POOLS_BY_NAME = {
    "mandant": [None, 7, 7, 7, 7, 8],
    **dict.fromkeys(["artikelnummer", "stueckliste", "element"], NUMBERS),
    "ersatzartikelnummer": [None] * 100 + NUMBERS + ["gone"] * 3,
    **dict.fromkeys(["artikelgruppe", "vaterartikelgruppe"], GROUPS),
    "bezeichnung1": TEXTS + ["Ventil", "Pumpe"] * 15,
    "aktiv": [None, 0] + [-1] * 10,
    "isteinmalartikel": [None, 1] + [0] * 15,
    "lieferant": [*BLANKS, *(f"L{n}" for n in range(6))],
    "migrieren": [*BLANKS, "Ja", " JA", "nein", f"Nein{NO_BREAK_SPACE}", "vielleicht"],
    "op": ["I", "U", "D", "?"],
    **dict.fromkeys(["changed_at", "received_at"], TIMESTAMPS),
}
POOLS_BY_TYPE = {
    pa.types.is_string: TEXTS,
    pa.types.is_integer: [None, 0, 0, -1, 1, 2],
    pa.types.is_decimal: AMOUNTS,
    pa.types.is_boolean: [None, True, False],
    pa.types.is_binary: [None, b"", b"\xff", b"\xfe"],
    pa.types.is_timestamp: [None, *TIMESTAMPS],
    pa.types.is_date: [None, date(2020, 1, 1), date(2026, 9, 1), date(2026, 9, 2)],
}
EXTRA_ROW_COUNTS = {
    "artikel": 70,
    "artikelgruppen": 25,
    "artikellieferant": 200,
    "artikelstueckliste": 55,
    "vkpreise": 120,
    "artikeljournal": 60,
    "review_decisions": 80,
}


def write_sample_with_edge_cases(
    sample_dir: Path, output_dir: Path, seed: int = 1
) -> str:
    rng = random.Random(seed)
    for path in sorted(sample_dir.glob("*.parquet")):
        table = pq.read_table(path)
        extra_rows = [
            {f.name: _sample_column_value(f, row_number, rng) for f in table.schema}
            for row_number in range(EXTRA_ROW_COUNTS.get(path.stem, 0))
        ]
        duplicates = rng.sample(extra_rows, len(extra_rows) // 8)
        pq.write_table(
            pa.concat_tables(
                [table, pa.Table.from_pylist(extra_rows + duplicates, table.schema)]
            ),
            output_dir / path.name,
        )
    return str(output_dir)


def _sample_column_value(
    column: pa.Field, row_number: int, rng: random.Random
) -> object:
    if column.name in ("change_id", "decision_id"):
        return -row_number
    pool = POOLS_BY_NAME.get(column.name) or next(
        pool
        for matches_type, pool in POOLS_BY_TYPE.items()
        if matches_type(column.type)
    )
    return rng.choice(pool)
