"""Synthetic pump manufacturer data, small enough to verify migration results by hand. Omitted columns are null."""

from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DECIDED_AT = datetime(2026, 7, 1)

TABLES = {
    "artikel": (
        "mandant artikelnummer bezeichnung1 artikelgruppe aktiv ersatzartikelnummer matchcode hartikelnummer "
        "basismengeneinheit istverkaufsartikel istersatzteil istverschleissteil isteinmalartikel",
        [
            (1, "P1", "Pumpe", "G11", -1, None, None, None, "Stk", -1, 0, 0, 0),
            (1, "M1", "Motor  groß", "G11", None, " ", None, "m-1", "Stk", 0, 0, 0, 0),
            (1, "S01", "Schraube", "G1", -1, None, "SCHR", None, "stk.", 0, -1, 0, 0),
            (
                1,
                "S02",
                "Schraube alt",
                "G1",
                0,
                "S01",
                " schr ",
                None,
                None,
                0,
                0,
                -1,
                0,
            ),
            (1, "S03", "Schraube uralt", None, 0, "S02", None, None, None, 0, 0, 0, 0),
            (1, "H1", " ", "G2", -1, None, None, None, None, 0, 0, 0, 0),
            (1, "K1", "Kit", "G11", -1, None, None, None, None, -1, 0, 0, 0),
            (1, "K2", "Kasten", "G11", -1, None, None, None, None, 0, 0, 0, 0),
            (1, "X1", "Lager", None, 0, "GONE", None, None, None, 0, 0, 0, 0),
            (1, "X2", "Kugel", None, -1, "X2", None, None, None, 0, 0, 0, -1),
            (1, "999", "Divers", None, -1, None, None, None, " ", 0, 0, 0, 0),
            (2, "P1", "Presse", None, -1, None, "SCHR", None, "Stk", 0, 0, 0, 0),
        ],
    ),
    "artikelgruppen": (
        "mandant artikelgruppe bezeichnung vaterartikelgruppe",
        [
            (1, "G1", "Teile", None),
            (1, "G11", None, "G1"),
            (1, "G2", "Rest", "NONE"),
            (1, "C", "Kreis", "C"),
        ],
    ),
    "artikelstueckliste": (
        "mandant stueckliste element menge",
        [
            *[
                (1, "P1", "M1", 1),
                (1, "P1", "M1", 1),
                (1, "P1", "S02", 4),
                (1, "P1", "H1", 1),
            ],
            *[
                (1, "M1", "S01", 2),
                (1, "M1", " s01", 1),
                (1, "M1", "X1", 1),
                (1, "X1", "X2", 8),
            ],
            *[(1, "K1", "K2", 1), (1, "K2", "K1", 1), (1, "K1", "S01", 0)],
        ],
    ),
    "artikellieferant": (
        "mandant artikelnummer lieferant einzelpreis rabattsatz mindestbestellmenge wiederbeschaffungszeit "
        "bestellnummer",
        [
            (1, "S01", "A", 1, None, None, None, None),
            (1, "S01", "B", 2, 50, None, 3, None),
            (1, "S01", "B", 100, None, None, None, None),
            *[(1, "M1", "A", 50, 10, 5, None, "s 01")] * 2,
            (1, "H1", "C", 7, None, None, None, None),
            (1, "X1", "D", 3, None, None, None, None),
            (1, "P1", " ", 9, None, None, None, None),
            (1, "P1", "A", 0, None, None, None, None),
        ],
    ),
    "vkpreise": (
        "mandant artikelnummer preisliste gueltigab einzelpreis",
        [
            (1, "P1", "L", date(2026, 1, 1), 100),
            (1, "P1", "L", date(2026, 9, 1), 120),
            (1, "P1", "L", date(2026, 9, 2), 130),
            *[
                (1, "M1", None, None, 40),
                (1, "H1", "L", None, 9),
                (1, "K1", "L", None, 0),
                (1, "K2", "L", None, 5),
            ],
        ],
    ),
    "review_decisions": (
        "decision_id mandant artikelnummer migrieren decided_at received_at",
        [(1, 1, "H1", " ja ", DECIDED_AT, DECIDED_AT)],
    ),
    "cat_tables": (
        "object_id db_name schema_name table_name",
        [
            *[
                (1, "A", "dbo", "Artikel"),
                (2, "A", "dbo", "Preise"),
                (3, "A", "dbo", "Ring"),
                (4, "A", "dbo", "Kreis"),
            ],
            *[(5, "B", "dbo", "ARTIKEL"), (6, "C", "dbo", "Artikel")],
        ],
    ),
    "cat_columns": (
        "object_id column_id column_name data_type max_len",
        [
            (1, 1, "Nr", "nchar", 9),
            (5, 1, "NR", "NCHAR", 9),
            (6, 1, "Nr", "nchar", 20),
            (1, 2, "Bild", "image", None),
        ],
    ),
    "cat_fk_columns": (
        "parent_object_id ref_object_id",
        [(2, 1), (2, 1), (1, 1), (3, 4), (4, 3), (2, 99)],
    ),
    "cat_partitions": (
        "object_id index_id partition_number row_count reserved_page_count",
        [
            (1, 1, 1, 10, 32),
            (1, 2, 1, 10, 999),
            (2, 0, 1, 5, 16),
            (2, 0, 2, 6, 17),
            (3, 1, 1, 1, 128),
        ],
    ),
}


def write_company(sample_dir: Path, output_dir: Path) -> str:
    """Write the tables as Parquet, using the column types of the matching files in `sample_dir`."""
    for name, (columns, rows) in TABLES.items():
        schema = pa.schema(
            [
                field.with_nullable(True)
                for field in pq.read_schema(sample_dir / f"{name}.parquet")
            ]
        )
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
