"""A fake source database, small enough to verify every result by hand."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from stammwerk.errors import MissingInputError
from stammwerk.operators.frames import create_local_dataframe
from stammwerk.sources.base import CATALOG_SCHEMAS, Catalog, SourceTable

DATABASE = "Firma"
MODIFIED_AT = datetime(2026, 5, 4, 3, 2, 1)

# Column specs per table, as `name[:type]`. A leading `*` marks a primary key column; the type defaults to nvarchar.
TABLE_SCHEMAS = {
    "KHKArtikel": (
        "*Mandant *Artikelnummer Artikelgruppe Bild:IMAGE Version:timestamp Memo:ntext Gesperrt:bit Preis:money "
        "Am:datetime"
    ),
    "KHKArtikelgruppen": "*Mandant *Artikelgruppe",
    "KHKArtikelLieferant": "*Mandant *Artikelnummer *Lieferant Kto",
    "KHKVKBelege": "*BelID Mandant Artikelnummer Kto",
    "KHKKontokorrent": "*Kto",
    "KHKArtikelStatus": "*Artikelnummer",
    "tKHKArtikel": "Artikelnummer",
    "KHKNummernkreise": "*Nummer",
    "Sonstiges": "*Id",
}
FOREIGN_KEYS = [
    ("KHKArtikelLieferant", "KHKArtikel", ["Mandant", "Artikelnummer"]),
    ("KHKVKBelege", "KHKArtikel", ["Mandant", "Artikelnummer"]),
    ("KHKVKBelege", "KHKKontokorrent", ["Kto"]),
]
PAGE_COUNTS = {
    "KHKArtikel": 128_006,
    "KHKArtikelLieferant": 32,
    "KHKKontokorrent": 64,
    "KHKVKBelege": 128_007,
}
TABLE_DATA = {
    "KHKArtikel": (
        "mandant int, artikelnummer string, artikelgruppe string, bild binary, version binary, memo string, "
        "gesperrt boolean, preis decimal(19,4), am timestamp_ntz",
        [
            (
                1,
                number,
                "G",
                b"img",
                b"v",
                "memo",
                locked,
                Decimal("1.2345"),
                MODIFIED_AT,
            )
            for number, locked in (("C", True), ("A", False), ("B", None))
        ],
    ),
    "KHKArtikelgruppen": ("mandant int, artikelgruppe string", []),
    "KHKArtikelLieferant": (
        "mandant int, artikelnummer string, lieferant string, kto string",
        [(1, "gone", "L", None)] * 2,
    ),
    "KHKNummernkreise": ("nummer string", [("1",)]),
}


class FakeSource:
    """In-memory source that records table reads. Reading a table not in `contents` raises `MissingInputError`."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.contents = {
            name: create_local_dataframe(spark, rows, schema)
            for name, (schema, rows) in TABLE_DATA.items()
        }
        self.reads = []

    def read(self, table: SourceTable) -> DataFrame:
        self.reads.append(table.name)
        if table.name not in self.contents:
            raise MissingInputError(f"No permission to read {table.name}.")
        return self.contents[table.name]

    def catalog(self, database: str | None = None) -> Catalog:
        rows = {name: [] for name in CATALOG_SCHEMAS}
        column_ids = {}
        for object_id, (table, column_specs) in enumerate(TABLE_SCHEMAS.items()):
            rows["cat_tables"].append((object_id, DATABASE, "dbo", table))
            for pos, column_spec in enumerate(column_specs.split(), 1):
                name, _, data_type = column_spec.lstrip("*").partition(":")
                column_ids[table, name] = (object_id, pos)
                rows["cat_columns"].append(
                    (object_id, pos, pos, name, data_type or "nvarchar", None, "YES")
                )
                if column_spec.startswith("*"):
                    rows["cat_index_columns"].append(
                        (object_id, 1, pos, pos, False, True, True)
                    )
            if table in PAGE_COUNTS:
                rows["cat_partitions"] += [
                    (
                        object_id,
                        index_id,
                        1,
                        PAGE_COUNTS[table] * 10,
                        PAGE_COUNTS[table],
                    )
                    for index_id in (1, 2)
                ]
        rows["cat_fk_columns"] = [
            (
                fk_id,
                f"fk{fk_id}",
                ordinal,
                *column_ids[parent_table, column],
                *column_ids[ref_table, column],
            )
            for fk_id, (parent_table, ref_table, columns) in enumerate(FOREIGN_KEYS, 1)
            for ordinal, column in enumerate(columns, 1)
        ]
        return Catalog(
            lambda name: create_local_dataframe(
                self.spark, rows[name], CATALOG_SCHEMAS[name]
            ),
            database=database,
        )
