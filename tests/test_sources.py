import uuid
from collections import Counter
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from stammwerk.catalog.discovery import file_inventory, table_inventory
from stammwerk.catalog.jobs import largest_tables
from stammwerk.catalog.keys import foreign_key_pairs, key_columns
from stammwerk.errors import MissingInputError, SettingsError
from stammwerk.extract.slim_copy import copy_small_tables
from stammwerk.extract.store import Extract
from stammwerk.extract.writer import copy_database_table, extract_database
from stammwerk.operators.frames import create_local_dataframe
from stammwerk.plans.files import extract_folder
from stammwerk.plans.jobs import WAREHOUSE_TABLES, folder_inventory, folder_slim_copy
from stammwerk.plans.warehouse import extract_warehouse
from stammwerk.settings import Connection, SelectionRules
from stammwerk.sinks.publication import open_release, publish
from stammwerk.sources.base import SourceTable
from stammwerk.sources.folders import ForeignKey, PlainFolder
from stammwerk.sources.masterdata import MasterData
from stammwerk.sources.sqlserver import SqlServer, build_jdbc_relation
from stammwerk.sources.warehouse import Warehouse
from tests.support import collect_row_multiset, rows

PRICES = [
    (key, None, text, Decimal("0.0001"))
    for key in (None, -(2**63), 0, 0, 5, 2**63 - 1)
    for text in (None, "", " Ü🔧 ")
]

# System views for a fake database with two tables.
SYSTEM_VIEWS = {
    "schemas": ("schema_id int, name string", [(1, "dbo")]),
    "tables": (
        "object_id int, schema_id int, name string",
        [(-5, 1, "Artikel"), (6, 1, "Preise")],
    ),
    "columns": (
        "object_id int, column_id int, name string",
        [(-5, 1, "Nr"), (6, 3, "ArtikelNr"), (99, 1, "OfAView")],
    ),
    "COLUMNS": (
        "TABLE_SCHEMA string, TABLE_NAME string, COLUMN_NAME string, ORDINAL_POSITION int, DATA_TYPE string, "
        "CHARACTER_MAXIMUM_LENGTH int, IS_NULLABLE string",
        [
            ("dbo", "Artikel", "Nr", 1, "nvarchar", 9, "NO"),
            ("dbo", "Preise", "ArtikelNr", 1, "nvarchar", 9, "YES"),
        ],
    ),
    "indexes": (
        "object_id int, index_id int, is_primary_key boolean, is_unique boolean",
        [(-5, 1, True, True)],
    ),
    "index_columns": (
        "object_id int, index_id int, column_id int, key_ordinal short, is_included_column boolean",
        [(-5, 1, 1, 1, False)],
    ),
    "dm_db_partition_stats": (
        "object_id int, index_id int, partition_number int, row_count long, reserved_page_count long",
        [(-5, 1, 1, 10, 32)],
    ),
    "partitions": (
        "object_id int, index_id int, partition_number int, rows long",
        [(-5, 1, 1, 10)],
    ),
    "foreign_keys": ("object_id int, name string", [(7, "FK_Preise")]),
    "foreign_key_columns": (
        "constraint_object_id int, constraint_column_id int, parent_object_id int, parent_column_id int, "
        "referenced_object_id int, referenced_column_id int",
        [(7, 1, 6, 3, -5, 1)],
    ),
    "databases": (
        "name string, database_id int",
        [("Nord", 5), ("Offline", 6), ("Sued", 7), ("Leer", 8)],
    ),
}


@pytest.fixture(scope="module")
def database(spark, frame, tmp_path_factory) -> Connection:
    """Create an in-memory Derby database in the Spark JVM."""
    spark._jvm.System.setProperty(
        "derby.system.home", str(tmp_path_factory.mktemp("derby"))
    )
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
    frame("k bigint, unfilled int, t string, d decimal(19,4)", PRICES).write.jdbc(
        url, "prices"
    )
    return Connection(url)


def test_table_copy_preserves_data_types(spark, database, target):
    copied_df = copy_database_table(spark, database, "app.prices", ["k"], target).read(
        "prices"
    )
    assert collect_row_multiset(copied_df) == Counter(PRICES)
    assert [data_type for _, data_type in copied_df.dtypes] == [
        "bigint",
        "int",
        "string",
        "decimal(19,4)",
    ]


def test_table_copy_preserves_binary_columns(spark, frame, database, target):
    frame("k int, picture binary, locked boolean", [(1, b"abc", None)]).write.jdbc(
        database.url, "pictures"
    )
    assert rows(
        copy_database_table(spark, database, "pictures", ["k"], target).read("pictures")
    ) == [(1, b"abc", None)]


class FakeCatalogServer(SqlServer):
    """Serves `SYSTEM_VIEWS`, denies access to views in `refused` and records requested views in `asked`."""

    def __init__(self, spark, refused: tuple[str, ...] = ()):
        super().__init__(spark, Connection())
        self.refused, self.asked = refused, set()

    def view(self, *name_parts: str):
        self.asked.add(name_parts[-1])
        if name_parts[0] == "Offline":
            raise MissingInputError("The database is offline.")
        if name_parts[-1] in self.refused:
            raise MissingInputError("Permission denied.")
        schema, view_rows = SYSTEM_VIEWS[name_parts[-1]]
        return create_local_dataframe(
            self.spark, [] if name_parts[0] == "Leer" else view_rows, schema
        )

    def read_divided(self, table, types, key):
        return create_local_dataframe(
            self.spark, [(str(types), str(key))], "types string, key string"
        )


def test_unprivileged_user_can_extract_and_count_but_not_read_table_sizes(
    spark, target
):
    server = FakeCatalogServer(spark, refused=("dm_db_partition_stats",))
    assert extract_database(server, "Nord", target).table_names == ["Artikel", "Preise"]
    assert not server.asked & {"dm_db_partition_stats", "partitions"}
    assert rows(table_inventory(server.catalog("Nord")), "table_name", "row_count") == [
        ("Artikel", 10)
    ]
    with pytest.raises(MissingInputError, match="no table sizes"):
        copy_small_tables(server, "Nord", target)
    assert Extract.open(spark, target).table_names == ["Artikel", "Preise"]


def test_sql_variant_columns_are_converted_server_side():
    table = SourceTable("Nord", "dbo", 'A"B')
    assert build_jdbc_relation(table, {"Id": "int"}) == '"Nord"."dbo"."A""B"'
    assert build_jdbc_relation(table, {"Id": "int", "Wert": "sql_variant"}) == (
        '(SELECT "Id", CONVERT(nvarchar(max), "Wert") AS "Wert" FROM "Nord"."dbo"."A""B") AS readable'
    )


def test_master_data_resolves_each_table_from_first_matching_source(
    spark, frame, erp_dir, target
):
    publish(
        {"KHKArtikel": frame("Mandant int", [(1,)]), "Artikel": frame("other int", [])},
        target,
    )
    data = MasterData.open(spark, [target, erp_dir])
    assert (
        data.articles.columns == ["mandant"] and "decision_id" in data.decisions.columns
    )
    with pytest.raises(MissingInputError, match="vkpreise"):
        MasterData.open(spark, target).table("vkpreise")


def test_folder_without_catalog_supports_inventory_and_extraction(
    spark, frame, tmp_path, target
):
    parts = [(1, datetime(2026, 1, 2, 3, 4), [0.5])] * 2
    frame("id int, seen timestamp_ntz, shape array<float>", parts).write.parquet(
        str(tmp_path / "parts.parquet")
    )
    frame("part int", [(1,), (2,), (None,)]).write.parquet(
        str(tmp_path / "stock.parquet")
    )
    frame("at timestamp", []).write.parquet(str(tmp_path / "log.parquet"))
    (tmp_path / "broken.parquet").write_text("made up for the test: not a Parquet file")
    folder = PlainFolder(
        spark, str(tmp_path), foreign_keys=[ForeignKey("stock", ("PART",), "parts")]
    )

    assert sorted(rows(file_inventory(folder))) == [
        ("log", 1, "at", "datetime", 0),
        ("parts", 1, "id", "int", 2),
        ("parts", 2, "seen", "datetime", 2),
        ("parts", 3, "shape", "array<float>", 2),
        ("stock", 1, "part", "int", 3),
    ]
    assert sorted(
        rows(
            extract_folder(
                folder, SelectionRules(seed_keywords=("part", "broken")), target
            )
        )
    ) == [
        ("broken", "seed", None, None),
        ("log", "unrelated", None, None),
        ("parts", "seed", 2, 0),
        ("stock", "linked", 3, 1),
    ]
    assert rows(Extract.open(spark, target).read("parts")) == parts
    with pytest.raises(SettingsError, match="typo"):
        PlainFolder(
            spark,
            str(tmp_path),
            ["stock", "parts"],
            [ForeignKey("stock", ("typo",), "parts")],
        ).catalog()


def test_folder_slim_copy_sums_file_sizes_and_enforces_size_limit(
    spark, erp_dir, tmp_path, target
):
    source_df = spark.read.parquet(f"{erp_dir}/events.parquet")
    source_df.repartition(3).write.parquet(str(tmp_path / "small.parquet"))
    # Neither dummy file is valid Parquet, and the large one must never be read.
    (tmp_path / "large.parquet").write_bytes(bytes(1_310_720))
    (tmp_path / "broken.parquet").write_bytes(bytes(1_048_576))
    small_bytes = sum(
        file.stat().st_size for file in Path(tmp_path, "small.parquet").glob("part-*")
    )

    report = sorted(
        rows(folder_slim_copy(spark, str(tmp_path), target, None, max_table_mb=1))
    )
    assert report[0] == ("broken", 1_048_576, 1, 2, "failed", None)
    assert report[1] == ("large", 1_310_720, Decimal("1.3"), 1, "skipped", None)
    assert (*report[2][:2], *report[2][3:]) == (
        "small",
        small_bytes,
        3,
        "copied",
        source_df.count(),
    )
    with pytest.raises(MissingInputError, match="no table sizes"):
        folder_slim_copy(spark, str(tmp_path), target, ["absent"])
    assert collect_row_multiset(
        open_release(spark, target).read("default.small")
    ) == collect_row_multiset(source_df)


def test_spark_catalog_tables_are_listed_and_extracted(spark, frame, tmp_path, target):
    for database in ("werk", "ohne_tabellen"):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path / database}'")
    timestamp = datetime(2026, 1, 2)
    articles = frame(
        "bild binary, gesperrt boolean, am timestamp_ntz",
        [(b"x", True, timestamp), (None, None, None)],
    )
    for name in ("artikel", "journal", "lager"):
        articles.write.saveAsTable(f"werk.{name}")
    (tmp_path / "werk" / "lager" / "part-9.parquet").write_text(
        "made up for the test: not a Parquet file"
    )

    run = extract_warehouse(Warehouse(spark, ["werk", "ohne_tabellen"]), "werk", target)
    assert sorted(rows(run.outcomes())) == [
        ("ohne_tabellen", None, "no_tables", None, None),
        ("werk", "artikel", "exported", 2, 3),
        ("werk", "journal", "not_selected", None, None),
        ("werk", "lager", "failed", None, None),
    ]
    assert collect_row_multiset(run.extract.read("artikel")) == Counter(
        [(None, 1, timestamp), (None, 0, None)]
    )
    assert run.extract.size_mb() > 0


def test_warehouse_inventory_lists_all_columns_with_exact_row_counts(
    spark, erp_dir, duck
):
    expected = [
        (name, pos, column, len(duck.view(name)))
        for name in WAREHOUSE_TABLES
        for pos, column in enumerate(duck.view(name).columns, 1)
    ]
    assert collect_row_multiset(
        folder_inventory(spark, erp_dir),
        "table_name",
        "pos",
        "column_name",
        "row_count",
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("types", "key", "reader", "division"),
    [
        ({"Id": "bigint", "Name": "nvarchar"}, ["Id"], "read_in_slices", (["Id"],)),
        (
            {"Id": "int", "Nr": "nvarchar"},
            ["Id", "Nr"],
            "read_in_buckets",
            ('ABS(CHECKSUM("Id", "Nr") % 8)',),
        ),
        (
            {"Nr": "nvarchar", "Memo": "ntext"},
            [],
            "read_in_buckets",
            ('ABS(CHECKSUM("Nr", DATALENGTH("Memo")) % 8)',),
        ),
        (
            {"Memo": "ntext"},
            [],
            "read_in_buckets",
            ('ABS(CHECKSUM(DATALENGTH("Memo")) % 8)',),
        ),
    ],
)
def test_sql_server_selects_partitioning_strategy_by_key(
    spark, monkeypatch, types, key, reader, division
):
    monkeypatch.setattr(f"stammwerk.sources.sqlserver.{reader}", lambda *args: args[3:])
    assert (
        SqlServer(spark, Connection()).read_divided(
            SourceTable("Nord", "dbo", "T"), types, key
        )
        == division
    )
