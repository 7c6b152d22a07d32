from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stammwerk.errors import MissingInputError, NameCollisionError, SettingsError
from stammwerk.extract import slim_copy, store
from stammwerk.extract.audit import audit_extract
from stammwerk.extract.store import Extract
from stammwerk.extract.writer import attach_constraints, extract_database, write_extract
from stammwerk.quality.jobs import constraint_audit
from stammwerk.sinks.publication import DraftRelease, publish
from stammwerk.sources.base import SourceColumn, SourceTable
from tests.small_source import DATABASE, MODIFIED_AT, FakeSource
from tests.support import collect_row_multiset, rows, read_rows_in_file_order


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory) -> Extract:
    return extract_database(
        FakeSource(spark), DATABASE, str(tmp_path_factory.mktemp("extract"))
    )


def tables(*names: str) -> list[SourceTable]:
    return [SourceTable(DATABASE, "dbo", name) for name in names]


def test_columns_are_converted_by_source_type(extract):
    shared_values = ("G", None, None, "memo")
    assert sorted(rows(extract.read("KHKArtikel"))) == [
        (1, number, *shared_values, locked, Decimal("1.2345"), MODIFIED_AT)
        for number, locked in (("A", 0), ("B", 0), ("C", 1))
    ]
    assert (
        dict(extract.read("KHKArtikel").dtypes).items()
        >= {
            "bild": "int",
            "version": "int",
            "gesperrt": "int",
        }.items()
    )


def test_manifests_list_exported_tables_only(extract):
    expected_row_counts = {
        "KHKArtikel": 3,
        "KHKArtikelgruppen": 0,
        "KHKArtikelLieferant": 2,
        "KHKNummernkreise": 1,
    }
    assert (
        dict(rows(extract.read(store.TABLES), "table", "rows")) == expected_row_counts
    )
    assert {
        table for (table,) in rows(extract.read(store.COLUMNS), "table")
    } == expected_row_counts.keys()
    assert extract.read("KHKArtikelgruppen").columns == ["mandant", "artikelgruppe"]
    assert rows(extract.read(store.FAILURES)) == [
        ("KHKKontokorrent", "dbo", "No permission to read KHKKontokorrent.")
    ]
    assert extract.summary() == {
        "tables_exported": 4,
        "tables_failed": 1,
        "declared": 5,
        "inferred": 3,
        "join_columns": 6,
    }


def test_tables_are_clustered_by_join_columns(extract):
    join_columns_df = (
        extract.read(store.JOIN_COLUMNS)
        .filter("table_name = 'KHKArtikel'")
        .orderBy("sort_position")
    )
    assert rows(join_columns_df, "column_name") == [
        ("Artikelnummer",),
        ("Artikelgruppe",),
        ("Mandant",),
    ]
    (table_dir,) = extract.release.paths("KHKArtikel")
    assert [row["artikelnummer"] for row in read_rows_in_file_order(table_dir)] == [
        "A",
        "B",
        "C",
    ]
    bloom_filter_columns = duckdb.sql(
        f"SELECT path_in_schema FROM parquet_metadata('{table_dir}/*.parquet') WHERE bloom_filter_offset > 0"
    )
    assert ("artikelnummer",) in bloom_filter_columns.fetchall()


def test_attach_constraints_is_idempotent_and_preserves_other_datasets(spark, extract):
    for _ in range(2):
        updated_extract = attach_constraints(FakeSource(spark), extract.release.target)
        assert rows(
            updated_extract.read(store.CONSTRAINTS), "fk_name", "parent_columns"
        ) == [("fk1", ["Mandant", "Artikelnummer"])]
        assert all(
            updated_extract.release.datasets[name] == dataset
            for name, dataset in extract.release.datasets.items()
        )
    assert updated_extract.constraint_summary() == {
        "constraints": 1,
        "child_tables": 1,
        "ref_tables": 1,
        "column_pairs": 2,
    }


def test_sql_queries_extract_without_leaking_temp_views(spark, extract):
    result = extract.sql(
        "WITH n AS (SELECT count(*) AS rows FROM khkartikel) SELECT `table` FROM _tables JOIN n USING (rows)"
    )
    assert rows(result) == [("KHKArtikel",)]
    with pytest.raises(AnalysisException):
        extract.sql("SELECT * FROM KHKKontokorrent")
    assert not spark.catalog.tableExists("KHKArtikel")


def test_sql_resolves_only_extract_tables(spark, extract, target):
    spark.range(9).write.parquet(target)
    spark.range(9).createTempView("KHKArtikel")
    spark.range(9).createTempView("unrelated")
    spark.read.parquet(target).createGlobalTempView("shared")
    try:
        result = extract.sql("SELECT artikelnummer FROM KHKArtikel ORDER BY 1 DESC")
        assert rows(result) == [("C",), ("B",), ("A",)] and result.sparkSession is spark
        for external_table in (
            "unrelated",
            "global_temp.shared",
            f"parquet.`{target}`",
        ):
            with pytest.raises((AnalysisException, MissingInputError)):
                extract.sql(f"SELECT * FROM {external_table}")
    finally:
        spark.catalog.dropTempView("KHKArtikel")
        spark.catalog.dropTempView("unrelated")
        spark.catalog.dropGlobalTempView("shared")


def test_audit_detects_constraint_violations_and_damaged_tables(spark, target):
    extract_database(FakeSource(spark), DATABASE, target)
    assert collect_row_multiset(
        audit_extract(spark, target).tables, "status", "constraint_count"
    ) == {("intact", 0): 4}
    extract = attach_constraints(FakeSource(spark), target)
    assert rows(constraint_audit(spark, target), "fk_name", "orphan_rows") == [
        ("fk1", 2)
    ]

    damaged_release = DraftRelease(spark, target, base=extract.release)
    damaged_release.write(
        "KHKArtikelgruppen", extract.read("KHKArtikelgruppen").drop("mandant")
    )
    damaged_release.write("KHKNummernkreise", extract.read("KHKNummernkreise").limit(0))
    damaged_release.publish()
    Path(extract.release.paths("KHKArtikel")[0], "part-9.parquet").write_text(
        "made up for the test: not Parquet"
    )
    files_before_audit = sorted(Path(target).rglob("*"))

    audit = audit_extract(spark, target)
    assert sorted(rows(audit.tables.drop("size_bytes"))) == [
        ("KHKArtikel", "damaged", 3, None, 0, 0),
        ("KHKArtikelLieferant", "intact", 2, 2, 1, 2),
        ("KHKArtikelgruppen", "damaged", 0, 0, 0, 0),
        ("KHKNummernkreise", "damaged", 1, 0, 0, 0),
    ]
    assert (
        0
        < sum(size for (size,) in rows(audit.tables, "size_bytes"))
        < audit.size_mb * 1e6
    )
    assert sorted(Path(target).rglob("*")) == files_before_audit


def test_missing_inputs_raise_descriptive_errors(spark, target):
    with pytest.raises(SettingsError, match="No source database"):
        extract_database(FakeSource(spark), "", target)
    with pytest.raises(MissingInputError, match="no database Frima"):
        extract_database(FakeSource(spark), "Frima", target)
    with pytest.raises(MissingInputError, match="no finished extract"):
        attach_constraints(FakeSource(spark), target)
    publish({"other": spark.range(1)}, target)
    with pytest.raises(MissingInputError, match="manifest"):
        Extract.open(spark, target)


def test_rejects_table_name_collisions(spark, target):
    colliding_tables = [
        SourceTable(DATABASE, "dbo", "Preise"),
        SourceTable(DATABASE, "alt", "PREISE"),
    ]
    with pytest.raises(NameCollisionError, match="dbo.Preise, alt.PREISE"):
        write_extract(
            spark, lambda _: spark.range(1), DATABASE, colliding_tables, target
        )


def test_preserves_special_characters_in_table_and_column_names(spark, frame, target):
    table = SourceTable(
        DATABASE, "dbo", "Stück liste.alt", (SourceColumn("Ist.Gültig", "bit"),)
    )
    result = write_extract(
        spark,
        lambda _: frame("`Ist.Gültig` boolean, `a b` int", [(None, 1)]),
        DATABASE,
        [table],
        target,
    )
    for _ in range(2):
        assert rows(
            result.sql("SELECT `Ist.Gültig`, `a b` FROM `Stück liste.alt`")
        ) == [(0, 1)]


def test_excludes_table_that_fails_during_write(spark, target):
    def read_table(table: SourceTable):
        return spark.range(0, 100, 1, 2).filter(
            F.assert_true(F.lit(table.name == "good") | (F.col("id") < 90)).isNull()
        )

    result = write_extract(spark, read_table, DATABASE, tables("bad", "good"), target)
    assert (result.table_names, result.failed_tables) == (["good"], ["bad"])


def test_interrupted_run_is_not_published_and_can_resume(spark, target):
    def read_until_interrupted(table: SourceTable):
        if table.name == "second":
            raise InterruptedError
        return spark.range(2)

    def get_row_counts() -> dict[str, int]:
        return {
            name: table.count()
            for name, table in Extract.open(spark, target).tables().items()
        }

    write_extract(spark, lambda _: spark.range(1), DATABASE, tables("outdated"), target)
    with pytest.raises(InterruptedError):
        write_extract(
            spark,
            read_until_interrupted,
            DATABASE,
            tables("first", "second"),
            target,
            run_id="monday",
        )
    assert get_row_counts() == {"outdated": 1}

    write_extract(
        spark,
        lambda _: spark.range(3),
        DATABASE,
        tables("first", "second"),
        target,
        run_id="monday",
    )
    assert get_row_counts() == {"first": 2, "second": 3}
    write_extract(
        spark,
        lambda _: spark.range(4),
        DATABASE,
        tables("first", "second"),
        target,
        run_id="monday",
    )
    assert get_row_counts() == {"first": 4, "second": 4}


def test_slim_copy_filters_on_rounded_size_and_preserves_values(spark, target):
    source = FakeSource(spark)
    copy = slim_copy.copy_small_tables(source, DATABASE, target)
    assert sorted(
        rows(copy.read(slim_copy.COPY_LOG), "size_mb", "table_name", "status")
    ) == [
        (Decimal("0.3"), "KHKArtikelLieferant", "copied"),
        (Decimal("0.5"), "KHKKontokorrent", "failed"),
        (Decimal("1000.0"), "KHKArtikel", "copied"),
        (Decimal("1000.1"), "KHKVKBelege", "skipped"),
    ]
    assert "KHKVKBelege" not in source.reads
    assert collect_row_multiset(copy.read("dbo.KHKArtikel")) == collect_row_multiset(
        source.contents["KHKArtikel"]
    )
    file_metadata = [
        pq.read_metadata(file)
        for file in Path(copy.paths("dbo.KHKArtikel")[0]).glob("*.parquet")
    ]
    assert {
        metadata.row_group(0).column(0).compression
        for metadata in file_metadata
        if metadata.num_rows
    } == {"ZSTD"}
