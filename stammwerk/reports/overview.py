"""Summary metrics for the overview sheet of the article report."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.functions.articles import (
    is_catch_all,
    is_inactive,
    is_traded,
    is_unnamed,
)
from stammwerk.functions.flags import is_set
from stammwerk.operators.frames import (
    create_local_dataframe,
    union_by_name,
    compute_totals,
)
from stammwerk.sources.masterdata import FLAG_COLUMNS, GROUP_KEY


def article_metric_conditions() -> dict[str, Column]:
    """Map each article metric's label to its filter condition, in report order."""
    is_sales_item = is_set("istverkaufsartikel")
    is_purchase_item = is_set("istbestellartikel")
    return {
        "Gesamtzahl Artikel": F.lit(True),
        "davon Verkaufsartikel": is_sales_item,
        "davon Bestellartikel": is_purchase_item,
        "Verkauf UND Einkauf": is_sales_item & is_purchase_item,
        "weder Verkauf noch Einkauf": ~is_traded(),
        "als Ersatzteil markiert": is_set("istersatzteil"),
        "als Verschleissteil markiert": is_set("istverschleissteil"),
        "Fertigungsartikel": is_set("istfertigungsartikel"),
        "Unterbaugruppen": is_set("istunterbaugruppe"),
        "mit Stueckliste (Vater)": F.col("hatstueckliste"),
        "mit mindestens 1 Lieferant": F.col("anzahllieferanten") > 0,
        "inaktiv (Aktiv = Nein)": is_inactive(),
        "ohne Bezeichnung1": is_unnamed(),
        "ohne zugeordnete Warengruppe": F.col("warengruppe").isNull(),
        "Artikelnummer beginnt mit '999'": is_catch_all(),
    }


def compute_overview_metrics(
    enriched: DataFrame, groups: DataFrame, supplier_links: DataFrame, bom: DataFrame
) -> DataFrame:
    """Return the 18 metrics as rows of `pos`, `kennzahl` and `wert`. Missing flag columns are treated as unset."""
    missing_flags = [name for name in FLAG_COLUMNS if name not in enriched.columns]
    with_all_flags = enriched.withColumns(
        dict.fromkeys(missing_flags, F.lit(None).cast("int"))
    )
    sections = [
        (
            with_all_flags,
            {
                label: F.count_if(condition)
                for label, condition in article_metric_conditions().items()
            },
        ),
        (groups.select(*GROUP_KEY).distinct(), {"Anzahl Warengruppen": F.count("*")}),
        (supplier_links, {"Anzahl Lieferanten-Zuordnungen": F.count("*")}),
        (bom, {"Anzahl Stuecklisten-Positionen": F.count("*")}),
    ]
    labels = [label for _, metrics in sections for label in metrics]
    return union_by_name(
        compute_totals(df, **metrics) for df, metrics in sections
    ).select(
        F.array_position(F.lit(labels), F.col("item")).cast("int").alias("pos"),
        F.col("item").alias("kennzahl"),
        F.col("amount").alias("wert"),
    )


def build_overview_sheet(
    metrics: DataFrame, source_name: str, created_at: datetime
) -> DataFrame:
    """Format the metrics as strings below a header with the source name, the run timestamp and a blank row."""
    header_lines = [
        f"Quelle: {source_name}",
        f"Erstellt: {created_at:%d.%m.%Y %H:%M}",
        "",
    ]
    header_df = create_local_dataframe(
        metrics.sparkSession,
        [(pos, line, "") for pos, line in enumerate(header_lines, -len(header_lines))],
        "pos int, kennzahl string, wert string",
    )
    sheet_df = header_df.unionByName(
        metrics.withColumn("wert", F.col("wert").cast("string"))
    )
    return sheet_df.orderBy("pos").drop("pos")
