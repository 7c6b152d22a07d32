"""Named accessors for the ERP's business tables, loaded from a delivered folder or an extract."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stammwerk.errors import MissingInputError
from stammwerk.sinks.publication import Release, get_latest_release
from stammwerk.sources.folders import TableFolder, to_delivered_name

TENANT = ["mandant"]
ARTICLE_KEY = ["mandant", "artikelnummer"]
GROUP_KEY = ["mandant", "artikelgruppe"]

BUSINESS_TABLES = (
    "artikel",
    "artikelgruppen",
    "artikellieferant",
    "artikelstueckliste",
    "vkpreise",
)

# Columns that reference an article number, by table.
ARTICLE_REFERENCES = {
    "artikellieferant": ("artikelnummer",),
    "vkpreise": ("artikelnummer",),
    "artikelstueckliste": ("stueckliste", "element"),
}

# User-facing article columns, in report order.
ARTICLE_COLUMNS = """
    artikelnummer bezeichnung1 bezeichnung2 matchcode artikelgruppe artikelart stuecklistentyp
    istverkaufsartikel istbestellartikel istersatzteil istverschleissteil istfertigungsartikel istunterbaugruppe
    isteinmalartikel ersatzartikelnummer hersteller hartikelnummer zeichnungsnummer basismengeneinheit
    verkaufsmengeneinheit lagermengeneinheit lagerfuehrung chargenpflicht aktiv warennummer ursprungsland
""".split()

MASTER_COLUMNS = [*TENANT, *ARTICLE_COLUMNS]

# The subset of article columns that are flags.
FLAG_COLUMNS = """
    istverkaufsartikel istbestellartikel istersatzteil istverschleissteil istfertigungsartikel istunterbaugruppe
    isteinmalartikel lagerfuehrung chargenpflicht aktiv
""".split()


def join_keys_to_article(column: str) -> dict[str, str]:
    """Return the join key mapping from an article number `column` to a table keyed by article."""
    return {"mandant": "mandant", column: "artikelnummer"}


def join_keys_from_article(column: str) -> dict[str, str]:
    """Return the join key mapping from a table keyed by article to an article number `column`."""
    return {"mandant": "mandant", "artikelnummer": column}


class MasterData:
    """Loads each table once, on first use, and lowercases its column names."""

    def __init__(self, loaders: Mapping[str, Callable[[], DataFrame]], origin: str):
        self._openers = loaders
        self._opened: dict[str, DataFrame] = {}
        self.origin = origin

    @classmethod
    def open(cls, spark: SparkSession, path: str | Sequence[str]) -> "MasterData":
        """Open the tables at `path`, which is a published extract or a folder of delivered tables.

        Given multiple paths, such as an extract and a folder of manual review decisions, each table is read from
        the first path that contains it.
        """
        source_paths = list(path) if isinstance(path, list | tuple) else [str(path)]
        loaders = {}
        for source_path in reversed(source_paths):
            if release := get_latest_release(spark, source_path):
                loaders |= _openers(release)
            else:
                folder = TableFolder(spark, source_path)
                loaders |= {
                    name: partial(folder.table, name) for name in folder.table_names()
                }
        return cls(loaders, ", ".join(source_paths))

    @classmethod
    def from_release(cls, release: Release) -> "MasterData":
        return cls(_openers(release), release.target)

    def table(self, name: str) -> DataFrame:
        if name not in self._openers:
            raise MissingInputError(
                f"There is no extract or delivery with the table {name} at {self.origin}."
            )
        if name not in self._opened:
            df = self._openers[name]()
            self._opened.setdefault(
                name, df.toDF(*[column.lower() for column in df.columns])
            )
        return self._opened[name]

    def require(self, names: Iterable[str]) -> None:
        """Open the tables eagerly to pin their file listings and fail fast if any cannot be opened."""
        self.tables(names)

    def tables(self, names: Iterable[str] = BUSINESS_TABLES) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    @property
    def articles(self) -> DataFrame:
        return self.table("artikel")

    @property
    def groups(self) -> DataFrame:
        return self.table("artikelgruppen")

    @property
    def supplier_links(self) -> DataFrame:
        return self.table("artikellieferant")

    @property
    def bom(self) -> DataFrame:
        return self.table("artikelstueckliste")

    @property
    def sales_prices(self) -> DataFrame:
        return self.table("vkpreise")

    @property
    def journal(self) -> DataFrame:
        return self.table("artikeljournal")

    @property
    def decisions(self) -> DataFrame:
        return self.table("review_decisions")


def _openers(release: Release) -> dict[str, Callable[[], DataFrame]]:
    """Return dataset loaders by delivered name. The ERP's own 'KHKArtikel' takes precedence over 'Artikel'."""
    return {
        to_delivered_name(name): partial(release.read, name)
        for name in sorted(release.datasets, key=len)
    }
