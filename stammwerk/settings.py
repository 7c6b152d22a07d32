"""Settings for discovery, table selection and relationship inference, loadable from a TOML file."""

import tomllib
from dataclasses import dataclass, field, fields, is_dataclass
from datetime import date
from pathlib import Path

from stammwerk.errors import SettingsError

SELECTION_MODES = ("entities", "khk", "all")


@dataclass(frozen=True)
class DiscoveryRules:
    """Rules for which databases to inventory and which of their tables to inspect in detail."""

    # The server's built-in databases.
    system_databases: tuple[str, ...] = ("master", "tempdb", "model", "msdb")
    # Table name substrings that suggest article, BOM, price or stock data.
    keywords: tuple[str, ...] = (
        "artikel",
        "stueck",
        "stück",
        "warengr",
        "preis",
        "nummer",
        "lager",
    )
    # Exact names of additional tables whose schemas should be collected.
    expected_tables: tuple[str, ...] = ()


@dataclass(frozen=True)
class SelectionRules:
    """Rules for which tables to extract. Name matching is literal and case-insensitive.

    Mode 'all' selects every table, and 'khk' selects tables whose name contains 'khk'. Mode 'entities' selects the
    seed tables and those connected to them by foreign keys, then applies the exclusions, then adds `extra_tables`.
    """

    mode: str = "entities"
    # Name substrings of business entity tables.
    seed_keywords: tuple[str, ...] = tuple(
        "artikel produkt material stueck stück bom lieferant kunde adresse warengr preis lager einheit".split()
    )
    # Name substrings of transaction, history and statistics tables.
    excluded_fragments: tuple[str, ...] = tuple(
        "beleg buchung journal bewegung bewertung archiv histo logbuch protokoll print import abgleich dispo "
        "planung webshop stat opportunity vermietung liquid kosten".split()
    )
    # Name prefixes of temporary, backup and system tables.
    excluded_prefixes: tuple[str, ...] = (
        "tkhk",
        "bak_",
        "usys",
        "fs",
        "dt",
        "tmp",
        "bs",
        "bcs",
    )
    # Tables to include even if no keyword or foreign key selects them.
    extra_tables: tuple[str, ...] = ("KHKNummernkreise",)

    def __post_init__(self):
        if self.mode not in SELECTION_MODES:
            raise SettingsError(
                f"Unknown selection mode {self.mode!r}. Use one of: {', '.join(SELECTION_MODES)}."
            )


@dataclass(frozen=True)
class InferenceRules:
    """Rules for inferring a foreign key from a column that shares its name with a key column."""

    enabled: bool = True
    min_name_length: int = 4
    # Column names that are too generic to imply a relationship.
    generic_names: tuple[str, ...] = tuple(
        "mandant id guid nummer pos position zeile sdobjmemo dispositionsart aktiv gesperrt".split()
    )


@dataclass(frozen=True)
class Connection:
    """JDBC connection and read tuning settings for a local or remote database."""

    url: str = ""
    user: str = ""
    # The environment variable that holds the password, which is never stored in a settings file.
    password_variable: str = ""
    fetch_size: int = 50_000
    # Maximum number of parallel connections per table.
    slices: int = 8
    # Additional options for Spark's JDBC source.
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Settings:
    # The company database used by single-database jobs.
    database: str = "ERP_STAMM"
    # The first day on the new system.
    go_live: date = date(2026, 9, 1)
    discovery: DiscoveryRules = field(default_factory=DiscoveryRules)
    selection: SelectionRules = field(default_factory=SelectionRules)
    inference: InferenceRules = field(default_factory=InferenceRules)
    connection: Connection = field(default_factory=Connection)

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a TOML file with one section per rule group. Omitted settings keep their defaults."""
        return _from_toml(cls, tomllib.loads(Path(path).read_text(encoding="utf-8")))


def _from_toml[T](settings_class: type[T], config: dict) -> T:
    field_types = {setting.name: setting.type for setting in fields(settings_class)}
    unknown_keys = sorted(config.keys() - field_types.keys())
    if unknown_keys:
        raise SettingsError(
            f"Unknown setting(s) for {settings_class.__name__}: {', '.join(unknown_keys)}."
        )

    def convert(name: str, value: object) -> object:
        if is_dataclass(field_types[name]):
            return _from_toml(field_types[name], value)
        return tuple(value) if isinstance(value, list) else value

    return settings_class(
        **{name: convert(name, value) for name, value in config.items()}
    )


DEFAULTS = Settings()
