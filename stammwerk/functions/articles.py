"""Row-level article predicates shared by reports, migration validation and streaming jobs. They never return null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stammwerk.functions.flags import is_cleared, is_set
from stammwerk.functions.text import normalize_text, is_blank, strip_start

# Article numbers with this prefix are used for free-text items and do not identify a single product.
CATCH_ALL_PREFIX = "999"


def is_catch_all() -> Column:
    return F.coalesce(
        strip_start("artikelnummer").startswith(CATCH_ALL_PREFIX), F.lit(False)
    )


def is_unnamed() -> Column:
    return is_blank("bezeichnung1")


def is_inactive() -> Column:
    return is_cleared("aktiv")


def is_traded() -> Column:
    return is_set("istverkaufsartikel") | is_set("istbestellartikel")


def exclusion_rules() -> dict[str, Column]:
    """Return the predicates that exclude an article from the migration, keyed by reason in reporting order."""
    return {
        "inactive": is_inactive(),
        "catch_all": is_catch_all(),
        "unnamed": is_unnamed(),
        "one_off": is_set("isteinmalartikel"),
    }


def normalize_unit(unit: Column | str) -> Column:
    """Normalize a unit of measure. For example, 'Stk.', ' STK' and 'stk' all become 'stk'."""
    return F.rtrim(normalize_text(unit), F.lit("."))
