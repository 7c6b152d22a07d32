"""Price coverage, outliers, quantiles and effective prices at go-live."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stammwerk.articles import article_groups, article_keys
from stammwerk.functions.articles import is_catch_all
from stammwerk.operators.joins import lookup_join
from stammwerk.operators.lineage import materialize
from stammwerk.operators.ordering import lower_median
from stammwerk.sources.masterdata import ARTICLE_KEY, GROUP_KEY

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
# This sketch size keeps the rank error below 0.2% and is exact for groups smaller than the sketch.
SKETCH_SIZE = 2000
# Encoded as tick offsets from the midpoint of their range, all positive 19-digit prices fit into 64 bits.
TICK = Decimal("0.0001")
TICK_ORIGIN = Decimal(5 * 10**14)


def has_valid_price() -> Column:
    """Check that the price is positive. Null, zero and negative values are placeholders."""
    return F.col("einzelpreis") > 0


def discount_percent() -> Column:
    """Return the discount percentage, treating null as zero."""
    return F.coalesce("rabattsatz", F.lit(0))


def has_valid_discount() -> Column:
    return (discount_percent() >= 0) & (discount_percent() < 100)


def get_lowest_purchase_prices(supplier_links: DataFrame) -> DataFrame:
    return (
        supplier_links.filter(has_valid_price())
        .groupBy(*ARTICLE_KEY)
        .agg(F.min("einzelpreis").alias("purchase_price"))
    )


def compute_price_coverage(
    articles: DataFrame, sales_prices: DataFrame, supplier_links: DataFrame
) -> DataFrame:
    """Count sales and purchase prices per article. 'sales_only' has no margin; 'neither' is not ready for go-live."""
    coverage = article_keys(articles)
    for name, prices in (
        ("sales_prices", sales_prices),
        ("purchase_prices", supplier_links),
    ):
        counts = (
            prices.filter(has_valid_price())
            .groupBy(*ARTICLE_KEY)
            .agg(F.count("*").alias(name))
        )
        coverage = coverage.join(counts, ARTICLE_KEY, "left").fillna({name: 0})
    has_sales_price = F.col("sales_prices") > 0
    has_purchase_price = F.col("purchase_prices") > 0
    price_class = (
        F.when(has_sales_price & has_purchase_price, "both")
        .when(has_sales_price, "sales_only")
        .when(has_purchase_price, "purchase_only")
        .otherwise("neither")
    )
    return coverage.withColumn("price_class", price_class)


def get_prices_as_of(
    as_of_date: date,
    articles: DataFrame,
    sales_prices: DataFrame,
    supplier_links: DataFrame,
) -> DataFrame:
    """Return the effective sales price per article and price list, with its margin over the lowest purchase price.

    A null start date means the price has always been valid. Ties on start date resolve to the highest price.
    """
    effective_prices = (
        sales_prices.filter(
            has_valid_price()
            & (F.col("gueltigab").isNull() | (F.col("gueltigab") <= as_of_date))
        )
        .groupBy(*ARTICLE_KEY, "preisliste")
        .agg(F.max(F.struct("gueltigab", "einzelpreis")).alias("price"))
        .select(*ARTICLE_KEY, "preisliste", "price.*")
    )
    costs = article_keys(articles).join(
        get_lowest_purchase_prices(supplier_links), ARTICLE_KEY, "left"
    )
    margin = (F.col("einzelpreis") - F.col("purchase_price")).cast("decimal(19,4)")
    return lookup_join(effective_prices, costs, ARTICLE_KEY, "inner").withColumn(
        "margin", margin
    )


def price_outliers(
    supplier_links: DataFrame, factor: int = 10, min_prices: int = 3
) -> DataFrame:
    """Find purchase prices above `median * factor` or below `median / factor` for their article.

    Outliers require a max/min price ratio above `factor`, so medians are computed only for those articles.
    """
    price = F.col("einzelpreis")
    prices = supplier_links.filter(has_valid_price() & ~is_catch_all()).select(
        *ARTICLE_KEY, "lieferant", price
    )
    candidate_articles = (
        prices.groupBy(*ARTICLE_KEY)
        .agg(
            F.count("*").alias("price_count"),
            (F.max(price) > F.min(price) * factor).alias("is_wide"),
        )
        .filter(F.col("is_wide") & (F.col("price_count") >= min_prices))
    )
    candidates = materialize(
        lookup_join(prices, candidate_articles, ARTICLE_KEY, "inner")
    )
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(
            candidates,
            lower_median(candidates, ARTICLE_KEY, "einzelpreis", "median_price"),
            ARTICLE_KEY,
            "inner",
        )
        .select(*prices.columns, median, "price_count", direction.alias("direction"))
        .filter(F.col("direction").isNotNull())
    )


def estimate_price_quantiles(
    articles: DataFrame, supplier_links: DataFrame
) -> DataFrame:
    """Estimate purchase price quantiles per product group using mergeable KLL sketches.

    Prices are encoded as integer ten-thousandths rather than doubles, so every quantile is an exact input price.
    """
    prices = lookup_join(
        supplier_links.filter(has_valid_price()),
        article_groups(articles),
        ARTICLE_KEY,
        "inner",
    )
    ticks = ((F.col("einzelpreis") - TICK_ORIGIN) * int(1 / TICK)).cast("long")
    sketch = F.kll_sketch_agg_bigint(ticks, SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(sketch, F.lit([*QUANTILES.values()]))

    def decode_quantile(index: int) -> Column:
        return (F.col("ticks")[index] * TICK + TICK_ORIGIN).cast("decimal(19,4)")

    return (
        prices.groupBy(*GROUP_KEY)
        .agg(F.count("*").alias("price_count"), quantiles.alias("ticks"))
        .withColumns(
            {name: decode_quantile(index) for index, name in enumerate(QUANTILES)}
        )
        .drop("ticks")
    )
