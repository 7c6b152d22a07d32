"""Machine learning jobs. Predictions are published with their test set `quality` metrics, which are also logged."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stammwerk.catalog.relationships import inferred_relationships
from stammwerk.catalog.selection import materialize_selection
from stammwerk.learning import articles
from stammwerk.learning.models import Prediction
from stammwerk.learning.relationships import score_fk_candidates
from stammwerk.learning.themes import catch_all_themes
from stammwerk.operators.frames import create_local_dataframe
from stammwerk.settings import DEFAULTS, Settings
from stammwerk.sinks.publication import publish
from stammwerk.sources.folders import DeliveredFolder
from stammwerk.sources.masterdata import MasterData

log = logging.getLogger(__name__)


def predict_article_group(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict a product group for every article, mainly for those without a valid one."""
    data = MasterData.open(spark, data_dir)
    return _publish(articles.predict_groups(data.articles, data.groups), target)


def predict_spare_part(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score how likely each article is a spare part, to help fill in missing flags."""
    return _publish(
        articles.score_spare_parts(MasterData.open(spark, data_dir).articles), target
    )


def predict_purchase_price(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate a purchase price for every article, so margins can be computed where the price is missing."""
    data = MasterData.open(spark, data_dir)
    return _publish(
        articles.estimate_purchase_prices(data.articles, data.supplier_links), target
    )


def predict_review_decision(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Score how likely each article is to be approved for migration, to prioritize the remaining reviews."""
    data = MasterData.open(spark, data_dir)
    return _publish(
        articles.score_migration_verdicts(data.articles, data.decisions), target
    )


def rank_inferred_relationships(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the relationships inferred from names, for databases that declare no foreign keys."""
    catalog = DeliveredFolder(spark, data_dir).catalog()
    selected, fk_pairs = materialize_selection(catalog, settings.selection)
    candidates = inferred_relationships(catalog, selected, settings.inference)
    return _publish(score_fk_candidates(catalog, candidates, fk_pairs), target)


def cluster_catch_all_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster catch-all articles into themes to separate recurring products from noise."""
    return catch_all_themes(MasterData.open(spark, data_dir).articles)


def _publish(prediction: Prediction, target: str | None) -> DataFrame:
    log.info("Quality on the test rows: %s", prediction.quality)
    metrics = [
        (metric, None if value is None else float(value))
        for metric, value in prediction.quality.items()
    ]
    quality = create_local_dataframe(
        prediction.rows.sparkSession, metrics, "metric string, value double"
    )
    return publish({"predictions": prediction.rows, "quality": quality}, target).read(
        "predictions"
    )
