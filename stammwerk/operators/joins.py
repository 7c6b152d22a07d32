"""Equi-joins for data with skewed join keys, such as a screw that is used in every assembly.

Adaptive query execution (AQE) splits a skewed join partition only if both inputs come directly from a shuffle. A
lookup table that was just aggregated by the join key does not: Spark reuses the aggregate's partitioning, and all
rows of the hot key stay in one task. These joins always compare with `<=>`, which hashes differently from the
aggregate, so the (already reduced) lookup side gets its own shuffle and the skewed partition can be split.
For the same reason, avoid consecutive lookups on the same hot key: combine the lookup tables first.

No join hints are used: Spark broadcasts a side only when its size is under the session's threshold. Materialize
lookup tables that are usually tiny or empty, so that Spark knows their size before it shuffles the other side.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stammwerk.operators.frames import (
    all_not_null,
    quote_identifier,
    quoted,
    repartition_evenly,
)
from stammwerk.operators.lineage import materialize_measured

TILE_ROWS = 1000

# Shared column names, or a mapping from left-side to right-side column names.
type JoinKeys = Sequence[str] | Mapping[str, str]


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Add the non-key columns of `lookup_df` to `df`. Null keys do not match unless `nulls_match` is set."""
    key_mapping = _normalize_join_keys(on)
    if not nulls_match:
        lookup_df = lookup_df.filter(all_not_null(key_mapping.values()))
    aliases = {right: f"_lookup_{right}" for right in key_mapping.values()}
    condition = " AND ".join(
        f"{quote_identifier(left)} <=> {quote_identifier(aliases[right])}"
        for left, right in key_mapping.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, lookup_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key exists in `lookup_df`."""
    return lookup_join(df, _distinct_keys(lookup_df, on), on, "left_semi")


def anti_join(df: DataFrame, lookup_df: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key does not exist in `lookup_df`, including rows with a null key."""
    return lookup_join(df, _distinct_keys(lookup_df, on), on, "left_anti")


def with_existence_flag(
    df: DataFrame,
    lookup_df: DataFrame,
    on: JoinKeys,
    output_col: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Add a boolean column indicating whether the row's join key exists in `lookup_df`."""
    flags = _distinct_keys(lookup_df, on).withColumn(output_col, F.lit(True))
    return lookup_join(df, flags, on, nulls_match=nulls_match).withColumn(
        output_col, F.col(output_col).isNotNull()
    )


def with_child_count(
    df: DataFrame,
    children: DataFrame,
    on: JoinKeys,
    output_col: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Add the number of `children` rows that match the row's join key, or 0 if there are none."""
    counts = children.groupBy(*_normalize_join_keys(on).values()).agg(
        F.count("*").alias(output_col)
    )
    return lookup_join(df, counts, on, nulls_match=nulls_match).withColumn(
        output_col, F.coalesce(output_col, F.lit(0))
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys. Both inputs are read twice and should be cheap to scan.

    AQE splits join partitions by input size, so it misses keys where a few thousand rows produce millions of
    pairs. Such keys are split into tiles of about `tile_rows` by `tile_rows`: each row gets one salt value for its
    own side and is replicated across all salt values of the other side.
    """
    tagged_keys = left.select(*on, F.lit(True).alias("_is_left")).union(
        right.select(*on, F.lit(False))
    )
    salt_counts = tagged_keys.groupBy(*on).agg(
        F.ceil(F.count_if("_is_left") / tile_rows).alias("_left_band"),
        F.ceil(F.count_if(~F.col("_is_left")) / tile_rows).alias("_right_band"),
    )
    hot_keys, hot_key_count = materialize_measured(
        salt_counts.filter(F.greatest("_left_band", "_right_band") > 1), F.count("*")
    )
    if not hot_key_count:
        return left.join(right, list(on))
    tile_keys = [*on, "_left_band", "_right_band"]

    def salt_and_replicate(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        with_counts = (
            lookup_join(df, hot_keys, on)
            .fillna({own_salt: 1, other_salt: 1})
            .filter(F.col(other_salt) > 0)
        )
        salted = with_counts.withColumn(
            own_salt,
            F.pmod(
                F.xxhash64(*map(quoted, df.columns)), F.greatest(own_salt, F.lit(1))
            ),
        )
        return repartition_evenly(
            salted.withColumn(
                other_salt, F.explode(F.sequence(F.lit(0), F.col(other_salt) - 1))
            ),
            tile_keys,
        )

    joined = salt_and_replicate(left, "_left_band", "_right_band").join(
        salt_and_replicate(right, "_right_band", "_left_band"), tile_keys
    )
    return joined.drop("_left_band", "_right_band")


class SkewedLookup:
    """A lookup table for left joins that may have any number of rows per key.

    Spark never splits the right side of a left join. Hot keys are therefore salted into groups of about
    `band_rows` rows, and only left-side rows with a hot key are replicated for each salt value.
    """

    def __init__(
        self, lookup_df: DataFrame, key: Sequence[str], band_rows: int = TILE_ROWS
    ):
        salt_counts = (
            lookup_df.filter(all_not_null(key))
            .groupBy(*key)
            .agg(F.ceil(F.count("*") / band_rows).alias("_bands"))
        )
        self._crowded, self._crowded_keys = materialize_measured(
            salt_counts.filter(F.col("_bands") > 1), F.count("*")
        )
        self._table = lookup_df
        self._key = key
        self._band_rows = band_rows

    def weigh(self, df: DataFrame, on: JoinKeys) -> DataFrame:
        """Add a `weight` column without joining the lookup table: the estimated match count for hot keys, otherwise 1."""
        if not self._crowded_keys:
            return df.withColumn("weight", F.lit(1))
        weight = F.coalesce(F.col("_bands") * self._band_rows, F.lit(1))
        return (
            lookup_join(df, self._crowded, on)
            .withColumn("weight", weight)
            .drop("_bands")
        )

    def join_to(self, df: DataFrame, on: JoinKeys) -> DataFrame:
        """Left join `df` to the lookup table, returning each row once per match, or once with nulls if unmatched."""
        if not self._crowded_keys:
            return lookup_join(df, self._table, on)
        row_hash = F.xxhash64(*map(quoted, self._table.columns), F.spark_partition_id())
        with_counts = lookup_join(
            self._table.withColumn("_band", row_hash), self._crowded, self._key
        ).fillna({"_bands": 1})
        salted = with_counts.withColumns(
            {"_band": F.pmod("_band", "_bands"), "_found": F.lit(True)}
        ).drop("_bands")

        all_salts = F.explode(F.sequence(F.lit(0), F.col("_bands") - 1))
        replicated = (
            lookup_join(df, self._crowded, on)
            .fillna({"_bands": 1})
            .withColumn("_band", all_salts)
        )
        joined = lookup_join(
            replicated, salted, {**_normalize_join_keys(on), "_band": "_band"}
        )
        return joined.filter(F.col("_found") | (F.col("_bands") == 1)).drop(
            "_band", "_bands", "_found"
        )


def _normalize_join_keys(on: JoinKeys) -> Mapping[str, str]:
    return on if isinstance(on, Mapping) else {name: name for name in on}


def _distinct_keys(lookup_df: DataFrame, on: JoinKeys) -> DataFrame:
    return lookup_df.select(*_normalize_join_keys(on).values()).distinct()
