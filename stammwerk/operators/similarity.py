"""Set similarity and overlap joins that avoid comparing all pairs."""

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stammwerk.operators.buckets import find_lsh_candidates
from stammwerk.operators.frames import alias_columns
from stammwerk.operators.joins import lookup_join, semi_join, tiled_join
from stammwerk.operators.lineage import materialize, materialize_measured

# Probability of missing a pair whose similarity equals the threshold. The rate is lower for more similar pairs.
MAX_FALSE_NEGATIVE_RATE = 0.005
# Longer bands reduce false positives but require more bands. Increase this for billions of sets in one scope.
HASHES_PER_BAND = 8
# Bands are shortened until a true pair collides with at least this probability, which caps the band count at 130.
MIN_BAND_HIT_RATE = 0.04
# A bucket or item with more sets than this is hot: a direct self-join on it would be too expensive.
HOT_BUCKET_SIZE = 32
# Hot items of one frequency level are hashed into this many bins, so a set can defer some if it cannot defer all.
STEPS_PER_LEVEL = 32
# Number of 64-bit words in the bitmap signature that represents a set before exact verification.
BITMAP_WORDS = 4


def find_similar_sets(
    sets: DataFrame,
    scope: Sequence[str],
    threshold: Decimal,
    hot_bucket_size: int = HOT_BUCKET_SIZE,
    hashes_per_band: int = HASHES_PER_BAND,
) -> DataFrame:
    """Find set pairs within a scope with Jaccard similarity >= `threshold`, as `name_a` < `name_b` and `similarity`.

    `sets` must have a unique `name` and a non-empty array of distinct `tokens`. Candidate pairs share a MinHash
    band and have similar bitmaps. In a hot bucket they must also share one of their rarest tokens. Neither filter
    drops a true pair. Candidates are verified exactly; `MAX_FALSE_NEGATIVE_RATE` bounds the chance of missing a pair.
    """
    # Hash tokens to 64-bit integers, which shuffle and intersect several times faster than strings.
    hashed = sets.withColumns(
        {
            "tokens": F.transform("tokens", lambda t: F.xxhash64(t)),
            "id": F.monotonically_increasing_id(),
        }
    )
    sets, set_count = materialize_measured(
        hashed.select(*scope, "name", "tokens", "id"), F.count("*")
    )
    banding = _choose_lsh_bands(hashes_per_band, float(threshold))
    lsh_matches, hot_row_count = materialize_measured(
        find_lsh_candidates(
            sets, set_count, scope, banding, float(threshold), hot_bucket_size
        ),
        F.count("bucket"),
    )
    candidate_sets = materialize(
        semi_join(
            sets,
            lsh_matches.select(F.explode(F.array("id", "other_id")).alias("id")),
            ["id"],
        )
    )

    in_hot_bucket = F.col("bucket").isNotNull()
    candidates = lsh_matches.filter(~in_hot_bucket).select("id", "other_id")
    if hot_row_count:
        members = lsh_matches.filter(in_hot_bucket).drop("other_id")
        candidates = candidates.union(
            _find_hot_bucket_candidates(members, candidate_sets, threshold)
        )
    ordered = candidates.withColumns(
        {"id": F.least("id", "other_id"), "other_id": F.greatest("id", "other_id")}
    )
    return _verify_candidates(
        ordered.filter(F.col("id") != F.col("other_id")).distinct(),
        candidate_sets,
        scope,
        threshold,
    )


def _with_other_prefix(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name not in join_keys}
    )


def _is_comparable(threshold: Decimal) -> Column:
    """Size filter: keep each pair once, with the smaller set as `other`, if the size ratio reaches `threshold`."""
    is_smaller = F.struct("other_size", "other_id") < F.struct("size", "id")
    return (F.col("other_size") >= F.col("size") * threshold) & is_smaller


def _choose_lsh_bands(hashes_per_band: int, threshold: float) -> tuple[int, int]:
    """Return the band count that meets `MAX_FALSE_NEGATIVE_RATE` and the band length, reduced for low thresholds."""
    while hashes_per_band > 1 and threshold**hashes_per_band < MIN_BAND_HIT_RATE:
        hashes_per_band -= 1
    hit_rate = min(threshold**hashes_per_band, 1 - MAX_FALSE_NEGATIVE_RATE)
    return (
        math.ceil(math.log(MAX_FALSE_NEGATIVE_RATE) / math.log(1 - hit_rate)),
        hashes_per_band,
    )


def _find_hot_bucket_candidates(
    members: DataFrame, sets: DataFrame, threshold: Decimal
) -> DataFrame:
    """Generate candidate pairs within hot buckets, using two filters that have no false negatives.

    Prefix filter: with tokens sorted by ascending frequency, two similar sets share a token between a prefix of
    the larger set and a shorter prefix of the smaller. Tokens common to a whole cluster thus generate no pairs.
    Bitmap filter: each token flips one bit, so the bitmaps' Hamming distance is at most the number of differing tokens.
    """
    set_tokens = sets.join(members.select("id").distinct(), "id").select(
        "id", F.explode("tokens").alias("token")
    )
    frequencies = set_tokens.groupBy("token").agg(F.count("*").alias("frequency"))
    bit_index = F.pmod(F.hash("token"), F.lit(64 * BITMAP_WORDS))
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    bitmap = {
        f"bits_{word}": F.bit_xor(
            F.when(F.floor(bit_index / 64) == word, bit_mask).otherwise(0)
        )
        for word in range(BITMAP_WORDS)
    }
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("frequency", "token")))[
        "token"
    ]

    size = F.size("tokens")
    prefix_length = (size - F.ceil(size * threshold) + 1).cast("int")
    in_short_prefix = (size - F.col("place")) * (1 + threshold) >= size * (
        2 * threshold
    )
    prefixes = (
        lookup_join(set_tokens, frequencies, ["token"], "inner")
        .groupBy("id")
        .agg(tokens_by_frequency.alias("tokens"), *alias_columns(bitmap))
        .select(
            "*",
            F.posexplode(F.slice("tokens", 1, prefix_length)).alias("place", "token"),
        )
        .select("id", "token", *bitmap, in_short_prefix.alias("in_short_prefix"))
    )
    probes = materialize(members.join(prefixes, "id"))

    hamming_distance = sum(
        F.bit_count(F.col(word).bitwiseXOR(F.col(f"other_{word}"))) for word in bitmap
    )
    num, denom = threshold.as_integer_ratio()
    bitmap_filter = hamming_distance * (denom + num) <= (
        F.col("size") + F.col("other_size")
    ) * (denom - num)
    pairs = tiled_join(
        probes,
        _with_other_prefix(probes.filter("in_short_prefix"), ["bucket", "token"]),
        ["bucket", "token"],
    )
    return pairs.filter(bitmap_filter & _is_comparable(threshold)).select(
        "id", "other_id"
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, scope: Sequence[str], threshold: Decimal
) -> DataFrame:
    total_size = F.size("tokens") + F.size("other_tokens")
    return (
        candidates.join(sets, "id")
        .join(_with_other_prefix(sets, scope), [*scope, "other_id"])
        .withColumn("shared", F.size(F.array_intersect("tokens", "other_tokens")))
        .filter(F.col("shared") * (1 + threshold) >= total_size * threshold)
        .select(
            *scope,
            F.least("name", "other_name").alias("name_a"),
            F.greatest("name", "other_name").alias("name_b"),
            (F.col("shared") / (total_size - F.col("shared"))).alias("similarity"),
        )
    )


def find_overlapping_sets(
    members: DataFrame,
    scope: Sequence[str],
    min_overlap: int,
    min_overlap_ratio: Decimal,
    hot_bucket_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Find all set pairs that share at least `min_overlap` items and `min_overlap_ratio` of the smaller set.

    `members` has one row per set `name` and `item`. The result is exact and has `name` and `size` of the smaller
    set, `other_name` and `other_size` of the larger, and the number of `shared` items.

    A set that must share n items can exclude any n - 1 from candidate generation without losing a match. Each set
    defers its most frequent items, so an item present in every set generates no pairs. Deferred items are then
    counted only for the candidate pairs.
    """
    required_overlap = F.greatest(
        F.lit(min_overlap), F.ceil(F.col("size") * min_overlap_ratio)
    )
    eligible = _get_candidate_members(
        materialize(members), scope, min_overlap, hot_bucket_size
    )
    with_cutoffs = lookup_join(
        eligible,
        _compute_frequency_cutoffs(eligible, scope, required_overlap),
        [*scope, "name"],
    ).fillna({"deferred": 0})
    is_deferred = F.coalesce(F.col("crowding") >= F.col("deferred_from"), F.lit(False))

    pair_keys = [*scope, "name", "size", "other_name", "other_size"]
    other_members = _with_other_prefix(eligible.drop("crowding"), [*scope, "item"])
    is_smaller = F.struct("size", "name") < F.struct("other_size", "other_name")
    candidates = materialize(
        tiled_join(with_cutoffs.filter(~is_deferred), other_members, [*scope, "item"])
        .filter(is_smaller)
        .groupBy(*pair_keys, "deferred")
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") + F.col("deferred") >= required_overlap)
    )
    deferred_matches = (
        candidates.join(
            with_cutoffs.filter(is_deferred).select(*scope, "name", "item"),
            [*scope, "name"],
        )
        .join(other_members, [*scope, "other_name", "item"], "left_semi")
        .select(*pair_keys, F.lit(1).alias("shared"))
    )
    matches = candidates.select(*pair_keys, "shared").unionByName(deferred_matches)
    return (
        matches.groupBy(*pair_keys)
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= required_overlap)
    )


def _get_candidate_members(
    members: DataFrame, scope: Sequence[str], min_size: int, hot_bucket_size: int
) -> DataFrame:
    """Return members that can contribute to a pair, with set `size` and, for hot items, frequency bin `crowding`."""
    set_sizes = (
        members.groupBy(*scope, "name")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_size)
    )
    item_counts = (
        members.groupBy(*scope, "item")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    with_counts = lookup_join(
        lookup_join(members, item_counts, [*scope, "item"], "inner"),
        set_sizes,
        [*scope, "name"],
        "inner",
    )
    frequency_bin = F.ceil(F.log2("holders")) * STEPS_PER_LEVEL + F.pmod(
        F.xxhash64("item"), F.lit(STEPS_PER_LEVEL)
    )
    hot_item_bin = F.when(F.col("holders") > hot_bucket_size, frequency_bin)
    return materialize(
        with_counts.select(
            *scope, "name", "size", "item", hot_item_bin.alias("crowding")
        )
    )


def _compute_frequency_cutoffs(
    members: DataFrame, scope: Sequence[str], required_overlap: Column
) -> DataFrame:
    """Compute, per set, the frequency bin at or above which items are deferred, and the `deferred` item count.

    Bins are logarithmic, so each window partition has at most about a thousand rows regardless of set size.
    """
    frequency_window = Window.partitionBy(*scope, "name").orderBy(F.desc("crowding"))
    return materialize(
        members.filter(F.col("crowding").isNotNull())
        .groupBy(*scope, "name", "size", "crowding")
        .count()
        .withColumn("deferred", F.sum("count").over(frequency_window))
        .filter(F.col("deferred") < required_overlap)
        .groupBy(*scope, "name")
        .agg(
            F.max("deferred").alias("deferred"),
            F.min("crowding").alias("deferred_from"),
        )
    )
