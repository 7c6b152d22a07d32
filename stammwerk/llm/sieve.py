"""Bitmap prefilter for joining documents to a table that matches few of them, without shuffling the other texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The bitmap has at most this many 64-bit rows regardless of table size, which bounds the broadcast size.
BITMAP_ROWS = 1 << 20


def split_by_id_bitmap(
    documents: DataFrame, table: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose `doc_id` may be in the materialized `table` and those whose id is not.

    The ids are hashed into a bitmap. Above roughly 50 million ids it saturates and most documents become candidates,
    so the subsequent join does all the filtering, with the same result.
    """
    row, bit_mask = _place(F.col("doc_id"))
    bitmap = table.groupBy(row.alias("row")).agg(F.bit_or(bit_mask).alias("bits"))
    row, bit_mask = _place(documents["doc_id"])
    in_bitmap = (row == bitmap["row"]) & (bit_mask.bitwiseAND(bitmap["bits"]) != 0)
    candidates, unmatched = (
        documents.join(F.broadcast(bitmap), in_bitmap, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates, unmatched


def semi_join_ids(documents: DataFrame, table: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is in the materialized `table`."""
    candidates, _ = split_by_id_bitmap(documents, table)
    return _match(candidates, table, "left_semi")


def anti_join_ids(documents: DataFrame, table: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in the materialized `table`, including those with a null id."""
    candidates, unmatched = split_by_id_bitmap(documents, table)
    return unmatched.union(_match(candidates, table, "left_anti"))


def _match(documents: DataFrame, table: DataFrame, how: str) -> DataFrame:
    lookup_ids = table.select(F.col("doc_id").alias("listed_id"))
    return documents.join(
        lookup_ids, documents["doc_id"] == lookup_ids["listed_id"], how
    )


def _place(doc_id: Column) -> tuple[Column, Column]:
    bit_idx = F.pmod(F.xxhash64(doc_id.cast("long")), F.lit(64 * BITMAP_ROWS))
    return F.shiftright(bit_idx, 6), F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_idx % 64).cast("int")
    )
