"""Run each operator on a directory of tables: `documents`, `labels`, `benchmark`, `conversations`, `embeddings`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stammwerk.llm.chat import expand_examples
from stammwerk.llm.decontamination import contamination_report
from stammwerk.llm.fitting import is_held_out
from stammwerk.llm.jaccard_join import JaccardJoin
from stammwerk.llm.multi_index import MultiIndex
from stammwerk.llm.packing import tokenize_into_pieces, pack_pieces
from stammwerk.llm.quality import co_train, build_feature_views
from stammwerk.llm.repeats import RepeatSearch
from stammwerk.llm.sharding import assign_shards
from stammwerk.llm.token_store import TokenStore, write_token_store
from stammwerk.llm.tokens import tokenizer_file
from stammwerk.llm.toxicity import fit_toxicity
from stammwerk.session import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID, STORE_END_ID = 1, 2
SHARDS = 8
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
QUERY_STRIDE = 100


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training labels, excluding the held-out split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document with two co-trained classifiers."""
    views = build_feature_views(read_table(spark, data_dir, "documents"))
    return _with_prediction(
        co_train(views, training_labels(spark, data_dir)).score(views)
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one fine-tuning example per assistant turn."""
    return expand_examples(read_table(spark, data_dir, "conversations"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the smallest id in its connected component of near-duplicates."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and list its toxic passages."""
    documents = read_table(spark, data_dir, "documents")
    return _with_prediction(
        fit_toxicity(documents, training_labels(spark, data_dir)).score(documents)
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that also occur in an earlier document, and list the removed spans."""
    deduped = RepeatSearch().cut(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        "removed_spans",
    )
    removed_words = F.aggregate(
        "removed_spans.words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return deduped.select(
        "doc_id", "text", removed_words.alias("removed_words"), "removed_spans"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all documents to a compressed token store, then read them back with a checksum of their token ids."""
    target = target or new_scratch_path(spark, "tokens")
    write_token_store(
        read_table(spark, data_dir, "documents"),
        target,
        tokenizer_file(TOKENIZER),
        STORE_END_ID,
    )
    return _with_checksum(TokenStore.open(spark, target).documents())


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into eight byte-balanced shards by language, source and length, co-locating duplicates."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("text_hash"),
    )
    return assign_shards(
        metadata, SHARD_DIMENSIONS, shards=SHARDS, group="text_hash"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and where."""
    return contamination_report(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and return the position of each piece."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return MultiIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    )


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return the packed position of every document piece, with its token ids replaced by a checksum."""
    return pack_pieces(
        _with_checksum(
            tokenize_into_pieces(documents, tokenizer_file(TOKENIZER), PACKING_END_ID)
        )
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _with_prediction(scores: DataFrame) -> DataFrame:
    detail_cols = [name for name in scores.columns if name not in ("doc_id", "score")]
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *detail_cols,
    )
