"""Queries that run the corpus operators on a directory of tables with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size

from starsift.llm import (
    decontamination,
    embedding_dedup,
    jaccard,
    language_id,
    packing,
    quality,
    repeats,
    site_style,
)
from starsift.llm.bpe import tokenizer_path
from starsift.llm.columns import in_fold, text_bytes
from starsift.llm.spans import remove_byte_spans, total_length
from starsift.llm.tasks import keep
from starsift.llm.text_statistics import with_statistics
from starsift.llm.token_counts import count_tokens
from starsift.sources.inputs import input_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
GOOD_FROM_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``embeddings``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(input_path(data_dir, name))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining text."""
    annotated = repeats.with_repeated_spans(
        read_table(spark, data_dir, "documents"), min_length=200
    )
    spans = col("repeated_spans")
    return annotated.select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        total_length(spans).alias("n_removed"),
        size(spans).cast("long").alias("n_spans"),
        sha2(remove_byte_spans(spark, text_bytes(), spans), 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(4, 2)
    )
    model = language_id.train(documents.filter("NOT held_out"))
    return language_id.identify(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with over 1,024 tokens."""
    tokenizer_file = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file
    ).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    texts = site_style.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the labels."""
    stats_df = with_statistics(read_table(spark, data_dir, "documents"))
    stats_df = keep(
        stats_df.select("doc_id", in_fold(5, 0).alias("held_out"), "statistics")
    )
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.fit(
        stats_df.filter("NOT held_out").join(labels, "doc_id"), "quality"
    )
    predicted = (col("score") >= GOOD_FROM_SCORE).cast("int").alias("predicted")
    return model.score(stats_df).select("doc_id", "held_out", "score", predicted)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, using a cosine similarity threshold of 0.93."""
    vectors = read_table(spark, data_dir, "embeddings")
    return embedding_dedup.find_near_duplicates(
        vectors, embedding_dedup.SearchConfig(threshold=0.93)
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    documents = read_table(spark, data_dir, "documents")
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    chunks = packing.split_into_chunks(documents, tokenizer_file, END_OF_DOCUMENT)
    return packing.pack(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items, using word 10-grams."""
    documents, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.with_contamination(documents, items, min_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("leaked_items").cast("long").alias("n_items"),
        sha2(array_join("leaked_items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by five-word shingles, using a Jaccard similarity threshold of 75%."""
    return jaccard.similarity_classes(
        read_table(spark, data_dir, "documents"), n=5, percent=75
    )
