"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All
stages except the last preserve the input columns. Every stage handles nulls in any column,
duplicate rows, extra columns with arbitrary names, and empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, size, struct

from starsift.llm import decontamination, jaccard, language_id, packing, repeats
from starsift.llm.bpe import tokenizer_path
from starsift.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER, read_table
from starsift.session import create_session
from starsift.sources.scratch import IterationCheckpoint

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or a top language score below ``MIN_LANGUAGE_SCORE``.

    The model is trained on documents with a language label. If none has one, all are dropped.
    """
    model = language_id.train(docs)
    return _apply_to_text(
        docs,
        lambda df: language_id.identify(df, model).filter(
            (col("lang_pred") != language_id.UNDETERMINED)
            & (col("score") >= MIN_LANGUAGE_SCORE)
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest document ID in each group."""
    return _apply_to_text(docs, jaccard.drop_near_duplicates)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove text covered by duplicate 200-byte substrings and drop documents this leaves blank."""
    should_keep = (size("repeated_spans") == 0) | col("text").rlike(r"\S")
    return _update_char_counts(
        _apply_to_text(docs, lambda df: repeats.remove_repeats(df).filter(should_keep))
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in the ``benchmark`` table and drop mostly contaminated documents."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return _update_char_counts(
        _apply_to_text(docs, lambda df: decontamination.decontaminate(df, benchmark_df))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its token IDs and position in a 4,096-token sequence."""
    chunks_df = packing.split_into_chunks(
        docs, tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return packing.pack(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result as Parquet."""
    df = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint()
    for _, stage in STAGES:
        df = checkpoint.store(stage(spark, df, sf_dir))
    return df


def _apply_to_text(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text operator, nesting passthrough columns in a struct to avoid name collisions."""
    operator_cols = ("doc_id", "text")
    passthrough_cols = [
        col(f"`{name.replace('`', '``')}`")
        for name in docs.columns
        if name not in operator_cols
    ]
    result_df = operator(
        docs.select(*operator_cols, struct("doc_id", *passthrough_cols).alias("others"))
    )
    return result_df.select(
        *(
            name if name in operator_cols else col("others")[name].alias(name)
            for name in docs.columns
        )
    )


def _update_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces")
    arguments = parser.parse_args()
    run(create_session(), arguments.data).write.parquet(arguments.output)
