"""Exact token counts, computed in a single pass without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame

from starsift.llm.bpe import Encoder
from starsift.llm.columns import valid_text
from starsift.llm.tasks import batch_udf


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``: the token count of the full ``text``, matching the ``tokenizers`` library.

    The vocabulary strings that encode to a single token are verified once on the driver and
    broadcast with the vocabulary. Tasks count those pre-tokens directly and apply BPE merges only
    to the rest (see ``bpe``).

    No BOS or EOS token is added, a special token in a text counts as one, and a null text has zero
    tokens. All rows and other columns are preserved; an existing ``n_tokens`` column is replaced.
    """
    spark = documents.sparkSession
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer_file))
    count_udf = batch_udf(
        spark, lambda texts: pa.array(encoder.value.count(texts)), "long"
    )
    return documents.withColumn("n_tokens", count_udf(valid_text()))
