"""Token counts with a cache of digests.

Counting tokens costs far more than reading text, and most texts of a new crawl or
a new filter run were counted before. Counts are therefore stored by the digest of
the text and of the vocabulary; only texts that no digest matches are encoded, each
distinct one once, and then join the cache.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.frames import keep
from logpulse.llm.tokens import encoder, share_tokenizer
from logpulse.session import path_exists

CACHE_SCHEMA = "text_digest binary, n_tokens long, version string"


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 512) -> DataFrame:
    """Tokens of every text of ``docs``: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``cache`` is a folder of earlier counts, which need not exist yet; new counts
    are appended to it, by vocabulary. Begin, end or added special tokens don't
    count. A null text counts as empty; every row gets its own result row; other
    columns are ignored.
    """
    spark = docs.sparkSession
    spec = share_tokenizer(spark, tokenizer)
    version = hashlib.sha256(spec.value.encode()).hexdigest()
    text = F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(text, 256))

    def counts() -> DataFrame:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("version") == version).select("text_digest", "n_tokens")

    keyed = keep(docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), digest.alias("text_digest")))
    texts = docs.select(digest.alias("text_digest"), text.alias("text"))
    if path_exists(spark, cache):
        # Two runs may have appended the same digest; a left anti join doesn't mind.
        texts = texts.join(counts(), "text_digest", "left_anti")

    def once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Send a text that a task meets several times only once, so that no digest is frequent."""
        seen: set[bytes] = set()
        for batch in batches:
            new = []
            for i, key in enumerate(batch.column("text_digest").to_pylist()):
                if key not in seen:
                    seen.add(key)
                    new.append(i)
            yield batch.take(pa.array(new, pa.int64()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode sorted texts, each digest once."""
        ids, last = encoder(spec.value).encode, None
        for batch in batches:
            keys, numbers = [], []
            texts = batch.column("text")
            for i, key in enumerate(batch.column("text_digest").to_pylist()):
                if key != last:
                    keys.append(key)
                    numbers.append(len(ids(texts[i].as_py())) // 4)
                    last = key
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(numbers, pa.int64())], names=["text_digest", "n_tokens"])

    (
        texts.mapInArrow(once, "text_digest binary, text string")
        .repartition("text_digest").sortWithinPartitions("text_digest")
        .mapInArrow(encode, "text_digest binary, n_tokens long")
        .withColumn("version", F.lit(version))
        .write.mode("append").partitionBy("version").parquet(cache)
    )
    stored = counts().groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.join(stored, "text_digest").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
