"""Training-data jobs of ``(spark, base_dir)`` over whole tables, with their production settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventsieve.llm import (
    cover_tree, katz, lexical, licenses, mixing, multiprobe, packing, passages, simhash, token_counts, toxicity, voronoi
)
from eventsieve.llm.corpus import stored, text_bytes
from eventsieve.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash and near-duplicate group: 4-word shingles, at most 4 differing bits."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), shingle_words=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_sequences(read_table(spark, base_dir, "documents"), packing.rank_file(), capacity=2048)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def source_weights(sources: list[str | None]) -> dict[str | None, int]:
    """Weights 3, 1, 2, repeating, in the order of the sources."""
    return {source: (3, 1, 2)[k % 3] for k, source in enumerate(sources)}


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mixture of 150% of the corpus takes, no source over 2 epochs.

    Sources in code point order weigh 3, 1, 2, 3, 1, 2, ...
    """
    sized, plan = mixing.mix_plan(
        read_table(spark, base_dir, "documents"),
        source_weights,
        share=1.5,
        max_epochs=2.0,
    )
    taken = F.col("size") * F.col("whole") + mixing.extra_words(F.col("size"), F.col("draw"))
    return sized.join(plan.withColumnRenamed("source", "from"), F.col("source").eqNullSafe(F.col("from"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", taken.alias("taken"), "source"
    )


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Katz and add-one log10 probabilities of every document; a seventh of them is held out of training."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    model = katz.train(docs.where(~held_out).select(text_bytes("text").alias("text")))
    return katz.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words and more that an earlier document holds too, at least 80% of their words alike."""
    return passages.repeated_passages(read_table(spark, base_dir, "documents"), min_words=50, min_agreement=0.8)


#: Documents at or above this probability count as toxic.
TOXIC_FROM = 0.25


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's probabilities of the labelled categories, and whether it counts as toxic.

    The chain predicts quality first and toxicity from the words and the quality.
    """
    docs = read_table(spark, base_dir, "documents")
    chain = toxicity.fit_chain(docs, read_table(spark, base_dir, "labels"), ["quality", "toxic"])
    return chain.score(docs).select(
        "doc_id",
        (F.col("toxic") >= TOXIC_FROM).alias("toxic"),
        F.col("toxic").alias("toxic_probability"),
        F.col("quality").alias("quality_probability"),
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20, by inner product."""
    vectors = read_table(spark, base_dir, "embeddings")
    found = multiprobe.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def exact_top_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 largest integer inner products of every vector whose id is divisible by 100."""
    vectors = read_table(spark, base_dir, "embeddings")
    found = voronoi.search(vectors, vectors.where("vec_id % 100 = 0"), k=10, scale=1024)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Common license notices in all documents, at least 80% of the notice's shingles present."""
    return licenses.scan(read_table(spark, base_dir, "documents"), licenses.templates(spark), containment=0.8)


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best, by shared terms."""
    return lexical.search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), k=10)


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector in 16 bytes, with its error, the error of its label's vectors and a digest of the codebooks."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding")
    coded, books = cover_tree.quantize(vectors, parts=16, entries=64, rounds=2, scale=256)
    coded = stored(coded, "vector-codes")
    per_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(per_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"), "label"
    )


#: Documents with more tokens don't fit a short training sequence.
TOKEN_LIMIT = 512


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 512 tokens."""
    counted = token_counts.count_tokens(read_table(spark, base_dir, "documents"), token_counts.vocabulary_file())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
