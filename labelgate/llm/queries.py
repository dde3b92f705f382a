"""The training-data operators over the tables of a folder.

Each query takes (spark, data_dir), reads ``<table>.parquet`` there and returns one row per
document (or per piece, or per search result), with digests in place of texts and ids.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgate.llm import (
    byte_pairs,
    clustering,
    fingerprints,
    hidden_markov,
    infill,
    languages,
    license_scan,
    near_copies,
    packing,
    quality,
    secret_scan,
    shards,
    top_products,
)
from labelgate.llm.common import fold, held_out
from labelgate.llm.license_texts import NAMES
from labelgate.session import materialize

SEQUENCE = 2048
END_ID = 1
SALTS = 32


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's text is under a hidden Markov model and under word counts alone.

    Learns from nine tenths of the documents; ``held_out`` marks the others.
    """
    return hidden_markov.score_texts(_table(spark, data_dir, "documents"), held_out("doc_id", 10, 0))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors of largest inner product for every hundredth vector, exactly."""
    return top_products.top_products(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenized document lies in training sequences of 2,048 tokens."""
    pieces = document_pieces(_table(spark, data_dir, "documents"))
    stored = materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.pack(stored, SEQUENCE).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_pieces(docs: DataFrame) -> DataFrame:
    """The token ids of documents, in pieces that fit a training sequence."""
    return packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents; ``ids`` holds each piece's token ids as little-endian 32-bit integers."""
    return packing.pack(materialize(document_pieces(docs), "pieces"), SEQUENCE)


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte-pair encoding and what it decodes to, as digests."""
    coded = byte_pairs.encode_texts(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and how like it is to an edited copy and to the next document.

    ``n_near`` counts the other distinct fingerprints within 31 of 256 bits.
    """
    compared = fingerprints.compared_with_next(_table(spark, data_dir, "documents"))
    digest = F.sha2(F.col("edited").cast("binary"), 256)
    stored = materialize(compared.withColumn("edited_sha256", digest).drop("edited"), "fingerprints")
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"]
    edges = fingerprints.close_edges(stored).withColumn("edited_sha256", digest)
    every = stored.where("edge is null").select(columns).unionByName(edges.select(columns))
    near = fingerprints.neighbours(every)

    def alike(other: str) -> Column:
        """The cosine that ``likeness`` estimates, over the differing bits of two columns."""
        bits = [F.bit_count(_chunk("fingerprint", at).bitwiseXOR(_chunk(other, at))) for at in range(0, 64, 16)]
        return F.greatest(F.lit(0.0), F.cos(sum(bits[1:], bits[0]) * F.pi() / fingerprints.BITS))

    # Copies of one text may be a third of all rows: they are spread over several tasks.
    near = near.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    rows = every.withColumn("salt", F.pmod(F.xxhash64("doc_id", "edited_sha256"), F.lit(SALTS)).cast("int")).join(near, ["fingerprint", "salt"], "left")
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        alike("edited_fingerprint").alias("near_edited"), alike("next_fingerprint").alias("near_next"),
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
    )


def _chunk(column: str, at: int) -> Column:
    return F.conv(F.substring(column, at + 1, 16), 16, -10).cast("long")


def found_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern and all spans as kind:start:end."""
    docs = _table(spark, data_dir, "documents")
    net = secret_scan.train(docs)
    found = docs.select("doc_id", secret_scan.secrets("text", net).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = map(count, secret_scan.KINDS[:3])
    base = listed(F.filter("found", lambda s: s["kind"] != "model"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document's text, learned from three quarters of the documents."""
    docs = _table(spark, data_dir, "documents")
    held = held_out("doc_id", 4, 2)
    found = docs.select("doc_id", held.alias("held_out"), languages.language("text", *languages.train(docs, ~held), docs).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in 2 of 64 bits at most, linked through each other."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"), size=3, radius=2)


def quality_folds(key: str = "doc_id") -> Column:
    """Two folds to fit on, one to calibrate on, and one (null) that nothing is learned from."""
    return F.when(fold(key, 4) < 2, "fit").when(fold(key, 4) == 3, "calibrate")


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that a reader marks a document's text as good, for every document."""
    docs = _table(spark, data_dir, "documents")
    model = quality.train(docs, _table(spark, data_dir, "labels"), quality_folds())
    scored = docs.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), quality.quality("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen shards of equal row counts that each hold the corpus's mixture of sources."""
    placed = shards.interleave(_table(spark, data_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def infilled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut and rearranged for fill-in-the-middle training, and that it can be put back."""
    texts = infill.fill_in_middle(infill.store(_table(spark, data_dir, "documents")), seed=1)
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        infill.digest_of("frames").alias("output_sha256"),
        infill.digest_of(infill.restored("frames", "form")).alias("restored_sha256"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the ready-made vectors of 64 components, after five rounds of k-means."""
    vectors = top_products.integer_vectors(_table(spark, data_dir, "embeddings"), 256).where(F.size("vector") == 64)
    first = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    placed, centroids = clustering.k_means(vectors, 40, 5, first)
    digests = [(n, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for n, c in enumerate(centroids.tolist())]
    sums = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))  # a row per cluster
    sums = sums.join(spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    total = placed.agg(F.sum("distance")).scalar().alias("inertia")
    return placed.join(sums, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", total, "centroid_sha256")


def found_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents name or state: places of names, and labels with the notices' too.

    ``score`` is the greatest share of a name or notice that stands in the text.
    """
    found = license_scan.find_licenses(_table(spark, data_dir, "documents"))
    names = F.filter("spans", lambda s: s["template"].isin([name for name, _, _ in NAMES]))
    listed = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(names, lambda s: s["first"])
    return found.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(names).alias("base_labels"), listed(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
