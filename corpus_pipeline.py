"""From raw documents to packed training sequences.

``run(spark, data_dir)`` scores quality, identifies languages, removes near-copies and
secrets, and packs what is left.  Every stage writes its result to a new folder below
the session's shared folder, and the next one reads it from there.

Stages take any extra columns along and accept empty tables.  Null and empty texts are
scored like other texts of no words, dropped as of no known language, and would otherwise count as
copies of each other.  Rows without an id teach nothing and are kept or dropped by their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgate.llm import languages, near_copies, quality, queries, secret_scan
from labelgate.llm.common import held_out, with_field
from labelgate.session import materialize

LEAST_QUALITY = 0.5
LEAST_CERTAINTY = 0.5
STRANGE = 1.5  # times what 99.9 % of the training texts stay below
LEAST_STRANGE = 6.0


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are more likely bad than good, by the marks that readers gave."""
    model = quality.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), queries.quality_folds())
    scored, name = with_field(docs, "quality_score", quality.quality("text", model))
    return scored.where(F.col(name) >= LEAST_QUALITY).drop(name)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without letters, those whose language stays uncertain, and those of no known language.

    The last are far stranger than the texts that the predicted language was learned from.
    """
    learn = ~held_out("doc_id", 4, 2)
    names, logs = languages.train(docs, learn)
    found, name = with_field(docs, "found", languages.language("text", names, logs, docs))
    found = materialize(found, "languages")  # each text is classified once, for the limits and for the decision
    guess = F.col(name)
    learned = found.where(learn & (F.col("lang") == guess["lang_pred"])).select(guess["lang_pred"].alias("lang"), guess["strangeness"].alias("s"))
    spans = learned.groupBy("lang").agg(F.percentile_approx("s", 0.999, 10_000).alias("s")).collect()  # one row per language
    limit = F.lit(float("inf"))
    for r in spans:
        limit = F.when(guess["lang_pred"] == r["lang"], max(LEAST_STRANGE, STRANGE * r["s"])).otherwise(limit)
    sure = (guess["lang_pred"] != languages.UNKNOWN) & (guess["score"] >= LEAST_CERTAINTY) & (guess["strangeness"] <= limit)
    return found.where(sure).drop(name)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near-copies.

    Of rows that repeat an id one stays, and of rows without an id one for each text.
    """
    groups = near_copies.near_copies(docs, size=3, radius=2)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept, name = with_field(docs.join(others, "doc_id", "left_anti"), "nameless", F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
    return kept.dropDuplicates(["doc_id", name]).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew."""
    net = secret_scan.train(docs)
    masked, name = with_field(docs, "masked", secret_scan.redacted("text", net))
    new = {"text": F.col(name), "n_chars": F.length(name).cast("long")}
    return masked.select(*(new[c].alias(c) if c in new else F.col(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' token ids in training sequences of 2,048 tokens."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near-copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packing."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
