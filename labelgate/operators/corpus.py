"""Corpus preparation: current documents, word windows, keys, labels and checks.

Documents arrive as deliveries; the latest delivery of each document is the
current one.  Each current document is split into overlapping word windows,
each window becomes a chunk keyed by its document and position, and the chunk
carries the document's access label.  Checks report rows that would break the
chunk table's assumptions so they can be quarantined before indexing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelgate.session import spread
from labelgate.functions.text import content_hash, label_form, position_key, word_windows, words

DOC_COLUMNS = ["doc_id", "path", "departments", "title", "body", "lang", "modified_at"]
CHUNK_SIZE = 600
CHUNK_OVERLAP = 140


def merge_documents(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of deliveries into a documents table; per doc_id the newer modified_at wins.

    The table also holds the times of a document's deliveries (``delivered``), so batches
    may come in any order and again, and ``versions`` still counts distinct deliveries.
    """
    rows = batch.select(*DOC_COLUMNS, F.array("modified_at").alias("delivered"))
    if current is not None:
        rows = current.select(*rows.columns).unionByName(rows)
    others = [c for c in DOC_COLUMNS if c not in ("doc_id", "modified_at")]
    merged = rows.groupBy("doc_id").agg(
        F.max(F.struct("modified_at", *others)).alias("m"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("delivered")))).alias("delivered"),
    )
    table = merged.select("doc_id", "m.*", F.size("delivered").alias("versions"), "delivered")
    return table.select(*DOC_COLUMNS, "versions", "delivered")


def upsert_documents(deliveries: DataFrame) -> DataFrame:
    """One row per doc_id: its delivery with the greatest modified_at, plus the number of deliveries."""
    return merge_documents(None, deliveries).drop("delivered")


def chunk_documents(docs: DataFrame, text: str = "body", size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Overlapping word windows of each document: doc_id, path, departments, chunk_seq, chunked_text, n_words."""
    split = spread(docs).select("doc_id", "path", "departments", words(F.col(text)).alias("words"))
    windows = split.select("doc_id", "path", "departments", F.explode(word_windows(F.col("words"), size, overlap)).alias("w"))
    return windows.select(
        "doc_id",
        "path",
        "departments",
        F.col("w.seq").cast("int").alias("chunk_seq"),
        F.col("w.text").alias("chunked_text"),
        F.col("w.n_words").cast("int").alias("n_words"),
    )


def assign_chunk_ids(chunks: DataFrame, mode: str = "position") -> DataFrame:
    """Add chunk_id and content_hash.

    ``position`` keys a chunk by md5(path + '#' + chunk_seq), so equal text in
    two documents (possibly under two labels) keeps two keys; ``content`` keys
    it by the MD5 of its text.
    """
    h = content_hash(F.col("chunked_text"))
    key = position_key(F.col("path"), F.col("chunk_seq")) if mode == "position" else h
    return chunks.withColumn("chunk_id", key).withColumn("content_hash", h)


def attach_acl(chunks: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Give every chunk its document's label: chunks joined to (path, departments) by path.

    Chunks whose document has no label row keep a null label, which only
    unconstrained requests can see; a document listed with two labels keeps
    the greater one, so the result does not depend on row order.
    """
    labels = doc_labels.groupBy("path").agg(F.max("departments").alias("_label"))
    joined = chunks.drop("departments").join(labels, "path", "left")
    return joined.withColumnRenamed("_label", "departments")


def prepare_corpus(deliveries: DataFrame) -> DataFrame:
    """Labelled chunk table from document deliveries: current versions, windows, keys, hashes and labels."""
    chunks = assign_chunk_ids(chunk_documents(upsert_documents(deliveries)))
    return chunks.select("chunk_id", "path", "chunked_text", "departments", "chunk_seq", "content_hash", "doc_id")


def document_problems(current: DataFrame) -> DataFrame:
    """Current documents that will give no chunks or no label: doc_id, problem."""
    problem = (
        F.when(F.col("body").isNull(), "null_body")
        .when(F.size(words(F.col("body"))) == 0, "no_words")
        .when(F.col("departments").isNull(), "null_label")
    )
    return current.select("doc_id", "path", problem.alias("problem")).where(F.col("problem").isNotNull())


def refresh_document_chunks(deliveries: DataFrame) -> DataFrame:
    """Chunk changes between the first and the latest delivery of documents delivered more than once."""
    d = deliveries.dropDuplicates(["doc_id", "modified_at"])
    ends = d.groupBy("doc_id").agg(
        F.min(F.struct("modified_at", *[c for c in DOC_COLUMNS if c not in ("doc_id", "modified_at")])).alias("first"),
        F.max(F.struct("modified_at", *[c for c in DOC_COLUMNS if c not in ("doc_id", "modified_at")])).alias("last"),
        F.countDistinct("modified_at").alias("n"),
    ).where(F.col("n") >= 2)

    def side(name: str) -> DataFrame:
        docs = ends.select("doc_id", *[F.col(f"{name}.{c}").alias(c) for c in ("path", "departments", "body")])
        return assign_chunk_ids(chunk_documents(docs)).select(
            "doc_id", "chunk_id", "chunk_seq", "chunked_text", "departments"
        )

    old = side("first").select(*[F.col(c).alias("o_" + c) for c in ("doc_id", "chunk_id", "chunk_seq", "chunked_text", "departments")])
    new = side("last").select(*[F.col(c).alias("n_" + c) for c in ("doc_id", "chunk_id", "chunk_seq", "chunked_text", "departments")])
    j = old.join(new, F.col("o_chunk_id") == F.col("n_chunk_id"), "full_outer")
    in_old = F.col("o_chunk_id").isNotNull()
    in_new = F.col("n_chunk_id").isNotNull()
    changed = ~F.col("o_chunked_text").eqNullSafe(F.col("n_chunked_text")) | ~F.col("o_departments").eqNullSafe(
        F.col("n_departments")
    )
    kind = F.when(in_new & ~in_old, "insert").when(in_old & ~in_new, "delete").when(changed, "update")
    out = j.withColumn("change_type", kind).where(F.col("change_type").isNotNull())

    def pick(c: str):
        return F.when(F.col("change_type") == "delete", F.col("o_" + c)).otherwise(F.col("n_" + c)).alias(c)

    return out.select(pick("doc_id"), pick("chunk_id"), pick("chunk_seq"), "change_type", pick("chunked_text"), pick("departments"))


# --- checks on the chunk table ------------------------------------------------------


def validate_chunks(chunks: DataFrame) -> DataFrame:
    """One row per distinct chunk row and problem: path, chunk_id, departments, text_md5, n_rows, problem."""
    distinct = chunks.groupBy("path", "chunked_text", "chunk_id", "departments").agg(F.count(F.lit(1)).alias("n_rows"))
    md5 = content_hash(F.col("chunked_text"))
    per_id = distinct.where(F.col("chunk_id").isNotNull()).groupBy("chunk_id").agg(F.count(F.lit(1)).alias("rows_with_id"))
    d = distinct.join(per_id, "chunk_id", "left").withColumn("text_md5", md5)
    label = F.col("departments")
    checks = [
        ("null_path", F.col("path").isNull()),
        ("null_text", F.col("chunked_text").isNull()),
        ("empty_text", F.col("chunked_text") == ""),
        ("null_id", F.col("chunk_id").isNull()),
        ("id_mismatch", F.col("chunked_text").isNotNull() & F.col("chunk_id").isNotNull() & (F.col("chunk_id") != F.col("text_md5"))),
        ("null_label", label.isNull()),
        ("label_space", (label == "") | (label != F.regexp_replace(label, r"^\s+|\s+$", ""))),
        ("repeated_row", F.col("n_rows") > 1),
        ("shared_id", F.coalesce(F.col("rows_with_id"), F.lit(0)) > 1),
    ]
    problems = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]),
        lambda p: p.isNotNull(),
    )
    return d.select(
        "path", "chunk_id", "departments", "text_md5", "n_rows", F.explode(problems).alias("problem")
    )


def content_key_collisions(chunks: DataFrame) -> DataFrame:
    """chunk_ids shared by more than one distinct (path, label) pair, and whether they cross labels."""
    d = chunks.where(F.col("chunk_id").isNotNull()).select("chunk_id", "path", "departments").distinct()
    g = d.groupBy("chunk_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.countDistinct("path").alias("n_paths"),
        F.array_sort(F.collect_set("departments")).alias("labels"),
        F.max(F.col("departments").isNull()).alias("has_null_label"),
    )
    cross = (F.size("labels") >= 2) | ((F.size("labels") == 1) & F.col("has_null_label"))
    return g.where(F.col("pairs") > 1).select("chunk_id", "n_paths", "labels", "has_null_label", cross.alias("cross_label"))


def unregistered_labels(chunks: DataFrame, documents: DataFrame, registry: DataFrame) -> DataFrame:
    """Labels on chunks or documents that the registry lacks ('unknown') or has retired ('retired')."""
    used = (
        chunks.select(F.lit("chunks").alias("source"), F.col("departments").alias("label"))
        .unionByName(documents.select(F.lit("documents").alias("source"), F.col("departments").alias("label")))
        .where(F.col("label").isNotNull())
        .groupBy("source", "label")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    reg = registry.select(F.col("label").alias("r_label"), "retired")
    j = used.join(reg, F.col("label") == F.col("r_label"), "left")
    status = F.when(F.col("r_label").isNull(), "unknown").when(F.col("retired"), "retired")
    flagged = j.withColumn("status", status).where(F.col("status").isNotNull()).drop("r_label", "retired")
    active = registry.where(~F.col("retired")).select(F.col("label").alias("s_label"), label_form(F.col("label")).alias("s_norm"))
    sugg = (
        flagged.select("source", "label", label_form(F.col("label")).alias("norm"))
        .join(active, F.col("norm") == F.col("s_norm"))
        .groupBy("source", "label")
        .agg(F.count(F.lit(1)).alias("n_match"), F.min("s_label").alias("s_label"))
        .select("source", "label", F.when(F.col("n_match") == 1, F.col("s_label")).alias("suggestion"))
    )
    return flagged.join(sugg, ["source", "label"], "left").select("source", "label", "status", "n_rows", "suggestion")
