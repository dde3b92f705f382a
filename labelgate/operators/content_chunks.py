"""Chunk documents at line ends that their content chooses.

Windows that start at fixed word positions all change when a sentence is added at the top
of a document, and then all must be embedded again.  Here a line end is a border if the hash
of its line is the lowest within ``REACH`` words on both sides.  That depends on the text
nearby alone, so an edit moves only the borders around it, and other chunks keep their text
and with it their key and their vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labelgate.functions.text import BARE_WORD_PATTERN, content_hash, words
from labelgate.operators.corpus import CHUNK_OVERLAP, CHUNK_SIZE
from labelgate.session import materialize, spread

REACH = 200
VERSION = ["doc_id", "modified_at"]


def borders(documents: DataFrame, reach: int = REACH) -> DataFrame:
    """The word positions at which each version of a document is cut: doc_id, modified_at, borders.

    Versions without any have no row.
    """
    lines = documents.select(*VERSION, F.posexplode(F.split("body", "\n")).alias("line", "text"))
    lines = lines.withColumn("found", F.regexp_extract_all("text", F.lit(BARE_WORD_PATTERN), 0))
    last = F.max("line").over(Window.partitionBy(*VERSION))  # what follows the last line feed has no line end
    so_far = Window.partitionBy(*VERSION).orderBy("line")
    ends = lines.select(*VERSION, "line", F.size("found").alias("n"), F.md5(F.array_join("found", " ")).alias("value"))
    ends = ends.select("*", F.sum("n").over(so_far).alias("at"), (F.col("line") < last).alias("ended")).where("ended and n > 0")
    near = Window.partitionBy(*VERSION).orderBy("at")
    lowest = [F.coalesce(F.col("value") < F.min("value").over(near.rangeBetween(*span)), F.lit(True)) for span in ((-reach, -1), (1, reach))]
    chosen = ends.select(*VERSION, "at", (lowest[0] & lowest[1]).alias("border")).where("border")
    return chosen.groupBy(*VERSION).agg(F.array_sort(F.collect_list("at")).alias("borders"))


def cut_documents(documents: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP, reach: int = REACH) -> DataFrame:
    """The chunks of each version of a document: its columns but the body, chunk_seq, chunk_id, chunked_text, n_words.

    A segment between borders that has more than ``size`` words is cut after every ``size - overlap``
    of them.  Each chunk begins with up to ``overlap`` words of what stands before its segment.
    """
    kept = [c for c in documents.columns if c != "body"]
    split = spread(documents).join(borders(documents, reach), VERSION, "left").select(*kept, "borders", words(F.col("body")).alias("words"))
    total = F.size("words")
    inner = F.filter(F.coalesce("borders", F.array().cast("array<bigint>")), lambda at: at < total)
    edges = F.concat(F.array(F.lit(0)), F.transform(inner, lambda at: at.cast("int")), F.array(total))
    segments = F.transform(F.slice(edges, F.lit(1), F.size(edges) - 1), lambda at, i: F.struct(at.alias("a"), F.get(edges, i + 1).alias("b")))
    starts = F.flatten(F.transform(segments, lambda s: F.when(s["b"] - s["a"] > size, F.sequence(s["a"], s["b"] - 1, F.lit(size - overlap))).otherwise(F.array(s["a"]))))
    placed = split.where(total > 0).select(*kept, "words", starts.alias("starts"))

    def chunk(start, i):
        first, end = F.greatest(start - overlap, F.lit(0)), F.coalesce(F.get("starts", i + 1), total)
        return F.struct(i.alias("chunk_seq"), F.array_join(F.slice("words", first + 1, end - first), "").alias("chunked_text"), (end - first).alias("n_words"))

    chunks = placed.select(*kept, F.explode(F.transform("starts", chunk)).alias("c")).select(*kept, "c.*")
    return chunks.withColumn("chunk_id", content_hash(F.col("chunked_text")))


def chunk_by_content(deliveries: DataFrame) -> DataFrame:
    """The chunks of every document's latest delivery, and which of them no earlier delivery had (``is_new``)."""
    columns = [*VERSION, "path", "departments", "body"]
    newest = F.max("modified_at").over(Window.partitionBy("doc_id"))
    distinct = deliveries.select(columns).repartition("doc_id").dropDuplicates(VERSION)
    stored = materialize(distinct.withColumn("latest", F.col("modified_at") == newest), "deliveries")
    current = cut_documents(stored.where("latest").drop("latest"))
    earlier = cut_documents(stored.where("not latest").drop("latest")).select("doc_id", "chunk_id", F.lit(True).alias("known")).distinct()
    return current.join(earlier, ["doc_id", "chunk_id"], "left").select(
        "doc_id", "chunk_seq", "path", "departments", "chunk_id", "chunked_text", "n_words", F.col("known").isNull().alias("is_new")
    )
