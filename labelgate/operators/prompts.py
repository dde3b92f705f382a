"""Hits to prompts: passages, the context string, chat prompts and review groupings.

Templates are split into literal text and placeholders once, on the driver, and
rendered as a single ``concat`` of literals and columns.  Values are inserted
literally: braces, ``{context}`` or ``%s`` inside a chunk or a question are
never expanded, and a template placeholder is replaced exactly once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Passage template: the text of one hit followed by one line feed.
PASSAGE_TEMPLATE = "Passage: {chunk_text}\n"
# Passage template that also names the source document.
SOURCED_PASSAGE_TEMPLATE = "Source: {document_uri}\nPassage: {chunk_text}\n"
# System message: instructions, a blank line, then the context.
SYSTEM_TEMPLATE = (
    "Answer the question using the passages below. Some passages may be irrelevant; ignore those.\n\nContext: {context}"
)

_PLACEHOLDER = re.compile(r"\{(chunk_text|document_uri|context|question)\}")


def render_template(template: str, values: dict[str, Column]) -> Column:
    """One concat of the template's literal pieces and the given columns (nulls render as '')."""
    parts: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        name = m.group(1)
        if name not in values:
            raise KeyError(f"template placeholder {{{name}}} has no value")
        parts.append(F.coalesce(values[name].cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def render_passages(hits_with_text: DataFrame, template: str = PASSAGE_TEMPLATE) -> DataFrame:
    """request_id, rank, passage for every hit (hits carry chunked_text and path)."""
    passage = render_template(template, {"chunk_text": F.col("chunked_text"), "document_uri": F.col("path")})
    return hits_with_text.select("request_id", "rank", passage.alias("passage"))


def format_context(requests: DataFrame, passages: DataFrame) -> DataFrame:
    """request_id, context, n_hits for every request: passages joined in rank order with no separator.

    A request's hits are at most k rows, so the per-request list is bounded.
    """
    per_request = passages.groupBy("request_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", "passage"))), lambda x: x["passage"]), ""
        ).alias("context"),
        F.count(F.lit(1)).cast("int").alias("n_hits"),
    )
    return requests.select("request_id").join(per_request, "request_id", "left").select(
        "request_id",
        F.coalesce(F.col("context"), F.lit("")).alias("context"),
        F.coalesce(F.col("n_hits"), F.lit(0)).cast("int").alias("n_hits"),
    )


def build_prompts(questions: DataFrame, contexts: DataFrame, template: str = SYSTEM_TEMPLATE) -> DataFrame:
    """request_id, prompt: a system message holding the context, then the question as the user message."""
    joined = questions.select("request_id", "question").join(contexts.select("request_id", "context"), "request_id", "left")
    system = render_template(template, {"context": F.coalesce(F.col("context"), F.lit(""))})
    prompt = F.array(
        F.struct(F.lit("system").alias("role"), system.alias("content")),
        F.struct(F.lit("user").alias("role"), F.col("question").alias("content")),
    )
    return joined.select("request_id", prompt.alias("prompt"))


def group_hits_by_document(hits: DataFrame) -> DataFrame:
    """request_id, path, best_rank, chunk_ids (in rank order), n_hits."""
    return hits.groupBy("request_id", "path").agg(
        F.min("rank").cast("int").alias("best_rank"),
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "chunk_id"))), lambda x: x["chunk_id"]).alias("chunk_ids"),
        F.count(F.lit(1)).cast("int").alias("n_hits"),
    )


def empty_context_requests(requests: DataFrame, searches: DataFrame, hits: DataFrame) -> DataFrame:
    """Requests with no hits and why: the validation error, 'empty_list' or 'no_match'."""
    with_hits = hits.select("request_id").distinct()
    missing = requests.select("request_id", "error").join(with_hits, "request_id", "left_anti")
    s = searches.select(
        "request_id",
        (
            F.coalesce(F.size("departments") == 0, F.lit(False)) | F.coalesce(F.size("paths") == 0, F.lit(False))
        ).alias("empty_list"),
    )
    j = missing.join(s, "request_id", "left")
    reason = F.when(F.col("error").isNotNull(), F.col("error")).when(F.col("empty_list"), "empty_list").otherwise("no_match")
    return j.select("request_id", reason.alias("reason"))
