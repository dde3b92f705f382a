"""Answering jobs over a folder of tables: hits to passages, prompts, model calls, answers and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelgate.operators import evaluation, generation, merged_context, prompts, raters, retrieval
from labelgate.operators.requests import extract_question, valid_requests
from labelgate.operators.varied_hits import varied_hits as choose_varied_hits
from labelgate.plans import common
from labelgate.session import fresh_dir, materialize
from labelgate.sources.tables import read_table

K = 5


def _served(spark: SparkSession, data_dir: str, judged: DataFrame | None = None):
    """Parsed requests, searches, the index and the stored hits of every valid request, or of those with marks in ``judged``.

    Hits feed several branches (contexts, ranked lists, metrics), so they are
    written once and read back rather than retrieved again per branch.
    """
    reqs = common.requests(spark, data_dir)
    searches = common.searches(spark, data_dir)
    if judged is not None:
        searches = materialize(searches.join(judged, "request_id", "left_semi"), "judged-searches")
    idx = common.index(spark, data_dir)
    hits = materialize(retrieval.retrieve(searches, idx, K), "hits")
    return reqs, searches, idx, hits


def project_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's hits with only the key, text and document URI columns."""
    _, _, idx, hits = _served(spark, data_dir)
    return retrieval.project_hits(hits, idx)


def render_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hit rendered through a template naming both its source document and its text."""
    _, _, idx, hits = _served(spark, data_dir)
    return prompts.render_passages(retrieval.project_hits(hits, idx), prompts.SOURCED_PASSAGE_TEMPLATE)


def contexts(searches: DataFrame, idx: DataFrame, hits: DataFrame) -> DataFrame:
    return prompts.format_context(searches, prompts.render_passages(retrieval.project_hits(hits, idx)))


def format_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's context: its passages joined in rank order."""
    _, searches, idx, hits = _served(spark, data_dir)
    return contexts(searches, idx, hits)


def merge_overlapping_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's context with overlapping hits joined, so that no shared passage stands in it twice."""
    _, searches, idx, hits = _served(spark, data_dir)
    return merged_context.merge_overlapping_hits(searches, retrieval.project_hits(hits, idx))


def varied_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, passages that fit the question but differ from each other, within 2,000 words."""
    return choose_varied_hits(common.searches(spark, data_dir), common.index(spark, data_dir), K, budget=2000)


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's chat prompt: instructions with the context, then the question."""
    reqs, searches, idx, hits = _served(spark, data_dir)
    return prompts.build_prompts(extract_question(reqs), contexts(searches, idx, hits))


def group_hits_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's hits grouped by source document."""
    return prompts.group_hits_by_document(_served(spark, data_dir)[3])


def empty_context_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that reach generation without hits, and why."""
    reqs, searches, _, hits = _served(spark, data_dir)
    return prompts.empty_context_requests(reqs, searches, hits)


def generate(spark: SparkSession, data_dir: str, load=None) -> DataFrame:
    """Every valid request's prompt sent once to the chat model; stored raw output."""
    reqs, searches, idx, hits = _served(spark, data_dir)
    p = prompts.build_prompts(extract_question(reqs), contexts(searches, idx, hits))
    return generation.generate(p, fresh_dir(spark, "generated"), load)


def answers(reqs: DataFrame, searches: DataFrame, idx: DataFrame, hits: DataFrame, out_path: str, load=None) -> DataFrame:
    """One answer row per request: question, ranked hit ids, context, answer, error."""
    ctx = contexts(searches, idx, hits)
    questions = extract_question(reqs)
    p = prompts.build_prompts(questions, ctx)
    raw = generation.generate(p, out_path, load)
    parsed = generation.parse_generated(raw)
    lists = evaluation.ranked_lists(hits).select("request_id", "hit_ids")
    valid = (
        valid_requests(reqs)
        .select("request_id")
        .join(questions.select("request_id", "question"), "request_id")
        .join(lists, "request_id", "left")
        .join(ctx.select("request_id", "context"), "request_id", "left")
        .join(parsed, "request_id", "left")
        .select(
            "request_id",
            "question",
            F.coalesce("hit_ids", F.array().cast("array<string>")).alias("hit_ids"),
            F.coalesce("context", F.lit("")).alias("context"),
            "answer",
            "error",
        )
    )
    invalid = reqs.where(F.col("error").isNotNull()).select(
        "request_id",
        F.lit(None).cast("string").alias("question"),
        F.array().cast("array<string>").alias("hit_ids"),
        F.lit(None).cast("string").alias("context"),
        F.lit(None).cast("string").alias("answer"),
        "error",
    )
    return valid.unionByName(invalid)


def answer_requests(spark: SparkSession, data_dir: str, load=None) -> DataFrame:
    """Answer the whole request table: validate, retrieve, prompt, call the model once, keep the reply."""
    reqs, searches, idx, hits = _served(spark, data_dir)
    out = fresh_dir(spark, "answers")
    answers(reqs, searches, idx, hits, f"{out}/generated", load).write.mode("errorifexists").parquet(f"{out}/answers")
    return spark.read.parquet(f"{out}/answers")


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One answer or error per request from the model endpoint's replies."""
    return generation.parse_responses(read_table(spark, data_dir, "model_replies"))


def reply_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by final reply status and number of attempts, with mean total latency."""
    return generation.reply_retry_outcomes(read_table(spark, data_dir, "model_replies"))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency percentiles of model calls per HTTP status."""
    return generation.latency_quantiles(read_table(spark, data_dir, "model_replies"))


def retrieval_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trace row per request, appended to a trace table; appending a batch again adds nothing."""
    from labelgate.sources.trace_store import append_batch, read_trace

    reqs, searches, _, hits = _served(spark, data_dir)
    replies = generation.parse_responses(read_table(spark, data_dir, "model_replies"))
    trace = evaluation.retrieval_trace(reqs, searches, hits, replies)
    root = fresh_dir(spark, "trace")
    append_batch(trace, root, "requests")
    append_batch(trace, root, "requests")
    return read_trace(spark, root)


def evaluate_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at 5 of every judged request."""
    marks = read_table(spark, data_dir, "relevance_marks")
    _, searches, _, hits = _served(spark, data_dir, marks)
    return evaluation.evaluate_retrieval(searches, hits, marks)


def ndcg_at_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """nDCG at 5 and reciprocal rank of every judged request."""
    marks = read_table(spark, data_dir, "relevance_marks")
    _, searches, _, hits = _served(spark, data_dir, marks)
    return evaluation.ndcg_at_5(searches, hits, marks)


def rater_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rater gives which grade for which true grade; the judged chunks' probable grades are stored."""
    rates, grades = raters.rater_error_rates(read_table(spark, data_dir, "relevance_marks"))
    grades.write.mode("errorifexists").parquet(fresh_dir(spark, "probable-grades"))
    return rates


def retrieval_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean retrieval quality overall and per single requested label."""
    marks = read_table(spark, data_dir, "relevance_marks")
    _, searches, _, hits = _served(spark, data_dir, marks)
    per_request = evaluation.evaluate_retrieval(searches, hits, marks).join(
        evaluation.ndcg_at_5(searches, hits, marks), "request_id"
    )
    return evaluation.retrieval_quality_summary(searches, per_request)


def hit_share_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each label's entries are retrieved."""
    _, _, idx, hits = _served(spark, data_dir)
    return evaluation.hit_share_by_label(idx, hits)


def label_reach_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source document: entries, entries any request retrieved, requests reaching it."""
    _, _, idx, hits = _served(spark, data_dir)
    return evaluation.label_reach_by_document(idx, hits)


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distribution of top-ranked scores per single requested label."""
    _, searches, _, hits = _served(spark, data_dir)
    return evaluation.score_quantiles(searches, hits)


def audit_acl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits served from the initial index that the latest labels forbid or that no longer exist."""
    from labelgate.plans.index_jobs import synced_index

    searches = common.searches(spark, data_dir)
    v0, current = synced_index(spark, data_dir)
    served = retrieval.retrieve(searches, v0, K)
    return evaluation.audit_acl(searches, served, current)
