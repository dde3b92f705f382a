"""Passages, contexts, prompts, model calls and reply parsing."""

import json

import pytest

from labelgate.operators import prompts


@pytest.fixture(scope="module")
def hits(spark):
    # Made-up hits; texts carry placeholders that must never be expanded.
    return spark.createDataFrame(
        [
            (1, 2, "c2", "second {context} %s", "p/2"),
            (1, 1, "c1", "first {chunk_text}", "p/1"),
            (2, 1, "c3", "third", None),
        ],
        "request_id long, rank int, chunk_id string, chunked_text string, path string",
    )


def test_render_and_context(spark, hits):
    passages = prompts.render_passages(hits, prompts.SOURCED_PASSAGE_TEMPLATE)
    got = {(r.request_id, r.rank): r.passage for r in passages.collect()}
    assert got[(1, 1)] == "Source: p/1\nPassage: first {chunk_text}\n"
    assert got[(2, 1)] == "Source: \nPassage: third\n"
    reqs = spark.createDataFrame([(1,), (2,), (3,)], "request_id long")
    ctx = {r.request_id: r for r in prompts.format_context(reqs, prompts.render_passages(hits)).collect()}
    assert ctx[1].context == "Passage: first {chunk_text}\nPassage: second {context} %s\n"
    assert ctx[1].n_hits == 2
    assert ctx[3].context == "" and ctx[3].n_hits == 0


def test_prompts_keep_placeholders(spark, hits):
    reqs = spark.createDataFrame([(1,), (3,)], "request_id long")
    ctx = prompts.format_context(reqs, prompts.render_passages(hits))
    # Made-up questions for the test.
    questions = spark.createDataFrame([(1, "why {context}?"), (3, "%s")], "request_id long, question string")
    rows = {r.request_id: r.prompt for r in prompts.build_prompts(questions, ctx).collect()}
    assert rows[1][0].role == "system"
    assert rows[1][0].content.endswith("\n\nContext: Passage: first {chunk_text}\nPassage: second {context} %s\n")
    assert rows[1][1].content == "why {context}?"
    assert rows[3][0].content.endswith("Context: ")


def test_group_hits_by_document(spark, hits):
    rows = {(r.request_id, r.path): r for r in prompts.group_hits_by_document(hits).collect()}
    assert rows[(1, "p/1")].chunk_ids == ["c1"] and rows[(1, "p/1")].best_rank == 1
