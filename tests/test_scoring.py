"""Blocked scoring against plain scoring of every pair, and the memory that it takes."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from labelgate.functions import scoring
from labelgate.functions.scoring import cosine_scores, top_chunks_in_block, top_vectors_in_block


def block(n_entries: int, n_queries: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    rng = np.random.default_rng(3)
    vectors = rng.poisson(1.5, (n_entries, 256)).astype("float32")
    vectors[: n_entries // 5] = vectors[0]  # many equal scores
    vectors[-2:] = 0
    ids = [f"{i:05d}" for i in range(n_entries)]
    norms = np.sqrt((vectors.astype("float64") ** 2).sum(1))
    labels = [None if i % 7 == 0 else f"l{i % 3}" for i in range(n_entries)]
    entries = pd.DataFrame({"chunk_id": ids, "path": "p", "label": labels, "embedding": list(vectors), "norm": norms})
    tokens = [rng.integers(0, 256, i % 9) for i in range(n_queries)]
    allowed = [None if i % 2 else ["l1", "l2", "other"] for i in range(n_queries)]
    return entries, pd.DataFrame({"request_id": range(n_queries), "qtokens": tokens, "allowed": allowed, "paths": None})


def test_hits_equal_those_of_scoring_every_pair():
    entries, queries = block(700, 60)
    found = top_chunks_in_block(entries, queries, 5).groupby("request_id")
    e, norms = np.vstack(entries["embedding"]).astype("float64"), entries["norm"].to_numpy()
    for query in queries.itertuples():
        q = np.bincount(query.qtokens, minlength=256).astype("float64")[None]
        scores = cosine_scores(q, np.sqrt((q * q).sum(1)), e, norms)[0]
        visible = [i for i, label in enumerate(entries["label"]) if query.allowed is None or label in query.allowed]
        wanted = sorted((-scores[i], entries["chunk_id"][i]) for i in visible)[:5]
        hits = found.get_group(query.request_id)
        assert sorted(zip(-hits["score"], hits["chunk_id"], strict=True)) == wanted


@pytest.mark.parametrize("vectors", [False, True])
def test_a_task_never_holds_the_scores_of_all_its_pairs(vectors):
    entries, queries = block(4096, 4096)
    search = top_chunks_in_block
    if vectors:
        search = top_vectors_in_block
        entries = pd.DataFrame({"vec_id": range(4096), "label": "l", "embedding": list(np.random.default_rng(4).normal(size=(4096, 64)))})
        queries = pd.DataFrame({"query_id": entries["vec_id"], "qvec": entries["embedding"], "qlabel": "l"})
    tracemalloc.start()
    search(entries, queries, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20


def test_questions_without_words_do_not_have_every_entry_scored(monkeypatch):
    entries, queries = block(6000, 40)
    queries["qtokens"], queries["allowed"] = [np.empty(0, "int64")] * 40, None
    rounded = []
    plain = scoring.round_half_up
    monkeypatch.setattr(scoring, "round_half_up", lambda x: rounded.append(x.size) or plain(x))
    found = top_chunks_in_block(entries, queries, 5)
    assert sum(rounded) < 6000 * 40 / 4
    assert found.groupby("request_id")["chunk_id"].agg(list).tolist() == [[f"{i:05d}" for i in range(5)]] * 40


def test_hits_across_slices_keep_order_and_ties():
    entries, queries = block(3000, 30)
    entries.loc[[5, 1500, 2900], "embedding"] = pd.Series([np.eye(256, dtype="float32")[7]] * 3, index=[5, 1500, 2900])
    entries.loc[[5, 1500, 2900], "norm"] = 1.0
    queries["qtokens"], queries["allowed"] = [np.array([7])] * 30, None
    found = top_chunks_in_block(entries, queries, 2)
    assert found.groupby("request_id")["chunk_id"].agg(list).tolist() == [["00005", "01500"]] * 30


def test_short_questions_meet_many_entries_without_a_matrix_product(monkeypatch):
    entries, queries = block(3000, 200)
    entries["embedding"] = entries["embedding"].sample(frac=1, random_state=1).to_list()
    entries["norm"] = [float(np.sqrt((v.astype("float64") ** 2).sum())) for v in entries["embedding"]]
    queries["allowed"] = None
    queries.at[7, "qtokens"] = np.arange(100)
    multiplied = []
    plain = scoring.top_pairs
    monkeypatch.setattr(scoring, "top_pairs", lambda q, *rest: multiplied.append(len(q)) or plain(q, *rest))
    found = top_chunks_in_block(entries, queries, 5)
    assert sum(multiplied) < 60
    monkeypatch.setattr(scoring, "SHORT_QUERIES", 1 << 20)
    order = ["request_id", "score", "chunk_id"]
    same = [f.sort_values(order).reset_index(drop=True) for f in (found, top_chunks_in_block(entries, queries, 5))]
    pd.testing.assert_frame_equal(*same)


def test_entries_that_never_changed_are_found_beside_those_of_a_time():
    entries, queries = block(400, 20)
    times = pd.Series(pd.NaT, index=entries.index, dtype="datetime64[ns]")
    entries["since"], entries["until"] = times.where(entries.index % 4 > 0, pd.Timestamp("2026-03-02")), times
    queries["allowed"], queries["at"] = None, [pd.Timestamp("2026-03-01"), pd.Timestamp("2026-03-03")] * 10
    found = top_chunks_in_block(entries, queries, 5)
    best = found.sort_values(["score", "chunk_id"], ascending=[False, True]).groupby("request_id").head(5)
    for parity, current in enumerate((entries[entries["since"].isna()], entries)):
        some = queries[queries.index % 2 == parity]
        wanted = top_chunks_in_block(current.drop(columns=["since", "until"]), some, 5)
        mine = best[best["request_id"].isin(some["request_id"])]
        keys = ["request_id", "chunk_id"]
        pd.testing.assert_frame_equal(mine.sort_values(keys).reset_index(drop=True), wanted.sort_values(keys).reset_index(drop=True))
