"""Blocked similarity scoring: the numeric kernel of the similarity join.

Retrieval is a nearest-neighbour join between queries and index entries.  The
join is never materialised as pairs: entries are grouped into blocks, every
query is routed to the blocks it may see, and each (block, queries) group is
scored with matrix products of bounded size, or token by token where questions are short.  Only the best ``k`` entries per query and
block leave the task; a window over those candidates picks the final top k.

Scores are rounded half up to 6 decimals (half away from zero for negative
values) and ranked by score descending, then by the entry's sort key ascending.
Entries of a block are sorted by that key first, so a stable ordering of the
scores gives the tie order without comparing strings per pair.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd

from labelgate.functions.text import DIMENSION

SCALE = 1_000_000.0
_STEP = Decimal(1)


def round_half_up(x: np.ndarray) -> np.ndarray:
    """Round to 6 decimals, halves away from zero, as decimal rounding of the printed value would."""
    m = x * SCALE
    a = np.abs(m)
    r = np.sign(m) * np.floor(a + 0.5)
    frac = a - np.floor(a)
    border = np.abs(frac - 0.5) < 1e-6
    if border.any():
        flat_r = r.reshape(-1)
        flat_x = x.reshape(-1)
        for i in np.flatnonzero(border.reshape(-1)):
            d = Decimal(repr(float(flat_x[i]))).scaleb(6).quantize(_STEP, rounding=ROUND_HALF_UP)
            flat_r[i] = float(d)
        r = flat_r.reshape(x.shape)
    return r / SCALE


def cosine_scores(q: np.ndarray, qn: np.ndarray, e: np.ndarray, en: np.ndarray) -> np.ndarray:
    """Rounded cosine of every query/entry pair; 0 when either vector is zero."""
    dots = q @ e.T
    denom = np.outer(qn, en)
    with np.errstate(divide="ignore", invalid="ignore"):
        s = np.where(denom > 0, dots / np.where(denom > 0, denom, 1.0), 0.0)
    return round_half_up(s)


def pair_scores(q: np.ndarray, e: np.ndarray, norms: tuple[np.ndarray, np.ndarray] | None, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Rounded cosines (dot products without ``norms``) of chosen pairs: query ``rows[i]`` with entry ``cols[i]``."""
    dots = np.empty(len(rows))
    for at in range(0, len(rows), 4096):
        part = slice(at, at + 4096)
        dots[part] = np.einsum("ij,ij->i", q[rows[part]].astype("float64", copy=False), e[cols[part]].astype("float64", copy=False))
    if norms is None:
        return round_half_up(dots)
    lengths = norms[0][rows] * norms[1][cols]
    return round_half_up(np.where(lengths > 0, dots / np.where(lengths > 0, lengths, 1.0), 0.0))


def pair_cosines(q: np.ndarray, qn: np.ndarray, e: np.ndarray, en: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Rounded cosines of chosen pairs; 0 when either vector is zero."""
    return pair_scores(q, e, (qn, en), rows, cols)


def stack(vectors: pd.Series) -> np.ndarray:
    """Rows of a Series of equal-length arrays as a float64 matrix."""
    if len(vectors) == 0:
        return np.zeros((0, 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in vectors])


def stack_compact(vectors: pd.Series) -> np.ndarray:
    """The same in the vectors' own precision, which takes half the memory for stored embeddings."""
    return np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 0), np.float32)


def query_matrix(queries: pd.DataFrame, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Dense query vectors and norms: from token buckets (``qtokens``) or from ready vectors (``qvec``, ``qnorm``)."""
    if "qtokens" in queries:
        if dim != DIMENSION:
            raise ValueError(f"entries have {dim} dimensions: search them with the model that embedded them")
        n = len(queries)
        lengths = np.fromiter((0 if t is None else len(t) for t in queries["qtokens"]), dtype=np.int64, count=n)
        if lengths.sum():
            flat = np.concatenate([np.asarray(t, dtype=np.int64) for t in queries["qtokens"] if t is not None and len(t)])
            rows = np.repeat(np.arange(n, dtype=np.int64), lengths)
            q = np.bincount(rows * dim + flat, minlength=n * dim).reshape(n, dim).astype(np.float64)
        else:
            q = np.zeros((n, dim))
        return q, np.sqrt((q * q).sum(axis=1))
    return stack(queries["qvec"]), queries["qnorm"].to_numpy(dtype=np.float64)


def codes_of(values: pd.Series) -> tuple[np.ndarray, dict]:
    """Integer code per entry's label or path (null gets -1) and the code of every distinct value."""
    codes, uniques = pd.factorize(values, use_na_sentinel=True)
    return codes, {u: i for i, u in enumerate(uniques)}


def allowed_mask(
    labels: tuple[np.ndarray, dict],
    allowed,
    paths: tuple[np.ndarray, dict] | None = None,
    allowed_paths=None,
) -> np.ndarray | None:
    """Entries of a block one query may see, or None when it may see all of them."""
    mask = None
    for column, wanted in ((labels, allowed), (paths, allowed_paths)):
        if column is not None and wanted is not None:
            codes, code_of = column
            m = np.isin(codes, np.asarray([code_of[w] for w in wanted if w in code_of], dtype=codes.dtype))
            mask = m if mask is None else mask & m
    return mask


SLICE = 1024  # entries whose rough scores a task holds at once, for up to QUERIES queries
QUERIES = 1024
GROUP = 32  # entries of which first only the best rough score is looked at
HELD = 64  # pairs per query that wait at most to be scored exactly


def unit_vectors(x: np.ndarray, norms: np.ndarray | None) -> np.ndarray:
    """Vectors in single precision, divided by their norms if these are given."""
    if norms is None:
        return x.astype(np.float32)
    return (x / np.where(norms > 0, norms, 1.0)[:, None].astype(x.dtype)).astype(np.float32, copy=False)


def _group_maxima(rough: np.ndarray, width: int) -> np.ndarray:
    """Greatest rough score of every ``width`` entries (rows), the last group being what is left."""
    full = len(rough) // width * width
    maxima = rough[:full].reshape(-1, width, rough.shape[1]).max(axis=1)
    return maxima if full == len(rough) else np.concatenate([maxima, rough[full:].max(axis=0)[None]])


def top_pairs(
    q: np.ndarray, e: np.ndarray, k: int, norms: tuple[np.ndarray, np.ndarray] | None = None, hidden=None, unit_e: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best entries of every query: query positions, entry positions and scores, best first.

    Scores are rounded cosines if ``norms`` (of queries and entries) are given, else rounded dot
    products; equal ones are ordered by entry position.  Entries are met slice by slice and get a
    rough score in single precision.  The k-th best of all group maxima met so far is a score that
    at least k entries reach, so only groups that come near it, given the greatest possible error,
    are looked into, and only their near entries are scored exactly.  ``hidden`` returns the pairs
    that do not count, as a mask for a slice of the entries.  ``unit_e`` are the entries'
    ``unit_vectors``, if at hand.
    """
    n, dim = len(q), e.shape[1]
    unit_q = unit_vectors(q, norms and norms[0])
    unit_e = unit_vectors(e, norms and norms[1]) if unit_e is None else unit_e
    longest = np.sqrt(np.einsum("ij,ij->i", unit_e, unit_e).max(initial=0.0))
    error = (dim + 8) * np.finfo(np.float32).eps * np.sqrt(np.einsum("ij,ij->i", unit_q, unit_q)) * longest
    margin = (2.0 / SCALE + error).astype(np.float32)
    best = np.full((k, n), np.finfo(np.float32).min, np.float32)
    beaten = np.full(n, -np.inf)  # below it, a later entry cannot replace one of k that are scored
    found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    waiting, held = [], 0
    room = np.empty((min(SLICE, len(e)), n), np.float32)
    for start in range(0, len(e), SLICE):
        some = unit_e[start : start + SLICE]
        rough = np.matmul(some, unit_q.T, out=room[: len(some)])
        if hidden:
            rough[hidden(slice(start, start + SLICE)).T] = -np.inf
        width = max(1, min(GROUP, len(rough) // (2 * k)))
        maxima = rough if width == 1 else _group_maxima(rough, width)
        best = np.partition(np.concatenate([best, maxima]), -k, axis=0)[-k:]
        least = np.maximum(best[0] - margin, beaten)
        groups, rows = np.nonzero(maxima >= least)
        cols, rows = (groups[:, None] * width + np.arange(width)).ravel(), np.repeat(rows, width)
        scores = rough[np.minimum(cols, len(rough) - 1), rows]
        near = (scores >= least[rows]) & (cols < len(rough))
        waiting.append((rows[near], cols[near] + start, scores[near]))
        held += np.count_nonzero(near)
        if held > HELD * n or start + SLICE >= len(e):
            rows, cols, scores = (np.concatenate(x) for x in zip(*waiting, strict=True))
            near = scores >= (best[0] - margin)[rows]
            found = _best_of(found, (rows[near], cols[near], pair_scores(q, e, norms, rows[near], cols[near])), k)
            full = np.flatnonzero(np.bincount(found[0], minlength=n) == k)
            beaten[full] = found[2][np.searchsorted(found[0], full, "right") - 1] + 0.4 / SCALE - error[full]
            waiting, held = [], 0
    return found


STEPS = 8000  # of a unit vector's component, as whole numbers of 16 bits
SHORT = 8.0  # greatest norm of a question whose sums of steps fit 16 bits
FEW_TOKENS = 32  # above it, a matrix product is faster
SPAN = 16384  # entries that short questions meet at once
SHORT_QUERIES = 256  # short questions that meet them together


def token_steps(unit_e: np.ndarray) -> np.ndarray:
    """For every component (row), its whole steps in each entry's unit vector; entries are filled up with zeros to full groups."""
    steps = np.zeros((unit_e.shape[1], -(-len(unit_e) // GROUP) * GROUP), np.uint16)
    for start in range(0, len(unit_e), SLICE):
        some = unit_e[start : start + SLICE]
        steps[:, start : start + len(some)] = (some * np.float32(STEPS)).T
    return steps


def top_by_tokens(
    q: np.ndarray, e: np.ndarray, k: int, norms: tuple[np.ndarray, np.ndarray], steps: np.ndarray
) -> tuple[tuple[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """The pairs of ``top_pairs`` for queries that are token counts, and the positions of queries left out.

    A question has few tokens, so adding up their ``token_steps`` takes a fraction of a matrix
    product.  Each token's sum is less than one step too small; entries within that error of
    the k-th best are scored exactly.  Left out are long questions, and those for which most
    groups of entries come near the best.
    """
    sizes = q.sum(axis=1).astype(np.int64)
    short = np.flatnonzero((sizes > 0) & (sizes <= FEW_TOKENS) & (norms[0] <= SHORT))
    left_out = np.setdiff1d(np.arange(len(q)), short)
    found = []
    room = np.empty((min(SHORT_QUERIES, len(short)), min(SPAN, steps.shape[1])), np.uint16)
    for first in range(0, len(short), SHORT_QUERIES):
        some = short[first : first + SHORT_QUERIES]
        rows, buckets = np.nonzero(q[some])
        tokens = np.split(np.repeat(buckets, q[some][rows, buckets].astype(np.int64)), np.cumsum(sizes[some])[:-1])
        tokens, slack = [t.tolist() for t in tokens], sizes[some] + 2
        best = np.full((len(some), k), -1, np.int32)
        near, crowded = [], np.zeros(len(some), bool)
        for start in range(0, steps.shape[1], SPAN):
            columns = list(steps[:, start : start + SPAN])
            rough = room[: len(some), : len(columns[0])]
            for words, total in zip(tokens, rough, strict=True):
                if len(words) == 1:
                    total[:] = columns[words[0]]
                    continue
                np.add(columns[words[0]], columns[words[1]], total)
                for word in words[2:]:
                    np.add(total, columns[word], total)
            n_groups = rough.shape[1] // GROUP
            maxima = rough.reshape(len(some), GROUP, n_groups).max(axis=1).astype(np.int32)
            best = np.partition(np.concatenate([best, maxima], axis=1), -k, axis=1)[:, -k:]
            least = best[:, 0] - slack
            close = maxima >= least[:, None]
            crowded |= close.sum(axis=1) > max(n_groups // 2, 4 * k)
            rows, groups = np.nonzero(close & ~crowded[:, None])
            cols = groups[:, None] + np.arange(GROUP) * n_groups
            scores = rough[rows[:, None], cols]
            at, place = np.nonzero((scores >= least[rows][:, None]) & (cols + start < len(e)))
            near.append((rows[at], cols[at, place] + start, scores[at, place]))
        rows, cols, scores = (np.concatenate(x) for x in zip(*near, strict=True))
        kept = (scores >= least[rows]) & ~crowded[rows]
        rows, cols = some[rows[kept]], cols[kept]
        none = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        found.append(_best_of(none, (rows, cols, pair_scores(q, e, norms, rows, cols)), k))
        left_out = np.concatenate([left_out, some[crowded]])
    found = tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (left_out[:0], left_out[:0], np.empty(0))
    return found, np.sort(left_out)


def _best_of(found: tuple, more: tuple, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of each query's scored pairs, ordered by query, score and entry position."""
    rows, cols, scores = (np.concatenate(x) for x in zip(found, more, strict=True))
    order = np.lexsort((cols, -scores, rows))
    rows, cols, scores = rows[order], cols[order], scores[order]
    best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[best], cols[best], scores[best]


def _cells(entries: pd.DataFrame) -> np.ndarray | None:
    if "cell" not in entries or entries["cell"].isna().all():
        return None
    return entries["cell"].fillna(-1).to_numpy(dtype=np.int64)


def _outside(cells: np.ndarray | None, wanted: pd.Series | None):
    """For some queries and entries, the pairs whose entry lies in no cell that the query probes (null probes all)."""
    if cells is None or wanted is None or wanted.isna().all():
        return None
    found, codes = np.unique(cells, return_inverse=True)
    probed = np.vstack([np.ones(len(found), bool) if w is None else np.isin(found, w) for w in wanted])
    return lambda some, columns: ~probed[some][:, codes[columns]]


def _not_current(entries: pd.DataFrame, at: pd.Series):
    """For some queries and entries, the pairs whose entry had not come (``since``) or had gone (``until``); null bounds are open."""
    since, until, at = (x.to_numpy("datetime64[ns]") if x.dtype.kind in "Mm" or x.dtype == object else x.to_numpy() for x in (entries["since"], entries["until"], at))
    return lambda some, columns: (since[columns] > at[some][:, None]) | (until[columns] <= at[some][:, None])


def filter_groups(labels: tuple[np.ndarray, dict], allowed: pd.Series, paths: tuple[np.ndarray, dict] | None = None, allowed_paths: pd.Series | None = None):
    """Queries that may see the same entries of a block: their positions, and the entries' positions (None: all)."""

    def known(codes: dict, wanted) -> tuple | None:
        return None if wanted is None else tuple(sorted({codes[w] for w in wanted if w in codes}))

    groups: dict[tuple, list[int]] = {}
    for i, (some, some_paths) in enumerate(zip(allowed, allowed_paths if paths else [None] * len(allowed), strict=True)):
        groups.setdefault((known(labels[1], some), known(paths[1], some_paths) if paths else None), []).append(i)
    for wanted, members in groups.items():
        mask = None
        for column, codes in zip((labels, paths), wanted, strict=True):
            if codes is not None:
                m = np.isin(column[0], np.asarray(codes, dtype=column[0].dtype))
                mask = m if mask is None else mask & m
        yield np.asarray(members), None if mask is None or mask.all() else np.flatnonzero(mask)


def _top_in_groups(groups, vectors, e: np.ndarray, en: np.ndarray | None, k: int, hidden: list, counts: bool = False):
    """Best pairs of every group of queries; ``vectors`` gives the vectors and norms of queries by position.

    ``counts`` tells that queries and entries are token counts.
    """
    found = []
    unit_e = unit_vectors(e, en)
    for members, visible in groups:
        columns = np.arange(len(e)) if visible is None else visible
        if not len(columns):
            continue
        entries, norms, units = (e, en, unit_e) if visible is None else (e[visible], None if en is None else en[visible], unit_e[visible])
        by_tokens = counts and not hidden and 4 * len(members) >= SHORT_QUERIES and len(columns) >= SLICE
        steps = token_steps(units) if by_tokens else None
        for start in range(0, len(members), QUERIES):
            some = members[start : start + QUERIES]
            q, qn = vectors(some)
            if by_tokens:
                (rows, cols, scores), rest = top_by_tokens(q, entries, k, (qn, norms), steps)
                found.append((some[rows], columns[cols], scores))
                if not len(rest):
                    continue
                some, q, qn = some[rest], q[rest], qn[rest]

            def masked(places: slice, some=some, columns=columns):
                return np.logical_or.reduce([h(some, columns[places]) for h in hidden])

            rows, cols, scores = top_pairs(q, entries, k, None if norms is None else (qn, norms), masked if hidden else None, units)
            found.append((some[rows], columns[cols], scores))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def top_chunks_in_block(entries: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Best k chunks of one block for every query routed to it (cosine).

    entries: chunk_id, path, label, cell, embedding, norm.  queries: request_id,
    qtokens (token buckets) or qvec and qnorm, allowed (labels, or null for
    all), paths (null for all), cells (null for all).  A block may hold several labels; each query only scores
    the entries it is allowed to see.  Where entries have a time span (since, until),
    queries have a time ``at`` and score only the entries current then; those that were always
    current are scored apart, without a look at the time, so a query may get k of either.
    """
    if "since" in entries:
        changed = entries["since"].notna() | entries["until"].notna()
        if not changed.all():
            always = top_chunks_in_block(entries[~changed].drop(columns=["since", "until"]), queries, k)
            return pd.concat([always, top_chunks_in_block(entries[changed], queries, k)]) if changed.any() else always
    # A request allowed several labels packed into this block is routed here once per label.
    queries = queries.drop_duplicates(subset=["request_id"]).reset_index(drop=True)
    entries = entries.sort_values(["chunk_id", "path"], kind="stable", na_position="first").reset_index(drop=True)
    e = stack_compact(entries["embedding"])
    groups = filter_groups(codes_of(entries["label"]), queries["allowed"], codes_of(entries["path"]), queries["paths"]) if len(entries) else ()
    hidden = [_outside(_cells(entries), queries.get("cells"))]
    if "since" in entries:
        hidden.append(_not_current(entries, queries["at"]))
    rows, cols, scores = _top_in_groups(
        groups, lambda some: query_matrix(queries.iloc[some], e.shape[1]), e, entries["norm"].to_numpy("float64"), k, [h for h in hidden if h], "qtokens" in queries
    )
    return pd.DataFrame(
        {
            "request_id": queries["request_id"].to_numpy("int64")[rows],
            "chunk_id": entries["chunk_id"].to_numpy(object)[cols],
            "path": entries["path"].to_numpy(object)[cols],
            "score": scores,
        }
    )


def top_vectors_in_block(entries: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Best k vectors of one block for every query vector routed to it (dot product).

    entries: vec_id, label, cell, embedding.  queries: query_id, qvec, qlabel,
    cells (null for all).  A query scores only entries with its own label and
    never itself.
    """
    # A query probing several cells packed into this block is routed here once per cell.
    queries = queries.drop_duplicates(subset=["query_id"]).reset_index(drop=True)
    entries = entries.sort_values("vec_id", kind="stable").reset_index(drop=True)
    e = stack_compact(entries["embedding"])
    ids, qids = entries["vec_id"].to_numpy("int64"), queries["query_id"].to_numpy("int64")
    groups = filter_groups(codes_of(entries["label"]), queries["qlabel"].map(lambda x: [x])) if len(entries) else ()
    hidden = [lambda some, columns: qids[some][:, None] == ids[columns], _outside(_cells(entries), queries.get("cells"))]
    rows, cols, scores = _top_in_groups(groups, lambda some: (stack(queries["qvec"].iloc[some]), None), e, None, k, [h for h in hidden if h])
    return pd.DataFrame({"query_id": qids[rows], "neighbour_id": ids[cols], "score": scores})
