"""Fill-in-the-middle texts against plain string cutting, on small made-up texts."""

from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from labelgate.llm import infill

DOCS = "doc_id long, text string, form string, frames string"
TEXTS = [None, "", "a", "ab", "one <P> mark", "half < P> a <S mark", "Ünï cödé 𝔘 text\r\n\x00", "long text, " * 50]


def expected(doc_id, text, seed=1):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h = [int(digest[at : at + 8], 16) for at in (0, 8, 16, 24)]
    if doc_id is None or not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_put_back_as_plain_strings_would_be(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x", None) for i in range(120)]
    rows += [rows[-1], (None, "no id", None, None)]
    stored = infill.store(spark.createDataFrame(rows, DOCS), units=7)
    found = infill.fill_in_middle(stored).select("*", infill.text_of("frames").alias("text"), infill.text_of(infill.restored("frames", "form")).alias("back"), infill.digest_of("frames").alias("digest"))
    result = [(r["doc_id"], r["form"], r["prefix_chars"], r["middle_chars"], r["text"], r["back"], r["n"], r["digest"]) for r in found.collect()]
    wanted = []
    for i, t, *_ in rows:
        e = expected(i, t)
        wanted.append((i, *e, t or "", len(t or ""), hashlib.sha256(e[3].encode()).hexdigest()))
    assert sorted(result, key=str) == sorted(wanted, key=str)
    assert {r[1] for r in result} == {"plain", "psm", "spm"}


@given(st.text(alphabet="ab<PSMé>𝔘", max_size=60), st.integers(1, 9), st.data())
def test_any_cut_can_be_undone(text, units, data):
    if infill.MARK.search(text):
        return
    first = data.draw(st.integers(0, len(text)))
    last = data.draw(st.integers(first, len(text)))
    read = lambda frames: b"".join(map(infill.unpack, frames)).decode()
    for form in ("psm", "spm", "plain"):
        frames = infill.infilled(*infill.frames_of(text, units), form, first, last)
        assert read(infill.original(frames, form)) == text
        whole = infill.frames_of(read(frames), units)[1]  # framed anew, so that marks lie across frames
        assert read(infill.original(whole, form)) == text


def test_only_frames_at_a_border_are_decompressed(monkeypatch):
    ends, frames = infill.frames_of("x" * 1000, 10)
    opened, unpack = [], infill.unpack
    monkeypatch.setattr(infill, "unpack", lambda f: opened.append(1) or unpack(f))
    assert len(infill.part(ends, frames, 15, 905)) == 90 and len(opened) == 2


def test_an_empty_table_gives_no_rows(spark):
    found = infill.fill_in_middle(infill.store(spark.createDataFrame([], DOCS)))
    assert found.select(infill.digest_of(infill.restored("frames", "form"))).count() == 0
    assert found.where(F.lit(True)).columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames"]
