"""Licence names and notices against a plain search, on made-up texts."""

from __future__ import annotations

import re

from labelgate.llm import license_scan, queries
from labelgate.llm.license_texts import NOTICES

DOCS = "doc_id long, text string, labels string, spans string"
NOTICE = {name: " ".join(text.split()) for name, _, text in NOTICES}
PROSE = "the river runs past a public house where no permission is granted to anyone "
TEXTS = [
    None, "", "...", "MIT", "The MIT License; the mit\nLicense, MIT-licence and MIT License.", "permit license",
    "GNU General Public License, Apache (License)", "général public license", PROSE * 40,
    "mit license " * 3000, "x" * 5000 + " apache license",
]


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    names = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    at = sorted((i, label) for label, n in names.items() for i in range(len(words)) if words[i : i + len(n)] == n)
    return len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({label for _, label in at}))


def test_names_are_found_wherever_a_plain_search_finds_them(spark, scratch):
    rows = [(i, t, "x", None) for i, t in enumerate(TEXTS)]
    rows += [rows[4], (None, TEXTS[4], None, None)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    found = [tuple(r)[:6] for r in queries.found_licenses(spark, scratch).collect()]
    assert sorted(found, key=str) == sorted([(i, *plain(t)) for i, t, *_ in rows], key=str)


def test_notices_are_found_despite_edits_and_clean_texts_are_left_alone(spark):
    mit, gpl = NOTICE["mit-notice"].split(), NOTICE["gpl-notice"]
    edited = " ".join([*mit[:20], "and", "its", "manuals", *mit[20:60], *mit[62:]])
    half = " ".join(mit[: len(mit) // 2])
    texts = [PROSE * 3 + edited.upper() + PROSE, half, gpl + PROSE * 9 + gpl, *NOTICE.values(), PROSE]
    found = {r["doc_id"]: r["spans"] for r in license_scan.find_licenses(spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], DOCS)).collect()}
    words = [license_scan.words_of(t.encode()) for t in texts]
    (span,) = found[0]
    assert span["template"] == "mit-notice" and 0.9 < span["share"] < 1
    assert words[0][span["first"]] == b"permission" and words[0][span["first"] + span["n_words"] - 1] == b"software"
    assert found[1] == found[len(texts) - 1] == []
    assert [s["first"] for s in found[2] if s["template"] == "gpl-notice"] == [0, len(words[2]) - len(license_scan.words_of(gpl.encode()))]
    for i, name in enumerate(NOTICE, 3):
        assert (name, 0, 1.0) in [(s["template"], s["first"], s["share"]) for s in found[i]]


def test_long_texts_are_hashed_in_pieces_without_losing_a_run():
    text = b"a bb ccc dd e f gg hhh " * 20
    for size in (2, 5):
        whole = [(0, h.tolist()) for _, h in license_scan.hashed_runs(text, [size])][0][1]
        for piece in (1, 5, 40):
            cut = {at + i: h for at, some in license_scan.hashed_runs(text, [2, 5][: 1 + (size == 5)][-1:], piece) for i, h in enumerate(some.tolist())}
            assert [cut[i] for i in range(len(cut))] == whole
    both = [(at + i, h) for at, some in license_scan.hashed_runs(text, [2, 5], 7) for i, h in enumerate(some.tolist())]
    assert len(both) == len(set(both)) == 2 * len(license_scan.words_of(text)) - 5


def test_an_empty_table_gives_no_rows(spark):
    assert license_scan.find_licenses(spark.createDataFrame([], DOCS)).count() == 0
