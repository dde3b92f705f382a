"""The pipeline from raw documents to packed sequences, on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from labelgate.llm import queries

ENGLISH = "the people of this town think that their house by the river was never sold and every summer they return there with friends".split()
GERMAN = "die leute dieser stadt glauben dass ihr haus am fluss nie verkauft wurde und jeden sommer kehren sie mit freunden dorthin".split()
# One column is named like a helper column of the stages, another like a result.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, quality_score string, found string"


def sentence(seed: int, words: list[str], n: int = 80) -> str:
    return " ".join(np.random.default_rng(seed).choice(words, n)) + "."


def row(doc_id, text, lang="en"):
    return doc_id, text, lang, None, None if text is None else len(text), "x", None


@pytest.fixture(scope="module")
def folder(spark):
    """Clean texts in two languages, shouted ones marked as bad, and rows that need a decision."""
    from labelgate.session import fresh_dir

    rows = [row(i, sentence(i, (ENGLISH, GERMAN)[i % 2]), ("en", "de")[i % 2]) for i in range(200)]
    rows += [row(i, sentence(i, ENGLISH).upper().replace(" ", "!!! $$ ")) for i in range(200, 300)]
    copied = sentence(1000, ENGLISH)
    rows += [row(1000, copied), row(1001, copied), row(1002, copied), row(1003, copied.capitalize()), row(1003, copied.capitalize())]
    # A made-up credential.
    rows += [row(1010, sentence(1010, ENGLISH) + ' password="abcdef123456" ' + sentence(1011, ENGLISH))]
    rows += [row(1020, None), row(1021, "", None), row(1022, "  \n"), row(1023, "12 34 56"), row(None, sentence(1024, GERMAN), None)]
    rows += [row(1030, sentence(1030, ENGLISH, 60_000))]
    path = fresh_dir(spark, "pipeline-test")
    spark.createDataFrame(rows, DOCS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 200)) for i in range(300)] + [(1000, None), (None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def ids(df):
    return sorted(r[0] for r in df.select(F.coalesce("doc_id", F.lit(-1))).collect())


def test_quality_stage_drops_bad_texts_alone(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, folder)
    assert kept.columns == docs.columns
    assert [i for i in ids(kept) if 0 <= i < 300] == list(range(200))


def test_language_stage_drops_texts_without_letters_alone(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    assert kept.columns == docs.columns
    assert set(ids(docs)) - set(ids(kept)) == {1020, 1021, 1022, 1023}


def test_language_stage_drops_gibberish_and_unlearned_languages(spark, folder):
    rng = np.random.default_rng(11)
    # Made-up gibberish.
    noise = [" ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(n)) for n in (10, 80, 300)]
    foreign = ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw", "Все люди рождаются свободными и равными в своем достоинстве и правах"]
    rows = [row(2000 + i, t, None) for i, t in enumerate([*noise, *foreign])]
    docs = spark.read.parquet(f"{folder}/documents.parquet").unionByName(spark.createDataFrame(rows, DOCS))
    kept = ids(corpus_pipeline.keep_known_languages(spark, docs, folder))
    assert not [i for i in kept if i >= 2000] and {*range(300), 1000, 1030} <= set(kept)


def test_near_copy_stage_keeps_one_row_of_each_group(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id is null or doc_id < 200 or doc_id >= 1000")
    kept = corpus_pipeline.drop_near_copies(spark, docs, folder)
    assert kept.columns == docs.columns
    # Texts without words all have the same fingerprint.
    assert ids(kept) == [-1, *range(200), 1000, 1010, 1020, 1023, 1030]


def test_secret_stage_masks_secrets_and_keeps_every_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    masked = corpus_pipeline.mask_secrets(spark, docs, folder)
    assert masked.columns == docs.columns and ids(masked) == ids(docs)
    changed = masked.where("doc_id = 1010").first()
    assert "abcdef123456" not in changed["text"] and " [secret]" in changed["text"] and changed["n_chars"] == len(changed["text"])
    same = masked.where("doc_id <> 1010").select("doc_id", "text")
    assert same.exceptAll(docs.where("doc_id <> 1010").select("doc_id", "text")).count() == 0


def test_run_packs_what_the_stages_keep(spark, folder):
    found = corpus_pipeline.run(spark, folder).toPandas()
    kept = set(found["doc_id"].fillna(-1).astype(int))
    assert {*range(200), 1000, 1010} <= kept and not kept & {*range(200, 300), 1001, 1002, 1003, 1020, 1021, 1022, 1023}
    assert found.groupby("sequence_id")["length"].sum().max() <= 2048
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    ids = np.frombuffer(found["ids"][found["doc_id"] == 0].item(), "<u4").tolist()
    assert tokenizer.decode(ids[:-1]) == sentence(0, ENGLISH) and ids[-1] == queries.END_ID


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[s[0] for s in corpus_pipeline.STAGES])
def test_stages_take_empty_tables(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    result = stage(spark, docs, folder)
    assert result.count() == 0 and (name == "packing" or result.columns == docs.columns)
