"""The corpus pipeline, stage by stage, on documents made up for these tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from souk.llm import jobs

R = random.Random(9)
WORDS = ["".join(R.choices("abcdefghijklmnopqrstuvwxyz", k=R.randint(2, 9))) for _ in range(2000)]


def lines(n: int) -> list[str]:
    return [" ".join(R.choices(WORDS, k=12)) for _ in range(n)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean and bad documents with labels, two near copies, a benchmark item, and odd rows."""
    path = str(tmp_path_factory.mktemp("corpus"))
    whole = lines(30)
    texts = {i: "\n".join(lines(6)) for i in range(1, 200)}
    texts |= {i: texts[i].replace(" ", "$$ ") for i in range(3, 200, 3)}
    item = lines(2)
    texts |= {301: "\n".join(whole), 302: "\n".join(whole[:14] + lines(1) + whole[15:]), 304: "\n".join(lines(4) + item + lines(4)), 305: "", 307: None}
    rows = [(i, t, "en", "web", len(t or ""), i) for i, t in texts.items()] + [(301, texts[301], "en", "web", len(texts[301]), 301)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, _gone long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(1, 200)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages(spark, folder):
    docs = jobs.table(spark, folder, "documents")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    good = kept["quality classifier"]
    assert len({i for i in range(1, 200) if i % 3 == 0} & good) <= 3 and len({i for i in range(1, 200) if i % 3} - good) <= 3
    assert {301, 302, 304} <= good
    assert 302 not in kept["line dedup"]  # one line of the near copy would be left
    assert kept["benchmark decontamination"] == kept["near-duplicates"] - {304}
    assert docs.filter("doc_id = 301").count() == 1 and docs.filter("doc_id = 301").first().n_chars > 1000


def test_run(spark, folder):
    ids = corpus_pipeline.run(spark, folder)
    rows = ids.collect()
    assert {"doc_id", "ids"} <= set(ids.columns) and all(r.restored for r in rows)
    assert 301 in {r.doc_id for r in rows} and len(rows) == len({r.doc_id for r in rows})
