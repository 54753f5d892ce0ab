"""Repetitive stretches, hard negatives and personal data against plain versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from souk.llm import hard_negatives, periodic_runs, personal_data

R = random.Random(3)


def repetitive(n: int, letters: int) -> list[str]:
    words: list[str] = []
    while len(words) < n:
        if words and R.random() < 0.5:
            period = R.randint(1, min(len(words), R.choice([3, 12, 60])))
            length = R.randint(1, 6 * period)
            words += (words[-period:] * (length // period + 1))[:length]
        else:
            words += [f"w{R.randrange(letters)}" for _ in range(R.randint(1, 20))]
    return words


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every run by comparing the text with itself at each distance."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i + period - start >= max(24, 3 * period):
                    runs.setdefault((start, i + period), period)
                start = None
    return sorted(((a, b - a, p) for (a, b), p in runs.items()), key=lambda r: (r[0], r[2]))


def test_runs(spark):
    texts = [None, "", "one", " \t\n", "again " * 500, "a b " * 11 + "a b", "a b " * 12, "é é " * 30, "x" * 100_000, " ".join(repetitive(3000, 2))]
    texts += [" ".join(repetitive(R.choice([30, 200, 500]), R.choice([1, 2, 4, 50]))) for _ in range(150)]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(4, texts[4], "x", 1), (None, texts[4], None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, start int")
    got = periodic_runs.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[4 if row.doc_id is None else row.doc_id] or "")
        want = plain_runs(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == want
        assert (row.n_words, row.collapsed) == (len(words), " ".join(w for i, w in enumerate(words) if i not in gone))


def test_run_report(spark):
    docs = spark.createDataFrame([(1, "a b " * 12 + "c " + "d " * 24), (2, "a b c")], "doc_id int, text string")
    first, second = sorted(periodic_runs.run_report(docs).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(first) == (1, 2, 25, 24, 1, 24_000, digest("0,24,2\n25,24,1\n"), digest("a b c d"))
    assert tuple(second) == (2, 0, None, None, None, None, digest(""), digest("a b c"))
    assert periodic_runs.run_report(docs.limit(0)).collect() == []


def plain_negatives(rows: list[tuple], anchor, positives: int, negatives: int) -> list[tuple]:
    vectors = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows
               if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in filter(anchor, vectors):
        label, own = vectors[a]
        scores = {i: sum(x * y for x, y in zip(own, v)) for i, (_, v) in vectors.items()}
        ranked = sorted((i for i in vectors if i != a), key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if vectors[i][0] == label][:positives]:
            hard = [i for i in ranked if vectors[i][0] != label and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out += [(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(hard[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("values", [[0.0, 0.25, 0.5], [-1.0, 0.3, 0.7, 1.0], [-3e4, 2e4, 7e5]])
def test_hard_negatives(spark, monkeypatch, values):
    """Few different components make many ties; small blocks make many cells."""
    monkeypatch.setattr(hard_negatives, "BLOCK_COMPONENTS", (1000, 60))
    rows = [(i, R.randrange(3), [R.choice(values) for _ in range(5)]) for i in range(400)]
    rows += [(400, 1, None), (410, None, rows[0][2]), (420, 1, [math.nan] * 5), (430, 1, [None, 1.0]), (None, 1, rows[0][2]), (440, 2, rows[1][2][:3]), (450, 7, rows[2][2])]
    vectors = spark.createDataFrame([(*r, 0) for r in rows + rows[:50]], "vec_id long, label int, embedding array<double>, score int")
    got = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, lambda i: i % 10 == 0, 3, 4)


@pytest.mark.parametrize("same_label", [True, False])
def test_tiles_of_a_cell(monkeypatch, same_label):
    """A cell gives the same, however many scores are computed at a time."""
    draw = np.random.default_rng(5)
    table = lambda first, n: pa.table({"vec_id": np.arange(first, first + n), "label": draw.integers(0, 3, n),
                                       "embedding": pa.array(list(draw.choice([-0.5, 0.25, 1.0], (n, 6))))})
    anchors, vectors = table(0, 40), table(20, 900)
    limits = [sorted(map(int, draw.integers(0, 300_000, 3)), reverse=True) for _ in range(40)]
    anchors = anchors.append_column("limits", pa.array(limits)).append_column("least", pa.array([x[-1] * 4 // 5 for x in limits]))
    found = []
    for tile in (1 << 20, 4000, 40):
        monkeypatch.setattr(hard_negatives, "TILE", tile)
        found.append(sorted(map(tuple, hard_negatives.best_in_cell(anchors, vectors, 4, same_label).to_pandas().to_numpy().tolist())))
    assert found[0] == found[1] == found[2] and len(found[0]) > 100


def test_no_vectors(spark):
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect() == []


FORMS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    out = []
    for kind, form in enumerate(FORMS):
        for m in re.finditer(form, text):
            number = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(number))) % 10 == 0
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 12 <= len(number) <= 19 and luhn or kind == 3 and 9 <= len(number) <= 15):
                out.append((m.start(), m.end(), kind))
    return sorted(out, key=lambda s: (s[0], s[2]))


def test_patterns():
    """Texts of few different signs hit every corner of the patterns."""
    for signs in ("a@.-", "01.", "0123 -", "+12 ().", "a1@.+ -é", "9. "):
        for _ in range(3000):
            text = "".join(R.choices(signs, k=R.randint(0, 40)))
            assert personal_data.by_the_book(text) == plain_spans(text), text


def test_field_finds_more():
    """Made-up addresses and numbers of fresh draws, among other numbers."""
    draw, field = random.Random(11), personal_data.trained_field()
    found = wrong = people = others = 0
    for _ in range(600):
        span, kind = personal_data.example(draw)
        sure, more = personal_data.personal_spans(f"é of {span} on", field)
        if kind is None:
            others += 1
            wrong += bool(more)
        else:
            people += 1
            found += (5, 5 + len(span), kind) in sure + more
    assert found / people > 0.95 and wrong / others < 0.05


def test_neighbours_are_told_apart():
    """A made-up phone number with a card number behind it is one number to the patterns."""
    text = "call +1 (269) 555-3296 4524132264652876 now"
    assert personal_data.by_the_book(text) == []
    assert personal_data.personal_spans(text, personal_data.trained_field())[1] == [(5, 22, 3), (23, 39, 2)]


def test_every_place_is_looked_at():
    """Made-up numbers at any distance, or behind many others, are found as if the field judged the text at once."""
    field, draw = personal_data.trained_field(), random.Random(5)
    for gap in range(3, 90):
        text = "7 of 20260110, " + "x" * gap + " 12, a card 8066356210390011 of"
        assert (len(text) - 19, len(text) - 3, 2) in personal_data.personal_spans(text, field)[1], gap
    many = "10.0.0.1 " * 80 + "is 8066356210390011 of"
    assert personal_data.personal_spans(many, field)[1] == [(723, 739, 2)]
    for _ in range(500):
        text = "".join(personal_data.example(draw)[0] + draw.choice([" ", ", ", "\n", " é ", " and" * draw.randint(1, 15) + " "]) for _ in range(draw.randint(1, 12)))
        sure, more = personal_data.personal_spans(text, field)
        edges, found = personal_data.candidates(text, bytes(any(a <= i < b for a, b, _ in sure) for i in range(len(text))))
        assert more == [(edges[i], edges[j], kind) for i, j, kind in field.best(len(edges) - 1, found)], text


def test_long_numbers():
    assert personal_data.by_the_book("0" * 5000 + ".0.00255.1 00256.1.1.1") == [(0, 5010, 1)]


def test_personal_data_of_documents(spark):
    made_up = "é mail a.b@mail5.example.com or 10.0.0.1, not 999.1.1.1"
    rows = [(1, made_up, "x"), (1, made_up, "x"), (2, None, None), (3, "", ""), (4, "7" * 50_000, ""), (5, "a" * 200_000 + "@", ""), (None, "10.0.0.1", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in personal_data.personal_data_report(docs).collect()}
    assert tuple(got[1])[1:5] == (1, 1, 0, 0) and got[1].spans == "email:7:28,ip:32:40"
    assert got[1].base_sha256 == hashlib.sha256(b"email:7:28,ip:32:40").hexdigest()
    assert all(got[i].spans == "" for i in (2, 3, 4, 5)) and got[None].spans == "ip:0:8"
    assert personal_data.personal_data_report(docs).count() == len(rows)
    assert personal_data.personal_data_report(docs.limit(0)).collect() == []
