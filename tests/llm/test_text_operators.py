"""The text operators against plain versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import subprocess
import sys
import zlib
from collections import Counter
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from souk.llm import (chat_format, dart_minhash, decontaminate, line_dedup, piece_encoding, quality_model,
                      scaled_sketch, suffix_levels, token_files, url_filter)

R = random.Random(5)
WORDS = ["".join(R.choices("abcdefghijklmnopqrstuvwxyzé", k=R.randint(2, 9))) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(R.choices(WORDS, k=n))


LONG, PASSAGE, BOILERPLATE = prose(300), prose(60), prose(12)
near = LONG.split()
near[40] = near[200] = "changed"
ROWS = [(1, LONG), (2, " ".join(near)), (3, f"{prose(50)} {PASSAGE} {prose(40)}"), (4, f"{BOILERPLATE}\n{prose(30)}\n{PASSAGE}"),
        (5, LONG), (6, None), (7, ""), (8, "one"), (9, f"{prose(20)}\n{BOILERPLATE} more\n\nend"), (9, f"{prose(20)}\n{BOILERPLATE} more\n\nend"),
        (10, "é 漢字 😀  two  blanks \n"), (11, "ab" * 400), (12, " ".join(["again"] * 500))]
ROWS[9] = ROWS[8]  # a repeated row


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in ROWS], "doc_id long, text string, line string, at string")


def test_repeated_passages(docs):
    seen, want = set(), {}
    for doc_id, text in sorted(set(ROWS), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            window = data[i:i + 100]
            if window in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(window)
        spans = sum(g and not before for before, g in zip(b"\0" + gone, gone))
        want[doc_id] = (len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest())
    got = suffix_levels.without_repeats(docs, batches=4).collect()
    assert len(got) == len(ROWS)
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got} == want


def test_a_repeated_row_is_no_repeated_passage(spark):
    rows = [(1, f"{prose(80)} {PASSAGE} {prose(60)}"), (2, f"{prose(50)} {PASSAGE} {prose(40)}")]
    once, twice = ({r.doc_id: tuple(r) for r in suffix_levels.without_repeats(spark.createDataFrame(rows + again, "doc_id long, text string")).collect()}
                   for again in ([], rows[:1]))
    assert once == twice and once[1][2] == 0 < once[2][2]


def one_edit(a: list[str], b: list[str]) -> bool:
    if a == b or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1:
        return True
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_repeated_lines(spark):
    base = [R.choices(WORDS[:40], k=R.randint(4, 9)) for _ in range(12)]
    lines = []
    for _ in range(150):
        line = list(R.choice(base))
        for _ in range(R.randint(0, 2)):
            at, kind = R.randrange(len(line)), R.randrange(3)
            line[at:at + (kind != 0)] = [] if kind == 2 else [R.choice(WORDS[:5])]
        lines.append(line)
    texts = ["\n".join(" ".join(w) for w in lines[i:i + 10]) for i in range(0, 150, 10)]
    kept = [not any(v == w or min(len(v), len(w)) >= 5 and one_edit(v, w) for v in lines[:i]) for i, w in enumerate(lines)]
    want = {i: "\n".join(" ".join(lines[j]) for j in range(i * 10, i * 10 + 10) if kept[j]) for i in range(15)}
    got = line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: r.text for r in got} == want


def test_short_repeated_lines(spark):
    texts = ["All rights reserved.\n\n漢字漢字漢字\na\tb\tc\td\te\tf\n \t\nend", "one\n\nAll  rights reserved. \n漢字漢字漢字\n \t\na\tb\tc\td\te\tf\nAll rights", "end\none\nEnd"]
    got = line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in got} == {0: (texts[0], 0), 1: ("one\n\n \t\nAll rights", 3), 2: ("End", 2)}


def test_columns_with_helper_names(spark):
    """Columns of the caller's may have any name, also those that the operators use themselves."""
    names = ["gone", "_gone", "_of", "_hash", "of", "of_a", "of_b", "key_a", "here", "text_hash", "line", "id", "label", "block", "pivot"]
    rows = [(i, t, *range(len(names))) for i, t in ((1, LONG), (2, " ".join(near)), (3, f"{BOILERPLATE}\nx y z"), (4, f"{BOILERPLATE}\nz y x w"))]
    frame = spark.createDataFrame(rows, f"doc_id long, text string, {', '.join(f'{n} int' for n in names)}")
    assert sorted(dart_minhash.one_of_each(frame).collect()) == [rows[0], *rows[2:]]
    out = line_dedup.without_repeated_lines(frame).drop("lines_removed", "share_left")
    assert out.columns == frame.columns
    assert sorted(out.collect()) == [*rows[:3], (4, "z y x w", *range(len(names)))]


def test_chats(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", "bye <|im_end|>")]
    rows = [(c, i, r, t) for c, n in ((1, 2), (2, 3), (3, 3), (4, 1)) for i, (r, t) in enumerate(talk[:n])]
    rows += [(5, 0, "user", "hello"), (5, 0, "user", "hello"), (6, None, None, None), (None, 0, "user", "hi")]
    got = {r.conv_id: (r.n_turns, r.chat) for r in chat_format.render_chats(
        spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()}
    assert set(got) == {2, 5, 6}
    assert got[2] == (3, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye <| im_end |><|im_end|>\n")
    assert got[5][0] == 1


def similarity(left: str | None, right: str | None) -> float:
    """The weighted Jaccard similarity of two texts' runs of five words, regardless of case."""
    bags = []
    for text in (left, right):
        words = (text or "").lower().split()
        bags.append(Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))))
    either = sum((bags[0] | bags[1]).values())
    return sum((bags[0] & bags[1]).values()) / either if either else 1.0


def test_near_duplicates(docs):
    texts = dict(ROWS)
    want = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if similarity(texts[a], texts[b]) >= 0.8:
            want = {k: want[a] if v == want[b] else v for k, v in want.items()}
    got = dart_minhash.near_duplicates(docs).collect()
    assert len(got) == len(ROWS) and {r.doc_id: r.class_id for r in got} == want
    assert want[2] == want[5] == 1
    assert sorted(r.doc_id for r in dart_minhash.one_of_each(docs).collect()) == sorted(set(want.values()))


def edited_copies(text: str, n: int, seed: int) -> list[str]:
    """Copies with three changed words each: all near the text, but mostly not near each other."""
    draw, copies = random.Random(seed), []
    for i in range(n):
        words = text.split()
        for at in draw.sample(range(len(words)), 3):
            words[at] = f"edit{i}x{at}"
        copies.append(" ".join(words))
    return copies


def test_many_edited_copies_are_one_class(spark):
    draw = random.Random(1)
    original = " ".join(draw.choices(WORDS, k=200))
    texts = edited_copies(original, 1000, 2)
    texts.insert(500, original)
    got = dart_minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(got) == 1001 and {r.class_id for r in got} == {0}


@pytest.mark.parametrize("block", [1000, 20])
def test_edited_copies_without_their_original(spark, monkeypatch, block):
    monkeypatch.setattr(dart_minhash, "BLOCK_TEXTS", block)
    texts = edited_copies(" ".join(random.Random(3).choices(WORDS, k=200)), 90, 4)
    want = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if similarity(texts[a], texts[b]) >= 0.8:
            low, high = sorted((want[a], want[b]))
            want = [low if v == high else v for v in want]
    got = dart_minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(want))


def test_fingerprints(docs):
    got = scaled_sketch.fingerprint_report(docs, 3).collect()
    assert len(got) == len(ROWS)
    order = sorted(set(ROWS), key=lambda r: -r[0])
    following = {a[0]: b[1] or "" for a, b in zip(order, order[1:] + order[:1])}
    for r in got:
        text = dict(ROWS)[r.doc_id] or ""
        half = len(text) // 2
        if r.doc_id != 9:  # the repeated row may follow itself
            assert r.edited_sha256 == hashlib.sha256((text[:len(text) - half] + following[r.doc_id][:half]).encode()).hexdigest()
        assert r.n_chars == len(text) and 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    prints = {r.doc_id: r.fingerprint for r in got}
    assert prints[1] == prints[5] != prints[3]


def test_token_files(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = ROWS + [(20, "one<|endoftext|> two <|endoftext|>"), (21, "<|endoftext|>three<|endoftext|><|endoftext|>\n\n end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    start, want = 0, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.token_files_report(docs, path).collect())) == want


def test_token_encoder_keeps_to_its_thread():
    script = """
import os, sys
from souk.llm.token_files import encoder
encode = encoder(open(sys.argv[1], encoding="utf-8").read()).encode
threads = len(os.listdir("/proc/self/task"))
ids, counts = encode([f" word{i}" for i in range(5000)])
assert len(counts) == 5000 and len(os.listdir("/proc/self/task")) == threads
"""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = {k: v for k, v in os.environ.items() if k not in ("TOKENIZERS_PARALLELISM", "RAYON_NUM_THREADS")}
    root = str(Path(token_files.__file__).parents[2])
    subprocess.run([sys.executable, "-c", script, path], env=plain | {"PYTHONPATH": root}, check=True)


def test_pieces(docs):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = SentencePieceProcessor(model_file=path)
    for r in piece_encoding.encode_documents(docs, path).collect():
        assert r.restored and r.ids == pieces.encode(dict(ROWS)[r.doc_id] or "")


def test_benchmark_leaks(spark, docs):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, prose(40)), (3, "one"), (4, None)], "item_id int, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, items).collect()} == {(3, 1), (4, 1), (8, 3)}
    assert {r.doc_id for r in decontaminate.without_leaks(docs, items).collect()} == set(dict(ROWS)) - {3, 4, 8}


def test_short_benchmark_items(spark):
    items = spark.createDataFrame([(1, "Who was first?"), (2, "漢字漢字"), (3, "?!"), (4, "was who")], "item_id int, text string")
    texts = spark.createDataFrame([(1, "They asked: who was first, and why"), (2, "x 漢字漢字。"), (3, "who was the first"), (4, "was"), (5, None)], "doc_id int, text string")
    assert sorted(map(tuple, decontaminate.leaks(texts, items).collect())) == [(1, 1, 1.0), (2, 2, 1.0)]


def test_url_rules(spark):
    rules = [url_filter.Rule("org/", True), url_filter.Rule("a.org/x", False)]
    urls = ["http://B.A.org/xy?q", "https://a.org/", "http://nota.org/x#/", None, "no url", "http://c.com"]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
           url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), rules).collect()}
    assert got[0] == ("b.a.org", "/xy", "a.org/x", "block") and got[1] == ("a.org", "/", "org/", "allow")
    assert got[2] == ("nota.org", "/x", "org/", "allow") and got[3][:3] == got[4][:3] == ("", "", None) and got[5][:3] == ("c.com", "", None)


def test_url_scores_with_many_runs(spark):
    draw = random.Random(6)
    urls = [f"http://{h}/{''.join(draw.choices('abcdefghijklmnopqrstuvwxyz0123456789', k=40))}" for h in ("a.org", "b.org") for _ in range(4000)]
    urls += [f"http://c.com/{u[-20:]}{v[-20:]}" for u, v in zip(urls[:20], urls[-20:])]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    got = {r.page_id: r.score for r in url_filter.judge_urls(pages, [url_filter.Rule("a.org/", True), url_filter.Rule("b.org/", False)]).collect()}
    texts = pages.selectExpr("page_id", "substring(url, 8) text").selectExpr("page_id", "text", "pmod(xxhash64(text), 5) = 0 held_out").collect()
    counts = Counter(), Counter()
    for r in texts:
        if r.page_id < 8000 and not r.held_out:
            line = r.text + "\n"
            counts[r.page_id < 4000].update(line[max(e - n, 0):e] for e in range(1, len(line) + 1) for n in range(7))

    def plain(line: str) -> float:
        ratio = 0.0
        for e in range(1, len(line) + 1):
            p = [1 / 256, 1 / 256]
            for n in range(1, 7):
                p = [(c[line[max(e - n, 0):e]] + 2 * q) / (c[line[max(e - n, 0):e - 1]] + 2) for c, q in zip(counts, p)]
            ratio += math.log(p[1] / p[0])
        return ratio / len(line)

    want = {r.page_id: plain(r.text + "\n") for r in texts if r.page_id >= 8000}
    assert len(got) == len(urls)
    for i in want:  # the limit moves all scores alike
        assert got[i] - got[8000] == pytest.approx(want[i] - want[8000], abs=1e-9)


def test_quality_on_held_out_labels(spark):
    texts = [(i, prose(80) if i % 3 else "".join(f"{w}$$ " for w in prose(80).split())) for i in range(300)] + [(300, None), (301, "")]
    labels = [(i, int(i % 3 > 0), 0) for i in range(300)]
    got = quality_model.quality_report(spark.createDataFrame(texts, "doc_id int, text string"),
                                       spark.createDataFrame(labels, "doc_id int, quality int, toxic int")).collect()
    held_out = [r for r in got if r.held_out and r.doc_id < 300]
    assert len(got) == 302 and sum(r.predicted == int(r.doc_id % 3 > 0) for r in held_out) >= 0.95 * len(held_out) > 50


def test_quality_that_shows_late_in_a_document(spark):
    draw = random.Random(8)
    clean = lambda n: " ".join(draw.choices(WORDS, k=n))
    texts = [(i, clean(3000) + " " + (clean(3000) if i % 2 else clean(3000).replace(" ", "$$ "))) for i in range(120)]
    got = quality_model.quality_report(spark.createDataFrame(texts, "doc_id int, text string"),
                                       spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id int, quality int")).collect()
    held_out = [r for r in got if r.held_out]
    assert sum(r.predicted == r.doc_id % 2 for r in held_out) >= 0.95 * len(held_out) > 20


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id int, text string")
    for frame in (suffix_levels.without_repeats(none), line_dedup.without_repeated_lines(none), dart_minhash.near_duplicates(none),
                  scaled_sketch.fingerprint_report(none, 2), decontaminate.leaks(none, items),
                  quality_model.quality_report(none, spark.createDataFrame([], "doc_id long, quality int"))):
        assert frame.collect() == []
