"""Personal data in texts: email and network addresses, card and phone numbers.

Patterns with checks find what is written by the book. A semi-Markov conditional random field finds more,
such as cards with a mistyped digit and phone numbers without a country code. It scores whole candidate
stretches by what they look like (how many digits in which groups, which signs between and around them), for each
kind, and dynamic programming picks the stretches and kinds that together score highest. Stretches are at most
``LONGEST`` tokens long, so a text takes time in proportion to its length. What the patterns find always
stays; the field judges the rest of the text.

The field is trained when first used, on numbers and addresses drawn at random and written in the forms that people
use, among dates, prices, versions and other numbers that are not personal. It takes a few seconds and needs no data.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.shared import map_batches

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, end, number of the kind

DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
NUMBERS = {  # kind: form, and whether its digits are right
    1: (re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), lambda found: all(len(part) < 4 and int(part or 0) < 256 for part in re.split(r"\.0*", "." + found)[1:])),
    2: (re.compile(r"[0-9](?:[ -]?[0-9])++"), lambda found: 12 <= len(digits(found)) <= 19 and checksum_holds(digits(found))),
    3: (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), lambda found: 9 <= len(digits(found)) <= 15),
}


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def checksum_holds(number: str) -> bool:
    """The Luhn checksum of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (doubled + sum(int(d) for d in number[-1::-2])) % 10 == 0


def by_the_book(text: str) -> list[Span]:
    """What the patterns find, by start, then kind; spans of different kinds may overlap."""
    spans, free = [], 0
    for found in DOMAIN.finditer(text):
        start = found.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < found.start():
            free = found.end()
            spans.append((start, free, 0))
    for kind, (form, right) in NUMBERS.items():
        spans += [(m.start(), m.end(), kind) for m in form.finditer(text) if right(m[0])]
    return sorted(spans, key=lambda s: (s[0], s[2]))


# ---------------------------------------------------------------- candidates and their features

LONGEST, LEAST_DIGITS = 24, 7
TOKEN = re.compile(r"[A-Za-z0-9]+|[^A-Za-z0-9]")
BETWEEN = frozenset(" ()./-_%+@[]")
#: Every candidate lies in a run of these signs, and holds an at-sign or enough digits without letters between them.
OPEN = string.ascii_letters + string.digits + "".join(sorted(BETWEEN))
RUN = re.compile(f"[{re.escape(OPEN)}]*+")
SEED = re.compile(r"@|[0-9](?:[ ()./_%+\[\]-]*+[0-9]){" + str(LEAST_DIGITS - 1) + "}")


def class_of(sign: str) -> str:
    return "blank" if sign.isspace() or not sign else "letter" if sign.isalpha() else "digit" if sign.isdigit() else sign


@lru_cache(maxsize=1 << 16)
def features(form: str, before: str, after: str) -> tuple[str, ...]:
    """What a whole stretch looks like; ``form`` is a number with 9 for each digit but the first, or an address without most of its letters and digits."""
    groups = [str(len(g)) for g in re.findall("[0-9]+", form)]
    signs = "".join(sorted({c for c in form if not c.isalnum()}))
    at = "@" in form
    shape = "address" if at else "-".join(groups)
    return ("any", f"signs {signs}", f"shape {shape}", f"before {before}", f"after {after}", f"at {at} {form[-4:].count('.')}" if at else "no at",
            *(() if at else (f"digits {len(digits(form))}", f"groups {len(groups)}", f"opens {form[0]}", f"opens {form[0]} digits {len(digits(form))}")))


def candidates(text: str, taken: bytes = b"") -> tuple[list[int], list[tuple[int, int, tuple[str, ...]]]]:
    """Token edges, and stretches (first token, token behind, features) that could be personal data.

    They begin and end with whole words, have enough digits or an at-sign, letters only with an at-sign, and leave
    out what is ``taken``, which has a 1 for each such sign of the text.
    """
    tokens = [(m.start(), m.end()) for m in TOKEN.finditer(text)]
    edges = [a for a, _ in tokens] + [len(text)]
    closed = [1 in taken[a:b] or not (text[a].isascii() and text[a].isalnum() or text[a] in BETWEEN) for a, b in tokens]
    word = [text[a].isascii() and text[a].isalnum() for a, _ in tokens]
    out = []
    for i in range(len(tokens)):
        if closed[i] or not (word[i] or text[edges[i]] in "+("):
            continue
        n_digits, letters, blank, at = 0, False, False, -1
        for j in range(i, min(i + LONGEST, len(tokens))):
            part = text[edges[j]:edges[j + 1]]
            if closed[j] or (part == "@" and (at >= 0 or " " in text[edges[i]:edges[j]].rstrip(" ["))):
                break
            if part == "@":
                at = j
            elif word[j]:
                n_digits += sum(map(str.isdigit, part))
                letters |= not part.isdigit()
                if letters and blank and at < 0:  # neither a number nor the name before an at-sign
                    break
            elif part == " ":
                if at >= 0 and text[edges[j] - 1] not in "@]":
                    break
                blank = True
            if word[j] and (at > i if at >= 0 else n_digits >= LEAST_DIGITS and not letters):
                span = text[edges[i]:edges[j + 1]]
                form = re.sub("[A-Za-z0-9](?=.{4})", "", span) if at >= 0 else span[0] + re.sub("[0-9]", "9", span[1:])
                around = class_of(text[edges[i] - 1:edges[i]] if i else ""), class_of(text[edges[j + 1]:edges[j + 1] + 1])
                out.append((i, j + 1, features(form, *around)))
    return edges, out


# ---------------------------------------------------------------- the field

def log_sum(values: list[float]) -> float:
    top = max(values)
    return top if top == -math.inf else top + math.log(sum(math.exp(v - top) for v in values))


class Field:
    """Weights of features per kind, and of a kind following another; the last state is text of no kind."""

    def __init__(self):
        self.weights: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(KINDS))
        self.after: list[list[float]] = [[0.0] * len(KINDS) for _ in range(len(KINDS) + 1)]

    def scores(self, of: tuple[str, ...]) -> list[float]:
        known = [self.weights[f] for f in of if f in self.weights]
        return [sum(w[k] for w in known) for k in range(len(KINDS))]

    def best(self, n: int, found: list[tuple[int, int, tuple[str, ...]]]) -> list[tuple[int, int, int]]:
        """The stretches and kinds of the best division of n tokens."""
        none = len(KINDS)
        ending = defaultdict(list)
        for i, j, of in found:
            ending[j].append((i, self.scores(of)))
        top = [[-math.inf] * none + [0.0]]  # the best score up to a token, by the last stretch's kind
        way: list[list] = [[None] * (none + 1)]
        for j in range(1, n + 1):
            last = max(range(none + 1), key=top[j - 1].__getitem__)
            score, back = [-math.inf] * none + [top[j - 1][last]], [None] * none + [(j - 1, last)]
            for i, own in ending[j]:
                for kind in range(none):
                    value, before = max((top[i][p] + self.after[p][kind], p) for p in range(none + 1))
                    if value + own[kind] > score[kind]:
                        score[kind], back[kind] = value + own[kind], (i, before)
            top.append(score)
            way.append(back)
        state, at, out = max(range(none + 1), key=top[n].__getitem__), n, []
        while at:
            start, before = way[at][state]
            if state != none:
                out.append((start, at, state))
            at, state = start, before
        return out[::-1]

    def learn(self, n: int, found: list[tuple[int, int, tuple[str, ...]]], truth: set[tuple[int, int, int]], step: float) -> None:
        """One gradient step up the log-likelihood of the true stretches."""
        none = len(KINDS)
        states = range(none + 1)
        ending, starting = defaultdict(list), defaultdict(list)
        for c, (i, j, of) in enumerate(found):
            own = self.scores(of)
            ending[j].append((i, c, own))
            starting[i].append((j, c, own))
        left = [[-math.inf] * none + [0.0]]
        for j in range(1, n + 1):
            left.append([log_sum([log_sum([left[i][p] + self.after[p][k] for p in states]) + own[k] for i, _, own in ending[j]] or [-math.inf])
                         for k in range(none)] + [log_sum(left[j - 1])])
        right = [[0.0] * (none + 1) for _ in range(n + 1)]
        for i in range(n - 1, -1, -1):
            right[i] = [log_sum([right[i + 1][none]] + [self.after[p][k] + own[k] + right[j][k] for j, _, own in starting[i] for k in range(none)]) for p in states]
        whole = log_sum(left[n])
        true_before = {}
        for i, j, k in sorted(truth):
            true_before[i, j, k] = next((q for a, b, q in truth if b == i), none)
        for j in range(1, n + 1):
            for i, c, own in ending[j]:
                for k in range(none):
                    change = 0.0
                    for p in states:
                        expected = math.exp(left[i][p] + self.after[p][k] + own[k] + right[j][k] - whole)
                        surprise = (true_before.get((i, j, k)) == p) - expected
                        self.after[p][k] += step * surprise
                        change += surprise
                    if abs(change) > 1e-4:
                        for f in found[c][2]:
                            self.weights[f][k] += step * change


# ---------------------------------------------------------------- made-up training texts

def example(draw: random.Random) -> tuple[str, int | None]:
    """A made-up address or number and its kind, or None for a number that is not personal; all are drawn at random."""
    number = lambda *sizes: [str(draw.randrange(10**(s - 1), 10**s)) for s in sizes]
    word = lambda: "".join(draw.choices(string.ascii_lowercase, k=draw.randint(2, 9)))
    kind = draw.choice([0, 1, 2, 2, 3, 3, None, None, None])
    if kind == 0:
        local = draw.choice([".", "_", "-", ""]).join([word(), draw.choice([word(), *number(2)])])
        return local + draw.choice(["@", "@", " @ ", "[@]"]) + ".".join([word() + draw.choice(["", *number(1)]), *draw.choice([[], [word()]]), draw.choice(["com", "org", "de", "net"])]), kind
    if kind == 1:
        return draw.choice([".", ".", ".", " . "]).join(str(draw.randrange(256)) for _ in range(4)), kind
    if kind == 2:
        sizes = draw.choice([(4, 4, 4, 4), (4, 4, 4, 4), (4, 6, 5)])
        first, *rest = number(*sizes)
        return draw.choice(["", "", " ", "-", "."]).join([str(draw.randint(2, 6)) + first[1:], *rest]), kind
    if kind == 3:
        a, b, c = number(3, 3, 4)
        code = draw.choice(["", "", "+", "00"])
        code = code and code + draw.choice(number(1, 2)) + draw.choice([" ", "-"])
        return code + draw.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a} {b} {c}", f"{a}.{b}.{c}", f"0{a} {b}{c}", f"(0{a}) {b}{c}", f"0{a}/{b}{c}"]), kind
    y, m, d = draw.randint(1900, 2035), draw.randint(10, 12), draw.randint(10, 28)
    n = number(1, 3, 3, 2, 9, 4, 8)
    return draw.choice([
        f"{y}-{m}-{d}", f"{d}.{m}.{y}", f"{y}-{m}-{d} {m}:{d}:{n[3]}", f"{m}/{d}/{y}", f"{n[0]},{n[1]},{n[2]}.{n[3]}", f"{n[0]}.{n[1]}.{n[2]}", f"{n[3]}.{n[4]}", f"{y}, {y + 1}, {y + 2}",
        f"{y} - {y + 3}", f"{y} {y + 1} {y + 2}", n[6], n[4], f"{n[5]}{n[4]}{n[4]}{n[6]}", f"978-{n[0]}-{n[3]}-{n[4][:6]}-{n[0]}", f"{n[1]} {n[2]} {n[1]}", f"{n[3]}.{n[4][:4]}, {n[3]}.{n[4][:4]}"]), None


@lru_cache(maxsize=1)
def trained_field(examples: int = 1500, rounds: int = 6) -> Field:
    """The field, trained on made-up texts; always the same."""
    draw, field, texts = random.Random(7), Field(), []
    for _ in range(examples):
        span, kind = example(draw)
        before = draw.choice(["", "a ", "of, ", "is: ", "(", "=", '"'])
        text = before + span + draw.choice(["", " a", ".", ", of", ")", '"', "\n"])
        edges, found = candidates(text)
        place = {edge: i for i, edge in enumerate(edges)}
        truth = set() if kind is None else {(place[len(before)], place[len(before) + len(span)], kind)}
        if found:
            texts.append((len(edges) - 1, found, truth))
    for i in range(rounds):
        draw.shuffle(texts)
        for n, found, truth in texts:
            field.learn(n, found, truth, 0.3 / (1 + i))
    field.weights = dict(field.weights)
    return field


def personal_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """What the patterns find, and what the field adds."""
    sure, more, end = by_the_book(text), [], 0
    taken = bytearray(len(text))
    for a, b, _ in sure:
        taken[a:b] = b"\1" * (b - a)
    while seed := SEED.search(text, end):
        begin = max(end + len(text[end:seed.start()].rstrip(OPEN)) - 1, 0)  # with the signs around the run
        end = RUN.match(text, seed.start()).end()
        edges, found = candidates(text[begin:end + 1], taken[begin:end + 1])
        if found:
            more += [(begin + edges[i], begin + edges[j], kind) for i, j, kind in field.best(len(edges) - 1, found)]
    return sure, more


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, spans``: the personal data of every text, by start, then kind.

    ``spans`` is an array of (kind, start, end, by_pattern), in code points, end exclusive. Null and empty texts
    have none. Each row is answered for itself, so repeated rows get equal answers; other columns don't matter.
    """
    field = trained_field()
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                sure, more = personal_spans(text or "", field)
                both = sorted([(*s, True) for s in sure] + [(*s, False) for s in more], key=lambda s: (s[0], s[2]))
                rows.append([{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for a, b, k, p in both])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, span_type)], ["doc_id", "spans"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), find,
                       f"doc_id {id_type}, spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Per document the number of pattern spans of each kind, a hash of their places, and the places of all spans."""
    found = find_personal_data(documents)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    sure = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["by_pattern"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
