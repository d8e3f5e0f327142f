"""Personal data: patterns against plain regular expressions, and the model on invented data it has not seen.

All addresses, numbers, passwords and keys here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from sortwright.llm import personal
from sortwright.llm.personal import KINDS, Span

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, text: str) -> bool:
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(x) <= 255 for x in text.split("."))
    if kind == "card":
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain_patterns(text: str) -> list[tuple[str, int, int]]:
    return [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if valid(k, m[0])]


@pytest.fixture(scope="module")
def model():
    return personal.learn(personal.invented(["the letter was sent to our office in spring"], 3000, 1))


def test_patterns_equal_plain_expressions():
    rng = random.Random(2)
    bits = ["@", ".", "-", " ", "+", "(", ")", "a", "b.c", "255", "12", "1", "000", "4111", "1111", "4111111111111111", "x@y.zz", "1.2.3.4", "+1 555 01", "é", "%_", "\n"]
    found = Counter()
    for _ in range(30_000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 14)))
        got = [s[:3] for s in personal.patterns(text)]
        assert got == plain_patterns(text), text
        found.update(k for k, *_ in got)
    assert min(found[k] for k in PLAIN) > 300


@pytest.mark.parametrize("text", ["x" * 300_000, "7" * 300_000, "1." * 100_000, "a@" * 100_000, "+1" + " " * 200_000, "12 " * 20_000, "1.2.3.4 " * 10_000, "²³ a=" * 9_000])
def test_long_texts_take_linear_time(model, text):
    model.spans(text, personal.patterns(text))


def test_model_finds_unseen_data_of_every_kind(model):
    wanted, hit, wrong = Counter(), Counter(), 0
    for text, spans in personal.invented(["a parcel came with the morning post"], 1500, 99):
        plain = personal.patterns(text)
        got = {s[:3] for s in plain + model.spans(text, plain)}
        wanted.update(s.kind for s in spans)
        hit.update(s.kind for s in spans if s[:3] in got)
        wrong += len(got - {s[:3] for s in spans})
    assert all(hit[k] > 0.9 * wanted[k] for k in KINDS)
    assert wrong < 0.02 * sum(wanted.values())


def test_model_finds_what_patterns_miss(model):
    text = "call +1 (555) 010-7788 4111111111111111 or write to jo.doe (at) example.org, password=d41d8cd98f00b204e9 thanks"
    plain = personal.patterns(text)
    assert [text[s.start : s.end] for s in plain] == []
    found = {text[s.start : s.end]: s.kind for s in model.spans(text, plain)}
    assert found == {"+1 (555) 010-7788": "phone", "4111111111111111": "card", "jo.doe (at) example.org": "email", "d41d8cd98f00b204e9": "secret"}


def test_learned_spans_overlap_nothing(model):
    text = "10.20.30.40 4111111111111111 5500005555555559 a@b.org password=a1b2c3d4e5f6a7b8c9 " * 30
    taken = personal.patterns(text)
    both = sorted(taken + model.spans(text, taken), key=lambda s: s.start)
    assert all(a.end <= b.start for a, b in zip(both, both[1:]))
    assert len(both) == 150


def test_whole_tables(spark):
    rows = [(1, "mail me@example.org or 10.0.0.1", 1), (1, "mail me@example.org or 10.0.0.1", 1), (2, None, 2), (3, "", 3), (None, "né " * 9000 + "4111 1111 1111 1111", 4), (5, "in 2019, 3 of 10", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int").repartition(3)
    found = personal.personal_data(docs, personal.fit_documents(docs))
    got = sorted((str(r.doc_id), [tuple(s) for s in r.spans]) for r in found.collect())
    one = [("email", 5, 19, False), ("ip", 23, 31, False)]
    assert got == [("1", one), ("1", one), ("2", []), ("3", []), ("5", []), ("None", [("card", 27_000, 27_019, False)])]
    none = docs.where("false")
    assert personal.personal_data(none, personal.fit_documents(none)).count() == 0


def test_nothing_to_learn_from():
    assert personal.learn([("plain words", []), ("", [])]).spans("card 4111111111111111", []) == []
    assert isinstance(Span("ip", 0, 7, True), tuple)
