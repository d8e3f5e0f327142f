"""Personal data in texts: fixed patterns, and a learned model for what they miss.

Patterns find the plain forms of addresses and numbers. A semi-Markov
conditional random field adds the rest: numbers that run into their neighbours,
addresses written as ``name (at) host``, passwords and access keys. It scores
whole spans by what they look like and what stands around them, and a dynamic
programme over spans of bounded length picks boundaries and kinds together.

Only spans that hold a digit, an ``@`` or the like can be personal data here, so
the programme runs over the stretches of text around these and is exact for the
whole text. The model learns from invented data written into bits of the corpus,
since corpora don't mark their personal data.
"""

from __future__ import annotations

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortwright.session import in_small_batches

KINDS = ("email", "ip", "card", "phone", "secret")
#: Snippets of the corpus to write invented data into, and their characters; examples to learn from; steps of learning.
SNIPPETS, SNIPPET_CHARS, EXAMPLES, STEPS = 2000, 200, 5000, 60
#: Tokens, white-space gaps and characters of a span that the model may find, and how sure it must be (log odds).
MOST_TOKENS, MOST_GAPS, LEAST_CHARS, MOST_CHARS, MARGIN = 18, 4, 7, 100, 2.0


class Span(NamedTuple):
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int
    learned: bool


# Patterns

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_HOST = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile("[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * d, 10)) for d in numbers[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_LOCAL))
        host = _HOST.match(text, at + 1) if start < at else None
        if host:
            yield start, host.end()
        done = host.end() if host else at + 1
        at = text.find("@", done)


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def patterns(text: str) -> list[Span]:
    """Addresses and numbers in plain form: leftmost, without overlaps of one kind, in time linear in the text."""
    found = [Span("email", *x, False) for x in _emails(text)]
    found += [Span("ip", *m.span(), False) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
            found.append(Span("card", *m.span(), False))
    found += [Span("phone", *m.span(), False) for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return found


# Stretches of text that may hold personal data, and the spans in them

_TOKEN = re.compile(r"[^\W_]+|\s+|[\W_]")
_MARKED = re.compile(r"(?<!\S)(?:[^\s0-9@=]*+[0-9@=]\S*|[(\[]at[)\]](?!\S))")
_AT = re.compile(r"@|[(\[]at[)\]]")
_LAST_WORD, _NEXT_WORD = re.compile(r"\S+\s+$"), re.compile(r"\s+\S+")


class Stretch(NamedTuple):
    """Token borders (code points), and candidate spans as (first token, token after the last, features)."""

    borders: list[int]
    spans: list[tuple[int, int, tuple[str, ...]]]


def _kind_of(token: str) -> str:
    if token.isspace():
        return " "
    if token.isdecimal():
        return "0"
    if token.isalpha():
        return "A" if token.isupper() else "a"
    return "x" if token.isalnum() else token


def _bucket(n: int) -> int:
    return n if n < 5 else 4 + (n // 4 if n < 48 else 12)


def _switches(token: str) -> int:
    return sum(a.isdigit() != b.isdigit() for a, b in zip(token, token[1:]))


def _features(tokens: list[str], kinds: list[str], i: int, j: int) -> tuple[str, ...]:
    """What tokens ``i`` to ``j`` look like as a whole, and what stands beside them."""
    own = kinds[i:j]
    digits = "".join(t for t, k in zip(tokens[i:j], own) if k == "0")
    mixed = max((t for t, k in zip(tokens[i:j], own) if k in "xaA"), key=len, default="")
    before = next((tokens[k] for k in range(i - 1, max(-1, i - 7), -1) if kinds[k] in "aAx"), "")
    left, right = "".join(kinds[max(0, i - 2) : i]), "".join(kinds[j : j + 2])
    return (
        "shape " + "".join(own).replace("A", "a"),
        "sizes " + "".join(str(min(len(t), 20)) if k == "0" else k for t, k in zip(tokens[i:j], own)).replace("A", "a"),
        f"digits {min(len(digits), 20)}",
        f"check {13 <= len(digits) <= 19 and '@' not in own and luhn(digits)}",
        f"mixed {_bucket(len(mixed))} {_bucket(_switches(mixed))} {j - i == 1}",
        f"after {before[:12].lower()} {left}",
        f"left {left}",
        f"right {right}",
        f"tokens {j - i}",
        "any",
    )


def stretches(text: str) -> Iterator[Stretch]:
    """Where ``text`` may hold personal data: words with a digit, ``@`` or ``=``, joined to those near by."""
    begin = end = -1
    for m in _MARKED.finditer(text):
        if begin >= 0 and m.start() - end <= 16:
            end = m.end()
            continue
        if begin >= 0 and (found := _stretch(text, begin, end)).spans:
            yield found
        begin, end = m.span()
    if begin >= 0 and (found := _stretch(text, begin, end)).spans:
        yield found


def _stretch(text: str, begin: int, end: int) -> Stretch:
    if word := _LAST_WORD.search(text, max(0, begin - 24), begin):
        begin = word.start()
    if (word := _NEXT_WORD.match(text, end, end + 40)) and _AT.search(text, begin, end):
        end = word.end()
    tokens = _TOKEN.findall(text[begin:end])
    kinds = [_kind_of(t) for t in tokens]
    borders = [begin]
    for t in tokens:
        borders.append(borders[-1] + len(t))
    ats = [k == "@" or tokens[i : i + 3] in (["(", "at", ")"], ["[", "at", "]"]) for i, k in enumerate(kinds)]
    spans = []
    for i, first in enumerate(kinds):
        if first not in "0xaA+(" or first == "(" and ats[i]:
            continue
        valued = i and tokens[i - 1] in "=:\"'" and first in "aA"
        gaps, address = 0, False
        for j in range(i, min(i + MOST_TOKENS, len(kinds))):
            last = kinds[j]
            gaps += last == " "
            address |= ats[j]
            chars = borders[j + 1] - borders[i]
            if gaps > MOST_GAPS or chars > MOST_CHARS:
                break
            if chars < LEAST_CHARS or last not in "0xaA":
                continue
            if address and last in "aAx" or first not in "aA" and last in "0x" or valued and i == j:
                spans.append((i, j + 1, _features(tokens, kinds, i, j + 1)))
    return Stretch(borders, spans)


# The model


def _add(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


class SpanModel:
    """A weight for each feature and kind of span; text outside all spans scores 0."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    def spans(self, text: str, taken: list[Span] = ()) -> list[Span]:
        """The best set of spans that overlap neither each other nor those ``taken``."""
        found: list[Span] = []
        later, near = sorted(((s.start, s.end) for s in taken), reverse=True), []
        none = np.zeros(len(KINDS))
        for borders, candidates in stretches(text):
            near = [t for t in near if t[1] > borders[0]]
            while later and later[-1][0] < borders[-1]:
                near.append(later.pop())
            covered = np.zeros(len(borders), np.int64)
            for start, end in near:
                covered[max(1, bisect_right(borders, start)) : bisect_left(borders, end) + 1] = 1
            covered = np.cumsum(covered).tolist()
            ending: dict[int, list[tuple[float, int, int]]] = {}
            for i, j, features in candidates:
                if covered[j] > covered[i]:
                    continue
                scores = sum((self.weights.get(f, none) for f in features), none)
                kind = int(scores.argmax())
                if scores[kind] > MARGIN:
                    ending.setdefault(j, []).append((float(scores[kind]) - MARGIN, i, kind))
            if not ending:
                continue
            best, back = [0.0] * len(borders), [None] * len(borders)
            for j in range(1, len(borders)):
                best[j] = best[j - 1]
                for score, i, kind in ending.get(j, ()):
                    if best[i] + score > best[j]:
                        best[j], back[j] = best[i] + score, (i, kind)
            j = len(borders) - 1
            while j > 0:
                if back[j]:
                    i, kind = back[j]
                    found.append(Span(KINDS[kind], borders[i], borders[j], True))
                    j = i
                else:
                    j -= 1
        return found


def learn(examples: list[tuple[str, list[Span]]], steps: int = STEPS) -> SpanModel:
    """Fit the weights by the likelihood of the examples' spans among all ways to cut their texts."""
    names: dict[str, int] = {}
    flat, offsets, first, last, cuts, gold = [], [], [], [], [], []
    for text, spans in examples:
        known = {(s.start, s.end): KINDS.index(s.kind) for s in spans}
        for borders, candidates in stretches(text):
            cuts.append((len(first), len(first) + len(candidates), len(borders)))
            for i, j, features in candidates:
                offsets.append(len(flat))
                flat += [names.setdefault(f, len(names)) for f in features]
                first.append(i)
                last.append(j)
                gold.append(known.get((borders[i], borders[j]), -1))
    flat, gold = np.array(flat, np.int64), np.array(gold, np.int64)
    width = len(flat) // max(len(gold), 1)
    truth = np.zeros((len(gold), len(KINDS)))
    truth[gold >= 0, gold[gold >= 0]] = 1
    w = np.zeros((len(names), len(KINDS)))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1 if len(gold) else 0):
        scores = np.add.reduceat(w[flat], offsets)
        joint = np.logaddexp.reduce(scores, axis=1).tolist()
        outside = np.empty(len(gold))
        for begin, end, n in cuts:
            ahead, behind = [0.0] * n, [0.0] * n
            at = sorted(range(begin, end), key=last.__getitem__)
            k = 0
            for j in range(1, n):
                ahead[j] = ahead[j - 1]
                while k < len(at) and last[at[k]] == j:
                    ahead[j] = _add(ahead[j], ahead[first[at[k]]] + joint[at[k]])
                    k += 1
            k = end - 1  # spans come in the order of their first tokens
            for i in range(n - 2, -1, -1):
                behind[i] = behind[i + 1]
                while k >= begin and first[k] == i:
                    behind[i] = _add(behind[i], behind[last[k]] + joint[k])
                    k -= 1
            for c in range(begin, end):
                outside[c] = ahead[first[c]] + behind[last[c]] - ahead[-1]
        slope = np.zeros_like(w)
        np.add.at(slope, flat, np.repeat(np.exp(scores + outside[:, None]) - truth, width, axis=0))
        slope = slope / len(cuts) + 1e-5 * w
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        w -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return SpanModel({name: w[i] for name, i in names.items()})


# Invented data to learn from


def _digits(rng: random.Random, n: int) -> str:
    return str(rng.randint(1, 9)) + "".join(rng.choices("0123456789", k=n - 1)) if n else ""


def _invented_email(rng: random.Random, words: list[str]) -> str:
    word = lambda: re.sub("[^a-z]", "", rng.choice(words).lower()) or "post"
    name = rng.choice(["", "", word() + rng.choice("._-")]) + word() + rng.choice(["", "", _digits(rng, 2), "." + _digits(rng, 2)])
    host = word() + rng.choice(["", _digits(rng, 1)]) + rng.choice(["", f".{word()}"])
    return name + rng.choice(["@", "@", "@", " @ ", " (at) ", " [at] ", "(at)"]) + host + rng.choice([".com", ".org", ".net", ".de", ".co.uk"])


def _invented_phone(rng: random.Random) -> str:
    a, b, c = _digits(rng, 3), _digits(rng, 3), _digits(rng, 4)
    local = rng.choice([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"({a}) {b} {c}", f"{a}.{b}.{c}"])
    abroad = f"+{_digits(rng, rng.choice([1, 1, 2]))}"
    return rng.choice([f"{abroad} {local}", f"{abroad} {local}", local, f"{abroad}{a}{b}{c}", f"{abroad} {a} {b} {c}"])


def _invented_card(rng: random.Random) -> str:
    head = _digits(rng, 15)
    number = next(head + d for d in "0123456789" if luhn(head + d))
    return rng.choice(["", "", " ", "-"]).join(number[i : i + 4] for i in range(0, 16, 4))


def _invented_secret(rng: random.Random) -> tuple[str, str, str]:
    """A key or password, and what stands before and behind it."""
    low, up, num = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    alphabet, least, most = rng.choice([("0123456789abcdef", 16, 48), ("0123456789ABCDEF", 16, 48), (up + "234567", 16, 24), (up + num, 16, 32), (low + up + num, 16, 44)])
    value = "".join(rng.choices(alphabet, k=rng.randint(least, most)))
    named = rng.choice(["password", "passwd", "pwd", "token", "secret", "key", "api_key", "PASSWORD", "TOKEN"])
    return value, *rng.choice([("", ""), ("", ""), (f"{named}=", ""), (f'{named} = "', '"'), (f"{named}: ", ""), (f"{named}='", "'")])


def _invented_other(rng: random.Random, words: list[str]) -> str:
    """Numbers and the like that aren't personal."""
    n = lambda k: _digits(rng, k)
    word = rng.choice(words)
    wrong = next(x for x in iter(lambda: n(rng.randint(7, 20)), "") if not luhn(x))
    return rng.choice([
        f"20{n(2)}-0{n(1)}-1{n(1)}", f"1{n(1)}/0{n(1)}/20{n(2)}", f"1{n(1)}.0{n(1)}.20{n(2)} 1{n(1)}:{n(2)}", f"19{n(2)}-20{n(2)}", f"v{n(1)}.{n(1)}.{n(2)}",
        f"{n(1)}.{n(2)}.{n(1)}", f"${n(1)},{n(3)},{n(3)}.00", f"{n(1)} {n(3)} {n(3)}", f"978-{n(1)}-{n(2)}-{n(6)}-{n(1)}", f"{word}={n(rng.randint(1, 8))}", f"{word}={rng.choice(words)}",
        f"{word}{n(2)}", f"{word}-{n(4)}-{n(5)}", f"@{word}_{n(2)}", f"https://www.{word}.org/{word}?page={n(3)}", f"{n(2)}.{n(4)}, {n(1)}.{n(4)}", f"#{n(6)}", f"10.{n(4)}/{n(3)}",
        f"{n(4)} {n(4)}", f"{n(2)} {n(2)} {n(2)} {n(2)} {n(2)}", wrong, wrong, f"version {n(1)}.", f"BY {n(1)}.0.", f"{word} = {n(3)}",
    ])


def invented(snippets: list[str], count: int, seed: int) -> list[tuple[str, list[Span]]]:
    """Texts made of ``snippets`` with invented data written into them, and where it stands."""
    rng = random.Random(seed)
    clean = [w for s in snippets if (w := [x for x in s.split() if not _MARKED.match(x) and len(x) < 30])] or [["and", "the", "of", "for", "post", "from"]]
    out = []
    for _ in range(count):
        words, text, spans = rng.choice(clean), "", []
        for _ in range(rng.choice([1, 1, 2])):
            text += " ".join(rng.choices(words, k=rng.choice([0, 2, 3]))) + " "
            kind = rng.choice([*KINDS, None, None, None])
            behind = ""
            if kind == "email":
                value = _invented_email(rng, words)
            elif kind == "phone":
                value = _invented_phone(rng)
            elif kind == "card":
                value = _invented_card(rng)
            elif kind == "ip":
                value = ".".join(str(rng.randint(0, 255)) for _ in range(4))
            elif kind == "secret":
                value, before, behind = _invented_secret(rng)
                text += before
            else:
                value = _invented_other(rng, words)
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value), True))
            text += value + behind + rng.choice(["", "", ".", ",", "!!", "###"]) + rng.choice([" ", "\n"])
        out.append((text + " ".join(rng.choices(words, k=3)), spans))
    return out


# Whole tables


def fit_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", snippets: int = SNIPPETS) -> SpanModel:
    """Learn from invented data in bits of at most ``snippets`` documents, chosen by a hash of their ids.

    A threshold on the hash keeps some four times as many, so that the choice
    doesn't bring a share of every task's rows together.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    place = F.pmod(F.xxhash64(id_col), F.greatest(F.char_length(text) - SNIPPET_CHARS, F.lit(1))).cast("int") + 1
    highest = min(2**64 - 1, (4 * snippets << 64) // max(1, docs.count())) - 2**63
    near = docs.where(F.xxhash64(id_col) <= highest)
    bits = near.select(F.xxhash64(id_col).alias("h"), F.substring(text, place, F.lit(SNIPPET_CHARS)).alias("bit"))
    return learn(invented([r["bit"] for r in bits.orderBy("h", "bit").limit(snippets).collect()], EXAMPLES, 1))


def personal_data(docs: DataFrame, model: SpanModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) of every row, over its whole text; null texts hold none.

    Each span has kind, start and end in code points (end exclusive) and
    whether the model added it. Spans are ordered by kind, as in ``KINDS``,
    then by start. Learned spans overlap no others.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("learned", pa.bool_())])

    def find(text: str | None) -> list[dict]:
        plain = patterns(text or "")
        both = plain + model.spans(text or "", plain)
        return [s._asdict() for s in sorted(both, key=lambda s: (KINDS.index(s.kind), s.start))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                part = batch.slice(begin, 512)
                yield pa.record_batch({"id": part["id"], "spans": pa.array([find(t.as_py()) for t in part["text"]], pa.list_(span))})

    kind = source.schema["id"].dataType.simpleString()
    out = in_small_batches(source).mapInArrow(run, f"id {kind}, spans array<struct<kind: string, start: int, end: int, learned: boolean>>")
    return out.withColumnRenamed("id", id_col)
