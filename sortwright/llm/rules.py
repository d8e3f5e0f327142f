"""Quality rules: a learned decision list that runs as one Spark expression.

All measures of a text are DataFrame functions, so the whole path stays inside
the JVM. Rules are conjunctions of thresholds on the measures. They are learned
by sequential covering from a bounded sample of labelled documents: a rule is
grown one threshold at a time while it picks out bad documents better, pruned
on rows that it has not seen, and kept if it is precise there; its documents
are taken out and the next rule is learned from the rest.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortwright.llm.labelled import labelled_sample

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Labelled documents to learn from; thresholds tried per measure; conditions of a rule; rules of a list.
SAMPLE_ROWS, THRESHOLDS, CONDITIONS, RULES = 10_000, 32, 4, 12
#: A rule must be right about this share of the documents it has not learned from.
PRECISION = 0.95

MEASURES = {
    "words": "n_words",
    "chars_per_word": "try_divide(word_chars, n_words)",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "repeat_share": "try_divide(n_repeat_words, n_words)",
    "dup_lines_per_word": "try_divide(n_dup_lines, n_words)",
    "exclamations_per_word": "try_divide(n_exclamations, n_words)",
    "capitals_per_char": "try_divide(n_capitals, word_chars)",
    "distinct_share": "try_divide(n_distinct, n_words)",
}


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with whole-text counts (long); null texts count as empty.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_exclamations``, ``n_capitals`` and ``n_distinct``.
    Columns with these names are replaced.
    """
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations", "n_capitals", "n_distinct"]
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    kept = [c for c in docs.columns if c != text_col and c not in made]
    df = docs.select(*kept, text.alias("_text")).withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
    size = F.char_length("_text")
    lines = F.filter(F.split("_text", "\n"), lambda x: F.length(_without(x, " \t\n\x0b\f\r")) > 0)
    dup_lines = F.when(F.instr("_text", "\n") > 0, F.aggregate(F.array(lines), F.lit(0), lambda _, x: F.size(x) - F.size(F.array_distinct(x)))).otherwise(0)
    triples = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    df = df.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(_without(F.col("_text"), " \t\n\x0b\f\r")).cast("long").alias("word_chars"),
        (size - F.char_length(_without(F.col("_text"), SYMBOLS))).cast("long").alias("n_symbols"),
        dup_lines.cast("long").alias("n_dup_lines"),
        (size - F.char_length(_without(F.col("_text"), "!"))).cast("long").alias("n_exclamations"),
        (size - F.char_length(_without(F.col("_text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))).cast("long").alias("n_capitals"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct"),
        triples.alias("_triples"),
    )
    # Most texts repeat nothing; only the others have their windows sorted.
    ordered = F.when(
        F.size(F.array_distinct("_triples")) < F.size("_triples"),
        F.sort_array(F.transform("_triples", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
    )
    df = df.withColumn("_ordered", ordered).drop("_triples")
    twin = lambda x, at: F.coalesce(F.get("_ordered", at)["h"] == x["h"], F.lit(False))
    again = F.filter("_ordered", lambda x, k: twin(x, k + 1) | twin(x, k - 1))
    df = df.withColumn("_again", F.sort_array(F.transform(again, lambda x: x["i"]))).drop("_ordered")
    covered = F.transform("_again", lambda i, k: F.least(F.lit(3), F.coalesce(F.get("_again", k + 1) - i, F.lit(3))))
    repeated = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0))
    return df.withColumn("n_repeat_words", repeated.cast("long")).select(*kept, *made)


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        v = values[self.measure]
        return v > self.threshold if self.above else v <= self.threshold

    def column(self) -> Column:
        v = F.expr(MEASURES[self.measure])
        return v > self.threshold if self.above else v <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, np.ndarray], n: int) -> np.ndarray:
    return np.logical_and.reduce([np.ones(n, bool), *(c.holds(values) for c in rule)])


def _grow(values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the threshold that gains most (in FOIL's measure) until only bad rows are covered."""
    rule, inside = (), np.ones(len(bad), bool)
    while len(rule) < CONDITIONS and (~bad[inside]).any():
        p, n = bad[inside].sum(), inside.sum()
        best = (0.0, None)
        for measure, v in values.items():
            for t in np.unique(np.quantile(v[inside], np.linspace(0, 1, THRESHOLDS + 1)[:-1])):
                for above in (True, False):
                    hit = inside & ((v > t) if above else (v <= t))
                    q, m = bad[hit].sum(), hit.sum()
                    gain = q * (np.log2(q / m) - np.log2(p / n)) if q else 0.0
                    if gain > best[0] + 1e-9:
                        best = (gain, Condition(measure, above, float(t)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Rule]:
    """The beginning of a rule that does best on unseen rows, and its precision there."""
    best = (-2.0, 0.0, rule)
    for k in range(len(rule), 0, -1):
        hit = _covers(rule[:k], values, len(bad))
        q, m = bad[hit].sum(), hit.sum()
        if m and (2 * q - m) / m > best[0]:
            best = ((2 * q - m) / m, q / m, rule[:k])
    return best[1], best[2]


def learn(values: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """An ordered list of rules that each pick out bad rows. Empty without both kinds of rows."""
    rules: list[Rule] = []
    seen = np.random.default_rng(9).random(len(bad)) < 2 / 3
    left = np.ones(len(bad), bool)
    while len(rules) < RULES and bad[left & seen].any() and (~bad[left & seen]).any():
        part = lambda rows: ({k: v[rows] for k, v in values.items()}, bad[rows])
        precision, rule = _prune(_grow(*part(left & seen)), *part(left & ~seen))
        if not rule or precision < PRECISION:
            break
        rules.append(rule)
        left &= ~_covers(rule, values, len(bad))
    return rules


def learn_documents(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Learn from at most ``rows`` labelled documents; those without words are left out."""
    sample = measured(labelled_sample(docs, labels, label, rows)).where("n_words > 0")
    found = sample.select("id", "label", *(F.expr(c).cast("double").alias(k) for k, c in MEASURES.items())).orderBy("id", *MEASURES).collect()
    return learn({k: np.array([r[k] for r in found]) for k in MEASURES}, np.array([r["label"] == 0 for r in found], bool))


def verdict(rules: list[Rule]) -> Column:
    """False where a rule holds for measured rows, rule after rule, and else true."""
    chain = F.when(F.col("n_words") == 0, False)
    for rule in rules:
        both = F.lit(True)
        for c in rule:
            both &= c.column()
        chain = chain.when(both, False)
    return chain.otherwise(True)
