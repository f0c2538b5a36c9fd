"""Quality rules learned as a decision list over text statistics.

Sequential covering: rules that recognise poor texts are found one at a time. A
rule grows by adding the threshold that gains most on one part of the labelled
texts, is pruned on the other part, and then removes what it covers before the
next rule is sought. The list stays readable, and Spark runs it as one ordered
conditional expression over the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pathlens.llm.tokens import EXACT, NEWLINE, SPACE, owners, portions, runs, sums, texts_in, texts_of, windows, within, word_hashes

#: Characters that count as symbols: #*$%&|<>
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
UPPER = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
DIGITS = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
MARKS = np.isin(np.arange(256), list(b"!?"))
CONTINUATION = (np.arange(256) & 0xC0) == 0x80

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_digits", "n_marks")
#: What rules may test: each statistic as a share, so that a rule means the same for short and long texts.
MEASURES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "mark_share": ("n_marks", "word_chars"),
}


def count_statistics(raw: list[bytes]) -> dict[str, np.ndarray]:
    """The ``COUNTS`` of each whole text."""
    texts = texts_of(raw)
    data, offsets = texts.data, texts.offsets
    words, first = word_hashes(texts, folded=False)
    n_words = np.diff(first)
    owner = np.repeat(np.arange(len(raw)), n_words)

    lines, at = runs(texts, NEWLINE, EXACT)
    has_word = np.add.reduceat(~SPACE[data], at).astype(bool) if len(at) else np.empty(0, bool)
    lines, of_line = lines[has_word], owners(at[has_word], offsets)
    n_lines = np.bincount(of_line, minlength=len(raw))
    _, one = np.unique(within(lines, of_line), return_index=True)

    triples, start = windows(words, first, 3)
    _, which, times = np.unique(within(triples, owner[start]), return_inverse=True, return_counts=True)
    again = start[times[which] >= 2]
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[again + k] = True
    return {
        "n_words": n_words,
        "word_chars": sums(~SPACE[data] & ~CONTINUATION[data], offsets),
        "n_symbols": sums(SYMBOLS[data], offsets),
        "n_dup_lines": n_lines - np.bincount(of_line[one], minlength=len(raw)),
        "n_repeat_words": sums(covered, first),
        "n_lines": n_lines,
        "n_upper": sums(UPPER[data], offsets),
        "n_digits": sums(DIGITS[data], offsets),
        "n_marks": sums(MARKS[data], offsets),
    }


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_statistics(column: pa.Array) -> pa.Array:
    """Struct of the ``COUNTS`` of each whole text; a null counts as an empty text."""
    parts = [count_statistics(part) for part in portions(texts_in(column))]
    return pa.StructArray.from_arrays([pa.array(np.concatenate([p[c] for p in parts] or [np.empty(0)]), pa.int64()) for c in COUNTS], list(COUNTS))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def holds(self, x: pd.DataFrame) -> np.ndarray:
        return (x[self.measure] > self.threshold if self.above else x[self.measure] <= self.threshold).to_numpy()

    def column(self, stats: str) -> Column:
        value = _measure(self.measure, stats)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _measure(name: str, stats: str) -> Column:
    part, whole = MEASURES[name]
    return F.col(f"{stats}.{part}") / F.greatest(F.col(f"{stats}.{whole}"), F.lit(1))


def _covers(rule: Rule, x: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(x) for c in rule]) if rule else np.ones(len(x), bool)


def _precision(rule: Rule, x: pd.DataFrame, poor: np.ndarray) -> float:
    """Share of poor texts among those covered, drawn towards one half when few are."""
    own = _covers(rule, x)
    return (poor[own].sum() + 1) / (own.sum() + 2)


def _grow(x: pd.DataFrame, poor: np.ndarray) -> Rule:
    """Add the threshold with the largest information gain until only poor texts are covered."""
    rule: Rule = ()
    inside = np.ones(len(x), bool)
    while poor[inside].sum() and (~poor)[inside].sum():
        now = np.log2(poor[inside].mean())
        best: tuple[float, Condition | None] = (1e-9, None)
        for name in MEASURES:
            values = x[name].to_numpy()[inside]
            order = np.argsort(values, kind="stable")
            values, hit = values[order], np.cumsum(poor[inside][order])
            cut = np.flatnonzero(values[1:] > values[:-1])
            for above in (False, True):
                got = hit[-1] - hit[cut] if above else hit[cut]
                size = len(values) - cut - 1 if above else cut + 1
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(got > 0, got * (np.log2(got / size) - now), 0)
                if len(gain) and gain.max() > best[0]:
                    i = int(gain.argmax())
                    best = (float(gain[i]), Condition(name, above, float((values[cut[i]] + values[cut[i] + 1]) / 2)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(x)
    return rule


def learn(x: pd.DataFrame, poor: np.ndarray, min_precision: float = 0.9) -> tuple[Rule, ...]:
    """Ordered rules for poor texts from measures ``x`` and labels.

    Two thirds of the rows grow a rule and one third prunes it: conditions are cut
    from the end while that does not lower the precision. Learning ends with the
    first rule that covers too little or is right less often than ``min_precision``.
    """
    rules: list[Rule] = []
    grows = np.arange(len(x)) % 3 != 0
    while poor[grows].any() and poor[~grows].any():
        rule = _grow(x[grows], poor[grows])
        while len(rule) > 1 and _precision(rule[:-1], x[~grows], poor[~grows]) >= _precision(rule, x[~grows], poor[~grows]):
            rule = rule[:-1]
        if not rule or _precision(rule, x[~grows], poor[~grows]) < min_precision:
            break
        rules.append(rule)
        left = ~_covers(rule, x)
        x, poor, grows = x[left], poor[left], grows[left]
    return tuple(rules)


def verdict(rules: tuple[Rule, ...], stats: str = "stats") -> Column:
    """True unless the first matching rule rejects; one conditional expression."""
    out = F.lit(True)
    for rule in reversed(rules):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column(stats)
        out = F.when(holds, False).otherwise(out)
    return out


def base_failed(stats: str = "stats") -> Column:
    """Under 50 words, or more than half of the words in repeated three-word windows."""
    return (F.col(f"{stats}.n_words") < 50) | (100 * F.col(f"{stats}.n_repeat_words") > 50 * F.col(f"{stats}.n_words"))


def fit_rules(documents: DataFrame, labels: DataFrame, max_labelled: int = 12_000) -> tuple[Rule, ...]:
    """Learn the list from labelled documents.

    ``labels`` holds doc_id and quality (1 good, 0 poor; null says nothing).
    Documents that fail the base test are left out, since no rule will judge them.
    ``max_labelled`` bounds the labelled documents that are used, chosen by a hash of
    doc_id; their whole texts count.
    """
    usable = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    resolution = 1 << 30
    share = min(resolution, resolution * max_labelled // max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(resolution)) < share)
    seen = documents.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", text_statistics("text").alias("stats"))
    # Filtered here: as a filter in the plan it would take the statistics twice.
    table = seen.select("doc_id", "quality", base_failed().alias("failed"), *[_measure(m, "stats").alias(m) for m in MEASURES]).toPandas()
    table = table[~table["failed"].astype(bool)].sort_values("doc_id", ignore_index=True)
    return learn(table[list(MEASURES)], (table["quality"] == 0).to_numpy())


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    One row per document: doc_id, the counts, ``base_failed`` (under 50 words, or
    more than half of the words in repeated three-word windows) and ``kept`` (false
    if the base fails, else the verdict of the learned list). A null text counts as
    empty and fails. Without labels the list is empty and only the base decides.
    """
    rules = fit_rules(documents, labels)
    found = documents.select("doc_id", text_statistics("text").alias("stats"))
    return found.select("doc_id", "stats.*", base_failed().alias("base_failed"), (~base_failed() & verdict(rules)).alias("kept"))
