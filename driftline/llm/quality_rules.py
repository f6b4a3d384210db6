"""Tell clean documents from junk by rules that people can read.

Statistics of every text are held against labelled documents.  Rules are
learned one after another: each is grown, threshold by threshold, on part of
the labelled junk that no earlier rule covers, and cut back on the rest.  The
ordered list becomes one conditional expression of Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftline.llm.text_words import split_words
from driftline.llm.word_hashes import documents
from driftline.session import stored

_WHITE = "\x20\x09\x0a\x0b\x0c\x0d"
_SYMBOLS = b"#*$%&|<>"
_MARKS = b".,;:!?\"'()-"
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_DIGITS = b"0123456789"

# An echo is a word that equals the one before it.
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echoes", "n_lines", "n_marks",
          "n_capitals", "n_digits"]

#: What rules may look at: shares and means, which do not grow with the text.
MEASURES = {
    "symbols_per_char": ("n_symbols", "word_chars"), "marks_per_char": ("n_marks", "word_chars"),
    "capitals_per_char": ("n_capitals", "word_chars"), "digits_per_char": ("n_digits", "word_chars"),
    "chars_per_word": ("word_chars", "n_words"), "repeats_per_word": ("n_repeat_words", "n_words"),
    "echoes_per_word": ("n_echoes", "n_words"),
    "words_per_line": ("n_words", "n_lines"), "repeated_lines": ("n_dup_lines", "n_lines"),
}


def repeated_words(words: np.ndarray, distinct: int, size: int = 5) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or
    more; ``words`` are numbers below ``distinct``."""
    if len(words) < size:
        return 0
    windows, values = words, distinct
    for k in range(1, size):
        if values * distinct >= 2 ** 62:
            _, windows = np.unique(windows, return_inverse=True)
            values = len(windows)
        windows, values = windows[:-1] * distinct + words[k:], values * distinct
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(len(words), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    inside = twice.copy()
    for k in range(1, size):
        inside[k:] |= twice[:-k]
    return int(inside.sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The values of :data:`COUNTS` for one text."""
    data = text.encode("utf-8", "replace")
    numbers: dict[bytes, int] = {}
    words = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in own), np.int64, len(own)) for own in split_words(data)]
    words = np.concatenate(words) if words else np.empty(0, np.int64)
    lines, seen = 0, set()
    for line in BytesIO(data):
        if not line.isspace():
            lines += 1
            seen.add(line.removesuffix(b"\n"))

    def count(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    return (len(words), len(text) - sum(map(text.count, _WHITE)), count(_SYMBOLS), lines - len(seen),
            repeated_words(words, len(numbers)), int((np.diff(words) == 0).sum()), lines, count(_MARKS), count(_CAPITALS), count(_DIGITS))


def with_counts(docs: DataFrame, doc_id: str = "doc_id", doc_text: str = "text") -> DataFrame:
    """``doc_id`` and the :data:`COUNTS` of every row; null texts are empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.array([text_counts(text) for _, text in documents([batch])], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, counts.T)], names=["doc_id", *COUNTS])
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(doc_text).alias("text"))
    return texts.mapInArrow(measure, ", ".join([f"doc_id {dict(texts.dtypes)['doc_id']}", *(f"{c} long" for c in COUNTS)]))


def measures() -> list[Column]:
    """The :data:`MEASURES` as columns, 0 where there is nothing to divide by."""
    return [F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)).alias(name) for name, (a, b) in MEASURES.items()]


@dataclass(frozen=True)
class Condition:
    """A measure above (or else at most) a threshold."""

    measure: str
    above: bool
    threshold: float

    def holds(self, values):
        """Applies to arrays of numbers as to columns."""
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.4g}"


def _best_condition(values: np.ndarray, junk: np.ndarray, names: list[str]) -> Condition | None:
    """The condition that gains most: junk kept, times the rise in bits of its share."""
    best, gain = None, 1e-9
    share = np.log2(junk.mean())
    for k, name in enumerate(names):
        order = np.argsort(values[:, k], kind="stable")
        v, hits = values[order, k], np.cumsum(junk[order])
        cuts = np.flatnonzero(np.diff(v) > 0)
        for above in (False, True):
            kept = len(v) - cuts - 1 if above else cuts + 1
            good = hits[-1] - hits[cuts] if above else hits[cuts]
            gains = np.where(good > 0, good * (np.log2(np.maximum(good, 1) / kept) - share), 0)
            if len(gains) and gains.max() > gain:
                gain, cut = gains.max(), cuts[gains.argmax()]
                best = Condition(name, above, float((v[cut] + v[cut + 1]) / 2))
    return best


def learn_rules(values: np.ndarray, junk: np.ndarray, names: list[str], precision: float = 0.95, seed: int = 0) -> list[list[Condition]]:
    """Rules whose conditions all hold for junk and hardly for anything else.

    Two thirds of the rows not yet covered grow a rule until it covers junk
    only.  The last third cuts it back to the conditions after which junk
    outweighs the rest most, and ends learning once a rule's share of junk
    there falls below ``precision``.
    """
    draw, rules = np.random.default_rng(seed), []

    def covers(rule: list[Condition], rows: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([np.ones(len(rows), bool), *(c.holds(rows[:, names.index(c.measure)]) for c in rule)])

    while junk.any():
        grow = draw.random(len(junk)) < 2 / 3
        rule, inside = [], grow.copy()
        while junk[inside].any() and not junk[inside].all():
            condition = _best_condition(values[inside], junk[inside], names)
            if condition is None:
                break
            rule.append(condition)
            inside &= condition.holds(values[:, names.index(condition.measure)])

        def worth(length: int) -> tuple[float, float]:
            hit = junk[~grow][covers(rule[:length], values[~grow])]
            return (2 * hit.sum() - len(hit)) / (len(hit) + 1), hit.mean() if len(hit) else 0.0

        length = max(range(1, len(rule) + 1), key=lambda n: worth(n)[0], default=0)
        if not length or worth(length)[1] < precision:
            break
        rules.append(rule[:length])
        rest = ~covers(rules[-1], values)
        values, junk = values[rest], junk[rest]
    return rules


def verdict(rules: list[list[Condition]]) -> Column:
    """The number of the first rule that holds, from 1, else null."""
    out = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        holds = F.lit(True)
        for condition in rule:
            holds &= condition.holds(F.col(condition.measure))
        out = out.when(holds, F.lit(number))
    return out


def judge_quality(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", doc_text: str = "text", quality: str = "quality",
                  least_words: int = 10, most_repeated: int = 20, labelled_rows: int = 20_000) -> DataFrame:
    """Counts, ``base_failed``, ``rule`` and ``kept`` of every row.

    A text fails outright with fewer than ``least_words`` words or with more
    than ``most_repeated`` percent of them in repeated windows.  The others are
    kept unless a learned rule holds, whose number and wording ``rule`` tells.  Rules are learned
    from at most ``labelled_rows`` labelled documents, chosen by a hash of the
    id, of which those with ``quality`` 0 are junk.

    Null texts count as empty, and fail.  Rows that repeat an id are judged one
    by one; labels without id or quality, or that contradict each other, teach
    nothing, nor do documents without an id.  Without labels there are no
    learned rules.  Empty tables give an empty result; other columns are ignored.
    """
    counted = stored(with_counts(docs, doc_id, doc_text), "text-counts")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    taught = (labels.where(F.col(quality).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("doc_id"))
              .agg(F.min(quality).alias("least"), F.max(quality).alias("most")).where("least = most"))
    sample = (counted.where(~failed).join(taught, "doc_id").select("doc_id", (F.col("least") == 0).alias("junk"), *measures())
              .orderBy(F.xxhash64("doc_id"), *MEASURES).limit(labelled_rows).toPandas())
    names = list(MEASURES)
    rules = learn_rules(sample[names].to_numpy(float), sample["junk"].to_numpy(bool), names)
    wording = F.array(*(F.lit(f"{k}: " + " and ".join(map(str, rule))) for k, rule in enumerate(rules, 1)))
    found = F.when(~F.col("base_failed"), verdict(rules))
    judged = counted.select("*", failed.alias("base_failed"), *measures()).withColumn("_rule", found)
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & F.col("_rule").isNull()).alias("kept"),
                         F.get(wording.cast("array<string>"), F.col("_rule") - 1).alias("rule"))
