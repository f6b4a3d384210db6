"""Predict the language of texts from words, backing off to letters.

A known word counts with its log frequency in each language.  An unseen word
is scored by the longest character n-grams that are known, from five letters
down to one.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
_WORDS = re.compile(r"[^\W\d_]+")


class LanguageModel:
    """Per-language log frequencies of words and character n-grams."""

    def __init__(self, counts: list[tuple[str, str, int]], longest: int = 5, backoff: float = 0.4,
                 cached_words: int = 500_000):
        """``counts`` holds (language, word, occurrences)."""
        sizes = Counter()
        for language, _, n in counts:
            sizes[language] += n
        # The most frequent language comes first and wins ties.
        self.languages = sorted(sizes, key=lambda k: (-sizes[k], k))
        self.longest, self.backoff, self.cached_words = longest, math.log(backoff), cached_words
        at = {language: i for i, language in enumerate(self.languages)}
        words: dict[str, np.ndarray] = {}
        grams: list[dict[str, np.ndarray]] = [{} for _ in range(longest + 1)]
        for language, word, n in counts:
            words.setdefault(word, np.zeros(len(at)))[at[language]] += n
            marked = f" {word} "
            for size in range(1, longest + 1):
                for i in range(len(marked) - size + 1):
                    grams[size].setdefault(marked[i:i + size], np.zeros(len(at)))[at[language]] += n
        self.grams = [self._frequencies(g) for g in grams]
        # Known words come first in the table of scores; unseen ones follow as they are met.
        self.known = len(words)
        self.rows = {word: i for i, word in enumerate(words)}
        self.scores = np.array(list(self._frequencies(words).values())).reshape(self.known, len(at))

    def _frequencies(self, counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        total = sum(counts.values(), np.zeros(len(self.languages))) + 0.5 * len(counts)
        return {key: np.log((n + 0.5) / total) for key, n in counts.items()}

    def _rows_of(self, words: Counter) -> np.ndarray:
        """Rows of the words in the table of scores, which takes in unseen ones."""
        if len(self.rows) - self.known >= self.cached_words:
            self.rows = dict(islice(self.rows.items(), self.known))
        unseen = [word for word in words if word not in self.rows]
        start, end = len(self.rows), len(self.rows) + len(unseen)
        if end > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros((end, len(self.languages)))])
        for row, word in enumerate(unseen, start):
            self.rows[word], self.scores[row] = row, self._letters(f" {word} ")
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))

    def _letters(self, marked: str) -> np.ndarray:
        """Mean score of the n-grams of the greatest size with a known one;
        each size given up costs the same in all languages."""
        for size in range(min(self.longest, len(marked)), 0, -1):
            known = [g for i in range(len(marked) - size + 1) if (g := self.grams[size].get(marked[i:i + size])) is not None]
            if known:
                return sum(known) / len(known) + (self.longest - size + 1) * self.backoff
        return np.zeros(len(self.languages))

    def predict(self, text: str) -> tuple[str, float]:
        """Language and its probability, taken from the mean score per word
        sharpened by the number of words, up to twenty."""
        words = Counter(_WORDS.findall(text.lower()))
        # Runs of signs such as fractions count as words, but hold no letter.
        if not self.languages or not any(c.isalpha() for word in words for c in word):
            return UNDETERMINED, 0.0
        rows, counts = self._rows_of(words), np.fromiter(words.values(), np.float64, len(words))
        scores, total = counts @ self.scores[rows], counts.sum()
        odds = np.exp((scores - scores.max()) / total * min(total, 20))
        best = int(np.argmax(odds))
        return self.languages[best], float(odds[best] / odds.sum())


def learn(labelled: DataFrame, *, doc_text: str = "text", language: str = "lang", rows_per_language: int = 2000,
          least_count: int = 2) -> LanguageModel:
    """Fit on about ``rows_per_language`` documents of each language, chosen
    by a hash of their text, or on all where there are fewer.

    Words are counted by Spark; only the counts of this bounded sample reach
    the driver, without words seen less than ``least_count`` times.  Rows
    with a null language or text teach nothing.
    """
    rows = labelled.select(F.col(language).alias("lang"), F.col(doc_text).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, F.lit(rows_per_language / n)).otherwise(share)
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = (rows.where(draw < share).select("lang", words.alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n")))
    found = [tuple(r) for r in counts.where(F.col("n") >= least_count).collect()]
    return LanguageModel(found or [tuple(r) for r in counts.collect()])


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) predicted from a whole text.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything under a model without languages.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t or "") for t in texts], columns=["lang", "score"])

    # Spark would run a deterministic function again for every use of its result.
    return predict.asNondeterministic()(text)


def predict_language(docs: DataFrame, model: LanguageModel, *, doc_id: str = "doc_id", doc_text: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document.  Repeated
    rows get a row each; other columns are ignored."""
    return docs.select(F.col(doc_id).alias("doc_id"), language_of(F.col(doc_text), model).alias("p")).select(
        "doc_id", F.col("p.lang").alias("lang_pred"), "p.score")


def keep_known_languages(docs: DataFrame, model: LanguageModel, *, doc_text: str = "text", language: str = "lang") -> DataFrame:
    """The documents whose language can be told, with the prediction as their
    ``language`` and all other columns as they are.  A model that has learned
    no language can tell nothing: all documents stay unchanged.  Null and empty
    texts go; repeated rows stay."""
    if not model.languages:
        return docs
    found = docs.select("*", language_of(F.col(doc_text), model).alias("_predicted")).where(F.col("_predicted.lang") != UNDETERMINED)
    return found.withColumn(language, F.col("_predicted.lang")).drop("_predicted")


def held_out(doc_id: Column) -> Column:
    """Documents that a model must not learn from: one id in three, by CRC-32."""
    return F.crc32(doc_id.cast("string")) % 3 == 1
