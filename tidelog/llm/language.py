"""Language identification with one Bloom filter per language, read all at once.

The filters are bit-sliced: entry i of the table holds bit i of every
language's filter, in words of 64 languages. The AND of an n-gram's entries is the bitmask of all
languages that know the n-gram. A text is given to the language that knows
most of its n-grams, after taking off those expected as false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.batches import read_in_small_batches, sampled

UNDETERMINED = "und"
GRAM = 4
FILTER_BITS = 18
# Multipliers of the two filter hashes (odd, so that no value is lost).
MIXERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Training texts at most (expected; chosen by a hash of the text).
SAMPLE_DOCS = 20_000
# A language knows the n-grams that make up at least this share of its text,
# so it has at most 1 / MIN_SHARE of them.
MIN_SHARE = 1e-5
# Characters looked at in one step of a long text.
STEP = 1 << 20
LETTER = r"\p{L}"


def gram_codes(text: str) -> np.ndarray:
    """A 64-bit code for every run of ``GRAM`` characters of the lower-cased text."""
    chars = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    codes = np.zeros(max(0, len(chars) - GRAM + 1), dtype=np.uint64)
    for i in range(GRAM):
        codes = (codes << np.uint64(16)) ^ (codes >> np.uint64(48)) ^ chars[i : i + len(codes)]
    return codes


def _entries(codes: np.ndarray) -> list[np.ndarray]:
    return [(codes * np.uint64(m)) >> np.uint64(64 - FILTER_BITS) for m in MIXERS]


def _per_language(masks: np.ndarray, languages: int) -> list[int]:
    """How many of the bitmasks have each language's bit set."""
    return [np.count_nonzero(masks[i // 64] & np.uint64(1 << i % 64)) for i in range(languages)]


@dataclass(frozen=True)
class LanguageFilters:
    languages: list[str]
    table: np.ndarray
    false_positives: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters from the codes of each language's n-grams."""
        languages = sorted(grams)
        table = np.zeros((-(-len(languages) // 64), 1 << FILTER_BITS), dtype=np.uint64)
        for i, language in enumerate(languages):
            for at in _entries(grams[language]):
                table[i // 64, at] |= np.uint64(1 << i % 64)
        filled = [count / table.shape[1] for count in _per_language(table, len(languages))]
        return cls(languages, table, np.array(filled) ** len(MIXERS))

    def detect(self, text: str) -> tuple[str, float]:
        """The language and its share of the n-grams' votes (0 to 1); ``und`` if none was learnt."""
        if not self.languages:
            return UNDETERMINED, 0.0
        known, total = np.zeros(len(self.languages)), 0
        for at in range(0, max(1, len(text)), STEP):
            codes = gram_codes(text[at : at + STEP + GRAM - 1])
            first, second = _entries(codes)
            known += _per_language(self.table[:, first] & self.table[:, second], len(self.languages))
            total += len(codes)
        votes = np.maximum(0, (known - total * self.false_positives) / (1 - self.false_positives))
        best = int(votes.argmax())
        return self.languages[best], float(votes[best] / votes.sum()) if votes[best] else 0.0


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            codes, counts = np.unique(np.concatenate([gram_codes(t) for t in texts]), return_counts=True)
            yield pd.DataFrame({"lang": language, "gram": codes.view(np.int64), "n": counts})


def fit_language_filters(
    labelled: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = SAMPLE_DOCS
) -> LanguageFilters:
    """Learn the filters from texts with a known language.

    At most about ``sample_docs`` texts are read closely; rows with a null text
    or language are left out. When none is left, no language is known.
    """
    read_in_small_batches(labelled.sparkSession)
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang")
    )
    share = min(1.0, sample_docs / max(1, rows.count()))
    grams = rows.where(sampled(F.col("text"), share)).mapInPandas(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = {r["lang"]: r["n"] for r in grams.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return LanguageFilters.build({})
    least = F.create_map(*[F.lit(x) for lang_, n in totals.items() for x in (lang_, MIN_SHARE * n)])
    # At most 1 / MIN_SHARE rows for each language.
    common = grams.where(F.col("n") >= least[F.col("lang")]).select("lang", "gram").toPandas()
    return LanguageFilters.build({k: g["gram"].to_numpy().view(np.uint64) for k, g in common.groupby("lang")})


def detect_language(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row; columns of these names are replaced.

    A text that is null or has no letter gets ``und`` and score 0. A text with
    letters gets a known language, with score 0 if none knows its n-grams.
    """
    read_in_small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang string, score double")
    def detect(texts: pd.Series) -> pd.DataFrame:
        found = [(None, None) if t is None else shared.value.detect(t) for t in texts]
        return pd.DataFrame(found, columns=["lang", "score"])

    has_letter = F.coalesce(F.col(text).rlike(LETTER), F.lit(False))
    # Not deterministic, or a later filter on the language would read every text a second time.
    found = docs.drop("lang_pred", "score").withColumn("_found", detect.asNondeterministic()(text))
    return found.withColumns(
        {
            "lang_pred": F.when(has_letter, F.col("_found.lang")).otherwise(UNDETERMINED),
            "score": F.when(has_letter, F.col("_found.score")).otherwise(0.0),
        }
    ).drop("_found")
