"""Mixing documents so that domains take given shares of the tokens.

Domains are not columns of the corpus. A classifier trained on a table of
labels gives each document a probability for every domain, and a document
counts for its domains in these proportions. Its rate says how often it should
appear in the mix. The rates, none below zero, are fitted by least squares to
the domains' token totals with projected gradient descent: each step sums one
short vector over all documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.batches import sampled
from tidelog.llm.stored import stored
from tidelog.operators.smalljoin import broadcast_if_small

# Labelled documents at most (expected) that the classifier learns from.
SAMPLE_DOCS = 10_000
FEATURES = 1 << 14
STEPS = 40
# How often the main domain's documents appear on average.
GROWTH = 1.25
# Largest miss of a domain's share at which the fit stops.
TOLERANCE = 1e-3


def words_of(text: Column) -> Column:
    """What lies between ASCII white space; a null or empty text has no words."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s"), "")


def features(words: Column) -> Column:
    """What the classifier sees: the distinct words, how they end, and how varied they are.

    The last two characters tell prose from tables, capitals, codes and noise.
    """
    varied = F.floor(F.lit(10) * F.size(F.array_distinct(words)) / F.greatest(F.size(words), F.lit(1)))
    ends = F.array_distinct(F.transform(words, lambda w: F.concat(F.lit("end "), F.substring(w, -2, 2))))
    return F.concat(F.array_distinct(words), ends, F.array(F.concat(F.lit("varied "), varied.cast("string"))))


@dataclass(frozen=True)
class DomainClassifier:
    model: PipelineModel | None
    domains: list[str]

    def posteriors(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``posterior``: the probability of each of ``domains`` for the text."""
        if self.model is None:
            return docs.withColumn("posterior", F.array().cast("array<double>"))
        added = {"_words", "_features", "_tf", "_raw", "_probability", "_prediction"}
        docs = docs.drop("posterior").withColumn("_words", words_of(F.col(text)))
        scored = self.model.transform(docs.withColumn("_features", features(F.col("_words"))))
        return scored.withColumn("posterior", vector_to_array("_probability")).drop(*added)


def fit_domains(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    domain: str = "domain",
    sample_docs: int = SAMPLE_DOCS,
) -> DomainClassifier:
    """Learn domains from the documents named in ``labels`` (id and ``domain`` columns).

    At most about ``sample_docs`` labelled documents are used, chosen by a hash
    of the id. When no label has a document, no domain is known.
    """
    labels = labels.where(F.col(domain).isNotNull()).select(F.col(id_col).alias("_id"), F.col(domain).alias("_domain"))
    share = min(1.0, sample_docs / max(1, labels.count()))
    labels = labels.where(sampled(F.col("_id"), share))
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text")).join(broadcast_if_small(labels), "_id")
    rows = rows.select("_domain", words_of(F.col("_text")).alias("_words"))
    rows = stored(rows.select("_domain", features(F.col("_words")).alias("_features")), "mixing")
    if not rows.head(1):
        return DomainClassifier(None, [])
    index = StringIndexer(inputCol="_domain", outputCol="_label", stringOrderType="alphabetAsc").fit(rows)
    fitted = Pipeline(
        stages=[
            HashingTF(inputCol="_features", outputCol="_tf", numFeatures=FEATURES, binary=True),
            LogisticRegression(
                featuresCol="_tf", labelCol="_label", rawPredictionCol="_raw", probabilityCol="_probability",
                predictionCol="_prediction", family="multinomial", regParam=0.003, maxIter=40,
            ),
        ]
    ).fit(index.transform(rows))
    return DomainClassifier(fitted, list(index.labels))


def rate(posterior: Column, steps: Sequence[Sequence[float]]) -> Column:
    """A document's rate after the given gradient steps, from 1 and never below 0."""
    taken = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    if not steps:
        return F.lit(1.0)

    def step(now: Column, gradient: Column) -> Column:
        along = F.aggregate(F.zip_with(posterior, gradient, lambda p, g: p * g), F.lit(0.0), lambda acc, x: acc + x)
        return F.greatest(F.lit(0.0), now - along)

    return F.aggregate(taken, F.lit(1.0), step)


def fit_steps(
    scored: DataFrame, domains: Sequence[str], weights: Mapping[str, float], tokens: str = "tokens"
) -> list[list[float]]:
    """Gradient steps that bring the expected token shares to ``weights``.

    ``scored`` has ``posterior`` and the tokens of every document. The mix is
    sized so that the domain with the largest weight has ``GROWTH`` times its
    tokens. Domains that ``weights`` leaves out are aimed at none.
    """
    k = len(domains)
    if not k:
        return []

    def totals(steps: list[list[float]]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens by domain at the present rates, and the curvature over documents with a rate."""
        rated = scored.withColumn("_rate", rate(F.col("posterior"), steps))
        p, n, r = F.col("posterior"), F.col(tokens), F.col("_rate")
        active = F.when(r > 0, n).otherwise(0)
        sums = [F.sum(n * r * p[i]) for i in range(k)] + [F.sum(active * p[i] * p[j]) for i in range(k) for j in range(k)]
        found = np.array([float(x or 0) for x in rated.agg(*sums).first()])
        return found[:k], found[k:].reshape(k, k)

    have, curvature = totals([])
    total = max(have.sum(), 1.0)
    wanted = np.array([max(0.0, float(weights.get(d, 0))) for d in domains])
    usable = (wanted > 0) & (have > 0)
    if not usable.any():
        return []
    wanted = np.where(usable, wanted, 0) / wanted[usable].sum()
    target = wanted * GROWTH * have[wanted.argmax()] / wanted.max()
    steps: list[list[float]] = []
    damping, miss = 1e-3, have - target
    while np.abs(miss).max() > TOLERANCE * total and len(steps) < STEPS:
        # The gradient, scaled by the curvature; damped more after a step that did not help.
        tried = [*steps, np.linalg.solve(curvature + damping * total * np.eye(k), miss).tolist()]
        now, curved = totals(tried)
        if np.linalg.norm(now - target) < np.linalg.norm(miss):
            steps, miss, curvature, damping = tried, now - target, curved, damping / 4
        elif damping > 100:
            break
        else:
            damping *= 10
    return steps


def mix(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    id_col: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``tokens`` (words), ``posterior``, ``rate`` and ``copies`` to every document.

    ``weights`` names each domain's share of the mix. ``copies`` is the rate
    rounded up or down by a hash of the id and text, so that it is right on
    average and repeated rows agree. A null text counts as empty, with no
    tokens. Without known domains every document appears once. Columns of these names are replaced.
    """
    docs = docs.drop("tokens", "rate", "copies").withColumn("tokens", F.size(words_of(F.col(text))).cast("long"))
    # Stored with the documents, as scoring costs far more than reading them again.
    scored = stored(classifier.posteriors(docs, text), "mixing")
    steps = fit_steps(scored.select("tokens", "posterior"), classifier.domains, weights)
    chance = F.pmod(F.xxhash64(id_col, text), F.lit(1 << 20)) / float(1 << 20)
    return scored.withColumn("rate", rate(F.col("posterior"), steps)).withColumn(
        "copies", F.floor(F.col("rate") + chance).cast("int")
    )


def repeat(mixed: DataFrame) -> DataFrame:
    """Each document as often as ``copies`` says."""
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("_copy")
