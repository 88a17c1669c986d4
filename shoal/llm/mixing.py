"""Document rates that mix a corpus to target shares of domains, by soft membership."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoal.llm.staging import staged
from shoal.sources.tables import read_table

SAMPLE_DOCS = 8000  # labelled documents that the classifier is fitted on, at most
MARKER_WORDS = 256  # words whose presence it looks at
STEPS, TOLERANCE = 60, 1e-4
STEP_SIZES = tuple(4.0 ** -k for k in range(7))  # of which each step takes the best
CLOSENESS = (1e-6, 1e-9)  # weights of rates near one against that of meeting the targets, one after the other
SYMBOLS, UPPER = b"#*$%&|<>!", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: a domain is what a document's labels say, as "quality-toxic"; shares of tokens wanted of each
TARGETS = {"1-0": 0.90, "0-0": 0.05, "1-1": 0.04, "0-1": 0.01}


def tokens_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").split()


@dataclass
class DomainClassifier:
    """Softmax regression on marker words and the shape of a text."""

    domains: list[str]
    markers: dict[bytes, int]
    weights: np.ndarray

    def features(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(features, number of tokens) of every text; works through whole texts."""
        found = np.zeros((len(texts), len(self.markers) + 5), dtype=np.float32)
        sizes = np.zeros(len(texts), dtype=np.int64)
        for row, text in enumerate(texts):
            words = tokens_of(text)
            sizes[row] = len(words)
            distinct = set(words)
            found[row, [self.markers[w] for w in distinct & self.markers.keys()]] = 1
            if words:
                data = text.encode("utf-8", "surrogatepass")
                symbols, upper = (len(data) - len(data.translate(None, s)) for s in (SYMBOLS, UPPER))
                letters = sum(map(len, words))
                found[row, -5:] = (1, min(1, 10 * symbols / letters), upper / letters, len(distinct) / len(words),
                                   np.log1p(len(words)) / 10)
            else:
                found[row, -5] = 1
        return found, sizes

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True)

    def fit(self, features: np.ndarray, labels: np.ndarray, rounds: int = 300, penalty: float = 1e-3) -> None:
        """Accelerated gradient descent on the mean loss."""
        self.weights = ahead = np.zeros((features.shape[1], len(self.domains)), dtype=np.float32)
        wanted = np.eye(len(self.domains), dtype=np.float32)[labels]
        step = 2.0 / max(float(np.mean((features ** 2).sum(axis=1))), 1e-6)
        for k in range(rounds):
            before, self.weights = self.weights, ahead
            slope = features.T @ (self.posteriors(features) - wanted) / len(features) + penalty * ahead
            self.weights = ahead - step * slope
            ahead = self.weights + k / (k + 3) * (self.weights - before)


def fit_domains(docs: DataFrame, labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DomainClassifier:
    """A classifier for the ``domain`` of ``labelled`` (doc_id, domain), fitted on ``sample_docs`` rows at most.

    The sample are the rows with the smallest hash of their doc_id. Marker words are those whose
    presence says most about a domain in it. Rows without a domain or a text
    aren't used; a document labelled twice counts with its smallest domain. Without any labelled
    document there is one domain, "all".
    """
    labels = labelled.where("domain IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)
    sample = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL"), "mixing-sample")
    names = [r.domain for r in sample.select("domain").distinct().orderBy("domain").collect()]
    model = DomainClassifier(names or ["all"], {}, np.zeros((5, max(1, len(names))), dtype=np.float32))
    if len(names) < 2:
        return model

    words = sample.select("domain", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))).alias("word"))
    sizes = Counter({r.domain: r["count"] for r in sample.groupBy("domain").count().collect()})
    total = sizes.total()
    seen = words.where("word <> ''").groupBy("word").agg(
        F.count(F.lit(1)).alias("n"), *[F.count(F.when(F.col("domain") == d, 1)).alias(f"n{k}") for k, d in enumerate(names)])
    spread = sum(((F.col(f"n{k}") - F.col("n") * sizes[d] / total) ** 2 / (F.col("n") * sizes[d] / total + 1)
                  for k, d in enumerate(names)), F.lit(0.0))
    markers = seen.orderBy(F.desc(spread), "word").limit(MARKER_WORDS).select("word").collect()
    model.markers = {r.word.encode(): k for k, r in enumerate(markers)}

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            features, _ = model.features(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in features], pa.binary())],
                                             ["domain", "features"])

    rows = sample.select("domain", "text").mapInArrow(batches, "domain string, features binary").toArrow()
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), dtype=np.float32).reshape(len(rows), -1)
    model.fit(features, np.array([names.index(d) for d in rows["domain"].to_pylist()]))
    return model


def classify(docs: DataFrame, model: DomainClassifier) -> DataFrame:
    """``docs`` with ``n_tokens`` and ``posterior``, the chance of each of the model's domains."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("n_tokens", "posterior")
    at = docs.columns.index("text")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType()),
                           T.StructField("posterior", T.ArrayType(T.DoubleType()))])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            features, sizes = shared.value.features(batch.column(at).to_pylist())
            chances = pa.array(shared.value.posteriors(features).astype(np.float64).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes), chances],
                                             [*batch.schema.names, "n_tokens", "posterior"])

    return docs.mapInArrow(batches, schema)


def _rates(posteriors: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Every document's rate: one, less the ``prices`` of its domains, and never below zero."""
    return np.maximum(0.0, 1.0 - posteriors @ prices)


def fit_rates(members: DataFrame, shares: np.ndarray) -> np.ndarray:
    """The price of each domain that leads to the wanted ``shares`` of tokens.

    ``members`` has n_tokens and posterior. Least squares over one rate per
    document, none below zero: the expected tokens of each domain, rates times
    tokens times posterior, are to equal its share of all tokens. Among equally
    good rates those nearest to one are wanted; these are one less a price per
    domain, so the prices, which minimise a convex function, are all that
    travels.

    Each pass over the documents tries a Newton step in several sizes and a
    plain gradient step, short enough that it always goes down; the lowest is
    taken. The fit ends at the targets, or where the gradient vanishes: as near
    to them as rates of zero or more allow. Prices of targets out of reach are
    huge; a greater weight of rates near one leads to them in a few steps.
    """
    domains = len(shares)
    width = domains + domains ** 2 + 1

    def sums(tried: list[np.ndarray]) -> np.ndarray:
        """For each of the ``tried`` prices: tokens of each domain, common tokens of documents in use, squared rates."""
        def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            values = np.zeros((len(tried), width))
            for batch in source:
                chances = batch.column(1).flatten().to_numpy().reshape(-1, domains)
                sizes = batch.column(0).to_numpy()
                weighted = chances * sizes[:, None]
                for found, prices in zip(values, tried, strict=True):
                    rates = _rates(chances, prices)
                    found[:domains] += rates @ weighted
                    found[domains:-1] += (weighted[rates > 0].T @ chances[rates > 0]).ravel()
                    found[-1] += rates ** 2 @ sizes
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(values.size)), pa.array(values.ravel())], ["k", "x"])

        rows = members.select("n_tokens", "posterior").mapInArrow(batches, "k long, x double").groupBy("k").agg(F.sum("x").alias("x"))
        values = np.zeros(len(tried) * width)
        for row in rows.collect():
            values[row.k] = row.x
        return values.reshape(-1, width)

    prices = np.zeros(domains)
    state = sums([prices])[0]
    total = state[:domains].sum()
    if not total:
        return prices
    wanted, weights = shares * total, [c * total for c in CLOSENESS]
    near = weights.pop(0)
    steepest = np.linalg.norm(state[domains:-1].reshape(domains, domains), 2) + near  # all documents are in use

    def height(at: np.ndarray, found: np.ndarray) -> float:
        return found[-1] / 2 + wanted @ at + near / 2 * at @ at

    for _ in range(STEPS):
        missed = wanted - state[:domains]
        if np.abs(missed).sum() <= TOLERANCE * total:
            break
        if np.abs(missed + near * prices).sum() <= TOLERANCE * total:
            if not weights:
                break
            near = weights.pop(0)
        slope = missed + near * prices
        newton = np.linalg.solve(state[domains:-1].reshape(domains, domains) + near * np.eye(domains), slope)
        tried = [*(prices - size * newton for size in STEP_SIZES), prices - slope / steepest]
        prices, state = min(zip(tried, sums(tried), strict=True), key=lambda x: height(*x))
    return prices


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float] | None = None,
                   sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``docs`` with n_tokens, posterior, and ``rate``: how often to use each document, on average.

    With these rates the expected tokens of each domain have their target
    share of the corpus's tokens, as near as rates of zero or more allow.
    Domains without a target get none; targets of domains that aren't among the
    labels are left out, and the rest is scaled to one. If no target is left,
    all rates are one. A null or empty text has no tokens; its rate is that of
    its posterior and changes nothing.
    """
    model = fit_domains(docs, labelled, sample_docs)
    shares = np.array([(targets or TARGETS).get(d, 0.0) for d in model.domains])
    members = classify(docs.select("text"), model).select("n_tokens", "posterior")
    prices = fit_rates(staged(members, "mixing-members"), shares / shares.sum()) if shares.sum() > 0 else np.zeros(len(shares))
    charged = sum((F.col("posterior")[k] * float(x) for k, x in enumerate(prices)), F.lit(0.0))
    return classify(docs, model).withColumn("rate", F.greatest(F.lit(0.0), 1 - charged))


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) of the labels table."""
    return labels.select("doc_id", F.concat("quality", F.lit("-"), "toxic").alias("domain"))


def mixing_rates(spark: SparkSession, root: str) -> DataFrame:
    """Rates of all documents for the standard targets."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return mix_to_targets(docs, label_domains(read_table(spark, root, "labels"))).drop("text")
