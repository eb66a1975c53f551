"""Toxicity scores from positive and unlabelled documents.

Only confirmed toxic documents are certain; all other text is a mixture.  The
classifier minimises the non-negative positive-unlabelled risk: the loss on
unlabelled text counted as clean, less the part that the share of toxic text
(the class prior) says must come from toxic documents, never below zero.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.arrow import map_texts
from hirelens.session import ship_package
from hirelens.sources.sinks import stored

WORDS = re.compile(r"[^\W\d_]+")
#: Word beginnings of these lengths stand for all inflections of a word.
STEMS = (4, 5, 6)
#: Standard deviations by which a feature must be commoner in toxic than in other documents.
MIN_LIFT = 4.0
#: Distinct words a task remembers before it starts afresh; bounds memory, never results.
REMEMBERED = 500_000


def word_features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


@dataclass
class ToxicityModel:
    """Weights of the chosen words and word beginnings, and the bias."""

    weights: dict[str, float]
    bias: float

    def scorer(self):
        """A function from a text to its score between 0 and 1."""
        weights = self.weights

        class Known(dict):
            def __missing__(self, word: str) -> tuple[str, ...]:
                if len(self) >= REMEMBERED:
                    self.clear()
                self[word] = found = tuple(f for f in word_features(word) if f in weights)
                return found

        known = Known()

        def score(text: str | None) -> float:
            found: set[str] = set()
            for features in filter(None, map(known.__getitem__, WORDS.findall((text or "").lower()))):
                found.update(features)
            z = self.bias + sum(weights[f] for f in sorted(found))
            return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

        return score


def fit_pu(
    x: np.ndarray, positive: np.ndarray, prior: float, steps: int = 300, rate: float = 0.1, ridge: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative positive-unlabelled risk with the sigmoid loss.

    ``x`` has a row per document; ``positive`` marks the confirmed ones, the
    others are unlabelled.  Where the corrected clean risk falls below zero,
    the step goes back up that part alone, which keeps the classifier from
    fitting the unlabelled sample by heart.
    """
    xp, xu = x[positive], x[~positive]
    w, b = np.zeros(x.shape[1], np.float32), np.float32(0)
    mean, square = np.zeros(x.shape[1] + 1, np.float32), np.zeros(x.shape[1] + 1, np.float32)
    for t in range(1, steps + 1):
        sp, su = (1 / (1 + np.exp(-np.clip(m @ w + b, -30, 30))) for m in (xp, xu))
        clean_risk = su.mean() - prior * sp.mean()  # the sigmoid loss of calling a text clean is its score
        dp, du = sp * (1 - sp) / len(sp), su * (1 - su) / max(1, len(su))
        if clean_risk >= 0:
            gp, gu = -2 * prior * dp, du
        else:
            gp, gu = prior * dp, -du
        grad = np.append(xp.T @ gp + xu.T @ gu + ridge * w, gp.sum() + gu.sum())
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        step = rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
        w, b = w - step[:-1], b - step[-1]
    return w, float(b)


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", toxic_col: str = "toxic",
    max_positive: int = 2000, max_unlabelled: int = 6000, max_features: int = 1024,
) -> ToxicityModel:
    """Train on the documents named in ``labels``.

    Confirmed toxic documents are the positives; a sample of all documents in
    ``labels``, their marks unread, is the unlabelled text.  Both samples are
    bounded (``max_positive``, ``max_unlabelled``) and drawn by a hash of the
    id.  The class prior is the share of toxic marks.  With no positives or no
    documents every score is 0 (a bias of -30).
    """
    ship_package(docs.sparkSession)
    marks = labels.select(F.col(id_col).alias("_id"), (F.col(toxic_col) == 1).alias("_toxic")).dropna()
    total, toxic = marks.agg(F.count(F.lit(1)), F.count_if("_toxic")).first()
    if not toxic:
        return ToxicityModel({}, -30.0)

    def sample(df: DataFrame, n: int, positive: bool) -> DataFrame:
        return df.orderBy(F.xxhash64("_id", F.lit(positive)), "_id").limit(n).select("_id", F.lit(positive).alias("_positive"))

    chosen = sample(marks.filter("_toxic"), max_positive, True).union(sample(marks, max_unlabelled, False))
    texts = stored(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(chosen, "_id"), "toxicity-sample")

    def features(chosen: dict[str, int] | None):
        def found(text):
            every = {f for word in set(WORDS.findall((text or "").lower())) for f in word_features(word)}
            return sorted(every if chosen is None else every & chosen.keys())

        return F.udf(found, "array<string>", useArrow=True)

    n_pos, n_un = texts.agg(F.count_if("_positive"), F.count_if(~F.col("_positive"))).first()
    if not n_pos:
        return ToxicityModel({}, -30.0)
    in_pos, in_un = F.count_if("_positive"), F.count_if(~F.col("_positive"))
    usual = (in_un + 1) / (n_un + 1)
    lift = (in_pos / n_pos - usual) / F.sqrt(usual / n_pos)  # in standard deviations
    best = (
        texts.select("_positive", F.explode(features(None)("_text")).alias("feature"))
        .groupBy("feature").agg(in_pos.alias("n"), lift.alias("lift")).filter((F.col("n") >= max(2, n_pos // 400)) & (F.col("lift") >= MIN_LIFT))
        .orderBy(F.desc("lift"), "feature").limit(max_features).collect()
    )
    column = {r["feature"]: k for k, r in enumerate(best)}
    rows = texts.select("_positive", features(column)("_text").alias("f")).toArrow()
    positive = np.array(rows.column("_positive").to_pylist(), bool)
    x = np.zeros((len(positive), len(column)), np.float32)
    for row, found in zip(x, rows.column("f").to_pylist(), strict=True):
        row[[column[f] for f in found]] = 1
    w, b = fit_pu(x, positive, toxic / total)
    return ToxicityModel({f: float(v) for f, v in zip(column, w, strict=True)}, b)


def score_documents(
    docs: DataFrame, model: ToxicityModel, keys: list[str], text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """The ``keys`` columns, ``score`` and ``predicted`` (1 from ``threshold`` on) for every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        score = shared.value.scorer()

        def apply(texts):
            scores = [score(t) for t in texts]
            return scores, [int(s >= threshold) for s in scores]

        return apply

    return map_texts(docs, text_col, keys, [("score", "double"), ("predicted", "int")], start)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id, that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0
