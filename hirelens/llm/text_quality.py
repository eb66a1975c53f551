"""Document quality by a classifier over learned word and subword vectors.

Every word and every character n-gram of a word has a vector in a hashed table.
A document is the mean of the vectors of all its words' features, and a softmax
over that mean gives the class.  Vectors and output weights are learned
together by stochastic gradient descent, one document at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.arrow import map_texts
from hirelens.sources.sinks import stored

#: Rows of the vector table; features that share one are told apart by their company.
BUCKETS = 1 << 17
SIZE = 16
#: Lengths of the character n-grams, counted with a mark at both ends of the word.
GRAMS = (3, 4)
#: The feature of a word that repeats the one before it.
REPEAT = crc32(b"the word before") % BUCKETS
#: Distinct words a task remembers before it starts afresh; bounds memory, never results.
REMEMBERED = 300_000


def word_features(word: str) -> list[int]:
    """The table rows of a word and of its character n-grams."""
    marked = f"<{word}>"
    found = [marked, *(marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1))]
    return [crc32(f.encode("utf-8", "surrogatepass")) % BUCKETS for f in found]


def repeats(words: list[str]) -> int:
    return sum(map(eq, words, words[1:]))


def bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of a text and how often each occurs."""
    words = (text or "").split()
    known: dict[str, list[int]] = {}
    found = [REPEAT] * repeats(words)
    for word in words:
        found += known.get(word) or known.setdefault(word, word_features(word))
    return np.unique(np.array(found, np.int32), return_counts=True)


def fit_vectors(
    bags: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, steps: int = 30_000, rate: float = 0.5, seed: int = 1
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature vectors, output weights and biases after ``steps`` documents, in passes over all, with a falling learning rate."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    weights, bias = np.zeros((2, SIZE), np.float32), np.zeros(2, np.float32)
    for step in range(steps):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        k = order[step % len(bags)]
        features, counts = bags[k]
        share = (counts / max(1, counts.sum())).astype(np.float32)
        mean = share @ vectors[features]
        z = weights @ mean + bias
        wrong = np.exp(z - z.max())
        wrong /= wrong.sum()
        wrong[classes[k]] -= 1  # the gradient of the softmax loss
        wrong *= np.float32(rate * (1 - step / steps))
        back = wrong @ weights
        weights -= np.outer(wrong, mean)
        bias -= wrong
        vectors[features] -= np.outer(share, back)
    return vectors, weights, bias


@dataclass
class QualityModel:
    """What each feature adds to the evidence for class 1, and where the evidence starts."""

    evidence: np.ndarray
    bias: float

    def scorer(self):
        """A function from a text to the probability of class 1."""
        evidence = self.evidence

        class Known(dict):
            def __missing__(self, word: str) -> complex:
                if len(self) >= REMEMBERED:
                    self.clear()
                features = word_features(word)
                # Evidence and number of features in one value, so that a text is one sum.
                self[word] = found = complex(evidence[features].sum(), len(features))
                return found

        known, again = Known(), complex(evidence[REPEAT], 1)

        def score(text: str | None) -> float:
            words = (text or "").split()
            total = sum(map(known.__getitem__, words), repeats(words) * again)
            return float(1 / (1 + np.exp(-np.clip(self.bias + total.real / max(1.0, total.imag), -30, 30))))

        return score


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", max_documents: int = 6000
) -> QualityModel:
    """Train on whole texts of at most ``max_documents`` labelled documents, drawn by a hash of the id.

    Labels other than 0 and 1 and rows without an id are left out.  Without
    any labelled document every score is 0.5.
    """
    marks = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_class")).filter("_class in (0, 1)").dropna()
    chosen = marks.orderBy(F.xxhash64("_id"), "_id", "_class").limit(max_documents)
    # At most max_documents rows, so the texts stay where they are.
    texts = stored(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id"), "quality-sample")

    def start():
        def apply(texts):
            found = [bag(t) for t in texts]
            return [f for f, _ in found], [n for _, n in found]

        return apply

    rows = map_texts(texts, "_text", ["_id", "_class"], [("features", "array<int>"), ("counts", "array<int>")], start).toArrow().sort_by("_id")
    if not rows.num_rows:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    columns = [[x.values.to_numpy() for x in rows.column(c)] for c in ("features", "counts")]
    vectors, weights, bias = fit_vectors(list(zip(*columns, strict=True)), rows.column("_class").to_numpy())
    return QualityModel(vectors @ (weights[1] - weights[0]), float(bias[1] - bias[0]))


def score_documents(docs: DataFrame, model: QualityModel, keys: list[str], text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The ``keys`` columns, ``score`` and ``predicted`` (1 from ``threshold`` on) for every whole text.

    Null and empty texts have no features; the model's bias alone scores them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        score = shared.value.scorer()

        def apply(texts):
            scores = [score(t) for t in texts]
            return scores, [int(s >= threshold) for s in scores]

        return apply

    return map_texts(docs, text_col, keys, [("score", "double"), ("predicted", "int")], start)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, by a checksum of the id, that training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1
