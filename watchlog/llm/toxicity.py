"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

A linear model over short byte sequences is trained with the non-negative
positive-unlabelled risk: the unlabelled texts stand for the non-toxic ones after the
share of toxic texts among them, the class prior, has been subtracted, and the corrected
part of the risk is kept from falling below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import text_columns
from .words import blocks, mix

#: Length in bytes of the sequences, and the number of hash slots that they fall into.
SEQUENCE_BYTES = 7
SLOT_BITS = 22
#: Sequences that the model weighs, at most.
FEATURES = 1_000
#: Occurrences of a sequence that count in a text. A clean text may quote a word once, a toxic one repeats its like.
OCCURRENCES = 3
#: Texts are scored in windows of this many bytes, each half a window after the last, and are as toxic as the most toxic one.
WINDOW_BYTES = 16_000


@dataclass(frozen=True)
class ToxicityModel:
    slots: np.ndarray  #: hash slots of the weighed sequences
    weights: np.ndarray
    offset: float

    def score(self, texts: list[str | None]) -> list[float]:
        """Scores near 1 for toxic texts; null counts as empty."""
        column = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
        column[self.slots] = np.arange(len(self.slots))
        sums = [max(piece @ self.weights for piece in _windows(text, column, len(self.slots))) for block in blocks(texts) for text in block]
        return (1 / (1 + np.exp(-np.clip(np.array(sums) + self.offset, -30, 30)))).tolist()


def fit_toxicity_model(toxic: list[str], other: list[str], prior: float) -> ToxicityModel:
    """A model from confirmed toxic texts, unlabelled texts and the share of toxic ones among these.

    Without texts of both kinds every score is the prior.
    """
    prior = min(max(prior, 1e-3), 0.999)
    flat = ToxicityModel(np.zeros(0, dtype=np.int64), np.zeros(0), float(np.log(prior / (1 - prior))))
    if not toxic or not other:
        return flat
    means = [_mean_occurrences(texts) for texts in (toxic, other)]
    lift = means[0] / np.maximum(means[1], 1 / len(other))
    # A sequence that only toxic texts hold is 1 / prior times as frequent among them.
    # Of the many others some are frequent by chance, but not by six standard deviations.
    by_chance = means[1] * len(toxic)
    surplus = (means[0] * len(toxic) - by_chance) / np.sqrt(by_chance + 1)
    telling = np.flatnonzero((surplus >= 6) & (lift >= max(1.2, 0.5 / prior)))
    slots = np.sort(telling[np.argsort(-means[0][telling], kind="stable")][:FEATURES])
    if not len(slots):
        return flat
    column = np.full(1 << SLOT_BITS, -1, dtype=np.int32)
    column[slots] = np.arange(len(slots))
    matrices = [np.array([_frequencies(t, column, len(slots)) for b in blocks(texts) for t in b]) for texts in (toxic, other)]
    weights, offset = _train(*matrices, prior)
    return ToxicityModel(slots, weights, offset)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Documents with ``score`` (0 to 1, high for toxic text) and ``predicted`` (1 from the threshold on).

    Whole texts are scored; an empty or null text holds nothing toxic. Existing columns of
    these names are replaced.
    """

    def compute(texts: list) -> dict[str, list]:
        return {"score": model.score(texts)}

    scored = text_columns(documents, text, {"score": "double"}, compute)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _slots(text: bytes) -> np.ndarray:
    """The hash slot of the sequence that begins at each byte of a text."""
    padded = b" " + text + b" " * 8
    eights = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
    return (mix(eights & np.uint64((1 << 8 * SEQUENCE_BYTES) - 1)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _frequencies(text: bytes, column: np.ndarray, features: int) -> np.ndarray:
    """Occurrences of each weighed sequence, less the longer the text is."""
    return _weighed(column[_slots(text)], len(text), features)


def _windows(text: bytes, column: np.ndarray, features: int) -> list[np.ndarray]:
    """The frequencies in each window of a text, so that a long text is not held clean for its length."""
    found, step = column[_slots(text)], WINDOW_BYTES // 2
    starts = range(0, max(1, len(text) - step), step)
    return [_weighed(found[i : i + WINDOW_BYTES], min(WINDOW_BYTES, len(text) - i), features) for i in starts]


def _weighed(found: np.ndarray, size: float, features: int) -> np.ndarray:
    occurrences = np.minimum(np.bincount(found[found >= 0], minlength=features), OCCURRENCES)
    return (occurrences / np.sqrt(1 + size / 1000)).astype(np.float32)


def _mean_occurrences(texts: list[str]) -> np.ndarray:
    """Per slot, how often a text holds it on average."""
    counts = np.zeros(1 << SLOT_BITS)
    for block in blocks(texts):
        for text in block:
            slots, occurrences = np.unique(_slots(text), return_counts=True)
            counts[slots] += np.minimum(occurrences, OCCURRENCES)
    return counts / len(texts)


def _train(toxic: np.ndarray, other: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and offset that make the non-negative positive-unlabelled logistic risk small (Adam, full batches)."""
    beta = np.zeros(toxic.shape[1] + 1)
    beta[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(beta), np.zeros_like(beta)

    # The loss as toxic has the gradient of the loss as not toxic less the mean text.
    mean_toxic = np.append(toxic.mean(axis=0, dtype=np.float64), 1.0)

    def as_clean(x: np.ndarray) -> tuple[float, np.ndarray]:
        """Loss and gradient of texts taken as not toxic."""
        z = x @ beta[:-1].astype(x.dtype) + beta[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return float(np.logaddexp(0, z).mean()), np.append(p.astype(x.dtype) @ x, p.sum()) / len(x)

    for step in range(1, steps + 1):
        toxic_loss, toxic_as_clean = as_clean(toxic)
        other_loss, other_as_clean = as_clean(other)
        clean = other_as_clean - prior * toxic_as_clean
        # Below zero the estimate has been fitted too far: step back along it.
        gradient = prior * (toxic_as_clean - mean_toxic) + clean if other_loss - prior * toxic_loss >= 0 else -clean
        gradient[:-1] += decay * beta[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        beta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return beta[:-1], float(beta[-1])
