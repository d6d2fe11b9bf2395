"""Text quality scored by how well good and bad examples help to compress a text.

Two zstandard dictionaries are built from labelled texts, one from the good and one from
the bad ones. A text that compresses better with the good dictionary resembles the good
examples. The difference between both compressed sizes, divided by the text's length, is
turned into a score from 0 to 1 by a logistic curve fitted on labelled texts that are in
neither dictionary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import text_columns

#: Bytes compressed at a time. A text is scored over all its pieces, so its length does not
#: matter and a long text's own repetition does not hide what the dictionaries tell.
PIECE_BYTES = 2_000
#: Bytes of example text in each dictionary, at most, and of each text in it, at least.
DICTIONARY_BYTES, EXAMPLE_BYTES = 110_000, 200


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    slope: float
    offset: float

    def score(self, texts: list[str | None]) -> list[float]:
        """The scores of texts, near 1 for good ones; null counts as empty."""
        gains = _gains(texts, self.good, self.bad)
        return (1 / (1 + np.exp(-np.clip(self.slope * gains + self.offset, -30, 30)))).tolist()


def fit_quality_model(good: list[str], bad: list[str]) -> QualityModel:
    """A model from texts labelled good and texts labelled bad. Without both, every text scores alike."""
    if not good or not bad:
        return QualityModel(b"", b"", 0.0, 30.0 if good else -30.0 if bad else 0.0)
    # The dictionaries take as many texts as fit, half of them at most; the others fit the curve. A single text has to do for both.
    examples = {1: good, 0: bad}
    taken = {v: max(1, min(len(t) // 2, DICTIONARY_BYTES // (EXAMPLE_BYTES + 1))) for v, t in examples.items()}
    made = [_dictionary(examples[v][: taken[v]]) for v in (1, 0)]
    held = {v: t[taken[v] :] or t for v, t in examples.items()}
    gains = _gains(held[0] + held[1], *made)
    slope, offset = _logistic_curve(gains, np.repeat([0.0, 1.0], [len(held[0]), len(held[1])]))
    return QualityModel(*made, slope, offset)


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Documents with ``score`` (0 to 1, high for good text) and ``predicted`` (1 from the threshold on).

    Whole texts are scored. An empty or null text has no size difference and gets the
    score of that. Existing columns of these names are replaced.
    """

    def compute(texts: list) -> dict[str, list]:
        return {"score": model.score(texts)}

    scored = text_columns(documents, text, {"score": "double"}, compute)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _pieces(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A piece from the middle of each text, longer ones if the texts are few."""
    share = max(EXAMPLE_BYTES, DICTIONARY_BYTES // len(texts) - 1)
    pieces = []
    for text in texts:
        data = text.encode("utf-8", "surrogatepass")
        middle = max(0, (len(data) - share) // 2)
        pieces.append(data[middle : middle + share])
    return b"\n".join(pieces)


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if not dictionary:
        return zstandard.ZstdCompressor(level=1)
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(level=3)
    return zstandard.ZstdCompressor(dict_data=data, level=3, write_content_size=False, write_checksum=False)


def _gains(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """Per text, the bytes that the good dictionary saves over the bad one, per byte of text."""
    with_good, with_bad = _compressor(good), _compressor(bad)
    gains = np.zeros(len(texts))
    for i, text in enumerate(texts):
        size = saved = 0
        for piece in _pieces(text):
            size += len(piece)
            saved += len(with_bad.compress(piece)) - len(with_good.compress(piece))
        gains[i] = saved / max(1, size)
    return gains


def _logistic_curve(x: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits the labels best, both labels weighing alike."""
    scale = float(np.std(x)) or 1.0
    z = x / scale
    weights = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    design = np.column_stack((z, np.ones_like(z)))
    beta = np.zeros(2)
    ridge = np.diag([1e-3, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weights * (p - labels)) + ridge @ beta
        curvature = (design * (weights * np.maximum(p * (1 - p), 1e-9))[:, None]).T @ design + ridge
        step = np.linalg.solve(curvature, gradient)
        beta -= step
        if math.hypot(*step) < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1])
