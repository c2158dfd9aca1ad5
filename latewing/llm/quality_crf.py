"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like, what its neighbours look
like and how labels follow each other decide together; forward-backward sums
give each line's probability of being good, and the mean over the lines,
weighted by their length, describes the document. A logistic curve fitted on
labelled documents turns that into the probability that a reader would accept
it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a model is fitted on, at most. Scoring has no limits.
TRAINING_DOCUMENTS = 2500
TRAINING_STEPS = 80
RELABELLINGS = 2
RIDGE = 1e-3

UPPER, LETTER, SIGN = re.compile(r"[^\W\d_a-zß-öø-ÿ]"), re.compile(r"[^\W\d_]"), re.compile(r"[^\w\s.,;:'\"()?!-]")
ENDS = (".", "!", "?", '"', ":", ")")
LINE_FEATURES = 12


def line_features(line: str, seen: set[int]) -> list[float]:
    """What a line looks like, each number between 0 and about 1. ``seen`` collects the hashes of earlier lines."""
    words = line.split()
    n = max(1, len(words))
    chars = max(1, len(line))
    letters = max(1, len(LETTER.findall(line)))
    key = hash(line)
    repeated = float(bool(words) and key in seen)
    seen.add(key)
    return [
        1.0,
        min(1.0, n / 40),
        min(1.0, 5 / n) if words else 0.0,
        len(UPPER.findall(line)) / letters,
        min(1.0, 5 * len(SIGN.findall(line)) / chars),
        1 - len(set(words)) / n if words else 0.0,
        sum(map(str.__eq__, words, words[1:])) / n,
        min(1.0, 5 * line.count("|") / n),
        min(1.0, line.count("!") / n),
        sum(len(w) <= 3 for w in words) / n,
        float(line.rstrip().endswith(ENDS)),
        repeated,
    ]


def line_table(text: str | None) -> np.ndarray:
    """A row for each non-empty line of a text: its features, then its length."""
    lines = [line for line in (text or "").split("\n") if line.strip()] or [""]
    seen: set[int] = set()
    return np.array([[*line_features(line, seen), max(1, len(line))] for line in lines], float)


def with_neighbours(table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line, with those of the lines before and after, and the lines' lengths."""
    own = table[:, :LINE_FEATURES]
    around = np.zeros((len(own) + 2, LINE_FEATURES))
    around[1:-1] = own
    return np.hstack([own, around[:-2], around[2:]]), table[:, LINE_FEATURES]


def document_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features and lengths of the non-empty lines of a text."""
    return with_neighbours(line_table(text))


@dataclass
class Chain:
    """Weights of the field: ``emission`` for a good line, ``transition[a, b]`` for label b after a; and the curve."""

    emission: np.ndarray
    transition: np.ndarray
    slope: float = 1.0
    offset: float = 0.0


def _logaddexp2(a: np.ndarray) -> np.ndarray:
    return np.logaddexp(a[..., 0], a[..., 1])


def marginals(scores: np.ndarray, starts: np.ndarray, sizes: np.ndarray, transition: np.ndarray):
    """Forward-backward over many documents at once.

    ``scores`` holds a number for every line of every document, one after the
    other. Returns each line's probability of being good and the expected
    number of each transition.
    """
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    potential = np.stack([np.zeros(len(scores)), scores], 1)
    forward, backward = potential.copy(), np.zeros_like(potential)
    # Documents that reach line t come first, so each step takes a prefix of them.
    reach = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), "left")
    for t in range(1, len(reach)):
        at = starts[: reach[t]] + t
        forward[at] += _logaddexp2((forward[at - 1][:, :, None] + transition).transpose(0, 2, 1))
    for t in range(len(reach) - 1, 0, -1):
        at = starts[: reach[t]] + t
        backward[at - 1] = _logaddexp2(transition + (potential[at] + backward[at])[:, None, :])
    total = _logaddexp2(forward[starts + sizes - 1])
    each = np.empty(len(scores))
    each[np.concatenate([np.arange(s, s + n) for s, n in zip(starts, sizes)])] = np.repeat(total, sizes)
    good = np.exp(forward[:, 1] + backward[:, 1] - each)
    later = np.ones(len(scores), bool)
    later[starts] = False
    at = np.flatnonzero(later)
    pairs = forward[at - 1][:, :, None] + transition + (potential[at] + backward[at])[:, None, :]
    return good, np.exp(pairs - each[at][:, None, None]).sum(0)


def _stack(documents: list[tuple[np.ndarray, np.ndarray]]):
    sizes = np.array([len(n) for _, n in documents], int)
    return np.vstack([x for x, _ in documents]), np.concatenate([n for _, n in documents]), np.cumsum(sizes) - sizes, sizes


def good_shares(chain: Chain, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Length-weighted mean of the lines' probabilities of being good, per document."""
    features, lengths, starts, sizes = _stack(documents)
    good, _ = marginals(features @ chain.emission, starts, sizes, chain.transition)
    return np.add.reduceat(good * lengths, starts) / np.add.reduceat(lengths, starts)


def scores(chain: Chain, documents: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Probability, per document, that its quality is good."""
    return 1 / (1 + np.exp(-(chain.slope * good_shares(chain, documents) + chain.offset)))


def _fit_field(features, labels, weights, starts, sizes, chain: Chain) -> None:
    """Climb the likelihood of the line labels by gradient steps with a step size per weight (Adam)."""
    later = np.ones(len(labels), bool)
    later[starts] = False
    at = np.flatnonzero(later)
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[at - 1], labels[at]), 1.0)
    mean, square = np.zeros(features.shape[1] + 4), np.zeros(features.shape[1] + 4)
    for step in range(1, TRAINING_STEPS + 1):
        good, pairs = marginals(features @ chain.emission, starts, sizes, chain.transition)
        slope = np.concatenate([features.T @ (weights * (labels - good)), (seen - pairs).ravel()]) / len(labels)
        slope -= RIDGE * np.concatenate([chain.emission, chain.transition.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        move = 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        chain.emission += move[:-4]
        chain.transition += move[-4:].reshape(2, 2)


def fit(texts: list[str | None], labels: list[int]) -> Chain:
    """Fit the field and the curve on whole documents labelled 1 (good) or 0."""
    return fit_features([document_features(t) for t in texts], labels)


def fit_features(documents: list[tuple[np.ndarray, np.ndarray]], labels: list[int]) -> Chain:
    """Fit the field and the curve on the features of documents labelled 1 (good) or 0.

    Lines start with the label of their document. A bad document may have
    good lines, so after a first fit those that look good are relabelled and
    the field is fitted again. Without documents of both labels every score is
    the share of good ones (0.5 for none).
    """
    width = 3 * LINE_FEATURES
    chain = Chain(np.zeros(width), np.zeros((2, 2)))
    y = np.array(labels, int)
    if len(set(labels)) < 2:
        share = float(np.clip(y.mean(), 0.01, 0.99)) if len(y) else 0.5
        chain.slope, chain.offset = 0.0, float(np.log(share / (1 - share)))
        return chain
    features, _, starts, sizes = _stack(documents)
    of_document = np.repeat(y, sizes)
    line_labels = of_document.copy()
    for _ in range(1 + RELABELLINGS):
        _fit_field(features, line_labels, np.ones(len(line_labels)), starts, sizes, chain)
        good, _ = marginals(features @ chain.emission, starts, sizes, chain.transition)
        line_labels = np.where(of_document == 1, 1, (good > 0.5).astype(int))
    share = good_shares(chain, documents)
    # Newton steps for the two numbers of the curve.
    design, curve = np.stack([share, np.ones(len(y))], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ curve))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        curve += np.linalg.solve(hessian, design.T @ (y - p) - 1e-2 * curve)
    chain.slope, chain.offset = float(curve[0]), float(curve[1])
    return chain


def train(
    docs: DataFrame,
    labels: DataFrame,
    limit: int = TRAINING_DOCUMENTS,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> Chain:
    """Fit a model on at most ``limit`` of the labelled documents, chosen by a hash of their ids.

    Labels other than 0 and 1 are ignored, and so are labelled ids without a document.
    Texts are read whole, in Spark tasks; only the features of their lines are collected.
    """
    chosen = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    chosen = chosen.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "_label").limit(limit)

    @F.pandas_udf("binary")
    def lines(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: line_table(text).tobytes())

    rows = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
    rows = rows.select("_id", "_label", lines(F.col(text_col).cast("string")).alias("_lines"))
    # Repeated ids bring more documents than labels; the hash decides again, so that none has a better chance.
    rows = rows.orderBy(F.xxhash64("_id", "_lines"), "_id", "_label").limit(limit).collect()
    rows.sort(key=lambda r: (r["_id"], r["_label"], r["_lines"]))
    tables = [np.frombuffer(r["_lines"]).reshape(-1, LINE_FEATURES + 1) for r in rows]
    return fit_features([with_neighbours(t) for t in tables], [r["_label"] for r in rows])


def quality_score(chain: Chain, text: Column) -> Column:
    """Probability that a text is good; a null text is scored like an empty one."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = []
            for at in range(0, len(batch), 500):
                parts.append(scores(chain, [document_features(t) for t in batch[at : at + 500]]))
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(text.cast("string"))
