"""Toxic spans and document scores from a linear-chain conditional random field.

Labels name toxic documents, not words. The words of the labelled documents are
tagged first: in a toxic document, those whose spelling is far more common in
toxic than in clean documents. The field learns these tags from each word's
spelling and its neighbours' tags. Forward-backward then gives every word of
every text its probability of being toxic; a document's score is calibrated on
how many toxic words it is expected to have and on the surest of them.
"""

from __future__ import annotations

import re
import string
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_DOCUMENTS = 1000  # of each label; only training samples, scoring reads everything
MAX_TRAINING_CHARS = 20_000  # longer documents are not used for training
_FEATURES = 1 << 18
_PREFIXES = (0, *range(3, 9))
_CHAIN = 256  # words of a training text that are tagged together
_STEPS = 40
_CHANCE = 1.0  # how many spellings may mark toxic words by mere chance
_MAX_WORDS = 2_000_000  # tagged at once
_WORD = re.compile(r"\S+")

SCORES = "doc_id long, score double, spans array<struct<start:int,end:int,score:double>>"


def _features(word: str) -> list[int]:
    """Hashed spellings of a word: itself and its beginnings, also the empty one, without case or outer punctuation."""
    word = word.strip(string.punctuation).lower()
    spellings = [f"={word}", *(word[:n] for n in _PREFIXES if n <= len(word))]
    return [zlib.crc32(s.encode("utf-8", "replace")) % (_FEATURES - 1) + 1 for s in spellings]


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def forward_backward(emission: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of the toxic tag from the left (with the word itself) and from the right (without it).

    ``emission`` holds the chains one after another, ``moves[i, j]`` the weight
    of tag j after tag i. All chains advance together, one word at a time.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    left, right = np.array(emission, np.float64), np.zeros(len(emission))
    steps = np.searchsorted(-lengths[order], -np.arange(int(lengths.max(initial=0))), side="left")
    m = np.exp(moves)
    for t in range(1, len(steps)):
        at = starts[:steps[t]] + t
        odds = np.exp(np.clip(left[at - 1], -40, 40))
        left[at] += np.log((odds * m[1, 1] + m[0, 1]) / (odds * m[1, 0] + m[0, 0]))
    for t in range(len(steps) - 1, 0, -1):
        at = starts[:steps[t]] + t
        odds = np.exp(np.clip(right[at] + emission[at], -40, 40))
        right[at - 1] = np.log((odds * m[1, 1] + m[1, 0]) / (odds * m[0, 1] + m[0, 0]))
    return left, right


def _summary(odds: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per text: a constant, the logarithm of its expected toxic words, and its surest word."""
    p = _sigmoid(odds)
    starts = np.cumsum(lengths) - lengths
    filled = lengths > 0
    total, surest = np.zeros(len(lengths)), np.zeros(len(lengths))
    if filled.any():
        total[filled] = np.add.reduceat(p, starts[filled])
        surest[filled] = np.maximum.reduceat(p, starts[filled])
    return np.stack([np.ones(len(lengths)), np.log(total + 1e-3), surest], 1)


@dataclass
class ToxicityModel:
    """Weights of spellings, of tag sequences and of the document score."""

    spelling: np.ndarray
    moves: np.ndarray
    document: np.ndarray

    def tag(self, emission: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log odds of every word being toxic."""
        left, right = forward_backward(emission, lengths, self.moves)
        return left + right

    def emission(self, word: str) -> float:
        return float(self.spelling[_features(word)].sum())


def _marks(features: np.ndarray, word: np.ndarray, document: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Words with a spelling that so many toxic and so few clean documents have that chance can't explain it."""
    pairs = np.unique(word * len(toxic) + document)
    seen = np.unique(features[pairs // len(toxic)].astype(np.int64) * len(toxic) + (pairs % len(toxic))[:, None])
    feature, label = seen // len(toxic), toxic[seen % len(toxic)]
    bad, good = (np.bincount(feature[label == kind], minlength=_FEATURES) for kind in (True, False))
    usual, share = toxic.mean(), bad / np.maximum(bad + good, 1)
    evidence = bad * np.log(np.maximum(share, 1e-9) / usual) + good * np.log(np.maximum(1 - share, 1e-9) / (1 - usual))
    marks = (share > (1 + usual) / 2) & (evidence > np.log(np.count_nonzero(bad + good) / _CHANCE))
    marks[0] = False
    return marks[features].any(1)


def train(texts: list[str], toxic: np.ndarray, weights: np.ndarray) -> ToxicityModel:
    """Fit the field and the document score to labelled texts; ``weights`` says how many documents each stands for."""
    width = len(_PREFIXES) + 1
    vocabulary: dict[str, int] = {}
    word, lengths = [], []
    for text in texts:
        words = text.split()
        lengths.append(len(words))
        word += [vocabulary.setdefault(w, len(vocabulary)) for w in words]
    lengths, toxic = np.array(lengths, np.int64), np.asarray(toxic, bool)
    spelling, moves = np.zeros(_FEATURES), np.zeros((2, 2))
    if not word or toxic.all() or not toxic.any():  # nothing to tell apart: every text gets the usual share
        share = np.clip(np.average(toxic, weights=weights) if len(toxic) else 0, 1e-3, 1 - 1e-3)
        return ToxicityModel(spelling, moves, np.array([np.log(share / (1 - share)), 0, 0]))
    word = np.array(word, np.int64)
    features = np.array([(_features(w) + [0] * width)[:width] for w in vocabulary])
    document = np.repeat(np.arange(len(texts)), lengths)
    tags = (toxic[document] & _marks(features, word, document, toxic)[word]).astype(int)
    within = np.arange(len(word)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    starts = np.flatnonzero(within % _CHAIN == 0)
    chains = np.diff(np.append(starts, len(word)))
    follows = np.ones(len(word), bool)
    follows[starts] = False
    after = np.flatnonzero(follows)
    pairs = np.bincount(2 * tags[after - 1] + tags[after], minlength=4)
    used, features = np.unique(features, return_inverse=True)
    features = features.reshape(-1, width)
    w, first, second = np.zeros(len(used) + 4), 0.0, 0.0
    for step in range(1, _STEPS + 1):
        moves = w[-4:].reshape(2, 2)
        emission = w[features].sum(1)[word]
        left, right = forward_backward(emission, chains, moves)
        error = _sigmoid(left + right) - tags
        ahead = (emission + right)[after]
        joint = np.stack([moves[i, j] + i * left[after - 1] + j * ahead for i in (0, 1) for j in (0, 1)])
        joint = np.exp(joint - joint.max(0))
        expected = (joint / joint.sum(0)).sum(1)
        slope = np.bincount(features.ravel(), np.repeat(np.bincount(word, error), width), len(used) + 4)
        slope[-4:] = expected - pairs
        slope += 0.1 * w
        if used[0] == 0:
            slope[0] = 0  # stands for no spelling
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        w = w - 0.3 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    spelling[used] = w[:-4]
    model = ToxicityModel(spelling, w[-4:].reshape(2, 2), np.zeros(3))
    summary = _summary(model.tag(spelling[used][features].sum(1)[word], lengths), lengths)
    for _ in range(25):  # Newton steps of a small logistic regression
        p = _sigmoid(summary @ model.document)
        curve = (summary * (weights * p * (1 - p))[:, None]).T @ summary + 0.1 * np.eye(3)
        model.document = model.document + np.linalg.solve(
            curve, summary.T @ (weights * (toxic - p)) - 0.1 * model.document)
    return model


def fit(docs: DataFrame, labels: DataFrame, most: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) name.

    At most ``most`` documents of each label are picked by the hash of their id,
    so only that short list meets the texts.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    picked = [labels.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
              for label in (0, 1)]
    rows = (docs.select("doc_id", "text").where(F.length("text") <= MAX_TRAINING_CHARS)
            .join(F.broadcast(picked[0].union(picked[1])), "doc_id").collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    toxic = np.array([r["toxic"] for r in rows], int)
    weights = np.array([counts[t] / (toxic == t).sum() for t in toxic])
    return train([r["text"] for r in rows], toxic, weights / weights.mean() if len(rows) else weights)


class _Emissions(dict):
    def __init__(self, model: ToxicityModel):
        super().__init__()
        self._model = model

    def __missing__(self, word: str) -> float:
        value = self._model.emission(word)
        if len(self) < 500_000:
            self[word] = value
        return value


@lru_cache(maxsize=1)
def _emissions(key: int, spelling: bytes) -> _Emissions:
    return _Emissions(ToxicityModel(np.frombuffer(spelling, np.float32), None, None))


def _spans(text: str, odds: np.ndarray) -> list[dict]:
    """Runs of words that are likelier toxic than not, as character offsets with their surest word's probability."""
    spans, before = [], False
    for word, o in zip(_WORD.finditer(text), odds):
        if o >= 0:
            p = float(_sigmoid(o))
            if before:
                spans[-1] |= {"end": word.end(), "score": max(p, spans[-1]["score"])}
            else:
                spans.append({"start": word.start(), "end": word.end(), "score": p})
        before = o >= 0
    return spans


def _scorer(model: ToxicityModel):
    """A function from texts to their scores and toxic spans, to run in a task."""
    spelling, moves, document = model.spelling.astype(np.float32).tobytes(), model.moves, model.document
    key = zlib.crc32(spelling)

    def run(texts: pa.Array) -> tuple[np.ndarray, list[list[dict]]]:
        emissions, tagger = _emissions(key, spelling), ToxicityModel(None, moves, document)
        scores, spans, at = [], [], 0
        while at < len(texts):
            weights, lengths, first, size = [], [], at, 0
            while at < len(texts) and size < _MAX_WORDS:
                words = (texts[at].as_py() or "").split()
                weights.append(np.fromiter(map(emissions.__getitem__, words), np.float64, len(words)))
                lengths.append(len(words))
                size += len(words)
                at += 1
            lengths = np.array(lengths, np.int64)
            odds = tagger.tag(np.concatenate(weights), lengths)
            scores.append(_sigmoid(_summary(odds, lengths) @ document))
            for i, (n, end) in enumerate(zip(lengths.tolist(), np.cumsum(lengths).tolist())):
                own = odds[end - n:end]
                spans.append(_spans(texts[first + i].as_py(), own) if n and own.max() >= 0 else [])
        return np.concatenate(scores) if scores else np.zeros(0), spans

    return run


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, spans) for every row of ``docs`` (doc_id, text).

    ``score`` is the probability that the document is toxic, ``spans`` the
    character offsets of its toxic words. Null and empty texts have no toxic
    words and get the score that goes with that. Repeated rows each give a row,
    and columns other than text take no part.
    """
    scorer = _scorer(model)

    def run(batches):
        for batch in batches:
            scores, spans = scorer(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(spans, pa.list_(pa.struct(
                [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))],
                names=["doc_id", "score", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, SCORES)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``docs`` with all its columns, without the rows whose text scores ``threshold`` or more."""
    scorer, text = _scorer(model), docs.columns.index("text")

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array(scorer(batch.column(text))[0] < threshold))

    return docs.mapInArrow(run, docs.schema)
