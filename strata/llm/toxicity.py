"""Toxicity scores from a bidirectional gated recurrent network over words and characters.

Each word enters the network as evidence: how much more often the word, its beginnings and
its character n-grams occur in toxic than in clean labelled texts. A long word, such as a
sentence written without spaces, enters in several pieces, which together hold all of its
n-grams. Two gated recurrent layers read a window of words in both directions, attention
pools their states, and the pooled state gives the window's score. A text is as toxic as the
worst of its overlapping windows. The network is trained here, in numpy, on a bounded sample
of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import sample_per_class, utf8_parts

BUCKETS = 1 << 18
GRAM, GRAMS = 5, 12  # bytes of an n-gram, n-grams of a word or piece
EVIDENCE = 6
MARKS = ".,;:!?#*$%&|<>\"'()[]{}-_~/\\"
WINDOW, STRIDE, HIDDEN, FOLDS = 32, 16, 8, 5
CACHED_WORDS = 300_000


def edged_word(word: str) -> tuple[str, bytes]:
    core = word.strip(MARKS) or word
    return core, f"^{core}$".encode()


def split_words(text: str) -> list[str]:
    """The words of a text, each followed by pieces with the n-grams that do not fit into its own terms.

    A piece begins with a space, which no word holds, and has one character for each byte.
    """
    out = []
    for word in text.lower().split():
        out.append(word)
        if len(word) > GRAMS + GRAM - 3 or not word.isascii():
            edged = edged_word(word)[1]
            out += [" " + edged[i:i + GRAMS + GRAM - 1].decode("latin-1") for i in range(GRAMS, len(edged) - GRAM + 1, GRAMS)]
    return out


def word_terms(words: list[str]) -> np.ndarray:
    """Hashed terms of each word: the word, its first 4, 5 and 6 characters, and its first n-grams; -1 fills the row.

    Pieces of words have n-grams only.
    """
    out = np.full((len(words), 4 + GRAMS), -1, np.int32)
    for row, word in zip(out, words):
        if word[0] == " ":
            edged, terms = word[1:].encode("latin-1"), []
        else:
            core, edged = edged_word(word)
            terms = [crc32(edged), *[crc32(b"<" + core[:k].encode()) for k in (4, 5, 6)]]
        row[:len(terms)] = [t % BUCKETS for t in terms]
        grams = [crc32(edged[i:i + GRAM]) % BUCKETS for i in range(min(GRAMS, max(1, len(edged) - GRAM + 1)))]
        row[4:4 + len(grams)] = grams
    return out


def evidence(terms: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """The network's input for each word: log odds of its terms, scaled to about -1 to 2.

    In a piece, the strongest n-gram stands for the word and its beginnings, since a word may start anywhere in it.
    """
    values = odds[terms]
    grams, there = values[:, 4:], terms[:, 4:] >= 0
    top = np.where(there, grams, -9).max(axis=1)
    mean = (grams * there).sum(axis=1) / np.maximum(there.sum(axis=1), 1)
    whole = np.where(terms[:, :4] >= 0, values[:, :4], top[:, None])
    return (np.column_stack([whole, top, mean]) / 3).astype(np.float32)


def log_odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: float, n_clean: float, prior: float = 2.0) -> np.ndarray:
    """Log odds of each term; rare terms stay near 0."""
    share = n_toxic / (n_toxic + n_clean)
    return np.log((toxic + prior * share) / (clean + prior * (1 - share)) * (n_clean / n_toxic)).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Weights by name: input, state and bias weights of both directions, attention, output."""
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 7) -> Network:
        draw = np.random.default_rng(seed).normal
        weights = {}
        for way in "fb":
            weights |= {f"x{way}": draw(0, 0.4, (EVIDENCE, 3 * HIDDEN)), f"h{way}": draw(0, 0.3, (HIDDEN, 3 * HIDDEN)),
                        f"c{way}": np.zeros(3 * HIDDEN)}
        weights |= {"a": draw(0, 0.3, (2 * HIDDEN, HIDDEN)), "v": draw(0, 0.3, HIDDEN), "o": draw(0, 0.3, 2 * HIDDEN), "b": np.zeros(1)}
        return cls({k: v.astype(np.float32) for k, v in weights.items()})

    def states(self, inputs: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States of one direction for ``inputs`` of shape (time, windows, evidence)."""
        w, u, c = (self.weights[k + way] for k in "xhc")
        h = np.zeros((inputs.shape[1], HIDDEN), np.float32)
        out = np.empty((*inputs.shape[:2], HIDDEN), np.float32)
        for t in range(len(inputs)) if way == "f" else range(len(inputs) - 1, -1, -1):
            x, y = inputs[t] @ w + c, h @ u
            gates = sigmoid(x[:, :2 * HIDDEN] + y[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN:] + reset * y[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, update, reset, new, y[:, 2 * HIDDEN:]))
            h = new + update * (h - new)
            out[t] = h
        return out

    def forward(self, inputs: np.ndarray, there: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The logit of every window; ``there`` marks the words that exist."""
        inputs = inputs * there[:, :, None]
        trace = {way: [] if keep is not None else None for way in "fb"}
        h = np.concatenate([self.states(inputs, way, trace[way]) for way in "fb"], axis=2)
        hidden = np.tanh(h @ self.weights["a"])
        heat = np.where(there, hidden @ self.weights["v"], -30)
        heat = np.exp(heat - heat.max(axis=0))
        heat /= heat.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", heat, h)
        if keep is not None:
            keep.update(trace=trace, h=h, hidden=hidden, heat=heat, pooled=pooled)
        return pooled @ self.weights["o"] + self.weights["b"]

    def gradients(self, inputs: np.ndarray, there: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss."""
        k: dict = {}
        inputs = inputs * there[:, :, None]
        error = (sigmoid(self.forward(inputs, there, k)) - labels) / len(labels)
        out = {"o": k["pooled"].T @ error, "b": error.sum(keepdims=True)}
        pooled = error[:, None] * self.weights["o"]
        h = k["heat"][:, :, None] * pooled
        heat = np.einsum("tnh,nh->tn", k["h"], pooled)
        heat = k["heat"] * (heat - (k["heat"] * heat).sum(axis=0))
        out["v"] = np.einsum("tnh,tn->h", k["hidden"], heat)
        hidden = heat[:, :, None] * self.weights["v"] * (1 - k["hidden"] ** 2)
        out["a"] = np.einsum("tnh,tnk->hk", k["h"], hidden)
        h = h + hidden @ self.weights["a"].T
        for way, part in (("f", slice(0, HIDDEN)), ("b", slice(HIDDEN, None))):
            w, u = self.weights["x" + way], self.weights["h" + way]
            dw, du, dc, later = np.zeros_like(w), np.zeros_like(u), np.zeros(3 * HIDDEN, np.float32), 0
            for t, before, update, reset, new, y in reversed(k["trace"][way]):
                now = h[t][:, part] + later
                d_new = now * (1 - update) * (1 - new ** 2)
                d_update = now * (before - new) * update * (1 - update)
                d_reset = d_new * y * reset * (1 - reset)
                dx = np.concatenate([d_update, d_reset, d_new], axis=1)
                dy = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                dw, du, dc = dw + inputs[t].T @ dx, du + before.T @ dy, dc + dx.sum(axis=0)
                later = now * update + dy @ u.T
            out |= {"x" + way: dw, "h" + way: du, "c" + way: dc}
        return out

    def train(self, inputs: np.ndarray, there: np.ndarray, labels: np.ndarray, steps: int, seed: int, batch: int = 128) -> None:
        """Adam over random batches, with steps that shrink to nothing."""
        draw = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(labels), batch)
            for k, g in self.gradients(inputs[:, rows], there[:, rows], labels[rows]).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.weights[k] -= 0.02 * (1 - step / steps) * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows over texts that follow each other: word indices, which exist, and the text of each."""
    ends = np.cumsum(sizes)
    counts = np.where(sizes > 0, 1 + np.maximum(0, -(-(sizes - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(sizes)), counts)
    starts = (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)) * STRIDE + (ends - sizes)[text]
    at = starts + np.arange(WINDOW)[:, None]
    there = at < ends[text]
    return np.where(there, at, 0), there, text


@dataclass
class ToxicityModel:
    odds: np.ndarray
    network: Network
    slope: float = 1.0
    shift: float = 0.0

    def worst(self, words: np.ndarray, inputs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The highest window logit of each text, given its words as rows of ``inputs``."""
        at, there, text = windows(sizes)
        out = np.full(len(sizes), -30, np.float32)
        for k in range(0, len(text), 4096):
            part = slice(k, k + 4096)
            np.maximum.at(out, text[part], self.network.forward(inputs[words[at[:, part]]], there[:, part]))
        return out

    def calibrated(self, worst: np.ndarray) -> np.ndarray:
        return np.where(worst > -30, sigmoid(self.slope * worst + self.shift), 0.0)


def train(texts: list[str], labels: np.ndarray, steps: int = 700) -> ToxicityModel:
    """Fit evidence tables and the network to labelled texts.

    Evidence about a training text comes only from other folds. Texts that resemble each
    other share a fold, since it follows from the smallest hash of their words.
    """
    split = [split_words(text) for text in texts]
    distinct = list({w for words in split for w in words})
    number, terms = {w: i for i, w in enumerate(distinct)}, word_terms(distinct)
    ids = [np.fromiter(map(number.__getitem__, words), np.int64, len(words)) for words in split]
    folds = np.array([min((crc32(w.encode()) for w in words), default=0) % FOLDS for words in split])
    seen, sizes = np.zeros((FOLDS, 2, BUCKETS), np.float32), np.zeros((FOLDS, 2))
    for fold in range(FOLDS):
        for label in (0, 1):  # a word counts once for each word before it: copies of a passage add nothing
            pairs = [words[:-1] * len(distinct) + words[1:] for words, y, f in zip(ids, labels, folds) if (f, y) == (fold, label)]
            words = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs])) % max(len(distinct), 1)
            found = terms[words]
            seen[fold, label] = np.bincount(found[found >= 0], minlength=BUCKETS)
            sizes[fold, label] = len(words)
    total, all_sizes = seen.sum(axis=0), sizes.sum(axis=0) + 1
    model = ToxicityModel(log_odds(total[1], total[0], *all_sizes[::-1]), Network.fresh())
    chosen, by_fold = [], []
    for fold in range(FOLDS):
        mine = np.flatnonzero(folds == fold)
        rest, rest_sizes = total - seen[fold], all_sizes - sizes[fold]
        inputs = evidence(terms, log_odds(rest[1], rest[0], *rest_sizes[::-1]))
        words = np.concatenate([ids[i] for i in mine]) if len(mine) else np.zeros(0, np.int64)
        lengths = np.array([len(ids[i]) for i in mine], np.int64)
        by_fold.append((mine, words, inputs, lengths))
        if not len(words):
            continue
        at, there, text = windows(lengths)
        heat = np.where(there, inputs[words[at]].max(axis=2), -9).max(axis=0)
        order = np.lexsort((-heat, text))  # each text's most suspicious window, and more windows of clean texts
        rank = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        ordinary = np.random.default_rng(fold).random(len(order)) < 0.1
        take = order[(rank == 0) | ((rank < 3) | ordinary) & (labels[mine][text[order]] == 0)]
        chosen.append((inputs[words[at[:, take]]], there[:, take], labels[mine][text[take]]))
    model.network.train(np.concatenate([c[0] for c in chosen], axis=1), np.concatenate([c[1] for c in chosen], axis=1),
                        np.concatenate([c[2] for c in chosen]).astype(np.float32), steps, seed=11)
    worst = np.zeros(len(texts), np.float32)
    for mine, words, inputs, lengths in by_fold:
        worst[mine] = model.worst(words, inputs, lengths)
    calibrate(model, worst, labels)
    return model


def calibrate(model: ToxicityModel, worst: np.ndarray, labels: np.ndarray) -> None:
    """Logistic regression of the label on the worst window, since long texts have more windows."""
    x = np.column_stack([np.clip(worst, -12, 12), np.ones(len(worst))])
    start = w = np.array([1.0, 0.0])

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, x @ w).sum() - labels @ (x @ w) + 0.025 * ((w - start) ** 2).sum()

    for _ in range(50):
        p = sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(2), x.T @ (labels - p) - 0.05 * (w - start))
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:  # a full step can go too far, and then never come back
            step = step / 2
        w = w + step
    model.slope, model.shift = float(max(w[0], 0.05)), float(w[1])


def fit(documents: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
        per_class: int = 2000, longest: int = 40_000) -> ToxicityModel:
    """Learn from at most ``per_class`` labelled texts of each class, each of up to ``longest`` characters.

    Labels other than 0 and 1 are left out. Only this bounded sample reaches the driver. Repeated labels of a
    document count once. Without labelled texts every text with words scores 0.5, and with texts of one class
    only, that class.
    """
    known = labels.select(key, label).where(F.col(label).isin(0, 1)).dropDuplicates([key])
    sample = sample_per_class(known, label, key, per_class)
    rows = (documents.select(key, text).where(F.length(text) <= longest).join(F.broadcast(sample), key)
            .select(key, label, text).collect())
    classes = {int(r[1]) for r in rows}
    if len(classes) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), Network.fresh(), slope=0.0, shift={(): 0.0, (0,): -40.0, (1,): 40.0}[tuple(classes)])
    rows.sort(key=lambda r: r[0])
    return train([r[2] for r in rows], np.array([r[1] for r in rows], np.float32))


#: Rows of evidence by word, kept by a Python worker from one task to the next.
KNOWN: dict[bytes, tuple[dict[str, int], np.ndarray]] = {}


def score(text: Column, model: ToxicityModel, documents: DataFrame) -> Column:
    """The toxicity of every whole text from 0 to 1; 0 for null and for texts without words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # tables of fixed size

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        key = crc32(model.odds.tobytes()).to_bytes(4, "big")
        rows, inputs = KNOWN.get(key) or ({}, np.zeros((0, EVIDENCE), np.float32))
        for batch in batches:
            out = [np.zeros(0)]
            for _, offsets, data in utf8_parts(batch):
                raw = data.tobytes()
                split = [split_words(raw[a:b].decode()) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                if len(rows) > CACHED_WORDS:
                    rows, inputs = {}, inputs[:0]
                new = list(set().union(*split) - rows.keys())
                rows.update(zip(new, range(len(rows), len(rows) + len(new))))
                inputs = np.concatenate([inputs, evidence(word_terms(new), model.odds)])
                sizes = np.array([len(words) for words in split], np.int64)
                words = np.fromiter((rows[w] for words in split for w in words), np.int64, int(sizes.sum()))
                out.append(model.calibrated(model.worst(words, inputs, sizes)))
            KNOWN.clear()
            KNOWN[key] = rows, inputs
            yield pa.array(np.concatenate(out), pa.float64())
    return scored(text)
