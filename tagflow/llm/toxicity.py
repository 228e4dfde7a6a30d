"""Toxicity scores from a small recurrent network trained on labelled documents.

A text is read as overlapping windows of words.  Each word enters as numbers
that come from the word itself and from its character grams: how much more
often labelled toxic documents hold them, and a few fixed hash features.  A
gated recurrent network reads every window in both directions, attention pools
its states, and the highest window decides for the document.

Training runs in numpy on a bounded sample of labelled documents.  Labels
belong to whole documents, so each round trains on the window that the network
finds worst in every document so far.  Scoring runs in Arrow batches on all
executors and reads every window of every text.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.llm.shingles import U64, hash_words, mix, text_slices, word_spans

WINDOW, STRIDE = 32, 16
STATES = 8  # per direction
SAMPLE_PER_LABEL = 3000  # labelled documents per class that the network learns from
WORD_BITS, GRAM_BITS = 18, 18  # sizes of the hashed tables of words and character grams
GRAM = 6  # bytes per character gram
HASH_FEATURES = 4
INPUTS = 3 + HASH_FEATURES
SHOWN = 0.6  # share of word rates shown while training
PRIOR = 4.0  # documents that a word needs before its own rate outweighs the overall one
TOXIC_FROM = 0.3

# Letters in lower case, everything else a blank; bytes of other scripts count as letters.
_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


class Words:
    """The words of a run of texts: distinct words, and each text's words as numbers of them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        data = _LETTERS[data]
        starts, ends = word_spans(data, offsets)
        self.bounds = np.searchsorted(starts, offsets)
        distinct, first, of = np.unique(hash_words(data, starts, ends), return_index=True, return_inverse=True)
        self.of = of.astype(np.int32)
        self.slots = (distinct >> U64(64 - WORD_BITS)).astype(np.int32)
        self.noise = ((distinct[:, None] >> (U64(8) * np.arange(HASH_FEATURES, dtype=U64))) & U64(255)).astype(np.float32) / 128 - 1
        # Character grams of the distinct words, with the blanks around them.
        padded = np.concatenate([[32], data, np.full(GRAM, 32)]).astype(U64)
        starts, ends = starts[first], ends[first] + 1  # from the blank before to the blank after
        sizes = np.maximum(ends - starts + 2 - GRAM, 1)
        self.gram_heads = np.cumsum(sizes) - sizes
        at = np.repeat(starts - self.gram_heads, sizes) + np.arange(sizes.sum())
        end = np.repeat(ends, sizes)
        packed = np.zeros(len(at), U64)
        for k in range(GRAM):
            packed = (packed << U64(8)) | np.where(at + k < end, padded[at + k], U64(32))
        self.grams = (mix(packed) >> U64(64 - GRAM_BITS)).astype(np.int32)

    def gram_rates(self, rates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean and highest rate over the character grams of each distinct word."""
        if not len(self.slots):
            return np.zeros(0, np.float32), np.zeros(0, np.float32)
        values = rates[self.grams]
        sizes = np.diff(np.append(self.gram_heads, len(values)))
        return np.add.reduceat(values, self.gram_heads) / sizes, np.maximum.reduceat(values, self.gram_heads)


class Rates:
    """How much likelier a toxic document is to hold each word or gram (log odds)."""

    def __init__(self, slots: int):
        self.toxic, self.all, self.share = np.zeros(slots), np.zeros(slots), 0.5

    def add(self, slots: np.ndarray, toxic: int) -> None:
        slots = np.unique(slots)
        self.toxic[slots] += toxic
        self.all[slots] += 1

    def log_odds(self, without: int | None = None) -> np.ndarray:
        """Log odds per slot; ``without`` leaves out one document of that label, which holds them all."""
        toxic, total = self.toxic, self.all
        if without is not None:
            toxic, total = np.maximum(toxic - without, 0), np.maximum(total - 1, 0)
        high = np.minimum(toxic, total) + PRIOR * self.share
        odds = np.log(high / (total + PRIOR - high)) - np.log(self.share / (1 - self.share))
        return odds.astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def windows_of(bounds: np.ndarray, blank: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all windows (``blank`` fills short ones), and each window's text."""
    counts = np.diff(bounds)
    many = np.maximum(1, -(-(counts - (WINDOW - STRIDE)) // STRIDE))
    text = np.repeat(np.arange(len(counts)), many)
    nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
    at = bounds[:-1][text][:, None] + (nth * STRIDE)[:, None] + np.arange(WINDOW)[None, :]
    return np.where(at < bounds[1:][text][:, None], at, blank), text


class Network:
    """Bidirectional gated recurrent network with attention pooling."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"out": draw(2 * STATES), "bias": np.zeros(1, np.float32), "look": draw(2 * STATES)}
        for d in "fb":
            self.p |= {f"w{d}": draw(INPUTS, 3 * STATES), f"u{d}": draw(STATES, 3 * STATES), f"c{d}": np.zeros(3 * STATES, np.float32)}
        self.moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in self.p.items()}
        self.steps = 0

    def _read(self, projected: dict[str, np.ndarray], windows: np.ndarray, real: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (steps, windows, both directions); ``projected`` has a row per word and a last blank one."""
        states = np.zeros((WINDOW, len(windows), 2 * STATES), np.float32)
        s = STATES
        for part, d in enumerate("fb"):
            h = np.zeros((len(windows), s), np.float32)
            for t in range(WINDOW) if d == "f" else range(WINDOW - 1, -1, -1):
                x = projected[d][windows[:, t]]
                u = h @ self.p[f"u{d}"]
                gates = _sigmoid(x[:, : 2 * s] + u[:, : 2 * s])
                z, r = gates[:, :s] * real[:, t : t + 1], gates[:, s:]
                c = np.tanh(x[:, 2 * s :] + r * u[:, 2 * s :])
                if keep is not None:
                    keep.append((d, t, h, gates[:, :s], r, c, u[:, 2 * s :]))
                h = h + z * (c - h)
                states[t, :, part * s : (part + 1) * s] = h
        return states

    def _pool(self, states: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        looks = states @ self.p["look"] + np.where(real.T > 0, 0, -30).astype(np.float32)
        weights = np.exp(looks - looks.max(axis=0))
        weights /= weights.sum(axis=0)
        return weights, np.einsum("tn,tnh->nh", weights, states)

    def project(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        return {d: inputs @ self.p[f"w{d}"] + self.p[f"c{d}"] for d in "fb"}

    def score(self, inputs: np.ndarray, index: np.ndarray, windows: np.ndarray, rows: int = 2048) -> np.ndarray:
        """Logit of every window; ``index`` maps word positions to rows of ``inputs`` (the last is blank)."""
        projected, blank, found = self.project(inputs), len(inputs) - 1, []
        for a in range(0, len(windows), rows):
            words = index[windows[a : a + rows]]
            real = (words != blank).astype(np.float32)
            found.append(self._pool(self._read(projected, words, real), real)[1] @ self.p["out"] + self.p["bias"])
        return np.concatenate(found) if found else np.zeros(0, np.float32)

    def learn(self, inputs: np.ndarray, labels: np.ndarray, real: np.ndarray, rate: float) -> None:
        """One step on windows given as ``inputs`` (windows, steps, features)."""
        n, s, p = len(inputs), STATES, self.p
        flat = inputs.reshape(-1, INPUTS)
        windows = np.arange(n * WINDOW).reshape(n, WINDOW)
        keep: list = []
        states = self._read(self.project(flat), windows, real, keep)
        weights, pooled = self._pool(states, real)
        error = ((_sigmoid(pooled @ p["out"] + p["bias"]) - labels) / n).astype(np.float32)
        grads = {k: np.zeros_like(v) for k, v in p.items()}
        grads["out"], grads["bias"] = pooled.T @ error, error.sum(keepdims=True)
        from_pool = error[:, None] * p["out"]
        drift = weights * (np.einsum("tnh,nh->tn", states, from_pool) - (pooled * from_pool).sum(1))
        grads["look"] = np.einsum("tn,tnh->h", drift, states)
        up = weights[:, :, None] * from_pool + drift[:, :, None] * p["look"]
        carried = {d: np.zeros((n, s), np.float32) for d in "fb"}
        for d, t, h, gate, r, c, uc in reversed(keep):
            part = slice(0, s) if d == "f" else slice(s, 2 * s)
            dh = carried[d] + up[t, :, part]
            mask = real[:, t : t + 1]
            z = gate * mask
            dc = dh * z * (1 - c * c)
            dz = dh * (c - h) * mask * gate * (1 - gate)
            dr = dc * uc * r * (1 - r)
            du = np.concatenate([dz, dr, dc * r], axis=1)
            dx = np.concatenate([dz, dr, dc], axis=1)
            grads[f"u{d}"] += h.T @ du
            grads[f"w{d}"] += inputs[:, t].T @ dx
            grads[f"c{d}"] += dx.sum(0)
            carried[d] = dh * (1 - z) + du @ p[f"u{d}"].T
        self.steps += 1
        for k, g in grads.items():  # Adam
            first, second = self.moments[k]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            p[k] -= rate * (first / (1 - 0.9**self.steps)) / (np.sqrt(second / (1 - 0.99**self.steps)) + 1e-8)


class ToxicityModel:
    """Word and gram rates, the network, and the scale that turns its logits into probabilities."""

    def __init__(self, texts: list[str], labels: list[int], rounds: int = 8, seed: int = 0):
        y = np.array(labels, np.float32)
        self.share = (y.sum() + 1) / (len(y) + 2)
        self.network, self.scale = None, (0.0, float(np.log(self.share / (1 - self.share))))
        self.words, self.grams = Rates(1 << WORD_BITS), Rates(1 << GRAM_BITS)
        self.words.share = self.grams.share = float(self.share)
        if 0 < y.sum() < len(y):
            self._train(texts, y, rounds, np.random.default_rng(seed))
        self.word_rates, self.gram_rates = self.words.log_odds(), self.grams.log_odds()
        del self.words, self.grams

    @staticmethod
    def _inputs(words: Words, word_rates: np.ndarray, gram_rates: np.ndarray) -> np.ndarray:
        mean, most = words.gram_rates(gram_rates)
        inputs = np.concatenate([np.stack([word_rates[words.slots], mean, most], axis=1), words.noise], axis=1)
        return np.concatenate([inputs, np.zeros((1, INPUTS), np.float32)]).astype(np.float32)

    def _train(self, texts: list[str], y: np.ndarray, rounds: int, rng: np.random.Generator) -> None:
        read = []
        for text, label in zip(texts, y):
            data = np.frombuffer(text.encode(), np.uint8)
            words = Words(data, np.array([0, len(data)]))
            self.words.add(words.slots, int(label))
            self.grams.add(words.grams, int(label))
            read.append(words)
        # A document's own label must not show in its inputs, so its counts are left out.
        rates = {label: (self.words.log_odds(label), self.grams.log_odds(label)) for label in (0, 1)}
        windows, text_of = [], []
        for i in range(len(read)):
            words, read[i] = read[i], None  # free each text's words once its windows are built
            inputs = self._inputs(words, *rates[int(y[i])])
            index = np.append(words.of, len(inputs) - 1)
            own, _ = windows_of(words.bounds, len(words.of))
            windows.append(inputs[index[own]].astype(np.float16))
            text_of += [i] * len(own)
        x, text_of = np.concatenate(windows), np.array(text_of)
        del read, windows
        real = (x != 0).any(axis=2).astype(np.float32)
        self.network = Network()
        worst = x[:, :, 0].astype(np.float32).clip(0).sum(axis=1)  # at first, the words' own rates
        balance = np.where(y > 0, 0.5 / y.sum(), 0.5 / (len(y) - y.sum()))
        for turn in range(rounds):
            top = np.lexsort((-worst, text_of))[np.searchsorted(text_of, np.arange(len(y)))]
            for _ in range(max(40, 2 * len(y) // 256)):
                docs = rng.choice(len(y), 256, p=balance / balance.sum())
                pick = top[docs]
                # Any window of a clean document is clean.
                other = rng.integers(0, len(x), 64)
                pick = np.concatenate([pick, other[y[text_of[other]] == 0]])
                inputs = x[pick].astype(np.float32)
                # New word forms have no rate yet; hiding some rates teaches the network to use the characters.
                inputs[:, :, 0] *= rng.random(inputs.shape[:2]) < SHOWN
                self.network.learn(inputs, y[text_of[pick]], real[pick], 0.01 if turn < rounds - 2 else 0.003)
            worst = np.concatenate([self._logits(x[a : a + 1024], real[a : a + 1024]) for a in range(0, len(x), 1024)])
        worst = np.maximum.reduceat(worst, np.searchsorted(text_of, np.arange(len(y))))
        self.scale, self.least = _fit_scale(worst, y), float(worst.min())

    def _logits(self, x: np.ndarray, real: np.ndarray) -> np.ndarray:
        flat, index = x.reshape(-1, INPUTS).astype(np.float32), np.arange(len(x) * WINDOW).reshape(-1, WINDOW)
        net = self.network
        return net._pool(net._read(net.project(flat), index, real), real)[1] @ net.p["out"] + net.p["bias"]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each text (bytes and offsets) to be toxic."""
        slope, bias = self.scale
        if self.network is None:
            return np.full(len(offsets) - 1, _sigmoid(bias))
        words = Words(data, offsets)
        inputs = self._inputs(words, self.word_rates, self.gram_rates)
        windows, text = windows_of(words.bounds, len(words.of))
        logits = self.network.score(inputs, np.append(words.of, len(inputs) - 1), windows)
        worst = np.maximum.reduceat(logits, np.searchsorted(text, np.arange(len(offsets) - 1)))
        worst[np.diff(words.bounds) == 0] = self.least
        return _sigmoid(slope * worst.astype(np.float64) + bias)


def _fit_scale(logits: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and bias that turn a document's worst window into its score.

    The slope is that of a logistic curve through the training documents.  The
    bias puts ``TOXIC_FROM`` where the classes part best (by F1), midway
    between the documents on either side.
    """
    x = np.stack([logits, np.ones_like(logits)], axis=1).astype(np.float64)
    w = np.array([1.0, 0.0])
    for _ in range(50):
        q = _sigmoid(x @ w)
        step = np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (q - y) + 1e-2 * (w - [1, 0]))
        w -= step * min(1.0, 2.0 / (np.abs(step).max() + 1e-9))
    slope = float(max(w[0], 1e-3))
    order = np.argsort(-logits, kind="stable")
    ranked = np.append(logits[order], logits.min() - 1).astype(np.float64)
    f1 = 2 * np.cumsum(y[order]) / (np.arange(1, len(y) + 1) + y.sum())
    best = int(np.argmax(np.where(ranked[:-1] > ranked[1:], f1, -1)))
    return slope, float(np.log(TOXIC_FROM / (1 - TOXIC_FROM)) - slope * (ranked[best] + ranked[best + 1]) / 2)


def train_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Train on up to ``per_label`` labelled documents of either class, whole texts.

    The sample meets in one task, which trains and returns the model; no text comes to the driver.

    The choice depends on the ids alone.  Labels other than 0 and 1, null ids
    and labels without a document are left out; of repeated labels the larger
    counts.  With one class only, every text gets the same score.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for label in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # at most twice per_label rows
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(sample, "doc_id").select("doc_id", "text", F.col("toxic").cast("int"))
    trained = rows.repartition(1).mapInArrow(_fit, "model binary").collect()
    return pickle.loads(trained[0]["model"]) if trained else ToxicityModel([], [])


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pickled model of all rows ``doc_id, text, toxic``."""
    rows = sorted(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    model = ToxicityModel([text for _, text, _ in rows], [label for *_, label in rows])
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability from 0 to 1 that a text is toxic; a text without words scores like the mildest training text."""

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            found = [model.score(data, offsets) for _, _, data, offsets in text_slices(column)]
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    return F.arrow_udf(score, "double")(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows whose ``text`` scores below ``toxic_from``, with all their columns."""
    return docs.filter(toxicity(F.col("text"), model) < toxic_from)
