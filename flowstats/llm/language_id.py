"""Language identification with a small byte convolutional network.

Filters of several widths slide over a window's bytes; each filter's maximum
over the window feeds a softmax over the languages. A filter over one-hot
bytes is a table with one row per byte value and place, so a convolution is a
sum of table look-ups. The network is trained in numpy on a bounded sample of
labelled texts. A text is cut into windows that cover all of it, and its
languages' probabilities are averaged over them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowstats.llm.text_batches import flat_bytes, slices

WINDOW, WIDTHS, FILTERS = 256, (2, 3, 4), 8
UNKNOWN = "und"
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[0x41:0x5B] += 32


@dataclass
class Network:
    """``tables[i]``: place in filter x byte x filter; ``weights``: features + 1 x languages."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray

    def features(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest value in each window, at least 0, and where it stands."""
        values, places = [], []
        for table in self.tables:
            span = windows.shape[1] - len(table) + 1
            total = table[0].take(windows[:, :span], axis=0)
            for k in range(1, len(table)):
                total += table[k].take(windows[:, k: span + k], axis=0)
            values.append(total.max(axis=1))
            places.append(total.argmax(axis=1) if self.training else None)
        return np.maximum(np.concatenate(values, axis=1), 0), places

    training = False

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.weights[:-1] + self.weights[-1]
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def _windows(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as windows of WINDOW bytes (the last one padded with 0), and each one's text."""
    size = np.diff(rows)
    many = -(-size // WINDOW)
    owner = np.repeat(np.arange(len(size)), many)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many)) * WINDOW
    at = (rows[:-1][owner] + start)[:, None] + np.arange(WINDOW)
    inside = at < rows[1:][owner][:, None]
    return np.where(inside, _FOLD[data[np.minimum(at, max(len(data) - 1, 0))]], 0), owner


def train(texts: list[str], labels: list[str], steps: int = 500, seed: int = 3) -> Network:
    """Fit a network with Adam on windows of ``texts``; needs one labelled text at least."""
    random = np.random.default_rng(seed)
    windows, owner = _windows(*flat_bytes(pa.array(texts, pa.string())))
    languages = sorted(set(labels))
    target = np.array([languages.index(x) for x in labels])[owner]
    net = Network(languages,
                  [random.normal(0, 0.2, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  random.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages)))
                  .astype(np.float32))
    net.training = True
    parameters = [*net.tables, net.weights]
    first, second = [[np.zeros_like(p) for p in parameters] for _ in range(2)]
    for step in range(1, steps + 1):
        pick = random.integers(0, len(windows), 128)
        batch = windows[pick]
        features, places = net.features(batch)
        error = net.probabilities(features)
        error[np.arange(len(pick)), target[pick]] -= 1
        error /= len(pick)
        back = (error @ net.weights[:-1].T) * (features > 0)
        slopes = []
        for i, (table, place) in enumerate(zip(net.tables, places)):
            slope = np.zeros_like(table)
            part = back[:, i * FILTERS: (i + 1) * FILTERS]
            for k in range(len(table)):
                byte = np.take_along_axis(batch, place + k, axis=1)
                np.add.at(slope[k], (byte, np.arange(FILTERS)), part)
            slopes.append(slope)
        slopes.append(np.concatenate([features.T @ error, error.sum(axis=0, keepdims=True)]))
        for p, slope, m, v in zip(parameters, slopes, first, second):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope * slope - v)
            p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    net.training = False
    return net


def learn(docs: DataFrame, learnable: Column, per_language: int = 1500) -> Network | None:
    """Train on up to ``per_language`` (about) labelled texts of each language; None without any.

    The sample is bounded by that parameter. Rows are drawn by a hash of
    ``doc_id``, one stretch of 1,000 characters of each.
    """
    labelled = docs.filter(learnable & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64("doc_id", F.lit("draw")), F.lit(1_000_000))
    share = F.create_map(*[F.lit(x) for lang, n in counts.items()
                           for x in (lang, 1e6 * per_language / n)])
    start = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - 1000, F.lit(1))) + 1
    rows = (labelled.filter(draw <= share[F.col("lang")])
            .select("lang", F.substring("text", start, F.lit(1000)).alias("text"))
            .limit(2 * per_language * len(counts)).collect())
    rows = [r for r in rows if r.text]
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else None


def _has_letter(texts: pa.Array) -> np.ndarray:
    """Which texts hold a letter of any script."""
    data, rows = flat_bytes(texts)
    folded = _FOLD[data]
    before = np.append(0, np.cumsum((folded >= 0x61) & (folded <= 0x7A)))
    found = before[rows[1:]] > before[rows[:-1]]
    for i in np.flatnonzero(~found & (np.diff(rows) > 0)):
        found[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    return found


def predict(docs: DataFrame, network: Network | None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from the whole of ``text``.

    A text that is null or has no letter is ``und`` with score 0; so is every
    text when there is no network.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            n = batch.num_rows
            total = np.zeros((n, len(network.languages) if network else 1))
            if network:
                windows, owner = _windows(*flat_bytes(batch.column("text")))
                for at in range(0, len(windows), 128):
                    odds = network.probabilities(network.features(windows[at: at + 128])[0])
                    np.add.at(total, owner[at: at + 128], odds)
            best = total.argmax(axis=1)
            score = total[np.arange(n), best] / np.maximum(total.sum(axis=1), 1e-9)
            known = _has_letter(batch.column("text")) & (network is not None)
            names = [network.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(names, pa.string()),
                 pa.array(np.where(known, np.minimum(score, 1), 0.0), pa.float64())],
                [*columns, "lang_pred", "score"])

    docs = docs.select(*columns)
    schema = docs.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return docs.mapInArrow(run, schema)


def held_out(docs: DataFrame) -> Column:
    """A fixed quarter of the documents, which training never sees."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def identify(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents and predict all: doc_id, held_out, lang_pred, score."""
    fixed = F.coalesce(held_out(docs), F.lit(False))
    network = learn(docs, ~fixed)
    return predict(docs.select("doc_id", "text"), network).select(
        "doc_id", fixed.alias("held_out"), "lang_pred", "score")
