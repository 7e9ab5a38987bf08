"""Language identification with a small convolutional network over bytes.

Bytes are embedded, filters of several widths slide over them, each filter's highest
response in a window of fixed length is kept, and a softmax over these gives the
language. The network is trained in numpy on windows drawn from labelled texts and is
small enough to go to every task. To classify, a text is cut into windows from end to
end and their log-probabilities are averaged by length.

A filter's response to bytes is a sum over their positions, so for classifying, the
network is folded into tables of responses to single bytes and to pairs of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.sources.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
DIMENSIONS = 8
#: Windows to learn from, per language: the bound on what training gathers.
SAMPLE = 1500
EPOCHS = 6
UNKNOWN = "und"


def windows(raw: bytes) -> np.ndarray:
    """The bytes cut into rows of fixed length; the last is filled up with zeros."""
    rows = max(1, -(-len(raw) // WINDOW))
    return np.frombuffer(raw.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    weights: np.ndarray
    offset: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 0) -> "ByteNetwork":
        draw = np.random.default_rng(seed).normal
        f32 = lambda *shape, scale: draw(scale=scale, size=shape).astype(np.float32)
        return cls(
            languages, f32(256, DIMENSIONS, scale=0.5),
            [f32(w * DIMENSIONS, FILTERS, scale=(w * DIMENSIONS) ** -0.5) for w in WIDTHS],
            [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
            f32(len(WIDTHS) * FILTERS, len(languages), scale=0.1), np.zeros(len(languages), np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, *self.biases, self.weights, self.offset]

    def gradients(self, x: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean cross-entropy for windows x and language numbers, as in ``parameters``."""
        n, rows = len(x), np.arange(len(x))[:, None]
        embedded = self.embedding[x]
        pooled, places = [], []
        for width, filters, bias in zip(WIDTHS, self.filters, self.biases):
            steps = x.shape[1] - width + 1
            seen = np.concatenate([embedded[:, k : k + steps] for k in range(width)], axis=2)
            response = seen @ filters
            place = response.argmax(axis=1)
            places.append(place)
            pooled.append(np.take_along_axis(response, place[:, None], axis=1)[:, 0] + bias)
        features = np.maximum(np.concatenate(pooled, axis=1), 0)
        scores = features @ self.weights + self.offset
        share = np.exp(scores - scores.max(axis=1, keepdims=True))
        share /= share.sum(axis=1, keepdims=True)
        share[np.arange(n), target] -= 1
        share /= n
        back = (share @ self.weights.T) * (features > 0)
        d_embedding, d_filters, d_biases = np.zeros_like(self.embedding), [], []
        for k, (width, filters, place) in enumerate(zip(WIDTHS, self.filters, places)):
            own = back[:, k * FILTERS : (k + 1) * FILTERS]
            best = x[rows[..., None], place[..., None] + np.arange(width)]  # the bytes each filter responded to most
            seen = self.embedding[best].reshape(n, FILTERS, -1)
            d_filters.append(np.einsum("nfd,nf->df", seen, own))
            d_biases.append(own.sum(axis=0))
            np.add.at(d_embedding, best, (own[..., None] * filters.T).reshape(n, FILTERS, width, DIMENSIONS))
        return [d_embedding, *d_filters, *d_biases, features.T @ share, share.sum(axis=0)]

    def train(self, x: np.ndarray, target: np.ndarray, epochs: int = EPOCHS, batch: int = 64, rate: float = 0.005, seed: int = 0) -> "ByteNetwork":
        """Adam over shuffled batches."""
        draw = np.random.default_rng(seed)
        values = self.parameters()
        first, second, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
        for _ in range(epochs):
            order = draw.permutation(len(x))
            for start in range(0, len(x), batch):
                own = order[start : start + batch]
                step += 1
                for v, g, m, s in zip(values, self.gradients(x[own], target[own]), first, second):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
        return self

    def tables(self) -> list[list[np.ndarray]]:
        """Per filter width, the responses to each pair of bytes, then to a last single byte for odd widths."""
        out = []
        for width, filters in zip(WIDTHS, self.filters):
            single = [self.embedding @ filters[k * DIMENSIONS : (k + 1) * DIMENSIONS] for k in range(width)]
            pairs = [(single[k][:, None] + single[k + 1][None]).reshape(65536, FILTERS) for k in range(0, width - 1, 2)]
            out.append(pairs + single[width - width % 2 :])
        return out

    def log_shares(self, x: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """Log-probability of each language for windows x."""
        pairs = x[:, :-1].astype(np.int32) * 256 + x[:, 1:]
        pooled = []
        for width, parts, bias in zip(WIDTHS, tables, self.biases):
            steps = x.shape[1] - width + 1
            response = parts[0][pairs[:, :steps]]
            for k, part in enumerate(parts[1:], 1):
                response += part[(pairs if len(part) == 65536 else x)[:, 2 * k : 2 * k + steps]]
            pooled.append(response.max(axis=1) + bias)
        scores = np.maximum(np.concatenate(pooled, axis=1), 0) @ self.weights + self.offset
        scores -= scores.max(axis=1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def hash_limit(sample: int, count: int) -> int:
    """The 63-bit hash up to which ``sample`` of ``count`` rows are expected."""
    return min(sample * 2**63 // count, 2**63) - 1


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> ByteNetwork:
    """Train on about ``sample`` windows per language, drawn by a hash of the id from rows that have a language and a text."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    network = ByteNetwork.untrained(languages)
    if not languages:
        return network
    shares = F.create_map(*[F.lit(v) for lang in languages for v in (lang, hash_limit(sample, counts[lang]))])
    drawn = rows.where(F.shiftrightunsigned(F.xxhash64("id"), 1) <= F.element_at(shares, F.col("lang")))
    place = F.pmod(F.xxhash64("id", F.lit("place")), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1
    parts = drawn.select("lang", F.substring("text", place.cast("int"), F.lit(WINDOW)).alias("part")).orderBy("lang", "part").toPandas()
    if parts.empty:
        return network
    x = np.concatenate([windows(p.encode("utf-8", "replace")[:WINDOW]) for p in parts["part"]])
    return network.train(x, np.searchsorted(languages, parts["lang"].to_numpy(dtype=str)))


def predicted(text: Column | str, network: ByteNetwork, spark: SparkSession) -> Column:
    """Struct of ``lang`` and ``score`` for a text column, by the whole text.

    A text that is null or has no letter is ``und`` with score 0, and so is every text
    if the network has learned no language.
    """
    shared = spark.sparkContext.broadcast(network)

    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        network = shared.value
        tables = network.tables()

        def of(raw: bytes) -> tuple[str, float]:
            total, cut = np.zeros(len(network.languages)), windows(raw)
            for start in range(0, len(cut), 64):
                some = cut[start : start + 64]
                filled = np.minimum(len(raw) - WINDOW * np.arange(start, start + len(some)), WINDOW)
                total += filled @ network.log_shares(some, tables)
            share = np.exp((total - total.max()) / len(raw))
            return network.languages[int(share.argmax())], float(share.max() / share.sum())

        for batch in texts:
            known = [bool(network.languages and t and any(map(str.isalpha, t))) for t in batch]
            found = [of(t.encode("utf-8", "replace")) if k else (UNKNOWN, 0.0) for t, k in zip(batch, known)]
            yield pd.DataFrame(found, columns=["lang", "score"])

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds of them that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted("text", network, spark).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")
