"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

N-grams of one to three letters are hashed into a fixed number of features.  The
weights are trained with follow-the-regularised-leader (FTRL-Proximal) and an
elastic-net penalty, which keeps most of them at zero; a temperature fitted on
rows set aside calibrates the scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partflow.llm.texts import map_batches, read_table, texts_of

FEATURES = 1 << 15
#: Characters of a long text that are looked at together.
SPAN = 1 << 20
UNKNOWN = "und"
ADDED = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    return np.array([c if chr(c).isalpha() else 0 for c in range(0x110000)], dtype=np.uint32)


def ngram_counts(text: str) -> np.ndarray:
    """Counts of the hashed n-grams of a whole text; a run of other characters counts as one gap."""
    counts = np.zeros(FEATURES, np.float32)
    for start in range(0, len(text), SPAN):
        before = text[max(0, start - 2) : start]
        part = (before + text[start : start + SPAN]).lower()
        codes = _letters()[np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)]
        codes = np.concatenate([np.zeros(2 - len(before), np.uint32), codes])
        a, b, c = codes[:-2], codes[1:-1], codes[2:]
        seen = (c > 0) | (b > 0)
        a, b, c = a[seen], b[seen], c[seen]
        one = c * np.uint32(0x9E3779B1)
        two = (one ^ (b * np.uint32(0x85EBCA6B))) * np.uint32(0xC2B2AE35) + np.uint32(1)
        three = (two ^ (a * np.uint32(0x27D4EB2F))) * np.uint32(0x165667B1) + np.uint32(2)
        grams = np.concatenate([one[c > 0], two, three[(a > 0) & (b > 0)]]) >> np.uint32(17)
        counts += np.bincount(grams, minlength=FEATURES)
    return counts


def has_letter(counts: np.ndarray) -> bool:
    return bool(counts.any())


@dataclass
class LanguageModel:
    """Class names, inverse document frequencies, weights (feature by class) and temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        vector = counts * self.idf
        return vector @ self.weights / max(float(np.sqrt(vector @ vector)), 1e-12)

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return softmax(self.logits(counts) / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def dense(rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Unit-length vectors from (feature numbers, values) pairs."""
    out = np.zeros((len(rows), FEATURES), np.float32)
    for vector, (features, values) in zip(out, rows, strict=True):
        vector[features] = values / max(float(np.sqrt(values @ values)), 1e-12)
    return out


def train_ftrl(
    vectors: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int, epochs: int = 3, batch: int = 16,
    alpha: float = 4.0, beta: float = 1.0, l1: float = 2e-4, l2: float = 1e-4,
) -> np.ndarray:
    """FTRL-Proximal over sparse rows; returns the weights."""
    z = np.zeros((FEATURES, n_classes), np.float32)
    n = np.zeros_like(z)

    def solve() -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n)) / alpha + l2)

    weights = solve()
    for _ in range(epochs):
        for i in range(0, len(vectors), batch):
            x, y = dense(vectors[i : i + batch]), classes[i : i + batch]
            error = softmax(x @ weights)
            error[np.arange(len(y)), y] -= 1
            gradient = x.T @ error / len(y)
            grown = n + gradient**2
            z += gradient - (np.sqrt(grown) - np.sqrt(n)) / alpha * weights
            n = grown
            weights = solve()
    return weights


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The temperature with the smallest log loss on rows that did not train the weights."""
    grid = np.geomspace(0.05, 20, 121)
    loss = [-np.log(softmax(logits / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def fit(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", max_training_rows: int = 8_000
) -> LanguageModel:
    """Learn from all rows with a language.

    Document frequencies cover every row.  The weights and the temperature are fitted on
    about ``max_training_rows`` rows, which a hash of the id picks; one task trains them.
    Rows without text or language teach nothing.  Without any row there are no
    languages, and every text is then predicted as unknown.
    """
    docs = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency, rows = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            for text in texts_of(batch.column(0)):
                frequency += ngram_counts(text) > 0
                rows += 1
        used = np.flatnonzero(frequency)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *used], pa.int64()), pa.array([rows, *frequency[used]], pa.int64())], ["feature", "n"]
        )

    counted = map_batches(docs.select(text_col), count, "feature bigint, n bigint").groupBy("feature").agg(F.sum("n"))
    found = dict(counted.collect())
    rows = found.pop(-1, 0)
    idf = np.full(FEATURES, np.log(1 + rows) + 1, np.float32)
    idf[list(found)] = np.log((1 + rows) / (1 + np.array(list(found.values())))) + 1
    if not rows:
        return LanguageModel([], idf, np.zeros((FEATURES, 0), np.float32))

    place = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 30))
    sample = docs.where(place < int((1 << 30) * min(1.0, max_training_rows / rows)))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, names, vectors = [], [], []
        for batch in batches:
            order += batch.column(0).to_pylist()
            names += batch.column(1).to_pylist()
            for text in texts_of(batch.column(2)):
                counts = ngram_counts(text)
                features = np.flatnonzero(counts)
                vectors.append((features.astype(np.uint16), counts[features] * idf[features]))
        if not names:
            return
        languages = sorted(set(names))
        by_place = np.argsort(np.array(order), kind="stable")
        classes = np.array([languages.index(name) for name in names])[by_place]
        rows = [vectors[i] for i in by_place]
        aside = len(rows) // 5
        weights = train_ftrl(rows[aside:], classes[aside:], len(languages))
        logits = [(dense([row]) @ weights)[0] for row in rows[:aside]]
        temperature = fit_temperature(np.array(logits), classes[:aside]) if aside else 1.0
        yield pa.RecordBatch.from_arrays(
            [pa.array([languages]), pa.array([weights.astype("<f4").tobytes()], pa.binary()), pa.array([temperature])],
            ["languages", "weights", "temperature"],
        )

    (model,) = map_batches(
        sample.select(place.alias("place"), lang_col, text_col).repartition(1), train,
        "languages array<string>, weights binary, temperature double",
    ).collect() or [None]
    if model is None:
        return LanguageModel([], idf, np.zeros((FEATURES, 0), np.float32))
    weights = np.frombuffer(bytes(model["weights"]), "<f4").reshape(FEATURES, -1)
    return LanguageModel(list(model["languages"]), idf, weights, model["temperature"])


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` for every whole text.

    ``score`` is the calibrated probability of the predicted language.  A text that
    is null or has no letter is ``und`` with a score of 0.  Columns that already have
    these names are replaced; the others stay as they are.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            for text in texts_of(batch.column(at)):
                counts = ngram_counts(text)
                known = bool(model.languages) and has_letter(counts)
                p = model.probabilities(counts) if known else np.zeros(1)
                names.append(model.languages[int(p.argmax())] if known else UNKNOWN)
                scores.append(min(1.0, float(p.max())))
            yield batch.append_column("lang_pred", pa.array(names, pa.string())).append_column(
                "score", pa.array(scores, pa.float64())
            )

    return map_batches(docs, run, T.StructType([*docs.schema, *ADDED]))


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept for testing: a quarter of all, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, from a model that never saw the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    return predict(docs.select("doc_id", "text"), fit(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
