"""Language identification in two steps: the language family, then the language within it.

Both steps are one-versus-one linear support vector machines on hashed letter triples of the whole
text. Separating families first lets the second step spend its weights on what tells close
relatives apart, such as Spanish from Portuguese.

Training reads at most ``per_language`` documents of each language (a hashed sample of the training
rows); the models are small matrices that go to all tasks. Prediction is one pass over the
texts without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FEATURES = 4096
UNKNOWN = "und"
#: Language codes by family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en is lb nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "as bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tk tr tt ug uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
#: ASCII signs and digits become spaces, so that marks and numbers do not speak for a language.
LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def letter_triples(texts: list[str]) -> np.ndarray:
    """One row of hashed triple frequencies per text, square-rooted and of length 1."""
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for row, text in zip(out, texts):
        b = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(LETTERS_ONLY) + b" ", dtype=np.uint8)
        code = b.astype(np.uint32)
        code = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(2654435761) >> np.uint32(20)
        # Runs of spaces carry no language.
        row += np.bincount(code[(b[1:-1] != 32) | (b[:-2] != 32) & (b[2:] != 32)], minlength=FEATURES)
    np.sqrt(out, out=out)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights of a linear support vector machine; its last weight is the bias. Both classes weigh the same."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    x = np.hstack([x, np.full((len(x), 1), 0.1, dtype=np.float32)])
    w, mean = np.zeros(x.shape[1], dtype=np.float32), np.zeros(x.shape[1], dtype=np.float32)
    for t in range(1, steps + 1):
        wrong = y * (x @ w) < 1
        w = (1 - 1 / t) * w + (share * y * wrong) @ x / (penalty * t)
        # Staying within the ball that holds the optimum keeps early steps from overshooting.
        w *= min(1.0, 1 / np.sqrt(penalty) / max(float(np.linalg.norm(w)), 1e-9))
        mean += w * (2 * t / (steps * (steps + 1)))
    return mean


@dataclass
class OneVersusOne:
    """A linear machine for every pair of classes."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> "OneVersusOne":
        classes = sorted(set(labels))
        pairs = [(np.isin(labels, [a, b]), a) for a, b in combinations(classes, 2)]
        weights = [fit_svm(x[own], labels[own] == a) for own, a in pairs]
        return cls(classes, np.array(weights, dtype=np.float32).reshape(len(weights), x.shape[1] + 1))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with most votes, by margin where votes tie, and a confidence from its weakest duel."""
        votes = np.zeros((len(x), len(self.classes)))
        weakest = np.full(votes.shape, np.inf)
        margins = x @ self.weights[:, :-1].T + 0.1 * self.weights[:, -1]
        for (a, b), m in zip(combinations(range(len(self.classes)), 2), margins.T):
            for c, own in ((a, m), (b, -m)):
                votes[:, c] += (own > 0) + 0.1 * np.tanh(own) / len(self.classes)
                weakest[:, c] = np.minimum(weakest[:, c], own)
        best = votes.argmax(axis=1)
        return best, 1 / (1 + np.exp(-2 * weakest[np.arange(len(x)), best]))


@dataclass
class LanguageModel:
    """The family step and one language step per family."""

    families: OneVersusOne
    languages: dict[str, OneVersusOne]

    @classmethod
    def fit(cls, x: np.ndarray, langs: np.ndarray) -> "LanguageModel":
        family = np.array([FAMILY_OF.get(code, code) for code in langs], dtype=object)
        return cls(OneVersusOne.fit(x, family), {f: OneVersusOne.fit(x[family == f], langs[family == f]) for f in set(family)})

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        x = letter_triples(texts)
        family, sure = self.families.predict(x)
        langs = np.empty(len(texts), dtype=object)
        for i, name in enumerate(self.families.classes):
            own = np.flatnonzero(family == i)
            if len(own):
                best, score = self.languages[name].predict(x[own])
                langs[own] = np.array(self.languages[name].classes, dtype=object)[best]
                sure[own] *= score
        return list(langs), sure


def train_language_id(labelled: DataFrame, per_language: int = 600, seed: int = 11) -> LanguageModel | None:
    """Fit on ``(doc_id, text, lang)``; None if no row has both text and language.

    About ``per_language`` documents of each language are sampled by a hash of ``doc_id``.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    part = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, per_language / n)])
    sample = labelled.where(draw < part[F.col("lang")]).select("text", "lang")

    def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "x": [v.tobytes() for v in letter_triples(list(batch["text"]))]})

    found = sample.mapInPandas(featurize, "lang string, x binary").toPandas().sort_values(["lang", "x"])
    if found.empty:
        return None
    x = np.frombuffer(b"".join(found["x"]), dtype=np.float32).reshape(len(found), FEATURES)
    return LanguageModel.fit(x, found["lang"].to_numpy(dtype=object))


def with_language(docs: DataFrame, model: LanguageModel | None, batch: int = 100) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row of ``docs``, from its whole ``text`` alone.

    NULL texts, texts without a letter, and all texts when there is no model get ``und`` with score 0. Columns of ``docs``
    with these names are replaced. Texts become Python strings ``batch`` rows at a time, which keeps workers small.
    """
    kept = docs.select(*[F.col(f"`{f.name}`") for f in docs.schema if f.name not in ("lang_pred", "score")])
    names = [*kept.columns, "lang_pred", "score"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, batch):
                some = whole.slice(at, batch)
                texts = some.column("text").to_pylist()
                langs, scores = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
                known = [i for i, t in enumerate(texts) if model and t and any(map(str.isalpha, t))]
                if known:
                    langs[known], scores[known] = model.predict([texts[i] for i in known])
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(langs, pa.string()), pa.array(scores)], names=names)

    schema = T.StructType([*kept.schema, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return kept.mapInArrow(predict, schema)


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document is kept from training: CRC-32 of its id, as text, leaves no remainder."""
    return F.crc32(doc_id.cast("string")) % parts == 0
