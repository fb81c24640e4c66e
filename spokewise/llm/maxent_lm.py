"""A hashed maximum-entropy language model that scores documents.

The probability of a word is factored into that of its class and that of the word within its
class. The most frequent tokens are classes of their own, all others are classed by
their last letters. A softmax over the classes looks at hashed features of the words before: the last
word, the one before it (a skip), and pairs of classes next to each other and with a gap. Within
a class, words follow their smoothed counts, since an open vocabulary of many millions
leaves no room for weights of each.

Counts cover all training documents. Training is distributed: in each round, every task starts from the shared weights, makes
gradient steps on its own documents of that round, and sends back what it changed; Spark averages the changes
per feature. The rounds split the documents between them, so one pass over the corpus trains the model.

Counts of the ``FREQUENT`` commonest words go to every task; the rest of the vocabulary grows with the corpus
and is joined to the rare words of each document instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.words import hashed_words, map_texts, mixed, text_blocks
from spokewise.session import written

HEAD = 31
CLASSES = 64
SLOTS = 4096
FEATURES = 4
FREQUENT = 1 << 19
END = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Vocabulary:
    """What every task knows: the tokens with own classes, frequent words, and each class's size.

    A frequent word lies in the slot that its hash names, with the logarithm of its count. Of words that meet in a
    slot the commonest is kept; the others are looked up like rare ones.
    """

    head: np.ndarray
    words: np.ndarray
    log_counts: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of several texts in order, each text's end included: hash, number of its text, class by ending."""
    h, of, ending = hashed_words(texts)
    ends = np.searchsorted(of, np.arange(len(texts)), side="right")
    tail = HEAD + (mixed(ending.astype(np.uint64)) % np.uint64(CLASSES - HEAD)).astype(np.int64)
    return np.insert(h, ends, END), np.insert(of, ends, np.arange(len(texts))), np.insert(tail, ends, HEAD)


def count_tokens(docs: DataFrame, most: int = 2_000_000) -> DataFrame:
    """``(word, class, n)`` over all texts; tasks sum up to ``most`` tokens before they send anything."""

    def summed(held: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
        h, c = (np.concatenate(x) for x in zip(*held))
        words, first, n = np.unique(h, return_index=True, return_counts=True)
        return pd.DataFrame({"word": words.view(np.int64), "class": c[first], "n": n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for _, texts in text_blocks(batch["text"]):
                h, _, c = tokens_of(texts)
                held.append((h, c.astype(np.int16)))
                size += len(h)
                if size >= most:
                    yield summed(held)
                    held, size = [], 0
        if held:
            yield summed(held)

    return map_texts(docs.select("text"), count, "word long, class int, n long").groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    # How many words there are by the eighth of a power of two of their count: a few hundred rows, whatever the corpus.
    size = F.floor(8 * F.log2("n")).cast("int")
    sizes = counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).orderBy(F.desc("size")).toPandas()
    enough = sizes["size"][sizes["words"].cumsum() <= FREQUENT]
    top = counts.where(size >= int(enough.min()) if len(enough) else F.lit(False)).toPandas().sort_values(["n", "word"], ascending=False)
    tail = counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
    tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
    tokens[tail["class"]], words[tail["class"]] = tail["n"], tail["v"]
    head = top[:HEAD]
    for i, (c, n) in enumerate(zip(head["class"], head["n"])):
        tokens[c] -= n
        words[c] -= 1
        tokens[i], words[i] = n, 1
    slots, log_counts = np.zeros(2 * FREQUENT, dtype=np.int64), np.zeros(2 * FREQUENT)
    rising = top["word"].to_numpy(dtype=np.int64)[::-1]
    slots[rising % len(slots)] = rising
    log_counts[rising % len(slots)] = np.log10(top["n"].to_numpy(dtype=float)[::-1] + 0.1)
    return Vocabulary(head["word"].to_numpy(dtype=np.int64), slots, log_counts, tokens, words)


def classes_of(h: np.ndarray, tail: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """The class of each token: its own for the most frequent ones, else by ending."""
    order = np.argsort(vocabulary.head)
    sorted_head = vocabulary.head[order]
    if not len(sorted_head):
        return tail
    at = np.minimum(np.searchsorted(sorted_head, h.view(np.int64)), len(order) - 1)
    return np.where(sorted_head[at] == h.view(np.int64), order[at], tail)


def features_of(h: np.ndarray, c: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Rows of the weight table that speak for each token's context; slot 0 stands for the start of a text."""

    def back(x: np.ndarray, k: int) -> np.ndarray:
        out = np.zeros(len(x), dtype=np.int64)
        out[k:] = np.where(of[k:] == of[:-k], x[:-k], 0)
        return out

    slot = 1 + (mixed(h) % np.uint64(SLOTS - 1)).astype(np.int64)
    c = c + 1
    pairs = [back(slot, 1), back(slot, 2), (back(c, 1) * (CLASSES + 1) + back(c, 2)) % SLOTS, (back(c, 1) * (CLASSES + 1) + back(c, 3)) % SLOTS]
    return np.column_stack([p + i * SLOTS for i, p in enumerate(pairs)])


def _logits(weights: np.ndarray, bias: np.ndarray, features: np.ndarray) -> np.ndarray:
    """One row of class scores per token. They stay far from overflow, since steps shrink as a class becomes certain."""
    out = weights[features[:, 0]]
    for column in features.T[1:]:
        out += weights[column]
    out += bias
    return out


def class_log_probabilities(weights: np.ndarray, bias: np.ndarray, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each token's class."""
    logits = _logits(weights, bias, features)
    return logits[np.arange(len(classes)), classes] - np.log(np.exp(logits).sum(axis=1))


def gradient_step(weights: np.ndarray, bias: np.ndarray, features: np.ndarray, classes: np.ndarray, rate: float) -> None:
    """Move the weights of the features seen towards the classes seen, in place."""
    error = np.exp(_logits(weights, bias, features))
    error /= -error.sum(axis=1, keepdims=True)
    error[np.arange(len(classes)), classes] += 1
    error = np.ascontiguousarray(error.T)
    for column in features.T:
        order = np.argsort(column.astype(np.uint16), kind="stable")
        ranked = column[order]
        first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        pace = (rate / (np.diff(np.append(first, len(ranked))) + 5.0)).astype(np.float32)
        weights[ranked[first]] += (np.add.reduceat(error.take(order, axis=1), first, axis=1) * pace).T


def train(docs: DataFrame, vocabulary: Vocabulary, rounds: int = 3, batch: int = 16384, rate: float = 0.6) -> tuple[np.ndarray, np.ndarray]:
    """Weights and bias of the class softmax; needs ``doc_id`` and ``text``."""
    bias = np.log((vocabulary.class_tokens + 0.1) / (vocabulary.class_tokens + 0.1).sum()).astype(np.float32)
    weights = np.zeros((FEATURES * SLOTS, CLASSES), dtype=np.float32)
    names = [f"g{i}" for i in range(CLASSES)]
    for turn in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((weights, bias, vocabulary.head))

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            start, bias, head = shared.value
            own, seen = start.copy(), np.zeros(len(start), dtype=bool)
            known = Vocabulary(head, *[np.zeros(0)] * 4)
            for pdf in batches:
                for _, texts in text_blocks(pdf["text"]):
                    h, of, tail = tokens_of(texts)
                    c = classes_of(h, tail, known)
                    x = features_of(h, c, of)
                    seen[x] = True
                    for at in range(0, len(c), batch):
                        gradient_step(own, bias, x[at : at + batch], c[at : at + batch], rate)
            rows = np.flatnonzero(seen)
            out = pd.DataFrame(own[rows] - start[rows], columns=names)
            out.insert(0, "slot", rows)
            yield out

        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == turn).select("text")
        changes = map_texts(part, learn, "slot long, " + ", ".join(f"{n} float" for n in names))
        mean = changes.groupBy("slot").agg(*[F.avg(n).cast("float").alias(n) for n in names]).toPandas()
        weights = weights.copy()
        weights[mean["slot"].to_numpy(dtype=np.int64)] += mean[names].to_numpy(dtype=np.float32)
        shared.unpersist()
    return weights, bias


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of every text under a unigram model and under the maximum-entropy model.

    Both tables need ``doc_id`` and ``text``; ``training`` is what the models learn from. Returns ``doc_id``,
    ``n_tokens`` (words and one end), ``n_known`` (of these, how many training has seen), ``train_tokens``, ``base_score`` and
    ``score``, one row per row of ``docs``. NULL texts count as empty. Without training texts all tokens are unknown and alike.
    """
    counts = written(count_tokens(training), "lm-counts")
    vocabulary = _vocabulary(counts)
    weights, bias = train(training, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, weights, bias))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, weights, bias = shared.value
        within = np.log10(known.class_tokens + 0.1 * (known.class_words + 1))
        for pdf in batches:
            rows, ids = pdf["row"].to_numpy(), pdf["doc_id"].to_numpy()
            for first, texts in text_blocks(pdf["text"]):
                h, of, tail = tokens_of(texts)
                c = classes_of(h, tail, known)
                x = features_of(h, c, of)
                model = np.empty(len(c))
                for at in range(0, len(c), 16384):
                    model[at : at + 16384] = class_log_probabilities(weights, bias, x[at : at + 16384], c[at : at + 16384])
                model = model / np.log(10) - within[c]
                word = h.view(np.int64)
                slot = word % len(known.words)
                common = known.words[slot] == word
                total = lambda v: np.bincount(of, weights=v, minlength=len(texts))
                yield pd.DataFrame({
                    "row": rows[first : first + len(texts)], "doc_id": ids[first : first + len(texts)], "word": None, "n": total(np.ones(len(of))).astype(np.int64),
                    "known": total(common).astype(np.int64), "counted": total(np.where(common, known.log_counts[slot], 0.0)), "model": total(model),
                }).astype({"word": "Int64"})
                rare = pd.DataFrame({"row": rows[first + of[~common]], "word": word[~common]}).groupby(["row", "word"], as_index=False, sort=False).size()
                yield rare.rename(columns={"size": "n"}).assign(doc_id=0, known=0, counted=0.0, model=0.0)

    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    parts = written(map_texts(numbered, score, "row long, doc_id long, word long, n long, known long, counted double, model double"), "lm-scores")
    seen = F.coalesce(counts["n"], F.lit(0))
    rare = parts.where("word is not null").select("row", "word", F.col("n").alias("times")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.when(seen > 0, F.col("times")).otherwise(0)).alias("rare_known"), F.sum(F.col("times") * F.log10(seen + 0.1)).alias("rare_counted"))
    tokens, words = vocabulary.class_tokens.sum(), vocabulary.class_words.sum()
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0))
    return parts.where("word is null").join(rare, "row", "left").select(
        "doc_id",
        F.col("n").alias("n_tokens"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (counted - F.col("n") * float(np.log10(tokens + 0.1 * (words + 1)))).alias("base_score"),
        (counted + F.col("model")).alias("score"),
    )
