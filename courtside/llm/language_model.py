"""Likelihood of whole documents under a gated recurrent language model.

Word counts come from the whole training part of the corpus.  The most frequent
words are units of the network; every other word is seen as its ending, and is
told from other words with that ending by its count:

    P(word) = P(ending | what came before) * (count + 1) / (words and occurrences there)

The network is trained on all training texts, each in one round, where they lie: each
task trains a copy of the weights, and the copies are averaged after each round.

Words travel as 64-bit keys whose upper five bits name the ending.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.recurrent import Network
from courtside.llm.storage import stored
from courtside.llm.words import document_bytes, spaced_words, word_hashes

# Ending of a word by its last byte: a letter, a full stop, a comma, other ASCII, the rest.
_ENDINGS = np.array([c - 97 if 97 <= c <= 122 else 26 if c == 46 else 27 if c == 44
                     else 28 if c < 128 else 29 for c in range(256)], np.uint64)
ENDINGS = 32
END_KEY = np.uint64(31 << 59)
# Texts that one call of the network reads side by side.
SIDE_BY_SIDE = 2000


def token_keys(text: bytes) -> np.ndarray:
    """Keys of a text's words, A-Z folded to lower case, and of its end."""
    words = spaced_words(text.lower())
    last = np.frombuffer(b"".join(w[-1:] for w in words), np.uint8)
    return np.append(word_hashes(words) >> np.uint64(5) | _ENDINGS[last] << np.uint64(59), END_KEY)


def count_tokens(docs: DataFrame) -> DataFrame:
    """How often every token occurs: key, n.  Tasks count before Spark adds up."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keys, n = np.unique(np.concatenate([token_keys(t) for t in batch["text"]]),
                                    return_counts=True)
                yield pd.DataFrame({"key": keys.view(np.int64), "n": n})
    return docs.select("text").mapInPandas(count, "key long, n long").groupBy("key").agg(
        F.sum("n").alias("n"))


class Vocabulary:
    """The commonest words with their counts, and the units of the network."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, own_unit: int, classes: int):
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], counts[order]
        common = np.argsort(-counts, kind="stable")
        common = common[keys[common] != END_KEY][:own_unit]
        unit = {key: i for i, key in enumerate(keys[common].tolist())}
        # Words without a unit of their own have that of their ending; the end is an ending too.
        self.units = np.array([unit.get(key, len(common) + (key >> 59))
                               for key in self.keys.tolist()], int)
        self.endings = len(common)
        mass = np.sqrt(counts[common].astype(float))
        bins = np.minimum((np.cumsum(mass) - mass) / max(mass.sum(), 1) * classes, classes - 1)
        self.classes = np.concatenate([np.unique(bins.astype(int), return_inverse=True)[1],
                                       np.zeros(ENDINGS, int)])
        self.classes[self.endings:] = np.arange(ENDINGS) + (self.classes.max() + 1
                                                            if len(common) else 0)
        self.end = self.endings + ENDINGS - 1

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unit and count of every token; the count is -1 for words not held here."""
        if not len(self.keys):
            return (tokens >> np.uint64(59)).astype(int), np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.keys, tokens), len(self.keys) - 1)
        held = self.keys[at] == tokens
        return (np.where(held, self.units[at], self.endings + (tokens >> np.uint64(59)).astype(int)),
                np.where(held, self.counts[at], -1))


def in_turns(docs: DataFrame, rounds: int) -> DataFrame:
    """Texts with the round that trains on each: text, turn.  Rows take turns as they lie, so
    that copies of one text are spread over all rounds."""
    return docs.select("text", F.pmod(F.monotonically_increasing_id(), F.lit(rounds)).alias("turn"))


def _train(sample: DataFrame, vocabulary, network: Network, rounds: int) -> Network:
    """Average the networks that tasks train on their part of the texts, several times."""
    spark = sample.sparkSession

    def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, weight = 0.0, 0
        for batch in batches:
            for values, n in zip(batch["weights"], batch["n"]):
                total, weight = total + np.frombuffer(values, np.float32) * float(n), weight + n
        if weight:
            yield pd.DataFrame({"weights": [(total / weight).astype(np.float32).tobytes()],
                                "n": [weight]})

    for turn in range(rounds):
        current = spark.sparkContext.broadcast(network)

        def learn(batches: Iterator[pd.DataFrame], current=current) -> Iterator[pd.DataFrame]:
            start, seen = current.value, 0
            own = Network(start.classes, start.end, start.width, start.weights)
            for batch in batches:
                units = [vocabulary.value.look_up(token_keys(t))[0] for t in batch["text"]]
                if units:
                    units = np.concatenate(units)
                    own.train(units)
                    seen += len(units)
            if seen:
                yield pd.DataFrame({"weights": [own.weights.tobytes()], "n": [seen]})

        trained = sample.where(F.col("turn") == turn).select("text").mapInPandas(
            learn, "weights binary, n long")
        trained = stored(trained, "trained-weights")
        copies = trained.count()
        while copies > 16:
            copies = -(-copies // 16)
            trained = trained.repartition(copies).mapInPandas(average, "weights binary, n long")
        rows = pd.DataFrame([r.asDict() for r in trained.collect()], columns=["weights", "n"])
        for values in next(average(iter([rows])), {"weights": []})["weights"]:
            network = Network(network.classes, network.end, network.width,
                              np.frombuffer(values, np.float32))
    return network


def score_documents(documents: DataFrame, training: Column, id_col: str = "doc_id",
                    text_col: str = "text", held_words: int = 100_000, own_unit: int = 1000,
                    classes: int = 32, rounds: int = 3) -> DataFrame:
    """Log10 probability of every whole text; ``training`` marks the rows to learn from.

    Counts and network learn from all training rows.  Each task holds the ``held_words`` commonest words; the counts of the others come
    by a join.  Returns doc_id, n_tokens (words and the end), n_known (tokens seen in
    training), train_tokens, base_score (under counts alone, add-one smoothed) and
    score (under the model), one row per input row.  Null and empty texts are an end.
    """
    spark = documents.sparkSession
    docs = document_bytes(documents.where(training), id_col, text_col)
    counts = stored(count_tokens(docs), "token-counts")
    ending = F.shiftrightunsigned("key", 59)
    totals = {row["ending"]: row for row in counts.groupBy(ending.alias("ending")).agg(
        F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    train_tokens = sum(row["n"] for row in totals.values())
    distinct = sum(row["words"] for row in totals.values())
    top = counts.orderBy(F.desc("n"), "key").limit(held_words).toPandas()
    vocabulary = Vocabulary(top["key"].to_numpy(np.int64).view(np.uint64), top["n"].to_numpy(np.int64),
                            own_unit, classes)
    # What remains of each ending when the words with a unit of their own are taken out.
    apart = vocabulary.units < vocabulary.endings
    kinds = (vocabulary.keys >> np.uint64(59)).astype(int)
    occurrences, sorts = np.zeros(ENDINGS), np.zeros(ENDINGS)
    for kind, row in totals.items():
        occurrences[kind], sorts[kind] = row["n"], row["words"]
    occurrences -= np.bincount(kinds[apart], vocabulary.counts[apart], ENDINGS)
    sorts -= np.bincount(kinds[apart], minlength=ENDINGS)
    unit_counts = np.append(np.zeros(vocabulary.endings), occurrences)
    unit_counts[vocabulary.units[apart]] = vocabulary.counts[apart]
    # The log of what a count is divided by; the end is certain once its ending is known.
    divisor = np.log10(occurrences + sorts + 1)

    network = Network(vocabulary.classes, vocabulary.end).start(unit_counts)
    words = spark.sparkContext.broadcast(vocabulary)
    network = _train(in_turns(docs, rounds), words, network, rounds)
    model = spark.sparkContext.broadcast(network)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SIDE_BY_SIDE):
                part = batch.iloc[at:at + SIDE_BY_SIDE]
                tokens = [token_keys(t) for t in part["text"]]
                found = [words.value.look_up(t) for t in tokens]
                likely = model.value.score([units for units, _ in found]) / np.log(10)
                rows = []
                for keys, (units, n) in zip(tokens, found):
                    logs = np.log10(np.maximum(n, 0) + 1.0)
                    rare = (units >= words.value.endings) & (units != words.value.end)
                    rows.append((len(keys), int((n > 0).sum()), logs.sum(), logs[rare].sum()
                                 - divisor[units[rare] - words.value.endings].sum(),
                                 keys[n < 0].view(np.int64)))
                out = pd.DataFrame(rows, columns=["n_tokens", "held", "all_logs", "rare_logs", "rest"])
                out["rare_logs"] += likely
                out.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield out.assign(row=part["row"].to_numpy())

    id_type = documents.schema[id_col].dataType.simpleString()
    scored = stored(document_bytes(documents, id_col, text_col)
                    .withColumn("row", F.monotonically_increasing_id())
                    .mapInPandas(score, f"doc_id {id_type}, n_tokens long, held long, all_logs double, "
                                        "rare_logs double, rest array<long>, row long"), "scores")
    rest = (scored.select("row", F.explode("rest").alias("key")).join(counts, "key")
            .groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("logs")))
    logs, known = F.coalesce("logs", F.lit(0.0)), F.coalesce("known", F.lit(0))
    return scored.join(rest, "row", "left").select(
        "doc_id", "n_tokens", (F.col("held") + known).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("all_logs") + logs - F.col("n_tokens") * F.log10(F.lit(float(train_tokens + distinct + 1))))
        .alias("base_score"), (F.col("rare_logs") + logs).alias("score"))
