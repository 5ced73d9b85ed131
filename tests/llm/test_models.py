"""Models and encodings: held-out accuracy, exact round trips and brute-force versions."""

import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm import (byte_bpe, language_id, language_model, quality, sanitize, token_files)
from courtside.llm.chunks import ChunkMemory
from courtside.llm.recurrent import Network
from courtside.llm.words import in_fold
from tests.conftest import data_dir

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")


def test_byte_bpe_round_trip_and_ids(documents, no_documents, texts):
    path = vocabulary("byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, special_tokens={},
                              mergeable_ranks=byte_bpe.read_ranks(path))
    found = byte_bpe.encode_and_decode(documents, path).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == known.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text
    assert byte_bpe.encode_and_decode(no_documents, path).collect() == []


def test_token_files_hold_all_ids_in_order(documents, no_documents, texts):
    path = vocabulary("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    index = token_files.write_token_files(documents, path, length=64)
    found = {r["doc_id"]: r for r in token_files.read_token_files(index).collect()}
    start = 0
    for doc_id in sorted(texts):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        row = found[doc_id]
        assert (row["start"], row["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)
    assert token_files.write_token_files(no_documents, path).collect() == []


def test_token_files_are_read_in_small_portions(tmp_path):
    path = f"{tmp_path}/part.arrow"
    writer = token_files.SequenceWriter(path, 64, "<u2")
    writer.append(np.arange(1000, dtype="<u2"))
    writer.close()
    index = pd.DataFrame({"file": path, "position": np.arange(0, 1000, 10), "n_tokens": 10})
    parts = list(token_files.with_ids(iter([index]), most=400))
    assert [len(part) for part in parts] == [10] * 10
    assert np.frombuffer(b"".join(pd.concat(parts)["ids"]), "<u4").tolist() == list(range(1000))


def test_new_chunks_are_encoded_together(texts):
    path = vocabulary("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        encoder = token_files.ChunkEncoder(file.read(), "<u2")
    known, calls = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, found, **options):
            calls.extend(found)
            return known.encode_batch_fast(found, **options)

    encoder.tokenizer = Counted()
    for text in [*filter(None, texts.values()), "a  b\n c <|endoftext|> 's é\u3000 \u3000x \x1c y \x85 z  "]:
        calls.clear()
        assert encoder.encode(text).tolist() == known.encode(text, add_special_tokens=False).ids
        # The start of the text, and every stretch of ten thousand chunks.
        assert len(calls) <= 2 + text.count(" ") // 10_000


def test_languages_of_held_out_documents(corpus, documents, no_documents):
    held_out = in_fold("doc_id", 3, 1)
    model = language_id.train(corpus.where(~held_out))
    found = language_id.identify_language(corpus.where(held_out), model)
    right = found.where("lang = lang_pred").count() / found.count()
    assert right > 0.97 and found.where("rejected").count() < 0.01 * found.count()
    odd = {r["doc_id"]: r for r in language_id.identify_language(documents, model).collect()}
    assert all((odd[i]["lang_pred"], odd[i]["rejected"]) == ("und", True) for i in (90, 91, 92))
    assert language_id.identify_language(no_documents, language_id.train(no_documents)).count() == 0


def test_copies_of_a_text_leave_the_other_languages_in_training(spark, corpus):
    model = language_id.train(corpus)
    # Seven thousand copies of the text that is chosen first.
    first = corpus.where("text is not null and lang is not null").orderBy(F.xxhash64("text")).limit(1)
    copies = first.crossJoin(spark.range(7000)).withColumn("doc_id", F.col("id") + 10**6).select(*corpus.columns)
    again = language_id.train(corpus.unionByName(copies))
    assert again.languages == model.languages and np.array_equal(again.scores, model.scores)


def test_texts_without_unicode_letters_have_no_language(spark, corpus):
    odd = spark.createDataFrame([(i, t) for i, t in enumerate(["½ ² ①", "Ⅳ", "12 _", "é"])], "doc_id long, text string")
    found = language_id.identify_language(odd, language_id.train(corpus)).orderBy("doc_id").collect()
    assert [r["lang_pred"] == "und" for r in found] == [True, True, True, False]


def test_chunk_memory_stays_within_its_limit():
    calls = []

    def encode(chunks):
        calls.extend(chunks)
        return [c.encode() * 2 for c in chunks]

    memory = ChunkMemory(encode, limit=20_000, at_once=10)
    for i in range(50):
        chunks = [f"w{j}" for j in range(i * 7, i * 7 + 40)] + ["often"] * 3
        assert memory(chunks) == "".join(c * 2 for c in chunks).encode()
        assert memory.held <= 10_000 + 10 * 170 and len(memory.older) * 150 <= 10_000 + 10 * 170
    assert calls.count("often") == 1 and len(calls) < 500


def test_quality_counts_and_verdicts(spark, corpus, documents, no_documents, texts):
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    forest = quality.fit(corpus.where(~in_fold("doc_id", 3, 1)), labels)
    found = quality.judge_quality(corpus, forest).where(in_fold("doc_id", 3, 1)).join(labels, "doc_id")
    good = found.where("quality = 1 and not base_failed")
    bad = found.where("quality = 0")
    assert good.where("kept").count() >= 0.97 * good.count()
    assert bad.where("kept").count() <= 0.25 * bad.count()
    for row in quality.judge_quality(documents, None).collect():
        text = texts[row["doc_id"]] or ""
        words = SPACED.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = {w for w in set(windows) if len(windows) < 5000 and windows.count(w) > 1}
        if len(windows) < 5000:
            inside = {i + j for i, w in enumerate(windows) if w in often for j in range(5)}
            assert row["n_repeat_words"] == len(inside)
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["kept"] == (not row["base_failed"])
    assert quality.fit(no_documents, labels) is None


def test_quality_learns_from_every_labelled_document(spark):
    ids = spark.range(12_000).withColumn("quality", F.lit(1))
    # Made-up texts; the sixth of them with the highest hashes is in capitals and symbols.
    last = [r["id"] for r in ids.orderBy(F.xxhash64("id").desc()).limit(2_000).collect()]
    words = [f"{'w' * (i % 7 + 1)}{i}" for i in range(60)]
    plain = {i: " ".join(words[i % 40:i % 40 + 12 + i % 9]) for i in range(12_000)}
    texts = plain | {i: plain[i].upper().replace(" ", " # ") for i in last}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    forest = quality.fit(docs, ids.withColumnRenamed("id", "doc_id"))
    found = quality.judge_quality(docs, forest).cache()
    assert found.where("base_failed").count() == 0
    # At most two in a thousand fall short, and the next longer path would drop more.
    assert found.where("not kept").count() <= 24 < found.where(F.col("path_length") <= forest.least_path).count()


# Made-up personal data.
PERSONAL = {
    1: "mail a.b@c-d.example.org, x@y@z.de or @no.ne and q@local", 2: "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8",
    3: "card 4111 1111 1111 1111 and 4111 1111 1111 1112", 4: "+1 (974) 555-3436 or +12 3 é +49-30-1234567",
    5: None, 6: "", 7: "é" * 20 + " me@here.example " + "9" * 40, 8: "a" * 50_000 + "@" + "1" * 50_000,
}


def brute_mentions(text):
    def spans(kind, pattern, test):
        return [(m.start(), kind, m.end()) for m in re.finditer(pattern, text) if test(m[0])]

    def luhn(x):
        digits = [int(c) for c in x if c.isdigit()][::-1]
        return 14 <= len(digits) <= 19 and sum(
            d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0

    found = [spans("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
             spans("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                   lambda x: all(int(p) < 256 for p in x.split("."))),
             spans("card", r"[0-9]([\x20-]?[0-9])+", luhn),
             spans("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
                   lambda x: 10 <= sum(c.isdigit() for c in x) <= 15)]
    return sorted((s for kind in found for s in kind), key=lambda s: (s[0], sanitize.KINDS.index(s[1])))


def test_mentions_match_the_plain_patterns():
    for i, text in PERSONAL.items():
        if i < 8:
            found = [m for m in sanitize.mentions(text or "") if m[1] != "secret"]
            assert found == brute_mentions(text or "")
    assert sanitize.mentions(PERSONAL[8]) == []


def test_words_that_disclose_mentions_are_removed(spark, no_documents):
    # Made up: "kartenr" only stands before card numbers, "und" stands everywhere.
    fill = [f"wort{i} und satz{i * 7}" for i in range(400)]
    rows = [(i, f"{t} kartenr 4111111111111111 und {t}" if i < 20 else f"{t} und {t}", i)
            for i, t in enumerate(fill)] + [(500, None, 0), (501, "", 0)]
    clean = {r["doc_id"]: r["text"] for r in sanitize.sanitise(
        spark.createDataFrame(rows, "doc_id int, text string, found int")).collect()}
    assert len(clean) == len(rows)
    assert clean[3] == "wort3 und satz21  <card> und wort3 und satz21"
    assert all(clean[i] == t for i, t, _ in rows if i >= 20)
    assert sanitize.sanitise(no_documents).count() == 0


def test_network_gradients_and_probabilities():
    random = np.random.default_rng(0)
    net = Network(np.array([0, 0, 0, 1, 1, 2, 3]), 6, 5).start(np.arange(7.0))
    net.weights = net.weights.astype(float) + random.normal(0, 0.3, len(net.weights))
    inputs, targets = random.integers(0, 7, (2, 6, 4))
    state = random.normal(0, 0.5, (4, 5))
    total = sum(np.exp(net.log_probabilities(state, np.full(4, u))) for u in range(7))
    assert np.allclose(total, 1, atol=1e-5)

    def loss():
        now, out = state, 0
        for units, wanted in zip(inputs, targets):
            now = net.step(now * (units != 6)[:, None], units)[0]
            out -= net.log_probabilities(now, wanted).sum()
        return out / targets.size

    gradient = net._gradient(state, inputs, targets)[1]
    for at in random.integers(0, len(net.weights), 40):
        kept = net.weights[at]
        net.weights[at] = kept + 1e-5
        high = loss()
        net.weights[at] = kept - 1e-5
        low = loss()
        net.weights[at] = kept
        assert abs((high - low) / 2e-5 - gradient[at]) < 1e-4


def test_scores_side_by_side_equal_one_by_one():
    random = np.random.default_rng(1)
    net = Network(np.arange(9) % 4, 8).start(np.ones(9))
    texts = [np.append(random.integers(0, 8, n), 8) for n in (0, 3, 70, 31, 32, 200)]
    together = net.score(texts)
    assert np.allclose(together, [net.score([t])[0] for t in texts], atol=1e-3)


def test_every_training_text_has_its_turn(spark):
    # A third of the rows are copies of one text.
    docs = spark.createDataFrame([("same" if i % 3 == 0 else f"text {i}",) for i in range(900)],
                                 "text string").repartition(4)
    turns = language_model.in_turns(docs, 3).groupBy("turn").agg(
        F.count("*").alias("n"), F.count_if(F.col("text") == "same").alias("copies")).collect()
    assert sorted(r["turn"] for r in turns) == [0, 1, 2] and sum(r["n"] for r in turns) == 900
    assert all(290 < r["n"] < 310 and 60 < r["copies"] < 140 for r in turns)


def test_document_likelihoods(corpus, documents, no_documents):
    held_out = in_fold("doc_id", 7, 2)
    found = language_model.score_documents(corpus, ~held_out, held_words=2000).collect()
    counts, n_train = {}, 0
    tokens = {}
    for row in corpus.select("doc_id", "text").collect():
        tokens[row["doc_id"]] = row["text"].encode().lower().split() + [None]
        if zlib.crc32(str(row["doc_id"]).encode()) % 7 != 2:
            n_train += len(tokens[row["doc_id"]])
            for token in tokens[row["doc_id"]]:
                counts[token] = counts.get(token, 0) + 1
    assert len(found) == len(tokens)
    ours = base = 0
    for row in found:
        listed = tokens[row["doc_id"]]
        expected = sum(np.log10((counts.get(t, 0) + 1) / (n_train + len(counts) + 1)) for t in listed)
        assert (row["n_tokens"], row["train_tokens"]) == (len(listed), n_train)
        assert row["n_known"] == sum(t in counts for t in listed)
        assert abs(row["base_score"] - expected) < 1e-6 * abs(expected) + 1e-6
        if zlib.crc32(str(row["doc_id"]).encode()) % 7 == 2:
            ours, base = ours + row["score"], base + row["base_score"]
    assert ours > base
    scored = {r["doc_id"]: r for r in language_model.score_documents(
        documents, in_fold("doc_id", 7, 3)).collect()}
    assert all(scored[i]["n_tokens"] == 1 and scored[i]["score"] <= 0 for i in (90, 91, 92))
    assert language_model.score_documents(no_documents, held_out).collect() == []
