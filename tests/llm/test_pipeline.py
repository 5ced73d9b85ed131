"""Pipeline stages on rows whose ids are missing or repeated."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars long"


def kept_rows(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_near_duplicates_keep_rows_without_id_and_one_of_repeated_rows(spark):
    text = " ".join(f"word{i}" for i in range(40))
    rows = [(1, text), (1, text), (2, text), (3, "another text"), (3, "another text"),
            (None, "no id"), (None, "none here"), (4, None), (4, None)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], SCHEMA)
    assert kept_rows(corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")) == sorted(
        [(1, text), (3, "another text"), (None, "no id"), (None, "none here"), (4, None)], key=str)


def test_personal_data_goes_from_rows_without_id_and_repeated_ids(spark):
    # Made-up addresses and card number.
    rows = [(None, "write to a.b@mail.example now"), (None, "card 4111 1111 1111 1111"),
            (1, "ask me@here.example"), (1, "or rather you@there.example today"), (2, "nothing"), (2, None)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], SCHEMA)
    assert kept_rows(corpus_pipeline.remove_personal_data(spark, docs, "")) == sorted(
        [(None, "write to <email> now"), (None, "card <card>"), (1, "ask <email>"),
         (1, "or rather <email> today"), (2, "nothing"), (2, None)], key=str)


def test_whole_pipeline_on_odd_rows(spark, tmp_path):
    """All stages on a small table with missing, repeated and very long texts, and with
    columns named like those that operators add."""
    # Made-up sentences in two languages.
    english = "the people of this town said that they would not go there because it was late {}"
    german = "die leute aus dieser stadt sagten dass sie nicht dorthin gehen weil es schon dunkel war {}"
    texts = {i: " ".join((english if i % 2 else german).format(f"{i}x{j}") for j in range(4)) for i in range(40)}
    texts |= {40: texts[3], 41: texts[3], 42: None, 43: "", 44: "12 34", 45: texts[5] + " a b c d e f g h i j k l",
              46: texts[7] + " write to me@there.example", 47: " ".join(f"{english.format(j)}" for j in range(20_000))}
    rows = [(i, t, "en" if i % 2 else "de", "web", len(t or ""), 0.25, "mine", True) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, "
                                "benchmark_hits string, rejected boolean").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "a b c d e f g h i j k l")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert {(r["score"], r["benchmark_hits"], r["rejected"]) for r in kept.collect()} == {(0.25, "mine", True)}
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {3, 47} <= set(found) and not {40, 41, 42, 43, 44, 45} & set(found)
    assert all(bytes(r["decoded"]) for r in found.values())
    assert b"me@there.example" not in b"".join(bytes(r["decoded"]) for r in found.values())
    assert bytes(found[3]["decoded"]).decode() == texts[3]


def test_whole_pipeline_without_documents(spark, tmp_path):
    for name, columns in (("documents", "doc_id long, text string, lang string, source string, n_chars long"),
                          ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
