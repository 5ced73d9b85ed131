"""Sentencepiece ids and source spans against the library's own."""

import os

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from courtside.llm import piece_encoding

ODD = ["héllo  wörld 漢字🙂 \n", "a▁b", "▁", " ", "x\0y", "<s> hi </s><0x0A>", "  lead", "trail  ", "\t\ta\x01b",
       "ＡＢＣ  ｶﾞ ① x　y  ", "éë ﷺ", "①①②½", "ff ﬁ ﬃ", " 　", "word " * 30_000, " " * 120_000, "é" * 60_000]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_path):
    with open(model_path, "rb") as file:
        return file.read()


def normalising(model, rule, **settings):
    """The model with another normalisation."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
    proto.normalizer_spec.ParseFromString(spec)
    proto.normalizer_spec.escape_whitespaces = True
    for name, value in settings.items():
        setattr(proto.normalizer_spec, name, value)
    return proto.SerializeToString()


def assert_same_as_library(model, texts):
    library, encoder = sentencepiece.SentencePieceProcessor(model_proto=model), piece_encoding.PieceEncoder(model)
    for text in texts:
        expected = [(p.id, p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
        found = list(zip(*(x.tolist() for x in encoder.encode(text))))
        size = len(text.encode())
        assert found == [(library.bos_id(), 0, 0), *expected, (library.eos_id(), size, size)], text[:50]


def test_ids_and_spans_of_all_texts(model, texts):
    assert_same_as_library(model, ODD + [t for t in texts.values() if t])


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_compiled_character_maps(model, rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    spec = sentencepiece_model_pb2.NormalizerSpec.FromString(library.serialized_normalizer_spec())
    assert piece_encoding.character_rules(spec.precompiled_charsmap) == dict(library.Decompile())
    for extra in (True, False):
        assert_same_as_library(normalising(model, rule, remove_extra_whitespaces=extra, add_dummy_prefix=True), ODD)


def test_encoded_documents(spark, documents, texts, no_documents, model, model_path):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = {r["doc_id"]: r for r in piece_encoding.encode_pieces(documents, model_path).collect()}
    assert len(found) == len(texts)
    for i, text in texts.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert found[i]["ids"] == ids and found[i]["decoded"] == library.decode(ids)
        assert len(found[i]["starts"]) == len(found[i]["ends"]) == len(ids)
    assert found[90]["ids"] == found[91]["ids"] == [library.bos_id(), library.eos_id()]
    assert piece_encoding.encode_pieces(no_documents, model_path).collect() == []
