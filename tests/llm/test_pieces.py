"""SentencePiece encoding and decoding against the library, odd texts included."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from hubsight.llm import pieces


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def made_up_texts() -> list[str]:
    """Texts invented for the tests: blanks, control characters, unknown characters and long runs."""
    pick = random.Random(1)
    texts = ["", " ", "  ", "\n", "a", " a  b\n\tc é ½ ﬁ 　x ", "▁▁x▁ y", "x" * 5000, "ab" * 3000, " " * 99 + "a", "日本語 🤖\0 z",
             "<s></s><0x41> <unk>", "�  ", "aaaaab" * 50, "龘" * 3000]
    texts += ["".join(pick.choice("aeinstrl  ") for _ in range(300)) for _ in range(100)]
    ranges = [(32, 1000), (0x2500, 0x3000), (0x4E00, 0x9000), (0x1F600, 0x1F650)]
    return texts + ["".join(chr(pick.randrange(*pick.choice(ranges))) for _ in range(100)) for _ in range(100)]


def test_codec_equals_the_library(model):
    library, own = SentencePieceProcessor(model_proto=model), pieces.PieceCodec(model)
    for text in made_up_texts():
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == library.decode(ids)
    for ids in ([35, 300], [0, 300], [1, 2], [205, 206, 300, 230, 2], [3, 131]):
        assert own.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_way_back_from_a_dead_end(model):
    """The longest piece at the start is often not the one that merging makes; the way back finds that one."""
    own = pieces.PieceCodec(model)
    pick = random.Random(2)
    for _ in range(3000):
        text = "▁" + "".join(pick.choice("theraindosl") for _ in range(pick.randrange(1, 15)))
        assert own.split(text) == own._merged(text)


def test_tables_are_encoded_and_read_back(spark, model):
    rows = [(1, "Grüße,  🤖\n", "x"), (1, "Grüße,  🤖\n", "x"), (2, None, None), (None, "", "y"), (3, "w" * 100_000, "z")]
    table = spark.createDataFrame(rows, "id long, text string, TOKENS string")
    encoded = pieces.encode(table, model)
    assert encoded.columns == ["id", "n_tokens", "tokens"] and encoded.count() == len(rows)
    assert {(r["id"], r["decoded"]) for r in pieces.decode(encoded, model).collect()} == {(i, t or "") for i, t, _ in rows}
    both = pieces.encode(table, model, read_back=True).filter("id = 2").first()
    assert (both["n_tokens"], bytes(both["tokens"]), both["decoded"]) == (2, b"\1\0\0\0\2\0\0\0", "")
    assert pieces.encode(table.limit(0), model).count() == 0


def test_other_models_are_refused(model):
    from sentencepiece import sentencepiece_model_pb2

    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec.trainer_spec.model_type = spec.trainer_spec.UNIGRAM
    with pytest.raises(ValueError):
        pieces.PieceCodec(spec.SerializeToString())
