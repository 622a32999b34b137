"""SentencePiece encoding against the library, on texts made up for these tests."""

import hashlib
import os
import random

import pytest
import sentencepiece

from parcelcalc.llm import piece_bpe

ODD_TEXTS = [None, "", " ", "   ", " \n\t", "▁", "é漢😀\u0000", "x" * 30_000, "a b " * 20_000]
LETTERS = " \t\n▁abcdethinger.,0123äéＡ①ﬁ΅가梦🎉　\x00ﷺ​﻿­ḍ̇"


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def with_character_map(model: bytes, rule: str, settings: bytes) -> bytes:
    """The model with a compiled character map of the library; a repeated message overrides fields of the first."""
    known = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_model_proto()
    spec = next(value for number, value in piece_bpe.message(known) if number == 3) + settings
    size, length = len(spec), b""
    while size > 127:
        length += bytes([size & 127 | 128])
        size >>= 7
    return model + b"\x1a" + length + bytes([size]) + spec


# The settings switch the prefix space (field 3) and the removal of repeated spaces (field 4) on or off.
@pytest.mark.parametrize(("rule", "settings"), [(None, b""), ("nmt_nfkc", b"\x20\x01"), ("nfkc", b"\x20\x00"), ("nmt_nfkc_cf", b"\x18\x00\x20\x01")])
def test_ids_spans_and_decoded_text_equal_those_of_the_library(model_path, rule, settings):
    with open(model_path, "rb") as f:
        model = f.read()
    if rule:
        model = with_character_map(model, rule, settings)
    library = sentencepiece.SentencePieceProcessor()
    library.LoadFromSerializedProto(model)
    coder = piece_bpe.PieceBpe(model)
    draw = random.Random(7)
    for text in [t or "" for t in ODD_TEXTS] + ["".join(draw.choices(LETTERS, k=draw.randint(1, 60))) for _ in range(2000)]:
        pieces = library.encode(text, return_type="proto").pieces
        ids, borders = coder.encode(text)
        assert ids.tolist() == [p.id for p in pieces]
        assert borders[1:].tolist() == [p.end for p in pieces]
        assert coder.decode(ids.tolist()) == library.decode(ids.tolist())


def test_decoding_any_ids(model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    with open(model_path, "rb") as f:
        coder = piece_bpe.PieceBpe(f.read())
    draw = random.Random(3)
    for _ in range(2000):
        # Many ids of single bytes, so that most byte sequences are no characters.
        ids = [draw.choice([draw.randrange(32_000), draw.randrange(3, 259)]) for _ in range(draw.randint(0, 9))]
        assert coder.decode(ids) == library.decode(ids)


def test_whole_documents(documents, model_path):
    rows = piece_bpe.encoding_digests(documents(list(enumerate(ODD_TEXTS))), model_path).collect()
    decoded = [(t or "").replace("▁", " ") for t in ODD_TEXTS]
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {i: hashlib.sha256(t.encode()).hexdigest() for i, t in enumerate(decoded)}
    assert {r.doc_id: r.n_source_bytes for r in rows} == {i: len((t or "").encode()) for i, t in enumerate(ODD_TEXTS)}
    (row,) = piece_bpe.encode_documents(documents([(1, "naïve idea")]), model_path).collect()
    spans = [("naïve idea".encode()[a:b]).decode() for a, b in zip(row.borders, row.borders[1:], strict=False)]
    assert "".join(spans) == "naïve idea" and len(row.token_ids) == len(spans)
    assert piece_bpe.encoding_digests(documents([]), model_path).collect() == []
