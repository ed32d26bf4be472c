"""Piece encoding against the library that defines it, with spans checked on the source bytes."""

import hashlib
import os

import pytest
import sentencepiece

from hiringlake.llm.piece_encoding import Normalizer, PieceModel, _message, decode_pieces, document_pieces, encode_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made-up texts with odd spacing, symbols that stand for spaces, rare scripts and control characters.
TEXTS = ["", " ", "   ", "plain words here", "  two  spaces ", "▁ mark ▁", " ▁", "<s> not an end </s>", "a\tb\n\nc\r", "\x00\x01",
         "ﬁne ① ｶﾞｷﾞ ﷺ Å", "é 각 　 wide", "🎉🏽👩‍👩‍👧", "x" * 5000, "word " * 3000]


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc", "nmt_nfkc_cf", "identity"])
@pytest.mark.parametrize("trim", [True, False])
def test_normalizer_matches_library(rule, trim):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name=rule, add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=trim)
    ours = Normalizer(dict(_message(library.serialized_model_proto()))[3])
    every_char = "".join(chr(c) + "a " for c in range(1, 0x3000))
    for text in [*TEXTS, every_char]:
        normal, origin = ours(text)
        assert normal == library.normalize(text), text[:40]
        assert len(origin) == len(normal.encode()) + 1
        assert all(a <= b for a, b in zip(origin, origin[1:])) and origin[-1] <= len(text.encode())


def test_mapped_characters_lead_back_to_their_source():
    library = sentencepiece.SentencePieceNormalizer(
        rule_name="nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True)
    normal, origin = Normalizer(dict(_message(library.serialized_model_proto()))[3])("  ﬁt  ①")
    assert normal == "▁fit▁1"
    assert origin.tolist() == [2, 2, 2, 2, 2, 5, 6, 6, 6, 8, 11]


def test_ids_spans_and_decoding(spark):
    rows = [(i, t, "clash", 7) for i, t in enumerate([*TEXTS, None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, starts long")
    pieces = encode_pieces(docs, MODEL)
    library = PieceModel(open(MODEL, "rb").read()).processor
    decoded = {r.id: r.text for r in decode_pieces(pieces, MODEL).collect()}
    found = {r.id: r for r in pieces.collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        text = text or ""
        ids = library.encode(text, add_bos=True, add_eos=True)
        row = found[i]
        assert row.token_ids == b"".join(x.to_bytes(4, "little") for x in ids)
        assert len(row.starts) == len(row.stops) == len(ids)
        source = text.encode()
        assert b"".join(source[a:b] for a, b in zip(row.starts, row.stops)) == source
        assert decoded[i] == library.decode(ids)


def test_query_digests(spark, data_dir):
    folder = f"{data_dir}/odd"
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    expected = set()
    for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        expected.add((r.doc_id, len(ids), hashlib.sha256(b"".join(x.to_bytes(4, "little") for x in ids)).hexdigest(),
                      hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert set(map(tuple, document_pieces(spark, folder).collect())) == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode_pieces(encode_pieces(docs, MODEL), MODEL).collect() == []
