import random
import struct
from dataclasses import replace
from unittest import mock

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from courtform.llm import piece_coding, queries
from courtform.llm.piece_coding import Decoder, Encoder
from courtform.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from tests.compare import collect_rows
from tests.llm.corpora import documents, get_query_plan, prose, with_clashing_columns

MODEL = PieceModel.load(queries.PIECE_MODEL)
ENCODER = Encoder(MODEL, MODEL.tokenizer(), verify=True)
REFERENCE_PROCESSOR = sentencepiece.SentencePieceProcessor(model_proto=MODEL.source)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    " lead",
    "trail  ",
    "\0\r\n\t",
    "<s><unk></s>",
    "🙂 字é ß",
    "ab  cab c",
]
EDGE_CASE_TEXTS += [f"a{' ' * n}b{' ' * n}字{'=' * n}" for n in range(1, 50)]


def make_unigram_model_bytes(
    byte_fallback: bool, trims_spaces: bool, extra_piece: str
) -> bytes:
    """Return a small serialized unigram model with synthetic pieces and scores."""

    def encode_field(tag: bytes, value: bytes) -> bytes:
        return tag + bytes([len(value)]) + value

    rng = random.Random(0)
    subwords = [
        "▁",
        "a",
        "b",
        "c",
        "<",
        "s",
        ">",
        "▁a",
        "ab",
        "bc",
        "▁ab",
        "cab",
        "abc",
        extra_piece,
    ]
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(subword, rng.uniform(-9, -2), NORMAL) for subword in subwords]
    entries = (
        encode_field(b"\x0a", piece.encode())
        + b"\x15"
        + struct.pack("<f", score)
        + bytes([0x18, piece_type])
        for piece, score, piece_type in pieces
    )
    trainer_spec = encode_field(b"\x12", b"\x18\x01\x98\x02" + bytes([byte_fallback]))
    normalizer_spec = encode_field(b"\x1a", bytes([0x20, trims_spaces]))
    return (
        b"".join(encode_field(b"\x0a", entry) for entry in entries)
        + trainer_spec
        + normalizer_spec
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" ▁abet.=-\n"), min_size=1, max_size=5))
def test_encode_matches_sentencepiece_on_arbitrary_text(texts):
    for text, row in zip(texts, ENCODER.encode(pa.array(texts)).to_pylist()):
        assert row["token_ids"] == REFERENCE_PROCESSOR.encode(text) and row["parity"]
        assert row["round_trip"] == ("▁" not in text)


def test_duplicate_texts_in_batch_are_encoded_once():
    texts = ["one text", "one text", None, "another", "", "one text"]
    with mock.patch.object(ENCODER, "_encode", wraps=ENCODER._encode) as encode_spy:
        rows = ENCODER.encode(pa.array(texts)).to_pylist()
    assert encode_spy.call_args.args[0].to_pylist() == ["one text", "", "another"]
    assert [row["token_ids"] for row in rows] == [
        REFERENCE_PROCESSOR.encode(text or "") for text in texts
    ]


def test_standalone_tokenizer_matches_sentencepiece():
    encodings = MODEL.tokenizer().encode_batch(EDGE_CASE_TEXTS)
    assert [encoding.ids for encoding in encodings] == REFERENCE_PROCESSOR.encode(
        EDGE_CASE_TEXTS
    )


def test_decode_matches_sentencepiece_on_random_ids():
    rng = random.Random(1)
    ids = [
        *range(300),
        *[0, 1, 2, MODEL.ids["▁"]] * 20,
        *rng.sample(range(len(MODEL.pieces)), 200),
    ]
    sequences = [rng.choices(ids, k=rng.randrange(1, 6)) for _ in range(500)]
    assert Decoder(MODEL).decode(
        pa.array(sequences)
    ).to_pylist() == REFERENCE_PROCESSOR.decode(sequences)


@pytest.mark.parametrize("extra_piece", ["ca", "b▁c"])
@pytest.mark.parametrize("trims_spaces", [False, True])
@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_models_match_sentencepiece(byte_fallback, trims_spaces, extra_piece):
    model = PieceModel.parse(
        make_unigram_model_bytes(byte_fallback, trims_spaces, extra_piece)
    )
    reference = sentencepiece.SentencePieceProcessor(model_proto=model.source)
    rng = random.Random(2)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices("aabbcc  é", k=30)) for _ in range(200)
    ]
    encoded = Encoder(model, model.tokenizer(), verify=True).encode(pa.array(texts))
    assert encoded.field("token_ids").to_pylist() == reference.encode(texts)
    assert all(encoded.field("parity").to_pylist())
    decoded = Decoder(model).decode(encoded.field("token_ids")).to_pylist()
    assert decoded == [reference.decode(reference.encode(text)) for text in texts]


def test_character_map_normalization_matches_sentencepiece():
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc_cf",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    model = PieceModel.parse(
        make_unigram_model_bytes(True, True, "ca") + normalizer.serialized_model_proto()
    )
    reference = sentencepiece.SentencePieceProcessor(model_proto=model.source)
    texts = [*EDGE_CASE_TEXTS, "ＡＢＣ\u3000ﬁ ½", "\tCab\n\nab\xa0"]
    encoded = Encoder(model, model.tokenizer(), verify=True).encode(pa.array(texts))
    assert model.character_map and encoded.field(
        "token_ids"
    ).to_pylist() == reference.encode(texts)


def test_parity_check_detects_tokenizer_model_mismatch():
    mismatched_tokenizer = replace(
        MODEL, scores=[-score for score in MODEL.scores]
    ).tokenizer()
    encoded = Encoder(MODEL, mismatched_tokenizer, verify=True).encode(
        pa.array(["a", "a thingumabob", "a"])
    )
    assert encoded.field("parity").to_pylist() == [True, False, True]


@pytest.mark.parametrize(
    "source",
    [b"", MODEL.source[:1001], MODEL.source + b"\x12\x02\x18\x03"],
    ids=["empty", "cut short", "word model"],
)
def test_rejects_invalid_or_unsupported_model_files(source):
    with pytest.raises(ValueError):
        PieceModel.parse(source)


def test_edge_case_rows_round_trip(spark, tight, capsys):
    texts = [
        None,
        *EDGE_CASE_TEXTS[:12],
        "same",
        "same",
        prose(random.Random(3), 100_000),
    ]
    docs = with_clashing_columns(
        documents(spark, [(None, text) for text in texts])
    ).coalesce(2)
    encoded = piece_coding.encode(docs, MODEL)
    assert encoded.columns == [
        *docs.columns,
        "token_ids",
        "n_tokens",
        "round_trip",
        "parity",
    ]
    assert get_query_plan(encoded, capsys).count("encode_texts") == 1

    for text, row in zip(
        texts, piece_coding.decode(encoded, MODEL).collect(), strict=True
    ):
        assert row.text == (text or "") and row.round_trip and row.parity
        assert row.token_ids == REFERENCE_PROCESSOR.encode(
            text or ""
        ) and row.n_tokens == len(row.token_ids)
    assert piece_coding.encode(docs.limit(0), MODEL).collect() == []
    assert (
        piece_coding.encode(docs.limit(1), MODEL, verify=False).first().parity is None
    )


def test_decodes_null_and_out_of_vocabulary_ids(spark):
    tokens_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 10**6],)], "token_ids array<int>"
    )
    assert [row.text for row in piece_coding.decode(tokens_df, MODEL).collect()] == [
        "",
        "",
        " ⁇ " * 3,
    ]


def test_query_matches_sentencepiece(spark, sample):
    texts = {row["doc_id"]: row["text"] or "" for row in sample.rows("documents")}
    actual = collect_rows(queries.token_ids(spark, sample.folder))
    assert {row["doc_id"]: row["token_ids"] for row in actual} == {
        doc_id: REFERENCE_PROCESSOR.encode(text) for doc_id, text in texts.items()
    }
    assert all(row["round_trip"] and row["parity"] for row in actual)
