"""Encode text to SentencePiece token ids with the ``tokenizers`` library, and decode ids to text.

Most models tokenize each word independently. In that case only words missing from the worker's
cache go through the multithreaded tokenizer, and Arrow assembles the ids for each text. No shuffle
is required.
"""

import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, size
from tokenizers import Tokenizer

from courtform.llm import limits
from courtform.llm.arrays import (
    as_bytes,
    to_list_array,
    offsets_from_lengths,
    text_slices,
)
from courtform.llm.piece_model import CONTROL, SPACE_MARKER, PieceModel

_ENCODED_TYPE = "struct<token_ids:array<int>,round_trip:boolean,parity:boolean>"
_WORDS_SCHEMA = pa.schema(
    {"word": pa.string(), "ids": pa.list_(pa.int32()), "differs": pa.bool_()}
)

# Bytes of text per tokenizer call. Tokenizer working memory is hundreds of times the input size.
_CALL_BYTES = 1 << 16

# Appending this protobuf field to a model disables its character map, dummy prefix and whitespace
# trimming, so the sentencepiece library can be given already normalised words.
_NO_NORMALISER = b"\x1a\x06\x12\x00\x18\x00\x20\x00"

_INVALID_BYTE = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame, model: PieceModel, verify: bool = True, n_threads: int = 2
) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids``, ``n_tokens`` and two validation columns.

    ``round_trip`` is true if the ids decode to the original text. It is false if normalisation
    changed the text or the text contains U+2581, which decodes as a space. ``parity`` is true if
    the sentencepiece library produces the same ids. Both are null unless ``verify`` is set.

    All rows and columns are preserved, including duplicate rows, and existing columns with the
    output names are overwritten. Null and empty texts have no tokens, and long texts are never
    truncated. No BOS or EOS token is added. Empty input produces empty output.

    Args:
        n_threads: Threads per task. Set ``spark.task.cpus`` to match if cores are limited.
    """
    payload = {"model": vars(model), "tokenizer": model.tokenizer().to_str()}
    broadcast_model = docs.sparkSession.sparkContext.broadcast(payload)

    @arrow_udf(_ENCODED_TYPE)
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.update(
            TOKENIZERS_PARALLELISM=str(n_threads > 1), RAYON_NUM_THREADS=str(n_threads)
        )
        # Workers reuse a broadcast value across tasks, so cache the encoder inside it.
        worker_state = broadcast_model.value
        if "encoder" not in worker_state:
            tokenizer = Tokenizer.from_str(worker_state["tokenizer"])
            worker_state["encoder"] = Encoder(
                PieceModel(**worker_state["model"]), tokenizer, verify
            )
        for texts in batches:
            for row_slice in text_slices(texts, limits.SLICE_BYTES):
                yield worker_state["encoder"].encode(texts[row_slice])
                for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                    pool.release_unused()

    encoded = encode_texts(make_valid_utf8(col("text").cast("string")))
    return docs.withColumns(
        {
            "token_ids": encoded["token_ids"],
            "n_tokens": size(encoded["token_ids"]).cast("bigint"),
            "round_trip": encoded["round_trip"],
            "parity": encoded["parity"],
        }
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, overwriting any existing one.

    Control pieces are skipped, and each invalid UTF-8 byte becomes U+FFFD. A null list is treated
    as empty, and null or out-of-vocabulary ids decode as the unknown piece.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(vars(model))

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Decoder(PieceModel(**broadcast_model.value)).decode, batches)

    return df.withColumn("text", decode_ids("token_ids"))


class Decoder:
    """Batch decoder backed by a lookup table from token id to bytes."""

    def __init__(self, model: PieceModel):
        surfaces = model.surfaces()
        self._surfaces = pa.array(
            [*surfaces, model.unknown_surface.encode()], pa.binary()
        )
        self._silent = {
            piece_id for piece_id, kind in enumerate(model.kinds) if kind == CONTROL
        }
        word_start_ids = {
            piece_id
            for piece, piece_id in model.ids.items()
            if piece.startswith(SPACE_MARKER)
        }
        self._marked = (
            word_start_ids if model.adds_marker or model.trims_spaces else set()
        )
        self._trimmed = model.ids.get(SPACE_MARKER) if model.trims_spaces else None

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        unk_id = len(self._surfaces) - 1
        ids = token_ids.flatten().fill_null(unk_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < unk_id), ids, unk_id)
        offsets = offsets_from_lengths(
            token_ids.value_lengths().fill_null(0).to_numpy()
        )
        surfaces = self._surfaces.take(ids)
        _, byte_offsets, data = surfaces.buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int32)[offsets].tolist()

        texts = []
        for row, (start, stop) in enumerate(zip(byte_offsets, byte_offsets[1:])):
            start += self._opening(ids[offsets[row] : offsets[row + 1]])
            try:
                texts.append(str(data[start:stop], "utf-8"))
            except UnicodeDecodeError:
                escaped = str(data[start:stop], "utf-8", "surrogateescape")
                texts.append(_INVALID_BYTE.sub("\ufffd", escaped.replace("\udcff", "")))
        return pa.array(texts, pa.string())

    def _opening(self, ids: np.ndarray) -> int:
        """Count the leading bytes to skip: control pieces and spaces from the normaliser."""
        n_bytes = 0
        for piece_id in ids:
            n_bytes += piece_id in self._marked or piece_id in self._silent
            if piece_id not in self._silent and piece_id != self._trimmed:
                break
        return n_bytes


class Encoder:
    """Batch encoder that wraps a model's ``tokenizer`` and optionally validates its output."""

    def __init__(self, model: PieceModel, tokenizer: Tokenizer, verify: bool):
        self._model = model
        self._by_word = model.encodes_by_word
        self._verify = verify
        self._normaliser = tokenizer.normalizer
        self._tokenizer = tokenizer
        tokenizer.normalizer = None
        self._known = pa.RecordBatch.from_pylist([], _WORDS_SCHEMA)
        if verify:
            self._decoder = Decoder(model)
            self._rival = sentencepiece.SentencePieceProcessor(
                model_proto=model.source + _NO_NORMALISER * model.is_lossless,
                num_threads=1,
            )

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return ``token_ids``, ``round_trip`` and ``parity`` for each text.

        Texts are deduplicated first, because a data mix puts a document's epochs in adjacent rows.
        """
        distinct = texts.fill_null("").dictionary_encode()
        return self._encode(distinct.dictionary).take(distinct.indices)

    def _encode(self, texts: pa.Array) -> pa.StructArray:
        words, offsets = self._words(self._normalise(texts))
        entries = self._look_up(words.dictionary)
        ids_per_word = entries["ids"].take(words.indices)
        token_ids = to_list_array(
            ids_per_word.offsets.to_numpy()[offsets], ids_per_word.values
        )

        round_trip = parity = pa.nulls(len(texts), pa.bool_())
        if self._verify:
            slices = text_slices(texts, limits.SLICE_BYTES // 4)
            decoded = pa.concat_arrays(
                [self._decoder.decode(token_ids[row_slice]) for row_slice in slices]
            )
            round_trip = pc.equal(decoded, texts)
            if self._model.is_lossless:
                differs = entries["differs"].to_numpy(zero_copy_only=False)
                mismatches = np.flatnonzero(differs[words.indices.to_numpy()])
                parity = np.diff(np.searchsorted(mismatches, offsets)) == 0
            else:
                parity = ~_lists_differ(
                    token_ids, _tokenise_to_ids(texts, self._rival.encode)
                )
        return pa.StructArray.from_arrays(
            [token_ids, round_trip, parity], ["token_ids", "round_trip", "parity"]
        )

    def _look_up(self, words: pa.Array) -> pa.RecordBatch:
        """Return cache entries for distinct words. Misses are tokenized, and cached if they fit."""
        indices = pc.index_in(words, self._known["word"]).fill_null(-1).to_numpy()
        is_new = indices < 0
        new_words = words.filter(is_new)
        ids = _tokenise_to_ids(new_words, self._cut)
        differs = np.zeros(len(new_words), bool)
        if self._verify and self._model.is_lossless:
            differs = _lists_differ(
                ids, _tokenise_to_ids(new_words, self._rival.encode)
            )
        indices = np.where(is_new, len(self._known) + is_new.cumsum() - 1, indices)
        new_entries = pa.record_batch([new_words, ids, differs], schema=_WORDS_SCHEMA)
        entries = pa.concat_batches([self._known, new_entries])
        if entries["word"].nbytes <= limits.KNOWN_WORD_BYTES:
            self._known = entries
        return entries.take(indices)

    def _normalise(self, texts: pa.Array) -> list[bytes]:
        if not self._model.is_lossless:
            return [
                self._normaliser.normalize_str(text).encode()
                for text in texts.to_pylist()
            ]
        # Bypass the library: its character alignment tracking is slow for a simple replacement.
        marker = SPACE_MARKER.encode()
        prefix = marker * self._model.adds_marker
        return [
            text and prefix + text.replace(b" ", marker) for text in as_bytes(texts)
        ]

    def _words(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the words and each text's offset into them.

        Texts are split before each run of space markers if the model supports per-word encoding.
        """
        text_offsets = offsets_from_lengths([len(text) for text in texts])
        data = b"".join(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word and len(data) > 2:
            values, (first, second, third) = (
                np.frombuffer(data, np.uint8),
                SPACE_MARKER.encode(),
            )
            is_boundary[:-3] = (
                (values[:-2] == first)
                & (values[1:-1] == second)
                & (values[2:] == third)
            )
            is_boundary[3:] &= ~is_boundary[:-3]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)

    def _cut(self, words: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _tokenise_to_ids(
    texts: pa.Array, tokenise: Callable[[list[str]], list[list[int]]]
) -> pa.ListArray:
    lengths, ids = [], [np.empty(0, np.int32)]
    for row_slice in text_slices(texts, _CALL_BYTES):
        id_lists = tokenise(texts[row_slice].to_numpy(zero_copy_only=False).tolist())
        lengths += map(len, id_lists)
        ids.append(np.fromiter(chain.from_iterable(id_lists), np.int32))
    return to_list_array(offsets_from_lengths(lengths), np.concatenate(ids))


def _lists_differ(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    differs = np.diff(left.offsets) != np.diff(right.offsets)
    same_length_rows = np.flatnonzero(~differs)
    left = left.take(same_length_rows)
    right = right.take(same_length_rows)
    is_mismatch = left.values.to_numpy() != right.values.to_numpy()
    differs[same_length_rows[left.value_parent_indices().to_numpy()[is_mismatch]]] = (
        True
    )
    return differs
