"""Shuffle-free SentencePiece encoding and decoding that matches the library's output.

The ``sentencepiece`` package is only used to load the model file. Tasks split texts at boundaries
that no piece can span, then encode each distinct word once using backtracking.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from monthcast.llm.backtracking import BacktrackingEncoder, BoundedCache
from monthcast.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    unflatten_bytes,
    flatten_bytes,
)
from monthcast.llm.frames import text_or_empty

SPACE_MARK = "▁"
# Encodes differently under models that normalise text, trim spaces or are not BPE.
_PROBE_TEXT = (
    "  Ｔhe ﬁnest  counterrevolutionaries\tof 2024 unhesitatingly reinterpreted 𝄞 "
)
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class Vocabulary(NamedTuple):
    """A model's mergeable pieces, its 256 byte-fallback ids, and the surface form of each id."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]
    start_id: int
    end_id: int


def load_vocabulary(model_path: str) -> Vocabulary:
    """Load the vocabulary from a SentencePiece model file on the driver.

    Raises ``ValueError`` unless it is a BPE model with byte fallback and no normalisation other
    than escaping spaces and adding a leading one.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{model_path} has no byte fallback")
    vocabulary = Vocabulary({}, {}, byte_ids, [], model.bos_id(), model.eos_id())
    for token_id in range(model.get_piece_size()):
        piece = model.id_to_piece(token_id)
        if model.is_byte(token_id):
            vocabulary.surfaces.append(bytes([byte_ids.index(token_id)]))
        elif model.is_control(token_id) or model.is_unknown(token_id):
            vocabulary.surfaces.append(model.decode([token_id]).encode())
        else:
            vocabulary.surfaces.append(piece.replace(SPACE_MARK, " ").encode())
            vocabulary.scores[piece], vocabulary.ids[piece] = (
                model.get_score(token_id),
                token_id,
            )
    if _Encoder(vocabulary).encode(pa.array([_PROBE_TEXT]), [], [])[
        0
    ].as_py() != model.encode(_PROBE_TEXT):
        raise ValueError(
            f"{model_path} is not a merge-type model without normalisation"
        )
    return vocabulary


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    add_start: bool = False,
    add_end: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Replace ``text`` with ``token_ids``. With ``round_trip``, also decode them into ``decoded``.

    Each row is encoded in full and independently, regardless of its id. A null or empty text yields
    only the requested BOS and EOS ids, and malformed UTF-8 is replaced with U+FFFD. Other columns
    pass through unless they share a name with an output column. Empty input gives empty output.
    """
    output_fields = [StructField("token_ids", ArrayType(IntegerType()))]
    output_fields += [StructField("decoded", StringType())] if round_trip else []
    docs = docs.drop(*(field.name for field in output_fields))
    prefix_ids = [vocabulary.start_id] * add_start
    suffix_ids = [vocabulary.end_id] * add_end
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocab = Vocabulary(*broadcast_vocab.value)
        encoder = _Encoder(local_vocab)
        decoder = _Decoder(local_vocab)
        for chunk in iter_chunks(batches):
            ids = encoder.encode(chunk["text"], prefix_ids, suffix_ids)
            result = chunk.append_column("token_ids", ids).drop_columns("text")
            yield (
                result.append_column("decoded", decoder.decode(ids))
                if round_trip
                else result
            )

    # mapInArrow does not support column names containing dots.
    safe_names = (
        name if name == "text" else f"input_{n}" for n, name in enumerate(docs.columns)
    )
    texts = docs.toDF(*safe_names).withColumn(
        "text", F.make_valid_utf8(text_or_empty())
    )
    encoded = texts.mapInArrow(
        encode, StructType(texts.drop("text").schema.fields + output_fields)
    )
    return encoded.toDF(
        *docs.drop("text").columns, *(field.name for field in output_fields)
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any existing one.

    Null lists, null ids and control ids decode to an empty string, and each invalid UTF-8 byte
    decodes to U+FFFD. An out-of-vocabulary id raises an error.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(_Decoder(Vocabulary(*broadcast_vocab.value)).decode, batches)

    return df.withColumn(
        "decoded", decode(F.coalesce(F.array_compact("token_ids"), F.array()))
    )


class _Encoder:
    """Encodes arrays of texts. Ids are packed as bytes so that Arrow can concatenate them quickly."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._split = BacktrackingEncoder(vocabulary.scores).split
        self._vocabulary = vocabulary
        self._piece_ids = BoundedCache(self._encode_piece).__getitem__
        self._word_ids = BoundedCache(self._encode_word).__getitem__
        # It is safe to split between two bytes that are never adjacent within a piece or character.
        self._can_cut = np.ones((256, 256), bool)
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in vocabulary.ids), np.uint8
        )
        self._can_cut[piece_bytes[:-1], piece_bytes[1:]] = self._can_cut[
            :, 0x80:0xC0
        ] = False

    def encode(
        self, texts: pa.Array, prefix_ids: list[int], suffix_ids: list[int]
    ) -> pa.ListArray:
        texts = texts.cast(pa.string())
        space_prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        data, offsets = flatten_bytes(
            pc.replace_substring(space_prefixed, " ", SPACE_MARK)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = (
            unflatten_bytes(data, word_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        encoded = pa.array(
            list(map(self._word_ids, np.asarray(words.dictionary))), pa.binary()
        )
        joined = pc.binary_join(
            to_list_array(
                encoded.take(words.indices), word_offsets.searchsorted(offsets)
            ),
            b"",
        )
        id_bytes, byte_offsets = flatten_bytes(
            pc.binary_join_element_wise(
                _pack_ids(prefix_ids), joined, _pack_ids(suffix_ids), b""
            )
        )
        return to_list_array(id_bytes.view(np.int32), byte_offsets // 4)

    def _encode_word(self, word: str) -> bytes:
        return b"".join(map(self._piece_ids, self._split(word)))

    def _encode_piece(self, piece: str) -> bytes:
        if piece in self._vocabulary.ids:
            return _pack_ids([self._vocabulary.ids[piece]])
        return _pack_ids([self._vocabulary.byte_ids[byte] for byte in piece.encode()])


class _Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        # The second half of the lookup table is for a text's first piece, with no leading space.
        initial_surfaces = list(vocabulary.surfaces)
        for token_id in vocabulary.ids.values():
            initial_surfaces[token_id] = initial_surfaces[token_id].removeprefix(b" ")
        self._surfaces = pa.array(
            vocabulary.surfaces + initial_surfaces, pa.large_binary()
        )
        self._is_visible = np.array([bool(surface) for surface in vocabulary.surfaces])
        self._continues = np.isin(
            np.arange(len(initial_surfaces)), vocabulary.byte_ids[0x80:0xC0]
        )
        self._stray_id = vocabulary.byte_ids[0xFF]

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = np.array(id_lists.flatten(), np.int64)
        if (ids < 0).any():
            raise IndexError(f"token id {ids.min()} is outside the vocabulary")
        offsets = lengths_to_offsets(np.asarray(id_lists.value_lengths()))
        is_visible = self._is_visible[ids]
        # A multi-byte UTF-8 sequence cannot span a control id.
        ids[1:][~is_visible[:-1] & self._continues[ids[1:]]] = self._stray_id
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_indices[visible_indices.searchsorted(offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += len(self._is_visible)
        data, piece_offsets = flatten_bytes(self._surfaces.take(ids))
        raw_texts = unflatten_bytes(data, piece_offsets[offsets])
        try:
            return raw_texts.cast(pa.string())
        except pa.ArrowInvalid:
            texts = (
                raw_text.decode(errors="surrogateescape")
                for raw_text in raw_texts.to_pylist()
            )
            return pa.array(
                [_ESCAPED_BYTE.sub("�", text) for text in texts], pa.string()
            )


def _pack_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()
