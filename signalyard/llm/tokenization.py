"""Tokenize documents and split them into pieces for sequence packing."""

import os
import struct
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from unicodedata import is_normalized

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

ID_BYTES = 4
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
    }
)
_PIECES_PER_BATCH = 512
_WORD_CACHE_SIZE = 650_000
_PROBE_TEXT = "It's  One,\ttwo.,\n3 Äpfel uncharacteristically."


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents and return one row per piece of at most ``max_tokens`` tokens.

    The output columns are ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset in the document),
    ``length`` and ``token_ids`` (packed little-endian uint32).

    Each text is encoded in full without special tokens, followed by ``end_id``, and split only if it exceeds
    ``max_tokens``. ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver.

    ``by_word`` caches token ids per word within each task, producing the same ids several times faster. It requires a
    tokenizer that lowercases, drops whitespace and splits letters from punctuation; this is checked on a probe text.

    Null text is treated as empty and produces only ``end_id``. Each row is a separate document, even if its id is null
    or duplicated.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    if max_tokens < 1:
        raise ValueError("a piece needs room for a token")
    if by_word:
        tokenizer = _load_tokenizer(tokenizer_json)
        if _WordIdCache(tokenizer).encode(_PROBE_TEXT) != _encode(
            tokenizer, _PROBE_TEXT
        ):
            raise ValueError(
                "this tokenizer gives other ids when it encodes word by word"
            )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threads because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = _load_tokenizer(tokenizer_broadcast.value)
        encode = (
            _WordIdCache(tokenizer).encode if by_word else partial(_encode, tokenizer)
        )
        pieces = []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + _pack_ids([end_id])
                for piece_index, start in enumerate(
                    range(0, len(ids) // ID_BYTES, max_tokens)
                ):
                    piece_ids = ids[start * ID_BYTES : (start + max_tokens) * ID_BYTES]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_ids) // ID_BYTES,
                            piece_ids,
                        )
                    )
                if len(pieces) >= _PIECES_PER_BATCH:
                    yield _to_record_batch(pieces)
                    pieces = []
        yield _to_record_batch(pieces)

    return docs.select("doc_id", "text").mapInArrow(
        tokenize_partition, from_arrow_schema(_PIECE_SCHEMA)
    )


def _to_record_batch(pieces: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(pieces, pa.struct(_PIECE_SCHEMA)))


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _encode(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
    )


class _NormalizedCharMap(dict):
    """Lazy map from a letter's code point to its normalized form within a word. Anything else maps to a space."""

    def __init__(self, tokenizer: Tokenizer):
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer

    def __missing__(self, code_point: int) -> str:
        pre_tokens = []
        if (
            chr(code_point).isalpha()
            and self.normalizer is not None
            and self.pre_tokenizer is not None
        ):
            pre_tokens = self.pre_tokenizer.pre_tokenize_str(
                self.normalizer.normalize_str(f"a{chr(code_point)}a")
            )
        self[code_point] = pre_tokens[0][0][1:-1] if len(pre_tokens) == 1 else " "
        return self[code_point]


class _WordIdCache(dict):
    """Per-task cache of packed token ids for recently seen words."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.tokenize = tokenizer.model.tokenize
        self.spellings = _NormalizedCharMap(tokenizer)

    def encode(self, text: str) -> bytes:
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        return b"".join(map(self.__getitem__, text.encode().split()))

    def __missing__(self, word: bytes) -> bytes:
        """Encode and cache a word.

        Alphabetic words are passed directly to the model, since normalization and pre-tokenization dominate the cost.
        """
        stem = word.rstrip(b".,")
        stem_text = stem.decode()
        normalized = stem_text.translate(self.spellings)
        if not normalized or " " in normalized or not is_normalized("NFKC", stem_text):
            ids = _encode(self.tokenizer, word.decode())
        elif stem != word:
            ids = self[stem] + self[word[len(stem) :]]
        else:
            ids = _pack_ids([token.id for token in self.tokenize(normalized)])
        self[word] = ids
        return ids
