"""Count tokens per text without materializing or transferring its full token ID sequence."""

import json
import os
import re
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripmart.llm.arrays import (
    batch_by_size,
    build_byte_mask_table,
    split_bytes,
    flatten_bytes,
    counts_to_offsets,
)
from tripmart.llm.frames import with_struct_fields
from tripmart.llm.tasks import map_text_batches

# Larger batches have a higher share of duplicate chunks.
BATCH_BYTES = 8 << 20
# A tokenizer call uses over 100 times its input size in memory.
CALL_BYTES = 128 << 10

# The final UTF-8 byte of each whitespace character. U+3000 is the highest whitespace code point.
_WHITESPACE_LAST_BYTES = bytes(
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
)


def count_tokens(
    docs: DataFrame, tokenizer_file: str | Path, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add the UTF-8 size (``n_bytes``) and token count (``n_tokens``) of each ``text``.

    The tokenizer is loaded from a `tokenizers` ``.json`` or `sentencepiece` ``.model`` file and
    broadcast. Counts match the library's output for the full text, without BOS/EOS tokens,
    truncation or padding. Special tokens in the text get the library's default handling.

    If the tokenizer definition guarantees that no token spans the boundary, texts are split into
    chunks where a space or line feed follows non-whitespace, and each distinct chunk is encoded
    once per batch. Memory use then depends on the longest chunk rather than the longest text. Other
    tokenizers encode whole texts.

    Null text is treated as empty, with zero bytes and tokens. Duplicate rows are each counted.
    Empty input returns an empty result. Existing ``n_bytes`` and ``n_tokens`` columns are
    overwritten, and all other columns are preserved.
    """
    count_fn = partial(_count_bytes_and_tokens, _load_encoder(Path(tokenizer_file)))
    schema_ddl = "n_bytes bigint, n_tokens bigint"
    return with_struct_fields(
        docs, map_text_batches(docs.sparkSession, schema_ddl, count_fn, batch_bytes)
    )


class _WholeTextEncoder:
    """Fallback encoder for any `tokenizers` definition. Assumes nothing about token boundaries."""

    cut_before = b""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, chunks: pa.Array) -> list:
        # Disable tokenizer parallelism by default, since Spark allocates one core to this task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self.tokenizer.encode_batch_fast(
            _to_strings(chunks), add_special_tokens=False
        )

    def lengths(self, chunks: pa.Array, is_continuation: bool) -> np.ndarray:
        return np.fromiter(map(len, self.encode(chunks)), np.int64)


class _ByteLevelEncoder(_WholeTextEncoder):
    """Byte-level BPE encoder whose pre-tokenizer splits where whitespace follows non-whitespace."""

    cut_before = b" \n"
    PIECES_PER_TEXT = 128

    def __init__(self, definition: str):
        super().__init__(definition)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    @staticmethod
    def fits(definition: dict) -> bool:
        pre_tokenizer = definition.get("pre_tokenizer") or {}
        model = definition["model"]
        return (
            definition.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and model.get("type") == "BPE"
            and not (
                model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix")
            )
            and sum(len(token) == 1 for token in model["vocab"]) == 256
            and all(
                re.fullmatch("[!-~]+", added_token["content"])
                and not (added_token["lstrip"] or added_token["rstrip"])
                for added_token in definition["added_tokens"]
            )
        )

    def lengths(self, chunks: pa.Array, is_continuation: bool) -> np.ndarray:
        """Count tokens per chunk, concatenating chunks at safe boundaries for much faster encoding.

        Tokens cover the input bytes exactly, so their byte lengths map them back to their chunks.
        """
        data, offsets = flatten_bytes(chunks)
        must_split = ~_safe_split_mask(data, self.cut_before)[offsets]
        must_split[:: self.PIECES_PER_TEXT] = True
        encodings = self.encode(split_bytes(data, offsets[must_split]))
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return np.diff(
            np.searchsorted(counts_to_offsets(self.token_bytes[token_ids]), offsets)
        )


class _SentencePieceEncoder:
    """A `sentencepiece` encoder. Input can be split at spaces unless a token has an inner space."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        tokens = self.processor.id_to_piece(list(range(len(self.processor))))
        self.cut_before = (
            b"" if any("▁" in token.lstrip("▁") for token in tokens) else b" "
        )

    def lengths(self, chunks: pa.Array, is_continuation: bool) -> np.ndarray:
        # Prepend a dummy word so a continuation chunk is not treated as the start of a text.
        prefix = "a" if is_continuation else ""
        encoded = self.processor.encode(
            [prefix + chunk for chunk in _to_strings(chunks)], num_threads=1
        )
        return np.fromiter(map(len, encoded), np.int64) - len(
            self.processor.encode(prefix)
        )


_Encoder = _WholeTextEncoder | _SentencePieceEncoder


def _load_encoder(path: Path) -> _Encoder:
    if path.suffix == ".model":
        return _SentencePieceEncoder(path.read_bytes())
    if path.suffix != ".json":
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    definition = path.read_text(encoding="utf-8")
    return (
        _ByteLevelEncoder
        if _ByteLevelEncoder.fits(json.loads(definition))
        else _WholeTextEncoder
    )(definition)


def _count_bytes_and_tokens(
    encoder: _Encoder, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = flatten_bytes(texts)
    split_mask = _safe_split_mask(data, encoder.cut_before)
    split_mask[text_offsets] = True
    chunk_offsets = np.flatnonzero(split_mask)
    chunks = split_bytes(data, chunk_offsets)
    first_chunk_indices = np.searchsorted(chunk_offsets, text_offsets)

    continuation_mask = np.ones(len(chunks), bool)
    continuation_mask[first_chunk_indices[first_chunk_indices < len(chunks)]] = False
    token_counts = np.zeros(len(chunks), np.int64)
    for is_continuation in (False, True):
        mask = continuation_mask == is_continuation
        token_counts[mask] = _count_chunk_tokens(
            encoder, chunks.filter(mask), is_continuation
        )
    return np.diff(text_offsets), np.diff(
        counts_to_offsets(token_counts)[first_chunk_indices]
    )


def _count_chunk_tokens(
    encoder: _Encoder, chunks: pa.Array, is_continuation: bool
) -> np.ndarray:
    """Count tokens per chunk, encoding each distinct chunk once in evenly sized batches."""
    dict_encoded = chunks.dictionary_encode()
    token_counts = np.zeros(len(dict_encoded.dictionary), np.int64)
    for batch_slice in batch_by_size(
        np.diff(flatten_bytes(dict_encoded.dictionary)[1]), CALL_BYTES
    ):
        token_counts[batch_slice] = encoder.lengths(
            dict_encoded.dictionary[batch_slice], is_continuation
        )
    return token_counts[dict_encoded.indices.to_numpy()]


def _safe_split_mask(data: np.ndarray, delimiters: bytes) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking delimiters after non-whitespace."""
    text = data.tobytes()
    split_mask = np.zeros(len(text) + 1, bool)
    split_mask[1:-1] = np.frombuffer(
        text.translate(build_byte_mask_table(delimiters)), bool
    )[1:]
    split_mask[1:] &= np.frombuffer(
        text.translate(build_byte_mask_table(_WHITESPACE_LAST_BYTES, inside=False)),
        bool,
    )
    return split_mask


def _to_strings(chunks: pa.Array) -> list[str]:
    return chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
