"""Byte-level BPE encoding and decoding of text columns, with the same results as the ``tokenizers`` library.

Each task pre-tokenizes its texts into words and batch-encodes the uncached ones using a trie. There is no shuffle:
a global table of distinct words would avoid some repeated encoding, but joining it back would shuffle every word.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size, struct
from tokenizers.pre_tokenizers import ByteLevel

from tallygrove.functions.names import identifier
from tallygrove.llm.batches import limit_arrow_batch_size, chunk_by_size, sanitize_text
from tallygrove.llm.tables import unpack_row
from tallygrove.llm.word_trie import TrieEncoder

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Byte-level pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_SIZE = 2**20
_MAX_CACHED_WORDS = 300_000


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: regular and special token ids, and merge rules in priority order."""

    ids: dict[bytes, int]
    merges: list[tuple[bytes, bytes]]
    special_ids: dict[str, int]

    @classmethod
    def read(cls, spark: SparkSession, path: str | None = None) -> Vocabulary:
        """Load a ``tokenizers`` JSON file, by default :data:`DEFAULT_VOCABULARY` in ``$TOKENIZER_DIR``."""
        path = path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
        return cls.parse(json.loads(spark.read.text(path, wholetext=True).first()[0]))

    @classmethod
    def parse(cls, config: dict) -> Vocabulary:
        """Build a vocabulary from a ``tokenizers`` config, rejecting settings that would change the token ids."""
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        unsupported = [
            (
                model["type"],
                pre_tokenizer.get("type"),
                pre_tokenizer.get("use_regex", True),
            )
            != ("BPE", "ByteLevel", True),
            config.get("normalizer") or pre_tokenizer.get("add_prefix_space"),
            *map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            ),
            *(
                token.get(option)
                for token in added_tokens
                for option in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if any(unsupported):
            raise ValueError("Only plain byte-level BPE tokenizers are supported")
        char_to_byte = _build_char_to_byte_map()

        def token_to_bytes(token: str) -> bytes:
            return token.translate(char_to_byte).encode("latin-1")

        special_ids = {token["content"]: token["id"] for token in added_tokens}
        ids = {
            token_to_bytes(token): token_id
            for token, token_id in model["vocab"].items()
            if token not in special_ids
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        return cls(
            ids,
            [(token_to_bytes(left), token_to_bytes(right)) for left, right in pairs],
            special_ids,
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text of any length as token ids, without truncation. Null and empty texts yield an empty array.

    Special token strings map to their special ids, and invalid UTF-8 bytes are treated as U+FFFD.
    """

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (ids for _, ids in _TextEncoder(vocabulary).encode_in_pieces(batches))

    return arrow_udf(encode_batches, "array<int>")(sanitize_text(text))


def encode_and_check(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text and verify the round trip, returning a struct of ``token_ids`` and ``decodes_to_text``.

    Both steps run in one Python worker, whereas a separate :func:`decode` call would need a second.
    """

    def check_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(vocabulary)
        for texts, ids in _TextEncoder(vocabulary).encode_in_pieces(batches):
            is_lossless = pc.equal(decoder.decode(ids), texts)
            yield pa.StructArray.from_arrays(
                [ids, is_lossless], ["token_ids", "decodes_to_text"]
            )

    return arrow_udf(check_batches, "token_ids array<int>, decodes_to_text boolean")(
        sanitize_text(text)
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to text, including special tokens. Null input yields null.

    Null and out-of-vocabulary ids are skipped, and a truncated UTF-8 sequence becomes U+FFFD.
    """
    decoder = _Decoder(vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                decoder.decode(id_lists[chunk])
                for chunk in chunk_by_size(pc.list_value_length(id_lists), _CHUNK_SIZE)
            ]
        )

    return arrow_udf(decode_batch, "string")(token_ids)


def pack_token_ids(token_ids: Column | str) -> Column:
    """Serialize token ids as little-endian uint32, the format that training jobs memory-map. Null input yields null."""

    def pack_batch(id_lists: pa.Array) -> pa.Array:
        packed = (
            ids.values.to_numpy().astype("<u4").tobytes() if ids.is_valid else None
            for ids in id_lists
        )
        return pa.array(packed, pa.binary())

    return arrow_udf(pack_batch, "binary")(token_ids)


def tokenize_documents(
    docs: DataFrame, vocabulary: Vocabulary, check: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, adding ``decodes_to_text`` if ``check`` is set.

    Texts are handled as in :func:`encode`. Rows are independent, so null or duplicate ids and duplicate rows are kept.
    Other columns pass through unless their name collides with a new column. Empty input yields an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    result = (
        encode_and_check("text", vocabulary)
        if check
        else struct(encode("text", vocabulary).alias("token_ids"))
    )
    metadata = struct(*map(identifier, docs.drop("text").columns)).alias("row")
    encoded_df = docs.select(metadata, result.alias("result")).select("row", "result.*")
    with_counts_df = encoded_df.withColumn("n_tokens", size("token_ids").cast("bigint"))
    return unpack_row(with_counts_df, with_counts_df.columns[1:])


class _Decoder:
    """Decoder backed by a lookup table from token id to bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self.ids = pa.array(
            [*vocabulary.ids.values(), *vocabulary.special_ids.values()], pa.int32()
        )
        self.spellings = pa.array(
            [*vocabulary.ids, *map(str.encode, vocabulary.special_ids)], pa.binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        token_bytes = self.spellings.take(
            pc.index_in(id_lists.flatten(), self.ids)
        ).fill_null(b"")
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        text_bytes = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )
        return pa.array(
            [raw and raw.decode(errors="replace") for raw in text_bytes.to_pylist()],
            pa.string(),
        )


class _TextEncoder:
    """Per-task encoder with a bounded cache of token ids by word."""

    def __init__(self, vocabulary: Vocabulary):
        self.trie_encoder = TrieEncoder(vocabulary.ids, vocabulary.merges)
        self.word_pattern = regex.compile(WORD_PATTERN)
        self.specials = {
            token: array("i", [token_id]).tobytes()
            for token, token_id in vocabulary.special_ids.items()
        }
        longest_first = sorted(self.specials, key=len, reverse=True)
        self.special_pattern = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )
        self.known = dict(self.specials)

    def encode_in_pieces(
        self, batches: Iterator[pa.Array]
    ) -> Iterator[tuple[pa.Array, pa.Array]]:
        for texts in batches:
            for chunk in chunk_by_size(pc.binary_length(texts), _CHUNK_SIZE):
                yield texts[chunk], self._encode(texts[chunk].to_pylist())

    def _encode(self, texts: list[str]) -> pa.Array:
        if len(self.known) > _MAX_CACHED_WORDS:
            self.known = dict(self.specials)
        cache = self.known
        words_per_text = list(map(self._cut, texts))
        uncached_words = set(chain.from_iterable(words_per_text)).difference(cache)
        for word, ids in self.trie_encoder.encode(map(str.encode, uncached_words)):
            cache[word.decode()] = ids.tobytes()
        ids, offsets = array("i"), [0]
        for words in words_per_text:
            ids.frombytes(b"".join(map(cache.__getitem__, words)))
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            offsets,
            pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)]),
        )

    def _cut(self, text: str) -> list[str]:
        words = []
        for segment in self.special_pattern.split(text):
            words += [segment] if segment in self.specials else self._words(segment)
        return words

    def _words(self, text: str) -> list[str]:
        # Regex engines disagree on whether new Unicode characters are letters, so defer to ByteLevel for those.
        if text.replace("\n", "").isprintable() or "Cn" not in map(
            unicodedata.category, set(text)
        ):
            return self.word_pattern.findall(text, concurrent=False)
        return [
            text[start:end]
            for _, (start, end) in ByteLevel(add_prefix_space=False).pre_tokenize_str(
                text
            )
        ]


def _build_char_to_byte_map() -> dict[int, int]:
    """Build the translation table from vocabulary characters to byte values.

    Vocabulary files store visible Latin-1 bytes as themselves and map the rest to consecutive code points from U+0100.
    """
    visible_bytes = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(
        enumerate((byte for byte in range(256) if byte not in visible_bytes), 0x100)
    )
