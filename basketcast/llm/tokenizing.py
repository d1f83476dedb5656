"""Tokenize texts of any length with a public tokenizer, producing exactly the same token ids as its library.

Texts are split at safe boundaries that no token can span: whitespace after non-whitespace, or punctuation after
a letter. The resulting pieces are mostly single words and repeat often, so each distinct piece is encoded once and
cached. If a probe shows that splitting would change a tokenizer's output, texts are encoded whole instead.
"""

from __future__ import annotations

import codecs
import itertools
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from basketcast.llm.ragged import RaggedArray
from basketcast.llm.words import is_space

# Bytes of text per split-and-lookup batch, and per call to the tokenizer backend.
BATCH_BYTES = 2 << 20
ENCODE_CHUNK_BYTES = 4 << 10
# Per-worker size limit for cached pieces and ids. Eviction keeps the older half, which holds the frequent pieces.
MEMORY_BYTES = 12 << 20

# Non-ASCII Unicode whitespace, plus the separators that some engines treat as whitespace.
_OTHER_SPACES = (
    "\x1c\x1d\x1e\x1f\x85\xa0\u1680\u180e\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_PUNCTUATION = '.,;:!?)"#$%&*'
# Latin, Greek and Cyrillic letters.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+")
# Letters that stay alphabetic when lowercased. İ gains a combining dot, which merges with following punctuation.
_LETTERS = "".join(
    char
    for char in map(chr, range(0x500))
    if _PLAIN_WORD.fullmatch(char) and char.lower().isalpha()
)
_PROBE_WORDS = (
    "of",
    "the",
    "It's",
    "'s",
    "2024",
    "7",
    ".",
    "?!",
    "é",
    "\u0301",
    "Σ",
    "語",
    "🙂",
)
_PROBE_SEPARATORS = (
    *_PUNCTUATION,
    " ",
    "  ",
    "\n",
    "\n\n",
    " \n ",
    "\t",
    "\r\n",
    "\v",
    "\f",
    " \xa0",
    "\u2003 ",
)

# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def resolve_tokenizer_path(name: str) -> str:
    """Return ``name`` unchanged if it includes a directory, otherwise resolve it against ``TOKENIZER_DIR``."""
    if os.path.dirname(name):
        return name
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the full path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """The content of a tokenizers ``.json`` or a sentencepiece ``.model`` file, to be broadcast to the workers."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, name: str) -> Vocabulary:
        return cls(
            Path(resolve_tokenizer_path(name)).read_bytes(), name.endswith(".model")
        )

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(
            _SentencePieceBackend(self.content)
            if self.is_sentencepiece
            else _HuggingFaceBackend(self.content)
        )


class Encoder:
    """Caching encoder that does not pad, truncate or add special tokens.

    Special token strings in the input get the backend's default handling.
    """

    def __init__(self, backend: _HuggingFaceBackend | _SentencePieceBackend):
        self._library = backend
        self._known_pieces = pa.array([], pa.large_binary())
        self._known_ids = self._call(self._known_pieces)
        self.cuts_texts = self._survives_cuts()

    @property
    def remembered_bytes(self) -> int:
        return (
            self._known_pieces.nbytes
            + self._known_ids.values.nbytes
            + self._known_ids.offsets.nbytes
        )

    def lengths(self, texts: RaggedArray) -> np.ndarray:
        """Count the tokens in each text without materialising its token ids."""
        segments, segment_starts = self._segments(texts)
        counts = [
            pieces.totals(ids.lengths[pieces.values])
            for pieces, ids in self._look_up(segments)
        ]
        return np.add.reduceat(np.concatenate(counts), segment_starts)

    def encode(self, texts: RaggedArray) -> RaggedArray:
        """Return the token ids of each text."""
        segments, segment_starts = self._segments(texts)
        values, counts = [], []
        for pieces, ids in self._look_up(segments):
            # Arrow copies each piece's ids as one contiguous byte range; NumPy would gather them one by one.
            id_bytes = RaggedArray.from_texts(ids.to_binaries().take(pieces.values))
            values.append(id_bytes.values.view(ids.values.dtype))
            counts.append(
                np.diff(id_bytes.offsets[pieces.offsets]) // ids.values.itemsize
            )
        return RaggedArray.from_lengths(
            np.concatenate(values),
            np.add.reduceat(np.concatenate(counts), segment_starts),
        )

    def _segments(self, texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Split texts longer than a batch. Return all segments and the index of each text's first segment."""
        insert_indices, boundaries = [], []
        for row in (
            np.flatnonzero(texts.lengths > BATCH_BYTES) if self.cuts_texts else ()
        ):
            for start in range(
                texts.offsets[row], texts.offsets[row + 1] - BATCH_BYTES, BATCH_BYTES
            ):
                for boundary in find_safe_boundaries(
                    texts.values[start : start + BATCH_BYTES]
                ).nonzero()[0][-1:]:
                    insert_indices.append(row + 1)
                    boundaries.append(start + boundary)
        text_indices = np.arange(len(texts))
        offsets = np.insert(
            texts.offsets, np.array(insert_indices, np.int64), boundaries
        )
        return RaggedArray(texts.values, offsets), text_indices + np.searchsorted(
            insert_indices, text_indices, "right"
        )

    def _look_up(
        self, segments: RaggedArray
    ) -> Iterator[tuple[RaggedArray, RaggedArray]]:
        """Yield each batch's dictionary-encoded pieces by segment, and the token ids of each dictionary entry."""
        for batch in segments.batches(BATCH_BYTES):
            if self.remembered_bytes > MEMORY_BYTES:
                self._known_pieces = self._known_pieces[: len(self._known_pieces) // 2]
                self._known_ids = self._known_ids.between(0, len(self._known_pieces))
            pieces, piece_offsets = (
                _split_at_boundaries(batch)
                if self.cuts_texts
                else (batch, np.arange(len(batch) + 1))
            )
            dict_array = pc.dictionary_encode(pieces.to_binaries())
            yield RaggedArray(
                dict_array.indices.to_numpy(), piece_offsets
            ), self._recall(dict_array.dictionary)

    def _recall(self, pieces: pa.Array) -> RaggedArray:
        """Look up the token ids of distinct pieces, encoding and caching any misses."""
        matches = pc.index_in(self._known_pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_pieces) + np.arange(
            len(misses)
        )
        self._known_ids = self._known_ids.followed_by(self._call(misses))
        self._known_pieces = pa.concat_arrays([self._known_pieces, misses])
        return self._known_ids.take(cache_indices)

    def _call(self, pieces: pa.Array) -> RaggedArray:
        """Encode each piece with the backend, in chunks of similar byte size."""
        values = [np.zeros(0, np.uint32)]
        lengths = [np.zeros(0, np.int64)]
        for batch in RaggedArray.from_texts(pieces).batches(ENCODE_CHUNK_BYTES):
            strings = (
                batch.to_binaries()
                .view(pa.large_string())
                .to_numpy(zero_copy_only=False)
            )
            encoded = self._library.encode(strings.tolist())
            values.append(
                np.fromiter(itertools.chain.from_iterable(encoded), np.uint32)
            )
            lengths.append(np.fromiter(map(len, encoded), np.int64))
        return RaggedArray.from_lengths(np.concatenate(values), np.concatenate(lengths))

    def _survives_cuts(self) -> bool:
        words = _PROBE_WORDS + self._library.unusual_tokens()
        probes = [
            "".join(parts)
            for parts in itertools.product(words, _PROBE_SEPARATORS, _PROBE_WORDS)
        ]
        texts = RaggedArray.from_texts(
            pa.array(
                probes
                + [f"of{sep}{word}" for sep in _PROBE_SEPARATORS for word in words]
            )
        )
        unsplit_ids, split_ids = (
            self._call(rows.to_binaries()).values
            for rows in (texts, _split_at_boundaries(texts)[0])
        )
        return np.array_equal(unsplit_ids, split_ids)


def find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask marking ASCII whitespace after non-whitespace, and common punctuation after a letter."""
    is_whitespace = is_space(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    byte_pairs = np.ndarray(max(len(data) - 2, 0), ">u2", data, strides=(1,))
    space_indices = np.flatnonzero(is_whitespace[2:] & ~is_whitespace[1:-1])
    is_boundary[2:][space_indices] = ~_MAY_END_A_SPACE[byte_pairs[space_indices]]
    symbol_indices = np.flatnonzero((data[2:] < ord("A")) & ~is_whitespace[2:])
    is_boundary[2:][symbol_indices] = _ENDS_A_LETTER[
        byte_pairs[symbol_indices]
    ] & np.isin(data[2:][symbol_indices], list(_PUNCTUATION.encode()))
    return is_boundary


def _split_at_boundaries(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split texts at every safe boundary. Return the pieces and each text's offset into them."""
    is_boundary = find_safe_boundaries(texts.values)
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return RaggedArray(texts.values, boundaries), np.searchsorted(
        boundaries, texts.offsets
    )


def _build_suffix_table(characters: str) -> np.ndarray:
    """Build a lookup table of the possible two-byte suffixes of a text ending in one of ``characters``."""
    suffixes = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        suffixes[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return suffixes.ravel()


_MAY_END_A_SPACE = _build_suffix_table(_OTHER_SPACES)
_ENDS_A_LETTER = _build_suffix_table(_LETTERS)


class _HuggingFaceBackend:
    def __init__(self, content: bytes):
        # Spark allocates one core per task, so the library must not start a thread for every core on the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._added = list(self._tokenizer.get_added_tokens_decoder().values())
        self._only_maps_words = (
            self._tokenizer.normalizer is None
            and isinstance(
                self._tokenizer.pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel
            )
            and not any(
                token.content.replace(" ", "a").isalpha() for token in self._added
            )
        )

    def encode(self, pieces: list[str]) -> list[list[int]]:
        """Encode pieces, calling the model directly (3x faster) when preprocessing would only remap a word's bytes."""
        word_mask = [
            self._only_maps_words and _PLAIN_WORD.fullmatch(piece) for piece in pieces
        ]
        fallback_pieces = [
            piece for piece, is_word in zip(pieces, word_mask) if not is_word
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(fallback_pieces, add_special_tokens=False)
        )
        words = _to_byte_level_text(
            "\n".join(itertools.compress(pieces, word_mask))
        ).split(_to_byte_level_text("\n"))
        tokens = map(self._tokenizer.model.tokenize, words)
        return [
            [token.id for token in next(tokens)] if is_word else next(encodings).ids
            for is_word in word_mask
        ]

    def unusual_tokens(self) -> tuple[str, ...]:
        """Return the added tokens that could span a split boundary or that strip adjacent whitespace."""
        boundary_pattern = re.compile(rf"[\s{_PUNCTUATION}]")
        return tuple(
            t.content
            for t in self._added
            if t.lstrip or t.rstrip or boundary_pattern.search(t.content)
        )


class _SentencePieceBackend:
    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return self._processor.encode(pieces, num_threads=1)

    def unusual_tokens(self) -> tuple[str, ...]:
        return ()


def _to_byte_level_text(text: str) -> str:
    return codecs.charmap_decode(text.encode(), "strict", _BYTE_TO_UNICODE)[0]
