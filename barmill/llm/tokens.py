"""Text encoding with a ``tokenizers`` definition, tokenizing each distinct word only once."""

import struct
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barmill.llm.texts import Texts, Words

TOKEN_DTYPE = np.dtype("<u4")
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
_PUNCTUATION = b".,;:!?"
_IS_PUNCTUATION = np.array([value in _PUNCTUATION for value in range(256)])
_PROBE_TEXT = "The  probe,\tof course: isn't\nLONG! Été 2024. a.b... (x); tokenization?"


class Encoder:
    """Produces the same token IDs as ``Tokenizer.encode`` without special tokens.

    A tokenizer that drops whitespace, folds case and splits on punctuation encodes each word
    independently of its context, so each distinct word is encoded only once. This property is
    checked against a probe text; other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._letters = _LetterTranslationTable(self._tokenizer)
        self._tokenize = self._tokenizer.model.tokenize
        self._stops = {byte: self._whole(bytes([byte])) for byte in _PUNCTUATION}
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added_tokens]).encode()
        (encoded_by_word,) = self._by_word([pa.array([probe])])
        self._is_wordwise = encoded_by_word.data.tobytes() == self._whole(probe)

    def encode(self, columns: Sequence[pa.Array]) -> Iterator[Texts]:
        """Encode each column's texts as little-endian uint32 token IDs. Nulls produce no tokens."""
        return (
            self._by_word(columns) if self._is_wordwise else map(self._by_text, columns)
        )

    def _by_text(self, column: pa.Array) -> Texts:
        texts = column.cast(pa.large_binary()).to_pylist()
        return Texts.of(
            pa.array([self._whole(text or b"") for text in texts], pa.large_binary())
        )

    def _whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE).tobytes()

    def _by_word(self, columns: Sequence[pa.Array]) -> Iterator[Texts]:
        pretokenized = (
            _split_trailing_punctuation(Texts.of(column).words()) for column in columns
        )
        strings, column_offsets = zip(
            *(
                (words.strings().cast(pa.binary()), words.bounds)
                for words in pretokenized
            )
        )
        strings = pa.chunked_array(strings).dictionary_encode().combine_chunks()
        distinct_words = strings.dictionary.to_numpy(zero_copy_only=False)
        token_ids = pa.array(map(self._word, distinct_words), pa.large_binary())
        start = 0
        for offsets in column_offsets:
            encoded = Texts.of(
                token_ids.take(strings.indices.slice(start, offsets[-1]))
            )
            start += offsets[-1]
            yield Texts(encoded.data, encoded.bounds[offsets])

    def _word(self, word: bytes) -> bytes:
        """Encode a word. Alphabetic words call the model directly, saving two thirds of the work."""
        text = word.decode(errors="replace")
        if word.isalpha():
            normalized = text.lower()
        else:
            normalized = text.translate(self._letters)
            if (
                len(word) > 1
                and word[-1] in _PUNCTUATION
                and " " not in normalized[:-1]
            ):
                return self._word(word[:-1]) + self._stops[word[-1]]
            if " " in normalized or not unicodedata.is_normalized("NFC", text):
                return self._whole(word)
        tokens = self._tokenize(normalized)
        return struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])


class _LetterTranslationTable(dict):
    """Maps a letter's code point to its normalized in-word form, or a space if it splits words."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    def __missing__(self, code_point: int) -> str:
        self[code_point] = " "
        if (
            chr(code_point).isalpha()
            and self._normalizer is not None
            and self._splitter is not None
        ):
            word = self._normalizer.normalize_str(f"a{chr(code_point)}a")
            parts = self._splitter.pre_tokenize_str(word)
            if len(parts) == 1:
                self[code_point] = parts[0][0][1:-1]
        return self[code_point]


def _split_trailing_punctuation(words: Words) -> Words:
    """Split a trailing punctuation mark into a separate word when it follows an ASCII letter."""
    data = words.texts.data
    last_positions = words.ends - 1
    follows_letter = _IS_LETTER[data[last_positions - 1]] & (
        last_positions > words.starts
    )
    split_indices = np.flatnonzero(
        _IS_PUNCTUATION[data[last_positions]] & follows_letter
    )
    return Words(
        words.texts,
        np.insert(words.starts, split_indices + 1, last_positions[split_indices]),
        np.insert(words.ends, split_indices, last_positions[split_indices]),
        words.bounds + np.searchsorted(split_indices, words.bounds),
    )
