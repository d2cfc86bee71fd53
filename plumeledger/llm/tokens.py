"""Encode batches of text as token IDs using a ``tokenizers`` vocabulary file."""

from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from plumeledger.llm import arrays
from plumeledger.llm.texts import ByteTokens, WordTokens

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 500_000

_LATIN_LETTERS = frozenset(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = list(b'!"#$%&()*,-./:;?')
# Used to detect whether a tokenizer is sensitive to case, whitespace or neighbouring words.
_PROBE_TEXT = (
    " The  cat's HAT, e.g. in\tNew York.\n\nof the 1,234.5 d'été (Größe)... ok.,; a-b/c?! x#$%&* y: "
    "Éléphant İstanbul 東京 <|endoftext|> a "
)


class TextEncoder:
    """Encode texts to the same IDs as the underlying tokenizer, without adding special tokens.

    Words repeat often, so if the tokenizer is case-insensitive and encodes words independently, each word is
    tokenized once and cached, which is about ten times faster. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[str, bytes] = {}
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LATIN_LETTERS
        }
        probe = pa.array([_PROBE_TEXT])
        self.word_by_word = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of the non-null ``texts`` and the offsets delimiting each text."""
        return self._by_word(texts) if self.word_by_word else self._by_text(texts)

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(normalized))
        )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encoded = self._encoded(texts.to_pylist())
        return np.frombuffer(b"".join(encoded), TOKEN_ID_DTYPE), arrays.offsets(
            [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded]
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordTokens(
            texts, breaks=_find_punctuation_breaks(ByteTokens(texts).data)
        )
        dict_array = pc.dictionary_encode(words.spellings())
        vocab = pc.if_else(
            pc.utf8_is_alpha(dict_array.dictionary),
            pc.ascii_lower(dict_array.dictionary),
            dict_array.dictionary,
        )
        ids = ByteTokens(
            self._look_up(vocab.to_numpy(zero_copy_only=False).tolist()).take(
                dict_array.indices
            )
        )
        return (
            ids.data.view(TOKEN_ID_DTYPE),
            ids.bounds[words.bounds] // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, words: list[str]) -> pa.Array:
        cache = self._remembered
        model = self._tokenizer.model
        if len(cache) > MAX_CACHED_WORDS:
            cache.clear()
        fallback_words = []
        for word in set(words).difference(cache):
            # Words of only Latin-1 letters are never split or recomposed, so pass them directly to the model.
            if _LATIN_LETTERS.issuperset(word):
                tokens = model.tokenize(
                    word if word.isascii() else word.translate(self._spelling)
                )
                cache[word] = array("I", [token.id for token in tokens]).tobytes()
            else:
                fallback_words.append(word)
        cache.update(zip(fallback_words, self._encoded(fallback_words)))
        return pa.array([cache[word] for word in words], pa.large_binary())

    def _encoded(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


def _find_punctuation_breaks(data: np.ndarray) -> np.ndarray:
    """Return the offsets of punctuation following an ASCII letter. Splitting there yields far fewer distinct words."""
    candidates = (
        np.flatnonzero(
            (data[1:] >= min(_PUNCTUATION)) & (data[1:] <= max(_PUNCTUATION))
        )
        + 1
    )
    prev_lower = data[candidates - 1] | 0x20
    return candidates[
        np.isin(data[candidates], _PUNCTUATION)
        & (prev_lower >= ord("a"))
        & (prev_lower <= ord("z"))
    ]
