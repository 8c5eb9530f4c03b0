"""Turn texts into token ids with a `tokenizers` file, as little-endian unsigned 32-bit bytes."""

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID = np.dtype("<u4")
_MAX_CACHE_BYTES = 40 << 20
_MAX_CHUNKS = 100
_WORD_BATCH_SIZE = 256
_PROBE_TEXT = "It's 12  o'clock,\tÉtienne ;\r\nsee (a)\x0b\x0cThe END, b. "


class TextEncoder:
    """Encodes as the tokenizer does, without special tokens, truncation or padding.

    If the tokenizer drops white space and encodes each word on its own, every distinct word is
    encoded only once, which is several times faster. If it also ignores case and splits off
    punctuation, "Word," and "word" share that work. Any other tokenizer gets whole texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task owns one core
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        parts = _PROBE_TEXT.split()
        plain_parts = " ".join(_normalize_words(pa.array(parts)).to_pylist()).split()
        whole, by_parts, by_plain_parts = (
            np.concatenate(self._ids(texts)).tolist()
            for texts in ([_PROBE_TEXT], parts, plain_parts)
        )
        self._by_words = whole == by_parts
        self._by_plain_words = whole == by_plain_parts
        if self._by_words:
            # No word holds a line break, so as a token of its own it can separate them.
            self._tokenizer.add_special_tokens(["\n"])

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_words:
            return [self._ids([text.as_py()])[0].tobytes() for text in texts]
        return _encode_by_word(texts.cast(pa.string()), self._of_spellings).to_pylist()

    def _of_spellings(self, words: pa.Array) -> pa.Array:
        if self._by_plain_words:
            return _encode_by_word(_normalize_words(words), self._of_words)
        return self._of_words(words)

    def _of_words(self, words: pa.Array) -> pa.Array:
        """Look up distinct words, and remember the new ones while there is room."""
        found = self._known.filter(pc.is_in(self._known["word"], words))
        missing = words.filter(pc.invert(pc.is_in(words, found["word"])))
        fresh = pa.table({"word": missing, "ids": self._encode_each(missing)})
        if len(fresh) and self._known.nbytes + fresh.nbytes <= _MAX_CACHE_BYTES:
            self._known = pa.concat_tables([self._known, fresh])
            if self._known["word"].num_chunks > _MAX_CHUNKS:
                self._known = self._known.combine_chunks()
        both = pa.concat_tables([found, fresh])
        return both["ids"].combine_chunks().take(pc.index_in(words, both["word"]))

    def _encode_each(self, words: pa.Array) -> pa.Array:
        encoded = [np.empty(0, ID)]
        for at in range(0, len(words), _WORD_BATCH_SIZE):
            encoded += self._ids(
                ["\n".join([*words[at : at + _WORD_BATCH_SIZE].to_pylist(), ""])]
            )
        ids = np.concatenate(encoded)
        is_separator = ids == self._tokenizer.token_to_id("\n")
        ends = (np.flatnonzero(is_separator) - np.arange(len(words))) * ID.itemsize
        buffers = map(
            pa.py_buffer, (np.append(0, ends).astype(np.int32), ids[~is_separator])
        )
        return pa.Array.from_buffers(pa.binary(), len(words), [None, *buffers])

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID) for encoding in encodings]


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode the distinct words of some texts, and join each text's results."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    ids = encode(coded.dictionary).take(coded.indices)
    return pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), b"")


def _normalize_words(words: pa.Array) -> pa.Array:
    """In words of Latin-1 letters, lower A to Z and set a final full stop or comma apart.

    Other letters may be normalised into combining marks, which would join the punctuation.
    """
    is_simple = pc.match_substring_regex(words, "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$")
    spaced = pc.replace_substring(pc.replace_substring(words, ".", " ."), ",", " ,")
    return pc.if_else(is_simple, pc.ascii_lower(spaced), words)


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> TextEncoder:
    """Return the encoder that the tasks of one worker process use one after another."""
    return TextEncoder(tokenizer_json)
