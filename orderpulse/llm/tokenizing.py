"""Locate vocabulary files and tokenize text inside Spark tasks."""

import os
import struct
from functools import cached_property
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderpulse.llm.batches import iter_encoded_texts
from orderpulse.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Word cache capacity, about 100 MB per worker.
_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL, _DIVIDER = 64, b" ~ "
# Latin and Cyrillic letters, except İ: its lowercase form ends in a combining mark that merges with
# trailing punctuation.
_PLAIN_WORD_PATTERN = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-įı-ſА-я]+)(?P<marks>[.,;:!?]*)$"
_PROBE_TEXT = "It's  a Test,\tof 12 words;\n\nthe END. Été?! ñ... 語 (a) 'll x:\r\n"


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of ``filename`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass the folder that holds {filename}, or name it in TOKENIZER_DIR"
        )
    return Path(directory, filename)


class TextEncoder:
    """Wrapper around a ``tokenizers`` tokenizer that adds no special tokens. The file is read at construction.

    If the tokenizer drops whitespace, folds case and splits letters from punctuation, a text's token IDs are the
    concatenation of its words' token IDs. ``by_word`` uses this to encode each distinct word once per worker, which
    is many times faster. Enabling it for an incompatible tokenizer raises ``ValueError``.
    """

    def __init__(self, path: str | Path, *, by_word: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._remembered: dict[bytes, bytes] = {}
        if self.encode(pa.array([_PROBE_TEXT])) != [self._ids(_PROBE_TEXT.encode())]:
            raise ValueError(
                f"the tokens of {path} depend on white space or case, so it cannot encode word by word"
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token IDs packed as little-endian uint32. Nulls are treated as empty strings."""
        if not self._by_word:
            return list(map(self._ids, iter_encoded_texts(texts)))
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten().dictionary_encode()
        letters, punctuation = pc.extract_regex(
            words.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        segments = pc.coalesce(
            pc.ascii_lower(letters), words.dictionary
        ), punctuation.fill_null("")
        token_ids = pc.binary_join_element_wise(*map(self._recall, segments), b"").take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, token_ids), b""
        ).to_pylist()

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return struct.pack(f"<{len(encoding)}I", *encoding.ids)

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up each word's token IDs in the worker's cache, encoding only cache misses."""
        words = words.dictionary_encode()
        cache = self._remembered
        unique_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        token_ids = list(map(cache.get, unique_words))
        miss_indices = [idx for idx, cached in enumerate(token_ids) if cached is None]
        # Evict the newest entries first, since frequent words tend to be cached early.
        while cache and len(cache) + len(miss_indices) > _REMEMBERED_WORDS:
            cache.popitem()
        for start in range(0, len(miss_indices), _WORDS_PER_CALL):
            batch_indices = miss_indices[start : start + _WORDS_PER_CALL]
            for idx, encoded in zip(
                batch_indices, self._ids_of_each(unique_words[batch_indices].tolist())
            ):
                token_ids[idx] = encoded
                if len(unique_words[idx]) <= _MAX_CACHED_WORD_LENGTH:
                    cache[unique_words[idx]] = encoded
        return pa.array(token_ids, pa.binary()).take(words.indices)

    def _ids_of_each(self, words: list[bytes]) -> list[bytes]:
        """Encode the words as one delimited string for speed, then split the result per word.

        Falls back to one call per word if the split is invalid, such as when a word contains the delimiter.
        """
        parts = (
            self._ids(_DIVIDER.join(words)).split(delimiter)
            if (delimiter := self._ids(_DIVIDER))
            else []
        )
        is_valid_split = len(parts) == len(words) and not any(
            len(part) % 4 for part in parts
        )
        return parts if is_valid_split else list(map(self._ids, words))
