"""Encoding batches of texts as token ids with the ``tokenizers`` library."""

import itertools
import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm import arrays, words

_LETTER = words.byte_class(string.ascii_letters)
_TRAILING_PUNCTUATION = words.byte_class(
    string.punctuation.replace("'", "").replace("_", "")
)
# Every kind of place at which ``_pieces`` divides a text.
_PROBE_TEXTS = [
    *(
        f"{space}One{space}it's{space}{space}42{space}é{space}́!{space}"
        for space in string.whitespace
    ),
    *(f"one{mark} Two{mark}three{mark}{mark}4" for mark in string.punctuation),
]
# The library is fastest on texts of about this many words.
_PIECES_PER_CALL = 128
_ID_LIST_TYPE = pa.list_(pa.int32())
# The cache is also full once its words have this many bytes on average.
_BYTES_PER_WORD = 32


class Encoder:
    """Gives each text the library's ids for it, without special tokens, followed by ``end_id``.

    Most of a corpus is words that came before. If a trial shows that the tokenizer encodes words independently of
    their neighbours, the ids of up to ``cached_words`` words are remembered, and only new ones go to the library.
    Any other tokenizer gets whole texts.
    """

    def __init__(self, definition: str, end_id: int, cached_words: int = 1_000_000):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._cache = _WordCache(cached_words)
        self._added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        trial = pa.array(_PROBE_TEXTS)
        self.by_words = self._encode_by_words(trial).equals(self._encode_whole(trial))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        # A task has one core, so the library must not start threads for all of the machine's.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if not self.by_words:
            return self._encode_whole(texts)
        encoded = self._encode_by_words(texts)
        # An added token may span several pieces, so a text that spells one out is encoded whole.
        is_special = self._spells_added_token(texts)
        if not is_special.any():
            return encoded
        places = np.where(
            is_special, len(texts) + np.cumsum(is_special) - 1, np.arange(len(texts))
        )
        return pa.concat_arrays(
            [encoded, self._encode_whole(texts.filter(is_special))]
        ).take(places)

    def _spells_added_token(self, texts: pa.Array) -> np.ndarray:
        if not self._added_tokens:
            return np.zeros(len(texts), bool)
        pattern = "|".join(rf"\Q{token}\E" for token in self._added_tokens)
        return pc.match_substring_regex(texts, pattern, ignore_case=True).to_numpy(
            zero_copy_only=False
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        ids = []
        for text in texts.to_pylist():
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids.append(np.array([*encoding.ids, self._end_id], np.int32))
        return pa.array(ids, _ID_LIST_TYPE)

    def _encode_by_words(self, texts: pa.Array) -> pa.ListArray:
        pieces = _pretokenize(texts)
        vocabulary, codes = pieces.coded()
        end = pa.array([[self._end_id]], _ID_LIST_TYPE)
        ids = pa.concat_arrays(
            [self._cache.ids_of(vocabulary, self._encode_words), end]
        )
        spelled = ids.take(np.insert(codes, pieces.offsets[1:], len(vocabulary)))
        return arrays.to_lists(
            spelled.offsets.to_numpy()[pieces.offsets + np.arange(len(texts) + 1)],
            spelled.values,
        )

    def _encode_words(self, new_words: pa.Array) -> pa.ListArray:
        """Encode many words as one text, and tell their ids apart by the tokens' places in it."""
        ids, counts = [], []
        for chunk in itertools.batched(
            new_words.to_numpy(zero_copy_only=False), _PIECES_PER_CALL
        ):
            encoding = self._tokenizer.encode(" ".join(chunk), add_special_tokens=False)
            word_ends = np.cumsum([len(word) + 1 for word in chunk])
            counts.append(
                np.diff(
                    np.searchsorted(
                        [start for start, _ in encoding.offsets], word_ends
                    ),
                    prepend=0,
                )
            )
            ids.append(np.array(encoding.ids, np.int32))
        empty = np.empty(0, np.int32)
        return arrays.to_lists(
            arrays.counts_to_offsets(np.concatenate([empty, *counts])),
            np.concatenate([empty, *ids]),
        )


class _WordCache:
    """The ids of the first ``capacity`` words seen, which include the frequent ones. Words are found by their hash."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        # The empty word, with the largest hash, ends every search and equals no other word.
        self._words = pa.array([""], pa.large_string())
        self._ids = pa.array([[]], _ID_LIST_TYPE)
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._places = np.zeros(1, np.int32)

    def ids_of(
        self, vocabulary: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """The ids of distinct words. Those that are not in the cache, letter for letter, go to ``encode``."""
        hashes = words.hash_words(vocabulary)
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        places = self._places[slots]
        spelled = vocabulary.take(order)
        new = pc.indices_nonzero(
            pc.not_equal(self._words.take(places), spelled)
        ).to_numpy()
        places[new] = len(self._ids) + np.arange(len(new))
        ids = pa.concat_arrays([self._ids, encode(spelled.take(new))])
        if (
            len(self._words) < self._capacity
            and self._words.nbytes < _BYTES_PER_WORD * self._capacity
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, spelled.take(new)]),
                ids,
            )
            self._hashes = np.insert(self._hashes, slots[new], hashes[order[new]])
            self._places = np.insert(self._places, slots[new], places[new])
        return ids.take(places[np.argsort(order)])


def _pretokenize(texts: pa.Array) -> words.Words:
    """The texts, divided at ASCII white space and between a letter and the punctuation that follows it."""
    utf8 = words.Utf8Buffer.of(texts)
    return utf8.words(
        ~utf8.where(words.SPACE),
        cuts=utf8.where(_TRAILING_PUNCTUATION) & np.roll(utf8.where(_LETTER), 1),
    )
