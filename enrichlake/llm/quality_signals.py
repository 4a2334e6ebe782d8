"""Text quality signals: votes from heuristic labelling functions, and hashed features.

Both are based on word shapes and repetition rather than word lists, so they apply to any
whitespace-delimited language. Words in caseless scripts count as plain words.
"""

import re
import unicodedata
from collections.abc import Callable
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

N_FEATURES = 2**18

_PUNCTUATION = {
    ".": ".?…。？",
    "!": "!！",
    ",": ",;:、，；：",
    "-": "-‐'’",
    '"': '"“”„«»‘()[]¿¡「」',
}
_PUNCTUATION_CLASSES = {
    character: mark
    for mark, characters in _PUNCTUATION.items()
    for character in characters
}
_PLAIN_SHAPE_PATTERN = r'"?(?:A?a|A)(?:-A?a)*"?[.!,]?"?|[x"][x0.!,"]*'
_MAX_SHAPE_LENGTH = 12
_SHORT_TEXT_WORDS = 12

# An odd multiplier for combining hashes, and a key width that leaves room for the text index.
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D
_KEY_BITS = 48


class WordRatios(NamedTuple):
    """Per-text word count and fraction of words in each category."""

    n_words: np.ndarray
    plain: np.ndarray
    noisy: np.ndarray
    shouted: np.ndarray
    letterless: np.ndarray
    stuttered: np.ndarray
    echoed: np.ndarray
    commonest: np.ndarray
    flowing: np.ndarray
    sentence_starts: np.ndarray


def _vote(
    good: np.ndarray | bool = False, bad: np.ndarray | bool = False
) -> np.ndarray:
    return np.where(bad, -1, good)


LABELLING_FUNCTIONS: dict[str, Callable[[WordRatios], np.ndarray]] = {
    "plain_words": lambda r: _vote(good=r.plain > 0.8, bad=r.plain < 0.55),
    "symbols": lambda r: _vote(bad=r.noisy > 0.3),
    "shouting": lambda r: _vote(bad=r.shouted > 0.4),
    "words_without_letters": lambda r: _vote(bad=r.letterless > 0.3),
    "stutter": lambda r: _vote(bad=r.stuttered > 0.3),
    "repeated_phrases": lambda r: _vote(bad=r.echoed > 0.4),
    "one_word_dominates": lambda r: _vote(
        bad=(r.n_words > _SHORT_TEXT_WORDS) & (r.commonest > 0.3)
    ),
    "flow": lambda r: _vote(
        good=r.flowing > 0.7, bad=(r.n_words > 3) & (r.flowing < 0.5)
    ),
    "sentences": lambda r: _vote(good=(r.sentence_starts > 0.02) & (r.flowing > 0.5)),
}


def word_shapes(words: pa.Array) -> pa.DictionaryArray:
    """Return the shape of each word, e.g. ``Aa,`` for ``Hello,`` and ``AA!!`` for ``BUY!!!``.

    Runs of lowercase letters, caseless letters or digits collapse to one character, and other runs
    to two. Shapes that are still too long keep only the first occurrence of each character class.
    """
    word_list = pa.ListArray.from_arrays([0, len(words)], words)
    [joined] = pc.binary_join(word_list, pa.scalar(" ", words.type))
    classes = _classify_characters(joined.as_py() + " ")
    is_repeat = (classes == _lag(classes)) & (classes != ord(" "))
    is_redundant = is_repeat & (
        np.isin(classes, list(b"ax0"), kind="sort") | _lag(is_repeat)
    )
    collapsed = pc.split_pattern(classes[~is_redundant].tobytes().decode(), " ").values
    collapsed = collapsed[: len(words)].dictionary_encode()
    shapes = [
        shape if len(shape) <= _MAX_SHAPE_LENGTH else "".join(dict.fromkeys(shape))
        for shape in collapsed.dictionary.to_pylist()
    ]
    return pa.array(shapes, pa.string()).dictionary_encode().take(collapsed.indices)


class WordBatch:
    """A few hundred tokenized texts, stored as arrays with one element per word in text order."""

    def __init__(self, texts: pa.Array):
        tokens = pc.utf8_split_whitespace(texts.fill_null(""))
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        shapes = word_shapes(words.dictionary)

        self._text = tokens.value_parent_indices().filter(is_word).to_numpy()
        self._word = words.indices.to_numpy().astype(np.int64)
        self._shape = shapes.indices.to_numpy()[self._word]
        self._shapes = shapes.dictionary.to_pylist()
        self._follows = np.diff(self._text, prepend=-1) == 0
        self._is_stutter = self._follows & (self._word == _lag(self._word))
        self.counts = np.bincount(self._text, minlength=len(texts))

    def votes(self) -> np.ndarray:
        """Return the vote matrix: a row per text, a column per entry in `LABELLING_FUNCTIONS`."""
        is_plain = self._shaped(_PLAIN_SHAPE_PATTERN)
        after_sentence_end = self._follows & _lag(self._shaped(r".*a\."))
        text_ids, _, term_counts = self._tally(self._word)
        max_term_counts = np.zeros_like(self.counts)
        np.maximum.at(max_term_counts, text_ids, term_counts)
        counts = dict(
            plain=self._count(is_plain),
            noisy=self._count(self._shaped(".*(?:#|!!).*")),
            shouted=self._count(self._shaped("[^a]*AA[^a]*")),
            letterless=self._count(self._shaped("[^Aax]*")),
            stuttered=self._count(self._is_stutter),
            echoed=self._count_repeated_triples(),
            commonest=max_term_counts,
            flowing=self._count(
                self._follows & _lag(is_plain) & is_plain & ~self._is_stutter
            ),
            sentence_starts=self._count(after_sentence_end & self._shaped("A.*")),
        )
        n_words = self.counts.clip(1)
        ratios = WordRatios(
            self.counts, **{name: n / n_words for name, n in counts.items()}
        )
        return np.column_stack(
            [fn(ratios) for fn in LABELLING_FUNCTIONS.values()]
        ).astype(np.int8)

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a sparse COO feature matrix as (text indices, buckets, values), sorted by text.

        Features are shape unigrams and bigrams, shapes of consecutively repeated words, repeated
        trigrams and distinct words. Each value is the square root of the feature's relative
        frequency, smoothed for short texts.
        """
        hashes = np.array([crc32(shape.encode()) for shape in self._shapes], np.int64)[
            self._shape
        ]
        n_distinct = np.bincount(self._tally(self._word)[0], minlength=len(self.counts))
        all_text_ids = np.arange(len(self.counts))
        feature_groups = [
            self._tally(hashes % N_FEATURES),
            self._tally(
                _combine_hashes(_lag(hashes), hashes) % N_FEATURES, self._follows
            ),
            self._tally(_combine_hashes(hashes, 0) % N_FEATURES, self._is_stutter),
            (
                all_text_ids,
                np.full_like(all_text_ids, 1),
                self._count_repeated_triples(),
            ),
            (all_text_ids, np.full_like(all_text_ids, 2), n_distinct),
        ]
        text_ids, buckets, counts = map(np.concatenate, zip(*feature_groups))
        values = np.sqrt(counts / (self.counts[text_ids] + _SHORT_TEXT_WORDS))
        order = np.argsort(text_ids, kind="stable")
        return (
            text_ids[order],
            buckets[order].astype(np.int32),
            values[order].astype(np.float32),
        )

    def _shaped(self, pattern: str) -> np.ndarray:
        matches = [bool(re.fullmatch(pattern, shape)) for shape in self._shapes]
        return np.array(matches, bool)[self._shape]

    def _count(self, word_mask: np.ndarray) -> np.ndarray:
        return np.bincount(self._text[word_mask], minlength=len(self.counts))

    def _tally(
        self, keys: np.ndarray, word_mask: np.ndarray | slice = slice(None)
    ) -> tuple:
        """Count the selected words by text and key, returning (text indices, keys, counts)."""
        key_mask = 2**_KEY_BITS - 1
        packed_keys = self._text << _KEY_BITS | keys & key_mask
        unique_keys, counts = np.unique(packed_keys[word_mask], return_counts=True)
        return unique_keys >> _KEY_BITS, unique_keys & key_mask, counts

    def _count_repeated_triples(self) -> np.ndarray:
        ends_trigram = self._follows & _lag(self._follows)
        trigrams = _combine_hashes(
            _lag(_combine_hashes(_lag(self._word), self._word)), self._word
        )
        text_ids, _, _ = self._tally(trigrams, ends_trigram)
        return self._count(ends_trigram) - np.bincount(
            text_ids, minlength=len(self.counts)
        )


def _classify_characters(text: str) -> np.ndarray:
    """Map characters to class bytes: A/a (cased letter), x (other letter), 0 (digit), # (symbol).

    Spaces are preserved, punctuation maps to its class, and combining characters are dropped.
    """
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    class_lookup = np.zeros(code_points.max() + 1, np.uint8)
    class_lookup[code_points] = 1
    for character in map(chr, np.flatnonzero(class_lookup)):
        category = unicodedata.category(character)
        fallback = {"L": "x", "M": "\0", "N": "0"}.get(
            category[0], _PUNCTUATION_CLASSES.get(character, "#")
        )
        class_lookup[ord(character)] = ord(
            {"Lu": "A", "Ll": "a"}.get(category, fallback)
        )
    class_lookup[ord(" ")] = ord(" ")
    classes = class_lookup[code_points]
    return classes[classes > 0]


def _lag(values: np.ndarray) -> np.ndarray:
    return np.roll(values, 1)


def _combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    return first * _HASH_MULTIPLIER + second
