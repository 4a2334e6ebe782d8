"""Password strength estimation by minimum-cost segmentation (based on Wheeler, USENIX 2016).

A password is segmented into dictionary words, dates, repeats, keyboard walks and brute-force
spans. Each segment costs log2 of its guess count, and each boundary between segments adds one bit.
Dynamic programming over character positions finds the minimum-cost segmentation in linear time.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import product
from math import inf, log2
from typing import NamedTuple

# Common passwords, placeholders and words, roughly in the order an attacker would try them.
COMMON_WORDS = """
password none null true false test secret admin example changeme required optional default
string token key your my the here redacted hidden unknown undefined empty placeholder sample dummy
not invalid incorrect wrong missing expired value name user root guest login pass welcome letmein
iloveyou monkey dragon master hello love sunshine princess football baseball shadow superman
batman trustno freedom whatever starwars computer internet summer winter spring autumn soccer
hockey hunter killer ranger buster tiger pepper ginger cookie cheese coffee orange banana apple
flower purple yellow silver golden black white green blue red angel jesus michael jordan jennifer
jessica thomas daniel robert charlie george andrew matthew ashley nicole maria david james john
correct horse battery staple house money family friend happy lucky magic music power access
server database company office system private public secure open new old good god dog cat
""".split()

SEGMENT_PENALTY_BITS = 1.0

# US keyboard rows, unshifted and shifted, padded so that each column slants down and to the right.
_KEYBOARD_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = (
    "~!@#$%^&*()_+",
    " QWERTYUIOP{}|",
    ' ASDFGHJKL:"',
    " ZXCVBNM<>?",
)
_KEY_POSITIONS = {
    key: (row, column, rows is _SHIFTED_KEYBOARD_ROWS)
    for rows in (_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
_ADJACENT_KEY_OFFSETS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}
# Maps uppercase letters and leetspeak to lowercase. "l" maps to "i" because "1" can mean either.
_LEET_TRANSLATION = str.maketrans(
    "ABCDEFGHIJKLMNOPQRSTUVWXYZl@4310$57!",
    "abcdefghijkimnopqrstuvwxyziaaeiossti",
)

_YEAR_PATTERN = r"(?:19\d\d|20[0-4]\d)"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_DAY = r"(?:0?[1-9]|[12]\d|3[01])"
_DATE_PATTERN = re.compile(
    rf"(?:{_YEAR_PATTERN}|\d\d)([-/._]?){_MONTH}\1{_DAY}"
    rf"|(?:{_DAY}([-/._]?){_MONTH}\2|{_MONTH}([-/._]?){_DAY}\3)(?:{_YEAR_PATTERN}|\d\d)",
    re.ASCII,
)
_N_YEARS = 150
_MAX_DATE_LENGTH = 10
# Longer keyboard walks and repeats are split into multiple segments, costing a few extra bits.
_MAX_KEYBOARD_WALK_LENGTH = 32
_MAX_REPEAT_UNIT_LENGTH = 16
_MAX_REPEATS_TRIED = 8


class Segment(NamedTuple):
    """A password span from ``start`` to ``end`` (exclusive) and its guessing cost in bits."""

    pattern: str
    start: int
    end: int
    bits: float


class PasswordStrengthEstimator:
    """Estimates password strength against an attacker who tries the given words in order."""

    def __init__(self, words: Sequence[str] = COMMON_WORDS):
        self.ranks = {}
        for rank, word in enumerate(words, 1):
            self.ranks.setdefault(word.translate(_LEET_TRANSLATION), (rank, word))
        self.stems = {
            word[:end] for word in self.ranks for end in range(1, len(word) + 1)
        }

    def segment(self, password: str) -> list[Segment]:
        """Return the minimum-cost segmentation of the password."""
        by_end = defaultdict(list)
        for candidate in self.candidates(password):
            by_end[candidate.end].append(candidate)
        bits_per_char = brute_force_bits(password)
        costs, last_segments = [0.0], [None]
        best_start = (inf, 0)
        for end in range(1, len(password) + 1):
            # Brute-force cost per character is constant, so only the best start so far is needed.
            best_start = min(
                best_start, (costs[-1] - (end - 1) * bits_per_char, end - 1)
            )
            start = best_start[1]
            options = [
                Segment("brute", start, end, (end - start) * bits_per_char),
                *by_end[end],
            ]
            best = min(options, key=lambda seg: costs[seg.start] + seg.bits)
            costs.append(costs[best.start] + best.bits + SEGMENT_PENALTY_BITS)
            last_segments.append(best)

        segments, end = [], len(password)
        while end:
            segments.append(last_segments[end])
            end = segments[-1].start
        return segments[::-1]

    def candidates(self, password: str) -> Iterator[Segment]:
        """Yield every dictionary word, date, repeat and keyboard walk in the password."""
        for matcher in (
            self._words,
            _match_dates,
            self._repeats,
            _match_keyboard_walks,
        ):
            yield from matcher(password)

    def _words(self, password: str) -> Iterator[Segment]:
        normalized = password.translate(_LEET_TRANSLATION)
        for start in range(len(normalized)):
            end = start + 1
            while end <= len(normalized) and normalized[start:end] in self.stems:
                if normalized[start:end] in self.ranks:
                    (rank, word), token = (
                        self.ranks[normalized[start:end]],
                        password[start:end],
                    )
                    is_common_casing = token != word and token in (
                        word.upper(),
                        word.capitalize(),
                    )
                    n_changes = (
                        1
                        if is_common_casing
                        else sum(a != b for a, b in zip(token, word))
                    )
                    yield Segment("word", start, end, log2(rank) + n_changes)
                end += 1

    def _repeats(self, password: str) -> Iterator[Segment]:
        unit_bits = {}
        for period in range(1, min(_MAX_REPEAT_UNIT_LENGTH, len(password) // 2) + 1):
            run_len = period
            for end in range(period + 1, len(password) + 1):
                run_len = (
                    run_len + 1
                    if password[end - 1] == password[end - 1 - period]
                    else period
                )
                if run_len < 2 * period:
                    continue
                unit = password[end - period : end]
                max_repeats = run_len // period
                if unit in (unit + unit)[1:-1]:
                    continue
                if unit not in unit_bits:
                    unit_bits[unit] = total_bits(self.segment(unit))
                for n_repeats in {
                    *range(2, min(max_repeats, _MAX_REPEATS_TRIED) + 1),
                    max_repeats,
                }:
                    bits = unit_bits[unit] + log2(n_repeats)
                    yield Segment("repeat", end - n_repeats * period, end, bits)


def total_bits(segments: Sequence[Segment]) -> float:
    """Return log2 of the guess count for a segmentation, or 0 for an empty password."""
    return sum(seg.bits for seg in segments) + SEGMENT_PENALTY_BITS * max(
        len(segments) - 1, 0
    )


def brute_force_bits(password: str) -> float:
    """Return the bits per character, assuming the attacker knows the character classes used."""
    class_sizes = {
        "[0-9]": 10,
        "[a-z]": 26,
        "[A-Z]": 26,
        r"[ -/:-@\[-`{-~]": 33,
        "[^ -~]": 100,
    }
    return log2(
        sum(size for regex, size in class_sizes.items() if re.search(regex, password))
        or 1
    )


def _match_dates(password: str) -> Iterator[Segment]:
    for match in re.finditer(r"[0-9][0-9/._-]{3,}", password):
        for start, length in product(
            range(*match.span()), range(4, _MAX_DATE_LENGTH + 1)
        ):
            text = password[start : min(start + length, match.end())]
            if len(text) < length:
                continue
            if length == 4 and re.fullmatch(_YEAR_PATTERN, text):
                yield Segment("date", start, start + length, log2(_N_YEARS))
            elif _DATE_PATTERN.fullmatch(text):
                n_formats = 1 if text.isdigit() else 4
                yield Segment(
                    "date", start, start + length, log2(365 * _N_YEARS * n_formats)
                )


def _match_keyboard_walks(password: str) -> Iterator[Segment]:
    """Yield keyboard walks, scored by starting key, length, direction changes and shift changes."""
    key_positions = [_KEY_POSITIONS.get(character) for character in password]
    for start, first_key in enumerate(key_positions):
        if first_key is None:
            continue
        bits = log2(len(_KEY_POSITIONS) / 2) + first_key[2]
        direction = None
        for end in range(
            start + 2, min(start + _MAX_KEYBOARD_WALK_LENGTH, len(key_positions)) + 1
        ):
            prev = key_positions[end - 2]
            curr = key_positions[end - 1]
            offset = curr and (curr[0] - prev[0], curr[1] - prev[1])
            if offset not in _ADJACENT_KEY_OFFSETS:
                break
            bits += (log2(len(_ADJACENT_KEY_OFFSETS)) if offset != direction else 0) + (
                prev[2] != curr[2]
            )
            direction = offset
            if end - start >= 3:
                yield Segment("walk", start, end, bits + log2(end - start))
