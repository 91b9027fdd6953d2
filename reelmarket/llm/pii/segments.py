"""Candidate segment generation and segment-level feature extraction for a batch of texts.

An entity is limited to ``MAX_TOKENS`` tokens and ``MAX_CHARACTERS`` characters on a single line.
Most contain a *trigger*: a digit, an at sign, a spelled-out "at" or "dot", or a capital letter
after a title or a capitalized word. A *gated* search considers only segments with a trigger, so it
tokenizes only the text around triggers. Otherwise every segment within the limits is a candidate.
"""

import re
import zlib
from collections.abc import Iterator, Sequence

import numpy as np

from reelmarket.llm.arrays import GOLDEN_RATIO_64, SpanHasher, mix64, lengths_to_offsets
from reelmarket.llm.pii.patterns import LUHN_DOUBLES

MAX_TOKENS, MAX_CHARACTERS = 16, 80
FEATURE_BITS = 18

# Titles and salutations that precede a person's name, and street name suffixes.
TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Dear", "Herr", "Frau", "Mme", "Sra")
STREET_TYPES = ("Street", "Avenue", "Road", "Lane", "Drive", "Boulevard")

# These patterns are valid in both Python and RE2. Each match ends inside the trigger token.
_PII_INDICATOR = (
    rf"[0-9]+|@|\b(?:(?:at|AT|dot|DOT)\b|(?:{'|'.join(TITLES)}|name is)\.? [A-ZÀ-Þ])"
)
_CAPITALIZED_RUN = r"[A-ZÀ-Þ][a-zß-ÿ]+ [A-ZÀ-Þ]"
TRIGGER = f"{_PII_INDICATOR}|{_CAPITALIZED_RUN}"

# Searched separately, because a capitalized run may consume the first letter of a title.
_TRIGGERS = re.compile(_PII_INDICATOR), re.compile(_CAPITALIZED_RUN)
_TOKEN = re.compile(r"[^\W_]+|\S|\n")
_SHORT_HEX = re.compile(r"[0-9a-fA-F]{1,4}")
_CONTEXT_CHARACTERS = MAX_CHARACTERS + 20
_BREAK = "\n"
_KEYWORDS = {
    "at": "at",
    "dot": "dot",
    "name": "name",
    **{word.lower(): "title" for word in TITLES},
    **{word.lower(): "street" for word in STREET_TYPES},
}


class Tokens:
    """A tokenized batch of texts, limited to the windows around triggers if ``gated``.

    Break tokens separate texts and windows. Token ``i`` covers the code points from ``starts[i]``
    to ``ends[i]`` (exclusive) of text ``owners[i]``.
    """

    def __init__(self, texts: Sequence[str], gated: bool = True) -> None:
        positions, words, is_trigger = [(0, -1, -1)] * 2, [_BREAK] * 2, [False] * 2
        for text_idx, text in enumerate(texts):
            triggers = trigger_places(text) if gated else np.arange(len(text))
            for start, end, window_triggers in _trigger_windows(triggers):
                matches = list(_TOKEN.finditer(text, start, end))
                spans = np.array([match.span() for match in matches]).reshape(-1, 2)
                positions += [
                    *((text_idx, *span) for span in spans.tolist()),
                    *[(text_idx, -1, -1)] * 2,
                ]
                words += [*(match[0] for match in matches), _BREAK, _BREAK]
                is_trigger += [
                    *(np.diff(np.searchsorted(window_triggers, spans))[:, 0] > 0),
                    False,
                    False,
                ]
        self.owners, self.starts, self.ends = np.array(positions).T
        self.is_break = np.array([word == _BREAK for word in words])
        self._describe(words, np.array(is_trigger))

    def __len__(self) -> int:
        return len(self.owners)

    def candidates(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ranges of the candidate segments that begin in ``[start, stop)``."""
        starts = np.repeat(np.arange(start, min(stop, len(self))), MAX_TOKENS)
        ends = np.minimum(starts + np.arange(len(starts)) % MAX_TOKENS + 1, len(self))
        is_candidate = (
            (self._count("break", starts, ends) == 0)
            & (self._count("trigger", starts, ends) > 0)
            & (self.ends[ends - 1] - self.starts[starts] <= MAX_CHARACTERS)
        )
        return starts[is_candidate], ends[is_candidate]

    def features(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hashed features of each segment, one row per feature template."""

        def capped_count(name: str, cap: int) -> np.ndarray:
            return np.minimum(self._count(name, starts, ends), cap)

        spaced = self._spaced
        fine = self._fine
        coarse = self._coarse
        words = self._words
        spaces = np.minimum(self._count("spaced", starts + 1, ends), 6)
        digits = capped_count("digits", 20)
        letters = capped_count("letters", 3)
        symbols = capped_count("other", 2)
        coarse_shape = [coarse[starts], self._outlines(starts + 1, ends)]
        checks = [
            self._passes_luhn(starts, ends) & (digits >= 13),
            capped_count("over_255", 1),
        ]
        left_boundary = [coarse[starts - 1], spaced[starts], coarse[starts]]
        right_boundary = [coarse[ends - 1], spaced[ends], coarse[ends]]
        conjunctions = [
            [np.zeros_like(starts)],
            [fine[starts], self._shapes(starts + 1, ends)],
            coarse_shape,
            [*coarse_shape, *checks],
            [digits, checks[0], letters > 0, symbols],
            [
                capped_count("at", 2),
                capped_count("dot", 4),
                capped_count("colon", 3),
                spaces,
                letters,
                symbols,
            ],
            [
                capped_count("at", 2),
                capped_count("dot", 1),
                capped_count("spelled", 3),
                spaces,
                symbols,
            ],
            [
                capped_count("street", 2),
                capped_count("title", 1),
                capped_count("lower", 1),
                digits > 0,
                spaces,
            ],
            left_boundary,
            right_boundary,
            [*left_boundary, coarse[starts - 2], spaced[starts - 1]],
            [*right_boundary, spaced[ends + 1], coarse[ends + 1]],
            [fine[ends - 1], coarse[ends - 2], spaced[ends - 1]],
            [fine[ends - 1], spaced[ends], fine[ends]],
            [words[starts - 1], fine[starts]],
            [words[starts - 2], coarse[starts - 1]],
        ]
        return np.stack(
            [_hash_features(index, parts) for index, parts in enumerate(conjunctions)]
        )

    def _describe(self, words: list[str], is_trigger: np.ndarray) -> None:
        """Compute features once per distinct word and build prefix sums over the tokens."""
        vocabulary = {
            word: word_id for word_id, word in enumerate(dict.fromkeys(words))
        }
        word_ids = np.array([vocabulary[word] for word in words])
        word_forms = [(*_token_shapes(word), word.lower()) for word in vocabulary]
        hashes = np.array(
            [[zlib.crc32(text.encode()) for text in row] for row in word_forms],
            np.uint64,
        )
        self._fine, self._coarse, self._words = hashes[word_ids].T
        self._spaced = (self.starts != np.roll(self.ends, 1)) | self.is_break
        self._shapes = SpanHasher(mix64(self._fine * 2 + self._spaced))
        self._outlines = SpanHasher(mix64(self._coarse * 2 + self._spaced))

        features = [
            _token_features(word, fine, coarse)
            for word, (fine, coarse, _) in zip(vocabulary, word_forms)
        ]
        values = {
            name: np.array([row[name] for row in features])[word_ids]
            for name in features[0]
        }
        values |= {
            "break": self.is_break,
            "trigger": is_trigger,
            "spaced": self._spaced,
        }
        self._totals = {
            name: lengths_to_offsets(column) for name, column in values.items()
        }

        digit_string = "".join(
            words[index] for index in np.flatnonzero(values["digits"])
        )
        digits = np.frombuffer(digit_string.encode(), np.uint8) - ord("0")
        parity = np.arange(len(digits)) % 2
        doubled = np.array(LUHN_DOUBLES)[digits]
        self._luhn = np.stack(
            [lengths_to_offsets(np.where(parity == p, doubled, digits)) for p in (0, 1)]
        )

    def _count(self, name: str, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._totals[name][ends] - self._totals[name][starts]

    def _passes_luhn(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        start = self._totals["digits"][starts]
        end = self._totals["digits"][ends]
        return (self._luhn[end % 2, end] - self._luhn[end % 2, start]) % 10 == 0


def trigger_places(text: str) -> np.ndarray:
    """Return one character offset inside each trigger in ``text``, in ascending order."""
    return np.sort(
        [match.end() - 1 for regex in _TRIGGERS for match in regex.finditer(text)]
    )


def _trigger_windows(triggers: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield a ``(start, end, triggers)`` context window for each group of nearby triggers."""
    if len(triggers):
        for group in np.split(
            triggers, np.flatnonzero(np.diff(triggers) > 2 * _CONTEXT_CHARACTERS) + 1
        ):
            yield max(group[0] - _CONTEXT_CHARACTERS, 0), group[
                -1
            ] + _CONTEXT_CHARACTERS, group


def _token_shapes(word: str) -> tuple[str, str]:
    """Return a token's fine and coarse word shapes."""
    if word.isascii() and word.isdigit():
        return f"digits {min(len(word), 20)}", "number"
    if keyword := _KEYWORDS.get(word.lower()):
        return keyword, keyword
    if word.isalpha():
        return (
            "Word" if word.istitle() else "WORD" if word.isupper() else "word"
        ), "word"
    if word.isalnum():
        return "hex" if _SHORT_HEX.fullmatch(word) else "mixed", "word"
    return word, word


def _token_features(word: str, fine: str, coarse: str) -> dict[str, int]:
    is_number = coarse == "number"
    return {
        "digits": len(word) if is_number else 0,
        "over_255": is_number and (len(word) > 3 or int(word) > 255),
        "letters": word.isalnum() and not is_number,
        "lower": fine == "word",
        "at": coarse in ("@", "at"),
        "dot": coarse in (".", "dot"),
        "spelled": coarse in ("at", "dot"),
        "colon": word == ":",
        "street": coarse == "street",
        "title": coarse == "title",
        "other": not word.isalnum() and word not in "@.:+-_()[]",
    }


def _hash_features(template_id: int, parts: list[np.ndarray]) -> np.ndarray:
    hashes = np.full(len(parts[0]), template_id + 1, np.uint64)
    for part in parts:
        hashes = hashes * GOLDEN_RATIO_64 + part.astype(np.uint64)
    return (mix64(hashes) >> (64 - FEATURE_BITS)).astype(np.int32)
