"""Toxicity features from exact and fuzzy lexicon matches, weighted by their surrounding context."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from landfall.llm.levenshtein import MAX_EDITS, NO_TERM, Lexicon
from landfall.llm.words import ASCII_NON_ALPHANUMERIC, WordCache, Words, split_words

# Cue words for reported speech or word mentions, and for second-person address, in four languages.
REPORTING_WORDS = frozenset(
    """said says wrote called calling quoted quote word term slur insult
    dijo escribió llamó palabra insulto dit écrit traité mot insulte sagte schrieb nannte wort beleidigung""".split()
)
SECOND_PERSON_WORDS = frozenset(
    "you your yourself eres usted vosotros toi vous dich bist euch".split()
)

# Minimum weight for fuzzy matching. Lower-weight terms may be harmless, so a near match carries no signal.
HIGH_CONFIDENCE_WEIGHT = 0.9
# Multipliers applied to a term's weight: once per edit, and for quoted, reported or second-person context.
EDIT_FACTOR = 0.6
QUOTED_FACTOR = 0.25
REPORTED_FACTOR = 0.4
ADDRESSED_FACTOR = 1.5
# Maximum distances to quotation marks and cue words, and sliding window sizes for peak scores, all in words.
QUOTE_REACH, CUE_REACH = 25, 5
PEAK_WINDOWS = (50, 500)
N_FEATURES = 1 + len(PEAK_WINDOWS)

_OPENING_MARK, _CLOSING_MARK = "\x02", "\x03"
_SEPARATORS = ASCII_NON_ALPHANUMERIC.translate(
    None, f"@$*{_OPENING_MARK}{_CLOSING_MARK}".encode()
)
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_REPEATED_CHARS = re.compile(r"(.)\1\1+")
# Negative codes for tokens that are not lexicon terms. Term codes are always non-negative.
_PLAIN, _OPENING, _CLOSING, _REPORTING, _ADDRESSING = range(-5, 0)
_CUES = {
    _OPENING_MARK: _OPENING,
    _CLOSING_MARK: _CLOSING,
    **dict.fromkeys(REPORTING_WORDS, _REPORTING),
    **dict.fromkeys(SECOND_PERSON_WORDS, _ADDRESSING),
}


def tokenize_with_quotes(texts: pa.Array) -> Words:
    """Split texts into lowercase words, dropping punctuation but keeping opening and closing quotes as tokens."""
    texts = pc.replace_substring_regex(
        texts, r'(?:^|[\s(\[])["“](\S)|[„«]', rf" {_OPENING_MARK} \1"
    )
    texts = pc.replace_substring_regex(texts, r'["“”»]', f" {_CLOSING_MARK} ")
    texts = pc.replace_substring_regex(
        texts, r"[\x{A0}¡¿\x{2000}-\x{200A}\x{2010}-\x{2029}]", " "
    )
    return split_words(pc.utf8_lower(texts), _SEPARATORS)


def _deobfuscate_words(words: list[str]) -> list[str]:
    """Convert leetspeak to letters and collapse runs of three or more identical characters."""
    normalized = (
        (
            word
            if word.isalpha() or word.isdigit()
            else word.strip("*").translate(_LEETSPEAK_TABLE)
        )
        for word in words
    )
    return _REPEATED_CHARS.sub(r"\1", "\n".join(normalized)).split("\n")[: len(words)]


@dataclass(frozen=True)
class TermMatches:
    """Lexicon term matches for a batch of texts."""

    n_words: np.ndarray  # word count per text
    position: np.ndarray  # word offset of each match within the batch
    text: np.ndarray
    term: np.ndarray
    edits: np.ndarray
    context: (
        np.ndarray
    )  # context multiplier for the weight; below 1 means the term is quoted or reported

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, values, len(self.n_words))

    def features(self, term_weights: np.ndarray) -> np.ndarray:
        """Compute each text's weighted match density and peak sliding-window scores, or zeros if it has no matches.

        The raw total is excluded because false positives would accumulate in any sufficiently long text.
        """
        weights = term_weights * EDIT_FACTOR**self.edits * self.context
        prefix_sums = np.append(0, np.cumsum(weights))

        def compute_peak_scores(window: int) -> np.ndarray:
            offsets = self.position + self.text * window
            peaks = np.zeros(len(self.n_words))
            np.maximum.at(
                peaks,
                self.text,
                prefix_sums[np.searchsorted(offsets, offsets + window)]
                - prefix_sums[:-1],
            )
            return np.log1p(peaks)

        density = self.per_text(weights) / (self.n_words + min(PEAK_WINDOWS))
        return np.column_stack(
            [np.sqrt(density), *map(compute_peak_scores, PEAK_WINDOWS)]
        )


class TermMatcher:
    """Finds weighted lexicon terms in texts, identifying each term by its index in `terms`.

    Only high-confidence terms are fuzzy matched, and words in `allowlist` never count as fuzzy matches.
    """

    def __init__(
        self, terms: Mapping[str, float], allowlist: Collection[str] = ()
    ) -> None:
        exact_codes = {
            term: index * (MAX_EDITS + 1) for index, term in enumerate(terms)
        }
        high_confidence_terms = [
            term for term, weight in terms.items() if weight >= HIGH_CONFIDENCE_WEIGHT
        ]
        self._lexicon = Lexicon(high_confidence_terms)
        self._sure_codes = np.array(
            [*map(exact_codes.get, high_confidence_terms), _PLAIN]
        )
        self._settled = dict.fromkeys(allowlist, _PLAIN) | exact_codes | _CUES
        self._cache = WordCache()

    def _classify(self, encoded_words: list[bytes]) -> list[int]:
        words = list(map(bytes.decode, encoded_words))
        term_indices, edits = self._lexicon.nearest(_deobfuscate_words(words))
        codes = self._sure_codes[term_indices] + np.where(
            term_indices == NO_TERM, 0, edits
        )
        return list(map(self._settled.get, words, codes.tolist()))

    def matches(self, words: pa.Array) -> pa.Array:
        """Return a boolean mask of the words that are exact or fuzzy matches of a term."""
        return pa.array(
            np.int64(self._classify(words.cast(pa.binary()).to_pylist())) >= 0
        )

    def __call__(self, texts: pa.Array) -> TermMatches:
        words = tokenize_with_quotes(texts)
        codes = np.array(self._cache(words.vocabulary(), self._classify), np.int32)[
            words.codes
        ]
        match_pos = np.flatnonzero(codes >= 0)
        text_idx = words.text_of(match_pos)

        def distances_to(cue_code: int) -> tuple[np.ndarray, np.ndarray]:
            """Return the distances from each match to the previous and next cue of this type in the same text."""
            cue_pos = np.concatenate(
                [[-1], np.flatnonzero(codes == cue_code), [len(codes)]]
            )
            idx = np.searchsorted(cue_pos, match_pos)
            backward = np.where(
                cue_pos[idx - 1] >= words.bounds[text_idx],
                match_pos - cue_pos[idx - 1],
                np.inf,
            )
            return backward, np.where(
                cue_pos[idx] < words.bounds[text_idx + 1],
                cue_pos[idx] - match_pos,
                np.inf,
            )

        (prev_open, next_open), (prev_close, next_close) = distances_to(
            _OPENING
        ), distances_to(_CLOSING)
        quoted = (
            (prev_open < prev_close)
            & (next_close < next_open)
            & (np.maximum(prev_open, next_close) <= QUOTE_REACH)
        )
        prev_reporting, next_reporting = distances_to(_REPORTING)
        cue_near_quote = (prev_reporting <= prev_open + CUE_REACH) | (
            next_reporting <= next_close + CUE_REACH
        )
        reported = np.where(quoted, cue_near_quote, prev_reporting <= CUE_REACH)
        addressed = (
            ~quoted & ~reported & (np.minimum(*distances_to(_ADDRESSING)) <= CUE_REACH)
        )
        context_factor = (
            QUOTED_FACTOR**quoted
            * REPORTED_FACTOR**reported
            * ADDRESSED_FACTOR**addressed
        )
        return TermMatches(
            words.counts,
            match_pos,
            text_idx,
            *np.divmod(codes[match_pos], MAX_EDITS + 1),
            context_factor,
        )
