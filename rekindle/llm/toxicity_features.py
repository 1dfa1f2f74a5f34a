"""Dense features for toxicity detection. Each distinct token in a batch is processed once by Arrow string kernels."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rekindle.llm.units import WordSequences, lengths_to_offsets

# Common insults in English, German, French and Spanish. The rest of the lexicon is learned from labels.
INSULTS = """
    asshole bastard bitch cretin dumb dumbass fuck fucking idiot idiots imbecile jerk loser losers moron morons
    pathetic scum scumbag shit stupid worthless
    abschaum arschloch dummkopf trottel
    abruti connard crétin imbécile salaud
    estúpido gilipollas idiota imbécil pendejo
""".split()
# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself yourselves youre u ur du dich dir dein deine euch tu toi ton vous votre tú usted vosotros
""".split()
# Leetspeak substitutions used in obfuscated words.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "!": "i",
    "3": "e",
    "4": "a",
    "@": "a",
    "5": "s",
    "$": "s",
    "7": "t",
}

FEATURES = (
    "words",
    "insult_density",
    "lexicon_density",
    "lexicon_evidence",
    "lexicon_peak",
    "strong_density",
    "strong_peak",
    "stem_density",
    "strong_stem_density",
    "second_person_rate",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

_STEM_LENGTHS = (5, 7)
_STRONG_WEIGHT = 0.5
_PROXIMITY_WINDOW_WORDS = 4
_PEAK_WINDOW_WORDS = 50
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*_]+\pL|(^|\PL)(\pL[.\-_*]){2,}\pL"


@dataclass(frozen=True)
class Lexicon:
    """Terms and stems, each weighted from 0 to 1 by how strongly it indicates toxicity."""

    entries: pa.Array
    weights: np.ndarray

    def weigh(self, entries: pa.Array) -> np.ndarray:
        return np.append(self.weights, 0.0)[
            pc.index_in(entries, self.entries).fill_null(-1).to_numpy()
        ]


class Tokens:
    """The whitespace-delimited tokens of a batch of texts.

    A *term* is a normalized token: lowercased, with leetspeak mapped to letters and other punctuation removed.
    """

    def __init__(self, texts: pa.Array):
        words = WordSequences(texts)
        encoded = words.values().dictionary_encode()
        self.bounds = words.bounds
        self.sizes = np.diff(words.bounds)
        self.token = encoded.indices.to_numpy()
        self.text = np.repeat(np.arange(len(texts)), self.sizes)
        self.distinct = _decode_tokens(encoded.dictionary)
        self.disguised = _to_numpy_mask(
            pc.match_substring_regex(self.distinct, _OBFUSCATION_PATTERN)
        )
        self.terms = _normalize_tokens(self.distinct, self.disguised)

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Compute one row of ``FEATURES`` per text. Peak features detect an abusive passage in a long, benign text."""
        is_insult, is_second_person = (
            _to_numpy_mask(pc.is_in(self.terms, pa.array(word_list)))
            for word_list in (INSULTS, SECOND_PERSON)
        )
        weights = np.maximum(lexicon.weigh(self.terms), is_insult)
        stem_weights = np.max(
            [weights, *map(lexicon.weigh, iter_stems(self.terms))], axis=0
        )
        is_strong = weights >= _STRONG_WEIGHT
        word_counts = np.maximum(self.sizes, 1)
        hits = self._places(weights)
        near_second_person = (
            self._around(hits, is_second_person, _PROXIMITY_WINDOW_WORDS) > 0
        )
        feature_values = {
            "words": self.sizes,
            "insult_density": self._total(is_insult) / word_counts,
            "lexicon_density": self._total(weights) / word_counts,
            "lexicon_evidence": self._total(weights) / np.sqrt(word_counts),
            "lexicon_peak": self._peak(weights),
            "strong_density": self._total(is_strong) / word_counts,
            "strong_peak": self._peak(is_strong),
            "stem_density": self._total(stem_weights) / word_counts,
            "strong_stem_density": self._total(stem_weights**3) / word_counts,
            "second_person_rate": self._total(is_second_person) / word_counts,
            "second_person_proximity": np.bincount(
                self.text[hits],
                weights[self.token[hits]] * near_second_person,
                len(word_counts),
            ),
            "capitals_rate": self._total(
                _to_numpy_mask(pc.utf8_is_upper(self.distinct))
            )
            / word_counts,
            "punctuation_rate": self._total(
                ~_to_numpy_mask(pc.utf8_is_alnum(self.distinct))
            )
            / word_counts,
            "exclamation_rate": self._total(
                pc.count_substring(self.distinct, "!").to_numpy()
            )
            / word_counts,
            "obfuscation_rate": self._total(self.disguised) / word_counts,
        }
        return np.column_stack([feature_values[name] for name in FEATURES])

    def _places(self, values: np.ndarray) -> np.ndarray:
        """Return the positions of tokens with a nonzero value."""
        return np.flatnonzero((values != 0).take(self.token))

    def _total(self, values: np.ndarray) -> np.ndarray:
        positions = self._places(values)
        return np.bincount(
            self.text[positions], values[self.token[positions]], len(self.sizes)
        )

    def _around(
        self, centres: np.ndarray, values: np.ndarray, radius: int
    ) -> np.ndarray:
        """Sum ``values`` within ``radius`` tokens of each centre, without crossing text boundaries."""
        positions = self._places(values)
        text_idx = self.text[centres]
        # Fixed-point sums are exact, so other texts in the batch cannot affect the result through rounding.
        prefix_sums = lengths_to_offsets(
            np.round(values[self.token[positions]] * 1024.0).astype(np.int64)
        )
        starts = np.maximum(centres - radius, self.bounds[text_idx])
        ends = np.minimum(centres + radius + 1, self.bounds[text_idx + 1])
        return (
            prefix_sums[np.searchsorted(positions, ends)]
            - prefix_sums[np.searchsorted(positions, starts)]
        ) / 1024

    def _peak(self, values: np.ndarray) -> np.ndarray:
        positions = self._places(values)
        peaks = np.zeros(len(self.sizes))
        np.maximum.at(
            peaks,
            self.text[positions],
            self._around(positions, values, _PEAK_WINDOW_WORDS),
        )
        return peaks


def iter_stems(terms: pa.Array) -> Iterator[pa.Array]:
    """For each stem length, yield the term prefixes with a trailing hyphen, or null where a term is too short."""
    for stem_length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(terms, 0, stem_length), "", "-"
        )
        yield pc.if_else(
            pc.greater_equal(pc.utf8_length(terms), stem_length), stems, None
        )


def _decode_tokens(tokens: pa.Array) -> pa.Array:
    try:
        return tokens.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [token.decode(errors="replace") for token in tokens.to_pylist()]
        )


def _normalize_tokens(tokens: pa.Array, is_obfuscated: np.ndarray) -> pa.Array:
    terms = pc.utf8_lower(tokens)
    deobfuscated = pc.utf8_rtrim(terms.filter(is_obfuscated), "!?.,")
    for symbol, letter in LOOKALIKES.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    terms = pc.replace_with_mask(terms, is_obfuscated, deobfuscated)
    is_non_alnum = pc.invert(pc.utf8_is_alnum(terms))
    return pc.replace_with_mask(
        terms,
        is_non_alnum,
        pc.replace_substring_regex(terms.filter(is_non_alnum), r"[\pP\pS]+", ""),
    )


def _to_numpy_mask(flags: pa.Array) -> np.ndarray:
    return flags.to_numpy(zero_copy_only=False)
