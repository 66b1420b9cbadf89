"""Noisy labeling functions (voters) for toxicity: built-in rules and rules mined from labelled data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from spendstar.llm.arrays import SparseMatrix
from spendstar.llm.cues import (
    MAX_HITS,
    MIN_EVIDENCE,
    collect_matrix,
    count_cues,
    min_precision,
    find_predictive_cues,
)

# Votes are packed into one integer bitmask, so mined cues beyond this limit share a single voter.
_MAX_SINGLE_CUE_VOTERS = 36


@dataclass(frozen=True)
class LexiconVoter:
    """Votes toxic if ``cues`` occur at least ``min_hits`` times and make up at least ``min_share`` of the words.

    ``trust`` is the prior estimate of the voter's precision, which the label model refines.
    """

    name: str
    cues: Sequence[str]
    min_hits: int = 1
    min_share: float = 0.0
    trust: float = 0.5


@dataclass(frozen=True)
class RegexVoter:
    """Votes toxic if a regular expression (RE2 syntax) matches anywhere in the text."""

    name: str
    regex: str
    trust: float = 0.5


# Common abusive vocabulary. A trailing hyphen marks a stem, which is matched as a prefix.
_INSULTS = (
    "idiot idiots idiotic moron morons moronic imbecile imbeciles cretin stupid dumb dumbass fool fools loser losers "
    "jerk jerks creep freak coward clown clowns"
).split()
_CONTEMPT = (
    "disgusting filth filthy garbage pathetic repulsive scum scumbag subhuman trash vermin vile worthless"
).split()
_PROFANITY = "asshole assholes bastard bastards bitch bitches bullshit fuck fuck- motherfuck- shit shitty".split()
_NON_ENGLISH_ABUSE = (
    "idiota idiotas imbecil imbécil otário babaca estúpido estúpida gilipollas pendejo cabrón "
    "connard connasse abruti crétin imbécile salaud arschloch dummkopf trottel vollidiot abschaum"
).split()
_ABUSIVE_TERMS = [*_INSULTS, *_CONTEMPT, *_PROFANITY, *_NON_ENGLISH_ABUSE]

DEFAULT_VOTERS = (
    LexiconVoter("insult", _INSULTS),
    LexiconVoter("contempt", _CONTEMPT, trust=0.3),
    LexiconVoter("profanity", _PROFANITY),
    LexiconVoter("insult in another language", _NON_ENGLISH_ABUSE),
    LexiconVoter("repeated abuse", _ABUSIVE_TERMS, min_hits=2, trust=0.7),
    LexiconVoter("dense abuse", _ABUSIVE_TERMS, min_share=0.01, trust=0.7),
    RegexVoter(
        "name-calling",
        rf"(?i)\byou(?:'re| are)? (?:such )?(?:an? )?(?:{'|'.join(_INSULTS + _CONTEMPT)})\b",
        0.8,
    ),
    RegexVoter(
        "threat",
        r"(?i)\b(?:(?:kill|hurt|beat|destroy) (?:you|yourself)|(?:hope you|you should) die)\b",
        0.8,
    ),
    RegexVoter(
        "dismissal",
        r"(?i)\b(?:shut up|get lost|go to hell|screw you|drop dead|nobody likes you)\b",
    ),
    RegexVoter(
        "masked swearing",
        r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole|[1!]d[i1]ot|id[i1]0t)",
    ),
    RegexVoter("shouting", r"\b[A-Z]{3,} [A-Z]{3,}!{2}", 0.1),
)


class VoterEnsemble:
    """Up to 63 voters, plus extra cues used only as features, all evaluated in one pass over the texts."""

    def __init__(
        self,
        voters: Sequence[LexiconVoter | RegexVoter],
        extra_cues: Sequence[str] = (),
    ):
        if len(voters) > 63:
            raise ValueError("The votes on a text must fit in 63 bits.")
        self.lexicons = [voter for voter in voters if isinstance(voter, LexiconVoter)]
        self.patterns = [voter for voter in voters if isinstance(voter, RegexVoter)]
        self.voters = [*self.lexicons, *self.patterns]
        self.cues = sorted(
            {*extra_cues, *(cue for lexicon in self.lexicons for cue in lexicon.cues)}
        )
        cue_sets = [set(lexicon.cues) for lexicon in self.lexicons]
        membership = [cue in cue_set for cue in self.cues for cue_set in cue_sets]
        self.members = np.array(membership, np.float32).reshape(
            len(self.cues), len(self.lexicons)
        )
        self.n_features = 2 * (len(self.cues) + len(self.lexicons)) + len(self.patterns)

    def _matches(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            np.asarray(pc.match_substring_regex(texts, pattern.regex))
            for pattern in self.patterns
        ]

    def votes(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask for each text, with bit ``i`` set if ``voters[i]`` votes toxic."""
        counts, n_words = count_cues(texts, self.cues)
        lexicon_votes = [
            hits >= np.maximum(lexicon.min_hits, lexicon.min_share * n_words)
            for lexicon, hits in zip(
                self.lexicons, (counts @ self.members).T, strict=True
            )
        ]
        votes = np.array([*lexicon_votes, *self._matches(texts)], np.int64).reshape(
            -1, len(texts)
        )
        return pa.array((1 << np.arange(len(votes))) @ votes)

    def features(self, texts: pa.Array) -> SparseMatrix:
        """Return log-scaled count and density features for each cue and lexicon, plus regex match indicators."""
        counts, n_words = count_cues(texts, self.cues)
        counts = counts.beside(SparseMatrix.of(counts @ self.members))
        per_hundred_words = (
            counts.values * (100 / np.maximum(n_words, 100))[counts.rows]
        )
        log_counts, log_densities = (
            replace(counts, values=np.log1p(values))
            for values in (counts.values, per_hundred_words)
        )
        return log_counts.beside(log_densities).beside(
            SparseMatrix.of(np.array(self._matches(texts)).reshape(-1, len(texts)).T)
        )


def _find_overlapping_cues(cues: np.ndarray, target_cue: str) -> np.ndarray:
    """Return a mask of the ``cues`` that can match the same word as ``target_cue``."""
    covers_target = np.isin(
        cues,
        [
            target_cue,
            *(f"{target_cue[:length]}-" for length in range(len(target_cue) + 1)),
        ],
    )
    return (
        covers_target | np.strings.startswith(cues, target_cue[:-1])
        if target_cue.endswith("-")
        else covers_target
    )


def _select_cues_greedily(
    cues: list[str], hits: SparseMatrix, labels: np.ndarray
) -> list[str]:
    """Select cues greedily, down-weighting the toxic texts already covered after each step."""
    base_rate = labels.mean()
    hits_by_cue = hits.transposed()
    cue_array = np.array(cues)
    false_pos = hits_by_cue @ (labels != 1) + 1e-9
    weights = (labels == 1).astype(float)
    selected = []

    def compute_evidence(true_pos: np.ndarray) -> np.ndarray:
        precision = true_pos / (true_pos + false_pos)
        log_likelihood_ratio = true_pos * np.log(
            precision / base_rate
        ) + false_pos * np.log((1 - precision + 1e-12) / (1 - base_rate))
        return np.where(precision >= min_precision(base_rate), log_likelihood_ratio, 0)

    eligible = compute_evidence(hits_by_cue @ weights) >= MIN_EVIDENCE
    while (gains := compute_evidence(hits_by_cue @ weights) * eligible).max() > 1:
        # Break ties in favour of the most specific cue, which is least likely to match harmless words.
        tied = np.flatnonzero(gains >= gains.max() - 1e-6)
        best_idx = max(tied, key=lambda i: (not cues[i].endswith("-"), len(cues[i])))
        selected.append(cues[best_idx])
        eligible[np.flatnonzero(eligible)] = ~_find_overlapping_cues(
            cue_array[eligible], cues[best_idx]
        )
        weights /= 1 + hits @ (np.arange(len(cues)) == best_idx)
    return selected


def mine_voters(sample: DataFrame) -> list[LexiconVoter]:
    """Mine corpus-specific voters from a sample with ``text`` and a binary ``label`` (0 or 1).

    The most predictive words and stems each get their own voter, and the rest share one. Additional
    voters combine all mined cues at several thresholds.
    """
    candidates = find_predictive_cues(sample)
    if not candidates:
        return []
    counts, labels = collect_matrix(
        sample, lambda texts: count_cues(texts, candidates)[0], len(candidates)
    )
    cues = _select_cues_greedily(
        candidates, replace(counts, values=np.minimum(counts.values, MAX_HITS)), labels
    )
    top_cues = cues[:_MAX_SINGLE_CUE_VOTERS]
    remaining_cues = cues[_MAX_SINGLE_CUE_VOTERS:]
    return [
        *(LexiconVoter(f"mined: {cue}", [cue]) for cue in top_cues),
        *(
            [LexiconVoter("further mined cues", remaining_cues)]
            if remaining_cues
            else []
        ),
        LexiconVoter("two mined cues", cues, min_hits=2, trust=0.7),
        LexiconVoter(
            "frequent mined cues", cues, min_hits=2, min_share=0.004, trust=0.9
        ),
        LexiconVoter("dense mined cues", cues, min_share=0.012, trust=0.7),
    ]
