"""Lexicon and regex voters (labelling functions) for toxicity detection.

A voter either votes or abstains. Voters need not be accurate or independent; the label model
estimates their accuracies and correlations.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Voter:
    """A labelling function that fires on any of ``words`` or a match of the RE2 ``pattern``."""

    name: str
    words: tuple[str, ...] = ()
    pattern: str | None = None
    says_toxic: bool = True


def _make_lexicon_voter(name: str, words: str, says_toxic: bool = True) -> Voter:
    return Voter(name, tuple(words.split()), says_toxic=says_toxic)


# Common abusive words and phrases, plus a few politeness markers.
DEFAULT_VOTERS = (
    _make_lexicon_voter(
        "insults",
        "idiot idiots moron morons imbecile cretin stupid dumb loser losers jerk",
    ),
    _make_lexicon_voter(
        "contempt", "worthless pathetic disgusting despicable repulsive vile"
    ),
    _make_lexicon_voter("dehumanising", "scum vermin filth trash subhuman parasites"),
    _make_lexicon_voter(
        "profanity", "fuck fucking shit bullshit asshole bitch bastard"
    ),
    _make_lexicon_voter(
        "german_abuse", "arschloch vollidiot dummkopf abschaum miststück scheisse"
    ),
    _make_lexicon_voter(
        "french_abuse", "connard connasse salaud abruti crétin ordure merde"
    ),
    _make_lexicon_voter(
        "spanish_abuse", "idiota imbécil estúpido gilipollas cabrón escoria mierda"
    ),
    _make_lexicon_voter(
        "courtesy",
        "thanks please kindly sincerely danke merci gracias",
        says_toxic=False,
    ),
    Voter("threat", pattern=r"(?i)\b(kill|hurt|beat|destroy) (you|yourself)\b"),
    Voter(
        "dismissal", pattern=r"(?i)\b(shut up|go to hell|nobody likes you|i hate you)\b"
    ),
    Voter(
        "name_calling",
        pattern=r"(?i)\byou(['’]re| are) (such an?|nothing but|a piece of)\b",
    ),
    Voter(
        "masked_words",
        pattern=r"(?i)\b(f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|1d[1i!][o0]t)",
    ),
    Voter("shouting", pattern=r"([A-Z]{3,}[!,.]* ){4}"),
)
# Log-likelihood ratio that a term must exceed for each grade of mined lexicon.
MINED_GRADE_THRESHOLDS = {"weak": 6.0, "fair": 10.0, "strong": 16.0}
MINED_VOTERS = tuple(
    Voter(f"{grade}_mined_{kind}")
    for grade in MINED_GRADE_THRESHOLDS
    for kind in ("words", "stems")
)


def log_likelihood_ratio(
    toxic: np.ndarray, total: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute the log-likelihood ratio of each term's observed toxic rate against the base rate."""
    base_rate = min(max(base_rate, 1e-9), 1 - 1e-9)
    rate = np.clip(toxic / np.maximum(total, 1), 1e-9, 1 - 1e-9)
    return toxic * np.log(rate / base_rate) + (total - toxic) * np.log(
        (1 - rate) / (1 - base_rate)
    )


def mine_lexicons(
    toxic: np.ndarray, total: np.ndarray, base_rate: float, is_stem: np.ndarray
) -> np.ndarray:
    """Return each term's mined voter bitmask (0 if none), given its counts in labelled texts."""
    grade = (
        np.searchsorted(
            list(MINED_GRADE_THRESHOLDS.values()),
            log_likelihood_ratio(toxic, total, base_rate),
        )
        - 1
    )
    is_selected = (grade >= 0) & (toxic >= total * (2 + base_rate) / 3)
    return is_selected.astype(np.int64) << (2 * np.maximum(grade, 0) + is_stem)
