"""Document fingerprints by winnowing.

Every run of GRAM_WORDS words has a hash; of every WINDOW_GRAMS consecutive hashes the
smallest is kept, the rightmost of equal ones. Two texts that share a run of
GRAM_WORDS + WINDOW_GRAMS - 1 words therefore share a kept hash, and its positions
say where. A text with fewer than WINNOWED_GRAMS runs keeps them all, as a few hashes
would say little. In scripts without spaces every character is a word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitesense.llm.expressions import indexes, let

GRAM_WORDS = 3
WINDOW_GRAMS = 8
WINNOWED_GRAMS = 4 * WINDOW_GRAMS

_SEPARATORS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
_WITHOUT_SPACES = "([\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}\\p{IsThai}\\p{IsLao}\\p{IsKhmer}\\p{IsMyanmar}])"
_LOW = (1 << 31) - 1


def _gram_hashes(text: Column) -> Column:
    """A hash of each run of GRAM_WORDS words, packed with its position.

    The hash fills the high bits and the distance from the end of the position
    range the low ones, so that of equal hashes the rightmost is the smallest.
    A text of fewer words is one run; a text without words has none.
    """
    words = F.filter(F.split(F.regexp_replace(F.lower(text), _WITHOUT_SPACES, " $1 "), _SEPARATORS), lambda w: w != "")

    def grams(hashes: Column) -> Column:
        count = F.when(F.size(hashes) == 0, 0).otherwise(F.greatest(F.size(hashes) - (GRAM_WORDS - 1), F.lit(1)))
        gram = lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(GRAM_WORDS)))
        return F.transform(indexes(count), lambda i: F.shiftleft(gram(i).bitwiseAND(_LOW), 32) + (F.lit(_LOW) - i))

    return let(F.transform(words, lambda w: F.xxhash64(w)), grams)


def _pairwise_minima(values: Column, step: int) -> Column:
    """The smaller of each value and the one ``step`` places on, where both exist."""
    # A text shorter than the window is one window: places past its end read null, which least() ignores.
    count = lambda v: F.greatest(F.size(v) - step, F.least(F.size(v), F.lit(1)))
    return let(values, lambda v: F.transform(indexes(count(v)), lambda i: F.least(F.get(v, i), F.get(v, i + step))))


def _window_minima(values: Column, size: int) -> Column:
    """The smallest of every ``size`` consecutive values, ``size`` being a power of two."""
    step = 1
    while step < size:
        values = _pairwise_minima(values, step)
        step *= 2
    return values


def fingerprint(text: Column) -> Column:
    """The kept hashes of a text with their positions, in reading order.

    Each element holds both in one number, see ``hashes`` and ``positions``. A null
    text counts as empty; an empty text keeps nothing.
    """
    return let(_gram_hashes(F.coalesce(text, F.lit(""))), lambda g: F.when(F.size(g) < WINNOWED_GRAMS, g).otherwise(_winnow(g)))


def _winnow(grams: Column) -> Column:
    return F.array_distinct(_window_minima(grams, WINDOW_GRAMS))


def _has_all_grams(prints: Column) -> Column:
    """Whether a fingerprint keeps every run of its text: their positions then have no gaps."""
    count = F.size(prints)
    return (count < WINNOWED_GRAMS) & ((count < 2) | (F.get(prints, F.lit(0)).bitwiseAND(_LOW) - F.get(prints, count - 1).bitwiseAND(_LOW) == count - 1))


def hashes(prints: Column) -> Column:
    """The 31-bit hashes of a fingerprint."""
    return F.transform(prints, lambda x: F.shiftright(x, 32).cast("int"))


def positions(prints: Column) -> Column:
    """The words, counted from 0, at which the kept runs of a fingerprint start."""
    return F.transform(prints, lambda x: (F.lit(_LOW) - x.bitwiseAND(_LOW)).cast("int"))


def likeness(a: Column, b: Column) -> Column:
    """Share of kept hashes that two fingerprints have in common (Dice), from 0 to 1.

    Two empty fingerprints are alike. Where only one text is short enough to keep all its
    hashes, those that a longer text would keep are compared.
    """
    alike_kept = lambda own, other: F.when(_has_all_grams(own) & ~_has_all_grams(other), _winnow(own)).otherwise(own)
    both = lambda x, y: F.when(F.size(x) + F.size(y) == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(x, y)) / (F.size(x) + F.size(y)))
    return let(F.array_distinct(hashes(alike_kept(a, b))), lambda x: let(F.array_distinct(hashes(alike_kept(b, a))), lambda y: both(x, y)))


def as_text(prints: Column) -> Column:
    """A fingerprint's hashes as one string, eight hexadecimal digits each."""
    return F.array_join(F.transform(hashes(prints), lambda h: F.lpad(F.hex(h), 8, "0")), "")


def add_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text; a column of that name is replaced."""
    return docs.withColumn(name, fingerprint(F.col(text)))
