"""Lexicon-based polarity of free text, as Spark column expressions.

Scoring rules:

1. A missing text is the text ``nan``.  Lower-case it and replace ``n't`` by
   `` not``; tokens are maximal runs of ``a-z`` (digits, punctuation, emoji,
   accented letters and spaces separate tokens).
2. A token listed with role ``polarity`` is a hit worth ``weight / 100``.
3. If the token before a hit is an intensifier, multiply by its
   ``weight / 10`` and clamp to [-1, 1].
4. If the token before the hit, or before its intensifier, is a negator,
   multiply by -0.5.
5. The score is the mean of the hits, 0.0 without hits.

Hits are accumulated as integers in units of 1/4000 (a plain hit is
``40 * weight``, an intensified one ``4 * weight * factor`` clamped to
``±4000``, and negation halves it exactly), and divided once at the end, so a
score never depends on summation order.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN_PATTERN = "[a-z]+"
MISSING_TEXT = "nan"
UNITS = 4000
POLARITY, INTENSIFIER, NEGATOR = "polarity", "intensifier", "negator"


def normalized_text(text: Column) -> Column:
    """Lower-cased text with ``n't`` spelled `` not``; a missing text becomes ``nan``."""
    return F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(MISSING_TEXT))),
                            "n't", " not")


def tokens(text: Column) -> Column:
    """Array of maximal ``a-z`` runs of the normalized text."""
    return F.regexp_extract_all(normalized_text(text), F.lit(TOKEN_PATTERN), 0)


@dataclass(frozen=True)
class Lexicon:
    """Word list split by role: polarity in hundredths, intensifier factors in tenths."""

    polarity: dict[str, int]
    intensifiers: dict[str, int]
    negators: frozenset[str]

    @classmethod
    def from_rows(cls, rows) -> "Lexicon":
        pol, inten, neg = {}, {}, set()
        for r in rows:
            word, role, weight = r["word"], r["role"], r["weight"]
            if word is None:
                continue
            if role == POLARITY and weight is not None:
                pol[word] = int(weight)
            elif role == INTENSIFIER and weight is not None:
                inten[word] = int(weight)
            elif role == NEGATOR:
                neg.add(word)
        return cls(pol, inten, frozenset(neg))

    @classmethod
    def load(cls, lexicon: DataFrame) -> "Lexicon":
        """Fetch a word list, a dictionary whose size does not depend on the reviews."""
        return cls.from_rows(lexicon.select("word", "role", "weight").collect())


def _lookup(values: dict[str, int]) -> Callable[[Column], Column]:
    """The value of a token, null when it is not listed.

    Spark searches a literal map entry by entry.  The words are therefore dealt
    into many small maps by their checksum, and a token is searched only in its
    own, so a long list costs no more per token than a short one.  Words that no
    token can equal are left out.
    """
    words = {w: v for w, v in values.items() if re.fullmatch(TOKEN_PATTERN, w)}
    parts = [[] for _ in range(len(words) // 2 + 1)]
    for word in sorted(words):
        parts[crc32(word.encode()) % len(parts)].append(f"{word}:{words[word]}")
    maps = F.array(*[F.str_to_map(F.lit(",".join(part))) for part in parts])

    def find(token: Column) -> Column:
        part = F.get(maps, (F.crc32(token.cast("binary")) % len(parts)).cast("int"))
        return F.try_element_at(part, token).cast("int")

    return find


def _with_predecessors(token_array: Column) -> Column:
    """Array of ``(w, p1, p2)``: each token with the one and two places before it (null at the start).

    Built once per row, so the per-token lambda never indexes the outer array.
    That keeps the cost linear even where the optimizer inlines the token
    expression (for example when a filter on the score is pushed below it).
    """
    n = F.size(token_array)
    none = F.lit(None).cast("string")
    p1 = F.concat(F.array(none), F.slice(token_array, 1, F.greatest(n - 1, F.lit(0))))
    p2 = F.concat(F.array(none, none), F.slice(token_array, 1, F.greatest(n - 2, F.lit(0))))
    return F.slice(F.arrays_zip(token_array.alias("w"), p1.alias("p1"), p2.alias("p2")), 1, n)


def polarity_score(token_array: Column, lexicon: Lexicon) -> Column:
    """Mean hit value of a token array, as a non-null double in [-1, 1]."""
    polarity, intensifier = _lookup(lexicon.polarity), _lookup(lexicon.intensifiers)
    negator = _lookup({w: 1 for w in lexicon.negators})

    def hit(x: Column) -> Column:
        p = polarity(x["w"])
        factor = intensifier(x["p1"])
        plain = p.cast("long") * F.lit(UNITS // 100)
        boosted = F.least(F.greatest(p.cast("long") * factor * F.lit(UNITS // 1000), F.lit(-UNITS)),
                          F.lit(UNITS))
        base = F.when(factor.isNotNull(), boosted).otherwise(plain)
        negated = (negator(x["p1"]).isNotNull()
                   | (factor.isNotNull() & negator(x["p2"]).isNotNull()))
        return F.when(p.isNotNull(), F.when(negated, -(base / 2).cast("long")).otherwise(base))

    start = F.struct(F.lit(0).cast("long").alias("s"), F.lit(0).cast("long").alias("n"))
    score = F.aggregate(
        F.transform(_with_predecessors(token_array), hit), start,
        lambda acc, x: F.when(x.isNull(), acc).otherwise(
            F.struct((acc["s"] + x).alias("s"), (acc["n"] + 1).alias("n"))),
        lambda acc: F.when(acc["n"] == 0, F.lit(0.0))
        .otherwise(acc["s"].cast("double") / (acc["n"].cast("double") * F.lit(float(UNITS)))))
    # Never null: a text without hits scores 0.0.  Saying so lets the optimizer
    # drop null checks on the score instead of evaluating the scorer for them.
    return F.coalesce(score, F.lit(0.0))
