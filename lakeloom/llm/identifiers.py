"""Regex patterns and validators for personally identifiable information (PII).

The patterns use possessive quantifiers and only match from the start of a character run. They find the same matches
as their backtracking equivalents, but in linear time and without recursion, even on long runs of letters or digits.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
)

from lakeloom.llm.expressions import regex_match_spans, matches

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{_TERM_CHARACTER}+"


@dataclass(frozen=True)
class Identifier:
    """A detector for one entity type. Matches that fail ``is_valid`` are dropped without trying a shorter match.

    ``clue`` is a cheap prefilter pattern that every match contains. ``identity`` normalizes a match, and matches
    with the same normalized value are the same entity.
    """

    kind: str
    pattern: str
    clue: str
    is_valid: Callable[[Column], Column] = lambda _: lit(True)
    identity: Callable[[Column], Column] = lower

    def spans(self, text: Column) -> Column:
        """Return structs of ``start``, ``end``, ``kind``, ``replacement`` and normalized ``entity``, ordered by start."""

        def build_span(match: Column) -> Column:
            return struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                lit(self.kind).alias("kind"),
                lit(f"[{self.kind.upper()}]").alias("replacement"),
                self.identity(match["value"]).alias("entity"),
            )

        valid_matches = F.filter(
            regex_match_spans(text, self.pattern),
            lambda match: self.is_valid(match["value"]),
        )
        return when(
            text.rlike(self.clue), transform(valid_matches, build_span)
        ).otherwise(array())


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    """Check that the value has 13 to 19 digits and a valid Luhn checksum."""

    def weight_digit(character: Column, i: Column) -> Column:
        digit = character.cast("int")
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    weighted_digits = transform(reverse(matches(value, "[0-9]")), weight_digit)
    checksum = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x)
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


IDENTIFIERS = (
    Identifier(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    Identifier(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]",
        _is_ipv4_address,
    ),
    Identifier(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card_number, _extract_digits
    ),
    Identifier(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+", _is_phone_number, _extract_digits
    ),
)


def build_term_identifier(terms: Sequence[str]) -> Identifier:
    """Build a ``protected`` identifier that matches whole words or phrases, case-insensitively and longest first."""
    alternation = "|".join(map(re.escape, sorted(terms, key=len, reverse=True)))
    pattern = f"(?iu)(?<!{_TERM_CHARACTER})(?:{alternation})(?!{_TERM_CHARACTER})"
    return Identifier("protected", pattern, pattern)


def find_entity_spans(
    text: Column, identifiers: Sequence[Identifier] = IDENTIFIERS
) -> Column:
    """Return the spans of all entity types, concatenated in the order of ``identifiers``."""
    return concat(*[identifier.spans(text) for identifier in identifiers])
