"""Masking people and phone numbers in free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Letters and combining marks; one hyphen or apostrophe between two runs joins them.
WORD = r"[\p{L}\p{M}]++(?:[-'][\p{L}\p{M}]++)*+"
#: 555-1234-5678, (555) 1234 5678 and +99 55512345678, without a digit directly before or after.
PHONE = (
    r"(?<![0-9])(?:[0-9]{3}-[0-9]{4}-[0-9]{4}|\([0-9]{3}\) [0-9]{4} [0-9]{4}|\+[0-9]{2} [0-9]{11})(?![0-9])"
)
#: Cuts a text into phone numbers, words and the pieces between them, without a rest.
_PIECE = rf"(?s){PHONE}|{WORD}|[^\p{{L}}\p{{M}}0-9(+]+|."
NAME_MASK, PHONE_MASK = "[NAME]", "[PHONE]"


def fold_case(text: Column) -> Column:
    """Equal for texts that differ in letter case only, also where cases differ in length (ß, SS)."""
    return F.upper(text)


def words(text: Column) -> Column:
    """The distinct words of a text, case folded; null for null."""
    found = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return F.array_distinct(F.transform(found, fold_case))


def mask_names_and_phones(text: Column, names: Column) -> Column:
    """text with each word in names (case folded) as [NAME] and each phone number as [PHONE].

    Everything else stays as it is. Null stays null; null names mask none.
    """
    pieces = F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0))

    def masked(piece: Column) -> Column:
        is_name = F.coalesce(F.array_contains(names, fold_case(piece)), F.lit(False))
        return F.when(piece.rlike(PHONE), F.lit(PHONE_MASK)).when(is_name, F.lit(NAME_MASK)).otherwise(piece)

    return F.array_join(F.transform(pieces, masked), "")
