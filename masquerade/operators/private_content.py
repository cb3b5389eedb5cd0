"""Search for private content in text columns, whatever the columns are called."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from masquerade.names import quote

_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _no_digit_beside(pattern: str) -> str:
    return f"(?<![0-9])(?:{pattern})(?![0-9])"


#: Kinds of private content. An address needs only one character before its @ to be found, which keeps the search linear.
KINDS = {
    "email": r"[A-Za-z0-9._%+-]@[A-Za-z0-9.-]+\.[A-Za-z]{2,}",
    "phone": _no_digit_beside(r"555-[0-9]{4}-[0-9]{4}|\(555\) [0-9]{4} [0-9]{4}|\+99 555[0-9]{8}"),
    "national_id": _no_digit_beside("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    "ipv4": _no_digit_beside(rf"{_BYTE}(?:\.{_BYTE}){{3}}"),
}


def private_content(df: DataFrame, kinds: dict[str, str] = KINDS) -> DataFrame:
    """column_name, kind and rows_found for each text column and kind that occurs in it, counted in one scan."""
    columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    found = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(kind).alias("kind"),
            F.count_if(F.col(quote(column)).rlike(pattern)).alias("rows_found"),
        )
        for column in columns
        for kind, pattern in kinds.items()
    ]
    return df.agg(F.array(*found).alias("found")).select(F.inline("found")).where("rows_found > 0")
