"""People who stand twice in one register, or in two registers.

Both functions take registers with a person_id, once each. They are meant for
a check before a release, as a person with two ids gets two pseudonyms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from masquerade.functions.keys import SecretKey
from masquerade.operators.joins import hot_keys
from masquerade.operators.private_linkage import encode, linked, name_and_date_tokens
from masquerade.operators.record_linkage import duplicate_records, equal, near_date, similar_text

COMPARED = [similar_text("name"), equal("phone"), equal("national_id"), near_date("dob"), equal("height"), equal("segment")]
#: A name, number or date of birth that more people share than this, and a larger share of all, is a placeholder.
MOST_NAMESAKES, LARGEST_SHARE = 100, 0.01
KEYS = [["phone"], ["national_id"], ["dob", "height"], ["name", "height"], ["name", "dob"]]


def duplicate_people(register: DataFrame) -> DataFrame:
    """(first, second, probability) of the ids that probably belong to one person.

    register has full_name, phone, national_id, dob, height and segment.
    Empty texts, placeholders and heights that are not finite say nothing.
    """
    folded = {c: F.nullif(F.trim(F.lower(o)), F.lit("")) for c, o in (("name", "full_name"), ("phone", "phone"), ("national_id", "national_id"), ("segment", "segment"))}
    height = F.when(~F.isnan("height") & (F.abs("height") != float("inf")) & (F.col("height") > 0), F.col("height"))
    rows = register.select("person_id", "dob", height.alias("height"), *[c.alias(n) for n, c in folded.items()])
    share = max(LARGEST_SHARE, MOST_NAMESAKES / max(rows.count(), 1))
    if share < 1:
        placeholders = {c: hot_keys(rows, c, share) for c in ("name", "phone", "national_id", "dob")}
        rows = rows.withColumns({c: F.when(~F.col(c).isin(found), F.col(c)) for c, found in placeholders.items() if found})
    ends = F.concat(F.coalesce(F.left("name", F.lit(1)), F.lit("")), F.coalesce(F.right("name", F.lit(1)), F.lit("")))
    return duplicate_records(rows, "person_id", COMPARED, KEYS, ends)


def linked_people(left: DataFrame, right: DataFrame, key: SecretKey | bytes | str) -> DataFrame:
    """(left_id, right_id, dice) of people in two registers (full_name, dob), compared by keyed encodings only."""

    def encoded(register: DataFrame) -> DataFrame:
        return register.select(F.col("person_id").alias("id"), encode(name_and_date_tokens(F.col("full_name"), F.col("dob")), key).alias("encoding"))

    return linked(encoded(left), encoded(right))
