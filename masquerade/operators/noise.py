"""Differential privacy for counts: bounded contributions and calibrated noise.

If no person adds more than c to all counts together, noise that is drawn
with probability proportional to exp(-|k| * epsilon / c) hides whether any
one person is in the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from masquerade.functions.keys import Pads, prf


def bounded_contributions(rows: DataFrame, person: Column, order: Column, most: int) -> DataFrame:
    """The first `most` rows of each person by order.

    Rows of unknown people need a person of their own each, as null would
    put them all into one group.
    """
    place = F.row_number().over(Window.partitionBy(person).orderBy(order))
    return rows.withColumn("_place", place).where(F.col("_place") <= most).drop("_place")


def whole_noise(scale: float, secret: bytes, *row: Column) -> Column:
    """A whole number k with probability proportional to exp(-|k| / scale), the difference of two geometric ones.

    It is drawn from the secret and the columns that identify the row, so a
    retried task draws the same noise. Take a new secret for each release:
    the same noise on changed data would show the change.
    """
    pads = Pads.of(secret)

    def geometric(draw: str) -> Column:
        uniform = (prf(F.concat_ws("\x1f", F.lit(draw), *[c.cast("string") for c in row]), pads) + 1) / F.lit(float(1 << 60))
        return F.floor(-scale * F.ln(uniform))

    return (geometric("up") - geometric("down")).cast("long")
