"""Who was last seen when, over all tables that hold people, and tables without the people to erase."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subscriber_analytics.functions import normalize_email

# With 16 bits a person, one in 16 of the others shares a bit with one of them.
BITS_A_PERSON = 16
LEAST_BITS = 1 << 15
MOST_BITS = 1 << 28


def person(email: Column | str, placeholder: str) -> Column:
    """The normalised email that stands for a person; null for no email and for the placeholder address."""
    own = normalize_email(email)
    return F.when(~own.isin("", placeholder), own)


def expired_people(sightings: DataFrame, tables: Sequence[str], cutoff: _dt.date) -> DataFrame:
    """People last seen before `cutoff`, with their number of records in each table.

    `sightings` has one row per record: `table`, `person` and the date `seen`,
    null if unknown. People without any date are not expired.
    """
    return (
        sightings.where(F.col("person").isNotNull())
        .groupBy("person")
        .agg(F.max("seen").alias("last_seen"), *[F.count_if(F.col("table") == name).alias(name) for name in tables])
        .where(F.col("last_seen") < F.lit(cutoff))
    )


def hashed_people(people: DataFrame) -> tuple[DataFrame, int]:
    """A bitmap with a bit for the hash of each person, in pieces of 4 KB, and its number of bits.

    It takes 32 MB at most, however many people there are. Beyond some tens of
    millions, more of the others share a bit with one of them.
    """
    bits = min(MOST_BITS, max(LEAST_BITS, people.count() * BITS_A_PERSON))
    bit = _bit(F.col("person"), bits)
    pieces = people.groupBy(F.bitmap_bucket_number(bit).alias("_piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bitmap")
    )
    return pieces, bits


def _bit(of_row: Column, bits: int) -> Column:
    return F.pmod(F.xxhash64(of_row), F.lit(bits))


def without_people(rows: DataFrame, people: DataFrame, of_row: Column, hashed: tuple[DataFrame, int]) -> DataFrame:
    """The rows whose person, `of_row`, is not among `people`, unchanged.

    Rows of nobody, which may be many, and rows whose person has no bit in the
    bitmap of `hashed_people` stay where they are. Only the others are moved and
    compared; `people`, one row each, is hashed there, so they need no sorting.
    """
    pieces, bits = hashed
    bit = _bit(of_row, bits)
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bitmap", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))
    looked_up = rows.join(F.broadcast(pieces), F.bitmap_bucket_number(bit) == F.col("_piece"), "left")
    maybe = of_row.isNotNull() & is_set
    gone = people.select(F.col("person").alias("_person")).hint("shuffle_hash")
    others = looked_up.where(maybe).select(*rows.columns).join(gone, of_row == F.col("_person"), "left_anti")
    return looked_up.where(~maybe).select(*rows.columns).unionByName(others)
