"""Column expressions for the string cells of the keyed statistics table.

Every cell of the statistics table is text: averages are stored as Java prints
a double (``1.2E-4``), the write time as a zoneless ISO-like stamp of variable
width, and the row key as ``SYMBOL|stamp`` (older rows: ``SYMBOL-epochMillis``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of a write stamp: date, 'T' or one space, HH:mm, optional :ss, optional .fraction (1-9 digits).
STAMP_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(:([0-9]{2})(\.([0-9]{1,9}))?)?\z"
# Row key shapes: SYMBOL|stamp (current) and SYMBOL-epochMillis (older writers).
LEGACY_KEY_PATTERN = r"(?s)^(.*)-([0-9]+)\z"
# Fixed-width write stamp the stream job emits.
STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def double_text(x: Column) -> Column:
    """A double as Java prints it: plain decimal from 1e-3 up to 1e7, otherwise mantissa E exponent."""
    return x.cast("string")


# Decimal and exponent forms, NaN and Infinity.  A cast alone would also take forms such as 12d and 0x1p3.
NUMBER_PATTERN = r"\A\s*([+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)|NaN)\s*\z"


def measure(text: Column) -> Column:
    """A measure cell read as double: white space ignored, NaN/Infinity kept, anything else null."""
    return F.regexp_extract(text, NUMBER_PATTERN, 1).try_cast("double")


def is_finite(x: Column) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))


def stamp_to_timestamp(text: Column) -> Column:
    """A write stamp read as a UTC timestamp; null for any other form or an invalid date or time."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, STAMP_PATTERN, i)

    # make_timestamp rolls a seconds value of 60 into the next minute; such a stamp is invalid here.
    matches = text.rlike(STAMP_PATTERN) & (F.coalesce(part(7).try_cast("int"), F.lit(0)) < 60)
    fraction = F.rpad(F.substring(part(9), 1, 6), 6, "0")
    seconds = F.when(part(7) == "", F.lit("00")).otherwise(part(7))
    seconds_dec = F.concat(seconds, F.lit("."), fraction).cast("decimal(8,6)")
    ts = F.call_function(
        "try_make_timestamp",
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        seconds_dec,
        F.lit("UTC"),
    )
    return F.when(matches, ts)


def shortest_stamp(ms: Column) -> Column:
    """Epoch milliseconds as a UTC stamp: seconds are left out if they and the milliseconds are 0, milliseconds if they are 0."""
    ts = F.timestamp_millis(ms)
    seconds = F.when(ms % 60_000 != 0, F.date_format(ts, ":ss")).otherwise("")
    return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm"), seconds, F.when(ms % 1000 != 0, F.date_format(ts, ".SSS")).otherwise(""))


def dated_ms(ms: Column) -> Column:
    """Epoch milliseconds within the years 1 to 9999; null for others, such as times sent in nanoseconds."""
    return F.when(ms.between(-62_135_596_800_000, 253_402_300_799_999), ms)


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond time; null outside the years 1 to 9999."""
    return F.date_from_unix_date(F.floor(dated_ms(ms) / F.lit(86_400_000)).cast("int"))


def key_shape(rowkey: Column) -> Column:
    """'pipe' for SYMBOL|stamp keys, 'legacy' for SYMBOL-digits keys, 'other' for anything else."""
    return (
        F.when(F.instr(rowkey, "|") > 0, F.lit("pipe"))
        .when(rowkey.rlike(LEGACY_KEY_PATTERN), F.lit("legacy"))
        .otherwise(F.lit("other"))
    )


def key_symbol(rowkey: Column) -> Column:
    """The symbol part of a row key (the whole key when its shape is 'other')."""
    shape = key_shape(rowkey)
    return (
        F.when(shape == "pipe", F.substring_index(rowkey, "|", 1))
        .when(shape == "legacy", F.regexp_extract(rowkey, LEGACY_KEY_PATTERN, 1))
        .otherwise(rowkey)
    )


def key_stamp(rowkey: Column) -> Column:
    """The text after the first '|' of a pipe-shaped key, else null."""
    pos = F.instr(rowkey, "|")
    return F.when(pos > 0, rowkey.substr(pos + 1, F.length(rowkey)))


def key_epoch_ms(rowkey: Column) -> Column:
    """The trailing digits of a legacy key as epoch milliseconds, else null."""
    return F.when(
        (F.instr(rowkey, "|") == 0) & rowkey.rlike(LEGACY_KEY_PATTERN),
        F.regexp_extract(rowkey, LEGACY_KEY_PATTERN, 2).try_cast("bigint"),
    )


def row_key(symbol: Column, stamp: Column) -> Column:
    """``SYMBOL|stamp``, the key the stream job writes."""
    return F.concat(symbol, F.lit("|"), stamp)
