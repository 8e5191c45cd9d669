"""Convert texts to templates by replacing numbers, units and names with typed placeholders.

Words are classified independently, so a passage yields the same template in any context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Placeholder codes. All other words are encoded as their hash.
NUMBER, UNIT, NAME = 1, 2, 3

# Matches a sequence of letters, a number with its separators, or a unit symbol.
_WORD_PATTERN = r"[\p{L}\p{M}]+|[0-9]+(?:[.,][0-9]+){0,8}|[\p{Sc}%°]|\p{N}+"

# English numerals.
_NUMERALS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of currency, percentage, length, mass, volume, time, speed, temperature and data size.
_UNITS = """
    $ € £ ¥ ₹ ₽ dollar dollars cent cents euro euros yen rupee rupees
    % percent
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer
    kilometers kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph ° degree degrees celsius fahrenheit kb mb gb tb
""".split()

# Common English sentence starters, which are not treated as names even when capitalized.
_SENTENCE_STARTERS = """
    after all also an and any are as assume at because before both but by calculate can compute
    consider determine did do does during each every explain find for from given he her his how if
    in is it its let my next no now of on once our she since so solve some suppose that the their
    then there these they this those to today was we were what when where which while who why will
    with write yesterday you your
""".split()


def with_template(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with two per-word arrays, ignoring case and punctuation.

    ``values`` holds each word's hash. ``codes`` holds the same hash, or NUMBER, UNIT or NAME. A name
    is an uppercase letter followed by lowercase letters. A null text produces null arrays.
    """
    # The German sharp s uppercases to "SS", so normalize it to make both spellings match.
    normalized = F.replace("text", F.lit("ß"), F.lit("ss"))
    return (
        texts.withColumn(
            "written", F.regexp_extract_all(normalized, F.lit(_WORD_PATTERN), 0)
        )
        .withColumn("folded", F.transform("written", lambda word: F.lower(word)))
        .withColumns(
            {
                "values": F.transform("folded", lambda word: F.xxhash64(word)),
                "codes": F.zip_with("written", "folded", _encode_word),
            }
        )
        .drop("text", "written", "folded")
    )


def is_slot(code: Column) -> Column:
    """Return whether a code is a placeholder."""
    return code.between(NUMBER, NAME)


def _encode_word(written: Column, folded: Column) -> Column:
    suffix = F.substr(written, F.lit(2))
    is_name = (
        (written != folded)
        & (suffix != "")
        & folded.endswith(suffix)
        & ~folded.isin(_SENTENCE_STARTERS)
    )
    return (
        F.when((folded >= "0") & (folded < ":"), NUMBER)
        .when(
            folded.isin(*_NUMERALS, *_UNITS),
            F.when(folded.isin(_UNITS), UNIT).otherwise(NUMBER),
        )
        .when(is_name, NAME)
        .otherwise(F.xxhash64(folded))
    )
