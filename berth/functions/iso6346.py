"""ISO 6346 container-number validation as native column expressions.

A container number is three owner letters, a category letter (U, J or Z), six
serial digits and a check digit. Letters are worth 10 upward, skipping the
multiples of 11 (11, 22, 33); digits keep their value. The first ten characters
are weighted 1, 2, 4 ... 512, and the check digit is the weighted sum mod 11,
then mod 10.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter values A..Z under the rule above: start at 10 and skip 11, 22 and 33.
LETTER_VALUES = [10, 12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 23, 24, 25, 26, 27, 28, 29, 30, 31, 32, 34, 35, 36, 37, 38]

SHAPE = r"^[A-Z]{3}[UJZ][0-9]{7}\z"


def expected_check_digit(col) -> Column:
    """Expected check digit of a well-shaped container number, else null.

    The shape says which characters are letters, so none is tested on its own; this keeps the generated code small enough
    for the JVM to compile.
    """
    c = F.col(col) if isinstance(col, str) else col
    table = F.array(*map(F.lit, LETTER_VALUES))

    def value(i: int) -> Column:
        char = F.ascii(F.substring(c, i + 1, 1))
        return F.try_element_at(table, char - F.lit(64)) if i < 4 else char - F.lit(48)

    total = value(0)
    for i in range(1, 10):
        total = total + value(i) * F.lit(1 << i)
    return F.when(c.rlike(SHAPE), ((total % 11) % 10).cast("int"))


def is_valid_container_no(col) -> Column:
    """True when the shape holds and the last digit equals the expected digit; never null."""
    c = F.col(col) if isinstance(col, str) else col
    expected = expected_check_digit(c)
    return F.coalesce(expected == F.substring(c, 11, 1).cast("int"), F.lit(False))
