"""Vehicle identification number (VIN) validation."""

from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from wreckon.codes import PLACEHOLDER_VIN

VIN_LENGTH = 17

# Check digit algorithm: allowed letters, their transliteration values, and position weights.
_LETTERS = "ABCDEFGHJKLMNPRSTUVWXYZ"
_LETTER_VALUES = "12345678123457923456789"
_WEIGHTS = (8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2)
_CHECK_CHARACTERS = "0123456789X"
_CHECK_POSITION = 9


def identifies_vehicle(column: str = "vin") -> Column:
    """True if the VIN is usable as a vehicle key: full length and not the placeholder."""
    return (F.length(column) == VIN_LENGTH) & (F.col(column) != PLACEHOLDER_VIN)


def vin_status(column: str = "vin") -> Column:
    """Return the first failed check ('stand_in', 'length', 'alphabet', 'check_digit') or 'valid'."""
    vin = F.col(column)
    return (
        F.when(vin == PLACEHOLDER_VIN, "stand_in")
        .when(F.length(vin) != VIN_LENGTH, "length")
        .when(vin.rlike(f"[^0-9{_LETTERS}]"), "alphabet")
        .when(
            vin.substr(_CHECK_POSITION, 1) != _compute_check_digit(vin), "check_digit"
        )
        .when(vin.isNotNull(), "valid")
    )


def _compute_check_digit(vin: Column) -> Column:
    char_values = dict(zip(digits + _LETTERS, map(int, digits + _LETTER_VALUES)))
    values_by_ascii = F.lit(
        [char_values.get(chr(code), 0) for code in range(ord("Z") + 1)]
    )
    weighted_sum = sum(
        F.get(values_by_ascii, F.ascii(vin.substr(position, 1))) * weight
        for position, weight in enumerate(_WEIGHTS, start=1)
    )
    return F.substring(
        F.lit(_CHECK_CHARACTERS), weighted_sum % len(_CHECK_CHARACTERS) + 1, 1
    )
