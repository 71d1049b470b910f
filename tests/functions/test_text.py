import pytest

from tests.support import create_df, collect_rows
from wreckon.functions import text
from wreckon.functions.vin import identifies_vehicle, vin_status

# The VINs are standard check-digit examples or synthetic variants of them.
CASES = {
    text.tidy_code: {" van ": "VAN", "a  b": "A  B", None: None},
    text.tidy_text: {
        " red\r\n\tlight ": "RED LIGHT",
        "straße": "STRASSE",
        "a\u00a0b": "A\u00a0B",
    },
    text.tidy_zip: {
        "7801": "07801",
        " 07801-1234": "07801",
        "123456": None,
        "UNKNOWN": None,
    },
    text.words_only: {"Zaun, 20 m (grün)": "ZAUN M GRÜN", "1, 2": ""},
    vin_status: {
        "1HGCM82633A004352": "valid",
        "1M8GDM9AXKP042788": "valid",
        "1HGCM82643A004352": "check_digit",
        "1hgcm82633a004352": "alphabet",
        "1HGCM82633A00435O": "alphabet",
        "1HGCM82633A00435\n": "alphabet",
        "1HGCM82633A004352 ": "length",
        "": "length",
        "99999999999999999": "stand_in",
        None: None,
    },
    identifies_vehicle: {
        "1HGCM82643A004352": True,
        "99999999999999999": False,
        "1HGCM": False,
    },
}


@pytest.mark.parametrize("function", CASES)
def test_function_returns_expected_values(spark, function):
    df = create_df(spark, zip(CASES[function]), "given string")
    assert dict(collect_rows(df.select("given", function("given")))) == CASES[function]


def test_char_ngrams_overlap_and_cover_end_of_long_text(spark):
    df = create_df(spark, [("ab" * 10_000 + "z",)], "given string")
    assert df.select(text.char_ngrams("given", 3)).first()[0] == [
        " ab",
        "aba",
        "bab",
        "abz",
        "bz ",
    ]
