"""Column expressions for keyed, format-preserving pseudonymization and for applying one string's format to another."""

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    conv,
    length,
    lit,
    lower,
    lpad,
    pmod,
    regexp_replace,
    reverse,
    sha2,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

Alphabets = Sequence[tuple[str, str]]

# Pairs of (regex for a class of lowercase characters, replacement characters); the first match takes precedence.
# Vowels map to vowels and each listed script maps to itself; letters of any other script map to Latin.
WORD_ALPHABETS: Alphabets = [
    ("[0-9]", "0123456789"),
    ("[aeiouyà-æè-ïò-öø-ýąęěőůű]", "aeiou"),
    ("[аеёиоуыэюяіїє]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгджзклмнпрстхчш"),
    ("[αεηιουωάέήίόύώϊϋΐΰ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    ("[ա-և]", "աբգդելկմնոսվտր"),
    ("[ა-ჰ]", "აბგდევილმნორსტ"),
    ("[א-ת]", "אבגדהוזחלמנסרש"),
    ("[ء-غف-ي]", "بتجحدرزسعفقلمن"),
    ("[क-ह]", "कगचजतदनपबमरलवस"),
    ("[ぁ-ゖ]", "かきこさしたてなのまみよらり"),
    ("[ァ-ヺ]", "カキコサシタテナノマミヨラリ"),
    ("[가-힣]", "가나다라마바사아자하고노도수"),
    (r"\p{IsHan}", "山川田林木水火金石天月花海风"),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
]
HEX_ALPHABETS: Alphabets = [("[0-9]", "0123456789"), ("[a-f]", "abcdef")]


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the HMAC-SHA256 (RFC 2104) of `message` as a binary column."""
    padded_key = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(
        64, b"\0"
    )
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in padded_key)), digest), 256)
        )
    return digest


def draw(seed: Column, position: Column, num_choices: Column | int) -> Column:
    """Return a pseudorandom integer in [0, `num_choices`), determined by `seed` and `position`."""
    return pmod(xxhash64(seed, position), num_choices).cast("int")


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(text, ""), func), "")


def _match_case(original: Column, character: Column) -> Column:
    return when(original != lower(original), upper(character)).otherwise(character)


def scramble(
    text: Column, seed: Column, alphabets: Alphabets = WORD_ALPHABETS
) -> Column:
    """Replace each character with a pseudorandom one from its class, preserving case. Unmatched characters are kept."""

    def replace_character(character: Column, position: Column) -> Column:
        alphabet = coalesce(
            *(
                when(lower(character).rlike(pattern), choices)
                for pattern, choices in alphabets
            )
        )
        replacement = substring(alphabet, draw(seed, position, length(alphabet)) + 1, 1)
        return coalesce(_match_case(character, replacement), character)

    return _map_characters(text, replace_character)


def in_case_of(model: Column, text: Column) -> Column:
    """Apply the capitalization of `model` to the lowercase `text`, position by position."""
    return _map_characters(
        text,
        lambda character, position: _match_case(
            substring(model, position + 1, 1), character
        ),
    )


def digits_of(text: Column) -> Column:
    return regexp_replace(text, "[^0-9]", "")


def replace_last_digits(model: Column, count: Column, digits: Column) -> Column:
    """Replace the last `count` digits of `model` with `digits`, appending any extra. Other characters are kept."""

    def replace_digit(character: Column, position: Column) -> Column:
        digit_position = count - length(digits_of(substr(model, position + 2)))
        return when(
            character.between("0", "9") & (digit_position > 0),
            substring(digits, digit_position, 1),
        ).otherwise(character)

    return concat(_map_characters(model, replace_digit), substr(digits, count + 1))


def luhn_check_digit(digits: Column) -> Column:
    """Return the Luhn check digit to append to a partial card number."""

    def weight_digit(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = aggregate(
        transform(split(reverse(digits), ""), weight_digit),
        lit(0),
        lambda acc, x: acc + x,
    )
    return pmod(-total, 10).cast("string")


def build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN from a country code and an account number, computing the ISO 13616 check digits."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
