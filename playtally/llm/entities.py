"""PII entity types, with their detection patterns, normalization rules and surrogate generators."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    element_at,
    format_string,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    right,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from playtally.llm.lookalikes import (
    HEX_ALPHABETS,
    digits_of,
    draw,
    build_iban,
    in_case_of,
    luhn_check_digit,
    scramble,
    replace_last_digits,
)

# Common given names by script and gender. A name is only replaced by another from the same list.
GIVEN_NAMES: Mapping[tuple[str, str], list[str]] = {
    ("Latin", "female"): (
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma Gabriela Ingrid Isabel"
        " Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria María Marie Mary Monika Nicole Olivia"
        " Patricia Priya Sarah Sophie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andrew Antonio Carlos Charles Daniel David Diego Edward François George Henry Jacques James Javier John"
        " José Joseph Juan Jürgen Klaus Louis Lukas Matthew Michael Miguel Oliver Pablo Paul Peter Pierre Richard"
        " Robert Stefan Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
# Honorifics after which any capitalised word is treated as a name.
TITLES = r"(?:Mr|Mrs|Ms|Dr|Prof|Sra|Mme)\.?|Sr\.|Herr|Frau|Madame|Monsieur|Señor|Señora|г-н|г-жа"
# Gendered surname suffixes, preserved in surrogates. If none matches, the last letter is preserved instead.
GENDER_ENDINGS = "ová|ska|ski|ова|ева|ина|ская|ов|ев|ин|ский|ου|ος|ης|ας"

_LETTER = r"\p{Lu}\p{Ll}"
WORD_START = rf"(?<![{_LETTER}0-9])"
WORD_END = rf"(?![{_LETTER}0-9])"
NAME_WORD = rf"(?:Ma?c|O')?\p{{Lu}}\p{{Ll}}{{1,30}}+{WORD_END}"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
# Global, unique local and link-local prefixes. After any other prefix, `::` is more likely to be source code.
_IPV6_NETWORK = "(?i:[23][0-9a-f]{3}|f[cd][0-9a-f]{2}|fe80)"


@dataclass(frozen=True)
class EntityKind:
    """A PII entity type. A mention is a preserved `lead` prefix plus a value that matches `body` and `is_valid`.

    `identity` normalizes a value, and mentions with the same identity are one entity.
    `invent(identity, seed, extra)` generates a surrogate identity in the same format, lengthened by `extra`
    steps to enlarge the value space. `render(value, surrogate)` formats the surrogate like the original value.
    `hint` is a cheap prefilter regex: a text that does not match it contains no mention.
    """

    name: str
    body: str
    invent: Callable[[Column, Column, Column], Column]
    identity: Callable[[Column], Column] = lambda value: value
    render: Callable[[Column, Column], Column] = lambda value, surrogate: surrogate
    is_valid: Callable[[Column], Column] = lambda value: lit(True)
    lead: str = ""
    hint: str = "[0-9]"

    @property
    def pattern(self) -> str:
        return f"(?:{self.lead})(?:{self.body})" if self.lead else self.body


def _pad_right(text: Column, padding: str, extra: Column) -> Column:
    return concat(text, repeat(lit(padding), extra))


def _generate_secret(secret: Column, seed: Column, extra: Column) -> Column:
    template = _pad_right(secret, "0", extra)
    return when(
        secret.rlike("^[0-9a-fA-F-]+$"), scramble(template, seed, HEX_ALPHABETS)
    ).otherwise(scramble(template, seed))


def _generate_email(address: Column, seed: Column, extra: Column) -> Column:
    template = concat(repeat(lit("ba"), extra), regexp_replace(address, "[^.]+$", ""))
    return concat(scramble(template, seed), substring_index(address, ".", -1))


def _generate_number(digits: Column, seed: Column, extra: Column) -> Column:
    """Generate a surrogate number, preserving the first digit because it identifies a card network or trunk prefix."""
    return concat(
        left(digits, lit(1)),
        scramble(substr(_pad_right(digits, "0", extra), lit(2)), seed),
    )


def _generate_card_number(digits: Column, seed: Column, extra: Column) -> Column:
    payload = _generate_number(left(digits, length(digits) - 1), seed, extra)
    return concat(payload, luhn_check_digit(payload))


def _has_valid_check_digit(card: Column) -> Column:
    return luhn_check_digit(digits_of(left(card, length(card) - 1))) == right(
        card, lit(1)
    )


def _remove_spaces(value: Column) -> Column:
    return replace(value, lit(" "))


def _generate_iban(iban: Column, seed: Column, extra: Column) -> Column:
    return build_iban(
        left(iban, lit(2)), scramble(substr(_pad_right(iban, "0", extra), lit(5)), seed)
    )


def _is_valid_iban(value: Column) -> Column:
    iban = _remove_spaces(value)
    return iban == build_iban(left(iban, lit(2)), substr(iban, lit(5)))


def _match_iban_spacing(value: Column, iban: Column) -> Column:
    return when(
        value.contains(" "), regexp_replace(iban, ".{4}(?=.)", "$0 ")
    ).otherwise(iban)


def _generate_ip_address(address: Column, seed: Column, extra: Column) -> Column:
    """Generate an IPv4 address with the original's octet lengths.

    Falls back to the IPv6 documentation range when those addresses are exhausted (`extra` > 0).
    """

    def generate_octet(original: Column, index: Column) -> Column:
        min_value, n_values = (
            element_at(lit(values), length(original))
            for values in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + draw(seed, index, n_values)).cast("string")

    ipv6_fallback = format_string(
        "2001:db8::%x:%x:%x", *(draw(seed, lit(index), 1 << 16) for index in range(3))
    )
    return when(
        extra == 0, array_join(transform(split(address, r"\."), generate_octet), ".")
    ).otherwise(ipv6_fallback)


def _generate_name(word: Column, seed: Column, extra: Column) -> Column:
    suffix = regexp_extract(word, f"^.+?({GENDER_ENDINGS}|.)$", 1)
    stem = left(word, length(word) - length(suffix))
    return concat(scramble(repeat(stem, extra + 1), seed), suffix)


def _national_number(phone: Column) -> Column:
    """Return the last ten digits after the country code, so a number normalizes the same with or without one."""
    return right(digits_of(regexp_replace(phone, r"^\+(?:[17]|[0-9]{2})", "")), lit(10))


def _make_numeric_kind(
    name: str, body: str, generator=_generate_number, identity=digits_of, **kwargs
) -> EntityKind:
    def render(value: Column, surrogate: Column) -> Column:
        return replace_last_digits(value, length(identity(value)), surrogate)

    return EntityKind(
        name, f"(?:{body})(?![0-9])", generator, identity, render, **kwargs
    )


# Order matters: if two kinds match at the same position, the one listed first takes precedence.
PATTERN_KINDS = [
    EntityKind(
        "email",
        rf"[{_LETTER}0-9][{_LETTER}0-9._%+-]{{0,63}}+@(?:[{_LETTER}0-9-]{{1,63}}+\.){{1,8}}[{_LETTER}]{{2,24}}",
        _generate_email,
        lower,
        in_case_of,
        hint="@",
    ),
    EntityKind(
        "password",
        r"[^\s\"',;]{5,}[A-Za-z0-9]",
        _generate_secret,
        lead=(
            r"(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']? ?"
            r"(?:[:=] ?[\"']|=(?=\S)|[:=] ?(?=[^\s\"',;]{0,64}[0-9]))"
        ),
        hint="[:=]",
    ),
    EntityKind(
        "ipv6_address",
        f"(?:{_HEXTET}(?::{_HEXTET}){{7}}|{_IPV6_NETWORK}(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}}+){WORD_END}",
        lambda address, seed, extra: scramble(
            _pad_right(address, "0", extra), seed, HEX_ALPHABETS
        ),
        lower,
        in_case_of,
        hint="[:=]",
    ),
    EntityKind(
        "access_key",
        "[A-Za-z0-9_-]{16,}",
        _generate_secret,
        lead="AKIA|ASIA|AIza|gh[pousr]_|sk_live_|xox[abps]-",
        hint="[I_-][A-Za-z0-9_-]{16}",
    ),
    EntityKind(
        "iban",
        f"[A-Z]{{2}}[0-9]{{2}}(?:[A-Z0-9]{{11,30}}|(?: [A-Z0-9]{{4}}){{2,7}} [A-Z0-9]{{0,3}}[0-9]){WORD_END}",
        _generate_iban,
        _remove_spaces,
        _match_iban_spacing,
        _is_valid_iban,
    ),
    _make_numeric_kind(
        "card",
        "[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}",
        _generate_card_number,
        is_valid=_has_valid_check_digit,
    ),
    _make_numeric_kind("ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    EntityKind(
        "ip_address",
        rf"(?=[0-9])(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])",
        _generate_ip_address,
    ),
    _make_numeric_kind(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[1-9](?:[ .-]?\(?[0-9]\)?){6,13}[ .-]?[0-9]",
        identity=_national_number,
    ),
]
NAME = EntityKind("name", NAME_WORD, _generate_name, lower, in_case_of, hint=r"\p{Lu}")
ENTITY_KINDS = [*PATTERN_KINDS, NAME]
