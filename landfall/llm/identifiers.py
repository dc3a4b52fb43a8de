"""Personal identifier types: detection patterns, validation and format-preserving pseudonymization.

Each pseudonymizer takes a matched string and returns a valid pseudonym, or None if the match fails validation.
Pseudonyms depend on the value and not on its punctuation, so different formats of one value are mapped consistently.
"""

import re
from collections.abc import Iterable
from datetime import date, timedelta
from string import ascii_lowercase, ascii_uppercase, digits

from landfall.llm.feistel import FeistelCipher

_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
# English month names.
_MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]
_MONTH = f"(?:{'|'.join(_MONTHS + _SHORT_MONTHS)})"
# Valid area, group and serial numbers for a US Social Security number.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
# Valid IPv4 octet values, keyed by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


def _pseudonymize_card(found: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a card number, preserving the first (network) digit and recomputing the Luhn check digit."""
    number = re.sub(r"\D", "", found)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _substitute_digits(number[1:-1], cipher, f"card {number[0]}")
    return _fill_template(found, r"\d", payload + _luhn_check_digit(payload))


def _pseudonymize_iban(found: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and letter/digit positions and recomputing the check digits."""
    iban = found.replace(" ", "")
    country, check_digits, account = iban[:2], iban[2:4], iban[4:]
    if len(account) < 11 or _iban_check_digits(country, account) != check_digits:
        return None
    alphabets = [digits if char in digits else ascii_uppercase for char in account]
    account = "".join(cipher.substitute_symbols(account, alphabets, f"iban {country}"))
    return _fill_template(
        found, r"\S", country + _iban_check_digits(country, account) + account
    )


def _pseudonymize_phone(found: str, cipher: FeistelCipher) -> str:
    """Pseudonymize a phone number, preserving the start of the country code. Assume North America if it has none."""
    number = re.sub(r"\D", "", found)
    prefix = (
        ""
        if len(number) == 10 and found[0] != "+"
        else number[: 1 if number[0] in "17" else 2]
    )
    return _fill_template(
        found,
        r"\d",
        prefix
        + _substitute_digits(number[len(prefix) :], cipher, f"phone {prefix or 1}"),
    )


def _pseudonymize_ssn(found: str, cipher: FeistelCipher) -> str | None:
    parts = [int(part) for part in found.split("-")]
    if not all(part in allowed for part, allowed in zip(parts, _SSN_PARTS)):
        return None
    return "{:03}-{:02}-{:04}".format(
        *cipher.substitute_symbols(parts, _SSN_PARTS, "ssn")
    )


def _pseudonymize_ip_address(found: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv4 address, preserving the digit count of each octet."""
    octets = found.split(".")
    values = [int(octet) for octet in octets]
    alphabets = [_OCTETS[len(octet)] for octet in octets]
    if not all(value in allowed for value, allowed in zip(values, alphabets)):
        return None
    return ".".join(map(str, cipher.substitute_symbols(values, alphabets, "ipv4")))


def _pseudonymize_date(found: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a date from 1900 to 2099 with a numeric or English month, inferring zero padding from the input."""
    fields = re.findall(r"\w+", found)
    field_order = _infer_date_field_order(found)
    input_fields = dict(zip(field_order, fields))
    month = (
        int(input_fields["m"])
        if input_fields["m"].isdigit()
        else _SHORT_MONTHS.index(input_fields["m"][:3]) + 1
    )
    try:
        dt = date(int(input_fields["y"]), month, int(input_fields["d"]))
    except ValueError:
        return None
    if not _FIRST_DAY <= dt <= _LAST_DAY:
        return None
    dt = _FIRST_DAY + timedelta(
        cipher.substitute(
            (dt - _FIRST_DAY).days, (_LAST_DAY - _FIRST_DAY).days + 1, "date"
        )
    )

    if input_fields["m"].isdigit():
        width = min(map(len, fields))
        month = f"{dt.month:0{width}}"
    else:
        width = 2 if input_fields["d"].startswith("0") else 1
        month = (_MONTHS if input_fields["m"] in _MONTHS else _SHORT_MONTHS)[
            dt.month - 1
        ]
    if field_order == "dmy" and "/" in found and dt.day <= 12:
        # Day-first output would parse as a different date and could collide with another date's pseudonym.
        field_order = "mdy"
    output_fields = {"y": f"{dt.year}", "m": month, "d": f"{dt.day:0{width}}"}
    return _fill_template(
        found, r"\w+", [output_fields[field] for field in field_order]
    )


def _infer_date_field_order(found: str) -> str:
    """Return "ymd" for a leading year, "mdy" for a leading month name or a slash date starting <= 12, else "dmy"."""
    first_field = re.match(r"\w+", found)[0]
    if first_field.isalpha():
        return "mdy"
    return (
        "ymd"
        if len(first_field) == 4
        else "mdy" if "/" in found and int(first_field) <= 12 else "dmy"
    )


def _pseudonymize_email(found: str, cipher: FeistelCipher) -> str:
    """Pseudonymize an email address, preserving the domain, punctuation, case and letter/digit positions."""
    local_part, domain = found.split("@")
    chars = re.findall("[A-Za-z0-9]", local_part)
    alphabets = [digits if char in digits else ascii_lowercase for char in chars]
    replacements = cipher.substitute_symbols(
        "".join(chars).lower(), alphabets, f"email {domain.lower()}"
    )
    cased_chars = [
        new_char.upper() if char.isupper() else new_char
        for char, new_char in zip(chars, replacements)
    ]
    return f"{_fill_template(local_part, '[A-Za-z0-9]', cased_chars)}@{domain}"


def _substitute_digits(number: str, cipher: FeistelCipher, tweak: str) -> str:
    return str(cipher.substitute(int(number), 10 ** len(number), tweak)).zfill(
        len(number)
    )


def _fill_template(template: str, pattern: str, replacements: Iterable[str]) -> str:
    replacements = iter(replacements)
    return re.sub(pattern, lambda _: next(replacements), template)


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


# Identifier type -> (regex patterns, pseudonymizer). If several match, the first valid match takes precedence.
IDENTIFIER_TYPES = {
    "email": (
        [
            r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
        ],
        _pseudonymize_email,
    ),
    "bank_account": (
        [
            r"[A-Z]{2}\d\d[A-Z0-9]{11,30}",
            r"[A-Z]{2}\d\d(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?",
        ],
        _pseudonymize_iban,
    ),
    "card": (
        [
            r"[2-9]\d{12,18}",
            r"[2-9]\d{3}(?:[ -]\d{4}){3}",
            r"3\d{3}[ -]\d{6}[ -]\d{4,5}",
        ],
        _pseudonymize_card,
    ),
    "ip_address": ([r"\d{1,3}(?:\.\d{1,3}){3}"], _pseudonymize_ip_address),
    "social_security": ([r"\d{3}-\d\d-\d{4}(?!-\d)"], _pseudonymize_ssn),
    "date": (
        [
            r"\d{4}[-/]\d\d[-/]\d\d(?![-/]\d)",
            r"\d\d?[-/.]\d\d?[-/.]\d{4}(?![-/]\d)",
            rf"\d\d?[ -]{_MONTH}[ -]\d{{4}}(?![-/]\d)",
            rf"{_MONTH} \d\d?,? \d{{4}}(?![-/]\d)",
        ],
        _pseudonymize_date,
    ),
    "phone": (
        [
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
            r"\+1(?:[ .-]?\d){10}",
            r"\+[2-9](?:[ ()-]{0,2}\d){7,14}(?![-/]\d)",
        ],
        _pseudonymize_phone,
    ),
}
