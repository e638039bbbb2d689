"""PII formats supported by pseudonymisation, with the rules to match, validate, decompose and rebuild each one."""

from dataclasses import dataclass
from datetime import date

from signalyard.llm.expressions import let, quoted


@dataclass(frozen=True)
class PiiFormat:
    """One text format for a ``kind`` of PII, defined by a Java regex ``pattern`` and SQL over the matched ``value``.

    ``places`` encodes a valid value as a mixed-radix array, with each element less than its entry in ``radices``.
    ``rebuilt`` renders the ``permuted`` array in the layout of the original value. Every expression may reference
    ``digits``, the array of the value's digits. Formats of the same kind share a permutation, so a value maps to the
    same pseudonym regardless of formatting.
    """

    kind: str
    pattern: str
    valid: str
    places: str
    radices: str
    rebuilt: str


DIGITS = "transform(regexp_extract_all(value, '[0-9]', 0), digit -> int(digit))"
_DECIMAL_RADICES = "array_repeat(10, size(places))"

_MONTHS = "January February March April May June July August September October November December".split()
_FIRST_DAY = date(1900, 1, 1)
_LAST_DAY = date(2099, 12, 31)
_DAY_RADICES = (
    17,
    4297,
)  # The product equals the number of days from _FIRST_DAY to _LAST_DAY inclusive.


def _fill_template(
    symbols: str, char_pattern: str = "[0-9]", template: str = "value"
) -> str:
    """Build SQL that replaces each ``char_pattern`` match in ``template`` with the next element of ``symbols``."""
    parts = f"zip_with(split({template}, '{char_pattern}'), {symbols}, (gap, s) -> concat_ws('', gap, string(s)))"
    return f"array_join({parts}, '')"


def _card_format() -> PiiFormat:
    def luhn_sum(digits: str) -> str:
        terms = f"transform(reverse({digits}), (d, i) -> IF(i % 2 = 0, d, 2 * d - IF(d > 4, 9, 0)))"
        return f"aggregate({terms}, 0, (total, term) -> total + term)"

    return PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        valid=f"{luhn_sum('digits')} % 10 = 0",
        places="slice(digits, 1, size(digits) - 1)",
        radices=_DECIMAL_RADICES,
        rebuilt=_fill_template(
            f"array_append(permuted, pmod(-{luhn_sum('array_append(permuted, 0)')}, 10))"
        ),
    )


def _iban_format() -> PiiFormat:
    def mod97(country: str, check_digits: str, account: str) -> str:
        symbols = f"regexp_extract_all(concat({account}, {country}, {check_digits}), '[A-Z0-9]', 0)"
        return f"aggregate({symbols}, 0, (rest, s) -> (rest * IF(s < 'A', 10, 100) + int(conv(s, 36, 10))) % 97)"

    country = "left(value, 2)"
    check_digits = "substr(value, 3, 2)"
    account = "substr(value, 5)"
    new_check_digits = (
        f"""format_string('%02d', 98 - {mod97(country, "'00'", "account")})"""
    )
    return PiiFormat(
        "iban",
        r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){1,6}(?: ?\d{1,3})?",
        valid=f"{check_digits} BETWEEN '02' AND '98' AND {mod97(country, check_digits, account)} = 1",
        places="slice(digits, 3, size(digits))",
        radices=_DECIMAL_RADICES,
        rebuilt=let(
            f"concat({country}, {new_check_digits}, account)",
            account=_fill_template("permuted", template=account),
        ),
    )


def _ssn_format() -> PiiFormat:
    """Build the US SSN format. The area must be 001-899 excluding 666, and the group and serial must be non-zero."""
    area, group, serial = (f"int(split(value, '-')[{i}])" for i in range(3))
    new_area = "permuted[0] + IF(permuted[0] < 665, 1, 2)"
    return PiiFormat(
        "ssn",
        r"\d{3}-\d{2}-\d{4}",
        valid=f"{area} BETWEEN 1 AND 899 AND {area} != 666 AND {group} > 0 AND {serial} > 0",
        places=f"array({area} - IF({area} < 666, 1, 2), {serial} - 1, {group} - 1)",
        radices="array(898, 9999, 99)",
        rebuilt=f"format_string('%03d-%02d-%04d', {new_area}, permuted[2] + 1, permuted[1] + 1)",
    )


def _phone_format(pattern: str, kept: str) -> PiiFormat:
    """Build a phone number format that preserves the first ``kept`` digits, the country prefix."""
    return PiiFormat(
        "phone",
        pattern,
        valid="size(digits) BETWEEN 8 AND 15",
        places=f"slice(digits, {kept} + 1, size(digits))",
        radices=_DECIMAL_RADICES,
        rebuilt=_fill_template(f"concat(slice(digits, 1, {kept}), permuted)"),
    )


def _ip_address_format() -> PiiFormat:
    """Build the IPv4 format. Each permuted octet keeps its digit count and stays within 0-255."""
    octets = "split(value, '[.]')"
    lower_bound = "array(0, 10, 100)[length(octet) - 1]"
    return PiiFormat(
        "ip",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        valid=f"forall({octets}, octet -> int(octet) BETWEEN {lower_bound} AND 255)",
        places=f"transform({octets}, octet -> int(octet) - {lower_bound})",
        radices=f"transform({octets}, octet -> array(10, 90, 156)[length(octet) - 1])",
        rebuilt=f"array_join(zip_with({octets}, permuted, (octet, place) -> string(place + {lower_bound})), '.')",
    )


def _date_format(layout: str) -> PiiFormat:
    """Build a date format from ``layout``.

    The layout contains {y} plus either the two-digit {m} and {d}, or the month name {M} and the unpadded day {D}.
    """
    patterns = {
        "y": r"\d{4}",
        "m": r"\d{2}",
        "d": r"\d{2}",
        "M": f"(?:{'|'.join(_MONTHS)})",
        "D": r"[1-9]\d?",
    }
    template = layout.replace(".", r"\.")
    months = f"array({', '.join(map(quoted, _MONTHS))})"

    def extract_field(name: str) -> str:
        return f"regexp_extract(value, {quoted(template.format_map(patterns | {name: f'({patterns[name]})'}))}, 1)"

    if "{M}" in layout:
        month = f"string(array_position({months}, {extract_field('M')}))"
        day = extract_field("D")
    else:
        month = extract_field("m")
        day = extract_field("d")
    parsed = f"try_cast(concat_ws('-', {extract_field('y')}, {month}, {day}) AS date)"
    output_format = quoted(
        layout.format(y="%1$d", m="%2$02d", d="%3$02d", D="%3$d", M="%4$s")
    )
    high_radix, low_radix = _DAY_RADICES
    return PiiFormat(
        "date",
        template.format_map(patterns),
        valid=f"{parsed} >= DATE '{_FIRST_DAY}' AND {parsed} <= DATE '{_LAST_DAY}'",
        places=let(
            f"array(int(days DIV {low_radix}), days % {low_radix})",
            days=f"datediff({parsed}, DATE '{_FIRST_DAY}')",
        ),
        radices=f"array({high_radix}, {low_radix})",
        rebuilt=let(
            f"format_string({output_format}, year(moved), month(moved), day(moved), {months}[month(moved) - 1])",
            moved=f"date_add(DATE '{_FIRST_DAY}', permuted[0] * {low_radix} + permuted[1])",
        ),
    )


def _email_format() -> PiiFormat:
    """Build the email format. Local-part letters and digits are permuted; case, punctuation and domain are kept."""
    local_part = "substring_index(value, '@', 1)"
    symbols = f"regexp_extract_all({local_part}, '[A-Za-z0-9]', 0)"
    ascii_base = "ascii(CASE WHEN symbol >= 'a' THEN 'a' WHEN symbol >= 'A' THEN 'A' ELSE '0' END)"
    new_symbols = (
        f"zip_with({symbols}, permuted, (symbol, place) -> char({ascii_base} + place))"
    )
    return PiiFormat(
        "email",
        r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@[A-Za-z0-9-]{1,63}+(?:\.[A-Za-z0-9-]{1,63}+){1,8}",
        valid="true",
        places=f"transform({symbols}, symbol -> ascii(symbol) - {ascii_base})",
        radices=f"transform({symbols}, symbol -> IF(symbol < 'A', 10, 26))",
        rebuilt=f"concat({_fill_template(new_symbols, '[A-Za-z0-9]', local_part)}, '@', substring_index(value, '@', -1))",
    )


FORMATS = (
    _email_format(),
    _iban_format(),
    _card_format(),
    _ssn_format(),
    _phone_format(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        kept="size(digits) - 10",
    ),
    _phone_format(r"\+[2-9](?:[ .-]?\d){7,14}", kept="2"),
    _ip_address_format(),
    *map(
        _date_format,
        (
            "{y}-{m}-{d}",
            "{y}/{m}/{d}",
            "{d}.{m}.{y}",
            "{m}/{d}/{y}",
            "{M} {D}, {y}",
            "{D} {M} {y}",
        ),
    ),
)
KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))
