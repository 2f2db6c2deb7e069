"""Parse dates in common formats, and render other dates in the detected format."""

import re
from dataclasses import dataclass
from datetime import date

MONTHS = "January February March April May June July August September October November December".split()

_MONTH_NUMBERS = {
    name.lower(): number
    for number, month in enumerate(MONTHS, 1)
    for name in (month, month[:3])
}
_MONTH_NAME_PATTERN = "|".join(
    spelling
    for name in _MONTH_NUMBERS
    for spelling in (name.capitalize(), name.upper())
)

# Verbose regular expression matching all supported date formats.
PATTERN = rf"""
      [0-9]{{4}}(?:-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}}
    | [0-9]{{1,2}}(?:\.[0-9]{{1,2}}\.|/[0-9]{{1,2}}/|-[0-9]{{1,2}}-|\ (?:{_MONTH_NAME_PATTERN})\ |-(?:{_MONTH_NAME_PATTERN})-)[0-9]{{4}}
    | (?:{_MONTH_NAME_PATTERN})\.?\ [0-9]{{1,2}},?\ [0-9]{{4}}
"""

_FIELD_PATTERN = re.compile("[0-9]+|[A-Za-z]+")


@dataclass(frozen=True)
class DateFormat:
    """A date format: the ``order`` of year, month and day, and a ``shape`` template (9 for a digit, A or a for a letter)."""

    order: tuple[str, str, str]
    shape: str

    def write(self, value: date) -> str:
        """Render a date in this format. If a field does not fit the template, the result has a different shape."""
        field_names = iter(self.order)

        def format_field(placeholder: re.Match) -> str:
            number = getattr(value, next(field_names))
            if placeholder[0].isdigit():
                return str(number).zfill(len(placeholder[0]))
            month_name = MONTHS[number - 1][: 3 if len(placeholder[0]) == 3 else None]
            return month_name.upper() if placeholder[0].isupper() else month_name

        return _FIELD_PATTERN.sub(format_field, self.shape)


def read(value: str) -> tuple[date, DateFormat] | tuple[None, None]:
    """Parse a match of ``PATTERN`` into a date and its format, or return ``(None, None)`` if it is invalid.

    Ambiguous dates are parsed as day-first when separated by dots, and as month-first otherwise.
    """
    fields = _FIELD_PATTERN.findall(value)
    numbers = [
        int(field) if field.isdigit() else _MONTH_NUMBERS[field.lower()]
        for field in fields
    ]
    shape = re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "9", value)))
    for order in _get_field_orders(shape):
        try:
            return date(**dict(zip(order, numbers))), DateFormat(order, shape)
        except ValueError:
            continue
    return None, None


def _get_field_orders(shape: str) -> list[tuple[str, str, str]]:
    day_first = ("day", "month", "year")
    month_first = ("month", "day", "year")
    if shape.startswith("9999"):
        return [("year", "month", "day")]
    if "A" in shape:
        return [month_first if shape.startswith("A") else day_first]
    return [day_first] if "." in shape else [month_first, day_first]
