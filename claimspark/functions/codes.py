"""Column expressions over codes, flags and code lists. All are native Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIST_SEPARATOR = ", "


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_prefix(c: str | Column, n: int) -> Column:
    """The first ``n`` characters of a code (the whole code if shorter); NULL stays NULL."""
    return F.substring(_col(c), 1, n)


def code_hierarchy(c: str | Column) -> list[Column]:
    """Major, middle and small prefixes (1, 2 and 3 characters) of a diagnosis code."""
    return [code_prefix(c, n) for n in (1, 2, 3)]


def grade_prefix(c: str | Column) -> Column:
    """The two-character grade of a grade code such as ``1201``; NULL stays NULL."""
    return code_prefix(c, 2)


def disability_flag(grade: str | Column) -> Column:
    """``N`` for grade ``00`` (no disability), otherwise ``Y``."""
    return F.when(_col(grade) == F.lit("00"), F.lit("N")).otherwise(F.lit("Y"))


def collapse_classes(c: str | Column, keep: list[str], other: str) -> Column:
    """Values outside ``keep`` become ``other``."""
    return F.when(_col(c).isin(keep), _col(c)).otherwise(F.lit(other))


def cap_upper(c: str | Column, limit: float) -> Column:
    """Values above ``limit`` become ``limit``; NULL and smaller values pass through."""
    return F.when(_col(c) > F.lit(limit), F.lit(limit)).otherwise(_col(c))


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL, so that missing is always NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def not_equal_keep_null(c: str | Column, value: str) -> Column:
    """True unless the value equals ``value``; NULL is kept (unlike SQL's ``<>``)."""
    return ~_col(c).eqNullSafe(F.lit(value))


def list_items(c: str | Column, separator: str = LIST_SEPARATOR) -> Column:
    """The items of a text code list as an array; NULL gives an empty array."""
    return F.coalesce(F.split(_col(c), separator, -1), F.array().cast("array<string>"))


def has_item(c: str | Column, item: str | Column, separator: str = LIST_SEPARATOR) -> Column:
    """Whether a text list holds ``item`` as one of its items; a NULL list holds nothing."""
    target = F.lit(item) if isinstance(item, str) else item
    return F.coalesce(F.array_contains(F.split(_col(c), separator, -1), target), F.lit(False))


def has_any_item(c: str | Column, items: list[str], separator: str = LIST_SEPARATOR) -> Column:
    """Whether a text list holds any of ``items``."""
    wanted = F.array(*[F.lit(i) for i in items])
    return F.coalesce(F.arrays_overlap(F.split(_col(c), separator, -1), wanted), F.lit(False))


# The white space stripped from token ends: the characters Python's str.isspace() accepts
# (ASCII controls \t \n \v \f \r, separators 1C-1F, space, NEL, no-break space, Ogham space,
# the general-punctuation spaces 2000-200A, line and paragraph separators, narrow no-break
# space, medium mathematical space and the ideographic space).
WHITESPACE_CLASS = (r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
                    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_unicode_space(c: str | Column) -> Column:
    """Strips Unicode white space from both ends; inner characters stay."""
    return F.regexp_replace(_col(c), EDGE_WHITESPACE, "")


def is_calendar_date_text(c: str | Column, min_year: int = 1900) -> Column:
    """True when a text is exactly eight ASCII digits forming a real yyyyMMdd date from ``min_year`` on."""
    text = _col(c)
    parsed = F.try_to_date(text, "yyyyMMdd")
    return (
        text.rlike("^[0-9]{8}$")
        & parsed.isNotNull()
        & (F.date_format(parsed, "yyyyMMdd") == text)
        & (F.substring(text, 1, 4).cast("int") >= F.lit(min_year))
    )
