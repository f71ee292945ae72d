"""Text cleaning rules as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.strip() removes: Unicode white space plus the
# four ASCII information separators.
WHITESPACE_CLASS = (r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_STRIP = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"
_BLANK = f"^{WHITESPACE_CLASS}*$"

# Cell texts that a spreadsheet reader treats as missing values.
SENTINELS = ["", "nan", "NaN", "-nan", "-NaN", "NA", "N/A", "n/a", "#N/A", "#N/A N/A",
             "#NA", "<NA>", "NULL", "null", "None", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Trim leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(_c(c), _STRIP, "")


def is_blank(c: Column | str) -> Column:
    """True for empty or all-white-space text; null for null."""
    return _c(c).rlike(_BLANK)


def title_case(c: Column | str) -> Column:
    """Capitalise each run of letters: first letter upper, the rest lower.

    Unlike ``initcap``, a run restarts after any non-letter, so
    ``o'brien mary-jane`` becomes ``O'Brien Mary-Jane``. The first letter is
    upper-cased, which equals title case for all but a few letters such as
    the sharp s (upper ``SS``, title ``Ss``).
    """
    runs = F.regexp_extract_all(_c(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)),
                                                 F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(_c(c).isNotNull(), F.array_join(cased, ""))


def nullify_sentinels(c: Column | str, tokens: list[str] | None = None) -> Column:
    """A cell whose whole text is a missing-value token becomes null (exact match)."""
    tokens = SENTINELS if tokens is None else tokens
    return F.when(~_c(c).isin(tokens), _c(c))


def normalize_id(c: Column | str) -> Column:
    """Trimmed, upper-cased id; the text ``NAN`` becomes null."""
    return F.nullif(F.upper(strip(c)), F.lit("NAN"))


def sanitize_id(c: Column | str) -> Column:
    """Upper-cased id with every character outside A-Z and 0-9 removed; empty becomes null."""
    return F.nullif(F.regexp_replace(F.upper(_c(c)), "[^A-Z0-9]", ""), F.lit(""))


def normalize_category(c: Column | str, default: str = "Unknown",
                       missing: tuple[str, ...] = ("", "Nan", "Unknown")) -> Column:
    """Trimmed, title-cased category; null and missing spellings become ``default``."""
    cleaned = title_case(strip(c))
    return F.when(_c(c).isNull() | cleaned.isin(list(missing)), F.lit(default)).otherwise(cleaned)


def normalize_name(c: Column | str) -> Column:
    """Trimmed, title-cased personal name; null stays null."""
    return title_case(strip(c))


def recode_status_medallion(c: Column | str) -> Column:
    """Trimmed, upper-cased status; missing becomes ``UNKNOWN``, ``INVALID`` becomes ``CANCELLED``."""
    s = F.upper(strip(c))
    return (F.when(s.isNull() | s.isin("", "NAN"), F.lit("UNKNOWN"))
            .when(s == "INVALID", F.lit("CANCELLED"))
            .otherwise(s))


def flag_sentinel(c: Column | str, sentinel: str) -> Column:
    """True when the value is null or exactly ``sentinel``; never null."""
    return _c(c).isNull() | F.coalesce(_c(c) == F.lit(sentinel), F.lit(False))


def recode_flagged(c: Column | str, sentinel: str, replacement: str = "UNKNOWN") -> Column:
    """Null and exactly ``sentinel`` become ``replacement``; other text is unchanged."""
    return F.when(flag_sentinel(c, sentinel), F.lit(replacement)).otherwise(_c(c))


def route_key(src: Column | str, dst: Column | str) -> Column:
    """Directed route ``source-destination``; null when either end is null."""
    return F.concat(_c(src), F.lit("-"), _c(dst))
