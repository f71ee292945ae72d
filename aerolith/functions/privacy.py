"""Masking and hashing of personal data as native column expressions.

Two families exist. The medallion masks keep a recognisable shape
(``mask_email``, ``mask_phone``, ``mask_passport``, unsalted ``hash_id``);
note that phones of 4 to 8 characters and 4-character passports stay fully
readable, and an unsalted hash of a 12-digit id can be brute-forced. The
audited masks (``salted_hash``, ``partial_mask_email``,
``partial_mask_phone``) are the stronger default.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolith.functions.text import is_blank


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _keep_blank(c: Column, masked: Column) -> Column:
    """Null and blank text pass through unchanged; other text is masked."""
    return F.when(c.isNull() | is_blank(c), c).otherwise(masked)


def mask_email(c: Column | str) -> Column:
    """``m***@domain`` for text with exactly one ``@``; otherwise ``***``."""
    x = _c(c)
    parts = F.split(x, "@", -1)
    masked = F.when(F.size(parts) == 2,
                    F.concat(F.substring(parts[0], 1, 1), F.lit("***@"), parts[1])
                    ).otherwise(F.lit("***"))
    return _keep_blank(x, masked)


def mask_phone(c: Column | str) -> Column:
    """First four, ``XXXXX``, last four; shorter than 4 gives ``XXXXX``."""
    x = _c(c)
    masked = F.when(F.length(x) >= 4,
                    F.concat(F.substring(x, 1, 4), F.lit("XXXXX"), F.right(x, F.lit(4)))
                    ).otherwise(F.lit("XXXXX"))
    return _keep_blank(x, masked)


def mask_passport(c: Column | str) -> Column:
    """``X`` for all but the last four characters; shorter than 4 gives ``XXXX``."""
    x = _c(c)
    masked = F.when(F.length(x) >= 4,
                    F.concat(F.repeat(F.lit("X"), F.length(x) - 4), F.right(x, F.lit(4)))
                    ).otherwise(F.lit("XXXX"))
    return _keep_blank(x, masked)


def hash_id(c: Column | str) -> Column:
    """Lower-case hex SHA-256 of the untrimmed UTF-8 text; null and blank pass through."""
    x = _c(c)
    return _keep_blank(x, F.sha2(x, 256))


def salted_hash(c: Column | str, salt: str, n: int = 16) -> Column:
    """First ``n`` hex digits of SHA-256 over salt followed by the text; null stays null."""
    if not salt:
        raise ValueError("a non-empty salt is required")
    x = _c(c)
    return F.when(x.isNotNull(), F.substring(F.sha2(F.concat(F.lit(salt), x), 256), 1, n))


def partial_mask_email(c: Column | str) -> Column:
    """Keep first and last character of the local part, stars between.

    One or two characters give first plus ``*``; an empty local part gives
    ``*``. Text without exactly one ``@`` becomes ``***``.
    """
    x = _c(c)
    parts = F.split(x, "@", -1)
    local = parts[0]
    n = F.length(local)
    masked_local = (F.when(n > 2, F.concat(F.substring(local, 1, 1), F.repeat(F.lit("*"), n - 2),
                                           F.right(local, F.lit(1))))
                    .when(n >= 1, F.concat(F.substring(local, 1, 1), F.lit("*")))
                    .otherwise(F.lit("*")))
    return F.when(x.isNull(), x).when(F.size(parts) == 2,
                                      F.concat(masked_local, F.lit("@"), parts[1])
                                      ).otherwise(F.lit("***"))


def partial_mask_phone(c: Column | str) -> Column:
    """Over 8 characters: first six, stars, last two (same length); otherwise all stars."""
    x = _c(c)
    n = F.length(x)
    return (F.when(x.isNull(), x)
            .when(n > 8, F.concat(F.substring(x, 1, 6), F.repeat(F.lit("*"), n - 8),
                                  F.right(x, F.lit(2))))
            .otherwise(F.repeat(F.lit("*"), n)))


def apply_privacy_policy(df: DataFrame, policy: Mapping[str, tuple[str, object]]) -> DataFrame:
    """Apply a per-column policy in one projection.

    ``policy[col]`` is ``("drop", None)``, ``("replace", (new_name, fn))``
    (masked value under a new name, raw column removed) or
    ``("mask", fn)`` (masked in place). Other columns pass through.
    """
    out = []
    for name in df.columns:
        action = policy.get(name)
        if action is None:
            out.append(F.col(name))
        elif action[0] == "drop":
            continue
        elif action[0] == "mask":
            out.append(action[1](F.col(name)).alias(name))
        elif action[0] == "replace":
            new_name, fn = action[1]
            out.append(fn(F.col(name)).alias(new_name))
        else:
            raise ValueError(f"unknown privacy action {action[0]!r} for column {name!r}")
    return df.select(*out)
