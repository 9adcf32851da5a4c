"""Deterministic ids for rows that arrive without one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulselake import config


def generated_user_id(
    key: Column | str,
    prefix: str = config.USER_ID_PREFIX,
    width: int = config.USER_ID_HEX_DIGITS,
) -> Column:
    """``prefix`` plus the first ``width`` lower-case hex digits of the SHA-256
    of the key's text. The same key always yields the same id, so task retries
    and re-runs agree; use 16 or more digits at scale to keep collisions rare."""
    if not 1 <= width <= 64:
        raise ValueError("width must be between 1 and 64 hex digits")
    key = F.col(key) if isinstance(key, str) else key
    return F.concat(F.lit(prefix), F.substring(F.sha2(key.cast("string"), 256), 1, width))
