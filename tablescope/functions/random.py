"""Repeatable pseudo-random draws keyed on row content.

A draw is a function of a purpose (the salt), a seed and a key, never of row
order or partitioning, so a job gives the same rows however it is split and
can be recomputed after an executor is lost.

The hash is the first 15 hex digits of ``md5('<salt>:<seed>:<key>')``, a
60-bit non-negative bigint; the uniform draw is that value over 2**60. The
same text hashed by any engine with an md5 function gives the same draws.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 60
HASH_SPACE = float(2**HASH_BITS)


def _key_text(keys: Sequence[str | Column]) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.concat_ws(":", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def key_digits(salt: str, seed: int, keys: Sequence[str | Column]) -> Column:
    """The hex digits of :func:`key_hash`. They sort like the numbers and take about half the time."""
    text = F.concat_ws(":", F.lit(salt), F.lit(str(seed)), _key_text(keys))
    return F.substring(F.md5(text), 1, HASH_BITS // 4)


def key_hash(salt: str, seed: int, keys: Sequence[str | Column]) -> Column:
    """60-bit hash of ``'<salt>:<seed>:<key...>'`` as a non-negative bigint."""
    return F.conv(key_digits(salt, seed, keys), 16, 10).cast("long")


def uniform(salt: str, seed: int, keys: Sequence[str | Column]) -> Column:
    """Uniform draw on [0, 1) from :func:`key_hash`."""
    return key_hash(salt, seed, keys).cast("double") / F.lit(HASH_SPACE)
