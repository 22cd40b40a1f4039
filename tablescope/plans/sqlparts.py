"""Small SQL fragments the reference statements in ``plans`` are built from."""


def pct_sql(part: str, total: str) -> str:
    """``100 * part / total`` rounded half up to 2 places, 0 when total is 0."""
    return (
        f"CASE WHEN ({total}) > 0 THEN CAST(((20000 * CAST({part} AS BIGINT) + ({total})) // (2 * ({total}))) AS DOUBLE) / 100.0 "
        "ELSE 0.0 END"
    )


def hash_sql(salt: str, seed: int, key: str) -> str:
    """The 60-bit keyed hash of :mod:`tablescope.functions.random` in SQL."""
    return f"CAST(('0x' || substr(md5('{salt}:{seed}:' || CAST({key} AS VARCHAR)), 1, 15)) AS BIGINT)"


def uniform_sql(salt: str, seed: int, key: str) -> str:
    """The keyed uniform draw on [0, 1) in SQL."""
    return f"(CAST({hash_sql(salt, seed, key)} AS DOUBLE) / 1152921504606846976.0)"


def missing_sql(column: str, floating: bool) -> str:
    return f"({column} IS NULL OR isnan({column}))" if floating else f"({column} IS NULL)"


def severity_sql(pct: str) -> str:
    return f"CASE WHEN ({pct}) = 0 THEN 'ok' WHEN ({pct}) < 10 THEN 'low' ELSE 'high' END"
