"""Hash expressions for bucketing and comparing rows."""

from collections.abc import Mapping

from strata.functions.sql import quote


def hash_bucket(columns: Mapping[str, str], num_buckets: int) -> str:
    """Compute the zero-based hash bucket of the given columns.

    Hashes are type-dependent, so values are first cast to the types specified in ``columns``.
    """
    values = ", ".join(
        f"try_cast({quote(name)} AS {data_type})" for name, data_type in columns.items()
    )
    return f"CAST(pmod(xxhash64({values}), {num_buckets}) AS int)"


def fingerprint(columns: Mapping[str, str], seed: int = 0) -> str:
    """Compute a 64-bit hash of the given columns, including a null indicator for each."""
    hash_inputs = [
        f"{quote(name)} IS NULL, "
        + (f"to_json({quote(name)})" if "map<" in data_type else quote(name))
        for name, data_type in columns.items()
    ]
    return f"xxhash64({', '.join([str(seed), *hash_inputs])})"
