"""Order-independent checksums for comparing two sets of rows without a join."""

from collections.abc import Sequence

_NUM_HASHES = 4


def checksums_match(columns: Sequence[str], sign: str) -> str:
    """Build an aggregate that checks whether rows with ``sign`` 1 and -1 are equal as multisets.

    Each row adds or subtracts four 32-bit hashes, which are summed separately to avoid overflow.
    """
    hash_args = ", ".join(f"{column}, {column} IS NULL" for column in columns)
    hash_sums = (
        f"sum({sign} * shiftright(xxhash64({seed}, {hash_args}), 32))"
        for seed in range(_NUM_HASHES)
    )
    return " AND ".join(f"{total} = 0" for total in (f"sum({sign})", *hash_sums))
