"""Join strategies for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from rollbook.operators.columns import quoted

_SALT = "_salt"

# A hash's low bits select a Bloom filter block, and higher 6-bit fields each select one bit in a word of that block.
_SIEVE_BLOCKS = 1 << 19
_BLOOM_HASH_SHIFTS = (32, 38, 44, 50)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe, many-to-one join of ``rows`` to ``lookup`` on ``keys``.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from a shuffle
    and nothing depends on the output partitioning. A regular join to a table just grouped by the join key
    reuses that partitioning, leaving the hot key in one task. Null-safe keys are hashed as separate
    expressions, so this join can be split unless it is directly followed by another lookup on the same
    keys. Spark still broadcasts ``lookup`` when its runtime size allows.
    """
    aliases = {key: f"_entry_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(alias)}" for key, alias in aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def with_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row. Unlike a window, this does not require a whole group in one task."""
    return lookup_join(rows, rows.groupBy(*keys).agg(*aggregates), keys, "left")


def apply_bloom_filter(
    rows: DataFrame, build_side: DataFrame, hash_col: str
) -> DataFrame:
    """Keep ``rows`` whose 64-bit ``hash_col`` is in ``build_side``, plus false positives, without shuffling ``rows``.

    The Bloom filter holds at most 16 MB of bits, so it can be broadcast regardless of the number of hashes.
    The false positive rate grows with that number, reaching about 1% at 12 million.
    """
    hash_sql = quoted(hash_col)
    block = f"({hash_sql} & {_SIEVE_BLOCKS - 1})"
    masks = {
        f"_word_{shift}": f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in _BLOOM_HASH_SHIFTS
    }
    words = (expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items())
    bloom_filter = build_side.groupBy(expr(block).alias("_block")).agg(*words)
    condition = " AND ".join(
        [
            f"{block} = _block",
            *(f"({word} & {mask}) != 0" for word, mask in masks.items()),
        ]
    )
    return rows.join(broadcast(bloom_filter), expr(condition)).drop(
        *bloom_filter.columns
    )


def find_approx_hot_keys(table: DataFrame, support: float = 0.01) -> dict[str, list]:
    """Return up to ``1 / support`` values per column, including all whose share of rows exceeds ``support``."""
    freq_items = table.freqItems(table.columns, support).first()
    return {
        name: [value for value in values if value is not None]
        for name, values in zip(table.columns, freq_items)
    }


def find_exact_hot_keys(table: DataFrame, key: str, support: float = 0.01) -> list:
    """Return exactly the ``key`` values whose share of rows exceeds ``support``. Requires a second scan."""
    candidate = when(
        _is_in(key, find_approx_hot_keys(table.select(key), support)[key]), col(key)
    )
    counts = dict(table.groupBy(candidate).count().collect())
    return [
        value
        for value, count in counts.items()
        if value is not None and count > support * sum(counts.values())
    ]


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    hot_keys: Sequence,
    how: str = "inner",
) -> DataFrame:
    """Join on ``key``, salting ``hot_keys`` with a hash of ``salt_by`` to distribute their rows across tasks.

    Only lookup rows with hot keys are replicated. Rows with a null key are also salted. The choice of ``hot_keys``
    does not affect the result.
    """
    salted = rows if _SALT in rows.columns else _with_salt(rows, key, salt_by, hot_keys)
    return salted.join(
        replicate_hot_keys(lookup, key, hot_keys), [key, _SALT], how
    ).drop(_SALT)


def replicate_hot_keys(lookup: DataFrame, key: str, hot_keys: Sequence) -> DataFrame:
    """Replicate rows with hot keys once per salt value. All other rows appear once, with salt 0."""
    max_salt = when(_is_in(key, hot_keys), _get_num_salts(lookup) - 1).otherwise(0)
    return lookup.withColumn(_SALT, explode(sequence(lit(0), max_salt)))


def repartition_for_salted_join(
    rows: DataFrame, key: str, salt_by: str, hot_keys: Sequence
) -> DataFrame:
    """Drop rows with a null ``key``, then salt and repartition for a ``salted_join`` with the same ``hot_keys``.

    All consumers within a query reuse this shuffle instead of recomputing the rows. Spark only reuses an exchange
    between consumers that read the same columns, so the columns go through a generator to prevent column pruning.
    """
    repartitioned = _with_salt(
        rows.where(isnotnull(key)), key, salt_by, hot_keys
    ).repartition(key, _SALT)
    return repartitioned.select(
        key, _SALT, inline(array(struct(*rows.drop(key).columns)))
    )


def _with_salt(
    rows: DataFrame, key: str, salt_by: str, hot_keys: Sequence
) -> DataFrame:
    salt = when(
        isnull(key) | _is_in(key, hot_keys),
        pmod(F.hash(salt_by), lit(_get_num_salts(rows))),
    )
    return rows.withColumn(_SALT, coalesce(salt, lit(0)))


def _is_in(key: str, values: Sequence) -> Column:
    # Pass integer IDs as a single SQL expression to avoid JVM calls for each literal.
    if values and all(isinstance(value, int) for value in values):
        return expr(f"{quoted(key)} IN ({', '.join(map(str, values))})")
    return col(key).isin(list(values))


def _get_num_salts(table: DataFrame) -> int:
    """Return the number of salts. Both join sides must agree, so it must not depend on the active executor count."""
    return 8 * int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
