"""Join helpers that handle skewed keys."""

from functools import reduce
from itertools import batched
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import task_count

MAX_HOT_KEYS = 1000
ROWS_PER_SALT = 1000
MAX_BROADCAST_ROWS = 1_000_000
MAX_LISTED_KEYS = 1000
# An IN list is pushed down to Parquet as nested ORs, one level per key, so a long list overflows the stack.
KEYS_PER_LIST = 64


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has few rows. Otherwise the join shuffles it."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def filter_by_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key appears in ``keys``.

    Up to ``MAX_LISTED_KEYS`` keys are applied as a filter, which is pushed down to skip files and pages.
    Larger key sets use a left semi join.
    """
    distinct_keys = keys.select(key).distinct()
    key_values = [
        value for (value,) in distinct_keys.limit(MAX_LISTED_KEYS + 1).collect()
    ]
    if len(key_values) <= MAX_LISTED_KEYS:
        predicates = (
            F.col(key).isin(*batch) for batch in batched(key_values, KEYS_PER_LIST)
        )
        return rows.filter(reduce(or_, predicates, F.lit(False)))
    return rows.join(distinct_keys, key, "left_semi").select(*rows.columns)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_by: str,
    how: str = "inner",
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Run ``left.join(right, key, how)``, salting the hot keys of ``left`` to spread them across tasks.

    Left rows with a hot key (including null) are salted by the hash of their ``salt_by`` column, and
    only right rows with a hot key are replicated. At most ``MAX_HOT_KEYS`` keys are salted, which bounds
    the broadcast size; any key beyond that limit holds less than ``1 / MAX_HOT_KEYS`` of the rows.

    Key frequencies come from ``left``, or from ``count_in`` if a cheaper DataFrame has a similar key distribution.
    This only affects partition balance, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot keep unmatched right rows: {how}")
    key_counts = (left if count_in is None else count_in).groupBy(key).count()
    num_salts = F.least(
        F.ceil(F.col("count") / ROWS_PER_SALT), F.lit(4 * task_count(left.sparkSession))
    )
    hot_keys = (
        key_counts.filter(F.col("count") > ROWS_PER_SALT)
        .orderBy(F.desc("count"), key)
        .limit(MAX_HOT_KEYS)
    )
    salt_counts = F.broadcast(
        hot_keys.select(F.col(key).alias("_hot_key"), num_salts.alias("_salts"))
    )

    def add_salt_count(df: DataFrame) -> DataFrame:
        return df.join(
            salt_counts, F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        ).fillna({"_salts": 1})

    left_salt = F.pmod(F.xxhash64(salt_by), "_salts").alias("_salt")
    right_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1)).alias("_salt")
    salted_left = add_salt_count(left).select(*left.columns, left_salt)
    replicated_right = add_salt_count(right).select(*right.columns, right_salts)
    return salted_left.join(replicated_right, [key, "_salt"], how).drop("_salt")


def find_orphans(
    children: DataFrame,
    parents: DataFrame,
    key: str,
    salt_by: str,
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``children`` whose key is null or has no match in ``parents``."""
    return salted_join(
        children, parents.select(key).distinct(), key, salt_by, "left_anti", count_in
    )
