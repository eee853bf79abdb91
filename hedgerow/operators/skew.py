"""Joins that keep partitions balanced when keys are heavily skewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target number of rows per salt value. Keys with more rows than this are salted.
ROWS_PER_SALT = 100_000
# Maximum number of keys to salt, which bounds the broadcast. Any other key holds under 1/100,000 of the table.
MAX_HOT_KEYS = 100_000
# Maximum number of 64-bit words in the Bloom filter, which bounds its broadcast size.
SCREEN_WORDS = 1 << 18


def salted(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    like: DataFrame | None = None,
    by: str = "*",
    copies_meet: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salted_key`` column to both sides of a join, for use with or instead of ``key``.

    Fact rows with a hot key, including null, are distributed over several salt values, and the matching
    dimension rows are replicated for each. The salt depends only on the row and its input partition, so
    it is deterministic across task retries. Key frequencies come from a scan of ``facts``, or of ``like``,
    a cheaper table with a similar key distribution. ``by`` selects the columns to hash, defaulting to all.
    With ``copies_meet``, the input partition is left out of the hash, so duplicate rows get the same salt.
    """
    by = by if copies_meet else f"{by}, spark_partition_id()"
    like = facts if like is None else like
    key_hash = F.xxhash64(key)
    key_counts = (
        like.groupBy(key_hash.alias("_hot_key"))
        .count()
        .where(F.col("count") > ROWS_PER_SALT)
    )
    hot_keys = key_counts.orderBy(F.desc("count"), "_hot_key").limit(MAX_HOT_KEYS)
    hot_keys = F.broadcast(
        hot_keys.selectExpr("_hot_key", f"ceil(count / {ROWS_PER_SALT}) AS _salts")
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        salted_df = df.join(hot_keys, key_hash == F.col("_hot_key"), "left").withColumn(
            "_salt", F.expr(salt_expr)
        )
        return salted_df.withColumn("salted_key", F.xxhash64(key, "_salt")).drop(
            "_hot_key", "_salts", "_salt"
        )

    return (
        with_salt(facts, f"pmod(xxhash64({by}), _salts)"),
        with_salt(dimension, "explode_outer(sequence(0L, _salts - 1))"),
    )


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    strategy: str | None = None,
    by: str = "*",
) -> DataFrame:
    """Run a salted inner or left join on one key that may be skewed in ``facts``. ``strategy`` is a join hint."""
    facts, dimension = salted(facts, dimension, key, by=by)
    return facts.join(
        dimension.hint(strategy) if strategy else dimension, [key, "salted_key"], how
    ).drop("salted_key")


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Keep all rows whose keys are in ``keys_df``, plus some false positives, without shuffling ``rows``.

    Each key sets one bit in a size-bounded Bloom filter, so more keys only raise the false positive rate.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = f"pmod(shiftright({key_hash}, 6), {SCREEN_WORDS})"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bloom_filter = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND ({bit_mask} & _bits) != 0"),
        "left_semi",
    )
