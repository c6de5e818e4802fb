"""Row-level diff between two snapshots of a keyed table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import equal_null, struct


def diff_rows(old: DataFrame, new: DataFrame, key: Column) -> DataFrame:
    """Return one row per changed key, as ``old`` and ``new`` structs that are null where absent.

    Both inputs must have the same columns and one row per key.
    """
    # Lead with the hash so the join sorts on an integer, which is much cheaper than the key itself.
    join_keys = F.hash(key).alias("key_hash"), key.alias("key")
    before = old.select(*join_keys, struct(*old.columns).alias("old"))
    after = new.select(*join_keys, struct(*old.columns).alias("new"))
    joined = before.join(after, ["key_hash", "key"], "full")
    return joined.where(~equal_null("old", "new")).select("old", "new")
