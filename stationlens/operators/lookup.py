"""Skew-aware joins between a fact table and a lookup table of unknown size."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from stationlens.session import BROADCAST_BYTES_KEY, limit, get_shuffle_partitions
from stationlens.sources.scratch import checkpoint

_BYTES_PER_FIELD = 16
_HOT_KEY_SAMPLE_FRACTION = 0.01
# Maximum lookup table size per task for a shuffle hash join. Larger tables use a sort-merge join, which can spill.
_HASHED_BYTES_PER_TASK = 128 << 20


class Lookup:
    """A lookup table that is checkpointed and sized once, then joined to any number of fact tables."""

    def __init__(self, df: DataFrame, *keys: str) -> None:
        row_bytes = octet_length(struct("*").cast("string")) + _BYTES_PER_FIELD * len(
            df.columns
        )
        size_observation = Observation()
        self.rows = checkpoint(
            df.observe(size_observation, F.sum(row_bytes).alias("bytes"))
        )
        self.keys = list(keys)
        self._n_bytes = size_observation.get["bytes"] or 0
        self.is_empty = self._n_bytes == 0
        self.fits_broadcast = self._n_bytes <= limit(
            df.sparkSession, BROADCAST_BYTES_KEY
        )

    def attach(
        self, facts: DataFrame, how: str = "inner", n_facts: Column | None = None
    ) -> DataFrame:
        """Join to ``facts`` with a broadcast join if this table fits, otherwise a shuffle join that salts hot keys.

        Hot keys are detected by sampling ``facts``, unless ``n_facts``, an expression over this table's columns, gives
        the number of fact rows per key. These counts affect only partition balance.
        """
        if self.fits_broadcast:
            return facts.join(broadcast(self.rows), self.keys, how)
        # Equal values of different types hash differently, so cast the join keys on both sides to a common type.
        key_schema = facts.select(*self.keys).union(self.rows.select(*self.keys)).schema
        key_hash = xxhash64(
            *[col(field.name).cast(field.dataType) for field in key_schema]
        ).alias("_key")
        if n_facts is None:
            key_counts = checkpoint(
                facts.select(key_hash)
                .sample(_HOT_KEY_SAMPLE_FRACTION, seed=0)
                .groupBy("_key")
                .count()
            )
        else:
            key_counts = self.rows.groupBy(key_hash).agg(F.sum(n_facts).alias("count"))
        n_partitions = get_shuffle_partitions(facts.sparkSession)
        n_salts = (
            ceil(col("count") * n_partitions / key_counts.agg(F.sum("count")).scalar())
            .cast("int")
            .alias("_salts")
        )
        # Safe to broadcast: each hot key exceeds one partition's share, so there are fewer hot keys than partitions.
        hot_keys = broadcast(
            checkpoint(key_counts.select("_key", n_salts).filter("_salts > 1"))
        )
        sides = facts, self.rows
        left, right = (
            side.select("*", key_hash)
            .join(hot_keys, "_key", "left")
            .fillna(1, "_salts")
            for side in sides
        )

        # Salting by partition ID spreads even identical rows. Lookup rows are replicated for every salt of their key.
        left = left.withColumn("_salt", spark_partition_id() % col("_salts")).drop(
            "_key", "_salts"
        )
        right = right.withColumn(
            "_salt", explode(sequence(lit(0), col("_salts") - 1))
        ).drop("_key", "_salts")
        strategy = (
            "shuffle_hash"
            if self._n_bytes <= n_partitions * _HASHED_BYTES_PER_TASK
            else "merge"
        )
        return left.join(right.hint(strategy), [*self.keys, "_salt"], how).drop("_salt")
