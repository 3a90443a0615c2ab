"""State store settings for streaming queries. A query captures these settings when it starts."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Enable changelog checkpointing and disable row counting to avoid work that grows with state size.
_ROCKSDB_SETTINGS = {
    "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "rocksdb.changelogCheckpointing.enabled": "true",
    "rocksdb.trackTotalNumberOfRows": "false",
}

_SMALL_STATE_PARTITIONS = 4

# Prevents threads that start queries concurrently from restoring each other's overrides.
_SETTINGS_LOCK = threading.Lock()


def large_state_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Use RocksDB for state that grows with the data. Explicit session settings take precedence."""
    defaults = {
        f"spark.sql.streaming.stateStore.{key}": value
        for key, value in _ROCKSDB_SETTINGS.items()
    }
    return _override_settings(
        spark, {key: spark.conf.get(key, value) for key, value in defaults.items()}
    )


def small_state_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Use few partitions for small, bounded state to avoid committing empty ones in every batch."""
    return _override_settings(
        spark, {"spark.sql.shuffle.partitions": str(_SMALL_STATE_PARTITIONS)}
    )


@contextmanager
def _override_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    with _SETTINGS_LOCK:
        original_values = {key: spark.conf.get(key, None) for key in values}
        try:
            for key, value in values.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
