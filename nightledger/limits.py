"""Size thresholds at which operators switch to a plan for larger or more skewed data.

Each threshold is configurable per Spark session. They only affect plan selection, never results.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Limit:
    """A default size threshold and the Spark config key that overrides it."""

    setting: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the threshold configured in the Spark session of ``df``, or the default if unset."""
        return int(df.sparkSession.conf.get(self.setting, str(self.default)))


# Maximum rows per key that a window may send to a single task.
TASK_ROWS = Limit("spark.nightledger.taskRows", 500_000)
# Maximum row count for broadcasting a lookup table.
BROADCAST_ROWS = Limit("spark.nightledger.broadcastRows", 500_000)
# Maximum total file size, in bytes, for broadcasting a file-backed lookup table.
BROADCAST_BYTES = Limit("spark.nightledger.broadcastBytes", 64 << 20)
# Maximum size of a broadcast Bloom filter, in 64-bit words.
BLOOM_FILTER_WORDS = Limit("spark.nightledger.sieveWords", 8_000_000)
# Maximum versions per key that are flattened together.
KEY_VERSIONS = Limit("spark.nightledger.keyVersions", 1_000)
# Maximum cities stored inline in a client's behaviour profile row.
CLIENT_CITIES = Limit("spark.nightledger.clientCities", 256)
# Number of hops a graph search runs, one job per hop, before contracting the remaining graph.
SEARCH_HOPS = Limit("spark.nightledger.searchHops", 16)
# Maximum row count for writing an export uncompressed.
PLAIN_EXPORT_ROWS = Limit("spark.nightledger.plainExportRows", 10_000)
