"""Landing zones: directories where collectors write raw data."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtledger.sources.folders import Folder

_FORMAT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Fail on records that do not match the schema instead of silently reading them as null rows.
_READ_OPTIONS = {"recursiveFileLookup": True, "mode": "FAILFAST"}


@dataclass(frozen=True)
class LandingZone:
    """A directory of JSON Lines or Parquet files, read recursively with an explicit schema."""

    spark: SparkSession
    path: str
    schema: str
    file_format: str = "json"

    def read(self) -> DataFrame:
        """Read all files that have landed so far as a batch."""
        return self.spark.read.schema(self.schema).load(
            self.path, self.file_format, **_READ_OPTIONS
        )

    def stream(self, max_bytes_per_batch: int = 256 << 30) -> DataFrame:
        """Return a stream that reads each file once, regardless of its age on arrival."""
        reader = self.spark.readStream.schema(self.schema).options(
            **_READ_OPTIONS, maxFileAge="36500d"
        )
        return reader.load(
            self.path, self.file_format, maxBytesPerTrigger=max_bytes_per_batch
        )

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the landing zone as new files."""
        df.write.save(self.path, self.file_format, mode="append", **_FORMAT_OPTIONS)

    def deliver_in_parts(self, df: DataFrame, num_parts: int) -> Iterator[int]:
        """Split ``df`` into ``num_parts`` deliveries, yielding the part index after each one.

        The data is written once to a staging directory that readers ignore, and each delivery is
        then published with an atomic rename. Rows are assigned to deliveries arbitrarily, by hash.
        """
        staging_dir = f"_held-{uuid.uuid4().hex}"
        delivery_col = F.pmod(F.xxhash64(*df.columns), F.lit(num_parts)).alias(
            "delivery"
        )
        writer = (
            df.select("*", delivery_col)
            .write.partitionBy("delivery")
            .options(**_FORMAT_OPTIONS)
        )
        writer.save(f"{self.path}/{staging_dir}", self.file_format)
        folder = Folder(self.spark, self.path)
        for part in range(num_parts):
            if folder.has(f"{staging_dir}/delivery={part}"):
                folder.rename(
                    f"{staging_dir}/delivery={part}", f"delivery-{uuid.uuid4().hex}"
                )
            yield part
