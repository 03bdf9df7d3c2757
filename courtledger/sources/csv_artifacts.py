"""Flat CSV exports for tools that do not read Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, MapType, StructType, VariantType

from courtledger.functions.text import pad_game_id
from courtledger.sources.literals import literal_dataframe
from courtledger.sources.versions import VersionedFolder

# RFC 4180 in UTF-8, with no whitespace trimming, so that strings round-trip unchanged.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so keep each file small.
ROWS_PER_FILE = 1_000_000

_NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)


class CsvArtifacts:
    """Named CSV artifacts under one output path. Each artifact is a directory of part files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def write(self, df: DataFrame, name: str) -> str:
        """Atomically overwrite an artifact and return the directory containing its files.

        Every file has a header; an empty DataFrame produces a header-only file.
        """
        folder = self._folder(name)
        nested_cols = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, _NESTED_TYPES)
        ]
        if nested_cols:
            raise ValueError(
                f"Artifact {name!r} must be flat; nested columns: {nested_cols}."
            )
        return folder.commit(
            df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv
        )

    def read(self, name: str, schema: str) -> DataFrame:
        """Read an artifact, or return an empty DataFrame if it was never written.

        The header must match the schema. CSV cannot distinguish empty strings from nulls, so both
        are read as null. Game IDs that lost leading zeros, e.g. in a spreadsheet, are zero-padded.
        """
        path = self._folder(name).current_path()
        if path is None:
            return literal_dataframe(self._spark, [], schema)
        reader = self._spark.read.options(
            **CSV_OPTIONS, multiLine=True, enforceSchema=False
        )
        df = reader.schema(schema).csv(path)
        return (
            df.withColumn("game_id", pad_game_id()) if "game_id" in df.columns else df
        )

    def _folder(self, name: str) -> VersionedFolder:
        if name in ("", ".", "..") or "/" in name or "\\" in name:
            raise ValueError(
                f"{name!r} is no artifact name: it must be a plain folder name."
            )
        return VersionedFolder(self._spark, f"{self._path}/{name}")
