"""Readers for the input tables. All use explicit schemas rather than schema inference."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from starfit.sources import files, schemas

SNAPSHOTS = ("train", "test", "validation")

_TABLE_SCHEMAS = {
    "train_ratings": schemas.RATINGS,
    "test_ratings": schemas.RATINGS,
    "validation_ratings": schemas.RATINGS,
    "rating_lines": schemas.NUMBERED_TEXT,
    "movie_lines": schemas.NUMBERED_TEXT,
    "rating_feed": schemas.FEED,
    "item_shelves": schemas.ITEM_GROUPS,
    "user_segments": schemas.USER_GROUPS,
}

# One SQL literal per data type, chosen to fall outside the range of any real column.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "9223372036854775783L",
    "int": "2147483629",
    "double": "1.7E308D",
    "string": "'\U0010ffff'",
}


@dataclass(frozen=True)
class Inputs:
    """A directory of input tables, each a Parquet file or directory named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_TABLE_SCHEMAS[name]).parquet(self.path(name))

    def snapshot(self, split: str) -> DataFrame:
        """Read the ratings for a split: 'train', 'test', 'validation' or 'dev' (the union of train and test)."""
        return union_all(map(self.table, _get_split_table_names(split)))

    @property
    def has_shares(self) -> bool:
        """Whether the development ratings are already split into train and test sets."""
        return True

    @property
    def train(self) -> DataFrame:
        return self.snapshot("train")

    @property
    def test(self) -> DataFrame:
        return self.snapshot("test")

    @property
    def dev(self) -> DataFrame:
        return self.snapshot("dev")

    @property
    def validation(self) -> DataFrame:
        return self.snapshot("validation")

    @property
    def snapshots(self) -> DataFrame:
        """The union of the three snapshots, labelled by a `split` column."""
        return union_with_label(
            "split", {split: self.snapshot(split) for split in SNAPSHOTS}
        )

    def check_snapshots(self) -> None:
        """Raise if a snapshot has a missing or mistyped column, which a plain read would fill with nulls."""
        for split in SNAPSHOTS:
            read_validated_parquet(
                self.spark, self.path(f"{split}_ratings"), schemas.RATINGS
            )

    def fingerprint(self, split: str) -> str:
        """Return a fingerprint that changes whenever the snapshot's files change."""
        return files.fingerprint(
            self.spark, [self.path(name) for name in _get_split_table_names(split)]
        )


def _get_split_table_names(split: str) -> list[str]:
    return ["train_ratings", "test_ratings"] if split == "dev" else [f"{split}_ratings"]


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the `schema` columns of a Parquet table, raising if any file has a missing or mistyped column.

    Executors check every file's footer. Only suspect files are opened individually, to name them in the error.
    """
    df = spark.read.schema(schema).parquet(path)
    if not _merged_schema_matches(spark, [path], schema):
        _raise_on_first_mismatch(spark, sorted(df.inputFiles()), schema)
    for uri in _find_files_possibly_missing_columns(spark, path, schema):
        _raise_on_first_mismatch(spark, [uri], schema)
    return df


def _merged_schema_matches(
    spark: SparkSession, paths: list[str], schema: StructType
) -> bool:
    """Return whether the file schemas can be merged and the result has every expected column and type."""
    try:
        return not schemas.find_schema_mismatches(
            spark.read.parquet(*paths, mergeSchema=True).schema, schema
        )
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        return False


def _raise_on_first_mismatch(
    spark: SparkSession, uris: list[str], schema: StructType
) -> None:
    """Bisect the files and raise on the first schema mismatch. Conflicts in columns outside `schema` are ignored."""
    if len(uris) == 1:
        schemas.require_schema(
            spark.read.parquet(unquote(uris[0])).schema, schema, unquote(uris[0])
        )
        return
    for half in (uris[: len(uris) // 2], uris[len(uris) // 2 :]):
        if not _merged_schema_matches(spark, list(map(unquote, half)), schema):
            _raise_on_first_mismatch(spark, half, schema)


def _find_files_possibly_missing_columns(
    spark: SparkSession, path: str, schema: StructType
) -> Iterator[str]:
    """Default missing columns to sentinels and find the files that return one. Parquet statistics prune valid files."""
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in schema
    }
    fields = [
        StructField(
            field.name, field.dataType, True, {"EXISTS_DEFAULT": sentinels[field.name]}
        )
        for field in schema
    ]
    has_sentinel = " OR ".join(f"{name} = {value}" for name, value in sentinels.items())
    file_paths_df = (
        spark.read.schema(StructType(fields))
        .parquet(path)
        .where(has_sentinel)
        .select("_metadata.file_path")
    )
    return (row.file_path for row in file_paths_df.distinct().toLocalIterator())


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With `fill_missing`, missing columns become null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def union_with_label(
    label_column: str, dfs_by_label: dict[str, DataFrame]
) -> DataFrame:
    """Union DataFrames, appending a `label_column` that identifies the source of each row."""
    return union_all(
        df.withColumn(label_column, lit(label)) for label, df in dfs_by_label.items()
    )


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows. Uses Arrow so that reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns, to_arrow_schema(schema)), schema)
