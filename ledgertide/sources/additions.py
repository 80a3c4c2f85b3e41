"""Streaming source for rows appended to a warehouse table."""

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgertide.sources import listings
from ledgertide.sources.folders import Folder
from ledgertide.sources.listings import (
    MANIFESTS_FOLDER,
    manifest_file_name,
    find_latest_version,
)

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(listings)


class _AppendStreamReader(DataSourceStreamReader):
    """Stream reader that uses table versions as offsets, so a batch reads only new manifests."""

    def __init__(self, uri: str, schema: StructType):
        self._system, self._path = FileSystem.from_uri(uri)
        self._schema = to_arrow_schema(schema)

    def initialOffset(self) -> dict:
        return {"version": 0}

    def latestOffset(self) -> dict:
        def manifest_exists(name: str) -> bool:
            file_info = self._system.get_file_info(
                f"{self._path}/{MANIFESTS_FOLDER}/{name}"
            )
            return file_info.type != FileType.NotFound

        return {"version": find_latest_version(manifest_exists)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        versions = range(start["version"] + 1, end["version"] + 1)
        manifest_key, versions = (
            ("added", versions) if start["version"] else ("folders", versions[-1:])
        )
        file_paths = [
            file_info.path
            for version in versions
            for folder in self._listing(version)[manifest_key]
            for file_info in self._system.get_file_info(
                FileSelector(f"{self._path}/{folder}")
            )
            if file_info.extension == "parquet"
        ]
        return [InputPartition([path]) for path in file_paths] or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for path in partition.value:
            with pq.ParquetFile(path, filesystem=self._system) as parquet_file:
                for batch in parquet_file.iter_batches(columns=self._schema.names):
                    yield batch.cast(self._schema)

    def _listing(self, version: int) -> dict:
        path = f"{self._path}/{MANIFESTS_FOLDER}/{manifest_file_name(version)}"
        with self._system.open_input_stream(path) as stream:
            return json.loads(stream.read())


class _AppendDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "table_additions"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _AppendStreamReader(self.options["table"], schema)


def stream_appended_rows(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Stream an initial snapshot of the table, followed by every row appended afterwards.

    Merging, compacting or replacing rows does not re-emit or retract them. The table must be on a
    file system that pyarrow supports: local disk, HDFS, S3 or GCS.
    """
    spark.dataSource.register(_AppendDataSource)
    reader = spark.readStream.format(_AppendDataSource.name()).schema(schema)
    return reader.option("table", Folder(spark, path).uri()).load()
