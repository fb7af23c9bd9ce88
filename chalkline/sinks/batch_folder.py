"""An append-only streaming file sink that writes each micro-batch exactly once."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chalkline.storage import Storage

RowWriter = Callable[[DataFrame], None]


class BatchFolder:
    """Stores each micro-batch in its own `batch=<id>` folder.

    A batch is written to a staging folder and committed by rename, so readers never see partial
    output. Committed batches that Spark replays after a restart are detected and skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._storage = Storage(spark, path)
        self._storage.make_folder(path)

    def has(self, batch_id: int) -> bool:
        return self._storage.exists(self._batch_path(batch_id))

    def append(
        self,
        df: DataFrame,
        batch_id: int,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> None:
        with self.in_parts(
            batch_id, file_format, partition_by, **options
        ) as write_part:
            write_part(df)

    @contextmanager
    def in_parts(
        self,
        batch_id: int,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> Iterator[RowWriter]:
        """Yield a function that appends rows to the batch, and commit on successful exit.

        The function is thread-safe. Spark writers can't share an output folder, so each call
        writes to its own and the folders are merged before the commit.
        """

        def write_part(df: DataFrame) -> None:
            part_path = f"{staging_path}/{uuid.uuid4().hex}"
            df.write.save(part_path, file_format, partitionBy=partition_by, **options)
            part_paths.append(part_path)

        if self.has(batch_id):
            yield lambda _df: None
            return
        part_paths: list[str] = []
        with self._storage.temporary_folder(f"{self.path}/_staging") as staging_path:
            yield write_part
            first_path, *other_paths = part_paths
            for other_path in other_paths:
                self._storage.gather(other_path, first_path)
            self._storage.commit(first_path, self._batch_path(batch_id))

    def read(self, columns: str, file_format: str = "parquet") -> DataFrame:
        """Read `columns` and the `batch` partition column from all committed batches."""
        return self.spark.read.load(self.path, file_format, f"{columns}, batch bigint")

    def read_stream(self, columns: str) -> DataFrame:
        """Stream the rows of each Parquet batch as it is committed."""
        reader = self.spark.readStream.schema(columns).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.path)

    def _batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"
