"""Working directories on storage shared by all executors."""

import atexit
import math
import re
import shutil
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chalkline.settings import Settings
from chalkline.storage import Storage

Result = TypeVar("Result")

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`.

    Only a local session may do without one. It gets a new folder, which goes when Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="chalkline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession) -> str:
    """Return a unique path for a run under the shared directory."""
    return f"{_working_dir(spark).rstrip('/')}/chalkline-{uuid.uuid4().hex}"


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables created by queries in this block.

    Query results read from those tables, so save or collect them before the block exits.
    """
    root_dir = shared_dir(spark)
    with Storage(spark, root_dir).temporary_folder(root_dir) as folder:
        token = _scratch_folder.set(folder)
        try:
            yield
        finally:
            _scratch_folder.reset(token)


def one_off_settings(spark: SparkSession, data_dir: str) -> Settings:
    """Return default settings for a run with no prior state and a unique output directory."""
    return Settings(data_dir, run_folder(spark))


def materialize_to_table(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a table on shared storage, so the result survives executor loss."""
    return _stored(rows, run_folder(rows.sparkSession))


class IterationStateStore:
    """Checkpoints an iterative computation, keeping at most two states on disk at a time."""

    def __init__(self) -> None:
        self._remove_previous: Callable[[], object] = lambda: None

    def store(self, rows: DataFrame) -> DataFrame:
        """Write `rows` as `materialize_to_table` does, then delete the previous call's table."""
        parent_dir = _working_dir(rows.sparkSession)
        folder, cleanup = Storage(rows.sparkSession, parent_dir).own_folder(parent_dir)
        materialized = _stored(rows, f"{folder}/state")
        self._remove_previous()
        self._remove_previous = cleanup
        return materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def side_by_side(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently to overlap query planning with execution.

    The first step runs in the calling thread, where connectors can find the active session.
    """
    first_step, *other_steps = steps
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in other_steps
        ]
        return [first_step(), *(future.result() for future in futures)]


@contextmanager
def overlapping(
    write: Callable[[DataFrame], None], at_once: int
) -> Iterator[Callable[[DataFrame], None]]:
    """Yield a function that submits a `write`, blocking until fewer than `at_once` are in flight.

    On exit, wait for all writes to finish and raise if any of them failed.
    """

    def submit_write(rows: DataFrame) -> None:
        if len(futures) == at_once:
            futures.popleft().result()
        futures.append(
            pool.submit(inheritable_thread_target(rows.sparkSession)(write), rows)
        )

    futures: deque[Future[None]] = deque()
    with ThreadPoolExecutor(at_once) as pool:
        yield submit_write
        for future in futures:
            future.result()


def compute_task_count(spark: SparkSession, work: int, least: int, most: int) -> int:
    """Return a task count that caps the work per task at `most`.

    Scales up to one task per core as long as each task gets roughly `least` units of work.
    """
    parallelism = min(spark.sparkContext.defaultParallelism, math.ceil(work / least))
    return max(1, parallelism, math.ceil(work / most))


def _working_dir(spark: SparkSession) -> str:
    return _scratch_folder.get() or shared_dir(spark)


def _stored(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
