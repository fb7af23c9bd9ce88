"""Nightly batch that runs both daily jobs sequentially and records each outcome."""

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from chalkline.operators.shape import union_by_name
from chalkline.plans.daily_job import DailyJob
from chalkline.plans.observation_status import STATUS_JOB
from chalkline.plans.project_report import PROJECT_JOB
from chalkline.settings import Settings
from chalkline.sinks.daily_table import Interval
from chalkline.storage import Storage
from chalkline.workspace import one_off_settings

DAILY_JOBS = (PROJECT_JOB, STATUS_JOB)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobRun:
    dataset: str
    started_at: str
    ended_at: str
    outcome: str
    error: str | None


def run_daily_jobs(
    spark: SparkSession,
    settings: Settings,
    jobs: Sequence[DailyJob] = DAILY_JOBS,
    date_range: Interval | None = None,
) -> DataFrame:
    """Run the jobs for `date_range` or as a full refresh, and return one summary row per dataset.

    Each job's start time, end time and outcome are logged and written to `<output_dir>/runs`. A
    failed job leaves its previous dataset in place and doesn't block the others. Failures are
    raised as an `ExceptionGroup` after all jobs have run.
    """
    failures = []
    for job in jobs:
        started_at, failure = datetime.now(UTC), None
        log.info("%s: started", job.dataset)
        try:
            job.run(spark, settings, date_range)
        except Exception as error:
            error.add_note(f"in the daily job {job.dataset}")
            failures.append(failure := error)
        _record_job_run(spark, settings, job, started_at, failure)
    if failures:
        raise ExceptionGroup("daily jobs failed", failures)
    return union_by_name(*(job.summary(spark, settings) for job in jobs))


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both daily jobs once and return their row, document and user counts and date ranges."""
    return run_daily_jobs(spark, one_off_settings(spark, data_dir))


def _record_job_run(
    spark: SparkSession,
    settings: Settings,
    job: DailyJob,
    started_at: datetime,
    failure: Exception | None,
) -> None:
    run = JobRun(
        dataset=job.dataset,
        started_at=started_at.isoformat(),
        ended_at=datetime.now(UTC).isoformat(),
        outcome="failed" if failure else "succeeded",
        error=f"{type(failure).__name__}: {failure}" if failure else None,
    )
    log.log(
        logging.ERROR if failure else logging.INFO, "%s: %s", job.dataset, run.outcome
    )
    path = (
        f"{settings.output_dir}/runs/{started_at:%Y%m%dT%H%M%S.%f}-{job.dataset}.json"
    )
    Storage(spark, path).write_text(path, json.dumps(asdict(run)) + "\n")
