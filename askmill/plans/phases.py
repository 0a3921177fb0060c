"""Run the five pipeline jobs in order into one output directory, with resume support."""

from collections.abc import Callable, Collection
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, zeroifnull

from askmill.plans import classification, exploration, ingest, regression, topics
from askmill.plans.forum import Forum
from askmill.runtime import run_concurrently, log
from askmill.settings import CLASSES
from askmill.sources import folders
from askmill.sources.corpus import CORPUS_NAME
from askmill.sources.exports import CONFIRMED, MISSING, export_path, export_row_counts
from askmill.sources.tables import create_small_table


class Job(NamedTuple):
    """``run(forum, sample)`` writes ``outputs``; ``sample`` is the classifier's sample size."""

    run: Callable[[Forum, int | None], object]
    outputs: tuple[str, ...]


def _classify(forum: Forum, sample: int | None) -> None:
    classification.classify(forum, None if sample is None else sample // len(CLASSES))


JOBS = {
    CORPUS_NAME: Job(lambda forum, _: ingest.clean(forum), (CORPUS_NAME,)),
    "run_exploration": Job(
        lambda forum, _: exploration.explore(forum), exploration.EXPORTS
    ),
    "run_classification": Job(_classify, classification.EXPORTS),
    "run_regression": Job(
        lambda forum, _: regression.regress(forum), regression.EXPORTS
    ),
    "run_topics": Job(lambda forum, _: topics.discover_topics(forum), topics.EXPORTS),
}

# These jobs can run concurrently: they only read the corpus, and their many short passes leave
# cores idle. The topic job is excluded because it exports model training times.
CONCURRENT_JOBS = ("run_exploration", "run_classification", "run_regression")

_STARTED = "begun"
_FINISHED = "finished"


class ProgressTracker:
    """Track job progress across pipeline runs in an output directory.

    State is an append-only set of empty marker files named ``_progress/<run_id>.<job>.<event>``.
    """

    def __init__(self, forum: Forum) -> None:
        self._forum = forum
        self._folder = f"{forum.output_dir}/_progress"

    def begin_start(self) -> int:
        """Register a new run and return its sequential ID, starting at 1."""
        run_id = 1 + max((run_id for run_id, _, _ in self._events()), default=0)
        self.record(run_id, "start", _STARTED)
        return run_id

    def record(self, run_id: int, job: str, event: str) -> None:
        folders.touch(self._forum.spark, f"{self._folder}/{run_id:06d}.{job}.{event}")

    def finished_by(self, job: str) -> int | None:
        """Return the ID of the latest run that finished ``job``.

        Returns None if it never finished, or if it or the corpus job has since been restarted.
        """
        events = self._events()
        finished = [r for r, name, event in events if (name, event) == (job, _FINISHED)]
        started = [
            r
            for r, name, event in events
            if name in (job, CORPUS_NAME) and event == _STARTED
        ]
        return max(finished) if finished and max(finished) >= max(started) else None

    def has_output(self, name: str) -> bool:
        forum = self._forum
        path = (
            forum.corpus_path
            if name == CORPUS_NAME
            else export_path(forum.output_dir, name)
        )
        return folders.is_complete(forum.spark, path)

    def is_done(self, job: str) -> bool:
        return self.finished_by(job) is not None and all(
            map(self.has_output, JOBS[job].outputs)
        )

    def _events(self) -> list[tuple[int, str, str]]:
        file_names = folders.list_names(self._forum.spark, self._folder)
        fields = (name.split(".") for name in file_names if name[0].isdigit())
        return [(int(run_id), job, event) for run_id, job, event in fields]


def run_jobs(
    forum: Forum,
    jobs: Collection[str] = tuple(JOBS),
    sample: int | None = None,
    redo: bool = False,
    overlap: bool = False,
) -> None:
    """Run ``jobs`` in pipeline order as one run, skipping completed jobs unless ``redo`` is set.

    The first failure aborts the run and its error propagates. Downstream jobs require a complete
    corpus. With ``overlap``, the :data:`CONCURRENT_JOBS` run concurrently, and if one of them fails
    the others still finish.
    """
    if unknown := set(jobs) - set(JOBS):
        raise ValueError(f"Unknown jobs: {', '.join(sorted(unknown))}")
    progress = ProgressTracker(forum)
    run_id = progress.begin_start()

    def run_job(name: str) -> None:
        if progress.is_done(name) and not redo:
            log.info("job %s: kept from start %d", name, progress.finished_by(name))
            return
        log.info("job %s: running", name)
        progress.record(run_id, name, _STARTED)
        JOBS[name].run(forum, sample)
        progress.record(run_id, name, _FINISHED)

    selected = (name for name in JOBS if name in jobs)
    for is_concurrent, names in groupby(
        selected, lambda name: overlap and name in CONCURRENT_JOBS
    ):
        if is_concurrent:
            run_concurrently(forum.spark, [partial(run_job, name) for name in names])
        else:
            for name in names:
                run_job(name)


def output_manifest(forum: Forum) -> DataFrame:
    """Return each job output's status, row count and the ID of the run that wrote it."""
    spark = forum.spark
    progress = ProgressTracker(forum)
    outputs = []
    for job in JOBS:
        run_id = progress.finished_by(job)
        for name in JOBS[job].outputs:
            is_complete = run_id is not None and progress.has_output(name)
            state = (CONFIRMED, run_id) if is_complete else (MISSING, None)
            outputs.append((name, job, *state))
    confirmed = [name for name, _, status, _ in outputs if status == CONFIRMED]

    corpus_rows = (
        [(CORPUS_NAME, forum.stored_corpus().count())]
        if CORPUS_NAME in confirmed
        else []
    )
    counts = create_small_table(spark, corpus_rows, "name string, row_count bigint")
    if exports := [name for name in confirmed if name != CORPUS_NAME]:
        counts = counts.unionByName(export_row_counts(spark, forum.output_dir, exports))

    schema = "name string, job string, status string, written_by_start int"
    row_count = when(col("status") == CONFIRMED, zeroifnull("row_count"))
    manifest = create_small_table(spark, outputs, schema).join(counts, "name", "left")
    return manifest.withColumn("row_count", row_count)


def run_all_phases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Execute all five jobs across two runs and return the :func:`output_manifest`.

    The first run stops after exporting the dashboard data. The second resumes with the model jobs.
    """
    forum = Forum(spark, data_dir, output_dir)
    run_jobs(forum, [CORPUS_NAME, "run_exploration"])
    run_jobs(forum)
    return output_manifest(forum)
