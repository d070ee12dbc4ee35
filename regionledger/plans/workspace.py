"""Where jobs put their outputs when the caller does not name a folder.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``
(every executor and the driver can reach it).  A job's result has one folder per
input, replaced by the next run; intermediate tables get a new folder each time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TYPE_CHECKING, TypeVar

from pyspark.sql import SparkSession

if TYPE_CHECKING:
    from regionledger.operators import LineLayout

T = TypeVar("T")


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when none is configured."""
    base = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the driver and all executors")
    return base.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty output folder for one run of ``job``."""
    return f"{shared_dir(spark)}/regionledger/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, input_dir: str) -> str:
    """The output folder of ``job`` for one input; running the job again replaces what is there."""
    name = uuid.uuid5(uuid.NAMESPACE_URL, input_dir.rstrip("/")).hex
    return f"{shared_dir(spark)}/regionledger/{job}/{name}"


def run_per_source(job: Callable[[LineLayout], T]) -> dict[str, T]:
    """Run ``job`` for every fact source, submitting the three Spark jobs side by side.

    The sources are independent, so their jobs share the cluster instead of
    queueing behind each other; a failure in any source is raised.
    """
    from regionledger.operators import LAYOUTS

    with ThreadPoolExecutor(max_workers=len(LAYOUTS)) as pool:
        futures = {layout.source: pool.submit(job, layout) for layout in LAYOUTS}
        return {source: future.result() for source, future in futures.items()}
