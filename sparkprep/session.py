"""Session helpers: a local session for development and the checkpoint folder rule.

On a cluster the session comes from the launcher; these helpers only fill in
settings that are missing, so a cluster's own configuration always wins.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall-clock timestamps and adaptive execution
# (runtime coalescing of small shuffles and splitting of skewed join partitions).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Python workers run in parallel already; one BLAS thread each avoids oversubscription.
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "sparkprep") -> SparkSession:
    """A local session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage.

    A cluster names it in ``spark.checkpoint.dir``; only when that is unset (a local
    run or a test) is a fresh folder of this process's own chosen.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="sparkprep-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a later step must see exactly the same rows twice (for instance a
    random draw that is joined back), so a lost executor cannot change them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables.

    Below ``spark.sparkprep.output.dir`` when the session names one, else below the shared
    checkpoint folder.  Every call gets a new folder, so runs never overwrite each other.
    """
    base = spark.conf.get("spark.sparkprep.output.dir", None) or os.path.join(checkpoint_dir(spark), "outputs")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")


ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_arrow_batches(spark: SparkSession, max_bytes: int = 64 * 1024 * 1024) -> None:
    """Keep Arrow batches sent to Python workers under ``max_bytes``.

    Jobs that pass whole files (images, uploads) through ``mapInPandas`` would otherwise
    send up to 10,000 files per batch.  A smaller limit already set by the session is kept.
    """
    current = spark.conf.get(ARROW_BATCH_BYTES, None)
    try:
        value = int(str(current).lower().rstrip("b")) if current else None
    except ValueError:
        value = None
    if value is None or value > max_bytes:
        spark.conf.set(ARROW_BATCH_BYTES, str(max_bytes))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition rows ahead of CPU-heavy per-row Python work (image steps, file
    parsing) so every core gets a share.  A scan of a few large files has only a few
    splits, and adaptive execution would merge small shuffle outputs back together;
    an explicit partition count keeps the work spread."""
    spark = df.sparkSession
    n = 2 * max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.repartition(n, *keys)
