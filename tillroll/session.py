"""Session helpers: shared working folders for lineage cuts, staging and streams."""

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage, stage writes or keep stream checkpoints put
    their files under this folder, which every executor can reach.  The
    caller's cluster configuration names it; it is never invented here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for this session")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext`` checkpoints at the configured shared folder."""
    path = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tillroll/{name}-{uuid.uuid4().hex[:12]}"


def scale_settings(input_bytes: int, partition_bytes: int = 128 << 20) -> dict:
    """Session settings sized for an input of ``input_bytes``.

    Shuffle partitions start at one per ``partition_bytes`` of input (at
    least 200), and adaptive execution coalesces small ones, splits skewed
    join partitions and re-plans joins from runtime sizes; file splits are
    ``partition_bytes`` so a scan task's input fits comfortably in executor
    memory.
    """
    partitions = max(200, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def input_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under ``path`` on its file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(hpath).getLength())


def apply_scale_settings(spark: SparkSession, path: str, partition_bytes: int = 128 << 20) -> dict:
    """Size the session for the data under ``path`` (see ``scale_settings``)."""
    settings = scale_settings(input_bytes(spark, path), partition_bytes)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
