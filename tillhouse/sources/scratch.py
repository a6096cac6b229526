"""Scratch space for intermediate results, on shared storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import HadoopFileSystem, literal_path


def new_scratch_path(spark: SparkSession) -> str:
    """The path of a folder that nobody else uses, inside the one that ``spark.checkpoint.dir`` names.

    Only a session that runs on a single machine may leave that unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tillhouse-{uuid.uuid4().hex}"


class Scratch:
    """Materializes intermediate results as Parquet to truncate lineage and survive executor loss.

    As a context manager, it deletes its folder on exit. A job that returns a DataFrame backed by saved data
    should skip the ``with`` block; the folder is then deleted when the application ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._own_folder = new_scratch_path(spark)
        self._files = HadoopFileSystem(spark, self._own_folder)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        folder = self._files.path(self._own_folder)
        self._files.system.delete(folder, True)
        self._files.system.cancelDeleteOnExit(folder)

    def save(
        self, df: DataFrame, partition_by: str | None = None, **options: object
    ) -> DataFrame:
        """Materialize the DataFrame and read it back from storage, giving Spark accurate size statistics."""
        path = f"{self._own_folder}/{uuid.uuid4().hex}"
        df.write.options(**options).parquet(path, partitionBy=partition_by)
        self._files.system.deleteOnExit(self._files.path(self._own_folder))
        return self.spark.read.schema(df.schema).parquet(literal_path(path))
