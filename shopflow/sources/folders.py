"""Folders on any file system that Spark can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path in its form."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder."""
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def numbered(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers ``n`` of the folders ``<path>/<name>=<n>``, rising."""
    fs, hadoop_path = file_system(spark, path)
    found = [status.getPath().getName() for status in fs.listStatus(hadoop_path)] if fs.exists(hadoop_path) else []
    return sorted(int(folder.removeprefix(f"{name}=")) for folder in found if folder.startswith(f"{name}="))


def write_whole(rows: DataFrame, folder: str, partitions: tuple[str, ...] = ()) -> None:
    """Append to a folder that :func:`is_whole` once the write has ended."""
    writer = rows.write.mode("append").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.partitionBy(*partitions).parquet(folder) if partitions else writer.parquet(folder)


def is_whole(spark: SparkSession, folder: str) -> bool:
    fs, mark = file_system(spark, f"{folder}/_SUCCESS")
    return fs.exists(mark)
