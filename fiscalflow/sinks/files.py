"""Small text files on the file system that Spark reads and writes, whichever it is."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _place(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write a new file; false if there is one already. On HDFS only one of several writers succeeds."""
    system, place = _place(spark, path)
    try:
        stream = system.create(place, False)
    except Py4JJavaError as error:
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    return True


def read_file(spark: SparkSession, path: str) -> str:
    system, place = _place(spark, path)
    stream = system.open(place)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def file_age(spark: SparkSession, path: str) -> float:
    """Seconds since a file was written."""
    system, place = _place(spark, path)
    return spark._jvm.java.lang.System.currentTimeMillis() / 1000 - system.getFileStatus(place).getModificationTime() / 1000


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies in a folder; none if there is no such folder."""
    system, place = _place(spark, folder)
    return sorted(found.getPath().getName() for found in system.listStatus(place)) if system.exists(place) else []
