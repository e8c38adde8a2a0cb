"""An in-memory test catalog with MERGE INTO support."""

from __future__ import annotations

import shutil
import subprocess
from pathlib import Path

import pyspark
import pytest
from pyspark.sql import SparkSession


def register_memory_catalog(spark: SparkSession, build_dir: Path) -> str:
    """Compile `MemoryCatalog.java`, add it to the session, and return a namespace in it."""
    if not shutil.which("javac"):
        pytest.skip("The catalog for tests needs a Java compiler.")
    source_path = Path(__file__).with_name("MemoryCatalog.java")
    jar_path = build_dir / "memory-catalog.jar"
    spark_jars = Path(pyspark.__file__).parent / "jars" / "*"
    classes_dir = build_dir / "classes"
    subprocess.run(
        ["javac", "-proc:none", "-cp", spark_jars, "-d", classes_dir, source_path],
        check=True,
    )
    subprocess.run(["jar", "cf", jar_path, "-C", classes_dir, "."], check=True)
    spark.sql(f"ADD JAR '{jar_path}'")
    spark.conf.set("spark.sql.catalog.memory", "MemoryCatalog")
    return "memory.erp"
