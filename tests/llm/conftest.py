import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="text-tests-")
    return (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: NULLs, empty and repeated texts, a very long one, a repeated id, and clashing column names."""
    long = " ".join(f"word{i % 997} and{i}" for i in range(20_000))
    texts = [None, "", " \n\t ", "one", "same text here", "same text here", long, long + " end", "Ünïcödé 🙂 日本"]
    rows = [(i, t, "en" if i % 2 else None, "s", 1) for i, t in enumerate(texts)] + [(3, "one", "xx", None, None), (None, "one", "en", "s", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality string, batch int")
