import os

import pytest
from pyspark.sql import SparkSession

DOCS = "doc_id long, text string, lang string, source string, score string, rule string, found string, id long, n long"


@pytest.fixture(scope="session")
def spark():
    os.environ["PYTHONPATH"] = os.pathsep.join([os.getcwd(), os.environ.get("PYTHONPATH", "")])
    session = (
        SparkSession.builder.master("local[8]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def make_docs(spark):
    """A table of documents with columns whose names the operators use themselves."""
    return lambda rows, lang="en": spark.createDataFrame([(i, text, lang, None, "x", None, "y", None, 3) for i, text in rows], DOCS)
