"""Public vocabulary files, read once on the driver and sent to the tasks."""

from __future__ import annotations

import os

from pyspark import Broadcast
from pyspark.sql import SparkSession


def load_vocabulary(spark: SparkSession, name: str, folder: str | None = None) -> Broadcast[bytes]:
    """The bytes of a vocabulary file (a few MB at most) as a broadcast value.

    ``folder`` defaults to the environment variable ``TOKENIZER_DIR``. Only the
    driver needs the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return spark.sparkContext.broadcast(file.read())
