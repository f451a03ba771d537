"""Broadcasting tokenizer vocabulary files to executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
_MAX_FILE_BYTES = 64 << 20


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast the file at ``path``, falling back to ``default_name`` in ``$TOKENIZER_DIR``.

    The file is read on the driver, so executors do not need a local copy.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Pass the path of a vocabulary file, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    file = Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    if file.stat().st_size > _MAX_FILE_BYTES:
        raise ValueError(f"{file} is too large for a vocabulary")
    return spark.sparkContext.broadcast(file.read_bytes())
