"""The tuned factorisation parameters as a one-row JSON file.

Saving writes a complete new version and then switches to it (see ``versioned``).
Loading returns the defaults only when no file exists; a file that exists but does
not parse raises instead of silently falling back.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfmark.operators.factorisation import AlsParams
from shelfmark.sinks.versioned import committed_versions, read_current, write_version

PARAM_SCHEMA = "rank int, iterations int, reg double"


def save_parameters(spark: SparkSession, path: str, params: AlsParams) -> str:
    df = spark.createDataFrame([(params.rank, params.iterations, float(params.reg))], PARAM_SCHEMA)
    return write_version(df.coalesce(1), path, file_format="json")


def load_parameters(spark: SparkSession, path: str, defaults: AlsParams = AlsParams()) -> AlsParams:
    if not committed_versions(spark, path):
        return defaults
    rows = read_current(spark, path, file_format="json", schema=PARAM_SCHEMA,
                        options={"mode": "FAILFAST"}).collect()
    if len(rows) != 1 or any(v is None for v in rows[0]):
        raise ValueError(f"malformed parameter file under {path}")
    return AlsParams(rank=rows[0]["rank"], iterations=rows[0]["iterations"], reg=rows[0]["reg"])
