"""Persist fitted scaling parameters as JSON, so that new records can be scaled consistently."""

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from sigsieve.operators.scaling import Scaling
from sigsieve.sources import files

SCALING_FILE = "scaling.json"


def write_scaling(spark: SparkSession, scaling: Scaling, path: str) -> None:
    files.write_text(spark, path, json.dumps(asdict(scaling)))


def read_scaling(spark: SparkSession, path: str) -> Scaling:
    stats = json.loads(files.read_text(spark, path))
    return Scaling(tuple(stats["means"]), tuple(stats["stds"]))
