"""Spark session setup. These settings are for tuning only and do not affect job results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # Long-running streams checkpoint intermediate results in every batch; let Spark clean them up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the INT96 default, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Parsing a megabyte of compressed JSON costs far more than opening a file.
    "spark.sql.files.openCostInBytes": "1m",
    # One account's rows compress to a few bytes each, so the default would detect skew very late.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with log level WARN, preserving the cluster's SQL settings."""
    conf = SparkConf().setAll(list({**_STARTUP_CONF, **(settings or {})}.items()))
    spark = SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
    for name, value in get_unset_defaults(spark, _SQL_DEFAULTS).items():
        spark.conf.set(name, value)
    spark.sparkContext.setLogLevel("WARN")
    return spark


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``defaults`` that are not explicitly set on the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
