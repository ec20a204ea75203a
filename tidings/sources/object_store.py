"""Object-store access for zone roots given as URIs (``s3a://bucket/raw`` and the like).

Credentials and the endpoint come from the caller; nothing is hard-coded. The settings
are Hadoop options, so the same zone code runs against any file system Spark can reach.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def object_store_settings(endpoint: str | None = None, access_key: str | None = None,
                          secret_key: str | None = None, path_style: bool = True) -> dict[str, str]:
    """Hadoop settings for an S3-compatible store reached through ``s3a://`` URIs."""
    settings = {"fs.s3a.path.style.access": "true" if path_style else "false"}
    if endpoint:
        settings["fs.s3a.endpoint"] = endpoint
    if access_key:
        settings["fs.s3a.access.key"] = access_key
    if secret_key:
        settings["fs.s3a.secret.key"] = secret_key
    return settings


def apply_object_store(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set Hadoop file-system options on the session (shared by every job in it)."""
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for key, value in settings.items():
        conf.set(key, value)


def session_builder_options(settings: dict[str, str]) -> dict[str, str]:
    """The same settings as ``spark.hadoop.*`` options for ``SparkSession.builder.config``."""
    return {f"spark.hadoop.{k}": v for k, v in settings.items()}
