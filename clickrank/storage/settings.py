"""Validation that a job's settings match those its stored counts were built with."""

import hashlib

from pyspark.sql import SparkSession

from clickrank.storage.files import FileSystemClient


def require_unchanged(
    spark: SparkSession, output_folder: str, **settings: object
) -> None:
    """Save ``settings`` on a job's first run. Raise if a later run changes them, since it would misread the state."""
    fs = FileSystemClient(spark)
    settings_folder = f"{output_folder}/_settings"
    text = "".join(f"{name} = {value}\n" for name, value in settings.items())
    file_name = f"{hashlib.sha256(text.encode()).hexdigest()[:16]}.txt"
    existing = fs.names(settings_folder)
    if not existing:
        fs.write_text(f"{settings_folder}/{file_name}", text)
    elif existing != [file_name]:
        raise ValueError(
            f"this job was started with the settings in {settings_folder}/{existing[0]}; use a new output folder"
        )
