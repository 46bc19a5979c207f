"""Merging the newest observed metrics into a stored catalogue table.

The catalogue is kept as versions (see ``cinelytics.sources.versions``): the
merge reads the newest version and writes the merged catalogue as the next
one, so the update is in place for every reader and the previous catalogue
is never deleted or overwritten while it is being read.  Running the merge
again gives the same table, since each metric is the latest non-null
observation either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelytics.operators.snapshots import latest_film_metrics
from cinelytics.sources.versions import read_latest, write_version


def merge_latest_metrics(spark: SparkSession, catalogue_path: str, snapshots: DataFrame) -> str:
    """Upsert the latest rating, reviews and popularity into the catalogue at ``catalogue_path``.

    Films without snapshots keep their values; snapshots of unknown films are
    ignored.  Returns the folder of the new catalogue version.
    """
    catalogue = read_latest(spark, catalogue_path)
    merged = latest_film_metrics(catalogue, snapshots)
    return write_version(merged, catalogue_path)
