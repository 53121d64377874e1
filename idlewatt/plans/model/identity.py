"""Entity resolution for sites that appear under multiple facility ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lower, trim, zeroifnull

from idlewatt.operators.components import connected_components
from idlewatt.operators.joins import lookup_join
from idlewatt.session import materialize


def group_facilities_by_shared_name(raw_rows: DataFrame) -> DataFrame:
    """Group facilities that have ever shared a name, directly or transitively.

    Names are trimmed and lowercased, and empty names create no edges. Each facility is linked to
    the minimum facility id with the same name, which avoids generating an edge for every pair.
    """
    facility_names = materialize(
        raw_rows.where(isnotnull("facility"))
        .select("facility", "facility_name")
        .distinct()
        .select("facility", lower(trim("facility_name")).alias("name"))
    )
    non_empty_names = facility_names.where(col("name") != "")
    min_id_by_name = non_empty_names.groupBy("name").agg(
        F.min("facility").alias("anchor")
    )
    edges = lookup_join(non_empty_names, min_id_by_name, ["name"], "inner")
    components = connected_components(edges, "facility", "anchor").toDF(
        "facility", "site_id"
    )

    sites = (
        facility_names.select("facility")
        .distinct()
        .join(components, "facility", "left")
        .withColumn("site_id", coalesce("site_id", "facility"))
    )
    return lookup_join(
        sites, components.groupBy("site_id").count(), ["site_id"]
    ).select("facility", "site_id", (zeroifnull("count") + 1).alias("group_size"))
