"""The exploratory error report of forecast against actual, as one long table.

Every section is computed from the same aligned (wide) table, which is
written once to the checkpoint folder so the sections reuse it instead of
re-reading and re-resolving the raw feeds.  Each section's numeric columns
are unpivoted into (section, series, area_id, bucket, metric, value) rows,
so the whole report is one DataFrame a notebook can filter or pivot and a
scheduler can write as one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gridcast.operators import features, profile, stats
from gridcast.plans.checkpoint import materialize

REPORT_COLUMNS = ("section", "series", "area_id", "bucket", "metric", "value")
# columns that only order a section's rows
ORDERING = ("stat_order",)


def _long(section: str, df: DataFrame, bucket: list[str]) -> DataFrame:
    """Unpivot the numeric columns of ``df`` into metric/value rows of one section."""
    skip = {"series", "area_id", *bucket, *ORDERING}
    metrics = [f.name for f in df.schema.fields
               if f.name not in skip and isinstance(f.dataType, NumericType)]
    label = (F.concat_ws("|", *[F.col(c).cast("string") for c in bucket]) if bucket
             else F.lit(None).cast("string"))
    base = df.select("series", "area_id", label.alias("bucket"),
                     *[F.col(m).cast("double").alias(m) for m in metrics])
    out = base.unpivot(["series", "area_id", "bucket"], metrics, "metric", "value")
    return out.select(F.lit(section).alias("section"), *REPORT_COLUMNS[1:])


def fundamentals_report(wide: DataFrame) -> DataFrame:
    """Summary comparison, profiles, percentiles, rolling trend, anomalies and tests."""
    wide = materialize(wide)
    segments = features.error_segments(wide)
    zscores = features.rolling_zscore(wide)
    sections = [
        ("summary_compare", profile.summary_compare(profile.describe_stats(wide)), ["statistic"]),
        ("hourly_profile", profile.hourly_profile(wide), ["hour"]),
        ("weekday_profile", profile.weekday_profile(wide), ["dow"]),
        ("monthly_profile", profile.monthly_profile(wide), ["month"]),
        ("monthly_percentiles", profile.monthly_percentiles(wide), ["month"]),
        ("error_metrics", profile.error_metrics(wide), []),
        ("rolling_trend", features.rolling_trend(wide).select(
            "series", "area_id", "startTime", "actual_mean_7d", "actual_std_7d",
            "forecast_mean_7d", "forecast_std_7d"), ["startTime"]),
        ("anomalies", features.anomalies(zscores), ["startTime", "baseline"]),
        ("welch_ttests", stats.welch_ttests(segments), ["test", "label"]),
        ("spearman_correlations", stats.spearman_correlations(segments), ["pair", "direction", "significance"]),
    ]
    parts = []
    for name, df, bucket in sections:
        parts.append(_long(name, df, [c for c in bucket if c in df.columns]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
