"""Feature drift relative to a model's training period."""

from pyspark.sql import DataFrame

from signalyard.functions.columns import aliased_columns
from signalyard.operators.ordered import with_prefix_sum
from signalyard.storage.scratch import materialize

# Monotonically non-decreasing in the value. Values are rounded, so each bucket has bounded cardinality.
_VALUE_BUCKET = "floor(signum(value) * log1p(least(abs(value), 1e300)) * 1024)"


def compute_feature_drift(windows: DataFrame, recent_condition: str) -> DataFrame:
    """Return each feature's count and mean for the baseline and for the windows matching ``recent_condition``.

    ``drift`` is the Kolmogorov-Smirnov statistic, the maximum difference between the two empirical CDFs, on values
    rounded to nine decimals. It is null if either period is empty. Equal values are aggregated before sorting.
    """
    values = windows.selectExpr(
        f"{recent_condition} AS is_recent", "posexplode(features) AS (place, exact)"
    )
    periods = {"baseline": "NOT is_recent", "recent": "is_recent"}
    value_counts = materialize(
        values.groupBy(
            *aliased_columns(feature_no="place + 1", value="round(exact, 9)")
        ).agg(
            *aliased_columns(
                **{
                    period: f"count_if({condition})"
                    for period, condition in periods.items()
                }
            ),
            *aliased_columns(
                **{
                    f"{period}_sum": f"sum(IF({condition}, exact, NULL))"
                    for period, condition in periods.items()
                }
            ),
        )
    )
    totals = value_counts.groupBy("feature_no").agg(
        *aliased_columns(
            **{f"{period}_windows": f"sum({period})" for period in periods}
        ),
        *aliased_columns(
            **{
                f"{period}_mean": f"try_divide(sum({period}_sum), sum({period}))"
                for period in periods
            }
        ),
    )
    for period in periods:
        value_counts = with_prefix_sum(
            value_counts,
            ["feature_no"],
            ["value"],
            _VALUE_BUCKET,
            period,
            f"{period}_below",
        )
    cdf_diff_sql = " - ".join(
        f"try_divide({period}_below + {period}, {period}_windows)" for period in periods
    )
    return (
        value_counts.join(totals, "feature_no")
        .groupBy(*totals.columns)
        .agg(*aliased_columns(drift=f"max(abs({cdf_diff_sql}))"))
    )
