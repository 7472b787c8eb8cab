"""Data quality audits of visits, order lines and stored facts: data that reports miss, drop or cannot store."""

from collections.abc import Mapping
from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storetally.functions.clock import (
    DEFAULT_ZONE,
    to_local_epoch_seconds,
    make_hour_index,
)
from storetally.functions.measures import (
    MONEY_TYPE,
    line_net,
    percent_or_zero,
    sum_measures,
)
from storetally.functions.text import is_non_empty
from storetally.operators.attribution import lookup_product
from storetally.operators.joins import lookup_join, stack
from storetally.operators.visits import count_visits, deduplicate_visits
from storetally.runtime import materialize
from storetally.schemas import BRAND_DAY_KEY, PATH, ATTRIBUTION_TAGS

# Column widths of the serving tables in characters, and the length of the path prefix used in their keys.
MAX_PAGE_TYPE_LENGTH = 100
MAX_PATH_LENGTH = 500
MAX_TAG_LENGTH = 255
PATH_KEY_LENGTH = 200
# The daily serving tables store percentages as DECIMAL(7,4), so values must be below this limit.
PERCENT_LIMIT = 1000


def find_serving_limit_violations(visits: DataFrame) -> DataFrame:
    """Count visits that would violate serving table limits or cause key collisions, per brand-day and rule."""
    rules = {
        "empty_path": F.col(PATH) == "",
        "long_path": F.length(PATH) > MAX_PATH_LENGTH,
        "long_page_type": F.length("landing_page_type") > MAX_PAGE_TYPE_LENGTH,
        "long_tag": F.greatest(*map(F.length, ATTRIBUTION_TAGS)) > MAX_TAG_LENGTH,
    }
    is_candidate = F.greatest(*rules, F.length(PATH) >= PATH_KEY_LENGTH)
    candidates = materialize(
        count_visits(
            visits.withColumns(rules).where(is_candidate), "date", PATH, *rules
        ).withColumn("stored_key", F.left(PATH, F.lit(PATH_KEY_LENGTH)))
    )
    serving_key = [*BRAND_DAY_KEY, "stored_key"]
    collisions = candidates.groupBy(*serving_key).agg(
        (F.min(PATH) != F.max(PATH)).alias("path_prefix_clash")
    )
    return (
        lookup_join(candidates, collisions, serving_key, "left")
        .withColumn(
            "rule",
            _explode_violated_rules(
                {rule: F.col(rule) for rule in (*rules, "path_prefix_clash")}
            ),
        )
        .groupBy(*BRAND_DAY_KEY, "rule")
        .agg(*sum_measures("sessions"), F.count_distinct(PATH).alias("paths"))
    )


def find_report_limit_violations(
    by_path: DataFrame, by_campaign: DataFrame
) -> DataFrame:
    """Count daily report rows that strictly typed serving tables would reject, per brand-day, report and rule.

    The conversion rate overflows when all of a best seller's orders are attributed to a low-traffic path. The campaign
    table's primary key includes the product and the referrer, so neither can be null.
    """
    report_rows = stack(
        by_path.withColumn("report", F.lit("path")),
        by_campaign.withColumn("report", F.lit("campaign")),
    )
    is_campaign = F.col("report") == "campaign"
    rules = {
        "rate_overflow": F.greatest("add_to_cart_rate_pct", "conversion_rate_pct")
        >= PERCENT_LIMIT,
        "no_product": is_campaign & F.col("product_id").isNull(),
        "no_referrer": is_campaign & F.col("referrer_name").isNull(),
    }
    return (
        report_rows.withColumn("rule", _explode_violated_rules(rules))
        .groupBy(*BRAND_DAY_KEY, "report", "rule")
        .agg(F.count("*").alias("row_count"), *sum_measures("sessions"))
    )


def _explode_violated_rules(rules: Mapping[str, Column]) -> Column:
    return F.explode(
        F.array_compact(
            F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
        )
    )


def find_stale_product_facts(facts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count stored facts whose product differs from the current mapping, per brand-day and ``finding``.

    Daily reports look up products in the current mapping, so they disagree with the facts on these rows.
    """
    stored = facts.groupBy(
        *BRAND_DAY_KEY,
        PATH,
        F.col("product_id").alias("stored_id"),
        F.col("product_title").alias("stored_title"),
    ).agg(F.count("*").alias("row_count"), *sum_measures("sessions"))
    stored_id = F.col("stored_id")
    current_id = F.col("product_id")
    finding = (
        F.when(current_id.isNull(), F.when(stored_id.isNotNull(), "path_unknown"))
        .when(stored_id.isNull(), "unattributed")
        .when(stored_id != current_id, "other_product")
        .when(~F.col("stored_title").eqNullSafe(F.col("product_title")), "other_title")
    )
    return (
        lookup_product(stored, mapping, "product_id", "product_title")
        .groupBy(*BRAND_DAY_KEY, finding.alias("finding"))
        .agg(*sum_measures("row_count", "sessions"))
        .where(F.col("finding").isNotNull())
    )


def reconcile_snapshot(snapshot: DataFrame, visits: DataFrame) -> DataFrame:
    """Compare the snapshot's sessions with the raw visits by path, and summarize the differences per brand-day."""
    stored = snapshot.select(
        *BRAND_DAY_KEY, PATH, F.zeroifnull("sessions").alias("stored_sessions")
    )
    actual = count_visits(
        visits.where(is_non_empty(PATH)), "date", PATH
    ).withColumnRenamed("sessions", "actual_sessions")
    session_aggs = sum_measures("stored_sessions", "actual_sessions")
    session_diff = F.col("stored_sessions") - F.col("actual_sessions")
    return (
        stack(stored, actual)
        .groupBy(*BRAND_DAY_KEY, PATH)
        .agg((F.count("stored_sessions") > 0).alias("stored"), *session_aggs)
        .groupBy(*BRAND_DAY_KEY)
        .agg(
            F.bool_or("stored").alias("stored"),
            *session_aggs,
            F.count_if(session_diff < 0).alias("paths_under"),
            F.count_if(session_diff > 0).alias("paths_over"),
            F.sum(F.abs(session_diff)).alias("absolute_gap"),
        )
    )


def count_visits_missed_by_last_run(
    visits: DataFrame, last_run: time = time(23), zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Count the visits of each brand-day that started or arrived after that day's last hourly run."""
    cutoff_seconds = (
        make_hour_index("date", F.lit(last_run.hour)) * 3600
        + last_run.minute * 60
        + last_run.second
    )
    just_before_arrival = F.col("received_at") - F.expr("INTERVAL 1 MICROSECOND")
    timing = (
        F.when(
            to_local_epoch_seconds("started_at", zone) >= cutoff_seconds, "after_run"
        )
        .when(
            to_local_epoch_seconds(just_before_arrival, zone) >= cutoff_seconds,
            "arrived_late",
        )
        .otherwise("seen")
    )
    return (
        deduplicate_visits(visits, "date", timing.alias("timing"), "received_at")
        .groupBy(*BRAND_DAY_KEY)
        .agg(
            F.count("*").alias("sessions"),
            *(
                F.count_if(F.col("timing") == name).alias(name)
                for name in ("seen", "after_run", "arrived_late")
            ),
            percent_or_zero(F.count_if(F.col("timing") != "seen"), F.count("*")).alias(
                "missed_pct"
            ),
            F.max("received_at").alias("settled_at"),
        )
    )


def summarize_order_line_validation(validated_lines: DataFrame) -> DataFrame:
    """Return line, duplicate and return counts and net sales per brand and validation ``verdict``."""
    copies = F.col("copies")
    return (
        validated_lines.groupBy(*validated_lines.columns)
        .agg(F.count("*").alias("copies"), F.sum(line_net()).alias("net"))
        .groupBy("brand", "verdict")
        .agg(
            F.sum(copies).alias("line_count"),
            F.sum(copies - 1).alias("repeated_lines"),
            F.sum(F.when(F.col("line_item_quantity") < 0, copies).otherwise(0)).alias(
                "return_lines"
            ),
            F.sum("net").cast(MONEY_TYPE).alias("total_sales"),
        )
    )
