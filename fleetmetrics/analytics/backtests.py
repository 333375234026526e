"""Backtests of alert rules against incident tickets confirmed by on-call engineers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetmetrics.functions.times import seconds_between
from fleetmetrics.operators.labels import with_reporter_settings
from fleetmetrics.operators.timelines import (
    Timeline,
    running_max,
    lowest,
    with_running_values,
)
from fleetmetrics.storage.scratch import materialize

_MAX_LONG = 2**63 - 1


def _expand_alert_scopes(alerts: DataFrame, reporters: DataFrame) -> DataFrame:
    """Explode each alert into process and application scopes, since a ticket can target either."""
    scope_expr = (
        "explode(array('process ' || reporter_id, 'application ' || app_id)) AS scope"
    )
    alert_key_expr = "struct(reporter_id, raw_name, start_seq) AS alert"
    enriched = with_reporter_settings(alerts, reporters, "app_id")
    return enriched.selectExpr(
        "rule_id", alert_key_expr, "fired_ts", "end_ts", scope_expr
    ).dropna()


def _true_positive_alerts(alerts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count each rule's alerts that overlap an open ticket in the same scope."""
    ticket_starts = tickets.selectExpr("scope", "from_ts AS ts", "0 AS turn", "until")
    alert_ends = alerts.selectExpr("*", "end_ts AS ts", "1 AS turn")
    sweep_events = with_running_values(
        alert_ends.unionByName(ticket_starts, allowMissingColumns=True),
        Timeline(["scope"], ["ts", "turn"]),
        {"open_until": running_max(F.col("until"))},
    )
    true_positives = sweep_events.filter("open_until > unix_micros(fired_ts)")
    return true_positives.groupBy("rule_id").agg(
        F.count_distinct("alert").alias("true_alerts")
    )


def _detected_tickets(alerts: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count the tickets each rule detected and compute its mean detection delay.

    A rule detects a ticket if, among its alerts that ended at or after the ticket opened, the
    earliest fired before the ticket closed.
    """
    rules_in_scope = materialize(alerts.select("scope", "rule_id").distinct())
    ticket_starts = tickets.join(rules_in_scope, "scope").selectExpr(
        "*", "from_ts AS ts", "0 AS turn"
    )
    alert_ends = alerts.selectExpr(
        "scope", "rule_id", "fired_ts", "end_ts AS ts", "1 AS turn"
    )
    return (
        with_running_values(
            ticket_starts.unionByName(alert_ends, allowMissingColumns=True),
            Timeline(["scope", "rule_id"], ["ts", "turn"], backwards=True),
            {"first_fired": lowest(F.col("fired_ts"))},
        )
        .filter("unix_micros(first_fired) < until")
        .withColumn("catchers", F.count("*").over(Window.partitionBy("ticket_id")))
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("tickets_caught"),
            F.count_if(F.col("catchers") == 1).alias("sole_catches"),
            F.avg(seconds_between("from_ts", "first_fired")).alias(
                "mean_delay_seconds"
            ),
        )
    )


def backtest_rules(
    alerts: DataFrame, reporters: DataFrame, rules: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Compute alert precision, ticket recall and mean detection delay for each rule.

    A confirmed ticket applies to its reporter or, if none is set, to every reporter in its
    application. An alert matches a ticket that is open at any point between the alert firing and
    ending. Matching uses a sweep line in each direction, which avoids a many-to-many join between
    the alerts and tickets of a high-volume application.
    """
    alerts = materialize(alerts)
    confirmed_tickets = tickets.filter("confirmed")
    ticket_intervals = confirmed_tickets.selectExpr(
        "ticket_id",
        "coalesce('process ' || reporter_id, 'application ' || app_id) AS scope",
        "from_ts",
        f"coalesce(unix_micros(to_ts), {_MAX_LONG}) AS until",
    ).filter("unix_micros(from_ts) < until")
    scoped_alerts = _expand_alert_scopes(alerts, reporters)
    count_cols = ["alerts", "true_alerts", "tickets_caught", "sole_catches"]
    return (
        rules.join(
            alerts.groupBy("rule_id").agg(F.count("*").alias("alerts")),
            "rule_id",
            "left",
        )
        .join(_true_positive_alerts(scoped_alerts, ticket_intervals), "rule_id", "left")
        .join(_detected_tickets(scoped_alerts, ticket_intervals), "rule_id", "left")
        .fillna(0, count_cols)
        .selectExpr(
            "rule_id",
            *count_cols,
            "try_divide(true_alerts, alerts) AS alert_precision",
            f"try_divide(tickets_caught, {confirmed_tickets.count()}) AS ticket_recall",
            "mean_delay_seconds",
        )
    )
