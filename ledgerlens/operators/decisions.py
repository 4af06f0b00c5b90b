"""Whether vote orders kept to the rules in force, next to what their daemon answered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import parse_json, payload_accepted
from ledgerlens.operators.joins import asof_join_rulesets
from ledgerlens.operators.summaries import answered_orders

RULES_PAYLOAD = (
    "rulesets array<struct<name: string, rules: array<struct<"
    "rule: string, mode: string, min: double, max: double, authors: array<string>>>>>"
)
ORDER_PAYLOAD = "rulesetName string, author string, weight double"


def _payload(json_str: str, schema: str) -> Column:
    """The payload as a struct; null where the text is not exactly one JSON value."""
    return F.when(parse_json(json_str).isNotNull(), F.from_json(json_str, schema))


def breaks_weight(rule: Column, weight: Column) -> Column:
    """Whether a vote's weight has the wrong sign or size for a weight rule; missing values break nothing."""
    wrong_sign = ((rule["mode"] == "upvote") & (weight < 0)) | ((rule["mode"] == "downvote") & (weight > 0))
    wrong_size = (F.abs(weight) < rule["min"]) | (F.abs(weight) > rule["max"])
    return F.coalesce((rule["rule"] == "weight") & (wrong_sign | wrong_size), F.lit(False))


def breaks_author(rule: Column, author: Column) -> Column:
    """Whether an authors rule shuts out the voted author; missing values break nothing."""
    listed = F.exists(rule["authors"], lambda name: name.eqNullSafe(author))
    shut_out = ((rule["mode"] == "allow") & ~listed) | ((rule["mode"] == "deny") & listed)
    return F.coalesce((rule["rule"] == "authors") & author.isNotNull() & shut_out, F.lit(False))


def audit_daemon_decisions(ops: DataFrame) -> DataFrame:
    """Per vote order: the rules in force, what they say about it, and the daemon's answer.

    ``verdict`` is ``no_rules``, ``unknown_ruleset``, ``weight``, ``author`` or
    ``allowed``, the first that applies; ``accepted`` is null for an order
    without an answer.  Orders that are ``accepted`` without being ``allowed``,
    or the reverse, deserve a look.  Each order counts once however often it
    is stored.
    """
    once = ops.dropDuplicates(["id"])
    answered = answered_orders(once, payload_accepted("json_str"))
    orders = answered.select("id", "delegator", "voter", "moment", "json_str", F.col("answer").alias("accepted"))
    ruled = asof_join_rulesets(orders, once).select(
        "id",
        "delegator",
        "voter",
        "ruleset_id",
        "accepted",
        _payload("json_str", ORDER_PAYLOAD).alias("order"),
        _payload("ruleset_json", RULES_PAYLOAD)["rulesets"].alias("rulesets"),
    )
    named = F.filter("rulesets", lambda ruleset: ruleset["name"] == F.col("order.rulesetName"))
    found = ruled.withColumn("named", F.get(named, F.lit(0)))
    rules = F.col("named.rules")
    verdict = (
        F.when(F.coalesce(F.size("rulesets"), F.lit(0)) <= 0, "no_rules")
        .when(F.col("named").isNull(), "unknown_ruleset")
        .when(F.exists(rules, lambda rule: breaks_weight(rule, F.col("order.weight"))), "weight")
        .when(F.exists(rules, lambda rule: breaks_author(rule, F.col("order.author"))), "author")
        .otherwise("allowed")
    )
    return found.select("id", "delegator", "voter", "ruleset_id", verdict.alias("verdict"), "accepted")


def votes_by_author(ops: DataFrame) -> DataFrame:
    """Per delegator and author: accepted vote orders, their voters, and the voting weight spent up and down.

    ``own_votes`` are orders in which voters sent the delegator's votes to
    themselves.  Orders without a text author or a numeric weight are left out.
    """
    answered = answered_orders(ops.dropDuplicates(["id"]), payload_accepted("json_str")).where("answer")
    payload = parse_json("json_str")
    author, weight = (F.try_variant_get(payload, f"$.{name}", "variant") for name in ("author", "weight"))
    is_number = F.schema_of_variant(weight).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    votes = answered.select(
        "delegator",
        "voter",
        F.when(F.schema_of_variant(author) == "STRING", F.try_variant_get(author, "$", "string")).alias("author"),
        F.when(is_number, F.try_variant_get(weight, "$", "double")).alias("weight"),
    ).where("author is not null and weight is not null")
    return votes.groupBy("delegator", "author").agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_distinct("voter").alias("voters"),
        F.count_if(F.col("voter") == F.col("author")).alias("own_votes"),
        F.sum(F.greatest("weight", F.lit(0.0))).alias("upvote_weight"),
        F.sum(F.greatest(-F.col("weight"), F.lit(0.0))).alias("downvote_weight"),
    )
