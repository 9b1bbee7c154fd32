"""How much manual time a customer's loads take, allowing for the tasks and the people.

Plain hours per customer mix three things: which tasks the customer's loads need,
who does them, and whether the customer makes them slow. Only the last one is a
reason to talk to the customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.effects import additive_effects
from ..sources.tables import Tables

PENALTY = 10.0


def customer_effort(t: Tables, penalty: float = PENALTY) -> DataFrame:
    """Per customer: manual credits, hours, and the factor by which their tasks take longer than others.

    The logarithm of the duration is the sum of a task, an employee and a customer
    effect. The penalty draws employees and customers with few credits towards 1.
    """
    minutes = F.col("activitycycletimeduration")
    credits = t.shipment_activity.where(
        ~F.col("isautomated") & F.col("customerid").isNotNull() & (minutes > 0)).select(
        "customerid", minutes.alias("minutes"), F.ln(minutes.cast("double")).alias("size"),
        # As JSON, a missing employee or mode is a key of its own.
        F.to_json(F.struct("activity", "moderollup")).alias("task"), F.to_json(F.struct("employee")).alias("worker"),
        F.col("customerid").cast("string").alias("customer"))
    effects = additive_effects(credits, "size", {"task": 0.0, "worker": penalty, "customer": penalty})
    totals = credits.groupBy("customerid").agg(F.count(F.lit(1)).alias("credits"),
                                               (F.sum("minutes").cast("double") / 60).alias("hrs"))
    slower = effects.where("grouping = 'customer'").select(F.col("key").cast("long").alias("customerid"),
                                                           F.exp("effect").alias("effort"))
    return totals.join(slower, "customerid")
