"""How much each form input raises or lowers a request's fraud probability.

The difference to a sample request is split by Shapley values: an input's part is the
mean change in probability when it switches from the sample's value to the request's,
over all orders in which the inputs can switch.  Every request is scored once for each
set of switched inputs.
"""

from __future__ import annotations

from functools import reduce
from math import factorial
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.models.features import FeatureSettings
from txnrisk.models.train import PROBABILITY, score

#: The request that others are compared with.
SAMPLE = {"amount": 100.0, "merchant_category": "retail", "transaction_type": "online", "device_type": "mobile",
          "merchant_country": "USA"}


def explain_scores(requests: DataFrame, model, settings: FeatureSettings, key: str = "request_id") -> DataFrame:
    """Split the probability of each of ``requests`` (``key``, timestamp and the inputs of ``SAMPLE``).

    Returns ``key``, predicted_probability, base_probability (with the sample's inputs and
    the request's own time) and one ``<input>_part`` each.  ``key`` must be unique.
    """
    names = list(SAMPLE)
    sets = 1 << len(names)
    switched = requests.select(key, "timestamp", *names, F.explode(F.sequence(F.lit(0), F.lit(sets - 1))).alias("set"))
    switched = switched.withColumns({
        name: F.when(F.col("set").bitwiseAND(F.lit(1 << i)) != 0, F.col(name)).otherwise(F.lit(value))
        for i, (name, value) in enumerate(SAMPLE.items())})
    scored = (score(switched, model, settings).groupBy(key)
              .agg(F.sort_array(F.collect_list(F.struct("set", PROBABILITY))).alias("p")))
    p = lambda s: F.get("p", F.lit(s))[PROBABILITY]

    def part(i: int):
        # So many of all orders have exactly the inputs of a set in front of input i.
        orders = lambda s: factorial(s.bit_count()) * factorial(len(names) - s.bit_count() - 1)
        changes = [(p(s | 1 << i) - p(s)) * orders(s) for s in range(sets) if not s >> i & 1]
        return reduce(add, changes) / factorial(len(names))

    return scored.select(key, p(sets - 1).alias(PROBABILITY), p(0).alias("base_probability"),
                         *[part(i).alias(f"{name}_part") for i, name in enumerate(names)])
