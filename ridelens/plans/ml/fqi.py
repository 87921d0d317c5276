"""Offline dispatch-policy learning by fitted-Q iteration (Ernst, Geurts and Wehenkel, 2005).

Q(s, a) is a boosted-tree regressor on the eight state values plus the action.
Each iteration relabels every transition with r + γ·(1 - done)·max_a' Q(s', a')
using the previous fit, and refits. The fit reads the new targets once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions import time as T
from ridelens.plans.dispatch import dispatch_transitions
from ridelens.plans.ml import registry
from ridelens.plans.ml.boosting import fit_boosted
from ridelens.session import materialize


def _features(state: str, action: Column) -> Column:
    return F.concat(F.col(state), F.array(action.cast("double")))


def learn_policy(transitions: DataFrame, iterations: int = 10, gamma: float = 0.99, trees: int = 20, depth: int = 4):
    """The Q regressor after ``iterations`` fits on stored transitions (state, action, reward, next_state, done)."""
    data, model = transitions.withColumn("target", F.col("reward")), None
    for _ in range(iterations):
        if model is not None:
            best = F.greatest(*[model.predicted(_features("next_state", F.lit(action))) for action in (0, 1)])
            data = transitions.withColumn("target", F.col("reward") + gamma * F.when(F.col("done"), 0.0).otherwise(best))
        model = fit_boosted(data, _features("state", F.col("action")), "target", maxIter=trees, maxDepth=depth)
    return model


def with_greedy_action(model, transitions: DataFrame) -> DataFrame:
    """Add ``greedy``, the action with the larger Q in each state (0 when equal)."""
    leave, dispatch = (model.predicted(_features("state", F.lit(action))) for action in (0, 1))
    return transitions.withColumn("greedy", F.when(dispatch > leave, 1).otherwise(0))


def _stored_transitions(spark, source, as_of) -> DataFrame:
    return materialize(dispatch_transitions(spark, source, as_of).select(
        "position", "state", "action", "reward", "next_state", "done"))


def dispatch_policy_fitted_q(spark, source, as_of=T.AS_OF, iterations: int = 10, gamma: float = 0.99,
                             trees: int = 20, depth: int = 4) -> DataFrame:
    """Greedy-policy agreement with the logged actions, overall and per logged action."""
    tr = _stored_transitions(spark, source, as_of)
    model = learn_policy(tr, iterations, gamma, trees, depth)
    model.write().overwrite().save(registry.model_path(spark, "dispatch_policy"))
    greedy = with_greedy_action(model, tr)
    match = (F.col("greedy") == F.col("action")).cast("long")

    def summary(df, scope):
        return df.agg(F.count(F.lit(1)).alias("n"), F.sum(match).alias("matches")).select(
            F.lit(scope).alias("scope"), "n", F.coalesce("matches", F.lit(0)).alias("matches"),
            (F.col("matches") / F.col("n")).alias("accuracy"),
            F.lit(iterations).alias("iterations"), F.lit(gamma).alias("gamma"))

    parts = [summary(greedy, "overall"), summary(greedy.where(F.col("action") == 0), "logged_action_0"),
             summary(greedy.where(F.col("action") == 1), "logged_action_1")]
    out = reduce(DataFrame.unionByName, parts)
    registry.log_metrics(spark, "dispatch_policy",
                         out.where(F.col("scope") == "overall").select(F.lit("dispatch_accuracy").alias("metric"),
                                                                       F.col("accuracy").alias("value")), as_of)
    return out


def policy_values(transitions: DataFrame, policies: dict[str, Column], trees: int = 20, depth: int = 6) -> DataFrame:
    """What each policy would have earned per transition, had it acted in the recorded states.

    ``policies`` names columns with the action (0 or 1) taken in each state. The reward of an action
    is learnt from the transitions that recorded it and applied to all states, so the kinds of
    state in which an action was usually recorded don't tilt its value. A policy that takes an action
    nobody recorded has no value. ``logged`` is the mean recorded reward.
    """
    data = transitions.withColumn("features", array_to_vector("state"))
    seen = {r.action for r in transitions.select("action").distinct().collect()}
    for action in (0, 1):
        if action in seen:
            forest = RandomForestRegressor(featuresCol="features", labelCol="reward", predictionCol=f"reward_{action}",
                                           numTrees=trees, maxDepth=depth, featureSubsetStrategy="all", seed=42)
            data = forest.fit(data.where(F.col("action") == action)).transform(data)
        else:
            data = data.withColumn(f"reward_{action}", F.lit(None).cast("double"))
    n = F.count(F.lit(1))

    def row(name: str, action: Column, reward: Column) -> Column:
        return F.struct(F.lit(name).alias("policy"), n.alias("transitions"), F.avg(action).alias("dispatch_share"),
                        F.when(F.count(reward) == n, F.avg(reward)).alias("value"))

    rows = [row("logged", F.col("action"), F.col("reward"))]
    rows += [row(name, action, F.when(action == 1, F.col("reward_1")).otherwise(F.col("reward_0")))
             for name, action in policies.items()]
    return data.agg(F.array(*rows).alias("rows")).select(F.inline("rows")).where(F.col("transitions") > 0)


#: With fewer transitions no policy is learnt.
LEAST_TRANSITIONS = 8


def dispatch_policy_value(spark, source, as_of=T.AS_OF, iterations: int = 10, gamma: float = 0.99) -> DataFrame:
    """Estimated reward per offer of the learned dispatch policy, beside the recorded actions, always and never."""
    tr = _stored_transitions(spark, source, as_of)
    policies = {"always": F.lit(1), "never": F.lit(0)}
    if len(tr.head(LEAST_TRANSITIONS)) == LEAST_TRANSITIONS:
        tr = materialize(with_greedy_action(learn_policy(tr, iterations, gamma), tr))
        policies["learned"] = F.col("greedy")
    return policy_values(tr, policies)
