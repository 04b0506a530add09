"""Out-of-time validation of uplift learners: train on a finished campaign and evaluate on later ones.

Individual treatment effects are never observed. The doubly robust term serves as a pseudo-outcome, since its mean
over any group of similar customers is that group's effect. A good learner ranks customers high where the term is high.
All campaigns share the same passes over the data, and all three learners are linear, so each learner needs only one
row of coefficients per train/test pair.
"""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liftledger.campaigns import Mechanic, filter_campaigns_by_mechanic
from liftledger.estimators.dml import doubly_robust_term
from liftledger.estimators.strata import (
    STRATUM_COLUMNS,
    aggregate_campaign_strata,
    with_stratum,
)
from liftledger.estimators.xlearner import RidgeXLearner
from liftledger.functions.columns import constant, indicator, alias_columns, sum_columns
from liftledger.learners.linear import RidgeRegressor, score_by_campaign
from liftledger.learners.space import FeatureSpace
from liftledger.operators.joins import join_small
from liftledger.operators.ranking import with_preceding_total
from liftledger.session import run_concurrently, get_shuffle_partitions
from liftledger.sources.small import collect_bounded, create_local_dataframe
from liftledger.sources.workspace import materialize

# Predictions that are equal when rounded to this many decimals are ranked as ties.
RANK_DECIMALS = 4

# Approximate cap on the predictions ranked per task. Each task gets several buckets (bands) to reduce skew.
PREDICTIONS_PER_TASK = 1_000_000
BANDS_PER_TASK = 8
DRAWS_PER_BAND = 20

_TRIAL = {
    "train_campaign_id": "bigint",
    "test_campaign_id": "bigint",
    "learner": "string",
}
_MEASURES = {
    "n_test": "bigint",
    **dict.fromkeys(
        ("predicted_effect", "observed_effect", "qini", "qini_se"), "double"
    ),
}


def validate_out_of_time(
    customers: DataFrame,
    campaigns: DataFrame,
    numeric: Sequence[str],
    learner: RidgeRegressor = RidgeRegressor(),
) -> DataFrame:
    """Return one row of metrics per ``learner`` ('t', 'x' or 'dr') and pair of train and test campaigns.

    A test campaign starts after the train campaign's outcome period, and its outcomes never leak into its predictions.
    ``customers`` holds the materialized analysis tables; campaigns without both arms are skipped. The features are
    ``numeric`` and the segment. ``qini`` is the covariance between a customer's rank, scaled from 0 to 1, and their
    doubly robust term; it is 0 for a ranking no better than random.
    """
    spark = customers.sparkSession
    required_columns = {"campaign_id", "treated", "y", *STRATUM_COLUMNS, *numeric}
    stratified = with_stratum(customers).select(sorted(required_columns))
    outcome_end = F.date_add("promo_end", F.col("post_period_days")).alias(
        "outcome_end"
    )
    campaign_dates = filter_campaigns_by_mechanic(campaigns, Mechanic.CRM).select(
        "campaign_id", "promo_start", outcome_end
    )
    scored, space, campaign_rows = run_concurrently(
        spark,
        lambda: join_small(
            stratified,
            aggregate_campaign_strata(customers),
            ["campaign_id", *STRATUM_COLUMNS],
        ),
        # A segment missing from a campaign gets a zero coefficient, so all campaigns can share one feature space.
        lambda: FeatureSpace.learn(
            customers, numeric, ["customer_segment"], drop_first=False
        ),
        lambda: collect_bounded(campaign_dates, "campaigns"),
    )
    stages = RidgeXLearner(
        {campaign.campaign_id: space for campaign in campaign_rows}, learner
    ).fit(scored)
    fitted_campaigns = [
        campaign for campaign in campaign_rows if campaign.campaign_id in stages
    ]
    pairs = [
        (train.campaign_id, test.campaign_id)
        for train in fitted_campaigns
        for test in fitted_campaigns
        if train != test and train.outcome_end <= test.promo_start
    ]
    if not pairs:
        return create_local_dataframe(spark, [], _TRIAL | _MEASURES)

    mu_0, mu_1 = (
        {key: getattr(models.outcomes, name) for key, models in stages.items()}
        for name in ("mu_0", "mu_1")
    )
    pseudo_outcomes = score_by_campaign(scored, mu_0=mu_0, mu_1=mu_1).withColumn(
        "term", doubly_robust_term()
    )
    # Materialize because both the DR-learner fit and the ranking read these rows.
    pseudo_outcomes = materialize(
        pseudo_outcomes.select("campaign_id", *space.columns, "term")
    )
    dr_models = learner.fit_each(
        pseudo_outcomes, {train_id: space for train_id, _ in pairs}, F.col("term")
    )

    def get_coefficients(train_id: int) -> dict[str, np.ndarray]:
        mu = stages[train_id].outcomes
        tau = stages[train_id].effects
        return {
            "t": np.subtract(mu.mu_1.coefficients[0], mu.mu_0.coefficients[0]),
            "x": np.add(tau.tau_0.coefficients[0], tau.tau_1.coefficients[0]) / 2,
            "dr": np.array(dr_models[train_id].coefficients[0]),
        }

    rows = [
        (*pair, name, coefs.tolist())
        for pair in pairs
        for name, coefs in get_coefficients(pair[0]).items()
    ]
    trials = create_local_dataframe(
        spark, rows, _TRIAL | {"coefficients": "array<double>"}
    )
    test_df = join_small(
        pseudo_outcomes.withColumnRenamed("campaign_id", "test_campaign_id"),
        trials,
        ["test_campaign_id"],
    )
    return evaluate_ranking_quality(
        test_df.withColumn("prediction", space.linear_score(F.col("coefficients"))),
        list(_TRIAL),
    )


def evaluate_ranking_quality(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group, compute the means of ``prediction`` and ``term``, and the covariance of prediction rank with ``term``.

    Predictions are bucketed by range, and a row's rank is its bucket's midpoint rank plus its offset from it. Rows are
    therefore shuffled only once, by bucket, and the cumulative count needs just a few aggregates per bucket.
    """
    rounded_prediction = F.round("prediction", RANK_DECIMALS)
    has_group_key = reduce(and_, map(F.isnotnull, by))
    df = predictions.where(has_group_key).select(
        *by,
        "prediction",
        "term",
        rounded_prediction.alias("level"),
        F.lit(1).alias("weight"),
    )
    n_predictions, n_terms = df.agg(F.count("*"), F.count("term")).first()
    if n_terms < n_predictions:
        # Within each tie, upweight the rows that have a term to account for those where it is null.
        tie_window = Window.partitionBy(*by, "level")
        df = materialize(
            df.withColumn(
                "weight",
                F.try_divide(
                    F.count("*").over(tie_window), F.count("term").over(tie_window)
                ),
            )
        )
    weight, deviation, offset, bucket_size, n_test = map(
        F.col, ("weight", "gap", "offset", "size", "n_test")
    )
    effect_sums = {
        "predicted_effect": F.sum("prediction"),
        "observed_effect": F.sum(weight * F.col("term")),
    }
    group_stats = df.groupBy(*by).agg(
        F.count("*").alias("n_test"),
        *alias_columns(
            {name: total / F.count("*") for name, total in effect_sums.items()}
        ),
    )
    # Group offsets are cumulative group sizes. They are unique, so they also serve as compact surrogate keys.
    group_stats, _ = with_preceding_total(
        group_stats, list(map(F.col, by)), n_test, "before_group"
    )
    centred = join_small(df, group_stats, by).withColumn(
        "gap", F.col("term") - F.col("observed_effect")
    )

    # Since rank = midpoint + offset, these partial sums give the sums of rank * deviation and of its square.
    offset_term = offset * deviation
    summands = {
        "gap": deviation,
        "own": offset_term,
        "gap_gap": deviation * deviation,
        "gap_own": deviation * offset_term,
        "own_own": offset_term * offset_term,
    }
    ranked = _with_bucketed_ranks(
        centred.select("before_group", "level", "weight", "gap"),
        "before_group",
        n_predictions,
    )
    buckets = ranked.groupBy("before_group", "band").agg(
        *alias_columns({"size": F.count("*"), "level": F.min("level")}),
        *sum_columns({name: weight * summand for name, summand in summands.items()}),
    )
    ordered_buckets, _ = with_preceding_total(
        buckets, [F.col("before_group"), F.col("level")], bucket_size, "before"
    )
    midpoint = F.col("before") - F.col("before_group") + (bucket_size - n_test) / 2
    qini = F.sum(midpoint * deviation + F.col("own")) / n_test**2
    sum_of_squares = F.sum(
        midpoint * midpoint * F.col("gap_gap")
        + 2 * midpoint * F.col("gap_own")
        + F.col("own_own")
    )
    variance = sum_of_squares / n_test**3 - qini * qini
    grouped = join_small(ordered_buckets, group_stats, ["before_group"]).groupBy(
        *by, "n_test", *effect_sums
    )
    return grouped.agg(
        qini.alias("qini"),
        F.sqrt(F.greatest(variance, F.lit(0.0)) / n_test).alias("qini_se"),
    )


def _with_bucketed_ranks(df: DataFrame, group_col: str, count: int) -> DataFrame:
    """Bucket ``count`` rows by ``level``, adding the bucket id ``band`` and the rank ``offset`` from its midpoint.

    As in Spark's range partitioning, the boundaries are sampled and affect only how the work is distributed. Each
    boundary value gets its own bucket, where all offsets are 0, so a heavily skewed value can be split across tasks.
    """
    level = F.col("level")
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), count // PREDICTIONS_PER_TASK + 1
    )
    num_buckets = num_partitions * BANDS_PER_TASK
    sample = df.sample(min(1.0, num_buckets * DRAWS_PER_BAND / max(count, 1)), seed=0)
    quantiles = sample.approxQuantile(
        "level",
        np.linspace(0, 1, num_buckets + 1).tolist(),
        1 / (num_buckets * DRAWS_PER_BAND),
    )
    boundaries = sorted(set(filter(math.isfinite, quantiles))) or [0.0]

    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol="level",
        outputCol="band",
        handleInvalid="keep",
    )
    bucket_index = F.col("band").cast("int")
    on_boundary = level.eqNullSafe(
        F.get(constant(boundaries, "array<double>"), bucket_index - 1)
    ) | F.isnan(level)
    bucketed = bucketizer.transform(df).withColumns(
        {
            "band": 2 * bucket_index - indicator(on_boundary),
            "piece": F.when(on_boundary, F.spark_partition_id()),
        }
    )
    partition_keys = (group_col, "band", "piece")
    running_window = Window.partitionBy(*partition_keys).orderBy(level)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_lower = F.rank().over(running_window) - 1
    n_higher = F.count("*").over(full_window) - F.count("*").over(running_window)
    return bucketed.repartition(num_partitions, *partition_keys).withColumn(
        "offset", (n_lower - n_higher) / 2
    )
