"""Hyperparameter search and cross-validation. Each search trains all of its models together."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    pmod,
    struct,
    when,
)

from cohortflow.defaults import N_FEATURES, SEED
from cohortflow.functions.draws import sample_model_ids
from cohortflow.functions.vectors import euclidean_norm, log_loss, mean_probability
from cohortflow.learning.gradient import fit_logistic_models
from cohortflow.learning.relay import DEFAULT_SGD, SgdConfig, init_models
from cohortflow.learning.sgd import fit_sgd, fit_shuffled
from cohortflow.operators.joins import lookup_join
from cohortflow.operators.roc import roc_auc, roc_curve
from cohortflow.operators.scoring import Scorer
from cohortflow.session import (
    SMALL_ARROW_BATCH_CONFIG,
    default_settings,
    create_local_dataframe,
)
from cohortflow.sources.scratch import materialize


def sweep_hyperparameters(
    train_samples: DataFrame,
    test_samples: DataFrame,
    order_by: Sequence[str],
    etas: Sequence[float] = (0.001, 0.01, 0.1),
    mus: Sequence[float] = (0.0, 0.001, 0.01),
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Return the test ROC curve and ``weight_norm`` after one SGD pass per ``eta`` and ``mu``."""
    grid_rows = [
        (model_id, *params) for model_id, params in enumerate(product(etas, mus))
    ]
    grid = create_local_dataframe(
        train_samples.sparkSession, grid_rows, "model_id long, eta double, mu double"
    )
    all_model_ids = lit(list(range(len(grid_rows))))
    models = fit_sgd(
        train_samples,
        all_model_ids,
        order_by,
        init_models(grid, SgdConfig(n_features=n_features)),
    )
    scores = Scorer(models).predict_probability(
        test_samples.select("label", "features")
    )
    weight_norm = euclidean_norm(col("weights")).alias("weight_norm")
    # Scoring actually runs here, when roc_curve materializes the curve points.
    with default_settings(test_samples.sparkSession, SMALL_ARROW_BATCH_CONFIG):
        curves = roc_curve(scores, ["model_id"], grid)
    return lookup_join(
        curves, models.select("model_id", "eta", "mu", weight_norm), "model_id"
    ).select("eta", "mu", "weight_norm", *curves.columns[1:])


def sweep_ensemble_settings(
    train_samples: DataFrame,
    test_samples: DataFrame,
    key: str,
    sizes: Sequence[int] = (3, 5, 10),
    ratios: Sequence[float] = (0.2, 0.4, 0.8),
    sgd: SgdConfig = DEFAULT_SGD,
    seed: int = SEED,
) -> DataFrame:
    """Return the test ``auc`` and training sample count per ensemble size and sampling ratio.

    Members are independent, so only the largest ensemble is trained for each ratio. Smaller
    ensembles reuse its first members.
    """
    max_size = max(sizes)
    ids_by_ratio = {
        ratio: range(k * max_size, (k + 1) * max_size) for k, ratio in enumerate(ratios)
    }
    sampled_ids = [
        sample_model_ids(col(key), ids, ratio, seed)
        for ratio, ids in ids_by_ratio.items()
    ]
    models = fit_shuffled(
        train_samples, key, concat(*sampled_ids), max_size * len(ratios), sgd, seed
    )

    ensembles = [
        (size, ratio, ids_by_ratio[ratio][:size])
        for size, ratio in product(sizes, ratios)
    ]
    predictions = [
        struct(
            lit(size).alias("members"),
            lit(float(ratio)).alias("ratio"),
            mean_probability(F.slice("margins", ids.start + 1, size)).alias(
                "probability"
            ),
        )
        for size, ratio, ids in ensembles
    ]
    scores = (
        Scorer(models)
        .margins(test_samples)
        .select("label", inline(array(*predictions)))
    )
    n_seen = dict(models.select("model_id", "n_seen").collect())
    grid_rows = [
        (size, ratio, sum(n_seen[model_id] for model_id in ids))
        for size, ratio, ids in ensembles
    ]
    grid = create_local_dataframe(
        train_samples.sparkSession, grid_rows, "members int, ratio double, n_seen long"
    )
    auc_scores = roc_auc(scores, ["members", "ratio"], grid)
    return grid.join(auc_scores, ["members", "ratio"]).select(*grid.columns, "auc")


def cross_validate(
    samples: DataFrame,
    key: str,
    mus: Sequence[float] = (0.0001, 0.001, 0.01),
    folds: int = 5,
    n_features: int = N_FEATURES,
) -> DataFrame:
    """Run k-fold cross-validation and return the mean test ``log_loss`` per ``mu`` and ``fold``.

    A sample's fold is its integer ``key`` modulo ``folds``. The convergence tolerance is strict
    because a held-out sample with unscaled values amplifies any error in the weights.
    """
    fold = pmod(col(key), lit(folds)).alias("fold")
    samples_with_fold = materialize(samples.select("label", "features", fold))
    penalties = [mu for mu in mus for _ in range(folds)]
    all_model_ids = lit(list(range(len(penalties))))
    members = F.filter(all_model_ids, lambda model_id: model_id % folds != col("fold"))
    models = fit_logistic_models(
        samples_with_fold, members, penalties, n_features, tolerance=1e-9
    )

    test_fold = (col("model_id") % folds).cast("int")
    losses = (
        Scorer(models)
        .margin_rows(samples_with_fold)
        .filter(col("fold") == test_fold)
        .groupBy("model_id")
        .agg(
            count("*").alias("n_test"),
            avg(log_loss(col("margin"), col("label"))).alias("log_loss"),
        )
    )
    return models.join(losses, "model_id", "left").select(
        "mu",
        test_fold.alias("fold"),
        col("n_seen").alias("n_train"),
        coalesce("n_test", lit(0)).alias("n_test"),
        when(col("n_seen") > 0, col("log_loss")).alias("log_loss"),
    )
