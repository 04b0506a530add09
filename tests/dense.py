"""Brute-force, single-process reference implementations of the estimators, using dense matrices."""

import numpy as np
import pandas as pd


def add_intercept(features) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), np.asarray(features, float)])


def fit_ridge(features, target, weights=None, penalty=1.0) -> np.ndarray:
    """Return the ridge intercept and slopes, using least squares augmented with one penalty row per slope."""
    design = add_intercept(features)
    sqrt_weights = np.sqrt(
        np.ones(len(design)) if weights is None else np.asarray(weights, float)
    )
    penalty_rows = np.eye(design.shape[1])[1:] * np.sqrt(np.reshape(penalty, (-1, 1)))
    augmented = np.vstack([design * sqrt_weights[:, None], penalty_rows])
    return np.linalg.lstsq(
        augmented,
        np.concatenate(
            [np.asarray(target) * sqrt_weights, np.zeros(len(penalty_rows))]
        ),
    )[0]


def fit_xlearner(features, treated, y, propensity_score=None) -> dict[str, np.ndarray]:
    """Fit the ridge X-learner one model at a time and return the output of every stage."""
    features, is_treated, y = (
        np.asarray(features, float),
        np.asarray(treated) == 1,
        np.asarray(y),
    )
    design = add_intercept(features)
    propensity = (
        np.full(len(y), 0.5)
        if propensity_score is None
        else np.clip(np.asarray(propensity_score), 0.05, 0.95)
    )
    weights = (
        np.ones(len(y))
        if propensity_score is None
        else np.where(is_treated, 1 / propensity, 1 / (1 - propensity))
    )
    mu_0, mu_1 = (
        design @ fit_ridge(features[mask], y[mask])
        for mask in (~is_treated, is_treated)
    )
    imputed_effect = np.where(is_treated, y - mu_0, mu_1 - y)
    tau_0, tau_1 = (
        fit_ridge(features[mask], imputed_effect[mask], weights[mask])
        for mask in (~is_treated, is_treated)
    )
    return {
        "mu_0": mu_0,
        "mu_1": mu_1,
        "imputed_effect": imputed_effect,
        "tau_0": tau_0,
        "tau_1": tau_1,
        "tau_0_pred": design @ tau_0,
        "tau_1_pred": design @ tau_1,
        "uplift": propensity * (design @ tau_0) + (1 - propensity) * (design @ tau_1),
    }


def fit_two_way_fixed_effects(
    panel_pdf: pd.DataFrame, x, unit_cols=("city",)
) -> dict[str, float] | None:
    """Fit OLS with unit and date dummies and sandwich standard errors. Return None if ``x`` is collinear with the dummies."""
    if panel_pdf.empty:
        return None
    dummies = np.hstack(
        [
            pd.get_dummies(panel_pdf.groupby(list(key)).ngroup(), dtype=float)
            for key in (unit_cols, ["date"])
        ]
    )
    design = np.column_stack([np.asarray(x, float), dummies])
    y = panel_pdf.revenue.to_numpy()
    if np.linalg.matrix_rank(design) == np.linalg.matrix_rank(dummies):
        return None
    pseudoinverse = np.linalg.pinv(design, 1e-10)
    coefficients = pseudoinverse @ y
    residuals = y - design @ coefficients
    one_minus_leverage = 1 - np.einsum("ij,ji->i", design, pseudoinverse)
    influence = pseudoinverse[0] * residuals
    valid_mask = one_minus_leverage > 1e-8
    return {
        "slope": coefficients[0],
        "hc3_se": np.linalg.norm(
            influence[valid_mask] / one_minus_leverage[valid_mask]
        ),
        "clustered_se": np.linalg.norm(
            pd.Series(influence).groupby(panel_pdf.city.to_numpy()).sum()
        ),
        "r_squared": 1 - residuals @ residuals / (len(y) * y.var()),
    }


def compute_auc(treated, score) -> float:
    """Compute the AUC by pairwise comparison of every treated customer with every control."""
    treated = np.asarray(treated)
    score = np.asarray(score)
    return (np.sign(score[treated == 1][:, None] - score[treated == 0]).mean() + 1) / 2
