"""Brute-force, single-machine reference implementations for operations with no SQL equivalent."""

import csv
import io
import re
from dataclasses import dataclass
from datetime import datetime
from itertools import product

import numpy as np

from tests.known_values import INPUTS, NULL_MARKERS


@dataclass
class DesignMatrix:
    """Rows in shuffle order, standardised with training set statistics. Fold 0 is the test set."""

    x: np.ndarray
    y: np.ndarray
    fold: np.ndarray

    @classmethod
    def of(cls, df, feature_columns=INPUTS):
        df = df.sort_values("shuffle_rank")
        fold = df["fold"].astype(float).fillna(0).to_numpy()
        x = df[list(feature_columns)].to_numpy(float)
        std = x[fold > 0].std(axis=0)
        x = (x - x[fold > 0].mean(axis=0)) / np.where(std > 0, std, 1)
        return cls(x, df["grade"].to_numpy(float), fold)

    def train(self, without=0):
        train_mask = (self.fold > 0) & (self.fold != without)
        return self.x[train_mask], self.y[train_mask]

    def score(self, fit, fold=0, columns=slice(None)):
        """Fit a linear model with `fold` held out and return its R-squared on that fold."""
        x, y = self.train(without=fold)
        held_out = self.fold == fold
        predicted = predict(fit(x[:, columns], y), self.x[held_out][:, columns])
        return r_squared(self.y[held_out], predicted)

    def errors(self, predictions):
        """Return the train and test RMSE."""
        sq_errors = (np.asarray(predictions) - self.y) ** 2
        return np.sqrt(
            [sq_errors[self.fold > 0].mean(), sq_errors[self.fold == 0].mean()]
        )


def predict(coefficients, x):
    return coefficients[0] + x @ coefficients[1:]


def r_squared(actual, predicted):
    if len(actual) < 2:
        return None
    if np.ptp(actual) == 0:
        return float(np.allclose(actual, predicted, rtol=0, atol=1e-12))
    return 1 - np.mean((actual - predicted) ** 2) / actual.var()


def ridge(x, y, alpha=1.0):
    x_aug = np.vstack([x - x.mean(axis=0), np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        x_aug, np.r_[y - y.mean(), np.zeros(x.shape[1])], rcond=1e-10
    )[0]
    return np.r_[y.mean() - x.mean(axis=0) @ weights, weights]


def elastic_net_objective(coefficients, x, y, alpha, l1_ratio):
    weights = coefficients[1:]
    penalty = l1_ratio * np.abs(weights).sum() + (1 - l1_ratio) * weights @ weights / 2
    return np.mean((y - predict(coefficients, x)) ** 2) / 2 + alpha * penalty


def elastic_net(x, y, alpha, l1_ratio):
    """Fit an elastic net by exhaustive search over coefficient sign patterns."""
    centred = x - x.mean(axis=0)
    hessian = centred.T @ centred / len(y) + alpha * (1 - l1_ratio) * np.eye(x.shape[1])
    signs = np.array(list(product([-1, 0, 1], repeat=x.shape[1])))
    blocks = hessian * np.abs(signs[:, :, None] * signs[:, None, :])
    rhs = centred.T @ y / len(y) - alpha * l1_ratio * signs
    solutions = np.einsum(
        "sij,sj->si", np.linalg.pinv(blocks, 1e-12, hermitian=True), rhs
    )
    candidates = [
        np.r_[y.mean() - x.mean(axis=0) @ weights, weights] for weights in solutions
    ]
    return min(
        candidates, key=lambda coef: elastic_net_objective(coef, x, y, alpha, l1_ratio)
    )


def svr_objective(coefficients, x, y, penalty_c, epsilon):
    slack = np.maximum(np.abs(y - predict(coefficients, x)) - epsilon, 0)
    return coefficients[1:] @ coefficients[1:] / 2 + penalty_c * slack.sum()


def svr(x, y, penalty_c, epsilon):
    """Fit a linear SVR with the ellipsoid method, which requires only subgradients."""
    dim = x.shape[1] + 1
    centre = np.r_[y.mean(), np.zeros(dim - 1)]
    axes = 200.0 * np.eye(dim)
    best_coefficients, best_loss = centre, np.inf
    for _ in range(2_500):
        loss = svr_objective(centre, x, y, penalty_c, epsilon)
        if loss < best_loss:
            best_coefficients, best_loss = centre, loss
        residuals = y - predict(centre, x)
        multipliers = penalty_c * np.sign(residuals) * (np.abs(residuals) > epsilon)
        subgrad = axes.T @ np.r_[-multipliers.sum(), centre[1:] - multipliers @ x]
        if not subgrad.any():
            break
        subgrad /= np.linalg.norm(subgrad)
        centre = centre - axes @ subgrad / (dim + 1)
        contraction = 1 - np.sqrt((dim - 1) / (dim + 1))
        axes = (
            dim
            / np.sqrt(dim**2 - 1)
            * (axes - contraction * np.outer(axes @ subgrad, subgrad))
        )
    return best_coefficients


def logistic_probabilities(x, y, x_all):
    """Fit a logistic regression and return the classes and their probabilities for `x_all`.

    Uses damped Newton steps. In the binary case, only the second class has coefficients.
    """
    classes, labels = np.unique(y, return_inverse=True)
    design = np.c_[np.ones(len(x)), x]
    coefficients = np.zeros((len(classes), design.shape[1]))
    penalised = np.tile(np.arange(design.shape[1]) > 0, len(classes))
    free = slice(design.shape[1] if len(classes) == 2 else 0, None)

    def predict_proba(features):
        exp_logits = np.exp(np.c_[np.ones(len(features)), features] @ coefficients.T)
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    for _ in range(60):
        p = predict_proba(x)
        gradient = ((p - np.eye(len(classes))[labels]).T @ design).ravel()
        gradient += penalised * coefficients.ravel()
        covariance = p[:, :, None] * (np.eye(len(classes)) - p[:, None, :])
        hessian = np.einsum(
            "nab,ni,nj->aibj", covariance, design, design, optimize=True
        )
        hessian = hessian.reshape(len(gradient), -1) + np.diag(penalised + 1e-9)
        coefficients.ravel()[free] -= (
            np.linalg.solve(hessian[free, free], gradient[free]) / 2
        )
    return classes, predict_proba(x_all)


def tree(x, y, x_all, depth, leaf_penalty=0):
    """Fit a regression tree by exhaustive split search and return predictions for `x_all`."""
    best_gain, best_split = 1e-9, None
    for column in range(x.shape[1] if depth else 0):
        values = np.unique(x[:, column])
        left = x[:, column] <= values[:-1, None]
        gains = sum(
            (mask @ y) ** 2 / (mask.sum(axis=1) + leaf_penalty)
            for mask in (left, ~left)
        )
        gains = gains - y.sum() ** 2 / (len(y) + leaf_penalty)
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (column, values[gains.argmax() :][:2].mean())
    predictions = np.full(len(x_all), y.sum() / (len(y) + leaf_penalty))
    if best_split:
        column, threshold = best_split
        for compare in (np.less_equal, np.greater):
            train = compare(x[:, column], threshold)
            query = compare(x_all[:, column], threshold)
            predictions[query] = tree(
                x[train], y[train], x_all[query], depth - 1, leaf_penalty
            )
    return predictions


def fit_predict_forest(x, y, x_all):
    samples = np.random.default_rng(0).integers(len(y), size=(100, len(y)))
    return np.mean(
        [tree(x[sample], y[sample], x_all, depth=30) for sample in samples], axis=0
    )


def boosted_trees(x, y, x_all):
    stacked = np.vstack([x, x_all])
    predictions = np.full(len(stacked), y.mean())
    for _ in range(100):
        predictions += 0.3 * tree(
            x, y - predictions[: len(y)], stacked, depth=6, leaf_penalty=1
        )
    return predictions[len(y) :]


def parse_csv_records(content):
    """Parse the header and records, masking lone CRs so `csv.reader` doesn't split on them."""
    text = re.sub("\r(?!\n)", "\ue000", content.removeprefix("\ufeff"))
    rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    header, *records = [
        [field.replace("\ue000", "\r") for field in row] for row in rows
    ] or [[]]
    return header, [
        [None if field in NULL_MARKERS else field for field in row] for row in records
    ]


def parse_log_file(file_id, content):
    """Parse one log export and return its valid rows and its ingestion report row."""
    header, records = parse_csv_records(content)
    header_ok = {"heure", "pseudo", "evenement"} <= set(header)
    rows = []
    n_too_many_fields = 0
    n_invalid_times = 0
    for record_number, fields in enumerate(records if header_ok else [], start=1):
        record = dict(zip(header, fields, strict=False))
        timestamp = _parse_time(record.get("heure"))
        if len(fields) > len(header):
            n_too_many_fields += 1
        elif record.get("heure") and not timestamp:
            n_invalid_times += 1
        else:
            other_fields = map(
                record.get, ["pseudo", "contexte", "composant", "evenement"]
            )
            rows.append((file_id, record_number, timestamp, *other_fields))
    return rows, (
        file_id,
        header_ok,
        len(records),
        n_too_many_fields,
        n_invalid_times,
        len(rows),
    )


def parse_grade_file(file_id, content):
    header, records = parse_csv_records(content)
    for record_number, fields in enumerate(records, start=1):
        if (
            {"pseudo", "note"} <= set(header)
            and len(fields) == len(header)
            and all(fields)
        ):
            learner, grade = (fields[header.index(name)] for name in ("pseudo", "note"))
            is_numeric = re.fullmatch(
                r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", grade, re.A
            )
            if is_numeric and abs(float(grade)) < 2**63:
                yield file_id, record_number, learner, int(float(grade))


def _parse_time(text):
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?", text or "", re.A
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None
