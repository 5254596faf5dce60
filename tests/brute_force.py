"""Brute-force reference implementations of computations that can't be expressed in SQL."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from reelfit.plans.shared_sql import SPLIT_PAIRS_CTES, USABLE_RATINGS_CTES
from tests.support import run_sql

_RATING_LINE_PATTERN = re.compile(
    r" *(\d{1,18}) *:: *(\d{1,18}) *:: *(\d+(?:\.\d+)?) *:: *(\d{1,11}) *", re.ASCII
)


def load_usable_ratings(folder: str) -> pd.DataFrame:
    """Load the usable ratings joined with their movie columns."""
    return run_sql(folder, f"WITH {USABLE_RATINGS_CTES} SELECT * FROM used").to_pandas()


def build_train_test_splits(folder: str) -> list[pd.DataFrame]:
    """Return one DataFrame of development rows per split, each with an ``is_test`` flag."""
    splits_df = run_sql(
        folder, f"WITH {SPLIT_PAIRS_CTES} SELECT * FROM pairs"
    ).to_pandas()
    return [split_df for _, split_df in splits_df.groupby("split_id")]


def make_additive_rmse_fn(
    split_df: pd.DataFrame, genres: Sequence[str]
) -> Callable[[float, float], float]:
    """Return a function from the two lambdas to a split's test RMSE, fitted on individual ratings."""
    train = split_df[~split_df.is_test]
    test = split_df[split_df.is_test]
    prior = pd.Series(train.rating.mean(), train.index)
    for genre in genres:
        groups = train.genres.str.contains(genre, regex=False).astype(str)
        prior += (train.rating - prior).groupby(groups).transform("mean")

    def rmse(lambda_movie: float, lambda_user: float) -> float:
        by_movie = (train.rating - prior).groupby(train.movie_id)
        movie_baseline = prior.groupby(train.movie_id).mean()
        movie_baseline += by_movie.sum() / (by_movie.size() + lambda_movie)
        by_user = (train.rating - train.movie_id.map(movie_baseline)).groupby(
            train.user_id
        )
        user_effect = by_user.sum() / (by_user.size() + lambda_user)
        errors = (
            test.movie_id.map(movie_baseline)
            + test.user_id.map(user_effect)
            - test.rating
        )
        return float(np.sqrt(np.mean(errors.to_numpy() ** 2)))

    return rmse


def make_split_objective(
    folder: str, genres: Sequence[str]
) -> Callable[[float, float], float]:
    """Return an objective that sums the three split RMSEs, weighted 1, 2, 3 from best to worst."""
    rmse_fns = [
        make_additive_rmse_fn(split_df, genres)
        for split_df in build_train_test_splits(folder)
    ]
    return lambda *lambdas: float(
        np.dot(sorted(rmse(*lambdas) for rmse in rmse_fns), [1, 2, 3])
    )


def trace_shrinkage_search(objective: Callable[[float, float], float]) -> list[tuple]:
    """Return the steps of the shrinkage search, evaluating one lambda pair at a time."""
    best, best_score = (0, 0), objective(0, 0)
    trace = [(0, "start", 0.0, 0.0, best_score, True)]
    for axis, unit in (("movie", (1, 0)), ("user", (0, 1))):
        for phase, steps in (
            ("coarse", [10] * 10),
            ("up", [1] * 11),
            ("down", [-1] * 11),
        ):
            if phase == "down" and any(
                row[1] == f"{axis}_up" and row[5] for row in trace
            ):
                continue
            for step in steps:
                candidate = (best[0] + step * unit[0], best[1] + step * unit[1])
                lambdas = (candidate[0] / 10, candidate[1] / 10)
                score = objective(*lambdas) if min(lambdas) > -1 else None
                is_better = score is not None and round(score, 12) < round(
                    best_score, 12
                )
                trace.append(
                    (len(trace), f"{axis}_{phase}", *lambdas, score, is_better)
                )
                if not is_better:
                    break
                best, best_score = candidate, score
    return trace


def read_archive_lines(content: bytes | None) -> dict[str, list[str]] | None:
    """Return the lines of each file in a ZIP archive, or None if the archive is corrupt."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        members = {
            name: archive.read(name) for name in archive.namelist() if name[-1] != "/"
        }
    except zipfile.BadZipFile:
        return None
    return {
        name: [
            line.decode(errors="replace").removesuffix("\n").removesuffix("\r")
            for line in io.BytesIO(data)
        ]
        for name, data in members.items()
    }


def parse_archive_ratings(archives: Iterable[tuple]) -> list[tuple]:
    """Parse the valid ratings in ``(id, name, content)`` archives and add title and genres."""
    ratings, movies = [], {}
    for archive_id, _, content in sorted(archives):
        members = read_archive_lines(content) or {}
        for line in members.get("export/movies.dat", []):
            movie_id, title, genres = [*line.split("::", 2), "", ""][:3]
            if re.fullmatch(r" *[0-9]{1,18} *", movie_id):
                movies[int(movie_id)] = (title, genres)
        for line_no, line in enumerate(members.get("export/ratings.dat", []), 1):
            if match := _RATING_LINE_PATTERN.fullmatch(line):
                user, movie, rating, seconds = match.groups()
                rated_at = datetime(1970, 1, 1) + timedelta(seconds=int(seconds))
                ratings.append(
                    (
                        archive_id,
                        line_no,
                        int(user),
                        int(movie),
                        float(rating),
                        rated_at,
                    )
                )
    return [(*row, *movies.get(row[3], (None, None))) for row in ratings]


def silverman_bandwidth(values: np.ndarray) -> float:
    """Compute the kernel bandwidth using Silverman's rule of thumb."""
    std = values.std(ddof=1) if np.ptp(values) else 0
    robust_std = min(std, np.ptp(np.quantile(values, [0.25, 0.75])) / 1.34)
    return 0.9 * (robust_std or std or abs(values[0]) or 1) * len(values) ** -0.2


def gaussian_density(values: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Evaluate the exact Gaussian kernel density estimate at ``points``."""
    bandwidth = silverman_bandwidth(values)
    kernels = np.exp(-0.5 * ((points[:, None] - values) / bandwidth) ** 2)
    return kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)


def compute_density_overlap(sample_a: np.ndarray, sample_b: np.ndarray) -> float:
    """Integrate the minimum of two densities on a grid fine enough to resolve both."""
    grids = []
    for values in (sample_a, sample_b):
        step = silverman_bandwidth(values) / 20
        grids.append(
            step * np.unique(np.rint(values / step)[:, None] + np.arange(-160, 161))
        )
    grid = np.union1d(*grids)
    return float(
        np.trapezoid(
            np.minimum(
                gaussian_density(sample_a, grid), gaussian_density(sample_b, grid)
            ),
            grid,
        )
    )


def fit_spline_trend(
    x: np.ndarray, y: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit a penalized spline using a dense truncated power basis and a REML grid search.

    Returns the evaluation grid, the fitted values and their standard errors.
    """
    grid = np.linspace(x.min(), x.max(), 80)
    unique_x = np.unique(x)
    knots = np.quantile(unique_x, np.linspace(0, 1, min(10, len(unique_x))))
    knots, x_scaled, grid_scaled = (
        (values - x.min()) / np.ptp(x) for values in (knots, x, grid)
    )

    def evaluate_basis(t: np.ndarray, second_derivative: bool = False) -> np.ndarray:
        truncated = np.maximum(t[:, None] - knots, 0)
        cubic_terms = 6 * truncated if second_derivative else truncated**3
        divided_diffs = (cubic_terms[:, :-1] - cubic_terms[:, -1:]) / (
            knots[-1] - knots[:-1]
        )
        linear_terms = np.column_stack([t**0, t]) * (not second_derivative)
        return np.column_stack(
            [linear_terms, divided_diffs[:, :-1] - divided_diffs[:, -1:]]
        )

    to_cardinal_basis = np.linalg.inv(evaluate_basis(knots))
    nodes, weights = np.polynomial.legendre.leggauss(2)
    half_widths = np.diff(knots)[:, None] / 2
    curvature = (
        evaluate_basis((knots[:-1, None] + half_widths * (nodes + 1)).ravel(), True)
        @ to_cardinal_basis
    )
    eigvals, eigvecs = np.linalg.eigh(
        curvature.T * (half_widths * weights).ravel() @ curvature
    )
    eigvals[:2] = eigvals[2] / 10

    column_sums = (evaluate_basis(x_scaled) @ to_cardinal_basis).sum(axis=0)
    centering = np.linalg.qr(column_sums[:, None], mode="complete")[0][:, 1:]
    design, grid_design = (
        np.column_stack([t**0, evaluate_basis(t) @ to_cardinal_basis @ centering])
        for t in (x_scaled, grid_scaled)
    )
    penalty = np.pad(centering.T @ (eigvecs * eigvals) @ eigvecs.T @ centering, (1, 0))

    def fit(log_lambda: float) -> tuple[float, np.ndarray, np.ndarray]:
        precision = design.T @ design + np.exp(log_lambda) * penalty
        beta = np.linalg.solve(precision, design.T @ y)
        loss = (
            np.sum((y - design @ beta) ** 2)
            + np.exp(log_lambda) * beta @ penalty @ beta
        )
        reml = (len(y) - 1) * np.log(loss) + np.linalg.slogdet(precision)[1]
        covariance = np.linalg.inv(precision) * loss / (len(y) - 1)
        return reml - (len(knots) - 1) * log_lambda, beta, covariance

    _, beta, covariance = min(
        map(fit, np.arange(-25, 20, 0.05)), key=lambda result: result[0]
    )
    return (
        grid,
        grid_design @ beta,
        np.sqrt(np.diag(grid_design @ covariance @ grid_design.T)),
    )


def compute_boosted_predictions(
    bins: np.ndarray, ratings: np.ndarray, settings
) -> np.ndarray:
    """Return the training-set predictions of boosted trees fitted by exhaustive split search."""

    def squared_error(values: np.ndarray) -> float:
        return ((values - values.mean()) ** 2).sum()

    def fit_predict_tree(
        bins: np.ndarray, residuals: np.ndarray, depth: int
    ) -> np.ndarray:
        best_mask = None
        best_gain = max(settings.min_gain * len(residuals) - 1e-9, 1e-9)
        for column in bins.T if depth else ():
            for left in (column <= threshold for threshold in np.unique(column)):
                if min(left.sum(), (~left).sum()) >= settings.min_leaf_rows:
                    split_error = squared_error(residuals[left]) + squared_error(
                        residuals[~left]
                    )
                    if (gain := squared_error(residuals) - split_error) > best_gain:
                        best_mask, best_gain = left, gain + 1e-9
        values = np.full(len(residuals), residuals.mean())
        for mask in () if best_mask is None else (best_mask, ~best_mask):
            values[mask] = fit_predict_tree(bins[mask], residuals[mask], depth - 1)
        return values

    predictions = fit_predict_tree(bins, ratings, settings.max_depth)
    for _ in range(settings.n_rounds - 1):
        update = fit_predict_tree(bins, ratings - predictions, settings.max_depth)
        predictions += settings.learning_rate * update
    return predictions
