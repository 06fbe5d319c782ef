"""Brute-force reference implementations of the jobs that depend on a trained model."""

import math
import statistics
from collections import defaultdict

import numpy as np


def group_rows_by(table, key):
    """Collect the rows of a DataFrame or Arrow table as dicts, grouped by the `key` column."""
    groups = defaultdict(list)
    for row in (
        table.to_pylist()
        if hasattr(table, "to_pylist")
        else table.toArrow().to_pylist()
    ):
        groups[row[key]].append(row)
    return groups


def group_movies_by_user(table):
    movies_by_user = {
        user: {r["movie_id"] for r in rows}
        for user, rows in group_rows_by(table, "user_id").items()
    }
    return defaultdict(set, movies_by_user)


def scaled(scores):
    mean = statistics.fmean(scores)
    stddev = float(np.std(scores))
    z_scores = [0 if stddev < 1e-9 else (score - mean) / stddev for score in scores]
    return [1 / (1 + math.exp(-max(-5, min(5, z)))) for z in z_scores]


class Factors:
    """The factors and user means of a saved ALS model, loaded into memory."""

    def __init__(self, table):
        rows_by_side = group_rows_by(table, "side")
        self.users = {
            row["entity_id"]: np.array(row["factors"]) for row in rows_by_side["user"]
        }
        self.movies = {
            row["entity_id"]: np.array(row["factors"]) for row in rows_by_side["movie"]
        }
        self.means = {
            row["entity_id"]: row["user_mean"] for row in rows_by_side["user"]
        }

    def predict(self, user, movie):
        return float(self.users[user] @ self.movies[movie]) + self.means[user]

    def best(self, user, k):
        """Return the user's top `k` movies with their predicted ratings."""
        dot_products = {
            m: round(float(self.users[user] @ v), 9) for m, v in self.movies.items()
        }
        top_movies = sorted(
            dot_products, key=lambda movie: (-dot_products[movie], movie)
        )[:k]
        return [(movie, dot_products[movie] + self.means[user]) for movie in top_movies]

    def candidates(self, user, seen, limit):
        """Return (movie, prediction, scaled score) for the user's collaborative candidates."""
        unseen = [pair for pair in self.best(user, 2 * limit) if pair[0] not in seen]
        scores = scaled([prediction for _, prediction in unseen]) if unseen else []
        return [(*pair, score) for pair, score in zip(unseen, scores)][:limit]


def compute_loss(train, user_factors, movie_factors, reg_param=0.1):
    """Return the mean of squared error plus L2 penalty over (user, movie, centred rating) rows."""
    return statistics.fmean(
        (user_factors[u] @ movie_factors[m] - rating) ** 2
        + reg_param
        * (user_factors[u] @ user_factors[u] + movie_factors[m] @ movie_factors[m])
        for u, m, rating in train
    )


def fit(train, rank=50, iterations=15, reg_param=0.1):
    """Fit factors by alternating least squares, solving for one user or movie at a time."""
    ratings_by_user = defaultdict(list)
    ratings_by_movie = defaultdict(list)
    for user, movie, rating in train:
        ratings_by_user[user].append((movie, rating))
        ratings_by_movie[movie].append((user, rating))

    def solve(ratings, fixed_factors):
        design_matrix = np.array([fixed_factors[entity_id] for entity_id, _ in ratings])
        gram = design_matrix.T @ design_matrix + reg_param * len(ratings) * np.eye(rank)
        return np.linalg.solve(
            gram, design_matrix.T @ [rating for _, rating in ratings]
        )

    rng = np.random.default_rng(0)
    user_factors = {
        user: rng.normal(size=rank) / math.sqrt(rank) for user in ratings_by_user
    }
    for _ in range(iterations):
        movie_factors = {
            movie: solve(ratings, user_factors)
            for movie, ratings in ratings_by_movie.items()
        }
        user_factors = {
            user: solve(ratings, movie_factors)
            for user, ratings in ratings_by_user.items()
        }
    return user_factors, movie_factors


def compute_content_scores(seeds, seen, weighted_neighbors):
    """Return the scaled, rank-discounted score of each unseen neighbor of the seed movies.

    `weighted_neighbors` holds (weight, neighbor lists by movie) pairs.
    """
    raw_scores = defaultdict(float)
    for seed in seeds:
        for weight, neighbors in weighted_neighbors:
            unseen = [movie for movie in neighbors.get(seed, []) if movie not in seen]
            for rank, movie in enumerate(unseen, 1):
                raw_scores[movie] += weight / math.log2(rank + 1)
    return (
        dict(zip(raw_scores, scaled(list(raw_scores.values())))) if raw_scores else {}
    )


def blend(collab, content, collab_weight=0.75):
    """Return (movie, collaborative score, content score, hybrid score) rows, best first."""
    scores = [(m, collab.get(m, 0.0), content.get(m, 0.0)) for m in {*collab, *content}]
    rows = [
        (movie, a, b, collab_weight * a + (1 - collab_weight) * b)
        for movie, a, b in scores
    ]
    return sorted(
        rows, key=lambda r: (-round(r[3], 9), -round(r[1], 9), -round(r[2], 9), r[0])
    )


def compute_sampled_metrics(positives, pools, scores, hits_require_score=False):
    """Compute ranking metrics from each user's positives, candidate pool and hybrid scores."""
    ranks = []
    retrieved_counts = []
    users = [user for user in positives if scores.get(user)]
    for user in users:
        ranking = sorted(
            pools[user], key=lambda m: (-round(scores[user].get(m, -1), 9), m)
        )
        for movie in positives[user]:
            can_hit = ranking and (movie in scores[user] or not hits_require_score)
            ranks.append(ranking.index(movie) + 1 if can_hit else 100)
        retrieved_counts.append(len(positives[user] & scores[user].keys()))
    return {
        "positives_evaluated": len(ranks),
        "users_evaluated": len(users),
        "positive_scored_rate": sum(retrieved_counts) / len(ranks),
        "user_retrieval_rate": statistics.fmean(
            count > 0 for count in retrieved_counts
        ),
        **{
            f"hit_at_{k}": statistics.fmean(rank <= k for rank in ranks)
            for k in (1, 5, 10, 20)
        },
        "ndcg_at_20": statistics.fmean(
            (rank <= 20) / math.log2(rank + 1) for rank in ranks
        ),
    }
