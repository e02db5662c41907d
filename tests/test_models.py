"""Validate models against brute-force references or held-out data. Review comments built here are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.feature import StopWordsRemover

from feedloom.models import queries, ratings, recommendations, sentiment, topics
from feedloom.models.biases import aggregate_rating_pairs
from feedloom.models.keyword_effects import DEFAULT_KEYWORDS
from feedloom.sources.store import Store
from feedloom.sources.tables import read_tables
from tests.support import create_df, read_rows, collect_rows, write_rows


def test_bias_adjusted_ratings_match_reference_implementation(spark, data_dir):
    rated_rows = [
        row[1:4]
        for row in read_rows(data_dir, "reviews")
        if row[2] is not None and row[3] in range(1, 6)
    ]
    mean = sum(rating for *_, rating in rated_rows) / max(len(rated_rows), 1)
    by_customer = defaultdict(list)
    by_product = defaultdict(list)
    for customer, product, rating in rated_rows:
        by_customer[customer].append((product, rating))
        by_product[product].append((customer, rating))

    def fit_biases(groups, fixed_biases):
        return {
            key: sum(r - mean - fixed_biases[other_id] for other_id, r in rows)
            / (len(rows) + 5)
            for key, rows in groups.items()
        }

    biases = dict.fromkeys(by_customer, 0)
    for _ in range(10):
        effects = fit_biases(by_product, biases)
        biases = fit_biases(by_customer, effects)

    actual = collect_rows(queries.bias_adjusted_ratings(spark, data_dir))
    assert sorted(row[0] for row in actual) == sorted(by_product)
    for product, *metrics in actual:
        observed = [rating for _, rating in by_product[product]]
        assert metrics == pytest.approx(
            [len(observed), sum(observed) / len(observed), mean + effects[product]],
            abs=1e-11,
        )


def test_sentiment_model_beats_majority_baseline_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    predictions = queries.learn_comment_sentiment(spark, sample_dir, str(tmp_path))
    test_rows = collect_rows(predictions.filter("split = 'test'"), "label", "predicted")
    accuracy = sum(label == predicted for label, predicted in test_rows) / len(
        test_rows
    )
    baseline_accuracy = max(Counter(label for label, _ in test_rows).values()) / len(
        test_rows
    )
    assert len(test_rows) >= 1000
    assert accuracy >= baseline_accuracy + 0.05

    model = Store(spark, str(tmp_path)).snapshot()
    assert collect_rows(
        model.read("evaluation"), "accuracy", "commonest_label_share"
    ) == [(accuracy, baseline_accuracy)]
    comments = [
        "Broken on arrival, avoid it",
        "BROKEN ON ARRIVAL, AVOID IT",
        "Excellent, works perfectly",
    ]
    scored_df = sentiment.predict_sentiment(
        model, create_df(spark, "review_id int, comments string", enumerate(comments))
    )
    assert sorted(collect_rows(scored_df)) == [
        (0, "Negative"),
        (1, "Negative"),
        (2, "Positive"),
    ]


def test_predicts_sentiment_for_every_nonblank_comment(spark, data_dir):
    comments = {
        row[0]: row[4]
        for row in read_rows(data_dir, "reviews")
        if (row[4] or "").strip()
    }
    actual = collect_rows(
        queries.learn_comment_sentiment(spark, data_dir), "review_id", "predicted"
    )
    assert sorted(review_id for review_id, _ in actual) == sorted(comments)
    assert {predicted for _, predicted in actual} <= set(sentiment.LABELS)
    comment_predictions = {
        (comments[review_id].lower(), predicted) for review_id, predicted in actual
    }
    assert len(comment_predictions) == len(dict(comment_predictions))


def test_predicted_ratings_beat_mean_baseline_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = sorted(
        collect_rows(
            queries.predict_missing_ratings(spark, sample_dir, str(tmp_path / "model"))
        )
    )
    y_train = [rating for _, rating, split, _ in predictions if split == "train"]
    y_true, y_pred = zip(
        *(
            (rating, predicted)
            for _, rating, split, predicted in predictions
            if split == "test"
        )
    )
    assert math.dist(y_true, y_pred) <= 0.9 * math.dist(
        y_true, [sum(y_train) / len(y_train)] * len(y_true)
    )

    relabeled = [
        (*row[:3], 1 if row[0] % 5 == 0 else row[3], *row[4:])
        for row in read_rows(sample_dir, "reviews")
    ]
    write_rows(tmp_path / "reviews.parquet", "reviews", relabeled)
    refit_predictions = sorted(
        collect_rows(queries.predict_missing_ratings(spark, str(tmp_path)))
    )
    assert [row[3] for row in refit_predictions] == pytest.approx(
        [row[3] for row in predictions], abs=1e-9
    )

    cold_start_df = create_df(spark, "reviews", [(1, -5)])
    scored_df = ratings.predict_ratings(
        Store(spark, str(tmp_path / "model")).snapshot(), cold_start_df
    )
    assert 1 <= scored_df.first().predicted_rating <= 5


def test_predicts_in_range_rating_for_every_review(spark, data_dir):
    actual = sorted(
        collect_rows(
            queries.predict_missing_ratings(spark, data_dir),
            "review_id",
            "predicted_rating",
        )
    )
    assert [review_id for review_id, _ in actual] == [
        row[0] for row in read_rows(data_dir, "reviews")
    ]
    assert all(1 <= rating <= 5 for _, rating in actual)


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(0)
    topic_terms = [
        "courier parcel delayed tracking depot",
        "hinge cracked rusty flimsy leaks",
        "refund ignored rude",
    ]
    rows = [
        (n, 1, 1, 1, "kettle " + " ".join(rng.sample(topic_terms[n % 3].split(), 3)))
        for n in range(600)
    ]
    rows += [(n, 1, 1, 5, "lovely kettle") for n in range(600, 900)] + [
        (900, 1, 1, 1, None)
    ]
    actual = dict(
        collect_rows(
            topics.complaint_topics(create_df(spark, "reviews", rows), 6, 2),
            "review_id",
            "theme",
        )
    )
    assert actual.pop(900) is None
    assert (
        sum(
            set(theme.split(", ")) <= set(topic_terms[n % 3].split())
            for n, theme in actual.items()
        )
        >= 0.95 * 600
    )


def test_assigns_topic_to_every_low_rated_review_with_content_words(spark, data_dir):
    stop_words = set(StopWordsRemover.loadDefaultStopWords("english"))
    low_rated = [
        row
        for row in read_rows(data_dir, "reviews")
        if row[3] is not None and row[3] <= 2
    ]
    expected_has_topic = [
        (
            row[0],
            bool(set(re.findall(r"[^\W\d_]{3,}", (row[4] or "").lower())) - stop_words),
        )
        for row in low_rated
    ]
    actual = sorted(collect_rows(queries.complaint_topics(spark, data_dir)))
    assert [(row[0], row[1] is not None) for row in actual] == expected_has_topic
    assert all(row[1:] == (None,) * 3 or (row[2] and 0 < row[3] <= 1) for row in actual)


def test_keyword_effects_match_ridge_regression_on_all_rated_reviews(spark, data_dir):
    rated_rows = [
        row for row in read_rows(data_dir, "reviews") if row[3] in range(1, 6)
    ]
    actual = {
        row[0]: row[1:] for row in collect_rows(queries.rating_drivers(spark, data_dir))
    }
    assert list(actual) == list(DEFAULT_KEYWORDS if rated_rows else [])
    design_matrix = [
        [1, *(word in (row[4] or "").lower() for word in actual)] for row in rated_rows
    ]
    penalties = np.eye(len(actual) + 1)[1:]
    intercept, *effects = np.linalg.lstsq(
        np.vstack([*design_matrix, penalties]),
        [row[3] for row in rated_rows] + [0] * len(actual),
    )[0]
    for index, (word, effect) in enumerate(zip(actual, effects), 1):
        assert actual[word] == pytest.approx(
            (sum(row[index] for row in design_matrix), effect, intercept), abs=1e-9
        )


def test_recommendations_match_brute_force_scoring(spark, data_dir):
    reviews, customers, products = read_tables(
        spark, data_dir, "reviews", "customers", "products"
    )
    model = recommendations.fit_preferences(aggregate_rating_pairs(reviews), products)
    catalogue = collect_rows(model.catalogue, "product_id", "shelf", "effect")
    affinities = {
        row[:2]: row[2]
        for row in collect_rows(model.tastes, "customer_id", "shelf", "taste")
    }
    reviewed = set(collect_rows(reviews, "customer_id", "product_id"))
    expected = []
    for (customer,) in collect_rows(customers, "customer_id"):
        ranking = sorted(
            (-effect - affinities.get((customer, category), 0), product)
            for product, category, effect in catalogue
            if (customer, product) not in reviewed
        )
        expected += [
            (customer, position, product)
            for position, (_, product) in enumerate(ranking[:5], 1)
        ]
    actual = queries.recommend_products(spark, data_dir)
    assert sorted(
        collect_rows(actual, "customer_id", "position", "product_id")
    ) == sorted(expected)


def test_preference_model_beats_mean_baseline_on_held_out_ratings(spark, sample_dir):
    reviews, products = read_tables(spark, sample_dir, "reviews", "products")
    test_filter = "pmod(hash(customer_id, product_id), 5) = 0"
    model = recommendations.fit_preferences(
        aggregate_rating_pairs(reviews.filter(f"NOT {test_filter}")), products
    )
    scored_df = (
        reviews.filter(f"{test_filter} AND rating BETWEEN 1 AND 5")
        .join(model.catalogue, "product_id")
        .join(model.customers, "customer_id", "left")
        .join(model.tastes, ["customer_id", "shelf"], "left")
        .fillna(0)
    )
    y_true, y_pred = zip(
        *collect_rows(
            scored_df.selectExpr("rating", f"{model.mean} + effect + bias + taste")
        )
    )
    assert math.dist(y_true, y_pred) <= 0.95 * math.dist(
        y_true, [model.mean] * len(y_true)
    )


def test_category_affinities_beat_bias_only_baseline_on_synthetic_preferences(spark):
    rng = random.Random(0)
    products = create_df(
        spark, "products", [(n, "Thing", f"shelf {n % 4}") for n in range(200)]
    )
    rows = [
        (
            0,
            customer,
            product,
            rng.choice([4, 5] if product % 4 == customer % 4 else [2, 3, 4]),
        )
        for customer in range(60)
        for product in rng.sample(range(200), 50)
    ]
    train_df = create_df(spark, "reviews", [row for i, row in enumerate(rows) if i % 5])
    model = recommendations.fit_preferences(aggregate_rating_pairs(train_df), products)
    test_df = create_df(spark, "reviews", rows[::5]).join(model.catalogue, "product_id")
    test_df = test_df.join(model.customers, "customer_id")
    scored_df = test_df.join(model.tastes, ["customer_id", "shelf"], "left").fillna(0)
    baseline_expr = f"{model.mean} + effect + bias"
    y_true, y_pred, y_baseline = zip(
        *collect_rows(
            scored_df.selectExpr("rating", f"{baseline_expr} + taste", baseline_expr)
        )
    )
    assert math.dist(y_true, y_pred) <= 0.9 * math.dist(y_true, y_baseline)
    customers = create_df(spark, "customers", [(customer,) for customer in range(60)])
    recommended = collect_rows(
        recommendations.recommend_products(train_df, customers, products),
        "customer_id",
        "product_id",
    )
    assert sum(
        customer % 4 == product % 4 for customer, product in recommended
    ) >= 0.95 * len(recommended)
