"""Check that each model outperforms a simple baseline on held-out orders.

Models are evaluated on a synthetic dataset with known patterns and on the largest sample tables.
"""

import itertools
from collections import Counter
from datetime import datetime, timedelta
from random import Random
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest

from ordermill.plans.models import anomalies, matching, queries, reviews
from ordermill.schema import TABLE_TYPES
from tests.helpers import assert_same_rows, make_df, order, write_tables

_LAST_DAY = datetime(2024, 12, 31)
_OPTIONAL_COLUMNS = (
    "customer_id",
    "product_id",
    "category",
    "supplier",
    "customer_state",
    "payment_method",
    "unit_price",
)


def generate_synthetic_orders() -> list[dict]:
    """Generate orders with known patterns for the models to learn.

    Each customer prefers one category, prices rise in July, shipping time varies by supplier,
    and higher-priced orders are cancelled more often.
    """
    rng, orders = Random(8), []
    days = [_LAST_DAY - timedelta(days=age) for age in range(366)]
    for order_id, day in enumerate(
        rng.choices(days, [3 - day.weekday() // 5 * 2 for day in days], k=8000)
    ):
        customer = int(900 * rng.random() ** 2)
        category = customer % 6 if rng.random() < 0.8 else rng.randrange(6)
        product = category * 100 + int(40 * rng.random() ** 2)
        price = (
            5.0
            * 2 ** (product % 7)
            * (1.3 if day.month > 6 else 1)
            * rng.choice([1] * 7 + [0.9, 0.8])
        )
        payment = rng.choice(["Pix", "Boleto"])
        is_cancelled = rng.random() < (0.03 + 0.04 * (product % 7)) * (
            1.5 if payment == "Boleto" else 1
        )
        ordered_at = day + timedelta(hours=rng.uniform(8, 22))
        shipped_at = ordered_at + timedelta(
            days=1 + 2 * (product % 5) + rng.expovariate(2)
        )
        row = order(
            order_id,
            order_date=ordered_at,
            shipping_date=shipped_at,
            unit_price=price,
            payment_method=payment,
        )
        row |= {"customer_id": customer, "product_id": product}
        row |= {"category": f"C{category}", "supplier": f"S{product % 5}"}
        row |= {"status": "Cancelado", "shipping_date": None} if is_cancelled else {}
        orders.append(
            row | ({rng.choice(_OPTIONAL_COLUMNS): None} if order_id % 25 == 0 else {})
        )
    return [
        *orders,
        order(
            8000,
            order_date=_LAST_DAY,
            shipping_date=None,
            product_id=-1,
            unit_price=-3.0,
            quantity=0,
        ),
    ]


class Shop:
    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.orders = pd.read_parquet(f"{data_dir}/silver_orders.parquet")
        day = self.orders.order_date.dt.normalize()
        self.orders["age"] = (day.max() - day).dt.days
        self.earlier, self.recent = (
            self.orders[self.orders.age >= 90],
            self.orders[self.orders.age < 90],
        )


@pytest.fixture(scope="module", params=["made_up", "sample"])
def shop(request, data_root, tmp_path_factory) -> Shop:
    if request.param == "sample":
        return Shop(str(data_root / "sf0.1"))
    orders = generate_synthetic_orders()
    return Shop(
        write_tables(
            tmp_path_factory.mktemp("shop"), silver_orders=orders, raw_orders=orders
        )
    )


def area_under_curve(scores: pd.Series, is_positive: pd.Series) -> float:
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_segments_are_compact_and_assign_customers_to_nearest_centroid(spark, shop):
    result = (
        queries.customer_segments(spark, shop.data_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    revenue = (shop.orders.quantity * shop.orders.unit_price).where(
        shop.orders.unit_price > 0, 0
    )
    customers = shop.orders.assign(spent=revenue).groupby("customer_id")
    features = np.column_stack(
        [customers.age.min(), customers.size(), customers.spent.sum()]
    )
    assert np.allclose(result[["recency_days", "orders", "revenue"]], features)

    points = (np.log1p(features) - np.log1p(features).mean(axis=0)) / np.log1p(
        features
    ).std(axis=0)
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == result.segment) >= 0.97
    assert ((points - centroids[result.segment]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_cancellation_model_beats_payment_method_baseline_and_is_calibrated(
    spark, shop
):
    result = (
        queries.predict_cancellation(spark, shop.data_dir)
        .toPandas()
        .merge(shop.recent, on="order_id")
    )
    assert (
        len(result) == shop.recent.status.count()
        and result.probability.between(0, 1).all()
    )
    labeled = shop.earlier.dropna(subset="status")
    cancelled = labeled.status == "Cancelado"
    baseline = result.payment_method.map(
        cancelled.groupby(labeled.payment_method).mean()
    ).fillna(cancelled.mean())
    assert area_under_curve(result.probability, result.cancelled) > area_under_curve(
        baseline, result.cancelled
    )
    assert result.probability.mean() == pytest.approx(result.cancelled.mean(), rel=0.25)


def test_shipping_days_model_beats_median_baseline(spark, shop):
    result = queries.predict_shipping_days(spark, shop.data_dir).toPandas()
    assert (
        sorted(result.order_id) == sorted(shop.recent.order_id)
        and (result.predicted_days >= 0).all()
    )
    median = (
        shop.earlier.shipping_date - shop.earlier.order_date
    ).median() / timedelta(days=1)
    assert (result.actual_days - result.predicted_days).abs().mean() <= 0.8 * (
        result.actual_days - median
    ).abs().mean()


def test_price_model_beats_product_mean_baseline_on_holdout(spark, shop):
    result = queries.estimate_unit_prices(spark, shop.data_dir).toPandas()
    raw = pd.read_parquet(f"{shop.data_dir}/raw_orders.parquet").dropna(
        subset=["product_id", "order_date"]
    )
    is_held_out = raw.order_date.dt.day % 5 == 0
    assert (
        len(result) == (is_held_out | raw.unit_price.isna()).sum()
        and (result.estimated_price > 0).all()
    )
    training = raw[~is_held_out & (raw.unit_price > 0)]
    holdout = result[result.unit_price > 0]
    baseline = holdout.product_id.map(
        training.groupby("product_id").unit_price.mean()
    ).fillna(training.unit_price.mean())
    error = (holdout.estimated_price / holdout.unit_price - 1).abs().median()
    assert error <= 0.9 * (baseline / holdout.unit_price - 1).abs().median()


def test_recommendations_exclude_past_purchases_and_beat_best_seller_hit_rate(
    spark, shop
):
    def group_products_by_customer(orders: pd.DataFrame) -> dict:
        return (
            orders.dropna(subset=["customer_id", "product_id"])
            .groupby("customer_id")
            .product_id.agg(set)
            .to_dict()
        )

    past_purchases = group_products_by_customer(shop.earlier)
    holdout_purchases = group_products_by_customer(shop.recent)
    result = queries.recommend_products(spark, shop.data_dir).toPandas()
    recommendations = group_products_by_customer(result)
    assert (
        recommendations.keys() <= past_purchases.keys()
        and result.product_id.isin(shop.earlier.product_id).all()
    )
    assert (
        result.position == result.groupby("customer_id").position.rank(method="first")
    ).all()
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, products in past_purchases.items():
        baseline = [
            product
            for product in best_sellers[: len(products) + 10]
            if product not in products
        ][:10]
        recommended = recommendations.get(customer, set())
        relevant = holdout_purchases.get(customer, set())
        assert len(recommended) == len(baseline) and not recommended & products
        hits += not relevant.isdisjoint(recommended)
        baseline_hits += not relevant.isdisjoint(baseline)
    assert hits >= 1.05 * baseline_hits


def test_churn_model_beats_recency_baseline_and_is_calibrated(spark, shop):
    result = (
        queries.predict_customer_churn(spark, shop.data_dir)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert list(result.recency_days) == list(
        shop.earlier.groupby("customer_id").age.min() - 89
    )
    assert list(result.churned) == list(~result.index.isin(shop.recent.customer_id))
    assert result.probability.between(0, 1).all()
    assert area_under_curve(result.probability, result.churned) > area_under_curve(
        result.recency_days, result.churned
    )
    assert result.probability.mean() == pytest.approx(result.churned.mean(), abs=0.06)


def test_learns_topics_and_sentiment_of_unknown_words_from_reviews(spark):
    # The reviews are synthetic. Only "ótimo" and "ruim" are in the seed lexicon.
    topics = ["prazo", "pacote", "tom da cor", "manual"]
    texts = [
        f"O {first} {known} e o {second} {unknown}"
        for known, unknown in (("ficou ótimo", "arrasou"), ("ficou ruim", "emperrou"))
        for first, second in itertools.permutations(topics, 2)
    ]
    target_texts = [
        "Olha, o prazo emperrou, mas o tom da cor arrasou",
        "O prazo arrasou!",
        "O prazo emperrou",
        "Chegou",
        None,
    ]
    orders = [order(1, review=text, supplier="Outro") for text in texts] + [
        order(2, review=text) for text in target_texts
    ]
    report = (
        reviews.topic_report(make_df(spark, orders))
        .where("supplier = 'Oleiro'")
        .drop("supplier", "order_month")
    )
    expected = [
        ("prazo", 3, 0.75, 1, 2, -1 / 3),
        ("tom da cor", 1, 0.25, 1, 0, 1.0),
        (None, 2, 0.5, 0, 0, 0.0),
    ]
    assert_same_rows(report, expected)


def test_demand_forecast_beats_seasonal_naive_baseline(spark, shop):
    result = queries.forecast_category_demand(spark, shop.data_dir).toPandas()
    daily_counts = shop.orders.groupby(["category", "age"]).size()
    keys = list(
        zip(
            result.category,
            [(result.order_day.max() - day).days for day in result.order_day],
        )
    )
    assert len(result) == 28 * shop.orders.category[shop.orders.age >= 28].nunique()
    assert list(result.actual_orders) == [daily_counts.get(key, 0) for key in keys]
    baseline = [daily_counts.get((category, 28 + age % 7), 0) for category, age in keys]
    assert (result.actual_orders - result.forecast_orders).abs().mean() < (
        result.actual_orders - baseline
    ).abs().mean()


def _make_recency_filter(days: int):
    return lambda row: row["order_date"] >= _LAST_DAY - timedelta(days=days - 1)


@pytest.mark.parametrize(
    "query, columns, is_held_out, other_outcome",
    [
        (
            queries.predict_cancellation,
            ["order_id", "probability"],
            _make_recency_filter(90),
            {"status": "Cancelado"},
        ),
        (
            queries.predict_shipping_days,
            ["order_id", "predicted_days"],
            _make_recency_filter(90),
            {"shipping_date": None},
        ),
        (
            queries.forecast_category_demand,
            ["category", "order_day", "forecast_orders"],
            _make_recency_filter(28),
            {"category": "C0"},
        ),
        (
            queries.estimate_unit_prices,
            ["order_id", "estimated_price"],
            lambda row: row["order_date"].day % 5 == 0,
            {"unit_price": 1.0},
        ),
        (
            queries.recommend_products,
            ["customer_id", "position", "product_id"],
            _make_recency_filter(90),
            {"product_id": 501},
        ),
        (
            queries.predict_customer_churn,
            ["customer_id", "probability"],
            _make_recency_filter(90),
            {"customer_id": 1},
        ),
    ],
    ids=["cancellation", "shipping", "demand", "prices", "suggestions", "churn"],
)
def test_holdout_labels_do_not_leak_into_model(
    spark, tmp_path, query, columns, is_held_out, other_outcome
):
    def get_predictions(folder: str, orders: list[dict]) -> list[float]:
        data_dir = write_tables(
            tmp_path / folder, silver_orders=orders, raw_orders=orders
        )
        return [
            row[-1] for row in sorted(query(spark, data_dir).select(*columns).collect())
        ]

    orders = generate_synthetic_orders()[-500:]
    altered = [row | other_outcome if is_held_out(row) else row for row in orders]
    assert get_predictions("altered", altered) == pytest.approx(
        get_predictions("true", orders), rel=1e-6
    )


def test_injected_anomalies_score_highest_with_expected_main_signal(spark):
    orders = generate_synthetic_orders()
    price_outlier, quantity_outlier, shipping_outlier, hour_outlier = outliers = [
        row for row in orders if None not in row.values()
    ][:4]
    price_outlier["unit_price"] *= 100
    quantity_outlier["quantity"] = 500
    shipping_outlier["shipping_date"] += timedelta(days=300)
    hour_outlier["order_date"] = hour_outlier["order_date"].replace(hour=3)
    scores = anomalies.anomaly_scores(make_df(spark, orders)).toPandas()
    top_anomalies = scores.nlargest(10, "anomaly_score").set_index("order_id")
    assert len(scores) == len(orders) and (scores.anomaly_score >= 0).all()
    assert [top_anomalies.main_signal.get(row["order_id"]) for row in outliers] == [
        "price",
        "quantity",
        "shipping",
        "hour",
    ]


def test_matches_misspelled_duplicate_accounts_but_not_on_name_alone(spark):
    # All names and addresses are synthetic.
    rng = Random(2)
    unrelated_accounts = [
        (
            number,
            "".join(rng.choices(ascii_lowercase, k=12)),
            f"user{number}@x.example",
            f"Town {number % 50}",
            "SP",
        )
        for number in range(100, 900)
    ]
    accounts = [
        (1, "Joana Figueiredo", "joana.f@x.example", "Lins", "SP"),
        (2, " JOANA FIGEUIREDO", "joanaf at y.example", "Bauru", "SP"),
        (3, "Joãna Figueredo", "other@z.example", "lins", "sp"),
        (4, "Joana Figueiredo", "jf@x.example", "Recife", "PE"),
        (5, "Otávio Bastos", "ob@x.example", None, None),
        (6, "Otavio Basttos", "OB@y.example", None, None),
        (7, "Helena Prado", "ob@z.example", None, None),
        (8, None, "nobody@x.example", "Itu", "SP"),
        (9, "", "nobody@y.example", "Itu", "SP"),
        *[
            (number, "Maria Silva", f"maria{number}@x.example", "Town 1", "SP")
            for number in range(10, 40)
        ],
        *[
            (number, "Ivo Cupom", f"ivo@{number}.example", "Tatuí", "SP")
            for number in range(1000, 1400)
        ],
    ]
    matches = matching.match_accounts(
        make_df(spark, accounts + unrelated_accounts, TABLE_TYPES["customer_accounts"])
    )
    clusters = [[1, 2, 3], [5, 6], range(1000, 1400)]
    expected = [
        (customer_id, cluster[0], len(cluster))
        for cluster in clusters
        for customer_id in cluster
    ]
    assert sorted(row[:3] for row in matches.collect()) == expected


def test_names_share_variant_iff_equal_after_at_most_one_deletion_each(spark):
    names = [
        "".join(letters)
        for length in range(1, 5)
        for letters in itertools.product("abé", repeat=length)
    ]
    accounts = make_df(
        spark, enumerate(names), {"customer_id": "bigint", "name": "string"}
    )
    actual = (
        matching.generate_name_variants(accounts)
        .toPandas()
        .groupby("variant")
        .customer_id.agg(sorted)
    )
    expected = {}
    for customer_id, name in enumerate(names):
        for variant in {name[:i] + name[i + 1 :] for i in range(len(name) + 1)}:
            expected.setdefault(variant, []).append(customer_id)
    assert sorted(actual) == sorted(expected.values())


def test_long_names_are_compared_without_truncation(spark):
    name = "".join(Random(1).choices(ascii_lowercase, k=40_000))
    names = [name, name[:39_000] + name[39_001:], f"{name[:-3]}123"]
    accounts = [
        (customer_id, text, "long@x.example", "Lins", "SP")
        for customer_id, text in enumerate(names)
    ]
    matches = matching.match_accounts(
        make_df(spark, accounts, TABLE_TYPES["customer_accounts"])
    )
    assert sorted(row[:3] for row in matches.collect()) == [(0, 0, 2), (1, 0, 2)]
