"""Deterministic test data generation: weighted product assignment and defect injection."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.draws import DEFAULT_SEED, KeyedRandom
from ordermill.functions.times import add_days
from ordermill.operators.sampling import weighted_choice
from ordermill.plans.bronze.assembly import mask_cancelled

TEST_GROUPS = (1, 2, 3, 4)


def weight_shares(catalog: DataFrame) -> DataFrame:
    """Compute each product's share of the total popularity weight; null if its weight is null or the total is 0."""
    total = catalog.agg(F.sum("weight")).scalar()
    return catalog.select(
        "product_id",
        "product_name",
        "weight",
        F.try_divide("weight", total).alias("weight_share"),
    )


def assign_products(
    accounts: DataFrame, catalog: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each customer a product, sampled in proportion to its weight, and a random test group."""
    rng = KeyedRandom(["customer_id"], seed)
    assignments = weighted_choice(
        accounts.select("customer_id"),
        rng.fraction("product"),
        catalog,
        "product_id",
        "weight",
    )
    return assignments.withColumn("test_group", rng.choice("test_group", TEST_GROUPS))


@dataclass(frozen=True)
class DefectRates:
    """The fraction of rows affected by each defect."""

    lost_review: float = 0.02
    lost_price: float = 0.05
    negative_quantity: float = 0.005
    shipped_early: float = 0.002
    repeated: float = 0.005
    spelt_out_email: float = 0.01
    padded_name: float = 0.01


def inject_defects(
    orders: DataFrame, rates: DefectRates = DefectRates(), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject defects into orders, which must have unique IDs. Duplicates get ``copy_no`` 2, all other rows 1.

    Contact details are corrupted after rows are duplicated, so two copies of an order can differ.
    """
    order_rng = KeyedRandom(["order_id"], seed)
    copy_rng = KeyedRandom(["order_id", "copy_no"], seed)

    def corrupt_column(
        column: str, rng: KeyedRandom, defect: str, bad_value: Column
    ) -> Column:
        return F.when(rng.chance(defect, getattr(rates, defect)), bad_value).otherwise(
            F.col(column)
        )

    early_shipping_date = add_days(
        F.col("order_date"), -order_rng.integer("days_early", 1, 4)
    )
    order_defects = {
        "review": corrupt_column("review", order_rng, "lost_review", F.lit(None)),
        "unit_price": corrupt_column(
            "unit_price", order_rng, "lost_price", F.lit(None)
        ),
        "quantity": corrupt_column(
            "quantity", order_rng, "negative_quantity", F.lit(-1)
        ),
        "shipping_date": corrupt_column(
            "shipping_date", order_rng, "shipped_early", early_shipping_date
        ),
    }
    copy_count = F.when(order_rng.chance("repeated", rates.repeated), 2).otherwise(1)
    malformed_email = F.replace("customer_email", F.lit("@"), F.lit(" at "))
    padded_name = F.concat(F.lit(" "), "customer_name", F.lit(" "))
    copy_defects = {
        "customer_email": corrupt_column(
            "customer_email", copy_rng, "spelt_out_email", malformed_email
        ),
        "customer_name": corrupt_column(
            "customer_name", copy_rng, "padded_name", padded_name
        ),
    }
    return (
        orders.withColumns(order_defects)
        .withColumn("copy_no", F.explode(F.sequence(F.lit(1), copy_count)))
        .withColumns(copy_defects)
        .transform(mask_cancelled)
    )
