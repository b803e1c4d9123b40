"""Subscriber lifetimes, recurring revenue, email domains and an anonymised release of user rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_analytics.functions import business_date, utc_date
from subscriber_analytics.operators.components import join_per_key
from subscriber_analytics.operators.ordering import SOURCE_ORDER
from subscriber_analytics.session import reliable_checkpoint

PLACEHOLDER_EMAIL = "test@example.com"
TENURE_DAYS = 30
AGE_BAND_YEARS = 10


def email_domain_mix(users: DataFrame, placeholder: str = PLACEHOLDER_EMAIL) -> DataFrame:
    """Users per email domain and plan; rows with the placeholder address are counted apart.

    An email without '@' has a null domain.
    """
    domain = F.when(F.col("email").contains("@"), F.substring_index("email", "@", -1))
    is_placeholder = F.col("email") == F.lit(placeholder)
    return users.groupBy(domain.alias("domain"), "subscription_type").agg(
        F.count_if(~is_placeholder).alias("users"), F.count_if(is_placeholder).alias("placeholder_users")
    )


def plan_survival_curve(users: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of how long users stay on each plan, in periods of 30 days.

    Inactive users left at their last login; active ones are only known to
    have stayed until then. Users whose last login precedes their sign-up
    are left out. Rows are first counted per plan and tenure, so the windows
    see one row per tenure, however many users a plan has.
    """
    tenure = F.floor(F.datediff("last_login", "signup_date") / TENURE_DAYS).cast("int")
    counted = (
        users.where(F.col("last_login") >= F.col("signup_date"))
        .groupBy("subscription_type", tenure.alias("tenure"))
        .agg(F.count(F.lit(1)).alias("_users"), F.count_if(~F.col("is_active")).alias("churned"))
    )
    per_plan = Window.partitionBy("subscription_type")
    this_or_longer = per_plan.orderBy("tenure").rowsBetween(0, Window.unboundedFollowing)
    up_to_this = per_plan.orderBy("tenure").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = counted.withColumn("at_risk", F.sum("_users").over(this_or_longer))
    staying = F.product(1 - F.col("churned") / F.col("at_risk")).over(up_to_this)
    return at_risk.select("subscription_type", "tenure", "at_risk", "churned", staying.alias("survival"))


def monthly_revenue_movements(rows: DataFrame) -> DataFrame:
    """Opening and closing recurring revenue per month, and what moved it.

    A user pays the spend of their last row landed by the end of a month, if
    active and positive. Rows are first reduced to one per email and month,
    so an email's history is no longer than the calendar.
    """
    amount = F.when(F.col("is_active") & (F.col("monthly_spend") > 0), F.col("monthly_spend")).otherwise(F.lit(0))
    monthly = rows.groupBy("email", F.trunc(utc_date("landed_at"), "month").alias("month")).agg(
        F.max_by(amount.cast("decimal(18,2)"), F.struct(*SOURCE_ORDER)).alias("amount")
    )
    by_month = Window.partitionBy("email").orderBy("month")
    earlier = by_month.rowsBetween(Window.unboundedPreceding, -1)
    moves = monthly.select(
        "month",
        (F.col("amount") - F.coalesce(F.lag("amount").over(by_month), F.lit(0))).alias("change"),
        F.coalesce(F.lag("amount").over(by_month) > 0, F.lit(False)).alias("paying"),
        F.coalesce(F.max("amount").over(earlier) > 0, F.lit(False)).alias("paid_before"),
        (F.col("amount") > 0).alias("pays"),
    )
    kinds = {
        "new_revenue": ~F.col("paid_before"),
        "returned": F.col("paid_before") & ~F.col("paying"),
        "expansion": F.col("paying") & (F.col("change") > 0),
        "contraction": F.col("paying") & F.col("pays") & (F.col("change") < 0),
        "lost": F.col("paying") & ~F.col("pays"),
    }
    money = "decimal(28,2)"
    summed = reliable_checkpoint(
        moves.groupBy("month").agg(
            F.sum("change").cast(money).alias("_net"),
            *[F.sum(F.when(fits, F.col("change"))).cast(money).alias(kind) for kind, fits in kinds.items()],
        )
    )
    months = summed.agg(F.min("month").alias("first"), F.max("month").alias("last")).select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month")
    )
    # One row per calendar month from here on.
    filled = months.join(summed, "month", "left").fillna(0)
    closing = F.sum("_net").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return filled.withColumn("closing", closing.cast(money)).select(
        F.date_format("month", "yyyy-MM").alias("month"),
        (F.col("closing") - F.col("_net")).cast(money).alias("opening"),
        *kinds,
        "closing",
    )


def restated_monthly_revenue(rows: DataFrame) -> DataFrame:
    """Paying users and revenue per month and plan, as reported when the month closed and as known now.

    A month closes one day after its end. Late files change it only in
    hindsight, though they count for the months that closed after them. A
    user's row for a month is the one with the latest business date up to its
    end; they pay if it is active and its spend positive.

    Each row counts from a month on: now from that of its business date, and
    in the reports from the first month that closed after it landed as well.
    Rows are reduced to one per email, view and such month, so an email's
    history is no longer than the calendar. A user then adds to a plan in the
    month they join it and takes off in the month they leave it.
    """
    day = business_date("src_file")
    month = F.trunc(day, "month")
    closed = F.greatest(month, F.trunc(F.date_sub(utc_date("landed_at"), 1), "month"))
    views = F.array(
        F.struct(F.lit("reported").alias("view"), closed.alias("month")), F.struct(F.lit("final").alias("view"), month.alias("month"))
    )
    pays = F.col("is_active") & (F.col("monthly_spend") > 0)
    state = F.struct(
        day.alias("day"), *SOURCE_ORDER, "subscription_type", F.when(pays, F.col("monthly_spend")).alias("revenue")
    )
    latest = (
        rows.where(day.isNotNull())
        .select("email", state.alias("state"), views.alias("views"))
        .select("email", "state", F.inline("views"))
        .groupBy("email", "view", "month")
        .agg(F.max("state").alias("state"))
    )
    by_month = Window.partitionBy("email", "view").orderBy("month")
    known = latest.withColumn("now", F.max("state").over(by_month)).withColumn("before", F.lag("now").over(by_month))

    def moves(version: str, sign: int):
        revenue = F.col(f"{version}.revenue")
        return F.struct(
            F.col(f"{version}.subscription_type").alias("subscription_type"),
            F.when(revenue.isNotNull(), F.lit(sign)).otherwise(F.lit(0)).alias("users"),
            (F.coalesce(revenue, F.lit(0)) * F.lit(sign)).cast("decimal(18,2)").alias("revenue"),
        )

    left = F.when(F.col("before").isNotNull(), F.array(moves("before", -1))).otherwise(F.array())
    changes = known.select("view", "month", F.inline(F.concat(F.array(moves("now", 1)), left)))
    figures = [("reported", "users"), ("reported", "revenue"), ("final", "users"), ("final", "revenue")]
    summed = reliable_checkpoint(
        changes.groupBy("subscription_type", "month").agg(
            F.max(F.when(F.col("view") == "final", F.col("month"))).alias("delivered"),
            *[F.coalesce(F.sum(F.when(F.col("view") == view, F.col(name))), F.lit(0)).alias(f"{view}_{name}") for view, name in figures],
        )
    )
    # One row per plan and month with changes from here on; each holds until the plan's next one.
    last = summed.agg(F.max("delivered").alias("last"))
    of_plan = Window.partitionBy("subscription_type").orderBy("month")
    types = {"users": "long", "revenue": "decimal(28,2)"}
    until = F.coalesce(F.add_months(F.lead("month").over(of_plan), -1), "last")
    totals = (
        summed.join(F.broadcast(last), F.col("month") <= F.col("last"))
        .select(
            "subscription_type", "month", until.alias("until"),
            *[F.sum(f"{view}_{name}").over(of_plan).cast(types[name]).alias(f"{view}_{name}") for view, name in figures],
        )
        .withColumn("month", F.explode(F.expr("sequence(month, until, interval 1 month)")))
    )
    return totals.where((F.col("reported_users") > 0) | (F.col("final_users") > 0)).select(
        F.date_format("month", "yyyy-MM").alias("month"), "subscription_type", *[f"{view}_{name}" for view, name in figures]
    )


def anonymised_release(users: DataFrame, k: int = 10) -> DataFrame:
    """User rows without identifiers in which every combination of age band, country and plan has at least k rows.

    A combination with fewer rows loses its country; where even the rows of
    an age band and plan that lost theirs are fewer than k, they are withheld.
    """
    combination = ["age_band", "country", "subscription_type"]
    band = (F.floor(F.col("age") / AGE_BAND_YEARS) * AGE_BAND_YEARS).cast("int")
    rows = reliable_checkpoint(
        users.select(band.alias("age_band"), "country", "subscription_type", "is_active", "monthly_spend")
    )
    sizes = reliable_checkpoint(rows.groupBy(*combination).agg(F.count(F.lit(1)).alias("n")))
    rare = F.col("n") < k
    coarse = sizes.where(rare).groupBy("age_band", "subscription_type").agg(F.sum("n").alias("_coarse"))
    released = sizes.join(coarse, ["age_band", "subscription_type"], "left").where(~rare | (F.col("_coarse") >= k))
    decided = released.select(*combination, "n", F.when(~rare, F.col("country")).alias("_shown"))
    return join_per_key(rows, decided, combination, rows.count()).select(
        "age_band", F.col("_shown").alias("country"), "subscription_type", "is_active", "monthly_spend"
    )
