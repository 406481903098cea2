"""Assign synthetic personas, offers and order times to real rows.

Every value is derived from the seed and the row's key, so results are reproducible on any cluster.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_add,
    floor,
    isnull,
    lit,
    lpad,
    when,
)

from tillroll.functions.draws import (
    DEFAULT_SEED,
    choice,
    integer_between,
    uniform,
    weighted_choice,
)
from tillroll.functions.money import PRICE_TYPE, discounted_price, format_percent

# Persona probabilities by age group.
YOUNG_AGE_THRESHOLD = 30
YOUNG_PERSONA_WEIGHTS = {"Trend_Setter": 0.6, "Bargain_Hunter": 0.4}
OLDER_PERSONA_WEIGHTS = {"Premium_Loyalist": 0.7, "Practical_Buyer": 0.3}

# Uniformly sampled discount percentages per persona, with a default for all others.
DISCOUNTS_BY_PERSONA = {"Bargain_Hunter": (15, 25, 40), "Premium_Loyalist": (0,)}
DEFAULT_DISCOUNTS = (0, 0, 10, 20)

# Order time distribution: date range, weekday weight (weekend days have weight 1) and hours.
START_DATE = date(2025, 1, 1)
N_DAYS = 366
WEEKDAY_WEIGHT = 0.7
OPENING_HOURS = (8, 23)


def assign_persona(customers: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample a missing ``persona`` by age, where age is known; ``was_drawn`` flags those rows."""
    random_value = uniform(seed, "persona", "customer_id")
    age = col("age")
    sampled_persona = when(
        age < YOUNG_AGE_THRESHOLD, weighted_choice(random_value, YOUNG_PERSONA_WEIGHTS)
    ).when(
        age >= YOUNG_AGE_THRESHOLD, weighted_choice(random_value, OLDER_PERSONA_WEIGHTS)
    )
    was_drawn = isnull("persona") & age.isNotNull()
    return customers.withColumns(
        {"persona": coalesce("persona", sampled_persona), "was_drawn": was_drawn}
    )


def assign_discount(
    df: DataFrame,
    keys: Sequence[str],
    discounts_by_persona: Mapping[str, Sequence[int]] = DISCOUNTS_BY_PERSONA,
    default_discounts: Sequence[int] = DEFAULT_DISCOUNTS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``offer_discount`` by persona and apply it to ``base_price`` to get ``offer_price``."""
    random_value = uniform(seed, "discount", *keys)
    persona_cases = [
        when(col("persona") == persona, choice(random_value, percents))
        for persona, percents in discounts_by_persona.items()
    ]
    percent = coalesce(*persona_cases, choice(random_value, default_discounts))
    price = discounted_price(col("base_price"), percent).cast(PRICE_TYPE)
    return df.withColumns(
        {"offer_discount": format_percent(percent), "offer_price": price}
    )


def assign_order_time(
    df: DataFrame,
    key: str,
    start_date: date = START_DATE,
    n_days: int = N_DAYS,
    weekday_weight: float = WEEKDAY_WEIGHT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample a ``sale_date``, with weekend days weighted 1, and a ``txn_time`` in opening hours."""
    day_weights = {
        offset: (
            weekday_weight if (start_date + timedelta(offset)).weekday() < 5 else 1.0
        )
        for offset in range(7)
    }
    n_weeks = sum(day_weights[offset % 7] for offset in range(n_days)) / sum(
        day_weights.values()
    )
    # The integer part selects the week, and the fractional part selects the day within that week.
    week_position = uniform(seed, "day", key) * n_weeks
    offset = floor(week_position) * 7 + weighted_choice(
        week_position - floor(week_position), day_weights
    )
    hour = integer_between(uniform(seed, "hour", key), *OPENING_HOURS)
    minute = integer_between(uniform(seed, "minute", key), 0, 59)
    time_parts = [lpad(part.cast("string"), 2, "0") for part in (hour, minute, lit(0))]
    return df.withColumns(
        {
            "sale_date": date_add(lit(start_date), offset.cast("int")),
            "txn_time": concat_ws(":", *time_parts),
        }
    )
