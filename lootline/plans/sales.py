"""Sales queries covering revenue, player spend and items."""

from pyspark.sql import DataFrame, SparkSession

from lootline.analytics import items, revenue, sketches
from lootline.plans.sql import ACTIONS, with_event_time
from lootline.sources.tables import read_table, read_tables


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases, buyers and revenue by day and purchase type, with all subtotals."""
    return revenue.compute_revenue_rollup(
        read_table(spark, data_dir, "landed_purchases")
    )


REVENUE_ROLLUP_SQL = f"""
SELECT ['day_type', 'day', 'type', 'total'][1 + grouping(event_date, event_type)] AS grain, event_date, event_type,
       count(*) AS num_purchases, count(*) - count(cost) AS num_unpriced, count(DISTINCT host) AS num_buyers,
       sum(cost)::BIGINT AS revenue
FROM {with_event_time("landed_purchases")} GROUP BY CUBE (event_date, event_type) HAVING count(*) > 0
"""


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all paying players by spend, with the cumulative revenue share at each rank."""
    return revenue.spend_concentration(read_table(spark, data_dir, "landed_purchases"))


SPEND_CONCENTRATION_SQL = """
SELECT *, rank() OVER richest AS spend_rank, cume_dist() OVER richest AS player_share,
       sum(money_spent) OVER richest / sum(money_spent) OVER () AS revenue_share
FROM (SELECT host, sum(cost)::BIGINT AS money_spent FROM landed_purchases GROUP BY host)
WHERE host IS NOT NULL AND money_spent > 0 WINDOW richest AS (ORDER BY money_spent DESC)
"""


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of spend per paying player for each week."""
    return sketches.estimate_weekly_spend_percentiles(
        read_table(spark, data_dir, "landed_purchases")
    )


# Exact weekly spend per player, whose percentiles approx_spend_quantiles estimates.
WEEKLY_SPEND_SQL = f"""
SELECT date_trunc('week', event_date)::DATE AS week_start, host, sum(cost)::BIGINT AS spent
FROM {with_event_time("landed_purchases")} WHERE host IS NOT NULL AND cost IS NOT NULL GROUP BY ALL
"""


def spend_by_guild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by the guild the buyer belonged to at purchase time."""
    return revenue.spend_by_guild(
        *read_tables(spark, data_dir, "landed_purchases", "landed_guilds")
    )


SPEND_BY_GUILD_SQL = f"""
WITH {ACTIONS},
joins AS (SELECT host, event_time AS joined_at, min(guild_name) AS joined FROM actions WHERE is_join GROUP BY ALL),
credited AS (
    SELECT p.host, cost, CASE WHEN NOT EXISTS (
        FROM actions l
        WHERE NOT is_join AND l.host = p.host AND l.guild_name = joined
          AND l.event_time BETWEEN joined_at AND p.event_time
    ) THEN joined END AS guild_name
    FROM landed_purchases p ASOF LEFT JOIN joins j ON p.host = j.host AND p.event_time >= joined_at
)
SELECT guild_name, count(*) AS num_purchases, count(DISTINCT host) AS num_buyers, sum(cost)::BIGINT AS revenue
FROM credited GROUP BY guild_name
"""


def spend_around_first_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each player's purchases for the week before and the week after they first joined a guild."""
    return revenue.spend_around_first_join(
        *read_tables(spark, data_dir, "landed_purchases", "landed_guilds")
    )


SPEND_AROUND_FIRST_JOIN_SQL = f"""
WITH {ACTIONS},
firsts AS (SELECT host, min(moment) AS first_join FROM {with_event_time("actions")} WHERE is_join GROUP BY host),
placed AS (
    SELECT *, floor((epoch_us(moment) - epoch_us(first_join)) / (168 * 3600e6)) AS week
    FROM firsts LEFT JOIN {with_event_time("landed_purchases")} USING (host)
)
SELECT host, first_join,
       count(*) FILTER (week = -1) AS purchases_before,
       coalesce(sum(cost) FILTER (week = -1), 0)::BIGINT AS spend_before,
       count(*) FILTER (week = 0) AS purchases_after,
       coalesce(sum(cost) FILTER (week = 0), 0)::BIGINT AS spend_after
FROM placed GROUP BY ALL
"""


def top_items_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three best-selling items per week and category (sword or shield)."""
    return items.rank_items_by_week(read_table(spark, data_dir, "landed_purchases"))


TOP_ITEMS_BY_WEEK_SQL = f"""
WITH sales AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, event_type, item_type, count(*) AS num_purchases
    FROM {with_event_time("landed_purchases")}
    WHERE event_type IN ('purchase_sword', 'purchase_shield') AND item_type IS NOT NULL GROUP BY ALL
)
SELECT week_start, event_type,
       row_number() OVER (PARTITION BY week_start, event_type ORDER BY num_purchases DESC, item_type)::INT AS place,
       item_type, num_purchases, coalesce(earlier, 0) AS previous_purchases
FROM sales LEFT JOIN (SELECT week_start + 7 AS week_start, event_type, item_type, num_purchases AS earlier FROM sales)
USING (week_start, event_type, item_type)
QUALIFY place <= 3
"""


def item_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs bought by the same players, as candidates for bundles."""
    return items.compute_item_pair_affinity(
        read_table(spark, data_dir, "landed_purchases")
    )


ITEM_PAIR_AFFINITY_SQL = """
WITH owned AS (
    SELECT host, item_type, count(*) OVER (PARTITION BY item_type) AS buyers FROM landed_purchases
    WHERE host IS NOT NULL AND item_type IS NOT NULL AND cost IS NOT NULL GROUP BY host, item_type
)
SELECT a.item_type AS item_a, b.item_type AS item_b, a.buyers AS buyers_a, b.buyers AS buyers_b,
       count(*) AS buyers_both, count(*) * (SELECT count(DISTINCT host) FROM owned) / (a.buyers * b.buyers) AS lift
FROM owned a JOIN owned b ON a.host = b.host AND a.item_type < b.item_type
GROUP BY a.item_type, b.item_type, a.buyers, b.buyers HAVING count(*) >= 2
"""


def item_upgrade_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count item transitions between players' consecutive sword or shield purchases, with the average cost change."""
    return items.item_upgrade_paths(read_table(spark, data_dir, "landed_purchases"))


ITEM_UPGRADE_PATHS_SQL = """
WITH moves AS (
    SELECT host, event_type, lag(item_type) OVER bought AS from_item, item_type AS to_item,
           cost - lag(cost) OVER bought AS change
    FROM landed_purchases
    WHERE event_type IN ('purchase_sword', 'purchase_shield')
      AND host IS NOT NULL AND item_type IS NOT NULL AND cost IS NOT NULL
    WINDOW bought AS (PARTITION BY host, event_type ORDER BY event_time, item_type, cost)
)
SELECT event_type, from_item, to_item, count(*) AS num_moves, count(DISTINCT host) AS num_players,
       avg(change) AS avg_cost_change
FROM moves WHERE from_item <> to_item GROUP BY ALL
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive sword and shield prices with validity ranges from purchases, since the price list has no history."""
    return items.build_price_history(read_table(spark, data_dir, "landed_purchases"))


PRICE_HISTORY_SQL = f"""
WITH daily AS (
    SELECT event_type, item_type, cost, event_date AS valid_from FROM {with_event_time("landed_purchases")}
    WHERE event_type IN ('purchase_sword', 'purchase_shield') AND item_type IS NOT NULL AND cost IS NOT NULL
    GROUP BY event_type, item_type, cost, event_date
    QUALIFY row_number() OVER (PARTITION BY event_type, item_type, event_date ORDER BY count(*) DESC, cost DESC) = 1
),
changes AS (
    FROM daily QUALIFY cost IS DISTINCT FROM lag(cost) OVER (PARTITION BY event_type, item_type ORDER BY valid_from)
)
SELECT *, lead(valid_from) OVER (PARTITION BY event_type, item_type ORDER BY valid_from) AS valid_until FROM changes
"""
