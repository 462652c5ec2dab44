"""Jobs that decide purchase requests under a budget, per account, and report on it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import utc_day
from ..operators import budget
from ..sinks.stage import stage
from ..sources.tables import read_named, request_stream

B = 1.0


def requests(spark: SparkSession, base_dir: str, staged: bool = False) -> DataFrame:
    """The ordered request stream; staged when a job reads it more than once (a single
    budget gate reads it once)."""
    d = request_stream(read_named(spark, base_dir, "purchase_requests"))
    return stage(d, "request_stream") if staged else d


def simple_budget_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approve each account's requests in order while the cost fits the budget earned so far."""
    return budget.simple_budget_gate(requests(spark, base_dir), B)


def percentile_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approve offers whose gain is in the top 20% of the account's last 100 offered gains."""
    return budget.percentile_gate(requests(spark, base_dir, staged=True), 0.2, 100)


def threshold_from_spending_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The approval threshold that each account's spending under the percentile gate implies, row by row."""
    stream = requests(spark, base_dir, staged=True)
    decided = budget.percentile_gate(stream, 0.2, 100).select("request_id", "approved")
    log = stream.select("request_id", "account_id", "t", "cost").join(decided, "request_id", "left")
    return (budget.log_thresholds(log.withColumn("approved", F.coalesce("approved", F.lit(False))), ["account_id"], B)
            .select("request_id", "account_id", "t", "spent", "used", "mean_cost", "threshold"))


def ipf_budget_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incremental percentile filter per account (b = 1, W = 200, penalty 16)."""
    return budget.ipf_budget_gate(requests(spark, base_dir), B, 200, 16.0)


def lane_budget_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Simple gate over four parallel ledgers per account (lane = t mod 4)."""
    return budget.lane_budget_gate(requests(spark, base_dir), B, 4)


@dataclass
class ReserveBudget(budget.BudgetPolicy):
    """A user-defined policy for the keyed budget scan: approve an offer only when its
    gain is positive and it leaves a reserve share of the budget earned so far unspent."""

    b: float = 1.0
    reserve: float = 0.25
    name = "reserve"

    def decide(self, state, t, gain, cost):
        if gain > 0 and state["spent"] + cost <= (1.0 - self.reserve) * self.b * t:
            state["spent"] += cost
            return True
        return False


def custom_budget_policy_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decisions of a user's own budget policy (a reserve-keeping, positive-gain gate) run by
    the same keyed scan as the built-in gates."""
    d = budget.run_gate(budget.request_offers(requests(spark, base_dir)), ["account_id"], "t",
                        ReserveBudget(B, 0.25), ["request_id", "account_id"])
    return d.select("request_id", "account_id", "t", "approved", "spent", "received")


def budget_ledger_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account and UTC day: rows, offers, approvals, budget earned and spent, and the
    totals at the end of the day."""
    stream = requests(spark, base_dir, staged=True)
    dec = budget.simple_budget_gate(stream, B)
    d = stream.select("request_id", "requested_at", "is_offer", "cost").join(dec, "request_id")
    return (d.groupBy("account_id", utc_day("requested_at").alias("req_day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("is_offer").alias("offers"),
                 F.count_if("approved").alias("approved"),
                 F.coalesce(F.sum(F.when(F.col("approved"), F.col("cost"))), F.lit(0.0)).alias("spent_day"),
                 F.max_by("received", "t").alias("received"), F.max_by("spent", "t").alias("spent"))
            .select("account_id", "req_day", "n_rows", "offers", "approved",
                    (F.col("n_rows") * F.lit(B)).alias("earned"), "spent_day", "received", "spent",
                    (F.col("received") - F.col("spent")).alias("balance")))


def budget_usage_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The simple gate and the IPF side by side per account: approvals, spending and budget used."""
    stream = requests(spark, base_dir, staged=True)
    info = stream.select("request_id", "is_offer", "quality_gain")
    parts = []
    for name, dec in (("simple", budget.simple_budget_gate(stream, B)),
                      ("ipf", budget.ipf_budget_gate(stream, B, 200, 16.0))):
        d = dec.join(info, "request_id")
        parts.append(d.groupBy("account_id")
                     .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if("is_offer").alias("offers"),
                          F.count_if("approved").alias("approved"), F.max_by("spent", "t").alias("spent"),
                          F.avg(F.when(F.col("approved"), F.col("quality_gain"))).alias("mean_gain_approved"))
                     .select("account_id", F.lit(name).alias("policy"), "n_rows", "offers", "approved", "spent",
                             (F.col("n_rows") * F.lit(B)).alias("received"),
                             (F.col("spent") / (F.col("n_rows") * F.lit(B))).alias("used"), "mean_gain_approved"))
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB). The sequential gates are recursive CTEs over the
# position t, one step per row of every account at once.

_REQUEST_STREAM_SQL = """
r AS (SELECT DISTINCT ON (request_id) * FROM purchase_requests),
s AS (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY requested_at, request_id) - 1 AS t,
             (cost IS NOT NULL AND quality_gain IS NOT NULL AND NOT isnan(quality_gain)) AS is_offer
      FROM r)"""

_SIMPLE_GATE_CTE = f"""{_REQUEST_STREAM_SQL},
g AS (
  SELECT account_id, t, request_id, (is_offer AND cost <= 1.0 * t) AS approved,
         CASE WHEN is_offer AND cost <= 1.0 * t THEN cost ELSE 0.0 END AS spent
  FROM s WHERE t = 0
  UNION ALL
  SELECT s.account_id, s.t, s.request_id, (s.is_offer AND g.spent + s.cost <= 1.0 * s.t),
         CASE WHEN s.is_offer AND g.spent + s.cost <= 1.0 * s.t THEN g.spent + s.cost ELSE g.spent END
  FROM g JOIN s ON s.account_id = g.account_id AND s.t = g.t + 1
)"""

SIMPLE_BUDGET_GATE_SQL = f"""WITH RECURSIVE {_SIMPLE_GATE_CTE}
SELECT request_id, account_id, t, approved, spent, 1.0 * (t + 1) AS received FROM g"""

LANE_BUDGET_GATE_SQL = f"""WITH RECURSIVE {_REQUEST_STREAM_SQL},
l AS (SELECT *, CAST(t % 4 AS INTEGER) AS lane, t // 4 AS u FROM s),
g AS (
  SELECT account_id, lane, u, t, request_id, (is_offer AND cost <= 1.0 * u) AS approved,
         CASE WHEN is_offer AND cost <= 1.0 * u THEN cost ELSE 0.0 END AS spent
  FROM l WHERE u = 0
  UNION ALL
  SELECT l.account_id, l.lane, l.u, l.t, l.request_id, (l.is_offer AND g.spent + l.cost <= 1.0 * l.u),
         CASE WHEN l.is_offer AND g.spent + l.cost <= 1.0 * l.u THEN g.spent + l.cost ELSE g.spent END
  FROM g JOIN l ON l.account_id = g.account_id AND l.lane = g.lane AND l.u = g.u + 1
)
SELECT request_id, account_id, t, lane, approved, spent, 1.0 * (u + 1) AS received FROM g"""

PERCENTILE_GATE_SQL = f"""WITH {_REQUEST_STREAM_SQL},
o AS (SELECT * FROM s WHERE is_offer)
SELECT request_id, account_id, t, CAST(count(*) OVER w AS INTEGER) AS n,
       quantile_cont(quality_gain, 0.8) OVER w AS cutoff,
       count(*) OVER w >= 2 AND round(quality_gain, 12) >= round(quantile_cont(quality_gain, 0.8) OVER w, 12)
         AS approved
FROM o WINDOW w AS (PARTITION BY account_id ORDER BY t ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)"""

THRESHOLD_FROM_SPENDING_LOG_SQL = f"""WITH {_REQUEST_STREAM_SQL},
d AS ({PERCENTILE_GATE_SQL}),
l AS (SELECT s.request_id, s.account_id, s.t, CASE WHEN d.approved THEN s.cost END AS paid FROM s LEFT JOIN d USING (request_id)),
c AS (SELECT *, coalesce(sum(paid) OVER w, 0.0) AS spent, count(paid) OVER w AS bought FROM l WINDOW w AS (PARTITION BY account_id ORDER BY t)),
m AS (SELECT account_id, bought, avg(paid) OVER (PARTITION BY account_id ORDER BY t ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS mean_cost
      FROM c WHERE paid IS NOT NULL),
u AS (SELECT c.*, spent / (t + 1) AS used, mean_cost FROM c LEFT JOIN m USING (account_id, bought)),
p AS (SELECT *, CASE WHEN mean_cost > 0 THEN 1.0 / mean_cost ELSE 0.0 END / CASE WHEN used > 0 THEN used ELSE 1.0 END AS basic FROM u)
SELECT request_id, account_id, t, spent, used, mean_cost,
       CASE WHEN mean_cost IS NULL THEN 0.2
            ELSE greatest(0.0, least(1.0, CASE WHEN used > 1 THEN basic / (floor(16.0 * (used - 1)) + 2) ELSE basic END)) END AS threshold
FROM p"""

_IPF_CTE = f"""{_REQUEST_STREAM_SQL},
st AS (
  SELECT account_id, t, request_id, is_offer, quality_gain AS gain, cost,
         CASE WHEN is_offer THEN [quality_gain] ELSE [] END AS gains_in
  FROM s
),
g AS (
  SELECT account_id, t, request_id, false AS approved, CAST(0.0 AS DOUBLE) AS spent,
         gains_in AS gains, CAST([] AS DOUBLE[]) AS costs, CAST(0.2 AS DOUBLE) AS thr
  FROM st WHERE t = 0
  UNION ALL
  SELECT account_id, t, request_id, approved, spent, gains, costs,
         CASE WHEN len(costs) = 0 THEN thr ELSE greatest(0.0, least(1.0,
           CASE WHEN spent / (1.0 * (t + 1)) > 1.0
                THEN (CASE WHEN list_avg(costs) > 0 THEN 1.0 / list_avg(costs) ELSE 0.0 END) / (spent / (1.0 * (t + 1)))
                     / (floor(16.0 * (spent / (1.0 * (t + 1)) - 1)) + 2)
                WHEN spent > 0 THEN (CASE WHEN list_avg(costs) > 0 THEN 1.0 / list_avg(costs) ELSE 0.0 END)
                     / (spent / (1.0 * (t + 1)))
                ELSE (CASE WHEN list_avg(costs) > 0 THEN 1.0 / list_avg(costs) ELSE 0.0 END) END)) END AS thr
  FROM (
    SELECT x.account_id, x.t, x.request_id, x.ok AS approved,
           x.prev_spent + CASE WHEN x.ok THEN x.cost ELSE 0.0 END AS spent, x.gains,
           CASE WHEN x.ok THEN list_slice(list_append(x.prev_costs, x.cost), -200, -1) ELSE x.prev_costs END AS costs,
           x.prev_thr AS thr
    FROM (
      SELECT w.*, w.is_offer AND len(w.gains) >= 2 AND round(w.gain, 12) >= round(
               list_sort(w.gains)[CAST(floor(w.pos) AS BIGINT) + 1]
               + (list_sort(w.gains)[least(CAST(floor(w.pos) AS BIGINT) + 2, len(w.gains))]
                  - list_sort(w.gains)[CAST(floor(w.pos) AS BIGINT) + 1]) * (w.pos - floor(w.pos)), 12) AS ok
      FROM (
        SELECT st.account_id, st.t, st.request_id, st.is_offer, st.gain, st.cost,
               g.spent AS prev_spent, g.costs AS prev_costs, g.thr AS prev_thr,
               CASE WHEN st.is_offer THEN list_slice(list_append(g.gains, st.gain), -200, -1) ELSE g.gains END
                 AS gains,
               (len(CASE WHEN st.is_offer THEN list_slice(list_append(g.gains, st.gain), -200, -1)
                    ELSE g.gains END) - 1) * (((1 - g.thr) * 100) / 100) AS pos
        FROM g JOIN st ON st.account_id = g.account_id AND st.t = g.t + 1
      ) w
    ) x
  )
)"""

IPF_BUDGET_GATE_SQL = f"""WITH RECURSIVE {_IPF_CTE}
SELECT request_id, account_id, t, approved, spent, 1.0 * (t + 1) AS received, thr AS threshold FROM g"""

BUDGET_LEDGER_DAILY_SQL = f"""WITH RECURSIVE {_SIMPLE_GATE_CTE},
d AS (SELECT g.*, s.is_offer, s.cost, CAST(s.requested_at AT TIME ZONE 'UTC' AS DATE) AS req_day
      FROM g JOIN s USING (request_id))
SELECT account_id, req_day, count(*) AS n_rows, count(*) FILTER (WHERE is_offer) AS offers,
       count(*) FILTER (WHERE approved) AS approved, 1.0 * count(*) AS earned,
       coalesce(sum(cost) FILTER (WHERE approved), 0.0) AS spent_day,
       arg_max(1.0 * (t + 1), t) AS received, arg_max(spent, t) AS spent,
       arg_max(1.0 * (t + 1), t) - arg_max(spent, t) AS balance
FROM d GROUP BY ALL"""

BUDGET_USAGE_SUMMARY_SQL = f"""WITH RECURSIVE {_IPF_CTE},
sg AS (
  SELECT account_id, t, request_id, (is_offer AND cost <= 1.0 * t) AS approved,
         CASE WHEN is_offer AND cost <= 1.0 * t THEN cost ELSE 0.0 END AS spent
  FROM s WHERE t = 0
  UNION ALL
  SELECT s.account_id, s.t, s.request_id, (s.is_offer AND sg.spent + s.cost <= 1.0 * s.t),
         CASE WHEN s.is_offer AND sg.spent + s.cost <= 1.0 * s.t THEN sg.spent + s.cost ELSE sg.spent END
  FROM sg JOIN s ON s.account_id = sg.account_id AND s.t = sg.t + 1
),
both_ AS (SELECT 'simple' AS policy, request_id, approved, spent, t FROM sg
          UNION ALL SELECT 'ipf', request_id, approved, spent, t FROM g),
d AS (SELECT b.*, s.account_id, s.is_offer, s.quality_gain FROM both_ b JOIN s USING (request_id))
SELECT account_id, policy, count(*) AS n_rows, count(*) FILTER (WHERE is_offer) AS offers,
       count(*) FILTER (WHERE approved) AS approved, arg_max(spent, t) AS spent, 1.0 * count(*) AS received,
       arg_max(spent, t) / (1.0 * count(*)) AS used, avg(quality_gain) FILTER (WHERE approved) AS mean_gain_approved
FROM d GROUP BY ALL"""
