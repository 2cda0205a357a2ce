"""DuckDB SQL equivalents of the field time series queries."""

from verdance.queries.common_sql import FIELD_PIXELS

FIELD_EVI_SERIES = f"""WITH {FIELD_PIXELS}
SELECT field_id, product_id, capture_date, count(*) AS n_pixels, count(evi) AS n_valid, avg(evi) AS mean_evi,
       median(evi) AS median_evi, min(evi) AS min_evi, max(evi) AS max_evi, stddev_pop(evi) AS stddev_evi
FROM field_pixels GROUP BY ALL"""

FIELD_WEEKLY_EVI = f"""WITH {FIELD_PIXELS},
mondays AS (
    SELECT * FROM (
        SELECT field_id, unnest(generate_series(min(capture_date), max(capture_date), INTERVAL 1 DAY))::DATE AS monday
        FROM daily GROUP BY field_id
    ) WHERE isodow(monday) = 1
),
spans AS (
    SELECT m.field_id, monday, a.evi AS earlier, b.evi AS later, monday - a.capture_date AS elapsed,
           CAST(b.capture_date - a.capture_date AS INTEGER) AS gap_days
    FROM mondays m ASOF JOIN daily a ON a.field_id = m.field_id AND a.capture_date <= monday
    ASOF JOIN daily b ON b.field_id = m.field_id AND b.capture_date >= monday
)
SELECT field_id, monday, CASE WHEN gap_days = 0 THEN earlier
                              WHEN gap_days <= 64 THEN earlier + (later - earlier) * elapsed / gap_days END AS evi,
                              gap_days
FROM spans"""

FIELD_SEASON_METRICS = f"""WITH {FIELD_PIXELS},
days AS (
    SELECT *, CAST(year(capture_date) AS INTEGER) AS season_year,
           evi >= (min(evi) OVER season + max(evi) OVER season) / 2 AS is_green,
           (evi + lag(evi) OVER in_order) / 2 * (capture_date - lag(capture_date) OVER in_order) AS area
    FROM daily WINDOW season AS (PARTITION BY field_id, year(capture_date)),
                      in_order AS (PARTITION BY field_id, year(capture_date) ORDER BY capture_date)
)
SELECT field_id, season_year, CAST(count(*) AS INTEGER) AS n_days, max(evi) AS peak_evi,
       first(capture_date ORDER BY evi DESC, capture_date) AS peak_day,
       min(capture_date) FILTER (is_green) AS first_green,
       max(capture_date) FILTER (is_green) AS last_green, sum(area) AS evi_days
FROM days GROUP BY ALL HAVING count(*) >= 5"""

FIELD_EVI_ANOMALIES = f"""WITH {FIELD_PIXELS},
monthly AS (SELECT field_id, year_month, avg(evi) AS evi FROM field_pixels WHERE evi IS NOT NULL GROUP BY ALL)
SELECT m.field_id, m.year_month, m.evi, CAST(count(e.evi) AS INTEGER) AS n_years, avg(e.evi) AS baseline,
       m.evi / baseline AS ratio, coalesce(0.75 - ratio > 1e-9, false) AS is_low
FROM monthly m LEFT JOIN monthly e
  ON e.field_id = m.field_id AND e.year_month[5:] = m.year_month[5:] AND e.year_month < m.year_month
GROUP BY 1, 2, 3"""

FIELD_LATEST_STATUS = f"""WITH {FIELD_PIXELS},
latest AS (
    SELECT field_id, product_id, avg(evi) AS mean_evi, CAST(DATE '2021-08-01' - capture_date AS INTEGER) AS age_days
    FROM field_pixels WHERE evi IS NOT NULL AND arrived_at < TIMESTAMP '2021-08-01' AND capture_date < DATE '2021-08-01'
    GROUP BY field_id, product_id, capture_date
    QUALIFY row_number() OVER (PARTITION BY field_id ORDER BY capture_date DESC, count(*) DESC, product_id DESC) = 1
)
SELECT *, CASE WHEN age_days IS NULL THEN 'unseen' WHEN age_days <= 16 THEN 'fresh' ELSE 'stale' END AS status
FROM live_fields LEFT JOIN latest USING (field_id)"""

FIELD_PRODUCTIVITY_ZONES = f"""WITH {FIELD_PIXELS},
ratios AS (
    SELECT field_id, y, x, evi / avg(evi) OVER (PARTITION BY field_id, product_id) AS ratio
    FROM field_pixels WHERE evi IS NOT NULL
)
SELECT field_id, y, x, count(*) AS n_granules, avg(ratio) AS relative_evi,
       CASE WHEN round(relative_evi, 6) < 0.9 THEN 'low' WHEN round(relative_evi, 6) > 1.1 THEN 'high'
            ELSE 'average' END AS zone
FROM ratios GROUP BY field_id, y, x"""
