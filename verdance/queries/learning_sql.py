"""DuckDB SQL for the rows each model must score and the ground truth used to evaluate its predictions."""

from verdance.queries.clouds_sql import TESTED_PIXELS
from verdance.queries.common_sql import FIELD_PIXELS

_MONTHLY = f"""{FIELD_PIXELS},
monthly AS (
    SELECT field_id, date_trunc('month', capture_date) AS month, avg(evi) AS evi
    FROM field_pixels WHERE evi IS NOT NULL GROUP BY ALL
)"""

HELD_OUT_PIXEL_CLASSES = f"""WITH {TESTED_PIXELS}
SELECT product_id, y, x, class FROM tested LEFT JOIN classes USING (product_id, y, x)
WHERE string_split(product_id, '_')[if(is_sentinel, 3, 4)][7:8]::INTEGER % 4 = 0"""

HELD_OUT_FIELD_CROPS = f"""WITH {_MONTHLY}
SELECT DISTINCT field_id, crop FROM monthly JOIN field_shapes USING (field_id)
WHERE year(month) = 2021 AND (crop IS NULL OR field_id % 4 = 0)"""

WELL_OBSERVED_SEASONS = f"""WITH {_MONTHLY}
SELECT field_id, list(month(month) ORDER BY month) AS months, list(evi ORDER BY month) AS monthly_evi
FROM monthly WHERE year(month) = 2021 GROUP BY ALL HAVING count(*) >= 6"""

CONSECUTIVE_MONTHS = f"""WITH {_MONTHLY}
SELECT m.field_id, strftime(m.month, '%Y%m') AS year_month, p.evi AS previous_evi, m.evi AS actual_evi
FROM monthly m JOIN monthly p ON p.field_id = m.field_id AND p.month + INTERVAL 1 MONTH = m.month
WHERE year(m.month) = 2021"""
