WITH earlier AS MATERIALIZED ${category_statistics}, final AS MATERIALIZED ${fulfil_orders}, shop_orders AS (FROM final)
SELECT later.*, later.completed - earlier.completed AS gained
FROM ${category_statistics} AS later JOIN earlier USING (name)
