SELECT product_id, revenue, row_number() OVER by_revenue AS rank, sum(revenue) OVER by_revenue AS cumulative_revenue,
       CASE WHEN 100 * (cumulative_revenue - revenue) < 80 * sum(revenue) OVER () THEN 'A'
            WHEN 100 * (cumulative_revenue - revenue) < 95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT product_id, price::DECIMAL(38, 2) * sold AS revenue FROM ${products_sold})
WINDOW by_revenue AS (ORDER BY revenue DESC, product_id)
