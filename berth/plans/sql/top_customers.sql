SELECT * FROM (
    SELECT customer_name, CAST(sum(charge_usd) AS DECIMAL(18, 2)) AS total_usd,
           CAST(rank() OVER (ORDER BY sum(charge_usd) DESC) AS INTEGER) AS rnk
    FROM mart GROUP BY customer_name
) WHERE rnk <= 10
