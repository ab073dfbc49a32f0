WITH priced AS (
    SELECT part_number, order_ym AS month, order_year * 12 + order_month AS number, unit_price_pen AS price
    FROM active WHERE part_number IS NOT NULL AND published_date IS NOT NULL AND unit_price_pen > 0
), medians AS (
    SELECT part_number, number, median(price::DECIMAL(20, 5))::DOUBLE AS price FROM priced GROUP BY ALL
), changes AS (
    SELECT now.number, count(*) AS article_count, count(before.price) AS matched_count,
        exp(avg(ln(now.price / before.price))) AS price_change
    FROM medians AS now LEFT JOIN medians AS before
        ON before.part_number = now.part_number AND before.number = now.number - 1
    GROUP BY ALL
)
SELECT month, article_count, matched_count, price_change,
    100 * coalesce(product(price_change) OVER (ORDER BY number), 1) AS price_index, avg_unit_price,
    avg_unit_price / lag(avg_unit_price) OVER (ORDER BY number) / price_change AS mix_change
FROM changes JOIN (SELECT month, number, avg(price) AS avg_unit_price FROM priced GROUP BY ALL) USING (number)
