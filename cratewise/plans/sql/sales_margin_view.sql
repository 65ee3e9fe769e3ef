-- uses: sales
SELECT order_line_id, order_id, order_date, year(order_date)::INT AS year, quarter(order_date)::INT AS quarter,
       month(order_date)::INT AS month, monthname(order_date) AS month_name, channel, region, city,
       category, product_name, brand, qty_cartons, unit_price, unit_cost, revenue, cost, margin
FROM sales
