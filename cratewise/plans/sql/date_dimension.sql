-- uses: calendar_days
SELECT date, year(date)::INT AS year, quarter(date)::INT AS quarter, month(date)::INT AS month,
       monthname(date) AS month_name, week(date)::INT AS week, isodow(date)::INT AS day_of_week,
       dayname(date) AS day_name, isodow(date) > 5 AS is_weekend,
       (SELECT count(*) FROM order_headers WHERE order_date = date) AS order_count
FROM calendar_days
