SELECT delivery_id, order_id, order_date, region, channel, route, dispatched_at, planned_eta, delivered_at,
       (round((epoch_us(delivered_at) - epoch_us(planned_eta)) / 36000000)::BIGINT * 0.01)::DECIMAL(12, 2)
           AS delay_hours,
       delivered_at <= planned_eta + INTERVAL 2 HOUR AS on_time,
       temp_excursion
FROM deliveries JOIN order_headers USING (order_id) JOIN customers USING (customer_id)
