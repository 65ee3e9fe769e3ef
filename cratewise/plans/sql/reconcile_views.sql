-- uses: sales, delivery_performance_view, stored_days
SELECT view_name, measure, coalesce(in_fact, 0)::DECIMAL(38, 4) AS fact_value,
       coalesce(in_view, 0)::DECIMAL(38, 4) AS view_value, fact_value = view_value AS matches
FROM (VALUES
    ('v_storage_cost', 'daily_cost',
     (SELECT sum(pallets_stored::DECIMAL(20, 2) * cost_per_pallet_day) FROM storage_costs),
     (SELECT sum(daily_cost) FROM stored_days)),
    ('v_storage_cost', 'rows', (SELECT count(*) FROM storage_costs), (SELECT count(*) FROM stored_days)),
    ('v_sales_margin', 'rows', (SELECT count(*) FROM order_lines), (SELECT count(*) FROM sales)),
    ('v_sales_margin', 'cartons',
     (SELECT sum(qty_cartons)::BIGINT FROM order_lines), (SELECT sum(qty_cartons)::BIGINT FROM sales)),
    ('v_sales_margin', 'revenue',
     (SELECT sum(unit_price::DECIMAL(25, 4) * qty_cartons) FROM order_lines),
     (SELECT sum(revenue)::DECIMAL(38, 4) FROM sales)),
    ('v_sales_margin', 'margin',
     (SELECT sum((unit_price - unit_cost)::DECIMAL(26, 4) * qty_cartons) FROM order_lines),
     (SELECT sum(margin)::DECIMAL(38, 4) FROM sales)),
    ('v_delivery_performance', 'rows',
     (SELECT count(*) FROM deliveries), (SELECT count(*) FROM delivery_performance_view)),
    ('v_delivery_performance', 'breaches',
     (SELECT count(*) FROM deliveries WHERE temp_excursion),
     (SELECT count(*) FROM delivery_performance_view WHERE temp_excursion))
) measured(view_name, measure, in_fact, in_view)
