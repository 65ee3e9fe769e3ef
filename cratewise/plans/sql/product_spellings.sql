-- uses: tagged_rows
SELECT product AS spelling, canon, r.product_id, coalesce(product = product_name, false) AS exact_match,
       count(*) AS row_count
FROM tagged_rows r LEFT JOIN catalogue_names USING (canon)
WHERE product IS NOT NULL
GROUP BY ALL
