-- Lines, quantity and amount per tenant and sale month over the current lines of the
-- view `sellout` (the latest row of each line key wins; a winning delete removes it).
WITH lines AS (
  SELECT nm_retail, dt_sale,
         max_by(named_struct('q', vl_quantity_sold,
                             'a', vl_gross_amount,
                             'c', coalesce(upper(trim(cd_update_control)), 'I')),
                named_struct('t', ts_extracted, 'p', nm_process_id, 'r', nm_part_id,
                             'v', named_struct('pr', trim(cd_product), 'q', vl_quantity_sold,
                                               'a', vl_gross_amount, 'd', vl_discount,
                                               'c', coalesce(upper(trim(cd_update_control)), 'I')))) AS w
  FROM sellout
  WHERE dt_sale IS NOT NULL
  GROUP BY nm_retail, trim(cd_store), dt_sale, nr_ticket, nr_item
)
SELECT nm_retail,
       CAST(year(dt_sale) AS INT) AS vl_year,
       CAST(month(dt_sale) AS INT) AS vl_month,
       count(*) AS n_lines,
       sum(w.q) AS quantity,
       sum(w.a) AS amount
FROM lines
WHERE w.c <> 'D'
GROUP BY 1, 2, 3
