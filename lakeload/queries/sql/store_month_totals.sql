-- Totals per store and month over current sale lines, for the tenant periods of the view
-- ``periods`` only.  Rows extracted from :until on are left out.
WITH named AS (
  SELECT s.*, trim(cd_store) AS store, coalesce(upper(trim(cd_update_control)), 'I') AS control
  FROM sellout s LEFT SEMI JOIN periods p
    ON s.nm_retail = p.nm_retail AND year(s.dt_sale) = p.vl_year AND month(s.dt_sale) = p.vl_month
  WHERE ts_extracted < CAST(:until AS TIMESTAMP_NTZ)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY nm_retail, store, dt_sale, nr_ticket, nr_item
                               ORDER BY ts_extracted DESC, nm_process_id DESC, nm_part_id DESC,
                                        trim(cd_product) DESC NULLS LAST, vl_quantity_sold DESC NULLS LAST,
                                        vl_gross_amount DESC NULLS LAST, vl_discount DESC NULLS LAST,
                                        control DESC) AS nth
  FROM named
)
SELECT store AS cd_store, count(*) AS n_lines, count(DISTINCT nr_ticket) AS n_tickets,
       count(DISTINCT trim(cd_product)) AS n_products, sum(vl_quantity_sold) AS quantity,
       CAST(sum(vl_gross_amount) AS DECIMAL(28,2)) AS amount, count_if(vl_quantity_sold < 0) AS returns,
       nm_retail, year(dt_sale) AS vl_year, month(dt_sale) AS vl_month
FROM ranked WHERE nth = 1 AND control <> 'D'
GROUP BY nm_retail, store, year(dt_sale), month(dt_sale)
