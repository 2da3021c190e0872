-- Monthly sell-out totals for many (tenant, year) runs at once.
-- The runs are the rows of the view `runs` (tenant, year); each line joins the run of
-- its tenant and sale year, so parameter values never become SQL text.  Current lines
-- as in monthly_report.sql.
WITH lines AS (
  SELECT s.nm_retail, s.dt_sale,
         max_by(named_struct('q', s.vl_quantity_sold,
                             'a', s.vl_gross_amount,
                             'c', coalesce(upper(trim(s.cd_update_control)), 'I')),
                named_struct('t', s.ts_extracted, 'p', s.nm_process_id, 'r', s.nm_part_id,
                             'v', named_struct('pr', trim(s.cd_product), 'q', s.vl_quantity_sold,
                                               'a', s.vl_gross_amount, 'd', s.vl_discount,
                                               'c', coalesce(upper(trim(s.cd_update_control)), 'I')))) AS w
  FROM sellout s
  JOIN runs r ON s.nm_retail = r.tenant AND year(s.dt_sale) = r.year
  WHERE s.dt_sale IS NOT NULL
  GROUP BY s.nm_retail, trim(s.cd_store), s.dt_sale, s.nr_ticket, s.nr_item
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
