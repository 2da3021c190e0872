-- Monthly sell-out totals of one tenant and year, over its current lines.
-- Bound parameters: :tenant (exact, case-sensitive) and :year.
-- A line is keyed by store (trimmed), sale day, ticket and item; of several rows for a
-- key the one with the latest extraction, then greatest process id, wins (a batch
-- holding two rows for a key yields its greatest row), and a
-- winning delete code removes the line.  The date range is written so that it reaches
-- the Parquet scan as a pushed filter.
WITH lines AS (
  SELECT dt_sale,
         max_by(named_struct('q', vl_quantity_sold,
                             'a', vl_gross_amount,
                             'c', coalesce(upper(trim(cd_update_control)), 'I')),
                named_struct('t', ts_extracted, 'p', nm_process_id, 'r', nm_part_id,
                             'v', named_struct('pr', trim(cd_product), 'q', vl_quantity_sold,
                                               'a', vl_gross_amount, 'd', vl_discount,
                                               'c', coalesce(upper(trim(cd_update_control)), 'I')))) AS w
  FROM sellout
  WHERE nm_retail = :tenant
    AND dt_sale >= make_date(:year, 1, 1)
    AND dt_sale < make_date(:year + 1, 1, 1)
  GROUP BY trim(cd_store), dt_sale, nr_ticket, nr_item
)
SELECT CAST(year(dt_sale) AS INT) AS vl_year,
       CAST(month(dt_sale) AS INT) AS vl_month,
       count(*) AS n_lines,
       sum(w.q) AS quantity,
       sum(w.a) AS amount
FROM lines
WHERE w.c <> 'D'
GROUP BY 1, 2
