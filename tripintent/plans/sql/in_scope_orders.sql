-- Distinct stay orders that count as domestic hotel stays.
SELECT DISTINCT * FROM stays
WHERE type = 1 AND biz_type <> 'bill' AND performance_type = 1 AND is_excluded = 0
  AND (is_ordered = 1 OR is_consumed = 1)
