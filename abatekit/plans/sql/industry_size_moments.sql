-- 2008 manufacturing totals: establishment count and shipment mean and SD per establishment.
WITH t AS (
    SELECT naics, trim(establishments)::BIGINT AS n, shipments_kusd, shipments_rse
    FROM industry_census
    WHERE year = 2008 AND trim(size_class) = 'Total' AND regexp_matches(naics, '^3[123]')
      AND regexp_matches(trim(establishments), '^[0-9]+$')
)
SELECT naics, n, shipments_kusd / n AS mean_kusd, shipments_rse * shipments_kusd / (100.0 * sqrt(n)) AS sd_kusd
FROM t WHERE n <> 0 AND shipments_kusd IS NOT NULL AND shipments_rse IS NOT NULL
